"""Base classes that turn a dataclass into a Spark ML stage which can be saved inside a ``PipelineModel``."""

from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame


class Stage(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStage(Model, MLReadable, MLWritable):
    """A model whose state is its dataclass fields. DataFrames are saved as Parquet and other fields as JSON."""

    def __post_init__(self) -> None:
        super().__init__()

    def state(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_state(cls, state: dict) -> "FittedStage":
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        state = self._stage.state()
        table_names = [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            state.pop(name).write.parquet(f"{path}/{name}")
        DefaultParamsWriter.saveMetadata(
            self._stage,
            path,
            self.sparkSession,
            {"state": state, "tables": table_names},
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[FittedStage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self._stage_class.from_state(metadata["state"] | tables)
