"""Track the size of the Arrow batches of packed blocks passed to a learner's tasks."""

LARGE_BATCH_BYTES = 10 << 20


def track_batch_bytes(spark, monkeypatch, learner):
    """Return accumulators for the total bytes the ``learner`` module unpacks and the bytes in large batches."""
    total_bytes = spark.sparkContext.accumulator(0)
    large_batch_bytes = spark.sparkContext.accumulator(0)
    original_unpack = learner._unpacked

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        large_batch_bytes.add(batch.nbytes if batch.nbytes > LARGE_BATCH_BYTES else 0)
        return batch

    monkeypatch.setattr(
        learner,
        "_unpacked",
        lambda batches, shape: original_unpack(map(record_batch_size, batches), shape),
    )
    return total_bytes, large_batch_bytes
