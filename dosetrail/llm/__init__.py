"""Corpus preprocessing for language-model training: cleaning, deduplication, tokenization and sharding.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as empty, texts are never truncated, and empty input produces empty output;
- ids may be null or duplicated, and each input row produces one output row;
- other columns pass through, but a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
