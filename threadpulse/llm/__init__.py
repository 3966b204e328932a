"""Preparing text corpora for language-model training: filters, deduplication, packing and archives.

Documents are DataFrames with a ``doc_id`` and a ``text`` column; other columns
pass through.  Work that built-in functions can't express runs over Arrow
batches inside Spark tasks, so partitioning, shuffles and recovery stay with
Spark.  Intermediate tables are written to the shared folder named by
``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so only the driver needs this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
