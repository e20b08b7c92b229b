"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Per-document operators append their
columns to the input, replacing any with the same name. Cross-document operators read only the
columns they need and return a new DataFrame. ``queries`` applies each operator to a directory of
input tables.

The operators set two Spark configs if the session has not already set them. They limit Arrow batches to 4 MB
(``spark.sql.execution.arrow.maxBytesPerBatch``), which remains set because their results are evaluated lazily.
While materializing an intermediate table, they also enable shuffle file cleanup on query completion
(``spark.sql.classic.shuffleDependency.fileCleanup.enabled``). Existing session values are never overridden.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
