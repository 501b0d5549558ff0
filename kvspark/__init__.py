"""Batch analytics over segmented key-value stores on Spark.

Stores are Parquet folders partitioned by segment (:mod:`kvspark.sources.store`);
text part files are read and written by :mod:`kvspark.sources.textio`; column
functions live in :mod:`kvspark.functions`, operators in
:mod:`kvspark.operators` and ready-made jobs in :mod:`kvspark.plans` and
:mod:`kvspark.streaming`.
"""

__version__ = "0.1.0"
