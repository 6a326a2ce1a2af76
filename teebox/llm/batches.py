"""How many rows travel to Python workers at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Whole texts are long, so fewer go at once than Spark's default of 10,000.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH_ROWS`` where it allows more."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
