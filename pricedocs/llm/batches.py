"""Session settings that the operators on whole texts need."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricedocs.session import work_root

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts have no length limit, so few of them travel to Python at once.
TEXTS_PER_BATCH = 1000


def prepare_session(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if it has none, and small Arrow batches."""
    work_root(spark)
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH)) <= TEXTS_PER_BATCH:
        spark.conf.set(ROWS_PER_BATCH, str(TEXTS_PER_BATCH))
