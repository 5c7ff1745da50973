"""Session settings of the text jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shiftcast.session import shared_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Spark sends 10,000 rows at once to a Python function unless told otherwise. With whole documents
#: that can be more than a worker's memory, and each batch exists several times on its way.
MOST_DOCUMENTS = 500


def prepare(spark: SparkSession) -> None:
    """Set the shared folder for stored tables, and smaller batches of documents unless they are small already."""
    shared_dir(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= MOST_DOCUMENTS:
        spark.conf.set(BATCH_ROWS, MOST_DOCUMENTS)
