"""Reading corpora and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import scratch_path

BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def limit_batches(spark: SparkSession) -> None:
    """Send less text to a Python worker at once than Spark's defaults, made for short rows.

    A batch is held in memory on both sides, in buffers that double as they grow. Limits
    set by the user stay.
    """
    known = spark.conf.getAll
    for name, most in BATCH_LIMITS.items():
        if name not in known:
            spark.conf.set(name, most)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in ``folder``."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: a lost executor costs a read of the file, and reading one
    column of it reads no other.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SMALL_ROWS = 1_000_000


def sized(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows of a few numbers.

    A larger one is returned as it is and joined by shuffling. Pass a stored table: its
    rows are counted.
    """
    return F.broadcast(df) if df.count() <= rows else df
