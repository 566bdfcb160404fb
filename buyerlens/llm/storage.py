"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources.tables import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work root and read it back.

    Later passes read the files instead of running the plan again, and a lost
    executor costs only its running tasks. Rows come back without a known
    partitioning, so joins on them may be split where a key is hot.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_few_texts(spark: SparkSession, rows: int = 500) -> None:
    """Let the session pass at most ``rows`` rows at once to Python.

    Spark's default of 10,000 suits numbers; as many texts fill a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
