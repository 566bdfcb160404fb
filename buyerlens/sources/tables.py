"""Reading raw files and reading or replacing lake tables by path."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerlens.sources.text_files import text_source_columns
from buyerlens.sources.versioned import VersionedTable, replace_table

log = logging.getLogger("buyerlens")


def raw_path(data_dir: str, table: str) -> str:
    """Path of a raw landing table (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def source_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str] | None:
    """Column names stored in the source itself, or None when it is missing.

    Of Parquet files only the footers are read and of CSV files the header; JSON files are scanned.
    """
    if fmt != "parquet":
        return text_source_columns(spark, path, fmt)
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a raw source under a declared schema.

    Undeclared columns are dropped; declared columns absent from the source
    read as null. Columns are matched by name in every format: CSV files are
    read by their header as text and cast to the declared types (text that
    does not convert becomes null), because a CSV schema would otherwise be
    applied by position.
    """
    if fmt == "csv":
        text = spark.read.option("header", "true").csv(path)
        present = set(text.columns)
        return text.select(
            *[
                (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    return spark.read.schema(schema).format(fmt).load(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a lake table."""
    if fmt == "parquet":
        table = VersionedTable(spark, path)
        if table.exists():
            return table.read()
    return spark.read.format(fmt).load(path)


def overwrite_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> None:
    """Replace a table's rows and schema, so that a rerun adds nothing.

    A Parquet table is replaced in one step: until then, and if the write stops, readers get the old rows.
    """
    if fmt == "parquet":
        replace_table(df, path, partition_by or ())
        return
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for lake tables, checkpoints and stream state.

    Taken from the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder; a cluster must name a
    shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="buyerlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/buyerlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    A lost executor then costs one read. Where a join meets hot keys, it also frees the
    side with one row a key from its aggregation's partitioning, so that Spark can split them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of a job's table for one raw data folder; the same in every run."""
    return f"{work_root(spark)}/buyerlens/tables/{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder.

    Used before iterative work (model fits) so that a lost executor
    recomputes from the checkpoint, not from the raw sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    # Writing a reliable checkpoint runs the plan a second time unless it is
    # cached, so cache it for the duration of the write only.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
