"""Tables that arrive as CSV or JSON files.

Every value is read as text first and converted after that, so a value that doesn't fit its
declared type is seen and reported instead of becoming null. CSV files have a header, quote
values with ``"`` and double it inside; an unquoted empty value is null, a quoted one is empty
text. Values may hold line breaks, so a CSV file is read by one task: land large tables as
many files. JSON files hold one object a line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: An unquoted empty value is read as ``nullValue``; a character that no text has keeps it apart from empty text.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False, "nullValue": "\0"}
RECORD, REASON = "_record", "_reason"


def text_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    """Column names in the files themselves: the CSV header, or all names that some JSON object has."""
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).csv(path).columns
    names = spark.read.text(path).select(F.explode(F.expr("json_object_keys(value)")).alias("name"))
    return sorted(r["name"] for r in names.distinct().collect())


def text_source_columns(spark: SparkSession, path: str, fmt: str) -> list[str] | None:
    """As ``text_columns``; None when the source is missing."""
    try:
        return text_columns(spark, path, fmt)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_text_records(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    """The declared columns of every record, with ``_reason`` and ``_record``.

    Columns are matched by name; undeclared ones are dropped and absent ones are null.
    ``_reason`` is null for a sound record. Otherwise it says that the record is not
    readable (cut off, or with too few or too many values) or which column holds a value
    that is not of its type, and ``_record`` has the record as text.
    """
    names = text_columns(spark, path, fmt) if fmt == "csv" else [f.name for f in schema.fields]
    text = StructType([StructField(name, StringType()) for name in (*names, RECORD)])
    options = (CSV_OPTIONS if fmt == "csv" else {}) | {"columnNameOfCorruptRecord": RECORD}
    rows = spark.read.schema(text).options(**options).format(fmt).load(path)
    values, wrong = [], []
    for field in schema.fields:
        value = F.col(f"`{field.name}`") if field.name in names else F.lit(None).cast("string")
        typed = value.try_cast(field.dataType)
        values.append(typed.alias(field.name))
        if field.dataType != StringType():
            wrong.append(F.when(value.isNotNull() & typed.isNull(), F.lit(f"{field.name} is not a {field.dataType.simpleString()}")))
    reason = F.coalesce(F.when(F.col(RECORD).isNotNull(), F.lit("not readable")), *wrong, F.lit(None).cast("string"))
    whole = F.coalesce(RECORD, F.to_json(F.struct(*[f"`{name}`" for name in names])))
    return rows.select(*values, reason.alias(REASON), F.when(reason.isNotNull(), whole).alias(RECORD))
