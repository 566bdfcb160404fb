"""Data-quality gates and reports over raw and silver tables.

Every report is a single aggregation per table (one scan, partial
aggregation before any shuffle); none collects rows on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import parse_date_text, parse_event_time, strip_space
from buyerlens.schemas import STANDARD_REGIONS, TableContract
from buyerlens.sources.tables import source_columns, stored

CONTRACT_REPORT_SCHEMA = "table_name string, rule string, passed boolean, detail string"


class ContractError(ValueError):
    """A raw table broke its minimal data contract."""


def missing_columns(
    spark: SparkSession, path: str, contract: TableContract, fmt: str = "parquet"
) -> list[str] | None:
    """Required names absent from the source's own columns, in the order given.

    None when the source itself is missing. Names are compared exactly.
    """
    cols = source_columns(spark, path, fmt)
    if cols is None:
        return None
    present = set(cols)
    return [c for c in contract.required if c not in present]


def contract_report(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """Two rows for one table: 'required_columns' and 'not_empty'.

    Values are never inspected; the emptiness test reads at most one row.
    """
    missing = missing_columns(spark, path, contract)
    if missing is None:
        missing = list(contract.required)
    required = spark.createDataFrame(
        [(contract.table_name, "required_columns", not missing, ",".join(missing))], CONTRACT_REPORT_SCHEMA
    )
    if source_columns(spark, path) is None:
        not_empty = spark.createDataFrame([(contract.table_name, "not_empty", False, "")], CONTRACT_REPORT_SCHEMA)
    else:
        not_empty = (
            spark.read.parquet(path)
            .limit(1)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                F.lit(contract.table_name).alias("table_name"),
                F.lit("not_empty").alias("rule"),
                (F.col("n") > 0).alias("passed"),
                F.lit("").alias("detail"),
            )
        )
    return required.unionByName(not_empty)


def enforce_contract(spark: SparkSession, path: str, contract: TableContract, fmt: str = "parquet") -> bool:
    """Raise ContractError when the contract fails; return False when the source is missing.

    Checks the file's own columns, before any declared schema is imposed, then
    that the table has a row.
    """
    missing = missing_columns(spark, path, contract, fmt)
    if missing is None:
        return False
    if missing:
        raise ContractError(f"table {contract.table_name}: missing required columns {', '.join(missing)}")
    reader = spark.read.option("header", "true").format("text" if fmt == "json" else fmt)
    if reader.load(path).isEmpty():
        raise ContractError(f"table {contract.table_name}: source {path} has no rows")
    return True


def duplicate_counts(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows before and after deduplication on ``keys``; a null key counts once."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
            F.col("rows_out").cast("bigint"),
            (F.coalesce("rows_in", F.lit(0)) - F.col("rows_out")).cast("bigint").alias("removed"),
        )
    )


def _rule_report(df: DataFrame, table_name: str, rules: dict[str, object]) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
    )
    long = counts.unpivot("rows_checked", list(rules), "rule", "rows_failed")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "rule",
        F.col("rows_checked").cast("bigint"),
        F.col("rows_failed").cast("bigint"),
        F.try_divide(F.col("rows_failed").cast("double"), F.col("rows_checked")).alias("failed_share"),
    )


def _unparsed(c: str):
    return F.col(c).isNotNull() & parse_date_text(c).isNull()


def customer_value_rules(raw_customers: DataFrame) -> DataFrame:
    """Null, range and format rule failures of the customer register."""
    return _rule_report(
        raw_customers,
        "customers",
        {
            "customer_id_null": F.col("customer_id").isNull(),
            "signup_date_null": F.col("signup_date").isNull(),
            "signup_date_unparsed": _unparsed("signup_date"),
            "email_null": F.col("email").isNull(),
            "region_not_standard": F.col("region").isNotNull() & ~F.col("region").isin(STANDARD_REGIONS),
            "segment_null": F.col("segment").isNull(),
        },
    )


def transaction_value_rules(raw_transactions: DataFrame) -> DataFrame:
    """Null, range and format rule failures of the transaction feed."""
    return _rule_report(
        raw_transactions,
        "transactions",
        {
            "customer_id_null": F.col("customer_id").isNull(),
            "date_null": F.col("date").isNull(),
            "date_unparsed": _unparsed("date"),
            "amount_null": F.col("amount").isNull(),
            "amount_negative": F.col("amount") < 0,
            "product_id_null": F.col("product_id").isNull(),
        },
    )


def unparsed_dates(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Each distinct non-null date text that the date rule rejects, with its row count."""
    return (
        df.where(_unparsed(column))
        .groupBy(F.col(column).alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "raw_text", "rows")
    )


def conflicting_versions(df: DataFrame, id_column: str, columns: Sequence[str], table_name: str) -> DataFrame:
    """Ids whose projected rows are not all identical (nulls equal each other).

    First groups by the whole projected row, which folds exact repeats
    map-side, then counts versions per id.
    """
    versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(id_column)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(id_column).alias("id"),
            F.col("rows").cast("bigint"),
            F.col("versions").cast("bigint"),
        )
    )


LAG_BUCKETS = ["negative", "under_1h", "1h_to_1d", "1d_to_7d", "7d_to_30d", "over_30d", "no_event_time"]


def late_arrivals(raw_transactions: DataFrame) -> DataFrame:
    """Rows per landing-lag bucket (landing time minus event time) and their share."""
    event = parse_event_time("date")
    lag = F.unix_micros(F.col("ingested_at")) - F.unix_micros(event)
    hour = 3_600_000_000
    day = 24 * hour
    bucket = (
        F.when(event.isNull(), "no_event_time")
        .when(lag < 0, "negative")
        .when(lag < hour, "under_1h")
        .when(lag < day, "1h_to_1d")
        .when(lag < 7 * day, "1d_to_7d")
        .when(lag < 30 * day, "7d_to_30d")
        .otherwise("over_30d")
    )
    counts = raw_transactions.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    # At most seven rows reach this window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("lag_bucket", "rows", (F.col("rows") / total).alias("share"))


def orphan_transactions(silver_tx: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Silver transactions whose customer_id is null or matches no silver customer exactly."""
    orphans = silver_tx.join(silver_customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        F.when(F.col("customer_id").isNull(), "null_customer").otherwise("unknown_customer").alias("reason"),
    )


def normalise_key(c: str):
    """Customer id compared loosely: white space trimmed, lower case."""
    return F.lower(strip_space(c))


def loose_ids(customers: DataFrame) -> DataFrame:
    """The smallest customer id of each loosely compared one: rows (_key, matched_customer_id)."""
    return customers.groupBy(normalise_key("customer_id").alias("_key")).agg(F.min("customer_id").alias("matched_customer_id"))


def customer_key_variants(silver_tx: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Orphan transactions whose customer id matches a customer after trim and lower-casing.

    The loose ids are stored first: a wholesale customer may write its id in one wrong way throughout.
    """
    orphans = silver_tx.where(F.col("customer_id").isNotNull()).join(
        silver_customers.select("customer_id"), "customer_id", "left_anti"
    )
    loose = stored(loose_ids(silver_customers), "loose-ids")
    return orphans.select("transaction_id", "customer_id", normalise_key("customer_id").alias("_key")).join(
        loose, "_key", "inner"
    ).select("transaction_id", "customer_id", "matched_customer_id")
