"""Store, check, publish: landing days reach consumers only when their quality is within limits.

Every landing day is stored first, as it came. Then its rows are held against rules; a day
in which too large a share of rows breaks one rule is not published. Of the other days, the
rows that break no rule are published and the rest are put in quarantine with the rules they
break. Each step notes the days it has done, so a stopped run goes on where it stopped, and
loading a day again, or after a correction at the source, replaces what it had published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.dates import parse_date_text
from buyerlens.plans.incremental import (
    by_day,
    days_to_load,
    landed_on,
    merge_first_arrivals,
    raw_table,
    read_silver_merge,
    with_batch_date,
    with_marks,
)
from buyerlens.sources.tables import job_dir
from buyerlens.sources.versioned import VersionedTable

#: Largest share of a day's rows that may break a rule.
LIMIT = 0.05


def transaction_rules() -> dict[str, Column]:
    """When a transaction breaks a rule, by the rule's name. Refunds are valid."""
    return {
        "customer_id_null": F.col("customer_id").isNull(),
        "date_null": F.col("date").isNull(),
        "date_unparsed": F.col("date").isNotNull() & parse_date_text("date").isNull(),
        "amount_null": F.col("amount").isNull(),
        "product_id_null": F.col("product_id").isNull(),
    }


def quality_report(batches: DataFrame, rules: Mapping[str, Column], limits: Mapping[str, float]) -> DataFrame:
    """For each landing day and rule: rows, rows that break it, and whether that is within the limit."""
    counts = batches.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(broken).alias(name) for name, broken in rules.items()]
    )
    limit = F.create_map(*[F.lit(x) for name in rules for x in (name, Decimal(str(limits.get(name, LIMIT))))])
    report = counts.unpivot(["batch_date", "rows"], list(rules), "rule", "rows_failed")
    return report.withColumn("within_limit", F.col("rows_failed") <= limit[F.col("rule")] * F.col("rows"))


def publish_transactions(
    spark: SparkSession,
    raw_tx: DataFrame,
    path: str,
    days: Sequence[dt.date] | None = None,
    rules: Mapping[str, Column] | None = None,
    limits: Mapping[str, float] | None = None,
) -> list[dt.date]:
    """Take landing days (default: all new or changed ones) through all three steps and return the days published.

    Published is one row per transaction id, the earliest that breaks no rule and landed on
    a day within the limits; a transaction held back on one day is published by a later valid
    delivery. ``limits`` gives the largest share of broken rows by rule; other rules have LIMIT.
    """
    rules, table = rules or transaction_rules(), VersionedTable(spark, f"{path}/batches")

    def missing(step: str) -> list[dt.date]:
        done = table.notes.get(step, {})
        return [dt.date.fromisoformat(d) for d, mark in sorted(table.notes["days"].items()) if done.get(d) != mark]

    def done(step: str, days: list[dt.date]) -> dict:
        marks = {str(d): table.notes["days"][str(d)] for d in days}
        return table.notes | {step: table.notes.get(step, {}) | marks}

    due = days_to_load(table, raw_tx, days)
    if due or not table.exists():
        stored = table.write(by_day(with_batch_date(raw_tx.where(landed_on(list(due))))), "stored", map(str, due))
        table.switch(table.with_days(stored), with_marks(table, due))

    broken = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    unchecked = missing("checked")
    if unchecked:
        names = [str(d) for d in unchecked]
        batches = table.read("stored", days=names)
        report = table.write(quality_report(batches, rules, limits or {}), "report", names)
        failed = {str(r[0]) for r in table.read(parts=[report]).where("not within_limit").select("batch_date").distinct().collect()}
        rejected = batches.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)
        quarantine = table.write(rejected.where(~_on(failed)), "quarantine", names)
        held_back = sorted(set(table.notes.get("held_back", [])) - set(names) | failed)
        table.switch(table.with_days(report, quarantine), done("checked", unchecked) | {"held_back": held_back})

    unpublished = missing("published")
    if unpublished or not VersionedTable(spark, f"{path}/published").exists():
        valid = table.read("stored").where(~_on(table.notes.get("held_back", [])) & (F.size(broken) == 0))
        merge_first_arrivals(spark, valid.drop("batch_date"), f"{path}/published", unpublished)
        table.switch(table.parts, done("published", unpublished))
    for kind in ("stored", "report", "quarantine"):
        table.compact(kind)
    return [d for d in unpublished if str(d) not in table.notes["held_back"]]


def _on(days: Sequence[str] | set[str]) -> Column:
    return F.col("batch_date").isin([F.lit(d).cast("date") for d in sorted(days)]) if days else F.lit(False)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return read_silver_merge(spark, f"{path}/published")


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, f"{path}/batches").read("report")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rows of published days that break a rule, with the names of the rules."""
    return VersionedTable(spark, f"{path}/batches").read("quarantine")


def transactions_audited_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published transactions of all landing days whose quality is within the limits."""
    path = job_dir(spark, "audited_transactions", data_dir)
    publish_transactions(spark, raw_table(spark, data_dir, "raw_transactions"), path)
    return read_published(spark, path)
