"""Quality, analytics and landing-line jobs over a raw data folder.

Each ``*_job`` takes ``(spark, data_dir)`` and returns a lazy DataFrame,
except where the job's purpose is to store tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import analytics, customers, products, quality, sketches
from buyerlens.operators.features import customers_without_purchases, first_purchase_latency, reference_date
from buyerlens.operators.features import reference_dates as reference_dates_of
from buyerlens.operators.refine import first_arrivals, first_arrivals_across_channels, latest_snapshots
from buyerlens.plans.medallion import (
    gold_features,
    silver_customers,
    silver_transactions,
    store,
)
from buyerlens.schemas import CUSTOMER_COLUMNS, CUSTOMERS_CONTRACT, TRANSACTION_COLUMNS, TRANSACTIONS_CONTRACT
from buyerlens.sources import lines as landing
from buyerlens.sources.tables import cut_lineage, job_dir, new_run_dir, raw_path, stored


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir, table))


def _stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers read back from storage.

    A deduplicated table keeps the partitioning of its window, and Spark then can't split
    a hot customer's transactions in a join with it; a stored table allows that.
    """
    return store(silver_customers(spark, data_dir), new_run_dir(spark, "silver_customers"))


def _stored_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(products.buyers_of_products(silver_transactions(spark, data_dir)), "product_buyers")


# -- data quality -------------------------------------------------------------------


def contract_check_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimal contract of each raw table as rows instead of an exception."""
    return quality.contract_report(spark, raw_path(data_dir, "raw_customers"), CUSTOMERS_CONTRACT).unionByName(
        quality.contract_report(spark, raw_path(data_dir, "raw_transactions"), TRANSACTIONS_CONTRACT)
    )


def duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after key deduplication for both raw tables."""
    return quality.duplicate_counts(_raw(spark, data_dir, "raw_customers"), ["customer_id"], "customers").unionByName(
        quality.duplicate_counts(_raw(spark, data_dir, "raw_transactions"), ["transaction_id"], "transactions")
    )


def value_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, range and format rule failures per raw table and rule."""
    return quality.customer_value_rules(_raw(spark, data_dir, "raw_customers")).unionByName(
        quality.transaction_value_rules(_raw(spark, data_dir, "raw_transactions"))
    )


def date_parse_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text that fails the date rule, with its frequency."""
    return quality.unparsed_dates(_raw(spark, data_dir, "raw_customers"), "signup_date", "customers").unionByName(
        quality.unparsed_dates(_raw(spark, data_dir, "raw_transactions"), "date", "transactions")
    )


def conflicting_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that arrive in several different versions."""
    return quality.conflicting_versions(
        _raw(spark, data_dir, "raw_customers"), "customer_id", CUSTOMER_COLUMNS, "customers"
    ).unionByName(
        quality.conflicting_versions(
            _raw(spark, data_dir, "raw_transactions"), "transaction_id", TRANSACTION_COLUMNS, "transactions"
        )
    )


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transactions land relative to their event time."""
    return quality.late_arrivals(_raw(spark, data_dir, "raw_transactions"))


def orphan_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions that match no silver customer."""
    return quality.orphan_transactions(silver_transactions(spark, data_dir), _stored_customers(spark, data_dir))


def customer_key_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan transactions whose customer id differs from a customer's only by case or white space."""
    return quality.customer_key_variants(silver_transactions(spark, data_dir), _stored_customers(spark, data_dir))


# -- features and dates -------------------------------------------------------------


def customers_without_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers with no matched transaction, with days since signup."""
    tx = silver_transactions(spark, data_dir)
    return customers_without_purchases(gold_features(spark, data_dir), reference_date(tx))


def reference_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold's reference date, the forecast date and the gap between them."""
    return reference_dates_of(silver_transactions(spark, data_dir), gold_features(spark, data_dir))


def first_purchase_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to first purchase per customer."""
    return first_purchase_latency(silver_customers(spark, data_dir), silver_transactions(spark, data_dir))


# -- revenue and customer analytics -------------------------------------------------


def monthly_revenue_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_region(silver_transactions(spark, data_dir), silver_customers(spark, data_dir))


def cohort_retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(silver_customers(spark, data_dir), silver_transactions(spark, data_dir))


def purchase_gap_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.purchase_gaps(silver_transactions(spark, data_dir))


def top_customers_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_customers_per_region(silver_transactions(spark, data_dir), silver_customers(spark, data_dir))


def new_vs_returning_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_vs_returning_monthly(silver_transactions(spark, data_dir))


def rolling_30_day_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_spend(silver_transactions(spark, data_dir), 30)


def product_revenue_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_revenue_ranking(silver_transactions(spark, data_dir))


def rfm_quintile_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rfm_quintiles(gold_features(spark, data_dir))


def region_as_of_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's region when it landed, and now."""
    regions = analytics.region_intervals(_raw(spark, data_dir, "raw_customers"))
    regions = store(regions, new_run_dir(spark, "region_intervals"))
    return analytics.region_as_of_arrival(first_arrivals(_raw(spark, data_dir, "raw_transactions")), regions)


# -- approximate reports ------------------------------------------------------------


def approx_distinct_buyers_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_buyers_monthly(silver_transactions(spark, data_dir))


def approx_spend_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_spend_percentiles(silver_transactions(spark, data_dir), _stored_customers(spark, data_dir))


def heavy_hitter_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(silver_transactions(spark, data_dir))


# -- terminal landing lines ---------------------------------------------------------


def store_landing_lines(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Classify every landing line once and store the outcome-partitioned table.

    Parsed rows and quarantined lines are two partitions of the same write,
    so the text is parsed once.
    """
    classified = landing.classify_lines(_raw(spark, data_dir, "raw_transaction_lines"))
    return store(classified.where(F.col("outcome") != landing.OUTCOME_HEADER), target, partition_by=["outcome"])


def transaction_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows from JSON and CSV landing lines; bad lines stored aside."""
    return landing.parsed_rows(store_landing_lines(spark, data_dir, new_run_dir(spark, "landing_lines")))


def transaction_lines_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that cannot become transaction rows, with a reason each."""
    return landing.quarantined(store_landing_lines(spark, data_dir, new_run_dir(spark, "landing_lines")))


def silver_transactions_all_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored silver transaction table from the feed and the terminal lines, first arrival winning."""
    parsed = landing.parsed_rows(landing.classify_lines(_raw(spark, data_dir, "raw_transaction_lines")))
    combined = first_arrivals_across_channels(_raw(spark, data_dir, "raw_transactions"), parsed)
    return store(combined, new_run_dir(spark, "silver_all_channels"))


def rfm_cell_migration_job(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Customers moving between RFM cells over the ``days`` days up to gold's reference date.

    Both silver tables are materialised once, since the two scoring passes and
    the reference date all read them.
    """
    used = ["transaction_id", "customer_id", "transaction_date", "amount"]
    tx = cut_lineage(silver_transactions(spark, data_dir).select(*used))
    register = cut_lineage(silver_customers(spark, data_dir))
    end = tx.agg(F.max("transaction_date")).first()[0]
    if end is None:
        raise ValueError("no dated transaction: the reference date is undefined")
    return analytics.rfm_cell_migration(register, tx, end - dt.timedelta(days=days), end)


def segment_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register segment changes between consecutive customer snapshots."""
    return analytics.segment_transitions(_raw(spark, data_dir, "raw_customers"))


def silver_customers_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every customer with its period of validity."""
    return store(customers.customer_history(_raw(spark, data_dir, "raw_customers")), new_run_dir(spark, "customer_history"))


def customer_identity_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which customer ids belong to one person, by shared email addresses."""
    raw = _raw(spark, data_dir, "raw_customers")
    addresses = store(customers.email_links(raw), new_run_dir(spark, "customer_addresses"))
    return store(customers.resolve_persons(raw, addresses), new_run_dir(spark, "persons"))


def monthly_churn_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers gained, won back and lost per month."""
    tx = silver_transactions(spark, data_dir)
    return customers.monthly_churn_flow(silver_customers(spark, data_dir), tx, reference_date(tx))


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customers buy, for cross-selling."""
    return products.product_affinity(_stored_buyers(spark, data_dir))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five products that each registered customer is most likely to want next."""
    bought = _stored_buyers(spark, data_dir)
    registered = bought.join(_stored_customers(spark, data_dir), "customer_id", "left_semi")
    found = products.recommend_products(registered, products.product_affinity(bought))
    return store(found, job_dir(spark, "product_recommendations", data_dir))


def person_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per person: profile and purchases over all customer ids and both sales channels."""
    persons = customer_identity_resolution_job(spark, data_dir)
    snapshots = stored(latest_snapshots(_raw(spark, data_dir, "raw_customers")), "latest_snapshots")
    sales = silver_transactions_all_channels_job(spark, data_dir)
    return store(customers.person_profiles(persons, snapshots, sales), job_dir(spark, "person_profile", data_dir))


def monthly_revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue when it closed and now, with late and corrected transactions."""
    return analytics.revenue_restatement(_raw(spark, data_dir, "raw_transactions"))
