"""Customer and revenue analytics over the silver and gold tables.

Transactions are aggregated to the grain the answer needs (customer and
month, customer and day, customer) before they meet the customer table, so a
wholesale buyer with a large share of the feed shrinks to a few rows per map
task before any shuffle and joins stay one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import days_between, month_start, parse_date_text, utc_day
from buyerlens.operators.features import beyond_decimal, customer_features, exact_decimal, exact_sum
from buyerlens.operators.ranking import order_statistic_cutoffs, prefix_sums, score_by_quantile
from buyerlens.sources.tables import cut_lineage


def _dated(silver_tx: DataFrame) -> DataFrame:
    return silver_tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def _revenue(col: str = "amount") -> Column:
    """Sum of non-null amounts; null when all are null."""
    return F.sum(col)


def monthly_revenue_by_region(silver_tx: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Revenue, transactions and buyers per calendar month and customer region."""
    per_customer_month = (
        _dated(silver_tx)
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), _revenue().alias("revenue"))
    )
    joined = per_customer_month.join(silver_customers.select("customer_id", "region"), "customer_id", "inner")
    return joined.groupBy("month", "region").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )


def cohort_retention(silver_customers: DataFrame, silver_tx: DataFrame) -> DataFrame:
    """Share of each signup-month cohort buying in each later calendar month."""
    cohorts = silver_customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        _dated(silver_tx).select("customer_id", month_start("transaction_date").alias("month")).distinct()
    )
    offsets = (
        active_months.join(cohorts, "customer_id", "inner")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint"),
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def purchase_gaps(silver_tx: DataFrame) -> DataFrame:
    """Gaps in days between consecutive distinct purchase days per customer.

    Days are made distinct first, so the window sees at most one row per
    customer and calendar day, however many purchases a customer makes.
    """
    days = _dated(silver_tx).select("customer_id", "transaction_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("gap", days_between(F.lag("transaction_date").over(w), "transaction_date"))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.count("gap").alias("gaps"),
            F.avg("gap").alias("mean_gap_days"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            F.col("purchase_days").cast("bigint"),
            F.col("gaps").cast("bigint"),
            "mean_gap_days",
            F.col("min_gap_days").cast("int"),
            F.col("max_gap_days").cast("int"),
        )
    )


def top_customers_per_region(silver_tx: DataFrame, silver_customers: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending customers of each region, ties to the smaller id.

    Spark keeps only the top k per region in each map task before the shuffle,
    so a region with many customers does not gather them all in one task.
    """
    spend = (
        silver_tx.where(F.col("amount").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exact_sum("amount").alias("total_spend"))
    )
    joined = spend.join(silver_customers.select("customer_id", "region"), "customer_id", "inner")
    w = Window.partitionBy("region").orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int"), "customer_id", "total_spend")
    )


def new_vs_returning_monthly(silver_tx: DataFrame) -> DataFrame:
    """Per month: first-time versus returning buyers and their revenue."""
    per_month = (
        _dated(silver_tx)
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    first = per_month.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    tagged = per_month.join(first, "customer_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    return tagged.groupBy("month").agg(
        F.count_if("is_new").cast("bigint").alias("new_buyers"),
        F.count_if(~F.col("is_new")).cast("bigint").alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0.0)).alias("returning_revenue"),
    )


def rolling_spend(silver_tx: DataFrame, days: int = 30) -> DataFrame:
    """For each dated purchase, the customer's spend and count over the ``days`` days ending that day.

    Purchases are first summed per customer and day; the range window then runs
    over at most one row per customer-day, and the daily totals are joined back
    on (customer_id, transaction_date). A hot customer is spread over its days,
    and a hot customer-day is split by adaptive skew-join handling.
    """
    dated = _dated(silver_tx)
    daily = dated.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"), F.count("amount").alias("n_amount")
    )
    day_no = F.unix_date("transaction_date")
    w = Window.partitionBy("customer_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "customer_id",
        "transaction_date",
        F.sum("n").over(w).alias("transactions_30d"),
        F.sum("spend").over(w).alias("_spend"),
        F.sum("n_amount").over(w).alias("_n_amount"),
    ).select(
        "customer_id",
        "transaction_date",
        F.col("transactions_30d").cast("bigint"),
        F.when(F.col("_n_amount") > 0, F.col("_spend")).alias("spend_30d"),
    )
    return dated.select("transaction_id", "customer_id", "transaction_date").join(
        rolled, ["customer_id", "transaction_date"], "inner"
    ).select("transaction_id", "customer_id", "transaction_date", "transactions_30d", "spend_30d")


def product_revenue_ranking(silver_tx: DataFrame) -> DataFrame:
    """Revenue, volume and buyers per product, dense-ranked by revenue (nulls last).

    A product's dense rank is one plus the number of distinct revenue values
    above its own, found with distributed prefix sums over the distinct
    revenues rather than a single-task window.
    """
    per_product_buyer = silver_tx.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact_decimal("amount")).alias("revenue"),
        F.sum("amount").alias("rough_revenue"),
        beyond_decimal("amount").alias("beyond"),
    )
    per_product = per_product_buyer.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count("customer_id").cast("bigint").alias("buyers"),
        F.when(F.sum("beyond") > 0, F.sum("rough_revenue")).otherwise(F.sum("revenue").cast("double")).alias("revenue"),
    )
    levels = (
        per_product.where(F.col("revenue").isNotNull())
        .select((-F.col("revenue")).alias("_neg_revenue"))
        .distinct()
        .withColumn("_one", F.lit(1))
    )
    ranked = prefix_sums(levels, ["_neg_revenue"], ["_one"]).select(
        (-F.col("_neg_revenue")).alias("revenue"), (F.col("_one_below") + 1).alias("_rank")
    )
    distinct_levels = levels.agg(F.count(F.lit(1))).scalar()
    return per_product.join(ranked, "revenue", "left").select(
        "product_id",
        "transactions",
        "buyers",
        "revenue",
        F.coalesce("_rank", distinct_levels + 1).cast("int").alias("revenue_rank"),
    )


def rfm_quintiles(gold: DataFrame) -> DataFrame:
    """Scores 1 to 5 on recency (fewer days is better), frequency and monetary value.

    A value scores 1 + floor(5 * below / n), where below counts non-null values
    strictly below it; ties share a score. Only four exact order statistics per
    column are needed, computed with one distributed prefix-sum pass.
    """
    fractions = [0.2, 0.4, 0.6, 0.8]
    # Materialised once: the three histograms and the scoring pass read it.
    scored = cut_lineage(
        gold.select("customer_id", "recency", "frequency", "monetary_value", (-F.col("recency")).alias("_neg_recency"))
    )
    cuts = order_statistic_cutoffs(scored, ["_neg_recency", "frequency", "monetary_value"], fractions)
    r_cut, f_cut, m_cut = cuts["_neg_recency"], cuts["frequency"], cuts["monetary_value"]
    out = scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary_value",
        score_by_quantile(F.col("_neg_recency"), r_cut).alias("r_score"),
        score_by_quantile(F.col("frequency"), f_cut).alias("f_score"),
        score_by_quantile(F.col("monetary_value"), m_cut).alias("m_score"),
    )
    return out.withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def churn_rate_by_region_cohort(labelled: DataFrame) -> DataFrame:
    """Churn rate per (region, signup year), per region, and overall.

    ``labelled`` carries region, signup_date and churn per gold customer.
    """
    base = labelled.select("region", F.year("signup_date").alias("signup_year"), "churn")
    cube = base.rollup("region", "signup_year").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("churn") == 1).cast("bigint").alias("churned"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return cube.select(
        level.cast("int").alias("level"),
        "region",
        F.col("signup_year").cast("int"),
        "customers",
        "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
    )


def region_intervals(raw_customers: DataFrame) -> DataFrame:
    """Each customer's region over time: rows (customer_id, valid_from, valid_to, region, region_now).

    A snapshot holds until the customer's next one. An interval without ``valid_from``
    and region covers the time before the first, so every instant lies in exactly one
    interval. Snapshots sharing id and landing time are copies and fold to one row.
    """
    versions = raw_customers.groupBy("customer_id", "ingested_at").agg(F.min("region").alias("region"))
    in_order = Window.partitionBy("customer_id").orderBy("ingested_at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = versions.select(
        "customer_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        "region",
        F.last("region").over(whole).alias("region_now"),
        (F.row_number().over(in_order) == 1).alias("first"),
    )
    own = F.struct("valid_from", "valid_to", "region")
    nothing = F.struct(
        F.lit(None).cast("timestamp").alias("valid_from"), F.col("valid_from").alias("valid_to"), F.lit(None).cast("string").alias("region")
    )
    spans = F.when(F.col("first"), F.array(nothing, own)).otherwise(F.array(own))
    return known.select("customer_id", "region_now", F.explode(spans).alias("s")).select(
        "customer_id", "s.valid_from", "s.valid_to", "s.region", "region_now"
    )


def region_as_of_arrival(first_arrivals: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each transaction with its customer's region as known when it landed, and now.

    An as-of join with ``region_intervals``: a transaction falls in one interval of its
    customer, or has no such customer. Read the intervals from storage, so that Spark
    can split a hot customer's transactions.
    """
    tx = first_arrivals.where(F.col("customer_id").isNotNull()).select(
        "transaction_id", "customer_id", F.col("ingested_at").alias("arrived_at")
    )
    at = F.col("arrived_at")
    within = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return tx.join(intervals.withColumnRenamed("customer_id", "known_id"), (F.col("customer_id") == F.col("known_id")) & within, "left").select(
        "transaction_id",
        "customer_id",
        F.col("region").alias("region_at_arrival"),
        F.col("valid_from").isNotNull().alias("known_at_arrival"),
        "region_now",
    )


def value_by_segment(labelled: DataFrame, segments: DataFrame, values: DataFrame) -> DataFrame:
    """Churn and expected value per customer segment.

    ``labelled`` has one row per customer with its churn label, ``segments``
    the customer's current segment, ``values`` the expected 90-day value of the
    customers the value models cover. Segments are taken as stored; a missing
    segment is its own group. One row per segment: customers, churned,
    churn_rate, valued_customers, total_value and mean_value (over valued
    customers; null when there are none).
    """
    rows = (
        labelled.select("customer_id", "churn")
        .join(segments.select("customer_id", "segment"), "customer_id", "left")
        .join(values.select("customer_id", "lifetime_value"), "customer_id", "left")
    )
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("churn") == 1).cast("bigint").alias("churned"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_rate"),
        F.count("lifetime_value").cast("bigint").alias("valued_customers"),
        F.sum("lifetime_value").alias("total_value"),
        F.avg("lifetime_value").alias("mean_value"),
    )


def rfm_cells_as_of(silver_customers: DataFrame, silver_tx: DataFrame, as_of) -> DataFrame:
    """Each customer's RFM cell as it stood on ``as_of``.

    Only transactions dated on or before ``as_of`` count, and only customers
    whose signup date is known and not after ``as_of`` are scored.
    """
    ref = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    customers = silver_customers.where(F.col("signup_date") <= ref)
    tx = silver_tx.where(F.col("transaction_date") <= ref)
    return rfm_quintiles(customer_features(customers, tx, ref)).select("customer_id", "rfm_cell")


def rfm_cell_migration(silver_customers: DataFrame, silver_tx: DataFrame, start, end) -> DataFrame:
    """Customers counted by RFM cell on ``start`` and on ``end``.

    ``from_cell`` is null for customers not yet scored on ``start`` (signed up
    later). One row per (from_cell, to_cell) pair that occurs.
    """
    before = rfm_cells_as_of(silver_customers, silver_tx, start).withColumnRenamed("rfm_cell", "from_cell")
    after = rfm_cells_as_of(silver_customers, silver_tx, end).withColumnRenamed("rfm_cell", "to_cell")
    return (
        after.join(before, "customer_id", "left")
        .groupBy("from_cell", "to_cell")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def segment_transitions(raw_customers: DataFrame) -> DataFrame:
    """Segment changes between consecutive snapshots of each customer.

    Snapshots sharing customer and landing time are copies and count once.
    One row per (from_segment, to_segment) with the number of changes and of
    distinct customers making them; a null segment is a value of its own, and
    snapshots that keep the segment are not changes. The window runs per
    customer over its few snapshot versions.
    """
    versions = raw_customers.groupBy("customer_id", "ingested_at").agg(F.min("segment").alias("segment"))
    w = Window.partitionBy("customer_id").orderBy("ingested_at")
    steps = versions.select(
        "customer_id",
        F.lag("segment").over(w).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        (F.row_number().over(w) > 1).alias("_has_previous"),
    )
    changes = steps.where(F.col("_has_previous") & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return changes.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
    )


def revenue_restatement(raw_transactions: DataFrame) -> DataFrame:
    """How far each month's revenue has moved since the month closed.

    Each landed row of a transaction id is a version, valid until the next one lands, and
    belongs to the month of its date. A month closes when the next one begins. Compared are
    the versions at the close and those now: their number, revenue, ids that came late
    and ids whose amount has changed.
    """
    landed = Window.partitionBy("transaction_id").orderBy("ingested_at")
    versions = raw_transactions.dropDuplicates(["transaction_id", "ingested_at"]).select(
        "transaction_id",
        "amount",
        month_start(parse_date_text("date")).alias("month"),
        utc_day("ingested_at").alias("from_day"),
        utc_day(F.lead("ingested_at").over(landed)).alias("next_day"),
    )
    closed = F.add_months("month", 1)
    flags = versions.where(F.col("month").isNotNull()).select(
        "*",
        ((F.col("from_day") < closed) & (F.col("next_day").isNull() | (F.col("next_day") >= closed))).alias("at_close"),
        F.col("next_day").isNull().alias("now"),
    )
    # An id has at most one version in a month at either time.
    ids = flags.where("at_close or now").groupBy("transaction_id", "month").agg(
        F.max("at_close").alias("at_close"),
        F.max("now").alias("now"),
        F.max(F.when(F.col("at_close"), F.col("amount"))).alias("amount_at_close"),
        F.max(F.when(F.col("now"), F.col("amount"))).alias("amount_now"),
    )
    both = F.col("at_close") & F.col("now")
    return ids.groupBy("month").agg(
        F.count_if("at_close").alias("transactions_at_close"),
        F.coalesce(exact_sum("amount_at_close"), F.lit(0.0)).alias("revenue_at_close"),
        F.count_if("now").alias("transactions_now"),
        F.coalesce(exact_sum("amount_now"), F.lit(0.0)).alias("revenue_now"),
        F.count_if(F.col("now") & ~F.col("at_close")).alias("late_transactions"),
        F.count_if(both & ~F.col("amount_at_close").eqNullSafe(F.col("amount_now"))).alias("corrected_transactions"),
    )
