"""The customer register over time and across ids: versions, persons, activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import days_between, month_start, parse_date_text, strip_space
from buyerlens.operators.components import connected_components
from buyerlens.operators.features import exact_decimal
from buyerlens.operators.quality import loose_ids, normalise_key
from buyerlens.sources.tables import stored

VERSIONED = ["name", "email", "signup_date", "region", "segment"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per version of a customer, with the period in which it held.

    A snapshot opens a version when any of its fields differs from the snapshot before
    it, so returning to earlier values is a version too. Snapshots that share id and
    landing time are copies. The windows run per customer over its few snapshots.
    """
    snapshots = raw_customers.select("customer_id", "ingested_at", *VERSIONED).dropDuplicates(["customer_id", "ingested_at"])
    in_order = Window.partitionBy("customer_id").orderBy("ingested_at")
    fields = F.struct(*VERSIONED)
    # The struct before the first snapshot is null, which no struct equals.
    opened = snapshots.withColumn("_opens", ~fields.eqNullSafe(F.lag(fields).over(in_order))).where("_opens")
    return opened.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        "name",
        "email",
        parse_date_text("signup_date").alias("signup_date"),
        "region",
        "segment",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        F.lead("ingested_at").over(in_order).isNull().alias("is_current"),
    )


def email_links(raw_customers: DataFrame) -> DataFrame:
    """Rows (customer_id, email): every address a customer id ever had, trimmed and in lower case; blank ones left out."""
    email = F.lower(strip_space("email"))
    return raw_customers.select("customer_id", email.alias("email")).where("email <> ''").distinct()


def resolve_persons(customer_ids: DataFrame, addresses: DataFrame) -> DataFrame:
    """The person behind each customer id: ids that share an address, over any number of steps, are one.

    ``addresses`` holds rows (customer_id, email). Each id is linked to the smallest id
    with the same address instead of to all of them, so an address that very many ids
    share adds one link an id. A person goes by its smallest customer id.
    """
    smallest = stored(addresses.groupBy("email").agg(F.min("customer_id").alias("b")), "addresses")
    links = addresses.join(smallest, "email").select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links).withColumnRenamed("node", "customer_id")
    persons = customer_ids.select("customer_id").distinct().join(found, "customer_id", "left")
    persons = stored(persons.select("customer_id", F.coalesce("component", "customer_id").alias("person_id")), "persons")
    sizes = stored(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person-sizes")
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "ids")


def person_profiles(persons: DataFrame, snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per person: profile, and purchases over all ids of the person.

    ``persons`` maps each customer id to its ``person_id``, and ``snapshots`` holds each id's
    latest register row. The profile is that of the person's latest snapshot, nulls included;
    the signup date is the earliest of all ids. A sale belongs to the registered id that its
    own equals or, failing that, equals without regard to case and outer white space. Sales
    fold to one row per id as written before they meet the register, so a wholesale
    customer's are not moved.
    """
    amount = exact_decimal("amount")
    written = sales.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last"),
        F.count(F.lit(1)).alias("sales"),
        F.count("amount").alias("amounts"),
        F.sum(amount).alias("total"),
        F.sum(F.when(amount.isNull(), F.col("amount"))).alias("unusual"),
    )
    registered = snapshots.select("customer_id", F.col("customer_id").alias("exact"))
    matched = (
        written.join(registered, "customer_id", "left")
        .withColumn("_key", normalise_key("customer_id"))
        .join(loose_ids(snapshots), "_key", "left")
        .select(F.coalesce("exact", "matched_customer_id").alias("customer_id"), "last", "sales", "amounts", "total", "unusual")
    )
    owners = persons.select("customer_id", "person_id")
    total = F.coalesce(F.sum("total").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("unusual"), F.lit(0.0))
    bought = matched.join(owners, "customer_id").groupBy("person_id").agg(
        F.max("last").alias("last_purchase_date"),
        F.sum("sales").alias("frequency"),
        F.try_divide(total, F.sum("amounts")).alias("monetary_value"),
    )
    # The latest snapshot comes first, of several the one with the smallest id.
    order = F.struct(-F.unix_micros("updated_at"), F.col("customer_id"))
    profiles = snapshots.join(owners, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.min_by(F.struct("name", "email", "region", "segment"), order).alias("latest"),
        F.min("signup_date").alias("signup_date"),
    )
    as_of = sales.agg(F.max("transaction_date")).scalar()
    return profiles.join(bought, "person_id", "left").select(
        "person_id",
        "ids",
        "latest.*",
        "signup_date",
        "last_purchase_date",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary_value", F.lit(0.0)).alias("monetary_value"),
        days_between(F.coalesce("last_purchase_date", "signup_date"), as_of).alias("recency"),
    )


def erase_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows without the names and emails of the customers in ``erased``; the added column ``erased`` marks them."""
    listed = erased.select("customer_id", F.lit(True).alias("_listed"))
    gone = F.col("_listed").isNotNull()
    kept = [F.when(~gone, F.col(c)).alias(c) if c in ("name", "email") else F.col(c) for c in rows.columns]
    return rows.join(listed, "customer_id", "left").select(*kept, gone.alias("erased"))


def monthly_churn_flow(silver_customers: DataFrame, silver_tx: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Active customers at the start of each month, and those gained, won back and lost in it.

    A customer is active for ``days`` days after a purchase and lapses on the day after,
    unless that lies beyond ``as_of``. Purchases fold to one row per customer and day
    before they meet the register, so a heavy buyer has at most one row a day.
    """
    bought = silver_tx.where(F.col("transaction_date").isNotNull()).select("customer_id", F.col("transaction_date").alias("day"))
    bought = bought.distinct().join(silver_customers.select("customer_id"), "customer_id", "left_semi")
    in_order = Window.partitionBy("customer_id").orderBy("day")
    before, after = F.lag("day").over(in_order), F.lead("day").over(in_order)
    purchases = bought.select(
        "day",
        F.date_add("day", days + 1).alias("lapse_day"),
        before.isNull().alias("is_new"),
        (F.datediff("day", before) > days).alias("returns"),
        (after.isNull() | (F.datediff(after, "day") > days)).alias("pauses"),
    )
    event = (
        F.when(F.col("is_new"), F.struct(F.col("day"), F.lit("new").alias("kind"))),
        F.when(F.col("returns"), F.struct(F.col("day"), F.lit("won back").alias("kind"))),
        F.when(F.col("pauses"), F.struct(F.col("lapse_day").alias("day"), F.lit("lapsed").alias("kind"))),
    )
    events = purchases.select(F.explode(F.array_compact(F.array(*event))).alias("e")).select("e.day", "e.kind")
    monthly = events.where(F.col("day") <= as_of).groupBy(month_start("day").alias("month")).agg(
        F.count_if(F.col("kind") == "new").alias("new_customers"),
        F.count_if(F.col("kind") == "won back").alias("won_back"),
        F.count_if(F.col("kind") == "lapsed").alias("lapsed"),
    )
    # One row per calendar month reaches this window.
    earlier = Window.partitionBy().orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("new_customers") + F.col("won_back") - F.col("lapsed")
    opening = monthly.withColumn("opening_active", F.coalesce(F.sum(change).over(earlier), F.lit(0)))
    return opening.select(
        "month",
        "opening_active",
        "new_customers",
        "won_back",
        "lapsed",
        F.when(F.col("opening_active") != 0, F.col("lapsed") / F.col("opening_active")).alias("churn_rate"),
    )
