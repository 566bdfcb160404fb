"""Churn labelling, stratified split, class weighting, boosted trees and metrics.

The label describes present inactivity: more than ``days`` days since the last
purchase (or since signup for non-buyers) at gold's reference date.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.operators.features import exact_mean
from buyerlens.operators.ranking import exact_auc, exact_auc_by_column

FEATURES = ["frequency", "monetary_value"]
CHURN_DAYS = 90


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of the churn classifier."""

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42


def churned(days: int = CHURN_DAYS) -> Column:
    """1 for customers whose last purchase lies more than ``days`` days back, else 0."""
    return F.when(F.col("recency") > days, 1).otherwise(0).cast("int")


def churn_labels(gold: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """1 when recency exceeds ``days``, else 0; a null recency gives 0."""
    return gold.select(
        "customer_id",
        "recency",
        churned(days).alias("churn"),
    )


def labelled_features(gold: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Gold rows with the churn label next to the model features."""
    return gold.select(
        "customer_id",
        "region",
        "signup_date",
        "recency",
        "frequency",
        "monetary_value",
        churned(days).alias("churn"),
    )


def stratified_split(labelled: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded split keeping class proportions exactly.

    Within each churn class of n rows, exactly floor(test_fraction * n + 0.5)
    rows are 'test': those first in the order of (hash(seed, customer_id),
    customer_id). The hash makes the choice depend only on the seed and the
    id, of which no two rows of a class share one.

    A histogram of the hashes' first 16 bits tells in which bucket a class's last
    test row lies. Only that bucket is sorted; all other rows are compared with
    the row found. ``labelled`` is read three times, so read it from storage.
    """
    hashed = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = labelled.select("churn", "customer_id", hashed.alias("h"), F.shiftright(hashed, 48).alias("bucket"))
    sizes: dict[int, list[tuple[int, int]]] = {}
    # At most 65,536 rows a class reach the driver.
    for r in keyed.groupBy("churn", "bucket").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes.setdefault(r.churn, []).append((r.bucket, r.n))
    in_test = F.lit(False)
    for churn, buckets in sizes.items():
        room = math.floor(test_fraction * sum(n for _, n in buckets) + 0.5)
        if not room:
            continue
        for bucket, n in sorted(buckets):
            if room <= n:
                break
            room -= n
        boundary = keyed.where((F.col("churn") == churn) & (F.col("bucket") == bucket))
        last = boundary.orderBy("h", "customer_id").offset(room - 1).limit(1).first()
        first_ones = (hashed < last.h) | ((hashed == last.h) & (F.col("customer_id") <= last.customer_id))
        in_test = in_test | ((F.col("churn") == churn) & first_ones)
    return labelled.select("*", F.when(in_test, "test").otherwise("train").alias("split"))


def class_weights(split_rows: DataFrame) -> DataFrame:
    """Training-row class counts and the weight of churned rows (negatives / positives)."""
    train = split_rows.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col("churn") == 0).cast("bigint").alias("negatives"),
        F.count_if(F.col("churn") == 1).cast("bigint").alias("positives"),
    )
    return counts.select(
        "negatives",
        "positives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("positive_weight"),
    )


def with_weights(train: DataFrame, positive_weight: float) -> DataFrame:
    return train.withColumn("weight", F.when(F.col("churn") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))


def fit_churn_model(train: DataFrame, positive_weight: float | None, params: BoostingParams = BoostingParams()) -> PipelineModel:
    """Class-weighted gradient-boosted trees (logistic loss) on frequency and monetary value.

    Raises ValueError unless both classes are present among the training rows.
    """
    if positive_weight is None:
        raise ValueError("churn training rows hold no churned customer; both classes are needed")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="churn",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
        lossType="logistic",
    )
    data = with_weights(train, positive_weight).select(*FEATURES, "churn", "weight")
    return Pipeline(stages=[assembler, gbt]).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add churn_probability (probability of class 1) and prediction (probability > 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array("probability").getItem(1)
    return scored.withColumn("churn_probability", prob).withColumn(
        "prediction", (F.col("churn_probability") > 0.5).cast("int")
    ).drop("features", "rawPrediction", "probability")


def weighted_log_loss(scored: DataFrame, positive_weight: float) -> DataFrame:
    """Weighted mean log loss of the scores, and that of the constant weighted base rate."""
    eps = 1e-15
    w = F.when(F.col("churn") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("churn") * F.log(p) + (1 - F.col("churn")) * F.log(1 - p))
    sums = scored.agg(
        F.sum(w * loss).alias("wl"), F.sum(w).alias("w"), F.sum(w * F.col("churn")).alias("wp")
    )
    base = F.col("wp") / F.col("w")
    base_loss = -(base * F.log(base) + (1 - base) * F.log(1 - base))
    return sums.select((F.col("wl") / F.col("w")).alias("log_loss"), base_loss.alias("base_rate_log_loss"))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, exact ROC AUC (ties half) and F1 of churn predictions; one row."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("churn")).alias("correct"),
        F.count_if((F.col("prediction") == 1) & (F.col("churn") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("churn") == 0)).alias("fp"),
        F.count_if((F.col("prediction") == 0) & (F.col("churn") == 1)).alias("fn"),
    )
    auc = exact_auc(scored, "churn_probability", "churn", higher_is_positive=True).select("auc").scalar()
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.select(
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        auc.alias("roc_auc"),
        F.when(f1_den > 0, 2 * F.col("tp") / f1_den).alias("f1"),
    )


def auc_by_feature(labelled: DataFrame) -> DataFrame:
    """Exact AUC of each feature alone: P(churned value < active value) + half the ties."""
    return exact_auc_by_column(labelled, FEATURES, "churn", higher_is_positive=False)


def early_warning_rows(silver_customers: DataFrame, silver_tx: DataFrame, as_of: dt.date, days: int = CHURN_DAYS) -> DataFrame:
    """Active customers of three periods, with features up to each cutoff and whether they then stopped buying.

    ``train`` looks from two spans of ``days`` before ``as_of``, ``test`` from one and
    ``current`` from ``as_of`` itself, where ``churn`` is still unknown. Every
    transaction is set against the three cutoffs and folded per customer in one pass.
    """
    cutoffs = [("train", as_of - dt.timedelta(2 * days)), ("test", as_of - dt.timedelta(days)), ("current", as_of)]
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.lit(day).alias("cutoff")) for name, day in cutoffs])
    dated = silver_tx.where(F.col("transaction_date").isNotNull()).select(
        "customer_id", "transaction_date", "amount", F.inline(periods)
    )
    past = F.col("transaction_date") <= F.col("cutoff")
    ahead = ~past & (F.datediff("transaction_date", "cutoff") <= days)
    known = dated.withColumn("past_amount", F.when(past, F.col("amount")))
    folded = known.groupBy("customer_id", "period", "cutoff").agg(
        F.max(F.when(past, F.col("transaction_date"))).alias("last"),
        F.count_if(past).alias("frequency"),
        F.coalesce(exact_mean("past_amount"), F.lit(0.0)).alias("monetary_value"),
        F.count_if(ahead).alias("ahead"),
    )
    active = folded.withColumn("recency", F.datediff("cutoff", "last")).where(F.col("recency") <= days)
    stopped = F.when(F.col("period") != "current", (F.col("ahead") == 0).cast("int"))
    return active.join(silver_customers.select("customer_id"), "customer_id", "left_semi").select(
        "period", "customer_id", "cutoff", "recency", "frequency", "monetary_value", stopped.alias("churn")
    )


def fit_early_warning(train: DataFrame) -> PipelineModel:
    """Logistic regression on recency, frequency and monetary value, the last two on a log scale.

    Amounts are held to a finite range first, so unusual ones can't spoil the fit.
    Raises ValueError unless both classes are present.
    """
    classes = {r[0] for r in train.select("churn").distinct().collect()}
    if classes != {0, 1}:
        raise ValueError(f"early-warning training rows need active and churned customers; found classes {sorted(classes)}")
    scales = SQLTransformer(
        statement="SELECT *, ln(frequency + 1) AS log_frequency, signum(held) * ln(abs(held) + 1) AS log_value "
        "FROM (SELECT *, greatest(least(monetary_value, 1e300D), -1e300D) AS held FROM __THIS__)"
    )
    assembler = VectorAssembler(inputCols=["recency", "log_frequency", "log_value"], outputCol="features")
    return Pipeline(stages=[scales, assembler, LogisticRegression(labelCol="churn")]).fit(train)
