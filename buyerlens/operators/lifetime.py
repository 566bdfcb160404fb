"""Purchase forecasting (BG/NBD), spend (Gamma-Gamma) and customer value.

The model inputs are one row per customer and stay distributed: fits run
one aggregation per step (see ``fitting``), forecasts are column expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.functions import bgnbd
from buyerlens.functions.dates import days_between
from buyerlens.operators.features import forecast_date
from buyerlens.operators.fitting import FitResult, MeanLikelihoods, minimise_means, parameter_points
from buyerlens.sources.tables import cut_lineage

# Published example parameters of the BG/NBD model, used as defaults: r, alpha, a, b.
DEFAULT_BGNBD_PARAMS = (0.243, 4.414, 0.793, 2.426)
# Default Gamma-Gamma parameters: p, q, v.
DEFAULT_GAMMA_GAMMA_PARAMS = (2.0, 3.0, 20.0)
FORECAST_HORIZON_DAYS = 90
BGNBD_PENALIZER = 0.1


def with_lifetime(gold: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Gold with each customer's age at the last purchase and age today.

    ``T`` runs from signup to the forecast date (the latest last purchase in
    gold unless ``as_of`` is given). ``lifetimes_recency`` runs from signup to
    the last purchase, and is 0 for customers who never bought. Signup acts as
    purchase zero, so nothing is subtracted from the count.
    """
    ref = as_of if as_of is not None else forecast_date(gold)
    return gold.select(
        "*",
        F.when(F.col("frequency") == 0, F.lit(0))
        .otherwise(days_between("signup_date", "last_purchase_date"))
        .cast("int")
        .alias("lifetimes_recency"),
        days_between("signup_date", ref).alias("T"),
    )


def lifetime_inputs(gold: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Purchase count and both ages of every gold customer."""
    return with_lifetime(gold, as_of).select("customer_id", "frequency", "lifetimes_recency", "T")


def valid_lifetime() -> Column:
    """Whether both ages are known, not negative and in order."""
    return (
        F.col("T").isNotNull()
        & F.col("lifetimes_recency").isNotNull()
        & (F.col("T") >= 0)
        & (F.col("lifetimes_recency") >= 0)
        & (F.col("lifetimes_recency") <= F.col("T"))
    )


def lifetime_summary(gold: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The BG/NBD input: customers whose ages are known and not negative."""
    inputs = lifetime_inputs(gold, as_of)
    return inputs.where(valid_lifetime())


def invalid_lifetime_count(gold: DataFrame) -> DataFrame:
    """Gold rows and how many the forecast must reject."""
    inputs = lifetime_inputs(gold)
    return inputs.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_in"),
        F.count_if(~F.coalesce(valid_lifetime(), F.lit(False))).cast("bigint").alias("invalid"),
    )


def _xtT(df: DataFrame, unit: Column | float = 1.0):
    u = unit if isinstance(unit, Column) else F.lit(float(unit))
    return (
        F.col("frequency"),
        F.col("lifetimes_recency").cast("double") / u,
        F.col("T").cast("double") / u,
    )


def bgnbd_log_likelihood_total(summary: DataFrame, params: Sequence[float] = DEFAULT_BGNBD_PARAMS) -> DataFrame:
    """Total and mean BG/NBD log-likelihood of the lifetime inputs at given parameters (days)."""
    x, tx, T = _xtT(summary)
    rows = bgnbd.with_param_columns(
        summary.select(x.alias("x"), tx.alias("tx"), T.alias("T")), bgnbd.BGNBD_PARAM_NAMES, params
    )
    ll = bgnbd.bgnbd_log_likelihood_frame(rows)
    return ll.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("ll").alias("log_likelihood")).select(
        "customers", "log_likelihood", (F.col("log_likelihood") / F.col("customers")).alias("mean_log_likelihood")
    )


@dataclass
class BgnbdFit:
    r: float
    alpha: float
    a: float
    b: float
    penalizer: float
    customers: int
    objective: float
    converged: bool

    @property
    def params(self) -> tuple[float, float, float, float]:
        return (self.r, self.alpha, self.a, self.b)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.r, self.alpha, self.a, self.b, self.penalizer, self.customers, self.objective, self.converged)],
            "r double, alpha double, a double, b double, penalizer double, customers bigint, "
            "objective double, converged boolean",
        )


def _history_likelihoods(rows: DataFrame, scale: float, customers: int) -> MeanLikelihoods:
    """Mean BG/NBD log-likelihoods of purchase histories, ages in units of ``scale`` days; one row a task is returned."""

    def means(thetas: Sequence[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(thetas))
            for batch in batches:
                x, tx, T, weight = (np.asarray(column.cast(pa.float64())) for column in batch.columns)
                total += bgnbd.bgnbd_log_likelihood_sums(thetas, x, tx / scale, T / scale, weight)
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        found = rows.select("frequency", "lifetimes_recency", "T", "customers").mapInArrow(add, "sums array<double>")
        return np.sum([r.sums for r in found.collect()], axis=0) / customers

    return means


def fit_bgnbd(summary: DataFrame, penalizer: float = BGNBD_PENALIZER, start=(1.0, 1.0, 1.0, 1.0)) -> BgnbdFit:
    """Penalised maximum-likelihood BG/NBD fit.

    Ages are measured in units of m = max(T) while fitting, and the penalty
    applies to (r, alpha / m, a, b); alpha is reported back in days.
    """
    # Ages are whole days, so customers of equal history come together in one row.
    rows = cut_lineage(
        summary.groupBy("frequency", "lifetimes_recency", "T")
        .agg(F.count(F.lit(1)).alias("customers"))
        .repartition(summary.sparkSession.sparkContext.defaultParallelism)
    )
    m, customers = rows.agg(F.max("T"), F.sum("customers")).first()
    if m is None:
        raise ValueError("no valid lifetime rows to fit")
    scale = float(max(m, 1))
    result: FitResult = minimise_means(_history_likelihoods(rows, scale, customers), customers, start, penalizer)
    r, alpha_scaled, a, b = result.params
    return BgnbdFit(r, alpha_scaled * scale, a, b, penalizer, result.rows, result.objective, result.converged)


def with_expected_purchases(
    summary: DataFrame, params: Sequence[float], horizon: float = FORECAST_HORIZON_DAYS
) -> DataFrame:
    x, tx, T = _xtT(summary)
    return summary.withColumn("predicted_purchases", bgnbd.expected_purchases(x, tx, T, params, horizon))


def with_p_alive(summary: DataFrame, params: Sequence[float]) -> DataFrame:
    x, tx, T = _xtT(summary)
    return summary.withColumn("p_alive", bgnbd.p_alive(x, tx, T, params))


def top_k(df: DataFrame, by: str, k: int = 5) -> DataFrame:
    """The k rows with the highest ``by``, ties to the smaller customer_id, ranked 1..k.

    Spark plans ``orderBy`` then ``limit`` as a top-k that keeps k rows per task.
    """
    order = [F.col(by).desc_nulls_last(), F.col("customer_id").asc()]
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customer_id", by
    )


# -- Gamma-Gamma spend model ---------------------------------------------------------------


def spend_rows(gold: DataFrame) -> DataFrame:
    """Customers with at least one purchase and positive mean spend."""
    return gold.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))


@dataclass
class GammaGammaFit:
    p: float
    q: float
    v: float
    customers: int
    objective: float
    converged: bool

    @property
    def params(self) -> tuple[float, float, float]:
        return (self.p, self.q, self.v)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.p, self.q, self.v, self.customers, self.objective, self.converged)],
            "p double, q double, v double, customers bigint, objective double, converged boolean",
        )


def _spend_likelihoods(rows: DataFrame) -> MeanLikelihoods:
    """Mean Gamma-Gamma log-likelihoods of buyers.

    Of a buyer's mean spend m over x purchases, the likelihood only needs ln m and
    ln(v + x m). Both are summed per x first, the latter for each different v; the
    other terms are worked out once for every x.
    """

    def means(thetas: Sequence[np.ndarray]) -> list[float]:
        scales = sorted({float(theta[2]) for theta in thetas})
        spent = F.col("frequency") * F.col("monetary_value")
        sums = rows.groupBy("frequency").agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum(F.log("monetary_value")).alias("log_means"),
            F.array(*[F.sum(F.log(spent + F.lit(v))) for v in scales]).alias("log_totals"),
        )
        point = F.posexplode(parameter_points(thetas, bgnbd.GAMMA_GAMMA_PARAM_NAMES)).alias("_point", "_theta")
        points = sums.select("*", point).select("*", "_theta.*")
        total = F.element_at("log_totals", F.array_position(F.array(*map(F.lit, scales)), F.col("v")).cast("int"))
        found = bgnbd.gamma_gamma_log_likelihood_frame(points.withColumn("log_total", total))
        found = dict(found.groupBy("_point").agg((F.sum("ll") / F.sum("buyers")).alias("m")).collect())
        return [found[i] if found.get(i) is not None else float("nan") for i in range(len(thetas))]

    return means


def fit_gamma_gamma(gold: DataFrame, penalizer: float = 0.0, start=(1.0, 1.0, 1.0)) -> GammaGammaFit:
    """Maximum-likelihood Gamma-Gamma fit on buyers with positive mean spend."""
    rows = cut_lineage(spend_rows(gold).select("frequency", "monetary_value"))
    result = minimise_means(_spend_likelihoods(rows), rows.count(), start, penalizer)
    p, q, v = result.params
    return GammaGammaFit(p, q, v, result.rows, result.objective, result.converged)


def with_expected_spend(rows: DataFrame, params: Sequence[float] = DEFAULT_GAMMA_GAMMA_PARAMS) -> DataFrame:
    return rows.withColumn(
        "expected_spend", bgnbd.expected_spend(F.col("frequency"), F.col("monetary_value"), params)
    )


def customer_value(
    gold: DataFrame,
    bgnbd_params: Sequence[float],
    gg_params: Sequence[float],
    horizon: float = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Expected spend over the horizon: forecast purchases times expected spend per purchase."""
    buyers = spend_rows(with_lifetime(gold).where(valid_lifetime()))
    rows = buyers.select("customer_id", "frequency", "monetary_value", "lifetimes_recency", "T")
    return with_expected_spend(with_expected_purchases(rows, bgnbd_params, horizon), gg_params).select(
        "customer_id",
        "predicted_purchases",
        "expected_spend",
        (F.col("predicted_purchases") * F.col("expected_spend")).alias("lifetime_value"),
    )


def campaign_lists(values: DataFrame, labels: DataFrame, share: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """Customers at or above an approximate ``share`` quantile of lifetime value.

    Churned ones go to the 'retention' list, the others to 'high_value'. The
    threshold comes from a mergeable quantile sketch as a scalar subquery.
    """
    joined = values.select("customer_id", "lifetime_value").join(labels.select("customer_id", "churn"), "customer_id")
    threshold = joined.agg(F.percentile_approx("lifetime_value", F.lit(share), accuracy)).scalar()
    return joined.where(F.col("lifetime_value") >= threshold).select(
        "customer_id",
        "lifetime_value",
        "churn",
        F.when(F.col("churn") == 1, "retention").otherwise("high_value").alias("list"),
    )


def backtest_rows(silver_customers: DataFrame, silver_tx: DataFrame, cutoff: dt.date, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """BG/NBD inputs known at ``cutoff``, next to each customer's purchases in the ``days`` after it.

    Customers whose ages are unknown or negative are left out.
    """
    past = F.col("transaction_date") <= F.lit(cutoff)
    ahead = ~past & (F.col("transaction_date") <= F.lit(cutoff + dt.timedelta(days)))
    counts = silver_tx.where(F.col("transaction_date").isNotNull()).groupBy("customer_id").agg(
        F.count_if(past).alias("before"), F.max(F.when(past, F.col("transaction_date"))).alias("last"), F.count_if(ahead).alias("after")
    )
    inputs = silver_customers.select("customer_id", "signup_date").join(counts, "customer_id", "left").select(
        "customer_id",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("frequency"),
        F.when(F.col("last").isNull(), 0).otherwise(F.datediff("last", "signup_date")).cast("int").alias("lifetimes_recency"),
        F.datediff(F.lit(cutoff), "signup_date").cast("int").alias("T"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("actual_purchases"),
    )
    return inputs.where((F.col("T") >= 0) & (F.col("lifetimes_recency") >= 0))
