"""Churn and purchase-forecast jobs over a raw data folder.

Fitted models and parameters are stored under the session's shared work
root, keyed by a fingerprint of the raw inputs and the settings; jobs that
need a fit load it when present and fit (and store) it otherwise.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import analytics, churn, lifetime
from buyerlens.operators.refine import latest_snapshots
from buyerlens.plans.medallion import gold_features, silver_customers, silver_transactions, store
from buyerlens.sources.registry import fingerprint, model_path, path_exists
from buyerlens.sources.tables import cut_lineage, new_run_dir, raw_path, read_table, stored

log = logging.getLogger("buyerlens")

RAW_TABLES = ["raw_customers", "raw_transactions"]
# Part of every stored fit's key: bump it when the fitting method changes.
FIT_METHOD_VERSION = 4


def _key(spark: SparkSession, data_dir: str, settings: str) -> str:
    return fingerprint(spark, [raw_path(data_dir, t) for t in RAW_TABLES], f"v{FIT_METHOD_VERSION}|{settings}")


def _stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold's dates and features read back from storage, for jobs that go over them several times."""
    used = ["customer_id", "signup_date", "last_purchase_date", "frequency", "monetary_value", "recency"]
    return stored(gold_features(spark, data_dir).select(*used), "gold")


def _split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    labelled = churn.labelled_features(gold_features(spark, data_dir)).select(
        "customer_id", "churn", "frequency", "monetary_value"
    )
    return churn.stratified_split(stored(labelled, "labelled_customers"), seed=seed)


# -- churn ---------------------------------------------------------------------------


def churn_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label (more than 90 days inactive) of every gold customer."""
    return churn.churn_labels(gold_features(spark, data_dir))


def churn_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 70/30 split of labelled customers."""
    return _split_rows(spark, data_dir)


def churn_class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training class balance and the weight of churned rows."""
    return churn.class_weights(_split_rows(spark, data_dir))


def churn_auc_by_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each model feature alone against the churn label."""
    labelled = churn.labelled_features(gold_features(spark, data_dir)).select(*churn.FEATURES, "churn")
    return churn.auc_by_feature(cut_lineage(labelled))


def churn_rate_by_region_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by region and signup year, with region subtotals and a grand total."""
    return analytics.churn_rate_by_region_cohort(churn.labelled_features(gold_features(spark, data_dir)))


class ChurnTraining:
    """One training run: split rows (read from storage), weights and the fitted model."""

    def __init__(self, spark: SparkSession, data_dir: str, params: churn.BoostingParams = churn.BoostingParams()):
        self.spark = spark
        self.params = params
        self.rows = _split_rows(spark, data_dir, params.seed)
        weights = churn.class_weights(self.rows).first()
        self.negatives, self.positives, self.positive_weight = weights
        self.train = self.rows.where(F.col("split") == "train")
        self.train_rows = self.negatives + self.positives
        key = _key(spark, data_dir, f"churn-gbt|{params}")
        self.finished = model_path(spark, "churn-gbt", key)
        self.model = self._load_or_fit()

    def _load_or_fit(self) -> PipelineModel:
        # The note of where the model lies is written last, so a half-saved model is never loaded.
        if path_exists(self.spark, f"{self.finished}/_SUCCESS"):
            self.model_path = read_table(self.spark, self.finished).first()["model_path"]
            return PipelineModel.load(self.model_path)
        if not self.negatives or not self.positives:
            raise ValueError(
                f"churn training rows need both classes: {self.negatives} active, {self.positives} churned"
            )
        model = churn.fit_churn_model(self.train, self.positive_weight, self.params)
        self.model_path = new_run_dir(self.spark, "churn_model")
        model.write().save(self.model_path)
        note = self.spark.createDataFrame([(self.model_path,)], "model_path string")
        note.coalesce(1).write.mode("append").parquet(self.finished)
        return model


def churn_gbt_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the class-weighted boosted-tree churn model and describe it."""
    run = ChurnTraining(spark, data_dir)
    scored = churn.score(run.model, run.train)
    loss = churn.weighted_log_loss(scored, run.positive_weight)
    p = run.params
    return loss.select(
        F.lit(p.trees).cast("int").alias("trees"),
        F.lit(p.max_depth).cast("int").alias("max_depth"),
        F.lit(p.learning_rate).cast("double").alias("learning_rate"),
        F.lit(run.positive_weight).cast("double").alias("positive_weight"),
        F.lit(run.train_rows).cast("bigint").alias("train_rows"),
        F.col("log_loss").alias("train_log_loss"),
    )


def churn_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold customer with the churn model and store the scores."""
    run = ChurnTraining(spark, data_dir)
    gold = gold_features(spark, data_dir).select("customer_id", "frequency", "monetary_value")
    scored = churn.score(run.model, gold).select(
        "customer_id", "frequency", "monetary_value", "churn_probability", "prediction"
    )
    return store(scored, new_run_dir(spark, "churn_scores"))


def churn_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn job: split, weigh, fit, evaluate on held-out rows; stores the run summary."""
    run = ChurnTraining(spark, data_dir)
    test = run.rows.where(F.col("split") == "test")
    metrics = churn.classification_metrics(churn.score(run.model, test))
    p = run.params
    summary = metrics.select(
        F.lit(run.train_rows).cast("bigint").alias("train_rows"),
        F.lit(test.count()).cast("bigint").alias("test_rows"),
        F.lit(run.negatives).cast("bigint").alias("negatives"),
        F.lit(run.positives).cast("bigint").alias("positives"),
        F.lit(run.positive_weight).cast("double").alias("positive_weight"),
        "accuracy",
        "roc_auc",
        "f1",
    )
    run_dir = new_run_dir(spark, "churn_run")
    recorded = store(
        summary.select(
            "*",
            F.lit(p.trees).alias("trees"),
            F.lit(p.max_depth).alias("max_depth"),
            F.lit(p.learning_rate).alias("learning_rate"),
            F.lit(run.model_path).alias("model_path"),
        ),
        f"{run_dir}/summary",
    )
    return recorded.select(
        "train_rows", "test_rows", "negatives", "positives", "positive_weight", "accuracy", "roc_auc", "f1"
    )


# -- purchase forecast ---------------------------------------------------------------


def lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer BG/NBD inputs of valid customers."""
    return lifetime.lifetime_summary(gold_features(spark, data_dir))


def invalid_lifetime_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows and how many the forecast rejects."""
    return lifetime.invalid_lifetime_count(gold_features(spark, data_dir))


def bgnbd_log_likelihood_at_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total BG/NBD log-likelihood of the lifetime inputs at the default parameters."""
    return lifetime.bgnbd_log_likelihood_total(lifetime_summary_job(spark, data_dir))


def fitted_bgnbd(
    spark: SparkSession, data_dir: str, penalizer: float = lifetime.BGNBD_PENALIZER, gold: DataFrame | None = None
) -> DataFrame:
    """The penalised BG/NBD fit as a one-row table, stored once per input and penalty.

    ``gold`` spares a fit from building the folder's features, if they are at hand.
    """
    path = model_path(spark, "bgnbd", _key(spark, data_dir, f"bgnbd|{penalizer}"))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fit = lifetime.fit_bgnbd(lifetime.lifetime_summary(gold or _stored_gold(spark, data_dir)), penalizer)
        log.info("BG/NBD fit: %s", fit)
        fit.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def fitted_gamma_gamma(
    spark: SparkSession, data_dir: str, penalizer: float = 0.0, gold: DataFrame | None = None
) -> DataFrame:
    """The Gamma-Gamma fit as a one-row table, stored once per input and penalty; ``gold`` as for ``fitted_bgnbd``."""
    path = model_path(spark, "gamma-gamma", _key(spark, data_dir, f"gg|{penalizer}"))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fit = lifetime.fit_gamma_gamma(gold or gold_features(spark, data_dir), penalizer)
        log.info("Gamma-Gamma fit: %s", fit)
        fit.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def bgnbd_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised (0.1) maximum-likelihood BG/NBD fit to all valid customers."""
    return fitted_bgnbd(spark, data_dir)


def gamma_gamma_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Gamma-Gamma spend fit to buyers with positive mean spend."""
    return fitted_gamma_gamma(spark, data_dir)


def _customer_values(spark: SparkSession, data_dir: str, gold: DataFrame) -> DataFrame:
    """Expected 90-day spend of the folder's customers by both fitted models; ``gold`` is read from storage."""
    purchases = fitted_bgnbd(spark, data_dir, gold=gold).first()
    spend = fitted_gamma_gamma(spark, data_dir, gold=gold).first()
    return lifetime.customer_value(gold, [purchases[n] for n in ("r", "alpha", "a", "b")], [spend[n] for n in ("p", "q", "v")])


def expected_purchases_at_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day purchase forecast of every valid customer at the default BG/NBD parameters."""
    return lifetime.with_expected_purchases(lifetime_summary_job(spark, data_dir), lifetime.DEFAULT_BGNBD_PARAMS)


def p_alive_at_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being active for every valid customer at the default parameters."""
    return lifetime.with_p_alive(lifetime_summary_job(spark, data_dir), lifetime.DEFAULT_BGNBD_PARAMS).select(
        "customer_id", "frequency", "p_alive"
    )


def top_forecast_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest 90-day forecast at the default parameters."""
    return lifetime.top_k(expected_purchases_at_params_job(spark, data_dir), "predicted_purchases", 5)


def expected_spend_at_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend per purchase of every buyer at the default Gamma-Gamma parameters."""
    rows = lifetime.spend_rows(gold_features(spark, data_dir)).select("customer_id", "frequency", "monetary_value")
    return lifetime.with_expected_spend(rows, lifetime.DEFAULT_GAMMA_GAMMA_PARAMS)


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected 90-day spend per customer from the fitted purchase and spend models; stored."""
    values = _customer_values(spark, data_dir, _stored_gold(spark, data_dir))
    return store(values, new_run_dir(spark, "customer_value"))


def campaign_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and high-value lists: customers in the top fifth of lifetime value; stored."""
    gold = _stored_gold(spark, data_dir)
    # Read from storage, since both the threshold and the lists go over the values.
    values = stored(_customer_values(spark, data_dir, gold), "customer_value")
    lists = lifetime.campaign_lists(values, churn.churn_labels(gold))
    return store(lists, new_run_dir(spark, "campaign_lists"), partition_by=["list"]).select(
        "customer_id", "lifetime_value", "churn", "list"
    )


def purchase_forecast_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job: lifetime inputs, penalised fit, 90-day forecasts; stores params, forecasts and the top five."""
    gold = _stored_gold(spark, data_dir)
    summary = lifetime.lifetime_summary(gold)
    params = fitted_bgnbd(spark, data_dir, gold=gold)
    r = params.first()
    run_dir = new_run_dir(spark, "purchase_forecast")
    store(params, f"{run_dir}/params")
    rejected = store(lifetime.invalid_lifetime_count(gold), f"{run_dir}/rejected").first()
    log.info("forecast rejects %d of %d gold customers", rejected["invalid"], rejected["rows_in"])
    forecasts = store(
        lifetime.with_expected_purchases(summary, (r["r"], r["alpha"], r["a"], r["b"])), f"{run_dir}/forecasts"
    )
    top = store(lifetime.top_k(forecasts, "predicted_purchases", 5), f"{run_dir}/top_customers")
    log.info("top forecasts: %s", [tuple(x) for x in top.collect()])
    return forecasts


def customer_wide_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per gold customer: profile, features, churn label and lifetime inputs."""
    gold = gold_features(spark, data_dir)
    segments = latest_snapshots(spark.read.parquet(raw_path(data_dir, "raw_customers"))).select(
        "customer_id", "segment"
    )
    valid = F.coalesce(lifetime.valid_lifetime(), F.lit(False))
    return (
        lifetime.with_lifetime(gold)
        .join(segments, "customer_id", "left")
        .select(
            "customer_id",
            "region",
            "segment",
            "signup_date",
            "frequency",
            "monetary_value",
            "recency",
            churn.churned().alias("churn"),
            F.when(valid, F.col("lifetimes_recency")).alias("lifetimes_recency"),
            F.when(valid, F.col("T")).alias("T"),
            valid.alias("lifetime_valid"),
        )
    )


def customer_value_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and expected 90-day value per current register segment."""
    gold = _stored_gold(spark, data_dir)
    segments = latest_snapshots(spark.read.parquet(raw_path(data_dir, "raw_customers")))
    values = _customer_values(spark, data_dir, gold)
    return analytics.value_by_segment(churn.churn_labels(gold), segments, values)


def churn_early_warning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each active customer stops buying, learnt from an earlier period and tested on a later one.

    Stores the model, the scored rows and a summary with the ROC AUC of the test period.
    """
    tx = silver_transactions(spark, data_dir)
    as_of = tx.agg(F.max("transaction_date")).first()[0]
    if as_of is None:
        raise ValueError("no dated transaction: the reference date is undefined")
    run_dir = new_run_dir(spark, "early_warning")
    rows = store(churn.early_warning_rows(silver_customers(spark, data_dir), tx, as_of), f"{run_dir}/rows")
    churn.fit_early_warning(rows.where(F.col("period") == "train")).write().save(f"{run_dir}/model")
    # A model fresh from its fit carries the session along, which can't always be sent to executors.
    model = PipelineModel.load(f"{run_dir}/model")
    scored = store(churn.score(model, rows).select(*rows.columns, "churn_probability"), f"{run_dir}/scores")
    tested = churn.exact_auc(scored.where(F.col("period") == "test"), "churn_probability", "churn")
    summary = store(tested.select(F.lit(as_of).alias("as_of"), "positives", "negatives", "auc"), f"{run_dir}/summary")
    log.info("early warning: %s", summary.first())
    return scored


def purchase_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 90-day forecast, fitted without the last 90 days, against the purchases that followed.

    Stores the rows and a summary with both totals and the mean absolute error.
    """
    end = gold_features(spark, data_dir).agg(F.max("last_purchase_date")).first()[0]
    if end is None:
        raise ValueError("no customer has a dated purchase: the forecast date is undefined")
    cutoff = end - dt.timedelta(lifetime.FORECAST_HORIZON_DAYS)
    run_dir = new_run_dir(spark, "forecast_backtest")
    known = lifetime.backtest_rows(silver_customers(spark, data_dir), silver_transactions(spark, data_dir), cutoff)
    rows = store(known, f"{run_dir}/rows")
    fit = lifetime.fit_bgnbd(rows)
    forecast = lifetime.with_expected_purchases(rows, (fit.r, fit.alpha, fit.a, fit.b)).select(
        "customer_id", "frequency", "lifetimes_recency", "T", "predicted_purchases", "actual_purchases"
    )
    forecast = store(forecast, f"{run_dir}/forecasts")
    error = F.abs(F.col("predicted_purchases") - F.col("actual_purchases"))
    totals = forecast.agg(
        F.sum("predicted_purchases").alias("predicted"), F.sum("actual_purchases").alias("actual"), F.avg(error).alias("mean_absolute_error")
    )
    log.info("forecast backtest: %s", store(totals, f"{run_dir}/summary").first())
    return forecast
