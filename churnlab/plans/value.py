"""Customer lifetime value jobs: target, accuracy, quadrants, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.prepare import event_flag
from churnlab.operators.quantiles import quantile_values
from churnlab.plans.common import VALUE_MODEL, VALUE_RUN, customers, materialize
from churnlab.session import input_name, output_dir
from churnlab.sources.clean import dedupe_scores
from churnlab.sources.tables import read_table

HORIZON_MONTHS = 6
EPS = 2.220446049250313e-16
QUADRANTS = {(True, True): "At-Risk High-Value", (False, True): "Stable Value",
             (False, False): "Safe Low-Value", (True, False): "High-Risk Low-Value"}


def value_rows(spark: SparkSession, root: str) -> DataFrame:
    scores = dedupe_scores(read_table(spark, root, "survival_scores"), VALUE_RUN, VALUE_MODEL)
    return scores.join(customers(spark, root), "customerID", "inner")


def clv_target(spark: SparkSession, root: str, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """6-month value: survival to the horizon times monthly charges times months."""
    return value_rows(spark, root).select(
        "customerID", "survival_6m", "MonthlyCharges",
        (F.col("survival_6m") * F.col("MonthlyCharges") * F.lit(float(horizon)))
        .alias("actual_clv"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, R-squared, MAPE and means of delivered CLV against the target."""
    rows = value_rows(spark, root).select(
        (F.col("survival_6m") * F.col("MonthlyCharges") * 6.0).alias("a"),
        F.col("predicted_clv").alias("p")).where(F.col("a").isNotNull() & F.col("p").isNotNull())
    err = F.col("a") - F.col("p")
    agg = rows.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("_sse"), F.var_pop("a").alias("_var"),
                   F.avg(F.abs(err) / F.greatest(F.abs("a"), F.lit(EPS))).alias("mape"),
                   F.avg("a").alias("mean_actual"), F.avg("p").alias("mean_predicted"))
    sst = F.col("_var") * F.col("n")
    return agg.select("n", "mae", F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
                      "mape", "mean_actual", "mean_predicted")


def quadrants(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(value_rows(spark, root).select("customerID", "risk_score",
                                                      "predicted_clv", "Churn"))
    mr = quantile_values(rows.select("risk_score", "customerID"), "risk_score", [0.5],
                         tiebreak="customerID")[0]
    mv = quantile_values(rows.select("predicted_clv", "customerID"), "predicted_clv", [0.5],
                         tiebreak="customerID")[0]
    hr = F.col("risk_score") > F.lit(mr)
    hv = F.col("predicted_clv") >= F.lit(mv)
    seg = F.when(F.col("risk_score").isNull() | F.col("predicted_clv").isNull(),
                 "Uncategorized")
    for (r, v), name in QUADRANTS.items():
        seg = seg.when((hr if r else ~hr) & (hv if v else ~hv), name)
    return rows.select("customerID", F.col("risk_score").alias("risk"),
                       F.col("predicted_clv").alias("clv"), seg.alias("segment"), "Churn")


def risk_value_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Risk-by-value quadrant around the median Cox risk and median predicted CLV."""
    return quadrants(spark, root).drop("Churn")


def quadrant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, mean value and observed churn rate per quadrant."""
    q = quadrants(spark, root)
    return q.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.avg("clv").alias("mean_clv"),
        F.avg(event_flag(F.col("Churn")).cast("double")).alias("churn_rate"))


def clv_values(spark: SparkSession, root: str) -> DataFrame:
    scores = dedupe_scores(read_table(spark, root, "survival_scores"), VALUE_RUN, VALUE_MODEL)
    return scores.where(F.col("predicted_clv").isNotNull()).select("customerID", "predicted_clv")


def equal_width_bins(values: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of the one column of ``values`` in equal-width bins; the maximum is in the last."""
    value = F.col(values.columns[0])
    lo, hi = values.agg(F.min(value), F.max(value)).first()
    if lo is None:
        lo, hi = 0.0, 0.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((value - F.lit(lo)) / F.lit(width)).cast("int"),
                F.lit(bins - 1))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("customers"))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))


def clv_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Target less predicted value per customer; positive where the model predicts too little.

    A histogram of the residuals is written as ``clv_residuals/histogram``.
    """
    actual = F.col("survival_6m") * F.col("MonthlyCharges") * float(HORIZON_MONTHS)
    rows = materialize(value_rows(spark, root).select(
        "customerID", actual.alias("actual_clv"), "predicted_clv")
        .where("actual_clv is not null and predicted_clv is not null")
        .withColumn("residual", F.col("actual_clv") - F.col("predicted_clv")))
    equal_width_bins(rows.select("residual")).write.mode("overwrite").parquet(
        output_dir(spark, "clv_residuals", input_name(root), "histogram"))
    return rows


def score_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of predicted CLV; the maximum falls in the last bin."""
    vals = clv_values(spark, root)
    return equal_width_bins(vals.select("predicted_clv"), bins)


def approx_value_deciles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate decile cuts of predicted CLV (rank error <= n/accuracy)."""
    levels = [round(0.1 * i, 1) for i in range(1, 10)]
    vals = clv_values(spark, root)
    agg = vals.agg(F.percentile_approx("predicted_clv", levels, accuracy).alias("c"))
    return agg.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in levels]).alias("q"), F.col("c").alias("cut"))))
