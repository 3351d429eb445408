"""Model jobs: Cox regression, its summary and scores, stored for reuse."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.cox import CoxModel, breslow_baseline, fit_cox, summary_frame
from churnlab.operators.forest import SurvivalForest, fit_forest, predict_chf, risk_and_survival
from churnlab.operators.prepare import FeatureEncoder, ONE_HOT
from churnlab.plans.model_store import keep_model
from churnlab.plans.preparation import Prepared, prepare
from churnlab.session import materialize, new_run_dir, output_dir
from churnlab.sources.tables import NUMERIC_COLUMNS

COX_PENALTY = 0.1
HORIZON = 6.0


def feature_columns(encoder: FeatureEncoder, names: list[str]) -> list[Column]:
    """Column expressions for named features of a prepared row."""
    idx = {n: i for i, n in enumerate(encoder.one_hot_columns)}
    out = []
    for n in names:
        if n in NUMERIC_COLUMNS:
            out.append(F.col(n).cast("double"))
        else:
            out.append(F.get(F.col(ONE_HOT), idx[n]))
    return out


def feature_vector(encoder: FeatureEncoder, names: list[str]) -> Column:
    return F.array(*feature_columns(encoder, names)).cast("array<double>")


def survival_features(encoder: FeatureEncoder) -> list[str]:
    """Survival models use every feature except tenure (the duration itself)."""
    return [f for f in encoder.features if f != "tenure"]


_COX: dict[str, tuple[Prepared, CoxModel]] = {}


def cox_model(spark: SparkSession, root: str, penalty: float = COX_PENALTY) -> tuple[Prepared, CoxModel]:
    """Fit (once per session) and store the Cox model of the prepared train split."""
    prep = prepare(spark, root)
    key = f"{prep.path}|{penalty}"
    if key in _COX and _COX[key][0].spark is spark:
        return _COX[key]
    names = survival_features(prep.encoder)
    train = prep.split("train").select("T", "E", feature_vector(prep.encoder, names).alias("x"))
    # Not persisted: in memory a row takes 20 times the room it has in the table, for no gain in time.
    model = fit_cox(train, F.col("x"), names, penalty)
    kept = feature_vector(prep.encoder, model.features)
    model.baseline = breslow_baseline(model, prep.split("train"), kept)
    path = new_run_dir(spark, "cox-model")
    store_cox(spark, model, path)
    keep_model(spark, root, "cox", path, model.features, prep.encoder)
    _COX[key] = (prep, model)
    return prep, model


def store_cox(spark: SparkSession, model: CoxModel, path: str) -> None:
    rows = [(f, float(m), float(s), float(b)) for f, m, s, b in
            zip(model.features, model.mean, model.scale, model.beta)]
    spark.createDataFrame(rows, "feature string, mean double, scale double, beta double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    spark.createDataFrame(model.baseline or [], "t double, cumulative_hazard double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/baseline")
    spark.createDataFrame([(json.dumps({"n": model.n, "iterations": model.iterations,
                                        "converged": model.converged,
                                        "covariance": model.covariance.tolist()}),)],
                          "meta string").coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load_cox(spark: SparkSession, path: str) -> CoxModel:
    """Reload a stored Cox model to score other tables."""
    co = spark.read.parquet(f"{path}/coefficients").collect()
    base = sorted((r["t"], r["cumulative_hazard"]) for r in spark.read.parquet(f"{path}/baseline").collect())
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    return CoxModel([r["feature"] for r in co], np.array([r["mean"] for r in co]),
                    np.array([r["scale"] for r in co]), np.array([r["beta"] for r in co]),
                    np.array(meta["covariance"]), meta["n"], meta["iterations"],
                    meta["converged"], base)


def cox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Raw-scale coefficient and hazard ratio per Cox feature."""
    _, model = cox_model(spark, root)
    return summary_frame(spark, model).select("feature", "coef", "hazard_ratio")


def cox_summary(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient, hazard ratio, standard error, 95% interval, z and p per feature."""
    _, model = cox_model(spark, root)
    return summary_frame(spark, model)


def significant_hazards(spark: SparkSession, root: str, alpha: float = 0.05,
                        fallback: int = 20) -> DataFrame:
    """Features with p < alpha by hazard ratio, or the first ``fallback`` by name."""
    s = cox_summary(spark, root)
    sig = s.where(F.col("p") < alpha)
    if sig.limit(1).count() > 0:
        ordered = sig.orderBy(F.desc("hazard_ratio"), F.asc("feature"))
    else:
        ordered = s.orderBy("feature").limit(fallback)
    rows = [(i + 1, r["feature"], r["hazard_ratio"], r["p"])
            for i, r in enumerate(ordered.collect())]
    return spark.createDataFrame(rows, "position int, feature string, hazard_ratio double, p double")


def survival_from_risk(model: CoxModel, risk: Column, horizon: float = HORIZON) -> Column:
    """Probability of staying beyond ``horizon`` months, kept within 0.01 and 0.99."""
    h0 = model.cumulative_hazard_at(horizon)
    return F.least(F.greatest(F.exp(-F.lit(h0) * risk), F.lit(0.01)), F.lit(0.99))


def cox_scores(spark: SparkSession, root: str, horizon: float = HORIZON) -> DataFrame:
    prep, model = cox_model(spark, root)
    risk = model.partial_hazard(feature_vector(prep.encoder, model.features))
    surv = survival_from_risk(model, F.col("risk"), horizon)
    return prep.table.select("customerID", "split", "E", "T", "MonthlyCharges", "SeniorCitizen",
                             "tenure", ONE_HOT, risk.alias("risk")).withColumn("survival_6m", surv)


def cox_score(spark: SparkSession, root: str) -> DataFrame:
    """Partial hazard and 6-month survival of every prepared customer."""
    return cox_scores(spark, root).select("customerID", "split", "risk", "survival_6m")


# ---------------------------------------------------------------------------
# Random survival forest
# ---------------------------------------------------------------------------

_FOREST: dict[str, tuple] = {}
FOREST_GRID = (6.0, 12.0, 18.0, 24.0)


def forest_model(spark: SparkSession, root: str, n_trees: int = 100) -> tuple[Prepared, SurvivalForest]:
    """Fit (once per session) the survival forest on the prepared train split."""
    prep = prepare(spark, root)
    key = f"{prep.path}|{n_trees}"
    if key not in _FOREST or _FOREST[key][1].nodes.sparkSession is not spark:
        names = survival_features(prep.encoder)
        train = prep.split("train").select("customerID", "T", "E",
                                           feature_vector(prep.encoder, names).alias("x"))
        model = fit_forest(train, F.col("x"), names, n_trees=n_trees)
        path = new_run_dir(spark, "survival-forest")
        model.save(path)
        keep_model(spark, root, "survival_forest", path, names, prep.encoder)
        _FOREST[key] = (prep, model)
    return _FOREST[key]


def survival_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Split table of the fitted forest: tree, node, feature name, threshold, log-rank score."""
    _, model = forest_model(spark, root)
    names = F.array(*map(F.lit, model.feature_names))
    cuts = F.array(*[F.array(*map(F.lit, t)).cast("array<double>") for t in model.thresholds])
    return model.nodes.where("feature is not null").select(
        "tree", F.col("node").cast("long").alias("node"),
        F.get(names, F.col("feature")).alias("feature"),
        F.get(F.get(cuts, F.col("feature")), F.col("bin")).alias("threshold"),
        F.col("score").alias("log_rank"))


def forest_scores(spark: SparkSession, root: str) -> DataFrame:
    prep, model = forest_model(spark, root)
    names = survival_features(prep.encoder)
    chf = predict_chf(model, prep.table, feature_vector(prep.encoder, names))
    scored = risk_and_survival(model, chf, list(FOREST_GRID))
    return prep.table.select("customerID", "split", "E", "T").join(scored, "customerID")


def survival_forest_predict(spark: SparkSession, root: str) -> DataFrame:
    """Forest risk (summed cumulative hazard) and survival at 6, 12, 18 and 24 months."""
    return forest_scores(spark, root).drop("E", "T")


def survival_modeling(spark: SparkSession, root: str) -> DataFrame:
    """Cox and forest fitted on train, scored on every split, evaluated per split."""
    from churnlab.operators.survival_metrics import brier_at_horizon, concordance
    cox = cox_scores(spark, root).select("customerID", "split", "E", "T",
                                         F.lit("cox").alias("model"), F.col("risk").alias("risk_score"),
                                         "survival_6m")
    forest = forest_scores(spark, root).select("customerID", "split", "E", "T",
                                               F.lit("forest").alias("model"),
                                               F.col("risk").alias("risk_score"),
                                               F.col("survival_6").alias("survival_6m"))
    scores = materialize(cox.unionByName(forest))
    scores.write.mode("overwrite").partitionBy("model").parquet(
        output_dir(spark, "models", "survival_scores"))
    c = concordance(scores, ["model", "split"])
    b = brier_at_horizon(scores, ["model", "split"], 6).select("model", "split", "brier")
    return c.join(b, ["model", "split"]).select("model", "split", "pairs", "c_index", "brier")


def permutation_importance(spark: SparkSession, root: str, repeats: int = 5,
                           seed: int = 42) -> DataFrame:
    """Mean and standard deviation of the forest's train C-index drop per shuffled feature.

    Each repeat deals every customer a donor by joining two seeded rank orders (by customer id
    and by a hash).  A feature is shuffled by taking it from the donor, so one copy of a row per
    repeat serves all features.
    """
    from churnlab.functions.hashing import hash_rank_key
    from churnlab.operators.forest import predict_risk, shuffled_risks
    from churnlab.operators.ordered import asc, row_numbers
    from churnlab.operators.survival_metrics import concordance
    prep, model = forest_model(spark, root)
    names = survival_features(prep.encoder)
    train = materialize(prep.split("train").select(
        "customerID", "T", "E", feature_vector(prep.encoder, names).alias("x")))
    base_c = concordance(predict_risk(model, train, F.col("x"), ["T", "E"]), [],
                         score="risk").first()["c_index"]
    reps = train.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    receivers = row_numbers(reps, [asc("customerID")], ["repeat"], "_pos")
    order = hash_rank_key(seed, "permutation", F.concat_ws(
        "#", F.col("repeat").cast("string"), F.col("customerID")))
    donors = row_numbers(reps.withColumn("_h", order), [asc("_h"), asc("customerID")],
                         ["repeat"], "_pos").select("repeat", "_pos", F.col("x").alias("donor"))
    scored = shuffled_risks(model, receivers.join(donors, ["repeat", "_pos"]), "x", "donor",
                            ["repeat", "T", "E"])
    c = concordance(scored.select("repeat", "T", "E", F.posexplode("risks").alias(
        "feature", "risk")), ["feature", "repeat"], score="risk")
    drops = c.select("feature", (F.lit(base_c) - F.col("c_index")).alias("drop"))
    imp = drops.groupBy("feature").agg(F.avg("drop").alias("importance_mean"),
                                       F.stddev_pop("drop").alias("importance_std")).collect()
    rows = sorted(((names[r["feature"]], float(r["importance_mean"]),
                    float(r["importance_std"])) for r in imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(f, m, s, i + 1, i < 10) for i, (f, m, s) in enumerate(rows)],
        "feature string, importance_mean double, importance_std double, rank int, top10 boolean")
