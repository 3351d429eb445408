"""Campaign and uplift jobs: causal table, arm effects, rule scores, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import uplift_eval as U
from churnlab.operators.context import (baseline_churn, context_features, rule_value_score,
                                        targeting_logit)
from churnlab.operators.ordered import asc, desc, row_numbers
from churnlab.operators.quantiles import quantile_values
from churnlab.plans.common import (UPLIFT_RUN, VALUE_MODEL, VALUE_RUN, customers,
                                   materialize)
from churnlab.plans.reports import write_json_report
from churnlab.session import output_dir
from churnlab.sources.clean import dedupe_scores, latest_contacts, valid_arm
from churnlab.sources.tables import read_table

ALWAYS_ON = "RET-ALWAYS-ON"
UPLIFT_MODELS = ["s_learner", "dr_learner", "ensemble"]


#: What the evaluation of campaigns reads of a contact.
OUTCOME_COLUMNS = ["contact_id", "recorded_at", "customerID", "campaign_id", "treated",
                   "assignment_prob", "market_competition", "contacted_at", "churned_90d"]


def known_outcomes(contacts: DataFrame) -> DataFrame:
    """Latest version per contact with a valid arm and a known 90-day outcome."""
    return latest_contacts(contacts.select(*OUTCOME_COLUMNS)).where(valid_arm(F.col("treated"))
                                           & F.col("churned_90d").isNotNull())


def causal_table(contacts: DataFrame, cust: DataFrame, campaign_id: str = ALWAYS_ON) -> DataFrame:
    """One row per customer of the campaign: first kept contact, joined to attributes.

    The join is a merge, as a few compressed columns of millions of customers look small enough to be
    broadcast, which every task would then hold whole.
    """
    camp = known_outcomes(contacts.where(F.col("campaign_id") == F.lit(campaign_id)))
    first = camp.groupBy("customerID").agg(F.min(F.struct(
        "contacted_at", "contact_id", "treated", "churned_90d", "assignment_prob",
        "market_competition")).alias("c"))
    return first.join(cust.hint("merge"), "customerID", "inner").select(
        "customerID", F.col("c.contact_id").alias("contact_id"),
        F.col("c.treated").cast("int").alias("A"), F.col("c.churned_90d").cast("int").alias("Y"),
        F.col("c.assignment_prob").alias("propensity"),
        F.col("c.market_competition").alias("market_competition"),
        F.col("c.contacted_at").alias("contacted_at"), *[c for c in cust.columns
                                                         if c != "customerID"])


UPLIFT_TABLE_COLUMNS = ["customerID", "contact_id", "A", "Y", "propensity", "market_competition",
                        "contacted_at", "Contract", "MonthlyCharges"]


def uplift_table(spark: SparkSession, root: str, campaign_id: str = ALWAYS_ON) -> DataFrame:
    return causal_table(read_table(spark, root, "campaign_contacts"), customers(spark, root),
                        campaign_id)


def build_uplift_table(spark: SparkSession, root: str, campaign_id: str = ALWAYS_ON) -> DataFrame:
    """Per-customer causal table of one campaign, written and read back."""
    path = output_dir(spark, "uplift_table", f"campaign={campaign_id}")
    uplift_table(spark, root, campaign_id).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*UPLIFT_TABLE_COLUMNS)


def evaluation_rows(spark: SparkSession, root: str, with_clv: bool = False) -> DataFrame:
    """Causal rows with 0 < p < 1 joined to each model's uplift, with observed gain g."""
    table = uplift_table(spark, root).where((F.col("propensity") > 0) & (F.col("propensity") < 1))
    scores = (dedupe_scores(read_table(spark, root, "uplift_scores"), UPLIFT_RUN)
              .where(F.col("tau_hat").isNotNull()).select("customerID", "model", "tau_hat"))
    rows = table.select("customerID", "A", "Y", "propensity").join(scores, "customerID")
    rows = rows.withColumn("g", U.observed_gain())
    if with_clv:
        clv = (dedupe_scores(read_table(spark, root, "survival_scores"), VALUE_RUN, VALUE_MODEL)
               .where(F.col("predicted_clv").isNotNull())
               .select("customerID", F.col("predicted_clv").alias("clv")))
        rows = rows.join(clv, "customerID")
    return materialize(rows)


def auuc(spark: SparkSession, root: str) -> DataFrame:
    """Normalised AUUC of each uplift model against the observed gain."""
    return U.auuc(evaluation_rows(spark, root))


def rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of each model's uplift with the observed gain."""
    return U.spearman(evaluation_rows(spark, root), "tau_hat", "g")


def signal_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each uplift model's scores carry a treatment signal at all.

    The signal is the observed outcome against the model's mean, weighted by the design
    probability, and positive for less churn; its average ranks are compared with the scores'.
    """
    rows = evaluation_rows(spark, root)
    mean = rows.groupBy("model").agg(F.avg("Y").alias("m"))
    apart = F.col("Y") - F.col("m")
    signal = F.when(F.col("A") == 1, -apart / F.col("propensity")) \
        .otherwise(apart / (1 - F.col("propensity")))
    rows = materialize(rows.join(F.broadcast(mean), "model").withColumn("signal", signal))
    varied = (F.stddev_pop("tau_hat") > 0) & (F.stddev_pop("A") > 0)
    facts = rows.groupBy("model").agg(
        F.stddev_pop("tau_hat").alias("tau_std"),
        F.when(varied, F.corr("tau_hat", F.col("A").cast("double"))).alias("treatment_corr"))
    return U.spearman(rows, "tau_hat", "signal").join(facts, "model").select(
        "model", "n", "tau_std", "treatment_corr",
        (F.abs("treatment_corr") < 0.05).alias("weak_treatment"), "rho",
        F.col("p").alias("p_value"), (F.col("rho") < 0.1).alias("weak_signal"))


def uplift_report(spark: SparkSession, root: str) -> DataFrame:
    """Value-weighted AUUC and Spearman correlation per model (also as JSON)."""
    rows = evaluation_rows(spark, root, with_clv=True).withColumn(
        "gv", F.col("g") * F.col("clv"))
    a = U.auuc(rows, gain="gv").select("model", "n", F.col("auuc").alias("auuc_value"))
    s = U.spearman(rows, "tau_hat", "g").select("model", "rho", "p")
    out = materialize(a.join(s, "model", "left"))
    write_json_report(spark, out, "uplift_report")
    return out


def top_fraction_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of the top-gain fifth that each model also ranks in its top fifth."""
    return U.top_fraction_overlap(evaluation_rows(spark, root))


def policy_value(spark: SparkSession, root: str) -> DataFrame:
    """Value of each model's top 20% against seeded random lists and the ideal list."""
    return U.policy_value(evaluation_rows(spark, root, with_clv=True))


def _curves(spark, root, weight) -> DataFrame:
    rows = evaluation_rows(spark, root, with_clv=True).withColumn("w", weight)
    models = rows.select("customerID", "model", "w", F.col("tau_hat").alias("_score"))
    perfect = rows.where(F.col("model") == "dr_learner").select(
        "customerID", F.lit("perfect").alias("model"), "w", F.col("w").alias("_score"))
    return models.unionByName(perfect)


def uplift_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of value-weighted gain by targeting order, per model."""
    rows = _curves(spark, root, F.col("g") * F.col("clv"))
    curves = materialize(U.percent_curve(rows, "w", "_score", F.col("model")))
    rnd = (curves.where(F.col("curve") == "perfect")
           .select(F.lit("random").alias("curve"), "percent", "targeted",
                   (F.col("percent") / 100.0 * F.col("_tot")).alias("captured"),
                   F.when(F.col("_tot") != 0, F.col("percent") / 100.0).alias("share")))
    return curves.drop("_tot").unionByName(rnd)


def lift_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of positive value-weighted gain by targeting order."""
    rows = _curves(spark, root, F.col("clv") * F.greatest(F.col("g"), F.lit(0.0)))
    return U.percent_curve(rows, "w", "_score", F.col("model")).drop("_tot")


def uplift_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted uplift and observed gain per value decile, with their correlation."""
    rows = U.value_bins(evaluation_rows(spark, root), "tau_hat", "model")
    per = rows.groupBy("model", "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("tau_hat").alias("mean_pred"),
        F.avg("g").alias("mean_gain"))
    corr = per.groupBy("model").agg(F.corr("mean_pred", "mean_gain").alias("corr"))
    return per.join(corr, "model").select("model", F.col("bin").cast("int"), "n", "mean_pred",
                                          "mean_gain", "corr")


def campaign_effect(spark: SparkSession, root: str) -> DataFrame:
    """Difference in 90-day churn between control and treated arms per campaign."""
    c = known_outcomes(read_table(spark, root, "campaign_contacts"))
    agg = c.groupBy("campaign_id").agg(
        F.count_if(F.col("treated") == 1).cast("long").alias("n_treated"),
        F.count_if(F.col("treated") == 0).cast("long").alias("n_control"),
        F.avg(F.when(F.col("treated") == 1, F.col("churned_90d").cast("double"))).alias("rate_treated"),
        F.avg(F.when(F.col("treated") == 0, F.col("churned_90d").cast("double"))).alias("rate_control"))
    rt, rc = F.col("rate_treated"), F.col("rate_control")
    se = F.sqrt(rt * (1 - rt) / F.col("n_treated") + rc * (1 - rc) / F.col("n_control"))
    out = agg.withColumns({"effect": rc - rt, "se": se})
    return out.withColumn("z", F.when(F.col("se").isNotNull() & (F.col("se") != 0),
                                      F.col("effect") / F.col("se")))


def propensity_overlap(spark: SparkSession, root: str, low: float = 0.05,
                       high: float = 0.95) -> DataFrame:
    """Range of the design propensity per campaign and shares outside [low, high]."""
    c = known_outcomes(read_table(spark, root, "campaign_contacts")).where(
        F.col("assignment_prob").isNotNull())
    p = F.col("assignment_prob")
    agg = c.groupBy("campaign_id").agg(
        F.min(p).alias("min"), F.max(p).alias("max"),
        (100.0 * F.avg(F.when(p < low, 1.0).otherwise(0.0))).alias("pct_below"),
        (100.0 * F.avg(F.when(p > high, 1.0).otherwise(0.0))).alias("pct_above"))
    return agg.withColumn("is_valid", (F.col("min") >= low) & (F.col("max") <= high))


def effect_summary(spark: SparkSession, root: str, run_id: str = UPLIFT_RUN) -> DataFrame:
    """Distribution of delivered uplift per model with a weak-signal flag."""
    s = dedupe_scores(read_table(spark, root, "uplift_scores"), run_id).where(
        F.col("tau_hat").isNotNull())
    t = F.col("tau_hat")
    agg = s.groupBy("model").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.when(t > 0, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(t < 0, 1.0).otherwise(0.0)).alias("negative_share"),
        F.avg(F.when(t == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.min(t).alias("min"), F.max(t).alias("max"), F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("std"))
    agg = agg.withColumn("std", F.when(F.col("n") >= 2, F.col("std")))
    sig = F.when(F.col("std").isNotNull() & (F.col("std") != 0), F.col("mean") / F.col("std"))
    return agg.withColumn("signal", sig).withColumn("weak", F.abs(F.col("signal")) < 0.2)


def uplift_ensemble(spark: SparkSession, root: str, run_id: str = UPLIFT_RUN,
                    weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted blend of S-learner and DR-learner uplift (0.3 / 0.7 by default)."""
    weights = weights or {"s_learner": 0.3, "dr_learner": 0.7}
    s = dedupe_scores(read_table(spark, root, "uplift_scores"), run_id).where(
        F.col("tau_hat").isNotNull() & F.col("model").isin(list(weights)))
    agg = s.groupBy("customerID").agg(*[
        F.max(F.when(F.col("model") == m, F.col("tau_hat"))).alias(m) for m in weights])
    total = sum(weights.values())
    blend = sum((F.lit(w) * F.col(m) for m, w in weights.items()), F.lit(0.0)) / F.lit(total)
    cond = None
    for m in weights:
        cond = F.col(m).isNotNull() if cond is None else cond & F.col(m).isNotNull()
    return agg.where(cond).select("customerID", blend.alias("tau_hat"))


def _targeting_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the always-on campaign with attributes, context and market competition."""
    return context_features(uplift_table(spark, root))


def assign_top_fraction(spark: SparkSession, root: str, fraction: float = 0.35) -> DataFrame:
    """Scorecard logit per customer and exactly floor(fraction * n) flagged.

    The fraction counts in whole hundredths, so no rounding of doubles moves the cut.
    """
    rows = _targeting_rows(spark, root).select("customerID", targeting_logit(None).alias("logit"))
    ranked = row_numbers(rows, [desc("logit"), asc("customerID")], [], "_r", "_n")
    flagged = F.when(F.col("_r") * 100 <= F.col("_n") * round(100 * fraction), 1).otherwise(0)
    return ranked.select("customerID", "logit", flagged.cast("int").alias("flagged"))


def effect_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Expected relative effect per customer from value, tenure, usage and competition rules."""
    rows = materialize(baseline_churn(rule_value_score(_targeting_rows(spark, root))).select(
        "customerID", "value", "tenure", "usage_intensity", "market_competition",
        "is_monthly_contract", "base_churn_probability"))
    q30, q80 = quantile_values(rows.select("value", "customerID"), "value", [0.3, 0.8],
                               tiebreak="customerID")
    val, t, u = F.col("value"), F.col("tenure"), F.col("usage_intensity")
    c, m = F.col("market_competition"), F.col("is_monthly_contract")
    # Later rules overwrite earlier ones, so the chain is written last rule first.
    q30l, q80l = F.lit(q30), F.lit(q80)
    eff = (F.when((c > 0.7) & (m == 1), -0.02)
           .when((t > 48) & (u > 0.7), -0.03)
           .when(val <= q30l, 0.03)
           .when((val >= q30l) & (val <= q80l) & (u >= 0.3), 0.08)
           .when(val > q80l, F.when(t < 24, 0.22).otherwise(0.12))
           .otherwise(0.0))
    eff = F.least(F.greatest(eff / (F.lit(1.0) + F.lit(0.02) * t), F.lit(-0.08)), F.lit(0.28))
    anynull = val.isNull() | t.isNull() | u.isNull() | c.isNull()
    eff = F.when(anynull, F.lit(None).cast("double")).otherwise(eff)
    base_p = F.col("base_churn_probability")
    risk = F.least(F.greatest(base_p * (F.lit(1.0) - eff), F.lit(0.001)), F.lit(0.999))
    risk = F.when(base_p.isNull() | eff.isNull(), F.lit(None).cast("double")).otherwise(risk)
    return rows.select("customerID", eff.alias("effect"), base_p, risk.alias("treated_risk"))
