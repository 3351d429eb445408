"""What past campaigns teach: payback of offers, fatigue of customers, delay of outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators.ordered import asc, running_totals
from churnlab.operators.quantiles import exact_quantiles
from churnlab.operators.uplift_eval import observed_gain
from churnlab.plans.common import VALUE_MODEL, VALUE_RUN
from churnlab.session import materialize
from churnlab.sources.clean import dedupe_scores, latest_contacts, valid_arm
from churnlab.sources.tables import read_table
from churnlab.streaming.contact_ingest import bad_reason

DAY = 24 * 3600 * 1_000_000
Z_95 = 1.959964
DELAY_LEVELS = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99, "p999": 0.999}


def payback(contacts: DataFrame, clv: DataFrame) -> DataFrame:
    """Value saved by each offer of each campaign against its cost, with a 95% interval.

    ``contacts`` are good contacts with a known outcome and ``clv`` holds one value per customer.
    Treated contacts are compared with every control contact of their campaign.  One aggregation
    gives the few rows per campaign that the comparison needs.
    """
    loss = F.col("clv") * F.col("churned_90d")
    arms = contacts.join(clv, "customerID").groupBy(
        "campaign_id", "treated", F.when(F.col("treated") == 1, F.col("offer_code")).alias(
            "offer_code")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("mean"), F.var_samp(loss).alias("var"),
        F.sum("offer_cost").alias("cost"))
    campaign = Window.partitionBy("campaign_id")
    control = {c: F.max(F.when(F.col("treated") == 0, F.col(c))).over(campaign)
               for c in ("n", "mean", "var")}
    n, cost = F.col("n"), F.col("cost")
    offers = arms.withColumns({f"control_{c}": v for c, v in control.items()}) \
        .where(F.col("treated") == 1) \
        .withColumn("saved", F.col("control_mean") - F.col("mean")) \
        .withColumn("gross_value", n * F.col("saved")) \
        .withColumn("net_value", F.col("gross_value") - cost) \
        .withColumn("margin", Z_95 * n * F.sqrt(
            F.col("var") / n + F.col("control_var") / F.col("control_n")))
    net = F.col("net_value")
    return offers.select(
        "campaign_id", "offer_code", n.alias("treated"),
        F.coalesce("control_n", F.lit(0)).cast("long").alias("control"), "saved", "gross_value",
        "cost", "net_value",
        F.when(net.isNotNull(), F.when(cost == 0, 0.0).otherwise(F.try_divide(net, cost)))
        .alias("roi_ratio"),
        (net - F.col("margin")).alias("net_low"), (net + F.col("margin")).alias("net_high"))


def offer_payback(spark: SparkSession, root: str) -> DataFrame:
    """What each offer of each past campaign returned, by the delivered customer values."""
    latest = latest_contacts(read_table(spark, root, "campaign_contacts").select(
        "contact_id", "recorded_at", "customerID", "campaign_id", "offer_code", "treated",
        "assignment_prob", "offer_cost", "channel", "churned_90d"))
    good = latest.where(bad_reason(latest).isNull() & F.col("churned_90d").isNotNull())
    clv = dedupe_scores(read_table(spark, root, "survival_scores"), VALUE_RUN, VALUE_MODEL) \
        .where(F.col("predicted_clv").isNotNull()) \
        .select("customerID", F.col("predicted_clv").alias("clv"))
    return payback(good, clv)


def fatigue(contacts: DataFrame, days: int = 90) -> DataFrame:
    """Churn reduction by the number of offers a customer had in the ``days`` before a contact.

    ``contacts`` holds one version per contact.  An offer adds one right after its instant and takes
    it away right after ``days``, so the count at a contact is a running sum; no contact is paired
    with another, and a customer with very many contacts is spread over several tasks.
    """
    at = F.unix_micros("contacted_at")
    p = F.col("assignment_prob")
    judged = contacts.where(valid_arm(F.col("treated")) & F.col("churned_90d").isNotNull()
                            & (p > 0) & (p < 1)).select(
        "customerID", "contact_id", at.alias("at"), F.lit(1).alias("judged"),
        F.lit(0).cast("long").alias("change"), "treated",
        observed_gain("treated", "churned_90d", "assignment_prob").alias("gain"))
    offers = contacts.where(F.col("treated") == 1).select(
        "customerID", "contact_id", F.inline(F.array(
            F.struct((at + 1).alias("at"), F.lit(1).cast("long").alias("change")),
            F.struct((at + days * DAY + 1).alias("at"), F.lit(-1).cast("long").alias("change"))))) \
        .withColumn("judged", F.lit(0))
    moments = materialize(judged.unionByName(offers, allowMissingColumns=True))
    counted = running_totals(moments, [asc("at"), asc("judged"), asc("contact_id")],
                             {"recent_offers": F.col("change")}, ["customerID"])
    return counted.where(F.col("judged") == 1).groupBy("recent_offers").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum(F.col("treated").cast("long")).alias("treated"),
        F.avg("gain").alias("effect"),
        (F.stddev_samp("gain") / F.sqrt(F.count(F.lit(1)))).alias("se"))


def contact_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Whether offers stop working on customers who recently had others."""
    return fatigue(latest_contacts(read_table(spark, root, "campaign_contacts").select(
        "contact_id", "recorded_at", "customerID", "contacted_at", "treated", "assignment_prob",
        "churned_90d")))


def latency(contacts: DataFrame, late_after: float = 90.0) -> DataFrame:
    """Per campaign, the delay in days from a contact to its first row with an outcome.

    ``contacts`` holds every version of a contact; later versions than the first with an outcome
    change nothing.  Percentiles are exact.
    """
    first = contacts.where(F.col("churned_90d").isNotNull()).groupBy("contact_id").agg(
        F.min(F.struct("recorded_at", "contacted_at", "campaign_id")).alias("v"))
    delays = materialize(first.select("contact_id", "v.campaign_id", (
        (F.unix_micros("v.recorded_at") - F.unix_micros("v.contacted_at")) / DAY).alias("delay")))
    totals = delays.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("delay") > late_after).alias("late"),
        F.max("delay").alias("max_delay"))
    levels = exact_quantiles(delays, "delay", list(DELAY_LEVELS.values()), ["campaign_id"],
                             "contact_id")
    wide = levels.groupBy("campaign_id").agg(*[
        F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
        for name, q in DELAY_LEVELS.items()])
    return totals.join(wide, "campaign_id").select(
        "campaign_id", "contacts", "late", (F.col("late") / F.col("contacts")).alias("late_share"),
        *DELAY_LEVELS, "max_delay")


def contact_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late outcomes arrive per campaign, to size the watermark of a stream."""
    return latency(read_table(spark, root, "campaign_contacts").select(
        "contact_id", "recorded_at", "contacted_at", "campaign_id", "churned_90d"))
