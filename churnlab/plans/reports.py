"""Campaign reporting jobs: summaries, segment views, curves and the CRM list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.bins import value_bin
from churnlab.functions.hashing import hash_rank_key
from churnlab.operators.allocate import (MONEY, KnapsackSolution, check_budget, profitable,
                                         roi_metrics, segment_top_up, selection_of,
                                         solve_knapsack, value_segments)
from churnlab.operators.ordered import asc, dense_rank_desc, desc, row_numbers, running_totals
from churnlab.operators.quantiles import quantile_values
from churnlab.plans.common import (DEFAULT_BUDGET, DEFAULT_MINIMUM, UPLIFT_MODEL,
                                   UPLIFT_RUN, VALUE_MODEL, VALUE_RUN, candidates,
                                   customers, materialize)
from churnlab.session import input_name, output_dir
from churnlab.sources.clean import dedupe_scores
from churnlab.sources.tables import read_table
from churnlab.plans.allocation import (SWEEP_BUDGETS, _by_class, _ranked, compare_methods,
                                       scenario_table, sweep_table, top_up_list)


def _top_up_with_candidates(spark, root, budget=DEFAULT_BUDGET, minimum=DEFAULT_MINIMUM):
    return top_up_list(spark, root, budget, minimum)


def segment_deep_dive(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Per value segment of the chosen list: size, means, spend, value and return."""
    lst = _top_up_with_candidates(spark, root, budget)
    cost = F.sum(F.col("treatment_cost").cast(MONEY)).cast("double")
    out = lst.groupBy("tenure_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.avg("clv").alias("mean_clv"),
        F.avg("tau_hat").alias("mean_uplift"), cost.alias("total_cost"),
        F.sum("incremental_value").alias("total_value"),
        F.avg("bang_per_buck").alias("mean_bang_per_buck"))
    return out.select("tenure_segment", "customers", "mean_clv", "mean_uplift", "total_cost",
                      "total_value",
                      F.when(F.col("total_cost") == 0, 0.0)
                      .otherwise(F.col("total_value") / F.col("total_cost"))
                      .alias("value_per_dollar"), "mean_bang_per_buck")


def segment_mix(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Customers, spend and share of spend per segment of the list."""
    lst = _top_up_with_candidates(spark, root, budget)
    seg = lst.groupBy("tenure_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum(F.col("treatment_cost").cast(MONEY)).cast("double").alias("spend"))
    total = lst.agg(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double")).first()[0]
    share = F.lit(None).cast("double") if not total else F.col("spend") / F.lit(total)
    return seg.select("tenure_segment", "customers", "spend", share.alias("spend_share"))


def roi_bridge(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Cost, gross and net rows of the value bridge with an efficiency verdict."""
    m = roi_metrics(_top_up_with_candidates(spark, root, budget))
    r = F.when(F.col("total_cost") == 0, None).otherwise(
        F.col("gross_value") / F.col("total_cost"))
    verdict = (F.when(r > 3, "high_efficiency").when(r > 1, "profitable")
               .otherwise("below_break_even"))
    return m.select(verdict.alias("verdict"), F.inline(F.array(
        F.struct(F.lit("cost").alias("item"), (-F.col("total_cost")).alias("amount")),
        F.struct(F.lit("gross").alias("item"), F.col("gross_value").alias("amount")),
        F.struct(F.lit("net").alias("item"), F.col("net_value").alias("amount"))))
    ).select("item", "amount", "verdict")


def fixed_list_scenarios(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                         flat_cost: float = 5.0) -> DataFrame:
    """Net value of the unchanged list at a flat cost under value and cost shocks."""
    lst = _top_up_with_candidates(spark, root, budget)
    agg = lst.agg(F.count(F.lit(1)).alias("k"),
                  F.coalesce(F.sum("incremental_value"), F.lit(0.0)).alias("v"))
    k, v, c = F.col("k"), F.col("v"), F.lit(float(flat_cost))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("base").alias("scenario"), (v - k * c).alias("net_value")),
        F.struct(F.lit("value_up").alias("scenario"), (v * 1.2 - k * c).alias("net_value")),
        F.struct(F.lit("value_down").alias("scenario"), (v * 0.8 - k * c).alias("net_value")),
        F.struct(F.lit("cost_up").alias("scenario"), (v - k * c * 1.5).alias("net_value")))))


def selection_overlay(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Every candidate's CLV and uplift, marked as chosen or not."""
    cand = candidates(spark, root)
    chosen = _top_up_with_candidates(spark, root, budget).select(
        "customerID", F.lit(True).alias("_sel"))
    return cand.join(chosen, "customerID", "left").select(
        "customerID", "clv", "tau_hat", F.coalesce(F.col("_sel"), F.lit(False)).alias("selected"))


def spend_gain_curve(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Share of value against share of spend in greedy order, marking the actual spend."""
    cand = candidates(spark, root)
    ranked = materialize(running_totals(
        profitable(cand), [desc("bang_per_buck"), asc("customerID")],
        {"cumulative_cost": F.col("treatment_cost").cast(MONEY),
         "run_value": F.col("incremental_value")}))
    ranked = ranked.withColumn("cumulative_cost", F.col("cumulative_cost").cast("double"))
    spent = roi_metrics(segment_top_up(ranked, check_budget(budget), DEFAULT_MINIMUM)).first()
    target = float(spent["total_cost"])
    tot = ranked.agg(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double").alias("c"),
                     F.sum("incremental_value").alias("v"),
                     F.min_by("position", F.struct(F.abs(F.col("cumulative_cost") - target),
                                                   F.col("position"))).alias("p")).first()
    return ranked.select(
        "customerID", "position",
        (F.col("cumulative_cost") / F.lit(tot["c"])).alias("cost_share"),
        (F.col("run_value") / F.lit(tot["v"])).alias("value_share"),
        (F.col("position") == F.lit(tot["p"])).alias("at_spend"))


def _quantile_edges(df: DataFrame, value: str, tiebreak: str = "customerID") -> list[float]:
    levels = [i / 10 for i in range(11)]
    vals = quantile_values(df.select(value, tiebreak), value, levels, tiebreak=tiebreak)
    return sorted({v for v in vals if v is not None})


def uplift_decile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean uplift, CLV and value per value decile of uplift among candidates."""
    cand = candidates(spark, root)
    edges = _quantile_edges(cand, "tau_hat")
    b = value_bin(F.col("tau_hat"), F.array(*[F.lit(e) for e in edges]))
    return cand.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.avg("tau_hat").alias("mean_uplift"),
        F.avg("clv").alias("mean_clv"), F.avg("incremental_value").alias("mean_value"))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    cust = customers(spark, root).select("customerID")
    clv = dedupe_scores(read_table(spark, root, "survival_scores"), VALUE_RUN, VALUE_MODEL) \
        .select("customerID", F.col("predicted_clv").alias("_clv"))
    tau = dedupe_scores(read_table(spark, root, "uplift_scores"), UPLIFT_RUN, UPLIFT_MODEL) \
        .select("customerID", F.col("tau_hat").alias("_tau"))
    out = cust.join(clv, "customerID", "left").join(tau, "customerID", "left")
    out = out.select("customerID", F.coalesce("_clv", F.lit(0.0)).alias("clv"),
                     F.coalesce("_tau", F.lit(0.0)).alias("tau_hat"))
    out = value_segments(out)
    return out.select("customerID", "clv", "tau_hat",
                      F.when(F.col("clv") > 0, F.col("tenure_segment"))
                      .otherwise(F.lit("Generic")).alias("segment"))


def enriched_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with CLV, uplift and segment; defaults where scores are missing."""
    return enriched(spark, root)


def _flat_cost(cost: float | None) -> float:
    return 5.0 if cost is None or not cost > 0 else float(cost)


def uniform_cost_value(spark: SparkSession, root: str, cost: float | None = 5.0) -> DataFrame:
    """Value and net value of contacting each customer at one flat cost."""
    c = _flat_cost(cost)
    iv = F.col("clv") * F.col("tau_hat")
    return enriched(spark, root).select(
        "customerID", F.lit(c).alias("treatment_cost"), iv.alias("incremental_value"),
        (iv - F.lit(c)).alias("net_value"))


def _percent_curve(ranked: DataFrame, n: int, groups: list[str],
                   run_col: str = "captured") -> DataFrame:
    """Pick the running total at ceil(p*n/100) for p in 1..100 (bounded rows)."""
    spark = ranked.sparkSession
    targets = {p: math.ceil(p * n / 100) for p in range(1, 101)}
    pct = spark.createDataFrame([(p, t) for p, t in targets.items()],
                                "percent int, reached long")
    picked = ranked.where(F.col("position").isin(sorted(set(targets.values()))))
    return F.broadcast(pct), picked


def population_gain_curve(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                          cost: float | None = 5.0) -> DataFrame:
    """Cumulative value over the whole base ordered by value, with the budget cutoff."""
    c = _flat_cost(cost)
    rows = materialize(uniform_cost_value(spark, root, c))
    tot = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(F.abs("incremental_value")), F.lit(0.0)).alias("a"),
                   F.coalesce(F.sum("incremental_value"), F.lit(0.0)).alias("s")).first()
    n, a, s = int(tot["n"]), float(tot["a"]), float(tot["s"])
    ranked = running_totals(rows, [desc("incremental_value"), asc("customerID")],
                            {"captured": F.col("incremental_value")})
    pct, picked = _percent_curve(ranked, n, [])
    out = pct.join(picked.select(F.col("position").alias("reached"), "captured"),
                   "reached", "left")
    share = F.lit(None).cast("double") if a == 0 else F.col("captured") / F.lit(a)
    rnd = F.lit(None).cast("double") if a == 0 else F.col("percent") / 100.0 * F.lit(s / a)
    return out.select(
        "percent", "reached", F.coalesce(F.col("captured"), F.lit(0.0)).alias("captured"),
        share.alias("share"), rnd.alias("random_share"),
        (F.col("reached") * F.lit(c) <= F.lit(float(budget))).alias("within_budget"))


def strategy_sample(spark: SparkSession, root: str, seed: int = 42, negatives: int = 500,
                    others: int = 2000) -> DataFrame:
    """Seeded display sample keeping customers with negative uplift visible.

    Each stratum is ordered by a hash of (seed, customerID) with the range-bucket
    ranking and cut at its quota, so the draw does not depend on partitioning and
    no stratum is gathered into one task.
    """
    rows = enriched(spark, root).withColumn("negative", F.col("tau_hat") < 0)
    share = rows.agg(F.avg(F.when(F.col("negative"), 1.0).otherwise(0.0))).first()[0]
    keyed = rows.withColumn("_h", hash_rank_key(seed, "strategy_sample", "customerID"))
    ranked = row_numbers(keyed, [asc("_h"), asc("customerID")], ["negative"], "_rn")
    picked = ranked.where(F.col("_rn") <= F.when(F.col("negative"), negatives).otherwise(others))
    return picked.select("customerID", "clv", "tau_hat", "negative",
                         F.lit(share).cast("double").alias("negative_share"))


# ---------------------------------------------------------------------------
# The planned campaign
# ---------------------------------------------------------------------------

CRM_COLUMNS = ["customerID", "clv", "tau_hat", "incremental_value", "treatment_cost",
               "tenure_segment", "treatment_recommendation", "priority_score", "status"]


def crm_list(selection: DataFrame) -> DataFrame:
    """Target list with priority_score = dense rank of value per cost, 1 highest."""
    ranked = dense_rank_desc(selection.withColumn(
        "_ratio", F.col("incremental_value") / F.col("treatment_cost")), "_ratio",
        "priority_score")
    return ranked.withColumn("treatment_recommendation", F.lit("target")).select(*CRM_COLUMNS)


def campaign_report_row(spark: SparkSession, cand: DataFrame, budget: float, minimum: int,
                        ranked: DataFrame, by_class: DataFrame,
                        solution: KnapsackSolution | None = None) -> dict:
    """Both methods' results on the same candidates at one budget."""
    top = materialize(segment_top_up(ranked, budget, minimum))
    g = top.agg(F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double"),
                           F.lit(0.0)).alias("c"),
                F.coalesce(F.sum("incremental_value"), F.lit(0.0)).alias("g"),
                F.min("clv"), F.max("clv"), F.min("incremental_value"),
                F.max("incremental_value"), ).first()
    sol = solution or solve_knapsack(by_class, [budget], minimum)[0]
    if sol.status == "optimal":
        o_n, o_cost, o_net, status = sol.customers, sol.total_cost, sol.net_value, "optimal"
    else:
        m = roi_metrics(top).first()
        o_n, o_cost, o_net, status = m["customers"], m["total_cost"], m["net_value"], \
            "greedy_fallback"
    n_cand = cand.count()
    greedy_net = float(g["g"]) - float(g["c"])
    return dict(budget=float(budget), candidates=int(n_cand), greedy_customers=int(g["n"]),
                greedy_net=greedy_net, optimal_customers=int(o_n), optimal_net=float(o_net),
                net_gain=float(o_net) - greedy_net, clv_min=g[3], clv_max=g[4], value_min=g[5],
                value_max=g[6], budget_used_pct=100.0 * float(o_cost) / float(budget),
                status=status)


REPORT_SCHEMA = T.StructType([
    T.StructField("budget", T.DoubleType()), T.StructField("candidates", T.LongType()),
    T.StructField("greedy_customers", T.LongType()), T.StructField("greedy_net", T.DoubleType()),
    T.StructField("optimal_customers", T.LongType()),
    T.StructField("optimal_net", T.DoubleType()), T.StructField("net_gain", T.DoubleType()),
    T.StructField("clv_min", T.DoubleType()), T.StructField("clv_max", T.DoubleType()),
    T.StructField("value_min", T.DoubleType()), T.StructField("value_max", T.DoubleType()),
    T.StructField("budget_used_pct", T.DoubleType()), T.StructField("status", T.StringType())])


def write_json_report(spark: SparkSession, df: DataFrame, *parts: str) -> str:
    path = output_dir(spark, *parts)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def campaign_report(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                    minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """One-row summary of a planning run, also written as JSON.

    The exact solver's segment minimums are met from the start, and the greedy
    list is topped up; when the minimums cannot be met the exact side reports the
    topped-up list with status 'greedy_fallback'.
    """
    budget = check_budget(budget)
    row = campaign_report_row(spark, candidates(spark, root), budget, minimum,
                              _ranked(spark, root), _by_class(spark, root))
    df = spark.createDataFrame([tuple(row[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)
    write_json_report(spark, df, "campaign_report", f"budget={budget!r}", f"minimum={minimum}",
                      f"input={input_name(root)}")
    return df


def plan_campaign(spark: SparkSession, root: str, run_id: str = UPLIFT_RUN,
                  model: str = UPLIFT_MODEL, budget: float = DEFAULT_BUDGET,
                  minimum: int = DEFAULT_MINIMUM, write: bool = True, sweep: bool = False,
                  scenarios: bool = False, comparison: bool = False) -> DataFrame:
    """Exact contact list from delivered scores, written as the ranked CRM list.

    Also writes the campaign report next to it, and on request a budget ``sweep``, the
    ``scenarios`` and a ``comparison`` of the methods at this budget.  Errors on a budget <= 0 or when
    there are no candidates.  When the segment minimums cannot be met, the greedy
    list is used with status 'greedy_fallback'.
    """
    budget = check_budget(budget)
    cand = candidates(spark, root, run_id, model)
    ranked, by_class = _ranked(spark, root, run_id, model), _by_class(spark, root, run_id, model)
    sol = solve_knapsack(by_class, [budget], minimum)[0]
    selection = selection_of(sol, cand, by_class, "greedy", minimum, ranked=ranked)
    lst = materialize(crm_list(selection))
    if write:
        base = ("plan_campaign", f"run={run_id}", f"model={model}", f"budget={budget!r}",
                f"minimum={minimum}", f"input={input_name(root)}")
        lst.orderBy("priority_score", "customerID").write.mode("overwrite").option(
            "header", True).csv(output_dir(spark, *base, "crm_list"))
        row = campaign_report_row(spark, cand, budget, minimum, ranked, by_class, sol)
        rep = spark.createDataFrame([tuple(row[f.name] for f in REPORT_SCHEMA.fields)],
                                    REPORT_SCHEMA)
        write_json_report(spark, rep, *base, "report")
        if sweep:
            write_json_report(spark, sweep_table(spark, cand, SWEEP_BUDGETS, minimum, ranked,
                                                 by_class), *base, "sweep")
        if scenarios:
            write_json_report(spark, scenario_table(cand, budget), *base, "scenarios")
        if comparison:
            write_json_report(spark, compare_methods(spark, cand, budget, minimum, ranked,
                                                     by_class), *base, "comparison")
    return lst


def campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the planned campaign with a one-line recommendation."""
    lst = plan_campaign(spark, root, write=False)
    cost = F.coalesce(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double"), F.lit(0.0))
    gross = F.coalesce(F.sum("incremental_value"), F.lit(0.0))
    # mode() keeps one count per distinct segment, ties going to the smallest name.
    out = lst.agg(F.count(F.lit(1)).cast("long").alias("customers"), cost.alias("c"),
                  gross.alias("g"),
                  F.mode("tenure_segment", deterministic=True).alias("primary_segment"))
    net = F.col("g") - F.col("c")
    rec = F.format_string("Contact %d customers, mostly in the %s segment, for a net value of %s.",
                          F.col("customers"), F.coalesce(F.col("primary_segment"), F.lit("none")),
                          F.format_number(F.round(net, 0), 0))
    return out.select(net.alias("net_value"),
                      F.when(F.col("c") == 0, 0.0).otherwise(F.col("g") / F.col("c"))
                      .alias("gross_per_cost"), "customers",
                      F.when(F.col("customers") == 0, 0.0)
                      .otherwise(F.col("c") / F.col("customers")).alias("mean_cost"),
                      "primary_segment", rec.alias("recommendation"))


def target_list_slice(spark: SparkSession, root: str, segment: str | None = None,
                      first: int = 100) -> DataFrame:
    """The plan's rows of one segment, or its first rows by priority without one."""
    lst = plan_campaign(spark, root, write=False)
    if segment is not None:
        lst = lst.where(F.col("tenure_segment") == F.lit(segment))
    else:
        lst = lst.orderBy("priority_score", "customerID").limit(first)
    ranked = running_totals(lst, [asc("priority_score"), asc("customerID")])
    return ranked.select("position", "customerID", "tenure_segment", "priority_score",
                         "incremental_value")


def check_inputs(spark: SparkSession, root: str, run_id: str = UPLIFT_RUN,
                 model: str = UPLIFT_MODEL, value_run: str = VALUE_RUN,
                 value_model: str = VALUE_MODEL) -> DataFrame:
    """Checks that uplift and value scores exist for the request and overlap."""
    up = (dedupe_scores(read_table(spark, root, "uplift_scores"), run_id, model)
          .where(F.col("tau_hat").isNotNull()).select("customerID").distinct()
          .withColumn("_u", F.lit(1)))
    cl = (dedupe_scores(read_table(spark, root, "survival_scores"), value_run, value_model)
          .where(F.col("predicted_clv").isNotNull()).select("customerID").distinct()
          .withColumn("_c", F.lit(1)))
    both = up.join(cl, "customerID", "full")
    agg = both.agg(F.count_if(F.col("_u") == 1).alias("uplift_rows"),
                   F.count_if(F.col("_c") == 1).alias("clv_rows"),
                   F.count_if((F.col("_u") == 1) & F.col("_c").isNull()).alias("uplift_without_clv"),
                   F.count_if((F.col("_c") == 1) & F.col("_u").isNull()).alias("clv_without_uplift"),
                   F.count_if((F.col("_u") == 1) & (F.col("_c") == 1)).alias("overlap"))
    def sev(name, bad):
        return F.struct(F.lit(name).alias("check"), bad.alias("severity"),
                        F.col(name).cast("long").alias("customers"))
    err = lambda c: F.when(F.col(c) == 0, "error").otherwise("ok")
    warn = lambda c: F.when(F.col(c) > 0, "warning").otherwise("ok")
    return agg.select(F.inline(F.array(
        sev("uplift_rows", err("uplift_rows")), sev("clv_rows", err("clv_rows")),
        sev("uplift_without_clv", warn("uplift_without_clv")),
        sev("clv_without_uplift", warn("clv_without_uplift")),
        sev("overlap", err("overlap")))))
