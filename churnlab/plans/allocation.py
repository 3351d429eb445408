"""Allocation jobs: candidates, greedy and exact lists, what-if analyses.

Every function takes (spark, tables_dir) plus keyword parameters with the
planning defaults, reads the score tables from ``tables_dir`` and returns a
DataFrame.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.allocate import (MONEY, SEGMENT_NAMES, check_budget, class_order,
                                         greedy_order, greedy_select, optimal_allocate,
                                         roi_metrics, segment_top_up, solve_knapsack,
                                         within_reach)
from churnlab.operators.ordered import asc, desc, running_totals
from churnlab.operators.quantiles import quantile_values
from churnlab.plans.common import (DEFAULT_BUDGET, DEFAULT_MINIMUM, candidates,
                                   materialize, reuse)
from churnlab.functions.stats import normal_quantile

SWEEP_BUDGETS = [float(b) for b in np.linspace(200.0, 5000.0, 24)]


def join_candidates_job(spark: SparkSession, root: str, run_id: str = "2026-12-u1",
                        model: str = "dr_learner", mode: str = "relative") -> DataFrame:
    """Candidates: uplift and CLV aligned per customer, bounded, banded and priced."""
    return candidates(spark, root, run_id, model, mode)


def risk_adjusted_uplift(spark: SparkSession, root: str, confidence: float = 0.8) -> DataFrame:
    """Uplift lowered by z standard errors (z one-sided at ``confidence``), floored at 0.005."""
    z = normal_quantile(confidence)
    cand = candidates(spark, root, keep_se=True)
    se = F.coalesce(F.col("tau_se"), F.lit(0.2) * F.col("tau_hat"))
    adj = F.greatest(F.col("tau_hat") - F.lit(z) * se, F.lit(0.005))
    return cand.select("customerID", "tau_hat", se.alias("se"), adj.alias("tau_adjusted"),
                       (adj * F.col("clv")).alias("adjusted_value"))


def scenario_net_value(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate net value under base, optimistic, pessimistic and best-case views."""
    cand = candidates(spark, root)
    q80 = quantile_values(cand, "clv", [0.8], tiebreak="customerID")[0]
    scen = F.array(
        F.struct(F.lit("base").alias("scenario"), F.lit(1.0).alias("multiplier")),
        F.struct(F.lit("optimistic").alias("scenario"), F.lit(1.2).alias("multiplier")),
        F.struct(F.lit("pessimistic").alias("scenario"), F.lit(0.8).alias("multiplier")),
        F.struct(F.lit("best_case").alias("scenario"),
                 F.when(F.col("clv") >= F.lit(q80), 1.5).otherwise(0.0).alias("multiplier")))
    out = cand.select("customerID", "incremental_value", "treatment_cost",
                      F.inline(scen))
    return out.select("customerID", "scenario", F.col("multiplier").cast("double"),
                      (F.col("incremental_value") * F.col("multiplier")
                       - F.col("treatment_cost")).alias("net_value"))


def budget_check(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Warn when the budget exceeds total available value / 0.15; suggest 0.2 x value."""
    cand = candidates(spark, root)
    total = F.coalesce(F.sum("incremental_value"), F.lit(0.0))
    agg = cand.agg(total.alias("total_value"))
    return agg.select(
        F.lit(float(budget)).alias("budget"), "total_value",
        (F.col("total_value") / 0.15).alias("threshold"),
        (F.lit(float(budget)) > F.col("total_value") / 0.15).alias("warn"),
        (F.col("total_value") * 0.2).alias("suggested_budget"))


SCORE_INPUTS = ("uplift_scores", "survival_scores", "telco_customers")


def _ranked(spark, root, run_id: str = "2026-12-u1", model: str = "dr_learner") -> DataFrame:
    """Greedy-ordered profitable candidates, built once per session and input."""
    return reuse(spark, ("greedy_order", root, run_id, model), root, SCORE_INPUTS,
                 lambda: greedy_order(candidates(spark, root, run_id, model)))


def _by_class(spark, root, run_id: str = "2026-12-u1", model: str = "dr_learner") -> DataFrame:
    """Profitable candidates ranked within their segment, built once per session and input."""
    return reuse(spark, ("class_order", root, run_id, model), root, SCORE_INPUTS,
                 lambda: class_order(candidates(spark, root, run_id, model)))


def greedy_allocate_job(spark: SparkSession, root: str,
                        budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Greedy prefix by value per unit cost within the budget."""
    budget = check_budget(budget)
    ranked = _ranked(spark, root)
    return greedy_select(ranked, budget).select(
        "customerID", "position", "tenure_segment", "treatment_cost", "incremental_value",
        "bang_per_buck", "cumulative_cost")


def top_up_list(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    budget = check_budget(budget)
    return segment_top_up(_ranked(spark, root), budget, minimum)


def segment_top_up_job(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                       minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Greedy list with short segments topped up from leftover budget."""
    return top_up_list(spark, root, budget, minimum).select(
        "customerID", "tenure_segment", "treatment_cost", "incremental_value", "added")


def optimal_allocate_job(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                         minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Exact best list within the budget holding a minimum per segment."""
    cand = candidates(spark, root)
    return optimal_allocate(cand, budget, minimum, by_class=_by_class(spark, root),
                            ranked=_ranked(spark, root)).select(
        "customerID", "tenure_segment", "treatment_cost", "incremental_value", "status")


def roi_metrics_job(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                    minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Totals and ratios of the topped-up greedy list."""
    return roi_metrics(top_up_list(spark, root, budget, minimum))


def _sweep(spark: SparkSession, cand: DataFrame, budgets: list[float], minimum: int,
           ranked: DataFrame | None = None, by_class: DataFrame | None = None) -> list[dict]:
    ranked = ranked if ranked is not None else materialize(greedy_order(cand))
    aggs = []
    for i, b in enumerate(budgets):
        inside = F.col("cumulative_cost") <= F.lit(b)
        aggs += [F.count_if(inside).alias(f"c{i}"),
                 F.sum(F.when(inside, F.col("treatment_cost").cast(MONEY))).alias(f"t{i}"),
                 F.sum(F.when(inside, F.col("incremental_value"))).alias(f"g{i}")]
        aggs += [F.count_if(inside & (F.col("tenure_segment") == s)).alias(f"n{i}_{s}")
                 for s in SEGMENT_NAMES]
    g = ranked.where(F.col("cumulative_cost") <= max(budgets)).agg(*aggs).first()
    rows = []
    for i, b in enumerate(budgets):
        cost = float(g[f"t{i}"] or 0.0)
        gross = float(g[f"g{i}"] or 0.0)
        rows.append(dict(budget=b, method="greedy", status="heuristic",
                         customers=int(g[f"c{i}"]), total_cost=cost, net_value=gross - cost,
                         roi_ratio=(gross - cost) / cost if cost else 0.0,
                         **{f"n_{s}": int(g[f"n{i}_{s}"]) for s in SEGMENT_NAMES}))
    by_class = by_class if by_class is not None else materialize(class_order(cand))
    for sol in solve_knapsack(by_class, budgets, minimum):
        if sol.status == "optimal":
            cost, gross = sol.total_cost, sol.gross_value
            counts = {s: int(sol.counts.get(s, 0)) for s in SEGMENT_NAMES}
            n = sol.customers
            status = "optimal"
        else:
            m = roi_metrics(segment_top_up(ranked, sol.budget, minimum)).first()
            cost, gross, n = m["total_cost"], m["gross_value"], m["customers"]
            counts = {s: m[f"n_{s}"] for s in SEGMENT_NAMES}
            status = "greedy_fallback"
        rows.append(dict(budget=sol.budget, method="optimal", status=status, customers=n,
                         total_cost=cost, net_value=gross - cost,
                         roi_ratio=(gross - cost) / cost if cost else 0.0,
                         **{f"n_{s}": counts[s] for s in SEGMENT_NAMES}))
    return rows


SWEEP_SCHEMA = T.StructType([
    T.StructField("budget", T.DoubleType()), T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("customers", T.LongType()),
    T.StructField("total_cost", T.DoubleType()), T.StructField("net_value", T.DoubleType()),
    T.StructField("roi_ratio", T.DoubleType()), T.StructField("n_new", T.LongType()),
    T.StructField("n_mid", T.LongType()), T.StructField("n_long", T.LongType())])


def budget_sweep(spark: SparkSession, root: str, budgets: list[float] | None = None,
                 minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Greedy and exact results at each budget (default 24 from 200 to 5,000).

    One ranking of the candidates serves every budget: greedy metrics are
    conditional sums over the running cost, and the exact solver reads the class
    running sums in windows for all budgets at once.
    """
    budgets = budgets or SWEEP_BUDGETS
    cand = candidates(spark, root)
    return sweep_table(spark, cand, budgets, minimum, _ranked(spark, root), _by_class(spark, root))


def sweep_table(spark: SparkSession, cand: DataFrame, budgets: list[float], minimum: int,
                ranked: DataFrame | None = None, by_class: DataFrame | None = None) -> DataFrame:
    rows = _sweep(spark, cand, budgets, minimum, ranked, by_class)
    return spark.createDataFrame([tuple(r[f.name] for f in SWEEP_SCHEMA.fields) for r in rows],
                                 SWEEP_SCHEMA)


def peak_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget with the highest net value per method; the smallest budget wins ties."""
    sweep = budget_sweep(spark, root)
    best = F.max_by(F.struct("budget", "net_value", "customers"),
                    F.struct(F.col("net_value"), -F.col("budget")))
    return sweep.groupBy("method").agg(best.alias("b")).select(
        "method", "b.budget", "b.net_value", "b.customers")


def scenario_analysis(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Greedy (no top-up) under changed uplift, cost and target-group assumptions.

    The scenarios are stacked as a column and ranked in one grouped pass.
    """
    budget = check_budget(budget)
    return scenario_table(candidates(spark, root), budget)


def scenario_table(cand: DataFrame, budget: float) -> DataFrame:
    """Scenario rows for candidates ``cand`` at one budget (see scenario_analysis)."""
    return scenario_tables(cand, [budget]).drop("budget")


def scenario_tables(cand: DataFrame, budgets: list[float]) -> DataFrame:
    """Scenario rows at several budgets from one ranking of the stacked scenarios.

    The greedy order of each scenario does not depend on the budget, so every
    budget's list is a conditional sum over the same running cost.
    """
    q80 = quantile_values(cand, "clv", [0.8], tiebreak="customerID")[0]
    tau, cost = F.col("tau_hat"), F.col("treatment_cost")
    variants = {
        "base": (tau, cost, F.lit(True)),
        "uplift_up": (tau * 1.2, cost, F.lit(True)),
        "uplift_down": (tau * 0.8, cost, F.lit(True)),
        "cost_up": (tau, cost * 1.5, F.lit(True)),
        "high_value": (tau, cost, F.col("clv") >= F.lit(q80) if q80 is not None else F.lit(False)),
    }
    parts = []
    for name, (t, c, keep) in variants.items():
        parts.append(cand.where(keep).select(
            F.lit(name).alias("scenario"), "customerID", "clv", "tenure_segment",
            t.alias("tau_hat"), c.alias("treatment_cost")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    iv = F.col("tau_hat") * F.col("clv")
    stacked = stacked.withColumns({"incremental_value": iv,
                                   "bang_per_buck": iv / F.col("treatment_cost")})
    stats = stacked.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("candidates"), F.avg("tau_hat").alias("mean_uplift"),
        F.avg("incremental_value").alias("mean_value"))
    ranked = running_totals(
        materialize(within_reach(stacked, max(budgets), ["scenario"])), [desc("bang_per_buck"), asc("customerID")],
        {"cumulative_cost": F.col("treatment_cost").cast(MONEY)}, groups=["scenario"])
    aggs = []
    for i, b in enumerate(budgets):
        inside = F.col("cumulative_cost") <= F.lit(b)
        aggs += [F.count_if(inside).alias(f"n{i}"),
                 F.sum(F.when(inside, F.col("treatment_cost").cast(MONEY))).cast("double")
                 .alias(f"c{i}"),
                 F.sum(F.when(inside, F.col("incremental_value"))).alias(f"g{i}")]
    chosen = ranked.groupBy("scenario").agg(*aggs).select("scenario", F.inline(F.array(*[
        F.struct(F.lit(float(b)).alias("budget"), F.col(f"n{i}").alias("customers"),
                 F.col(f"c{i}").alias("total_cost"), F.col(f"g{i}").alias("gross"))
        for i, b in enumerate(budgets)])))
    grid = stats.withColumn("budget", F.explode(F.array(*[F.lit(float(b)) for b in budgets])))
    out = grid.join(chosen, ["scenario", "budget"], "left")
    c = F.coalesce(F.col("total_cost"), F.lit(0.0))
    g = F.coalesce(F.col("gross"), F.lit(0.0))
    return out.select("budget", "scenario", F.col("candidates").cast("long"), "mean_uplift",
                      "mean_value",
                      F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
                      c.alias("total_cost"), (g - c).alias("net_value"),
                      F.when(c == 0, 0.0).otherwise((g - c) / c).alias("roi_ratio"))


def method_comparison(spark: SparkSession, root: str, budget: float = DEFAULT_BUDGET,
                      minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Greedy-with-top-up against exact allocation at one budget, with wall times."""
    budget = check_budget(budget)
    return compare_methods(spark, candidates(spark, root), budget, minimum,
                           _ranked(spark, root), _by_class(spark, root))


def compare_methods(spark: SparkSession, cand: DataFrame, budget: float, minimum: int,
                    ranked: DataFrame | None = None,
                    by_class: DataFrame | None = None) -> DataFrame:
    """Greedy-with-top-up and exact rows for candidates ``cand`` at one budget."""
    t0 = time.perf_counter()
    ranked = ranked if ranked is not None else materialize(greedy_order(cand))
    greedy = roi_metrics(segment_top_up(ranked, budget, minimum)).first()
    t1 = time.perf_counter()
    opt_list = optimal_allocate(cand, budget, minimum, by_class=by_class, ranked=ranked)
    opt = roi_metrics(opt_list).first()
    status = opt_list.select("status").limit(1).collect()
    status = status[0][0] if status else "optimal"
    t2 = time.perf_counter()
    schema = T.StructType([
        T.StructField("method", T.StringType()), T.StructField("customers", T.LongType()),
        T.StructField("net_value", T.DoubleType()), T.StructField("roi_ratio", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()), T.StructField("is_optimal", T.BooleanType()),
        T.StructField("status", T.StringType())])
    rows = [("greedy", greedy["customers"], greedy["net_value"], greedy["roi_ratio"],
             t1 - t0, False, "heuristic"),
            ("optimal", opt["customers"], opt["net_value"], opt["roi_ratio"], t2 - t1,
             status == "optimal", status)]
    return spark.createDataFrame(rows, schema)
