"""Batch processing of queued budget requests.

Requests are few and the queue does not grow with the customer base, so it is
read to the driver.  Accepted requests are grouped by (uplift run, model): the
candidates of a group are built and ranked once, and the exact solver handles
every budget of the group with the same segment minimum in one call.  Target
lists of all accepted requests are written in one pass per group, partitioned by
request_id.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.allocate import MONEY, roi_metrics, segment_top_up, solve_knapsack
from churnlab.operators.ordered import dense_rank_desc
from churnlab.plans.allocation import (SWEEP_BUDGETS, _by_class, _ranked, scenario_tables,
                                       sweep_table)
from churnlab.plans.common import candidates, materialize
from churnlab.plans.reports import CRM_COLUMNS
from churnlab.session import output_dir
from churnlab.sources.tables import read_table

MODELS = ("s_learner", "dr_learner", "ensemble")
RESULT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("customers", T.LongType()),
    T.StructField("total_cost", T.DoubleType()), T.StructField("gross_value", T.DoubleType()),
    T.StructField("net_value", T.DoubleType())])


def validate(req, known_runs: set[str]) -> str | None:
    """First failed check of a request, or None when it can be planned."""
    if req["budget"] is None or not req["budget"] > 0:
        return "bad_budget"
    if req["model"] not in MODELS:
        return "bad_model"
    if req["run_id"] not in known_runs:
        return "unknown_run"
    return None


COMPARISON_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("customers", T.LongType()), T.StructField("net_value", T.DoubleType()),
    T.StructField("roi_ratio", T.DoubleType()), T.StructField("seconds", T.DoubleType()),
    T.StructField("is_optimal", T.BooleanType()), T.StructField("status", T.StringType())])


def comparison_rows(rid: int, ranked: DataFrame, budget: float, minimum: int,
                    sol, solve_seconds: float) -> list[tuple]:
    """Greedy-with-top-up against the already solved exact list for one request."""
    t0 = time.perf_counter()
    g = roi_metrics(segment_top_up(ranked, budget, minimum)).first()
    greedy_seconds = time.perf_counter() - t0
    rows = [(rid, "greedy", g["customers"], g["net_value"], g["roi_ratio"], greedy_seconds,
             False, "heuristic")]
    if sol.status == "optimal":
        roi = sol.net_value / sol.total_cost if sol.total_cost else 0.0
        rows.append((rid, "optimal", sol.customers, sol.net_value, roi, solve_seconds, True,
                     "optimal"))
    else:
        rows.append((rid, "optimal", g["customers"], g["net_value"], g["roi_ratio"],
                     solve_seconds, False, "greedy_fallback"))
    return rows


def _write(df: DataFrame, *parts: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_id").parquet(output_dir(df.sparkSession, "budget_requests", *parts)))


def process_budget_requests(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """One summary row per queued request; invalid requests are rejected with a reason."""
    requests = read_table(spark, root, "budget_requests").collect()
    known_runs = {r[0] for r in read_table(spark, root, "uplift_scores")
                  .select("run_id").distinct().collect()}
    out: dict[int, tuple] = {}
    groups: dict[tuple[str, str], list] = defaultdict(list)
    for r in requests:
        reason = validate(r, known_runs)
        if reason:
            out[r["request_id"]] = (r["request_id"], "rejected", reason, None, None, None, None)
        else:
            groups[(r["run_id"], r["model"])].append(r)
    for (run_id, model), reqs in groups.items():
        cand = candidates(spark, root, run_id, model, check=False)
        if cand.limit(1).count() == 0:
            for r in reqs:
                out[r["request_id"]] = (r["request_id"], "optimal", None, 0, 0.0, 0.0, 0.0)
            continue
        by_class = _by_class(spark, root, run_id, model)
        ranked = _ranked(spark, root, run_id, model)
        lists = []
        by_min: dict[int, list] = defaultdict(list)
        for r in reqs:
            by_min[int(r["min_per_segment"] or 0)].append(r)
        solved: dict[int, tuple] = {}
        for minimum, rs in by_min.items():
            t0 = time.perf_counter()
            sols = solve_knapsack(by_class, [float(r["budget"]) for r in rs], minimum)
            per_request = (time.perf_counter() - t0) / max(1, len(rs))
            for r, sol in zip(rs, sols):
                rid = r["request_id"]
                solved[rid] = (sol, per_request)
                if sol.status == "optimal":
                    out[rid] = (rid, "optimal", None, sol.customers, sol.total_cost,
                                sol.gross_value, sol.gross_value - sol.total_cost)
                    lists.append(("optimal", rid, sol.counts, None))
                else:
                    inside = ranked.where(F.col("cumulative_cost") <= float(r["budget"]))
                    m = inside.agg(F.count(F.lit(1)).alias("n"),
                                   F.coalesce(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double"),
                                              F.lit(0.0)).alias("c"),
                                   F.coalesce(F.sum("incremental_value"), F.lit(0.0)).alias("g")).first()
                    out[rid] = (rid, "greedy_fallback", None, m["n"], m["c"], m["g"], m["g"] - m["c"])
                    lists.append(("greedy_fallback", rid, None, float(r["budget"])))
        if not write:
            continue
        limits = [(rid, seg, int(n)) for kind, rid, counts, _ in lists if kind == "optimal"
                  for seg, n in counts.items() if seg is not None and n]
        parts = []
        if limits:
            lim = spark.createDataFrame(limits, "request_id long, tenure_segment string, lim int")
            parts.append(by_class.join(F.broadcast(lim), "tenure_segment")
                         .where(F.col("class_rank") <= F.col("lim"))
                         .withColumn("status", F.lit("optimal")))
        for kind, rid, _, budget in lists:
            if kind == "greedy_fallback":
                parts.append(ranked.where(F.col("cumulative_cost") <= budget)
                             .withColumn("request_id", F.lit(rid).cast("long"))
                             .withColumn("status", F.lit("greedy_fallback")))
        if parts:
            cols = ["request_id", "customerID", "clv", "tau_hat", "incremental_value",
                    "treatment_cost", "tenure_segment", "status"]
            sel = parts[0].select(*cols)
            for p in parts[1:]:
                sel = sel.unionByName(p.select(*cols))
            sel = materialize(sel.withColumn(
                "_ratio", F.col("incremental_value") / F.col("treatment_cost")))
            sel = dense_rank_desc(sel, "_ratio", "priority_score", ["request_id"]).withColumn(
                "treatment_recommendation", F.lit("target"))
            _write(sel.select("request_id", *CRM_COLUMNS), "target_lists")
        scen = [r for r in reqs if r["run_scenarios"]]
        if scen:
            tables = scenario_tables(cand, sorted({float(r["budget"]) for r in scen}))
            ids = spark.createDataFrame([(r["request_id"], float(r["budget"])) for r in scen],
                                        "request_id long, budget double")
            _write(tables.join(F.broadcast(ids), "budget"), "scenarios")
        sweeps: dict[int, DataFrame] = {}
        comparisons: list[tuple] = []
        for r in reqs:
            rid, budget = r["request_id"], float(r["budget"])
            minimum = int(r["min_per_segment"] or 0)
            if r["run_sweep"]:
                if minimum not in sweeps:
                    sweeps[minimum] = materialize(sweep_table(spark, cand, SWEEP_BUDGETS, minimum,
                                                              ranked, by_class))
                _write(sweeps[minimum].withColumn("request_id", F.lit(rid).cast("long")), "sweeps")
            if r["run_comparison"]:
                comparisons += comparison_rows(rid, ranked, budget, minimum, *solved[rid])
        if comparisons:
            _write(spark.createDataFrame(comparisons, COMPARISON_SCHEMA), "comparisons")
    rows = [out[r["request_id"]] for r in requests]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
