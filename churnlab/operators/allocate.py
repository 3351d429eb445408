"""Budgeted choice of whom to contact.

Candidates carry an uplift estimate (``tau_hat``, the churn reduction an offer
buys), a predicted lifetime value (``clv``), a value segment with its offer cost
and the expected incremental value ``tau_hat * clv``.

* ``greedy_allocate`` takes candidates by value per unit cost and stops at the
  first one that does not fit (a prefix, never skipping ahead).
* ``segment_top_up`` adds the best missing rows of segments left below a minimum,
  from leftover budget only.
* ``optimal_allocate`` solves the 0/1 knapsack exactly.  Offer costs take a few
  integer values (one per segment), and among equal-cost rows an optimum takes
  the best rows first, so a solution is one count per cost class.  By the
  proximity theorem of Eisenbrand and Weismantel (2018, "Proximity results and
  faster algorithms for integer programming using the Steinitz lemma"), some
  optimum lies within L1 distance 2*D + 1 of the LP optimum, D being the largest
  cost.  The LP optimum is the fractional ratio-greedy prefix, so we read each
  class's running sums in a window of that width around the greedy count and
  enumerate the windows on the driver: a bounded amount of data whatever the
  number of candidates, with no row cap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.context import baseline_churn
from churnlab.operators.ordered import (DEFAULT_ROWS_PER_BUCKET, asc, desc,
                                        running_totals)
from churnlab.sources.clean import dedupe_scores

# Value bands on predicted CLV with their offer cost: (lower, upper] -> segment.
SEGMENTS = [("new", 0.0, 200.0, 10.0), ("mid", 200.0, 400.0, 8.0),
            ("long", 400.0, None, 5.0)]
UNBANDED_COST = 5.0
SEGMENT_NAMES = [s[0] for s in SEGMENTS]
MIN_UPLIFT = 0.005
MONEY = "decimal(38,6)"


def value_segments(df: DataFrame, clv: str = "clv") -> DataFrame:
    """Add tenure_segment and treatment_cost from the CLV band."""
    seg = None
    cost = None
    v = F.col(clv)
    for name, lo, hi, c in SEGMENTS:
        cond = v > lo if hi is None else (v > lo) & (v <= hi)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
        cost = F.when(cond, F.lit(c)) if cost is None else cost.when(cond, F.lit(c))
    return df.withColumns({"tenure_segment": seg,
                           "treatment_cost": cost.otherwise(F.lit(UNBANDED_COST))})


def join_candidates(uplift: DataFrame, survival: DataFrame, customers: DataFrame | None,
                    run_id: str = "2026-12-u1", model: str = "dr_learner",
                    mode: str = "relative", value_run: str = "2026-12-s1",
                    value_model: str = "cox", keep_se: bool = False) -> DataFrame:
    """One row per customer with uplift, CLV, segment, cost and value.

    Uplift rows below 0.005 are dropped first; then in 'relative' mode uplift is
    capped at the customer's baseline churn (where known), since an offer cannot
    remove more churn than there is.  All joins are on customerID, so Spark
    shuffles each input once on the same key.
    """
    if mode not in ("relative", "absolute"):
        raise ValueError(f"unknown mode {mode!r}")
    up = (dedupe_scores(uplift, run_id, model).where(F.col("tau_hat").isNotNull())
          .select("customerID", "tau_hat", *(["tau_se"] if keep_se else [])))
    clv = (dedupe_scores(survival, value_run, value_model)
           .where(F.col("predicted_clv").isNotNull())
           .select("customerID", F.col("predicted_clv").alias("clv")))
    cand = up.join(clv, "customerID", "inner").where(F.col("tau_hat") >= MIN_UPLIFT)
    if mode == "relative" and customers is not None:
        base = baseline_churn(customers).select("customerID", "base_churn_probability")
        cand = cand.join(base, "customerID", "left").withColumn(
            "tau_hat", F.when(F.col("base_churn_probability").isNull(), F.col("tau_hat"))
            .otherwise(F.least(F.col("tau_hat"), F.col("base_churn_probability"))))
    cand = value_segments(cand)
    iv = F.col("tau_hat") * F.col("clv")
    return cand.select(
        "customerID", "tau_hat", "clv", "tenure_segment", "treatment_cost",
        iv.alias("incremental_value"),
        (iv / F.col("treatment_cost")).alias("bang_per_buck"),
        *(["tau_se"] if keep_se else []))


def require_rows(df: DataFrame, message: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(message)


def check_budget(budget: float | None) -> float:
    if budget is None or not budget > 0:
        raise ValueError(f"budget must be positive, got {budget!r}")
    return float(budget)


def profitable(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("incremental_value") > F.col("treatment_cost"))


def greedy_order(candidates: DataFrame,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Profitable candidates with greedy ``position`` and ``cumulative_cost``.

    Order: bang_per_buck descending, customerID ascending.  Costs accumulate as
    decimals so rounding cannot move the budget cutoff.
    """
    ranked = running_totals(
        profitable(candidates), [desc("bang_per_buck"), asc("customerID")],
        {"cumulative_cost": F.col("treatment_cost").cast(MONEY)},
        rows_per_bucket=rows_per_bucket)
    return ranked.withColumn("cumulative_cost", F.col("cumulative_cost").cast("double"))


def within_reach(candidates: DataFrame, budget: float, groups: list[str]) -> DataFrame:
    """The first profitable candidates of the greedy order, at least all that ``budget`` pays for.

    Costs are totalled by steps of one percent in ``bang_per_buck``.  The steps that start within the
    budget stay whole, so running costs over them are those over all candidates, and the others need
    not be sorted.
    """
    rows = profitable(candidates).withColumn("_step", F.floor(F.log("bang_per_buck") * 100))
    better = Window.partitionBy(*groups).orderBy(F.desc("_step")).rowsBetween(
        Window.unboundedPreceding, -1)
    steps = rows.groupBy(*groups, "_step").agg(F.sum(F.col("treatment_cost").cast(MONEY)).alias("_cost")) \
        .withColumn("_spent", F.coalesce(F.sum("_cost").over(better), F.lit(0)))
    last = steps.where(F.col("_spent") <= budget).groupBy(*groups).agg(F.min("_step").alias("_last"))
    return rows.join(F.broadcast(last), groups).where(F.col("_step") >= F.col("_last")) \
        .select(*candidates.columns)


def greedy_select(ranked: DataFrame, budget: float) -> DataFrame:
    return ranked.where(F.col("cumulative_cost") <= F.lit(budget))


def greedy_allocate(candidates: DataFrame, budget: float = 50000.0,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Greedy prefix by value per unit cost that fits the budget."""
    budget = check_budget(budget)
    return greedy_select(greedy_order(candidates, rows_per_bucket), budget)


def segment_top_up(ranked: DataFrame, budget: float, minimum: int = 1) -> DataFrame:
    """Greedy list plus the best missing rows of segments below ``minimum``.

    ``ranked`` is the output of :func:`greedy_order`.  Segments are visited in the
    order of their best profitable row; each takes its first missing rows in
    greedy order and keeps one only if the leftover budget covers it.  The rows
    considered are at most (segments x minimum), so the sequential fold over
    them runs on the driver.
    """
    budget = check_budget(budget)
    selected = greedy_select(ranked, budget)
    base = selected.withColumn("added", F.lit(False))
    if minimum <= 0:
        return base
    seg_stats = (ranked.where(F.col("tenure_segment").isNotNull())
                 .groupBy("tenure_segment")
                 .agg(F.min("position").alias("first_position"),
                      F.count_if(F.col("cumulative_cost") <= budget).alias("chosen"))
                 .collect())
    short = {r["tenure_segment"]: minimum - r["chosen"] for r in seg_stats
             if r["chosen"] < minimum}
    if not short:
        return base
    total_spent = selected.agg(F.coalesce(F.sum(F.col("treatment_cost").cast(MONEY)),
                                          F.lit(0))).first()[0]
    leftover = budget - float(total_spent)
    order = {r["tenure_segment"]: r["first_position"] for r in seg_stats}
    w = Window.partitionBy("tenure_segment").orderBy("position")
    pool = (ranked.where((F.col("cumulative_cost") > budget)
                         & F.col("tenure_segment").isin(list(short)))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= minimum)
            .select("customerID", "tenure_segment", "position", "treatment_cost", "_rn")
            .collect())
    pool = sorted(pool, key=lambda r: (order[r["tenure_segment"]], r["position"]))
    added = []
    for r in pool:
        if r["_rn"] > short[r["tenure_segment"]]:
            continue
        if leftover >= r["treatment_cost"]:
            leftover -= r["treatment_cost"]
            added.append(r["customerID"])
    if not added:
        return base
    extra = (ranked.where(F.col("customerID").isin(added))
             .withColumn("added", F.lit(True)))
    return base.unionByName(extra)


# ---------------------------------------------------------------------------
# Exact allocation
# ---------------------------------------------------------------------------

@dataclass
class KnapsackSolution:
    budget: float
    status: str
    counts: dict = field(default_factory=dict)       # segment -> rows taken
    customers: int = 0
    total_cost: float = 0.0
    gross_value: float = 0.0
    net_value: float = 0.0


def class_order(candidates: DataFrame,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Profitable rows ranked within their segment by net value, best first."""
    prof = profitable(candidates).withColumn(
        "net_value", F.col("incremental_value") - F.col("treatment_cost"))
    return running_totals(
        prof, [desc("net_value"), asc("customerID")],
        {"class_net": F.col("net_value"),
         "class_gross": F.col("incremental_value"),
         "class_cost": F.col("treatment_cost").cast(MONEY)},
        groups=["tenure_segment"], position="class_rank", group_size="class_size",
        rows_per_bucket=rows_per_bucket)


def _class_filter(limits: dict, column: str = "class_rank") -> Column:
    """class_rank <= limit for the row's segment (limits keyed by segment or None)."""
    cond = F.lit(False)
    for seg, lim in limits.items():
        segc = F.col("tenure_segment").isNull() if seg is None else (
            F.col("tenure_segment") == F.lit(seg))
        cond = cond | (segc & (F.col(column) <= F.lit(int(lim))))
    return cond


def solve_knapsack(ranked_by_class: DataFrame, budgets: list[float], minimum: int = 1,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[KnapsackSolution]:
    """Exact optimum per budget from class-ranked rows (see the module doc).

    Returns one solution per budget; status is 'optimal', or 'infeasible' when
    the segment minimums cannot be met.
    """
    stats = (ranked_by_class.groupBy("tenure_segment")
             .agg(F.count(F.lit(1)).alias("size"), F.min("treatment_cost").alias("cmin"),
                  F.max("treatment_cost").alias("cmax")).collect())
    if not stats:
        return [KnapsackSolution(b, "optimal") for b in budgets]
    classes = {}
    for r in stats:
        if r["cmin"] != r["cmax"]:
            raise ValueError(f"segment {r['tenure_segment']!r} has more than one cost")
        c = float(r["cmin"])
        if c <= 0 or abs(c - round(c)) > 1e-9:
            raise ValueError("exact allocation needs positive whole-number costs")
        classes[r["tenure_segment"]] = {"size": int(r["size"]), "cost": int(round(c))}
    forced = {s: (minimum if s is not None else 0) for s in classes}
    feasible_min = all(classes[s]["size"] >= forced[s] for s in classes)
    width = 2 * max(1, max(v["cost"] for v in classes.values())) + 2
    forced_cost = sum(forced[s] * classes[s]["cost"] for s in classes)
    caps = [math.floor(b - forced_cost + 1e-9) for b in budgets]
    # LP (ratio-greedy) counts of the rows left after the forced minimums.  A class is taken in the order
    # of its ranks, so those that its cost alone puts beyond the largest budget are not needed.
    payable = {s: forced[s] + max(0, *caps) // v["cost"] + 1 for s, v in classes.items()}
    rest = ranked_by_class.where(~_class_filter(forced) & _class_filter(payable))
    rest = running_totals(rest.drop("position"), [desc("bang_per_buck"), asc("customerID")],
                          {"rest_cost": F.col("treatment_cost").cast(MONEY)},
                          position="rest_position", rows_per_bucket=rows_per_bucket)
    lp = {r["tenure_segment"]: r for r in rest.groupBy("tenure_segment").agg(
        *[F.count_if(F.col("rest_cost") <= F.lit(max(cap, -1))).alias(f"b{i}")
          for i, cap in enumerate(caps)]).collect()}
    windows = {}
    for s in classes:
        avail = classes[s]["size"] - forced[s]
        for i in range(len(budgets)):
            cnt = int(lp[s][f"b{i}"]) if s in lp else 0
            windows[(s, i)] = (max(0, cnt - width), min(avail, cnt + 1 + width))
    cond = F.lit(False)
    for s in classes:
        segc = F.col("tenure_segment").isNull() if s is None else (
            F.col("tenure_segment") == F.lit(s))
        ranks = {forced[s]}
        for i in range(len(budgets)):
            lo, hi = windows[(s, i)]
            ranks.update(range(forced[s] + lo, forced[s] + hi + 1))
        ranks.discard(0)
        if ranks:
            cond = cond | (segc & F.col("class_rank").isin(sorted(ranks)))
    rows = (ranked_by_class.where(cond)
            .select("tenure_segment", "class_rank", "class_net", "class_gross").collect())
    prefix = {s: {0: (0.0, 0.0)} for s in classes}
    for r in rows:
        prefix[r["tenure_segment"]][int(r["class_rank"])] = (float(r["class_net"]),
                                                             float(r["class_gross"]))
    seg_list = list(classes)
    out = []
    for i, budget in enumerate(budgets):
        if not feasible_min or caps[i] < 0:
            out.append(KnapsackSolution(budget, "infeasible"))
            continue
        axes_n, axes_net, axes_cost = [], [], []
        for s in seg_list:
            lo, hi = windows[(s, i)]
            ns = np.arange(lo, hi + 1)
            base_net = prefix[s][forced[s]][0]
            axes_n.append(ns)
            axes_net.append(np.array([prefix[s][forced[s] + n][0] - base_net for n in ns]))
            axes_cost.append(ns * classes[s]["cost"])
        grids = np.meshgrid(*axes_n, indexing="ij")
        net = sum(np.meshgrid(*axes_net, indexing="ij"))
        cost = sum(np.meshgrid(*axes_cost, indexing="ij"))
        net = np.where(cost <= caps[i], net, -np.inf)
        best = np.flatnonzero(net == net.max())
        pick = min(best, key=lambda j: (cost.flat[j], tuple(g.flat[j] for g in grids)))
        counts = {s: forced[s] + int(grids[k].flat[pick]) for k, s in enumerate(seg_list)}
        sol = KnapsackSolution(budget, "optimal", counts)
        for s, n in counts.items():
            if n:
                sol.customers += n
                sol.total_cost += n * classes[s]["cost"]
                sol.net_value += prefix[s][n][0]
                sol.gross_value += prefix[s][n][1]
        out.append(sol)
    return out


def optimal_allocate(candidates: DataFrame, budget: float = 50000.0, minimum: int = 1,
                     fallback: str = "top_up",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     by_class: DataFrame | None = None,
                     ranked: DataFrame | None = None) -> DataFrame:
    """Highest total net value within the budget, at least ``minimum`` per segment.

    Returns the selected candidate rows with ``status`` 'optimal'.  When the
    minimums cannot be met, the fallback list is returned with status
    'greedy_fallback': ``fallback='top_up'`` uses the greedy list with segment
    top-up, ``'greedy'`` the plain greedy list.
    """
    budget = check_budget(budget)
    if by_class is None:
        by_class = class_order(candidates, rows_per_bucket)
    sol = solve_knapsack(by_class, [budget], minimum, rows_per_bucket)[0]
    return selection_of(sol, candidates, by_class, fallback, minimum, rows_per_bucket, ranked)


def selection_of(sol: KnapsackSolution, candidates: DataFrame, by_class: DataFrame,
                 fallback: str = "top_up", minimum: int = 1,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 ranked: DataFrame | None = None) -> DataFrame:
    """Rows of a solved allocation, or of the fallback list when it was infeasible."""
    budget = sol.budget
    if sol.status == "optimal":
        cols = candidates.columns
        return (by_class.where(_class_filter(sol.counts)).select(*cols)
                .withColumn("status", F.lit("optimal")))
    if ranked is None:
        ranked = greedy_order(candidates, rows_per_bucket)
    if fallback == "greedy":
        lst = greedy_select(ranked, budget)
    else:
        lst = segment_top_up(ranked, budget, minimum)
    return lst.select(*candidates.columns).withColumn("status", F.lit("greedy_fallback"))


def roi_metrics(selection: DataFrame) -> DataFrame:
    """One row of totals and ratios for a contact list; zeros when empty.

    roi_ratio is net over cost and value_per_dollar gross over cost.
    """
    cost = F.coalesce(F.sum(F.col("treatment_cost").cast(MONEY)).cast("double"), F.lit(0.0))
    gross = F.coalesce(F.sum("incremental_value"), F.lit(0.0))
    agg = selection.agg(
        F.count(F.lit(1)).alias("customers"), cost.alias("total_cost"),
        gross.alias("gross_value"),
        *[F.count_if(F.col("tenure_segment") == s).alias(f"n_{s}") for s in SEGMENT_NAMES])
    c, g = F.col("total_cost"), F.col("gross_value")
    return agg.select(
        F.col("customers").cast("long").alias("customers"), c.alias("total_cost"),
        g.alias("gross_value"), (g - c).alias("net_value"),
        F.when(c == 0, 0.0).otherwise((g - c) / c).alias("roi_ratio"),
        F.when(F.col("customers") == 0, 0.0)
        .otherwise(c / F.col("customers")).alias("cost_per_customer"),
        F.when(c == 0, 0.0).otherwise(g / c).alias("value_per_dollar"),
        *[F.col(f"n_{s}").cast("long").alias(f"n_{s}") for s in SEGMENT_NAMES])
