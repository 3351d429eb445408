import itertools
import random

from pyspark.sql import functions as F

from churnlab.operators.allocate import (class_order, greedy_allocate, greedy_order,
                                         optimal_allocate, roi_metrics, segment_top_up,
                                         solve_knapsack, within_reach)

# Hand fixture: baseline churn 0.30 everywhere; cost follows the value segment.
ROWS = [("a", 600.0, 0.05, "long", 5.0), ("b", 500.0, 0.04, "long", 5.0),
        ("c", 300.0, 0.12, "mid", 8.0), ("d", 250.0, 0.088, "mid", 8.0),
        ("e", 200.0, 0.06, "new", 10.0), ("f", 450.0, -0.02, "long", 5.0)]


def _cands(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "customerID string, clv double, tau_hat double, "
                                     "tenure_segment string, treatment_cost double")
    iv = F.col("tau_hat") * F.col("clv")
    return df.withColumns({"incremental_value": iv,
                           "bang_per_buck": iv / F.col("treatment_cost")})


def _ids(df):
    return sorted(r["customerID"] for r in df.select("customerID").collect())


def _net(df):
    return roi_metrics(df).first()["net_value"]


def test_greedy_takes_the_ratio_prefix(spark):
    sel = greedy_allocate(_cands(spark), 23)
    assert _ids(sel) == ["a", "b", "c"] and abs(_net(sel) - 68) < 1e-9
    sel = greedy_allocate(_cands(spark), 12)
    assert _ids(sel) == ["a"] and abs(_net(sel) - 25) < 1e-9


def test_rows_beyond_the_budget_are_not_ranked(spark):
    cands = _cands(spark, [(f"c{i:04d}", 500.0, 0.02 + i % 97 / 1000, "long", 5.0)
                           for i in range(2000)]).withColumn("scenario", F.lit("base"))
    near = within_reach(cands, 100, ["scenario"])
    first = [sorted(greedy_order(c).where("cumulative_cost <= 100")
                    .select("customerID", "position", "cumulative_cost").collect()) for c in (cands, near)]
    assert first[0] == first[1] and len(first[0]) == 20 and near.count() < 100


def test_exact_with_one_per_segment(spark):
    sel = optimal_allocate(_cands(spark), 23, minimum=1)
    assert _ids(sel) == ["a", "c", "e"] and abs(_net(sel) - 55) < 1e-9
    assert {r["status"] for r in sel.collect()} == {"optimal"}


def test_infeasible_minimum_falls_back(spark):
    sel = optimal_allocate(_cands(spark), 22, minimum=1, fallback="greedy")
    assert _ids(sel) == ["a", "b", "c"]
    assert {r["status"] for r in sel.collect()} == {"greedy_fallback"}


def test_exact_without_minimum(spark):
    sel = optimal_allocate(_cands(spark), 12, minimum=0)
    assert _ids(sel) == ["a", "b"] and abs(_net(sel) - 40) < 1e-9


def test_top_up_adds_short_segments_from_leftover(spark):
    ranked = greedy_order(_cands(spark))
    got = {r["customerID"]: r["added"] for r in segment_top_up(ranked, 33, 1).collect()}
    assert got == {"a": False, "b": False, "c": False, "d": False}  # 7 left, e costs 10
    rows = [("m1", 400.0, 0.1, "mid", 8.0), ("m2", 360.0, 0.1, "mid", 8.0),
            ("l1", 500.0, 0.02, "long", 5.0)]
    ranked = greedy_order(_cands(spark, rows))
    got = {r["customerID"]: r["added"] for r in segment_top_up(ranked, 14, 1).collect()}
    assert got == {"m1": False, "l1": True}  # m2 ends the prefix; l1 fits the 6 left


def test_empty_list_gives_zero_metrics(spark):
    m = roi_metrics(_cands(spark).where("false")).first().asDict()
    assert m["customers"] == 0 and m["net_value"] == 0.0 and m["roi_ratio"] == 0.0


def _brute(items, budget, minimum):
    best = 0.0
    segs = {s for _, _, s, _ in items}
    for k in range(len(items) + 1):
        for combo in itertools.combinations(items, k):
            cost = sum(c for _, _, _, c in combo)
            if cost > budget:
                continue
            if minimum and any(sum(1 for x in combo if x[2] == s) < minimum for s in segs):
                continue
            best = max(best, sum(v - c for _, v, _, c in combo))
    return best


def test_exact_matches_brute_force_on_random_cases(spark):
    rng = random.Random(7)
    costs = {"long": 5.0, "mid": 8.0, "new": 10.0}
    for case in range(6):
        rows = []
        for i in range(11):
            seg = rng.choice(list(costs))
            clv = {"long": rng.uniform(401, 700), "mid": rng.uniform(201, 400),
                   "new": rng.uniform(1, 200)}[seg]
            rows.append((f"r{case}_{i:02d}", clv, rng.uniform(0.01, 0.2), seg, costs[seg]))
        cands = _cands(spark, rows)
        prof = [(r[0], r[1] * r[2], r[3], r[4]) for r in rows if r[1] * r[2] > r[4]]
        budget = rng.choice([20.0, 31.0, 47.0])
        minimum = rng.choice([0, 1])
        sols = solve_knapsack(class_order(cands, rows_per_bucket=3), [budget], minimum)
        want = _brute(prof, budget, minimum)
        if sols[0].status == "optimal":
            assert abs(sols[0].net_value - want) < 1e-6
        else:
            assert minimum == 1
