"""Lessons of past campaigns on hand-made contacts, against plain loops."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators.ordered import asc, dense_rank_desc, running_totals
from churnlab.plans import history, uplift

START = datetime(2026, 1, 1)


def _contacts(spark, n=300):
    """Made-up contacts; one customer has a third of them, and many share an instant."""
    draw = random.Random(5)
    rows = [(i, "hot" if i % 3 == 0 else f"c{draw.randrange(30)}",
             START + timedelta(days=draw.randrange(200)), draw.choice([0, 1, 1, None]),
             draw.choice([0.5, 0.4, 1.0, None]), draw.choice([0, 1, None])) for i in range(n)]
    return rows, spark.createDataFrame(
        rows, "contact_id long, customerID string, contacted_at timestamp, treated int, "
              "assignment_prob double, churned_90d int")


@pytest.mark.parametrize("rows_per_range", [None, "40"])
def test_recent_offers_equal_a_plain_count(spark, rows_per_range):
    rows, df = _contacts(spark)
    if rows_per_range:
        spark.conf.set("spark.churnlab.rowsPerRange", rows_per_range)
        spark.conf.set("spark.churnlab.singleRangeBytes", "0")
    try:
        got = {r.recent_offers: (r.contacts, r.treated) for r in history.fatigue(df).collect()}
    finally:
        spark.conf.unset("spark.churnlab.rowsPerRange")
        spark.conf.unset("spark.churnlab.singleRangeBytes")
    want = {}
    for _, who, at, arm, p, churned in rows:
        if arm is not None and churned is not None and p is not None and 0 < p < 1:
            n = sum(1 for r in rows if r[1] == who and r[3] == 1
                    and timedelta(0) < at - r[2] <= timedelta(days=90))
            seen = want.get(n, (0, 0))
            want[n] = seen[0] + 1, seen[1] + arm
    assert got == want


def test_latency_takes_the_first_row_with_an_outcome(spark):
    at = lambda d: START + timedelta(days=d)
    rows = [(1, at(95), at(0), "a", 1), (1, at(300), at(0), "a", 0), (1, at(1), at(0), "a", None),
            (2, at(80), at(0), "a", 0), (2, at(80), at(0), "a", 0), (3, at(9), at(0), "b", None)]
    df = spark.createDataFrame(rows, "contact_id long, recorded_at timestamp, contacted_at "
                                     "timestamp, campaign_id string, churned_90d int")
    [row] = history.latency(df).collect()
    assert (row.campaign_id, row.contacts, row.late, row.late_share) == ("a", 2, 1, 0.5)
    assert np.allclose([row.p50, row.p90, row.max_delay], [87.5, 93.5, 95.0])


def test_payback_compares_with_all_controls_of_the_campaign(spark):
    rows = [("k", "x", "OFF", 1, 0, 10.0), ("k", "y", "OFF", 1, 1, 10.0), ("k", "x", "NONE", 0, 1, 0.0),
            ("k", "y", "OTHER", 0, 1, 0.0), ("alone", "x", "OFF", 1, 0, 0.0)]
    contacts = spark.createDataFrame(rows, "campaign_id string, customerID string, offer_code "
                                           "string, treated int, churned_90d int, offer_cost double")
    clv = spark.createDataFrame([("x", 100.0), ("y", 60.0)], "customerID string, clv double")
    got = {r.campaign_id: r for r in history.payback(contacts, clv).collect()}
    k = got["k"]
    assert (k.treated, k.control, k.saved, k.gross_value, k.cost, k.net_value) == (
        2, 2, 50.0, 100.0, 20.0, 80.0)
    assert k.roi_ratio == 4.0
    margin = 1.959964 * 2 * np.sqrt(np.var([0, 60], ddof=1) / 2 + np.var([100, 60], ddof=1) / 2)
    assert np.isclose(k.net_high - k.net_value, margin)
    alone = got["alone"]
    assert (alone.treated, alone.control, alone.cost, alone.saved, alone.roi_ratio,
            alone.net_low) == (1, 0, 0.0, None, None, None)


@pytest.mark.parametrize("rows_per_range", [1000, 3])
def test_running_totals_keep_null_groups(spark, rows_per_range):
    df = spark.createDataFrame([(None if i % 2 else "g", i) for i in range(10)], "g string, v int")
    got = running_totals(df, [asc("v")], {"s": F.col("v")}, ["g"], group_size="n",
                         rows_per_bucket=rows_per_range).collect()
    assert sorted((r.v, r.position, r.s, r.n) for r in got) == [
        (v, v // 2 + 1, sum(range(v % 2, v + 1, 2)), 5) for v in range(10)]
    ranks = dense_rank_desc(df, "v", "r", ["g"], rows_per_bucket=rows_per_range).collect()
    assert sorted((r.v, r.r) for r in ranks) == [(v, 5 - v // 2) for v in range(10)]


def test_effects_do_not_read_notes(spark, data_dir):
    plan = uplift.campaign_effect(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scans and not any("agent_note" in line for line in scans)
