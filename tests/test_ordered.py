import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlab.operators.ordered import (asc, average_ranks, dense_rank_desc, desc, row_numbers,
                                        running_totals)
from churnlab.operators.quantiles import exact_quantiles


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"id": [f"c{i:04d}" for i in range(n)],
                        "g": rng.integers(0, 3, n).astype(str),
                        "score": np.round(rng.random(n), 1),  # heavy ties on purpose
                        "cost": rng.integers(1, 10, n).astype(float)})
    return pdf, spark.createDataFrame(pdf)


def test_running_totals_match_pandas_across_many_ranges(spark):
    pdf, df = _frame(spark)
    out = running_totals(df, [desc("score"), asc("id")], {"cum": F.col("cost")},
                         rows_per_bucket=37).toPandas()
    exp = pdf.sort_values(["score", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["position"] = np.arange(1, len(exp) + 1)
    exp["cum"] = exp["cost"].cumsum()
    got = out.set_index("id").loc[exp["id"]]
    assert (got["position"].to_numpy() == exp["position"].to_numpy()).all()
    assert np.allclose(got["cum"].to_numpy(), exp["cum"].to_numpy())


def test_grouped_positions_restart_per_group(spark):
    pdf, df = _frame(spark)
    out = row_numbers(df, [asc("score"), asc("id")], ["g"], group_size="n",
                      rows_per_bucket=50).toPandas()
    for g, part in out.groupby("g"):
        exp = pdf[pdf.g == g].sort_values(["score", "id"])
        got = part.set_index("id").loc[exp["id"], "position"].to_numpy()
        assert (got == np.arange(1, len(exp) + 1)).all()
        assert (part["n"] == len(exp)).all()


def test_same_result_whatever_the_partitioning(spark):
    _, df = _frame(spark)
    a = running_totals(df.repartition(7), [desc("score"), asc("id")], {"c": F.col("cost")},
                       rows_per_bucket=60).orderBy("id").collect()
    b = running_totals(df.coalesce(1), [desc("score"), asc("id")], {"c": F.col("cost")}).orderBy(
        "id").collect()
    assert a == b


def test_dense_rank_ties_share_a_rank(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 2.0), ("d", None), ("e", 1.0)],
                               "id string, v double")
    got = {r["id"]: r["rk"] for r in dense_rank_desc(df, "v", "rk", rows_per_bucket=2).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": None, "e": 3}


def test_exact_quantiles_interpolate_like_numpy(spark):
    pdf, df = _frame(spark, 101)
    levels = [0.0, 0.1, 0.3, 0.5, 0.8, 1.0]
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, "cost", levels, tiebreak="id",
                                                         rows_per_bucket=13).collect()}
    for q in levels:
        assert abs(got[q] - np.quantile(pdf["cost"], q)) < 1e-12


def test_empty_input(spark):
    df = spark.createDataFrame([], "id string, v double")
    assert running_totals(df, [asc("v"), asc("id")], {"c": F.col("v")}).count() == 0


@pytest.mark.parametrize("chunk", [7, 60, 10_000])
def test_average_ranks_carry_ties_across_chunks(spark, chunk):
    pdf, _ = _frame(spark)
    pdf.loc[pdf["id"] > "c0100", "score"] = 0.0  # most rows share one value
    pdf.loc[5, "score"] = -0.0
    rows = [(i, g, None if i == "c0007" else s) for i, g, s in
            pdf[["id", "g", "score"]].itertuples(index=False, name=None)]
    pdf.loc[7, "score"] = np.nan
    df = spark.createDataFrame(rows, "id string, g string, score double")
    got = average_ranks(df, "score", "id", "rank", ["g"], chunk).toPandas().set_index("id")["rank"]
    want = pdf.assign(rank=pdf.groupby("g")["score"].rank()).set_index("id")["rank"]
    assert np.allclose(got.astype(float).loc[want.index], want, equal_nan=True)
