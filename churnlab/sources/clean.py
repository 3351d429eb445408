"""Collapse repeated rows of the raw tables.

All functions here shuffle once on their key and aggregate with a map-side
partial step, so a key that holds a large share of the rows is combined before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_KEY = ["customerID", "run_id", "model"]


def distinct_customers(raw: DataFrame, key: str = "customerID") -> DataFrame:
    """One row per key whose rows are all equal; ambiguous keys are dropped.

    Exact repeats collapse to one row.  A key with two or more different rows is
    not output: we cannot tell which extract is right.  The minimum and maximum
    of the whole row as a struct are equal exactly when every row of the key is
    the same, which makes this a single partial aggregation.
    """
    cols = raw.columns
    row = F.struct(*[F.col(c) for c in cols])
    agg = raw.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")


def ambiguous_customers(raw: DataFrame, key: str = "customerID") -> DataFrame:
    """Keys with two or more distinct rows, with the number of distinct rows."""
    cols = raw.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (raw.groupBy(key)
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                 F.count_distinct(F.xxhash64(*[F.col(c) for c in cols])).alias("versions"))
            .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, "versions"))


def dedupe_scores(scores: DataFrame, run_id: str | None = None,
                  model: str | None = None) -> DataFrame:
    """Score rows with repeats collapsed, optionally for one run and model.

    Rows equal in (customerID, run_id, model) are copies, so any one of them
    stands for the group.  The filters sit before the aggregation and reach the
    Parquet scan as pushed filters.
    """
    if run_id is not None:
        scores = scores.where(F.col("run_id") == F.lit(run_id))
    if model is not None:
        scores = scores.where(F.col("model") == F.lit(model))
    return scores.dropDuplicates(SCORE_KEY)


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """One row per contact_id: the version with the greatest recorded_at.

    Rows equal in (contact_id, recorded_at) are copies, so the maximum of the
    row as a struct led by recorded_at picks the latest version exactly.
    """
    rest = [c for c in contacts.columns if c not in ("contact_id", "recorded_at")]
    row = F.struct(F.col("recorded_at"), *[F.col(c) for c in rest])
    return (contacts.groupBy("contact_id").agg(F.max(row).alias("_v"))
            .select("contact_id", *[F.col("_v")[c].alias(c) for c in rest],
                    F.col("_v.recorded_at").alias("recorded_at"))
            .select(*contacts.columns))


def valid_arm(col: Column) -> Column:
    return col.isNotNull() & col.isin(0, 1)
