"""Per-campaign, per-arm contact and 90-day churn counts, kept current from a stream.

Contacts arrive as files in any order and however late, and a contact may be
revised (a later ``recorded_at`` carries the outcome).  Each contact counts once,
by its latest version.

* ``applyInPandasWithState`` keyed by a hash bucket of contact_id keeps the
  bucket's latest version per contact in the state store and emits count deltas:
  -1 for a version that is replaced, +1 for the new one (only versions with
  treated 0 or 1 count).  A bucket holds many contacts, so each Python call works
  on a vectorised frame instead of one contact.
* ``foreachBatch`` adds each batch's deltas, summed per (campaign, arm), to the
  result table.  The result has one row per campaign and arm, so it is small and
  is rewritten as version ``batch_id``; replaying a batch after a restart
  rewrites the same version from the previous one, so nothing is counted twice.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnlab.session import ship_package
from churnlab.sources.tables import CAMPAIGN_CONTACTS
from churnlab.streaming.versioned import read_version, write_version

STATE_SCHEMA = T.StructType([
    T.StructField("contact_id", T.ArrayType(T.LongType())),
    T.StructField("recorded_at", T.ArrayType(T.TimestampType())),
    T.StructField("campaign_id", T.ArrayType(T.StringType())),
    T.StructField("treated", T.ArrayType(T.IntegerType())),
    T.StructField("churned_90d", T.ArrayType(T.IntegerType()))])

DELTA_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("treated", T.IntegerType()),
    T.StructField("d_contacts", T.LongType()), T.StructField("d_known", T.LongType()),
    T.StructField("d_churned", T.LongType())])

RESULT_COLUMNS = ["campaign_id", "treated", "contacts", "known", "churned"]
VERSION_COLUMNS = ["contact_id", "recorded_at", "campaign_id", "treated", "churned_90d"]
DEFAULT_STATE_BUCKETS = 1024


def _contributions(df: pd.DataFrame, sign: int) -> pd.DataFrame:
    valid = df["treated"].isin([0, 1])
    d = df[valid]
    known = d["churned_90d"].notna()
    return pd.DataFrame({
        "campaign_id": d["campaign_id"], "treated": d["treated"].astype("int64"),
        "d_contacts": sign, "d_known": known.astype("int64") * sign,
        "d_churned": (known & (d["churned_90d"] == 1)).astype("int64") * sign})


def latest_version_deltas(key, batches: Iterator[pd.DataFrame],
                          state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest version of each contact of one hash bucket; emit count changes.

    The bucket's state holds one entry per contact seen so far.  New rows replace
    an entry only when their recorded_at is later; every replacement retracts the
    old version's contribution and adds the new one's.
    """
    new = pd.concat([b[VERSION_COLUMNS] for b in batches], ignore_index=True)
    if new.empty:
        return
    if state.exists:
        st = state.get
        old = pd.DataFrame({c: list(v) for c, v in zip(VERSION_COLUMNS, st)})
        old["recorded_at"] = pd.to_datetime(old["recorded_at"])
        for c in ("contact_id", "treated", "churned_90d"):
            old[c] = pd.to_numeric(old[c])
    else:
        old = new.iloc[0:0].copy()
    new = new.sort_values(["contact_id", "recorded_at"]).drop_duplicates("contact_id", keep="last")
    merged = new.merge(old, on="contact_id", how="left", suffixes=("", "_old"))
    newer = merged["recorded_at_old"].isna() | (merged["recorded_at"] > merged["recorded_at_old"])
    changed = merged[newer]
    if changed.empty:
        return
    had_old = changed[changed["recorded_at_old"].notna()]
    retract = _contributions(pd.DataFrame({
        "campaign_id": had_old["campaign_id_old"], "treated": had_old["treated_old"],
        "churned_90d": had_old["churned_90d_old"]}), -1)
    add = _contributions(changed, 1)
    deltas = pd.concat([retract, add], ignore_index=True)
    kept = old[~old["contact_id"].isin(changed["contact_id"])]
    latest = pd.concat([kept, changed[VERSION_COLUMNS]], ignore_index=True)
    state.update(tuple(
        [None if pd.isna(x) else (int(x) if c in ("contact_id", "treated", "churned_90d")
                                  else x) for x in latest[c].tolist()]
        for c in VERSION_COLUMNS))
    if not deltas.empty:
        yield (deltas.groupby(["campaign_id", "treated"], as_index=False, dropna=False)
               [["d_contacts", "d_known", "d_churned"]].sum())


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.select(
        "campaign_id", F.col("treated").cast("int"), F.col("contacts").cast("long"),
        F.col("known").cast("long"), F.col("churned").cast("long"),
        F.when(F.col("known") > 0, F.col("churned") / F.col("known")).alias("churn_rate"))


def apply_deltas(result_path: str):
    """foreachBatch sink: version ``batch_id`` = version ``batch_id - 1`` + deltas."""
    def sink(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        prev = read_version(spark, result_path, batch_id - 1) if batch_id > 0 else None
        d = deltas.groupBy("campaign_id", "treated").agg(
            F.sum("d_contacts").alias("contacts"), F.sum("d_known").alias("known"),
            F.sum("d_churned").alias("churned"))
        merged = d if prev is None else prev.select(*RESULT_COLUMNS).unionByName(d)
        merged = merged.groupBy("campaign_id", "treated").agg(
            F.sum("contacts").alias("contacts"), F.sum("known").alias("known"),
            F.sum("churned").alias("churned")).where(F.col("contacts") != 0)
        write_version(merged.coalesce(1), result_path, batch_id)
    return sink


def start(spark: SparkSession, source: str, checkpoint: str, result_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          file_pattern: str | None = None, state_buckets: int = DEFAULT_STATE_BUCKETS):
    """Start the stream over contact files in the folder ``source``; returns the query.

    ``file_pattern`` restricts the files read (a glob on file names).
    ``state_buckets`` fixes how contacts are grouped in the state store; it is
    part of the checkpoint, so size it once for the expected number of contacts
    (about a thousand contacts per bucket keeps each state entry small).
    """
    ship_package(spark)
    reader = spark.readStream.schema(CAMPAIGN_CONTACTS).format("parquet")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    contacts = reader.load(source)
    bucket = F.pmod(F.xxhash64("contact_id"), F.lit(state_buckets)).alias("_bucket")
    deltas = contacts.select(bucket, *VERSION_COLUMNS).groupBy("_bucket").applyInPandasWithState(
        latest_version_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    writer = (deltas.writeStream.foreachBatch(apply_deltas(result_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    cur = read_version(spark, result_path)
    if cur is None:
        empty = spark.createDataFrame([], "campaign_id string, treated int, contacts long, "
                                          "known long, churned long")
        return with_rate(empty)
    return with_rate(cur)


def batch_counts(contacts: DataFrame) -> DataFrame:
    """The same counts computed over the whole table at once."""
    from churnlab.sources.clean import latest_contacts, valid_arm
    latest = latest_contacts(contacts).where(valid_arm(F.col("treated")))
    agg = latest.groupBy("campaign_id", "treated").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("churned_90d").isNotNull()).alias("known"),
        F.count_if(F.col("churned_90d") == 1).alias("churned"))
    return with_rate(agg)
