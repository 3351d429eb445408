import tempfile

from pyspark.sql import functions as F

from churnlab.sources.tables import read_table
from churnlab.streaming import contact_ingest, contact_outcomes


def _split_files(spark, data_dir, parts):
    """Write the contact table as several files, each a hash slice of the rows."""
    src = read_table(spark, f"{data_dir}/sf0.001", "campaign_contacts")
    out = tempfile.mkdtemp(prefix="contacts-")
    for i in range(parts):
        (src.where(F.pmod(F.xxhash64("contact_id", "recorded_at"), F.lit(parts)) == i)
         .coalesce(1).write.parquet(f"{out}/part={i}"))
    return src, out, [f"{out}/part={i}" for i in range(parts)]


def _rows(df):
    return sorted(tuple(r) for r in df.orderBy("campaign_id", "treated").collect())


def test_stream_with_restart_equals_batch(spark, data_dir):
    src, _, files = _split_files(spark, data_dir, 4)
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="run-")
    # First two slices arrive, the job runs and stops; then the rest arrive.
    for f in files[:2]:
        spark.read.parquet(f).write.mode("append").parquet(feed)
    q = contact_outcomes.start(spark, feed, f"{run}/ckpt", f"{run}/result",
                               max_files_per_trigger=1, state_buckets=16)
    q.awaitTermination()
    for f in files[2:]:
        spark.read.parquet(f).write.mode("append").parquet(feed)
    q = contact_outcomes.start(spark, feed, f"{run}/ckpt", f"{run}/result",
                               max_files_per_trigger=1, state_buckets=16)
    q.awaitTermination()
    got = contact_outcomes.current_counts(spark, f"{run}/result")
    assert _rows(got) == _rows(contact_outcomes.batch_counts(src))


def test_ingest_in_any_batches_gives_the_same_table(spark, data_dir):
    src, _, files = _split_files(spark, data_dir, 3)
    one = tempfile.mkdtemp(prefix="one-")
    many = tempfile.mkdtemp(prefix="many-")
    contact_ingest.ingest(spark, files, one)
    for f in reversed(files):
        contact_ingest.ingest(spark, f, many)
    contact_ingest.ingest(spark, files[0], many)  # a repeated batch changes nothing
    a = contact_ingest.contacts_table(spark, one)
    b = contact_ingest.contacts_table(spark, many)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == a.select("contact_id").distinct().count()
    q = contact_ingest.quarantine_table(spark, many)
    assert q.where(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in a.select("channel").distinct().collect()) <= set(contact_ingest.CHANNELS)
