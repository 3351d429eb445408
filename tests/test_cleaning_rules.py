"""Hand-made inputs for rules of cleaning, labels and small groups."""

from pyspark.sql import functions as F
from churnlab.operators import prepare as P
from churnlab.plans import contacts


def test_churn_label_ignores_any_white_space(spark):
    texts = ["Yes", "yes\t", "\nYES", " Yes ", "No", "yes!", None]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(P.event_flag(F.col("c"))).collect()]
    assert got == [1, 1, 1, 1, 0, 0, 0]


def test_only_digits_spell_a_number(spark):
    texts = ["12", " 1.5\t", "12d", "NaN", "Infinity", "1e3", ".5", "", "1,2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.numeric_text(F.col("t"))).collect()]
    assert got == [12.0, 1.5, None, None, None, 1000.0, 0.5, None, None]


def test_fingerprint_sees_a_value_move_into_a_null_cell(spark):
    def of(rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(P.fingerprint(df)).first()[0]
    assert of([("x", None)]) != of([(None, "x")])
    assert of([("x", "y"), ("z", None)]) == of([("z", None), ("x", "y")])


def test_contact_jobs_read_folders_and_go_on_where_they_stopped(spark, data_dir, tmp_path):
    single = f"{data_dir}/sf0.001"
    root = str(tmp_path)
    feed = spark.read.parquet(f"{single}/campaign_contacts.parquet")
    spark.read.parquet(f"{single}/telco_customers.parquet").write.parquet(
        f"{root}/telco_customers.parquet")
    early = F.pmod(F.xxhash64("contact_id"), F.lit(2)) == 0
    feed.where(early).write.parquet(f"{root}/campaign_contacts.parquet")
    first = contacts.contact_outcomes_stream(spark, root).collect()
    feed.where(~early).write.mode("append").parquet(f"{root}/campaign_contacts.parquet")
    both = contacts.contact_outcomes_stream(spark, root).collect()
    whole = contacts.contact_outcomes_stream(spark, single).collect()
    assert 0 < len(first) and sorted(both) == sorted(whole)
    contacts.ingest_campaign_contacts(spark, root)
    again = contacts.ingest_campaign_contacts(spark, root)
    assert again.count() == contacts.ingest_campaign_contacts(spark, single).count()
