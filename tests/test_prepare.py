from pyspark.sql import functions as F

from churnlab.operators import prepare as P
from churnlab.plans import preparation
from churnlab.sources.tables import TELCO_CUSTOMERS

# The four-row subscriber fixture; one row has a missing tenure on purpose.
ROWS = [
    ("C1", "Male", 0, "Yes", "No", 1, "Yes", "No", "DSL", "No", "Yes", "No", "No", "Yes", "No",
     "Month-to-month", "Yes", "Electronic check", 29.85, "29.85", "No"),
    ("C2", "Female", 1, "No", "Yes", 12, "Yes", "Yes", "Fiber optic", "Yes", "No", "Yes", "No",
     "No", "Yes", "One year", "No", "Mailed check", 56.95, "657.3", "Yes"),
    ("C3", "Male", 0, "Yes", "No", 24, "No", None, "DSL", "No", None, "No", "Yes", "Yes", "No",
     "Two year", "Yes", "Bank transfer", None, "", "No"),
    ("C4", "Female", 1, "No", None, None, "Yes", "No", "No", None, "Yes", "No", "Yes", None,
     "Yes", "Month-to-month", "No", "Credit card", 70.35, "892.1", "Yes"),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, TELCO_CUSTOMERS)


def test_survival_targets(spark):
    got = P.survival_targets(_raw(spark)).orderBy("customerID").collect()
    assert [r["E"] for r in got] == [0, 1, 0, 1]
    assert [r["T"] for r in got] == [1, 12, 24, 0]
    assert [r["tenure_missing"] for r in got] == [False, False, False, True]
    assert got[2]["total_charges"] is None and got[1]["total_charges"] == 657.3


def test_messy_text_amounts_become_null(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("1,204.50",), ("N/A",), ("—",), ("",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(P.numeric_text(F.col("t"))).collect()]
    assert got == [12.5, None, None, None, None, None]


def test_medians_modes_and_vocabulary(spark):
    raw = _raw(spark)
    med = {r["column"]: r["median"] for r in P.median_fill_values(raw).collect()}
    assert med == {"MonthlyCharges": 56.95, "SeniorCitizen": 0.5, "tenure": 12.0}
    enc = P.FeatureEncoder.fit(raw)
    assert len(enc.one_hot_columns) == 34
    out = enc.transform(raw, ["customerID"]).orderBy("customerID").collect()
    assert out[3]["tenure"] == 12.0 and out[2]["MonthlyCharges"] == 56.95
    assert all(len(r["one_hot"]) == 34 for r in out)


def test_unseen_level_encodes_as_zeros(spark):
    enc = P.FeatureEncoder.fit(_raw(spark))
    odd = spark.createDataFrame([ROWS[0][:8] + ("Satellite",) + ROWS[0][9:]], TELCO_CUSTOMERS)
    row = enc.transform(odd, ["customerID"]).first()
    names = enc.one_hot_columns
    block = [v for n, v in zip(names, row["one_hot"]) if n.startswith("InternetService_")]
    assert block == [0.0] * len(block)


def test_validation_reports_every_rule(spark):
    rep = {(r["column"], r["rule"]): r["failures"]
           for r in P.validate_cleaned(_raw(spark)).collect()}
    assert rep[("Dependents", "not_null")] == 1
    assert rep[("tenure", "not_null")] == 1
    assert rep[("MonthlyCharges", "not_null")] == 1
    assert rep[("Churn", "in_set")] == 0 and rep[("customerID", "unique")] == 0


def test_split_counts_are_exact_and_stable(spark):
    rows = [(f"k{i:05d}", i % 3 == 0) for i in range(997)]
    df = spark.createDataFrame(rows, "customerID string, churned boolean").withColumn(
        "E", F.col("churned").cast("int"))
    a = P.stratified_split(df.repartition(5), rows_per_bucket=40)
    b = P.stratified_split(df.coalesce(1))
    assert sorted(a.collect()) == sorted(b.collect())
    for e in (0, 1):
        m = df.where(F.col("E") == e).count()
        got = {r["split"]: r["count"] for r in a.where(F.col("E") == e)
               .groupBy("split").count().collect()}
        assert got == P.split_counts(m)


def test_prepared_customers_can_be_written(spark, data_dir, tmp_path):
    """Levels that differ only in case become columns of their own in a default session."""
    table = preparation.prepare_customers(spark, f"{data_dir}/sf0.01")
    table.write.parquet(str(tmp_path / "table"))
    back = spark.read.parquet(str(tmp_path / "table"))
    assert back.columns == table.columns and len({c.lower() for c in back.columns}) == len(back.columns)
    assert {"Contract_Month-to-month", "Contract_month-to-month_2"} <= set(back.columns)
    prepared = preparation.prepare(spark, f"{data_dir}/sf0.01")
    levels = {r.name: (r.column, r.level) for r in spark.read.parquet(f"{prepared.path}/columns").collect()}
    assert levels["Contract_month-to-month_2"] == ("Contract", "month-to-month")
    assert list(levels) == back.columns[7:]
