"""Import of subscriber exports; all records are made up for the test."""

import pytest

from churnlab.sources.customer_csv import import_customers
from churnlab.sources.tables import TELCO_CUSTOMERS

NAMES = TELCO_CUSTOMERS.names


def _record(**values):
    return {n: {"SeniorCitizen": 0, "tenure": 5, "MonthlyCharges": 20.5}.get(n, "No")
            for n in NAMES} | values


def test_values_come_back_exactly(spark, tmp_path):
    odd = ['a "quoted", text', "two\nlines", "dos\r\nlines", " padded ", "", None, "naïve‑\U0001f600", "\\"]
    rows = [tuple(_record(customerID=f"k{i}", gender=t, Churn=t, TotalCharges=t).values())
            for i, t in enumerate(odd)]
    df = spark.createDataFrame(rows + rows[:2], TELCO_CUSTOMERS)
    options = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False)
    df.write.options(**options).csv(f"{tmp_path}/in")
    spark.createDataFrame(rows, TELCO_CUSTOMERS).select(*reversed(NAMES)) \
        .write.mode("append").options(**options).csv(f"{tmp_path}/in")
    got = import_customers(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    key = lambda r: repr(tuple(r))
    assert sorted(map(key, got)) == sorted(map(key, rows + rows[:2] + rows))
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 0


def test_unreadable_records_are_set_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    line = lambda **v: ",".join("" if x is None else str(x) for x in _record(**v).values())
    (tmp_path / "in" / "a.csv").write_text("\n".join([
        ",".join(NAMES), line(customerID="good"), line(customerID="nan", MonthlyCharges="NaN"),
        line(customerID="d", tenure="12d"), line(customerID=None), "short,record",
        line(customerID="long") + ",more"]) + "\n")
    got = import_customers(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(r.customerID for r in got) == ["good", "nan"]
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(r.reason for r in bad) == ["bad_tenure", "field_count", "field_count",
                                             "no_customer"]
    assert any(r.record.strip() == "short,record" and r.file.endswith("a.csv") for r in bad)
    (tmp_path / "in" / "b.csv").write_text("customerID,gender\nx,y\n")
    with pytest.raises(ValueError, match="no column"):
        import_customers(spark, f"{tmp_path}/in", f"{tmp_path}/out")
