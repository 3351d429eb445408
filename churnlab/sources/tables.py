"""Declared schemas and readers for the retention tables.

Tables are read with their declared schemas (no inference), so a file whose
columns drift fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORICAL_COLUMNS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]
NUMERIC_COLUMNS = ["MonthlyCharges", "SeniorCitizen", "tenure"]

TELCO_CUSTOMERS = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
])

CAMPAIGN_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("offer_code", T.StringType()),
    T.StructField("treated", T.IntegerType()),
    T.StructField("assignment_prob", T.DoubleType()),
    T.StructField("market_competition", T.DoubleType()),
    T.StructField("offer_cost", T.DoubleType()),
    T.StructField("contacted_at", T.TimestampType()),
    T.StructField("churned_90d", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("agent_note", T.StringType()),
])

SURVIVAL_SCORES = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("survival_6m", T.DoubleType()),
    T.StructField("predicted_clv", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

UPLIFT_SCORES = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("tau_hat", T.DoubleType()),
    T.StructField("tau_se", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

BUDGET_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("min_per_segment", T.IntegerType()),
    T.StructField("run_sweep", T.BooleanType()),
    T.StructField("run_scenarios", T.BooleanType()),
    T.StructField("run_comparison", T.BooleanType()),
    T.StructField("requested_by", T.StringType()),
])

SCHEMAS = {
    "telco_customers": TELCO_CUSTOMERS,
    "campaign_contacts": CAMPAIGN_CONTACTS,
    "survival_scores": SURVIVAL_SCORES,
    "uplift_scores": UPLIFT_SCORES,
    "budget_requests": BUDGET_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
