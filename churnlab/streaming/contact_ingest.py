"""Ingest contact files into a contact table: quarantine bad rows, keep latest versions.

Files are read with the declared schema.  The table keeps, per contact_id, the
version with the greatest ``recorded_at`` over everything ingested so far; when
that version is bad (arm not 0/1, cost null or negative, propensity outside
(0, 1), unknown channel) the contact moves to the quarantine table with its
reason instead.  Each ingest writes a new committed version of the merged table
(see :mod:`churnlab.streaming.versioned`), so feeding the same data in any number
of batches, in any order, or re-running after a stop gives the same table.

Plain Parquet has no MERGE, so a version rewrites the merged table; with a table
format that supports MERGE (Delta Lake, Apache Iceberg) the same merge key and
rule apply and only touched files are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.text import stripped
from churnlab.sources.clean import latest_contacts
from churnlab.sources.tables import CAMPAIGN_CONTACTS
from churnlab.streaming.versioned import read_version, write_version, latest_version

CHANNELS = ["email", "sms", "call", "app_push"]
CONTACT_COLUMNS = [f.name for f in CAMPAIGN_CONTACTS.fields]


def normalise_channel(col: Column) -> Column:
    return F.lower(stripped(col))


def bad_reason(df: DataFrame) -> Column:
    """First failed rule of a contact version, or null when it is good."""
    treated, cost, prob = F.col("treated"), F.col("offer_cost"), F.col("assignment_prob")
    return (F.when(treated.isNull() | ~treated.isin(0, 1), "bad_treated")
            .when(cost.isNull() | (cost < 0), "bad_offer_cost")
            .when(prob.isNull() | (prob <= 0) | (prob >= 1), "bad_assignment_prob")
            .when(normalise_channel(F.col("channel")).isNull()
                  | ~normalise_channel(F.col("channel")).isin(*CHANNELS), "bad_channel"))


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Latest version per contact_id over the current table and new rows."""
    new = incoming.select(*CONTACT_COLUMNS)
    if current is not None:
        new = current.select(*CONTACT_COLUMNS).unionByName(new)
    merged = latest_contacts(new)
    return merged.withColumn("reason", bad_reason(merged))


def ingest(spark: SparkSession, files: str | list[str], table_path: str) -> int:
    """Merge contact files into the table at ``table_path``; returns the new version.

    The table stores raw latest versions with their ``reason``; read it through
    :func:`contacts_table` and :func:`quarantine_table`.
    """
    incoming = spark.read.schema(CAMPAIGN_CONTACTS).parquet(
        *(files if isinstance(files, list) else [files]))
    version = latest_version(spark, table_path)
    current = read_version(spark, table_path, version)
    merged = merge_latest(current, incoming)
    nxt = 0 if version is None else version + 1
    write_version(merged, table_path, nxt)
    return nxt


def contacts_table(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_version(spark, table_path)
    good = cur.where(F.col("reason").isNull())
    return good.withColumn("channel", normalise_channel(F.col("channel"))).select(*CONTACT_COLUMNS)


def quarantine_table(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_version(spark, table_path)
    return cur.where(F.col("reason").isNotNull())


def unknown_customers(contacts: DataFrame, customers: DataFrame) -> int:
    """Number of contacts whose customerID is absent from the subscriber snapshot."""
    return contacts.join(customers.select("customerID").distinct(), "customerID",
                         "left_anti").count()
