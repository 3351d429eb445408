"""Contact-feed jobs: the ingested contact table and streaming outcome counts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from churnlab.session import input_name, is_folder, output_dir
from churnlab.sources.tables import read_table, table_path
from churnlab.streaming import contact_ingest, contact_outcomes


def ingest_campaign_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Latest good version per contact, with quarantine and unknown-customer count.

    Merges the feed into the contact table kept for this input folder, writes its
    quarantine and a metrics file next to it, and returns the contact table.
    """
    run = output_dir(spark, "contact_table", input_name(root))
    contact_ingest.ingest(spark, table_path(root, "campaign_contacts"), f"{run}/table")
    contacts = contact_ingest.contacts_table(spark, f"{run}/table")
    unknown = contact_ingest.unknown_customers(contacts, read_table(spark, root, "telco_customers"))
    spark.createDataFrame([(json.dumps({"unknown_customer_contacts": unknown}),)], "m string") \
        .coalesce(1).write.mode("overwrite").text(f"{run}/metrics")
    return contacts


def contact_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-campaign, per-arm counts kept by the streaming job over the contact feed.

    The table may be one file or a folder of part files.  The job's state is kept for this
    input folder, so a later call reads only files that have arrived since.
    """
    run = output_dir(spark, "contact_outcomes", input_name(root))
    path = table_path(root, "campaign_contacts")
    folder = is_folder(spark, path)
    q = contact_outcomes.start(spark, path if folder else root, f"{run}/checkpoint",
                               f"{run}/result",
                               file_pattern=None if folder else path.rsplit("/", 1)[-1])
    q.awaitTermination()
    return contact_outcomes.current_counts(spark, f"{run}/result")
