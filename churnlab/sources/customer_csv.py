"""Subscriber exports in CSV form, loaded into a typed table."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.text import NUMBER, stripped
from churnlab.session import materialize
from churnlab.sources.tables import TELCO_CUSTOMERS

#: Stands for an empty field without quotes while parsing, so that "" stays an empty text.
_ABSENT = "\u0001absent\u0001"


def _file_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Files of the folder by their header line (one scan of the text, one row per file)."""
    lines = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line")).where(F.col("start") == 0)
    headers: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():
        headers.setdefault(row.header, []).append(row.file)
    return headers


def _typed(field: T.StructField):
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    plain = stripped(text)
    spelled = plain.rlike(NUMBER) | plain.isin("NaN", "Infinity", "-Infinity")
    return F.when(spelled, plain.try_cast(field.dataType))


def parse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with typed columns, and ``reason``, ``record`` and ``file`` for unreadable ones.

    Columns are found by the header of each file; files with the same header are read together.
    Quoted texts may hold line breaks, so a file is read by one task: export many files.
    """
    parts = []
    for header, files in _file_headers(spark, folder).items():
        names = next(csv.reader([header.lstrip("\ufeff")]), [])
        missing = [f.name for f in TELCO_CUSTOMERS if f.name not in names]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        fields = ", ".join(f"c{i} string" for i in range(len(names)))
        raw = (spark.read.schema(f"{fields}, malformed string")
               .options(header=True, multiLine=True, quote='"', escape='"', nullValue=_ABSENT,
                        emptyValue="", mode="PERMISSIVE", columnNameOfCorruptRecord="malformed")
               .csv(files))
        record = F.to_csv(F.struct(*[f"c{i}" for i in range(len(names))]))
        parts.append(raw.select(
            *[F.col(f"c{names.index(f.name)}").alias(f.name) for f in TELCO_CUSTOMERS],
            "malformed", F.coalesce("malformed", record).alias("record"),
            F.col("_metadata.file_path").alias("file")))
    if not parts:
        raise ValueError(f"no CSV file with a header in {folder}")
    texts = parts[0]
    for part in parts[1:]:
        texts = texts.unionByName(part)
    reason = F.when(F.col("malformed").isNotNull(), "field_count") \
        .when(F.col("customerID").isNull(), "no_customer")
    for f in TELCO_CUSTOMERS:
        if not isinstance(f.dataType, T.StringType):
            reason = reason.when(F.col(f.name).isNotNull() & _typed(f).isNull(), f"bad_{f.name}")
    return texts.select(*[_typed(f).alias(f.name) for f in TELCO_CUSTOMERS],
                        reason.alias("reason"),
                        F.when(reason.isNotNull(), F.col("record")).alias("record"), "file")


def import_customers(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load all CSV files of ``folder`` into ``target``/table and return that table.

    Records that cannot be read go to ``target``/quarantine with their text, file and reason, so
    records read are always rows plus quarantined records.  A missing folder or column is an error.
    """
    parsed = materialize(parse_customers(spark, folder))
    parsed.where(F.col("reason").isNotNull()).select("record", "file", "reason") \
        .write.mode("overwrite").parquet(f"{target}/quarantine")
    parsed.where(F.col("reason").isNull()).select(*TELCO_CUSTOMERS.names) \
        .write.mode("overwrite").parquet(f"{target}/table")
    return spark.read.schema(TELCO_CUSTOMERS).parquet(f"{target}/table")
