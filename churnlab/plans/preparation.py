"""Preparation jobs: labels, checks, split, encoder and the prepared table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import prepare as P
from churnlab.operators.context import (baseline_churn as _baseline, context_features as _ctx,
                                        rule_value_score as _rule_value)
from churnlab.plans.common import customers, input_signature
from churnlab.session import output_dir
from churnlab.sources.clean import ambiguous_customers
from churnlab.sources.tables import CATEGORICAL_COLUMNS, read_table


def survival_targets(spark: SparkSession, root: str) -> DataFrame:
    """Right-censored label (E, T) per raw row, with the parsed charges."""
    return P.survival_targets(read_table(spark, root, "telco_customers"))


def validate_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned-table rule with its failure count."""
    return P.validate_cleaned(read_table(spark, root, "telco_customers"))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of each numeric feature and the nulls it fills."""
    return P.median_fill_values(customers(spark, root))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent level of each categorical feature and the nulls it fills."""
    return P.mode_fill_values(customers(spark, root))


def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Output columns of the one-hot encoder fitted on all customers."""
    cust = customers(spark, root)
    modes = {r["column"]: r["mode"] for r in P.mode_fill_values(cust).collect()}
    return P.level_counts(P.fill_modes(cust, modes))


def stratified_split(spark: SparkSession, root: str, seed: int = P.SPLIT_SEED) -> DataFrame:
    """Reproducible train/val/test assignment with exact shares per churn stratum."""
    cust = customers(spark, root).select("customerID", P.event_flag(F.col("Churn")).alias("E"))
    return P.stratified_split(cust, seed).select("customerID", "E", "split")


def context_features(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based usage intensity and price elasticity per customer."""
    return _ctx(customers(spark, root)).select(
        "customerID", "is_monthly_contract", "usage_intensity", "price_elasticity")


def baseline_churn(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based churn probability without an offer."""
    return _baseline(customers(spark, root)).select("customerID", "base_churn_probability")


def rule_value_score(spark: SparkSession, root: str) -> DataFrame:
    """Model-free value from tenure and monthly charges, floored at 50."""
    return _rule_value(customers(spark, root)).select("customerID", "value")


# ---------------------------------------------------------------------------
# The prepared table
# ---------------------------------------------------------------------------

class Prepared:
    """Handle on a prepared table written by :func:`prepare`."""

    def __init__(self, spark: SparkSession, path: str, encoder: P.FeatureEncoder, seed: int):
        self.spark, self.path, self.encoder, self.seed = spark, path, encoder, seed

    @property
    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/table")

    @property
    def features(self) -> list[str]:
        return self.encoder.features

    def split(self, name: str) -> DataFrame:
        """One split, read with partition pruning."""
        if name not in P.SPLITS:
            raise ValueError(f"unknown split {name!r}")
        return self.table.where(F.col("split") == name)


_PREPARED: dict[tuple, Prepared] = {}


def prepare(spark: SparkSession, root: str, seed: int = P.SPLIT_SEED,
            reuse: bool = True) -> Prepared:
    """Validate, split, fit the encoder on train and write the prepared table.

    Writes under the output folder: ``table`` (partitioned by split),
    ``quarantine`` (rows not used, with reason), ``encoder`` (medians, modes,
    levels), ``validation`` and ``manifest``.  Every write overwrites, so a rerun
    after a stop rewrites the same output.
    """
    sig = input_signature(spark, root, ("telco_customers",))
    tag = hashlib.sha1(repr((root, sig)).encode()).hexdigest()[:16]
    key = (spark.sparkContext.applicationId, tag, seed,
           spark.conf.get("spark.churnlab.output.dir", ""))
    if reuse and key in _PREPARED and _PREPARED[key].spark is spark:
        return _PREPARED[key]
    base = output_dir(spark, "prepared", f"inputs={tag}", f"seed={seed}")
    raw = read_table(spark, root, "telco_customers")
    ambiguous = ambiguous_customers(raw).select("customerID")
    kept_all = customers(spark, root)
    negative = kept_all.where(F.col("tenure") < 0)
    quarantine = (raw.join(ambiguous, "customerID", "left_semi")
                  .withColumn("reason", F.lit("repeated_key"))
                  .unionByName(negative.withColumn("reason", F.lit("negative_tenure"))))
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    P.validate_cleaned(raw).write.mode("overwrite").json(f"{base}/validation")
    kept = P.with_labels(kept_all.where(F.col("tenure").isNull() | (F.col("tenure") >= 0)))
    split = P.stratified_split(kept, seed)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{base}/labelled")
    labelled = spark.read.parquet(f"{base}/labelled")
    encoder = P.FeatureEncoder.fit(labelled.where(F.col("split") == "train"))
    spark.createDataFrame(encoder.to_rows(),
                          "kind string, column string, text string, number double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{base}/encoder")
    levels = [(name, c, lv) for name, (c, lv) in zip(encoder.column_names(), (
        (c, lv) for c in CATEGORICAL_COLUMNS for lv in encoder.vocabulary[c]))]
    spark.createDataFrame(levels, "name string, column string, level string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{base}/columns")
    table = encoder.transform(labelled, ["customerID", "split", "E", "T"])
    table.write.mode("overwrite").partitionBy("split").parquet(f"{base}/table")
    prepared = Prepared(spark, base, encoder, seed)
    manifest(spark, prepared, raw).coalesce(1).write.mode("overwrite").json(f"{base}/manifest")
    _PREPARED[key] = prepared
    return prepared


def manifest(spark: SparkSession, prepared: Prepared, raw: DataFrame) -> DataFrame:
    fp = raw.agg(P.fingerprint(raw).alias("fp")).first()["fp"]
    per = prepared.table.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(F.col("E").cast("double")).alias("churn_rate"))
    return per.select("split", "rows", "churn_rate",
                      F.lit(len(prepared.features)).cast("int").alias("features"),
                      F.lit(prepared.seed).cast("int").alias("seed"),
                      F.lit(fp).alias("fingerprint"))


def prepare_customers(spark: SparkSession, root: str) -> DataFrame:
    """Validated, split, one-hot encoded model input (read back from its table).

    Every level seen in train is a 0/1 column named column_level.  Levels compare exactly, but names of
    columns may not differ in case alone: the first of such levels keeps its name, later ones get a
    number, and the table ``columns`` beside the prepared one tells which level a column stands for.
    """
    p = prepare(spark, root)
    return p.table.select("customerID", "split", "E", "T", "MonthlyCharges", "SeniorCitizen",
                          "tenure", *[F.get("one_hot", F.lit(i)).alias(name)
                                      for i, name in enumerate(p.encoder.column_names())])


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows and churn rate per split, feature count, seed and input fingerprint."""
    p = prepare(spark, root)
    return spark.read.json(f"{p.path}/manifest", schema=T.StructType([
        T.StructField("split", T.StringType()), T.StructField("rows", T.LongType()),
        T.StructField("churn_rate", T.DoubleType()), T.StructField("features", T.IntegerType()),
        T.StructField("seed", T.IntegerType()), T.StructField("fingerprint", T.StringType())]))


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prepared feature names that reveal the CLV target's inputs."""
    p = prepare(spark, root)
    return spark.createDataFrame(P.leakage_audit(p.features), "feature string, forbidden string")


def validate_processed(spark: SparkSession, root: str) -> DataFrame:
    """Identity, label and completeness rules on the prepared table."""
    p = prepare(spark, root)
    return P.validate_processed(p.table, p.features)
