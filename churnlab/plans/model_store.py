"""Fitted models kept for later runs, each with the encoder and the feature names it was fitted with.

The store is a small table with a row for every fit.  A model's files are complete before its row is
added, so a run that dies while fitting leaves the former model in use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.prepare import FeatureEncoder
from churnlab.session import input_name, output_dir

SCHEMA = """model string, path string, features array<string>,
    encoder array<struct<kind: string, column: string, text: string, number: double>>"""


class MissingModel(LookupError):
    """No fit of a model is stored."""


def _store(spark: SparkSession, root: str) -> str:
    return output_dir(spark, "models", "store", input_name(root))


def keep_model(spark: SparkSession, root: str, model: str, path: str, features: list[str],
               encoder: FeatureEncoder) -> None:
    """Record that ``model``, fitted on the tables of ``root``, is stored at ``path``."""
    spark.createDataFrame([(model, path, features, encoder.to_rows())], SCHEMA) \
        .withColumn("fitted_at", F.current_timestamp()) \
        .coalesce(1).write.mode("append").parquet(_store(spark, root))


def stored_models(spark: SparkSession, root: str) -> DataFrame:
    """The last fit of each model; no rows when nothing has been stored."""
    try:
        fits = spark.read.parquet(_store(spark, root))
    except AnalysisException:  # the folder does not exist yet
        return spark.createDataFrame([], SCHEMA + ", fitted_at timestamp")
    last = F.max_by(F.struct("path", "features", "encoder", "fitted_at"), "fitted_at")
    return fits.groupBy("model").agg(last.alias("fit")).select("model", "fit.*")


def last_fits(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, Row]:
    """The last fit of each named model; an error names those that are missing."""
    fits = {r.model: r for r in stored_models(spark, root).collect()}
    missing = sorted(set(names).difference(fits))
    if missing:
        raise MissingModel(f"no stored model: {', '.join(missing)}; fit it first")
    return fits
