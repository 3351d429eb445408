"""Preparation of the subscriber snapshot into model input.

Survival labels, contract checks, a reproducible stratified split, and the
median / mode / one-hot encoder fitted on the training split only.  The fitted
state (medians, modes, level vocabulary) is tiny and lives on the driver; the
transform is a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.hashing import uniform
from churnlab.functions.text import number, stripped
from churnlab.operators.ordered import DEFAULT_ROWS_PER_BUCKET, asc, row_numbers
from churnlab.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

SPLIT_SEED = 42
SPLITS = ["train", "val", "test"]
FORBIDDEN_VALUE_INPUTS = ["MonthlyCharges", "TotalCharges", "tenure"]
IDENTITY_COLUMNS = ["customerID", "split", "E", "T"]
ONE_HOT = "one_hot"


def feature_array(features: list[str]) -> Column:
    """All model features of a prepared row as one array<double>, in ``features`` order."""
    nums = [f for f in features if f in NUMERIC_COLUMNS]
    return F.concat(F.array(*[F.col(c) for c in nums]), F.col(ONE_HOT))


def event_flag(churn: Column) -> Column:
    """1 when Churn, trimmed and lower-cased, is 'yes'; else 0 (null gives 0)."""
    return F.when(F.lower(stripped(churn)) == "yes", 1).otherwise(0).cast("int")


def numeric_text(text: Column) -> Column:
    """Exported amount text as a number; blank or malformed text gives null."""
    return number(text)


def survival_targets(raw: DataFrame) -> DataFrame:
    """Per raw row: event E, duration T (months), parsed charges, and a missing flag."""
    return raw.select(
        "customerID", event_flag(F.col("Churn")).alias("E"),
        F.coalesce(F.col("tenure"), F.lit(0)).cast("int").alias("T"),
        numeric_text(F.col("TotalCharges")).alias("total_charges"),
        F.col("tenure").isNull().alias("tenure_missing"))


def with_labels(df: DataFrame) -> DataFrame:
    """Add E and T and drop TotalCharges."""
    return df.withColumns({"E": event_flag(F.col("Churn")),
                           "T": F.coalesce(F.col("tenure"), F.lit(0)).cast("int")}
                          ).drop("TotalCharges")


CLEANED_NOT_NULL = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents",
                    "tenure", "PhoneService", "InternetService", "Contract",
                    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "Churn"]


def _report(checks: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    agg = df.agg(*[c.alias(f"r{i}") for i, (_, _, c) in enumerate(checks)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"),
                 F.col(f"r{i}").cast("long").alias("failures"))
        for i, (col, rule, _) in enumerate(checks)]))).withColumn(
        "passed", F.col("failures") == 0)


def validate_cleaned(raw: DataFrame) -> DataFrame:
    """Failure count of every contract rule at once (repeat rows count)."""
    df = with_labels(raw)
    checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in CLEANED_NOT_NULL]
    checks += [
        ("SeniorCitizen", "in_set", F.count_if(~F.col("SeniorCitizen").isin(0, 1))),
        ("Churn", "in_set", F.count_if(~F.col("Churn").isin("Yes", "No"))),
        ("E", "in_set", F.count_if(~F.col("E").isin(0, 1))),
        ("tenure", "non_negative", F.count_if(F.col("tenure") < 0)),
        ("T", "non_negative", F.count_if(F.col("T") < 0)),
        ("customerID", "unique",
         F.count(F.lit(1)) - F.count_distinct(F.col("customerID"))),
    ]
    return _report(checks, df)


def validate_processed(prepared: DataFrame, features: list[str]) -> DataFrame:
    """Rules on identity and label columns, and completeness of every feature."""
    checks = [(c, "not_null", F.count_if(F.col(c).isNull()))
              for c in ["E", "T", "customerID", "split"]]
    checks += [
        ("E", "in_set", F.count_if(~F.col("E").isin(0, 1))),
        ("split", "in_set", F.count_if(~F.col("split").isin(*SPLITS))),
        ("T", "non_negative", F.count_if(F.col("T") < 0)),
        ("customerID", "unique", F.count(F.lit(1)) - F.count_distinct(F.col("customerID"))),
    ]
    def cell(i: int, f: str) -> Column:
        if f in NUMERIC_COLUMNS:
            return F.col(f)
        return F.get(F.col(ONE_HOT), i - len(NUMERIC_COLUMNS))
    checks += [(f, "numeric_complete", F.count_if(cell(i, f).isNull() | F.isnan(cell(i, f))))
               for i, f in enumerate(features)]
    return _report(checks, prepared)


def split_counts(m: int) -> dict[str, int]:
    """Exact split sizes of a stratum of m rows: 30% held out, then halved."""
    holdout = -(-3 * m // 10)
    test = -(-holdout // 2)
    return {"train": m - holdout, "val": holdout - test, "test": test}


def stratified_split(df: DataFrame, seed: int = SPLIT_SEED, stratum: str = "E",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``split`` with exact 70/15/15 counts inside each stratum.

    Rows are ordered by a seeded hash of customerID within the stratum, so the
    assignment is a pure function of (customerID, stratum, seed) and the stratum
    sizes; partitioning and row order do not matter.  In a stratum of m rows the
    first ceil(ceil(0.3 m)/2) go to test, the next ones up to ceil(0.3 m) to val.
    """
    keyed = df.withColumn("_u", uniform(seed, "split", F.col("customerID")))
    ranked = row_numbers(keyed, [asc("_u"), asc("customerID")], [stratum], "_p", "_m",
                         rows_per_bucket)
    m = F.col("_m")
    holdout = F.ceil(m * 3 / 10)
    test = F.ceil(holdout / 2)
    split = (F.when(F.col("_p") <= test, "test").when(F.col("_p") <= holdout, "val")
             .otherwise("train"))
    return ranked.withColumn("split", split).drop("_u", "_p", "_m")


def median_fill_values(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Exact median of each numeric column and its null count.

    ``percentile`` aggregates partial value -> count maps, whose size is the
    number of distinct values (small for tenure, flags and charges), not rows.
    """
    agg = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"m{i}")
                   for i, c in enumerate(columns)],
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("double").alias("median"),
                 F.col(f"n{i}").cast("long").alias("filled"))
        for i, c in enumerate(columns)])))


def mode_fill_values(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Most frequent non-null level per column (ties: smallest) and its null count."""
    agg = df.agg(*[F.mode(F.col(c), deterministic=True).alias(f"m{i}")
                   for i, c in enumerate(columns)],
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mode"),
                 F.col(f"n{i}").cast("long").alias("filled"))
        for i, c in enumerate(columns)])))


def fill_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items()
                           if m is not None})


def level_counts(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(column, level, customers) over every observed level, nulls left out."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])))
    return (stacked.where(F.col("level").isNotNull()).groupBy("column", "level")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .withColumn("output_column", F.concat_ws("_", "column", "level"))
            .select("column", "level", "output_column", "customers"))


@dataclass
class FeatureEncoder:
    """Fitted median / mode / one-hot state; the transform is one projection."""

    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    vocabulary: dict[str, list[str]] = field(default_factory=dict)

    @property
    def one_hot_columns(self) -> list[str]:
        return [f"{c}_{lv}" for c in CATEGORICAL_COLUMNS for lv in self.vocabulary.get(c, [])]

    @property
    def features(self) -> list[str]:
        return list(NUMERIC_COLUMNS) + self.one_hot_columns

    @classmethod
    def fit(cls, train: DataFrame) -> "FeatureEncoder":
        med = {r["column"]: r["median"] for r in median_fill_values(train).collect()}
        modes = {r["column"]: r["mode"] for r in mode_fill_values(train).collect()}
        vocab: dict[str, list[str]] = {c: [] for c in CATEGORICAL_COLUMNS}
        for r in level_counts(fill_modes(train, modes)).select("column", "level").collect():
            vocab[r["column"]].append(r["level"])
        vocab = {c: sorted(v) for c, v in vocab.items()}
        return cls(med, modes, vocab)

    def expressions(self) -> dict[str, Column]:
        """Each feature, computed from the raw columns."""
        out = {c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))
               for c in NUMERIC_COLUMNS}
        for c in CATEGORICAL_COLUMNS:
            filled = F.coalesce(F.col(c), F.lit(self.modes.get(c)).cast("string"))
            for lv in self.vocabulary.get(c, []):
                out[f"{c}_{lv}"] = F.when(filled == F.lit(lv), 1.0).otherwise(0.0)
        return out

    def column_names(self) -> list[str]:
        """Names for the one-hot columns of a table, where names may not differ in case alone.

        The first of such names stays; later ones get a number.
        """
        out, taken = [], {c.lower() for c in self.one_hot_columns}
        seen: set[str] = set()
        for name in self.one_hot_columns:
            new, n = name, 1
            while new.lower() in seen or (n > 1 and new.lower() in taken):
                n += 1
                new = f"{name}_{n}"
            seen.add(new.lower())
            out.append(new)
        return out

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Imputed numerics as columns and the one-hot block as ``one_hot``.

        Levels compare exactly, so 'Female' and 'FEMALE' are two outputs; Spark
        resolves column names without case, so the block is one array column
        whose element names are :attr:`one_hot_columns`.
        """
        encoded = self.expressions()
        nums = [encoded[c].alias(c) for c in NUMERIC_COLUMNS]
        hots = [encoded[c] for c in self.one_hot_columns]
        block = F.array(*hots) if hots else F.array().cast("array<double>")
        return df.select(*keep, *nums, block.alias("one_hot"))

    def to_rows(self) -> list[tuple[str, str, str | None, float | None]]:
        rows = [("median", c, None, v) for c, v in self.medians.items()]
        rows += [("mode", c, m, None) for c, m in self.modes.items()]
        rows += [("level", c, lv, None) for c, lvs in self.vocabulary.items() for lv in lvs]
        return rows

    @classmethod
    def from_rows(cls, rows) -> "FeatureEncoder":
        enc = cls({}, {}, {c: [] for c in CATEGORICAL_COLUMNS})
        for kind, col, text, num in rows:
            if kind == "median":
                enc.medians[col] = num
            elif kind == "mode":
                enc.modes[col] = text
            else:
                enc.vocabulary.setdefault(col, []).append(text)
        enc.vocabulary = {c: sorted(v) for c, v in enc.vocabulary.items()}
        return enc


def leakage_audit(features: list[str],
                  forbidden: list[str] = FORBIDDEN_VALUE_INPUTS) -> list[tuple[str, str]]:
    """(feature, first forbidden name it contains) for value-model features."""
    out = []
    for f in features:
        hit = next((w for w in forbidden if w in f), None)
        if hit is not None:
            out.append((f, hit))
    return out


def fingerprint(raw: DataFrame) -> Column:
    """Order-free digest of a table: row count and the sum of 64-bit row hashes."""
    cells = [c for name in raw.columns for c in (F.col(name), F.col(name).isNull())]
    h = F.xxhash64(*cells).cast("decimal(38,0)")
    return F.sha2(F.concat_ws(":", F.count(F.lit(1)).cast("string"),
                              F.sum(h).cast("string")), 256)
