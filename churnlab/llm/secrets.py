"""Secret scanning of every historical version of a text through a ledger of scanned blobs.

Each version is addressed by the SHA-256 of its content.  A ledger (a Parquet table) records the
findings of every (blob, rule version) pair; a scan reads only pairs that the ledger lacks, appends
them, and joins the findings back to every path that ever held the blob.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import join_hot, map_arrow, read_corpus, slices
from churnlab.session import new_run_dir

#: Kind of secret: pattern, group whose length counts, least length.  In this order spans that
#: start together are listed.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    # Each run of token characters is tried once, from its start, so long runs take linear time.
    "jwt": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{11,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8})"
            r"[A-Za-z0-9_-]*?eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                      ("end", pa.int32())]))


def rule_version(rules: dict[str, tuple[str, int, int]]) -> str:
    """A name that changes whenever any rule does."""
    return hashlib.sha256(repr(list(rules.items())).encode()).hexdigest()[:16]


def find_secrets(text: str, compiled: list[tuple[str, re.Pattern, int, int]]) -> list[dict]:
    """Spans in code points, by start and then by the rules' order."""
    found = [(m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()})
             for order, (kind, pattern, group, least) in enumerate(compiled)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [span for *_, span in sorted(found, key=lambda f: f[:2])]


def _scan(blobs: DataFrame, rules: dict[str, tuple[str, int, int]]) -> DataFrame:
    """``blob`` and ``findings`` of each distinct blob."""

    def scan(batches):
        compiled = [(kind, re.compile(p), group, least) for kind, (p, group, least) in
                    rules.items()]
        for part in slices(batches, 1):
            spans = [find_secrets(t, compiled) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, _ARROW_FINDINGS)],
                                             ["blob", "findings"])

    return map_arrow(blobs.select("blob", "text"), scan, f"blob binary, findings {FINDINGS}")


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"blob binary, rules string, findings {FINDINGS}") \
            .parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text",
                  rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """``path``, ``blob`` and ``findings`` of every row of ``versions``.

    ``ledger`` is the ledger's folder and is made if it does not exist.  Null texts count as
    empty.  Rows without secrets have an empty array; repeated rows stay repeated.  A scan that is
    stopped before its append is complete leaves the ledger as it was and can be run again; a pair
    that two scans append at once is read once.
    """
    spark = versions.sparkSession
    version = rule_version(rules)
    texts = versions.select(F.col(path).alias("path"), F.coalesce(text, F.lit("")).alias("text")) \
        .withColumn("blob", F.unhex(F.sha2("text", 256)))
    unseen = texts.select("blob", "text")
    past = _read_ledger(spark, ledger)
    if past is not None:
        seen = past.where(F.col("rules") == version).select("blob")
        unseen = unseen.join(seen, "blob", "left_anti")
    _scan(unseen.dropDuplicates(["blob"]), rules).withColumn("rules", F.lit(version)) \
        .select("blob", "rules", "findings").write.mode("append").parquet(ledger)
    found = _read_ledger(spark, ledger) \
        .where((F.col("rules") == version) & (F.size("findings") > 0)) \
        .select("blob", "findings").dropDuplicates(["blob"])
    joined = join_hot(texts.select("path", "blob"), found, "blob", F.col("path"))
    return joined.select(F.col("path").alias(path), "blob",
                         F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def mask_secrets(text: Column, findings: Column) -> Column:
    """The text with every found span replaced by its kind in square brackets.

    Overlapping spans are replaced as one, named after the first.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = span.start >= state.at
        gap = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(
            F.when(fresh, F.concat(state.out, gap, F.lit("["), span.kind, F.lit("]")))
            .otherwise(state.out).alias("out"),
            F.greatest(state.at, span.end).alias("at"))

    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, start, step,
        lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text)))))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f.kind, f.start.cast("string"), f.end.cast("string"))), ",")


def corpus_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: a count of each base kind, a digest of the base spans, all spans.

    Without a ``ledger`` folder to continue, each call starts a new one among the job outputs.
    """
    scanned = scan_versions(read_corpus(spark, tables_dir, "documents"),
                            ledger or new_run_dir(spark, "secret-ledger"), path="doc_id")
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{kind}')) as long) n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f.kind.isin(*BASE_KINDS))
    return scanned.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                          _listed(F.col("findings")).alias("spans"))
