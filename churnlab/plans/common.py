"""Shared inputs of the jobs: cleaned customers, scores and candidates."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.allocate import join_candidates, require_rows
from churnlab.session import materialize
from churnlab.sources.clean import distinct_customers
from churnlab.sources.tables import read_table, table_path

UPLIFT_RUN = "2026-12-u1"
UPLIFT_MODEL = "dr_learner"
VALUE_RUN = "2026-12-s1"
VALUE_MODEL = "cox"
DEFAULT_BUDGET = 50000.0
DEFAULT_MINIMUM = 1


_REUSE: dict[tuple, DataFrame] = {}


def input_signature(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple:
    """(name, length, modification time) of each input, read from file metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for n in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, n))
        fs = path.getFileSystem(conf)
        st = fs.getContentSummary(path)
        mod = fs.getFileStatus(path).getModificationTime()
        sig.append((n, st.getLength(), st.getFileCount(), mod))
    return tuple(sig)


def reuse(spark: SparkSession, key: tuple, root: str, inputs: tuple[str, ...], build):
    """Materialize ``build()`` once per session and input version, then reuse it.

    The key includes the input files' sizes and modification times, so a changed
    input is rebuilt.
    """
    full = (spark.sparkContext.applicationId, key, input_signature(spark, root, inputs))
    cached = _REUSE.get(full)
    if cached is None or cached.sparkSession is not spark:
        cached = _REUSE[full] = materialize(build())
    return cached


def customers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with exact repeats collapsed and ambiguous keys dropped."""
    return reuse(spark, ("customers", root), root, ("telco_customers",),
                 lambda: distinct_customers(read_table(spark, root, "telco_customers")))


def candidates(spark: SparkSession, root: str, run_id: str = UPLIFT_RUN,
               model: str = UPLIFT_MODEL, mode: str = "relative",
               keep_se: bool = False, check: bool = True) -> DataFrame:
    cand = reuse(spark, ("candidates", root, run_id, model, mode, keep_se), root,
                 ("uplift_scores", "survival_scores", "telco_customers"),
                 lambda: join_candidates(read_table(spark, root, "uplift_scores"),
                                         read_table(spark, root, "survival_scores"),
                                         customers(spark, root), run_id, model, mode,
                                         VALUE_RUN, VALUE_MODEL, keep_se))
    if check:
        require_rows(cand, f"no candidates for uplift run {run_id!r} and model {model!r}")
    return cand
