"""Session settings and the shared folder that jobs write to.

Jobs never write to a machine-local temporary folder. Intermediate and output
tables go under the folder the cluster names in ``spark.checkpoint.dir``; the
caller sets it (tests set their own when it is unset).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans
# joins and partition counts from runtime sizes, and timestamps stay in UTC.
#
# The cleaning projection (name rules, number parsing) fuses into one large
# generated method; HotSpot skips JIT compilation of methods over 8000
# bytecodes unless told otherwise, which makes that stage several times slower.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"

RECOMMENDED_CONF = {
    "spark.driver.extraJavaOptions": JIT_OPTIONS,
    "spark.executor.extraJavaOptions": JIT_OPTIONS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "npaflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, ``<spark.checkpoint.dir>/npaflow/<parts...>``."""
    return posixpath.join(shared_root(spark), "npaflow", *parts)


def materialize(df, name: str = "intermediate"):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Use it when one result feeds several branches of a plan (a cleaned panel
    read by both a global statistic and the rows it scores): the branches then
    scan compact Parquet instead of recomputing the lineage. The folder is new
    for every call and is never reused.
    """
    import uuid

    spark = df.sparkSession
    path = shared_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
