"""Ratio changes kept as a log, for anomaly flags that stay current as panel rows arrive.

A new panel row changes few deltas: its own, and that of the row after it. So the stored
deltas are never rewritten. Each load adds entries to a log: a delta with ``copies`` above
0 came to be, one with ``copies`` below 0 is no longer true. Entries lie in order of size,
and flags are the largest deltas, so finding them reads only the files above the threshold.
Count, mean and variance come from one stored row of sums per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from npaflow.functions.stats import sigma
from npaflow.operators.metrics import anomalies_from_deltas, ratio_deltas

DELTA_COLUMNS = ["year", "bank_type", "banks", "npa_ratio", "delta"]
# Sums of squares are exact to about this part; a variance below it is what equal deltas leave over.
PRECISION = 1e-12


def _summed(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*DELTA_COLUMNS).agg(F.sum("copies").alias("copies"))


def delta_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Log entries that turn the deltas of panel ``before`` into those of ``after``, in order of size.

    Both hold whole histories of the same banks. Rows without a delta have no entry.

    Columns: year, bank_type, banks, npa_ratio, delta, copies.
    """
    gone, come = (ratio_deltas(p).where("delta IS NOT NULL").select(*DELTA_COLUMNS, F.lit(n).alias("copies")) for p, n in ((before, -1), (after, 1)))
    entries = _summed(gone.union(come)).where("copies != 0")
    # The other keys spread a size that very many entries share.
    return entries.repartitionByRange("delta", "banks", "year").sortWithinPartitions("delta")


def delta_sums(entries: DataFrame) -> DataFrame:
    """One row of sums over log entries; sums of several loads add up."""
    n, d = F.col("copies"), F.col("delta")
    sums = {"n": n, "total": n * d, "squares": n * d * d, "gross": F.abs(n) * d * d}
    return entries.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in sums.items()])


def delta_moments(sums: DataFrame) -> DataFrame:
    """Count, mean and population variance of all deltas, from the rows of ``delta_sums`` of every load."""
    s = sums.agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares", "gross")])
    mean = F.try_divide("total", "n")
    spread = F.col("squares") - F.col("total") * mean
    variance = F.when(spread > PRECISION * F.col("gross"), spread / F.col("n")).when(F.col("n") > 0, 0.0)
    return s.select(F.col("n").alias("delta_count"), mean.alias("mean_delta"), variance.alias("variance_delta"))


def anomalies_from_log(log: DataFrame, moments: DataFrame, threshold: float = 1.96) -> DataFrame:
    """``zscore_anomalies`` of the panel whose deltas ``log`` holds; ``moments`` has its one row of ``delta_moments``."""
    mean, sd = moments.select("mean_delta", sigma(F.col("variance_delta"))).first()
    # Scores are rounded to 2 places before the test. As a plain number, the bound reaches the scan.
    least = float("inf") if sd is None else mean + (threshold - 0.01) * sd
    held = _summed(log.where(F.col("delta") >= least)).where("copies > 0")
    return anomalies_from_deltas(held.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), threshold, moments=moments)
