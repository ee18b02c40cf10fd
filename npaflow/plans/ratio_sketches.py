"""Percentiles of NPA ratios over any span of years, from stored sketches.

A sketch of a segment-year's ratios is a few kilobytes whatever the number of banks,
and sketches of several years merge into one of all of them. New rows add sketches of
their own, so neither they nor a new span need the earlier rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.plans.tables import PANEL, output_path, read_table
from npaflow.sources.versioned import VersionedTable

# Items a sketch keeps at its lowest level; ranks are then right to about 0.3%.
SKETCH_ITEMS = 1000

SPANS = ((2004, 2025), (2008, 2018), (2018, 2025))
PERCENTILES = (25, 50, 75)


class RatioSketches:
    """Sketches of ratios by year and segment, stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root)

    def add(self, panel: DataFrame, batch: str) -> None:
        """Store sketches of a batch of panel rows; adding a batch again replaces it."""
        rows = panel.where("year IS NOT NULL AND npa_ratio IS NOT NULL").groupBy("year", "bank_type")
        self.table.write(rows.agg(F.count("*").alias("n"), F.kll_sketch_agg_double("npa_ratio", SKETCH_ITEMS).alias("sketch")), slot=batch)

    def percentiles(self, spans: Sequence[tuple[int, int]] = SPANS, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
        """Approximate percentiles per span (both years included) and segment.

        ``n`` is the exact number of rows; ``npa_ratio`` is one of their ratios.

        Columns: first_year, last_year, bank_type, percentile, n, npa_ratio.
        """
        every = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a, b in spans])
        held = F.filter(every, lambda s: F.col("year").between(s["first_year"], s["last_year"]))
        by_span = self.table.read().select("bank_type", "n", "sketch", F.explode(held).alias("span"))
        merged = by_span.groupBy("span.first_year", "span.last_year", "bank_type").agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch")
        )
        ratios = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p / 100) for p in percentiles]))
        asked = F.explode(F.arrays_zip(F.array(*map(F.lit, percentiles)).alias("percentile"), ratios.alias("npa_ratio"))).alias("of")
        return merged.select("first_year", "last_year", "bank_type", "n", asked).select(
            "first_year", "last_year", "bank_type", "of.percentile", "n", "of.npa_ratio"
        )


def ratio_percentiles_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the stored panel's ratios over three spans of years."""
    sketches = RatioSketches(spark, output_path(spark, root, "ratio_sketches"))
    sketches.add(read_table(spark, root, PANEL), "panel")
    return sketches.percentiles()
