"""What changed: late filings, the parts of a segment's yearly change, and long rises.

All three first reduce the rows to one per bank and year (or fewer), by aggregates
that combine before the shuffle; windows and joins only see that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from npaflow.functions.rounding import round_half_away as rnd
from npaflow.operators.cleaning import latest_filings
from npaflow.session import materialize


def report_as_of(clean: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Weighted NPA ratios as filed before ``cutoff``, beside those of all filings.

    ``clean`` is a cleaned report with ``loaded_at``. In both cases the latest filing of
    each bank-year counts. ``late_rows`` counts today's rows that were loaded at or
    after the cutoff.

    Columns: year, bank_type, earlier_npa_ratio, current_npa_ratio, ratio_change, late_rows (4 places).
    """
    late = F.col("loaded_at") >= F.lit(cutoff)
    filings = materialize(clean.where(F.col("year").isNotNull()).drop("npa_ratio"), "filings")
    # One shuffle finds the rows of both panels; each bank-year then becomes a row per panel.
    latest = latest_filings(filings, among=~late)
    cells = ("bank_type", "gross_npas", "gross_advances", "loaded_at")
    rows = F.stack(F.lit(2), F.lit("current"), *[F.col(c) for c in cells], F.lit("earlier"), *[F.col(f"among.{c}") for c in cells])
    complete = latest.select("year", rows.alias("panel", *cells)).dropna(subset=["gross_npas", "gross_advances"])

    def ratio(panel: str) -> Column:
        npas, advances = (F.sum(F.when(F.col("panel") == panel, F.col(c))) for c in ("gross_npas", "gross_advances"))
        return (F.try_divide(npas, advances) * 100).alias(panel)

    late_rows = F.count_if((F.col("panel") == "current") & late).alias("late_rows")
    ratios = complete.groupBy("year", "bank_type").agg(ratio("earlier"), ratio("current"), late_rows)
    return ratios.select(
        "year",
        "bank_type",
        rnd("earlier", 4).alias("earlier_npa_ratio"),
        rnd("current", 4).alias("current_npa_ratio"),
        rnd(F.col("current") - F.col("earlier"), 4).alias("ratio_change"),
        "late_rows",
    )


def npa_change_bridge(panel: DataFrame) -> DataFrame:
    """The parts of each segment's change in bad loans since its previous year.

    Of banks in both years, ``book_effect`` is what growing loans add at the old ratio, and
    ``ratio_effect`` what the changed ratio adds on the new loans. Banks that start or
    stop reporting make up the rest: opening + effects + started - stopped = closing.
    A bank's year has its greatest amounts; banks without loans are left out.

    Columns: year, bank_type, opening_npas, book_effect, ratio_effect, started_npas,
    stopped_npas, closing_npas (2 places).
    """
    banks = panel.where(F.col("year").isNotNull()).groupBy("year", "bank_type", "banks")
    banks = materialize(banks.agg(F.max("gross_npas").alias("n"), F.max("gross_advances").alias("a")).where("n IS NOT NULL AND a > 0"), "bank-years")
    in_order = Window.partitionBy("bank_type").orderBy("year")
    years = banks.select("year", "bank_type").distinct()
    years = years.withColumns({"first": F.lag("year").over(in_order).isNull(), "next": F.lead("year").over(in_order)})
    years = materialize(years.withColumnsRenamed({"year": "_y", "bank_type": "_t"}), "segment-years")
    placed = banks.join(years, (F.col("year") == F.col("_y")) & F.col("bank_type").eqNullSafe(F.col("_t")))
    # Each bank's amounts stand in their own year, and as the old ones in the segment's next year.
    old = placed.where("next IS NOT NULL").select(F.col("next").alias("year"), "bank_type", "banks", F.col("n").alias("n0"), F.col("a").alias("a0"))
    new = placed.where("NOT first").select("year", "bank_type", "banks", "n", "a")
    pairs = new.unionByName(old, allowMissingColumns=True).groupBy("year", "bank_type", "banks").agg(*[F.max(c).alias(c) for c in ("n", "a", "n0", "a0")])

    def total(amount: Column, name: str) -> Column:
        return rnd(F.coalesce(F.sum(amount), F.lit(0.0))).alias(name)

    n, a, n0, a0 = map(F.col, ("n", "a", "n0", "a0"))
    return pairs.groupBy("year", "bank_type").agg(
        total(n0, "opening_npas"),
        total((a - a0) * n0 / a0, "book_effect"),
        total((n / a - n0 / a0) * a, "ratio_effect"),
        total(F.when(n0.isNull(), n), "started_npas"),
        total(F.when(n.isNull(), n0), "stopped_npas"),
        total(n, "closing_npas"),
    )


def deterioration_spells(panel: DataFrame) -> DataFrame:
    """Every unbroken rise of a bank's NPA ratio from one reported year to the next.

    A bank's ratio in a year is the mean of its rows, to 4 places. A spell starts in the year
    before its first rise; it is ``ongoing`` if it ends in the bank's last year.

    Columns: banks, start_year, end_year, rises, start_npa_ratio, end_npa_ratio, ongoing.
    """
    rows = panel.where(F.col("year").isNotNull() & F.col("npa_ratio").isNotNull())
    yearly = rows.groupBy("banks", "year").agg(rnd(F.avg("npa_ratio"), 4).alias("ratio"))
    # A window over a bank holds one row per year.
    bank = Window.partitionBy("banks")
    rises = F.coalesce(F.col("ratio") > F.lag("ratio").over(bank.orderBy("year")), F.lit(False))
    yearly = yearly.withColumns({"rises": rises, "last_year": F.max("year").over(bank)})
    # Years without a rise each begin a new part, which the rises after them continue.
    part = F.count_if(~F.col("rises")).over(bank.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = yearly.withColumn("part", part).groupBy("banks", "part").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.count_if("rises").alias("rises"),
        F.min("ratio").alias("start_npa_ratio"),
        F.max("ratio").alias("end_npa_ratio"),
        (F.max("year") == F.max("last_year")).alias("ongoing"),
    )
    return parts.where("rises > 0").drop("part")
