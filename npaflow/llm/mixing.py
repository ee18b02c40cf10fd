"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, its expected number of copies. The rates are those
closest (in relative entropy) to taking each document once, under the condition
that every source yields its target number of words. Their form is known, an
exponential tilt ``exp(tilt * size)`` for each source, so only one number per
source has to be found: Newton steps on the convex dual problem, each one a
grouped sum over the table of document sizes. Rates stop at a greatest number of
copies. They are rounded along each source's documents in order of size, so
that the words gained and lost by rounding cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from npaflow.llm.text import WORD_PATTERN, free_name, read_table
from npaflow.session import materialize

MAX_COPIES = 3
WEIGHT_CYCLE = 3
# Rates are whole numbers of millionths, so that running totals are exact.
UNIT = 1_000_000
TOLERANCE = 1e-6
MAX_STEPS = 60
# A size that very many documents share is numbered in this many parts.
PARTS = 256


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): how many words each source is to yield.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share all
    words. A target stops at ``max_copies`` times its source's size; what that
    leaves over goes to the others by weight.
    """
    limit = max_copies * F.col("source_size").cast("double")
    ranked = sizes.withColumn("weight", 1 + (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % WEIGHT_CYCLE)
    # With the sources in the order in which they reach their limits, ``level`` is the
    # share per unit of weight if exactly the sources before this one are at theirs.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.coalesce(F.least(limit, F.col("weight") * level), limit)).drop("level", "weight")


def _rate(max_copies: int) -> F.Column:
    return F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def _exact_sum(value: F.Column) -> F.Column:
    # Decimal sums don't depend on the order of the rows, so that reruns agree.
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def balance(bins: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Find each source's tilt: (source, source_size, target, mean, tilt).

    ``bins`` holds the number ``n`` of documents per source and size. A Newton
    step that leaves the interval known to hold the answer is replaced by its middle.
    """
    mean = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0))
    full = F.col("target") >= max_copies * F.col("source_size")
    highest = F.log(F.lit(float(max_copies))) * F.col("mean")
    state = (
        targets.withColumn("mean", mean).drop("docs").withColumn("high", highest).withColumn("low", -50 * F.col("mean"))
        .withColumn("tilt", F.when(full, F.col("high")).otherwise(F.lit(0.0))).withColumn("done", full)
    )
    state = materialize(state, "tilts")
    for _ in range(MAX_STEPS):
        if state.where("NOT done").isEmpty():
            break
        open_sources = state.where("NOT done")
        rate, words = _rate(max_copies), F.col("n") * F.col("size")
        slope = F.when(rate < max_copies, words * F.col("size") / F.col("mean") * rate).otherwise(0.0)
        sums = (
            bins.join(open_sources.select(F.col("source").alias("s"), "tilt", "mean"), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s").agg(_exact_sum(words * rate).alias("yield"), _exact_sum(slope).alias("slope"))
        )
        gap = F.col("yield") - F.col("target")
        moved = (
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("done", F.col("done") | (F.abs(gap) <= TOLERANCE * F.col("target")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("next", F.col("tilt") - F.try_divide(gap, F.col("slope")))
        )
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        tilt = F.when(F.col("done"), F.col("tilt")).when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(moved.withColumn("tilt", tilt).select(state.columns), "tilts")
    return state.select("source", "source_size", "target", "mean", "tilt")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often each document is taken: (id, size, source_size, target, taken, copies).

    Sizes count words; a null text has none. ``taken`` is size times copies, and
    no document has more than ``max_copies``. In a source that is to grow, longer
    documents are repeated more; in one that is to shrink, shorter ones are more
    likely to stay. Rows without a source form a source of their own; every row
    gets a row, repeated rows and rows without an id too.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    sized = materialize(sized.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")), "sizes")
    parts = materialize(sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "size-parts")
    bins = materialize(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "size-bins")
    sizes = bins.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    tilts = balance(bins, source_targets(sizes, max_copies), max_copies)

    by_size = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    units = F.round(_rate(max_copies) * UNIT).cast("long")
    rates = (
        bins.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("units", units)
        .withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("units")).over(by_size), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "units", "start")
    )
    by_part = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        parts.withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0)))
        .join(rates, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
        .select("s", "z", F.col("part").alias("p"), "source_size", "target", "units", (F.col("start") + F.col("before") * F.col("units")).alias("start"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("id"))
    placed = sized.withColumn("rank", rank).join(
        places, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p"))
    )
    return placed.withColumn(
        "copies", F.expr(f"(start + rank * units + {UNIT // 2}) div {UNIT} - (start + (rank - 1) * units + {UNIT // 2}) div {UNIT}")
    ).select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of a folder."""
    return mix_sources(read_table(spark, folder, "documents"))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; columns as they are.

    Rows without an id are taken once; rows that share an id are repeated alike.
    """
    key, copies = free_name(docs, "mixed_id"), free_name(docs, "copies")
    mix = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int")).toDF(key, copies)
    joined = docs.join(mix, docs["doc_id"] == mix[key], "left")
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col(copies), F.lit(1))))
    return joined.select(*(docs[c] for c in docs.columns), times.alias(copies)).drop(copies)
