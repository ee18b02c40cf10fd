"""Near-duplicate documents by min-max hashing.

Each hash function gives two signature values, the smallest and the largest hash
of a document's shingles, so a signature costs half the hash evaluations. Bands
of signature values put similar documents into common buckets; every link found
there is confirmed on the full texts.

Large groups never become all their pairs. First each bucket's documents are
compared with the bucket's smallest one. Afterwards only pairs from different
groups are still open, and only those are compared, so a bucket that has become
one group costs nothing more. Texts of ordinary length are compared by all their
shingles there, so that many texts that are almost similar enough don't become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.components import connected_components
from npaflow.llm.text import first_of_each, mix64, read_table, text_blocks, utf8, word_hashes
from npaflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 40 bands of 5 values find a pair of similarity 0.75 with probability 0.99998.
BANDS, BAND_VALUES = 40, 5
FUNCTIONS = BANDS * BAND_VALUES // 2
# A sketch splits the hash range into this many bins, and keeps for each whether
# it holds a shingle, and one bit of its smallest. Large texts whose sketches
# suggest less than this similarity are not compared in full; the estimate of
# a similarity of 0.75 lies about four standard deviations above.
BINS, LEAST_ESTIMATE = 1024, 0.665
# In smaller texts hardly any shingles share a bin, so that a bound that no similar
# pair can miss rules out as much as the estimate. In larger ones it rules out too little.
FEW_SHINGLES = 64
WORDS = BINS // 64
# Open pairs of texts up to this size are compared by short hashes of all their shingles.
SHORT_SHINGLES = 512

_SEEDS = mix64(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:FUNCTIONS, None] | np.uint32(1), _SEEDS[FUNCTIONS:, None]


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of every hash function over 64-bit shingle hashes."""
    low = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(FUNCTIONS, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(keys), 4096):
        hashed = keys[None, part : part + 4096] * _FACTORS + _SHIFTS
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of a document's five-word shingles; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix64(total + words[k : len(words) - width + 1 + k])
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits of sorted shingle hashes: the filled bins, those whose smallest hash is odd, and those where it is even."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = np.zeros((3, BINS), np.uint8)
    bits[0, bins[first]] = 1
    bits[1, bins[first]] = (shingles[first] & np.uint64(1)).astype(np.uint8)
    bits[2] = bits[0] - bits[1]
    return np.packbits(bits).view(np.int64)


def _maybe_similar(a: str, b: str) -> str:
    """SQL condition that two rows' sizes and sketches allow for similar texts."""

    def common(first: int, n: int) -> str:
        parts = ", ".join(f"slice({x}.sketch, {first}, {n})" for x in (a, b))
        return f"aggregate(zip_with({parts}, (p, q) -> bit_count(p & q)), 0, (total, n) -> total + n)"

    # In a bin filled on both sides, different shingles have the same bit half of
    # the time; ``filled`` bins on either side are those of both less the common ones.
    both, alike = common(1, WORDS), common(WORDS + 1, 2 * WORDS)
    estimate = f"2 * {alike} - {both} >= {LEAST_ESTIMATE} * ({a}.filled + {b}.filled - {both})"
    # A common shingle makes its bin alike unless a smaller one hides it on either side.
    hidden = f"{a}.size - {a}.filled + {b}.size - {b}.filled"
    possible = f"{100 + SIMILARITY_PERCENT} * ({alike} + {hidden}) >= {SIMILARITY_PERCENT} * ({a}.size + {b}.size)"
    return (
        f"100 * least({a}.size, {b}.size) >= {SIMILARITY_PERCENT} * greatest({a}.size, {b}.size) "
        f"AND IF(least({a}.size, {b}.size) < {FEW_SHINGLES}, {possible}, {estimate})"
    )


def short_hashes(shingles: np.ndarray) -> np.ndarray:
    """Distinct 32-bit hashes of a text's shingles; none for a text of more than ``SHORT_SHINGLES``."""
    if len(shingles) > SHORT_SHINGLES:
        return np.zeros(0, np.int32)
    return np.unique((shingles >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def _similar_by_hashes(a: str, b: str) -> str:
    """SQL condition that two rows' short hashes allow for similar texts; true where a text is too large to have them."""
    # Shingles that share a short hash count once there, so at most as many common ones are missing.
    common = f"size(array_intersect({a}.hashes, {b}.hashes)) + greatest(0, {a}.size - size({a}.hashes))"
    similar = f"{100 + SIMILARITY_PERCENT} * ({common}) >= {SIMILARITY_PERCENT} * ({a}.size + {b}.size)"
    return f"IF(greatest({a}.size, {b}.size) <= {SHORT_SHINGLES}, {similar}, true)"


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, 1):
        words, counts = word_hashes(utf8(block.column(1)), lower=True)
        ends = np.cumsum(counts)
        found = [short_hashes(shingle_hashes(words[end - n : end])) for end, n in zip(ends, counts)]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([block.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(found))], names=["id", "hashes"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, 1):
        texts = utf8(block.column(1))
        hashes, counts = word_hashes(texts, lower=True)
        ends = np.cumsum(counts)
        sizes, digests, signatures = [], [], np.zeros((len(texts), 2 * FUNCTIONS), np.uint32)
        sketches = np.zeros((len(texts), 3 * WORDS), np.int64)
        for i, text in enumerate(texts):
            shingles = shingle_hashes(hashes[ends[i] - counts[i] : ends[i]])
            sizes.append(len(shingles))
            digests.append(blake2b(b" ".join(text.lower().split()), digest_size=16).digest() if len(shingles) else None)
            signatures[i] = min_max_signature(shingles)
            sketches[i] = sketch(shingles)
        filled = np.bitwise_count(sketches[:, :WORDS].view(np.uint64)).sum(axis=1, dtype=np.int64)
        bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(texts), axis=0)
        for k in range(BAND_VALUES):
            bands = mix64(bands + signatures[:, k::BAND_VALUES])
        yield pa.RecordBatch.from_arrays(
            [
                block.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                *(pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.reshape(-1)) for x in (bands.view(np.int64), sketches)),
                pa.array(filled),
            ],
            names=["id", "size", "digest", "bands", "sketch", "filled"],
        )


def _shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[k:] for k in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else {tuple(words)}


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, known = None, set()
    for block in text_blocks(batches, 2, 8 << 20):
        similar = []
        for b, text_a, text_b in zip(block.column(1).to_pylist(), utf8(block.column(2)), utf8(block.column(3))):
            if b != last:
                last, known = b, _shingle_set(text_b)
            other = _shingle_set(text_a)
            common = len(known & other)
            similar.append(100 * common >= SIMILARITY_PERCENT * (len(known) + len(other) - common))
        yield pa.RecordBatch.from_arrays([block.column(0), block.column(1)], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full texts."""
    kind = pairs.schema["a"].dataType.simpleString()
    pairs = materialize(pairs, "pairs")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, f"a {kind}, b {kind}"), "confirmed")


def _first_pairs(buckets: DataFrame, marks: DataFrame) -> DataFrame:
    """Each bucket's documents, paired with its smallest one."""
    pairs = buckets.where("id != b").select(F.col("id").alias("a"), "b").distinct()
    hopeful = pairs.join(marks.alias("x"), F.col("a") == F.col("x.id")).join(marks.alias("y"), F.col("b") == F.col("y.id"))
    return hopeful.where(_maybe_similar("x", "y")).select("a", "b")


def _open_pairs(buckets: DataFrame, marks: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that share a bucket of three or more but belong to different groups.

    Each such bucket compares the documents outside its largest group with all
    others, by their sketches and then by their short hashes. A pair counts only
    in the first bucket that it shares.
    """
    member = buckets.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("grp"))
    share = member.groupBy("band", "grp").agg(F.count("*").alias("n"))
    mixed = share.groupBy("band").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("k"))
    mixed = mixed.where("k > 1 AND n > 2").select("band", "main")
    member = member.join(mixed, "band").join(marks.select("id", "size", "sketch", "filled", "bands"), "id")
    member = member.withColumn("earlier", F.expr("slice(bands, 1, array_position(bands, band) - 1)")).drop("bands")
    member = materialize(member, "open-buckets")
    kind = texts.schema["id"].dataType.simpleString()
    short = materialize(member.where(f"size <= {SHORT_SHINGLES}").select("id").distinct(), "open-texts")
    hashes = texts.join(short, "id", "left_semi").mapInArrow(_hashes, f"id {kind}, hashes array<int>")
    # Rows that share an id count as one text with the shingles of all.
    hashes = hashes.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes"))
    member = materialize(member.join(hashes, "id", "left"), "hashed-buckets")
    few, every = member.where("grp != main").alias("x"), member.alias("y")
    new = "x.grp != y.grp AND (y.grp = y.main OR x.id > y.id)"
    pairs = few.join(every, F.expr(f"x.band = y.band AND {new} AND NOT arrays_overlap(x.earlier, y.earlier) AND {_maybe_similar('x', 'y')} AND {_similar_by_hashes('x', 'y')}"))
    return pairs.select(F.expr("greatest(x.id, y.id)").alias("a"), F.expr("least(x.id, y.id)").alias("b"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles, directly or through others.

    Returns (id, n_shingles, component_id, kept) for every row: the size of its
    set of distinct shingles (A-Z lower-cased; the whole sequence where a text has
    fewer than five words), the smallest id reachable over links, and whether that
    is its own. Empty and null texts are linked with nothing. Repeated rows share
    their fate. A row without an id only joins rows of the same words, and stays
    if none of those has an id.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = texts.mapInArrow(_signatures, f"id {kind}, size long, digest binary, bands array<long>, sketch array<long>, filled long")
    marks = materialize(marks, "signatures")
    # Copies of the same words are represented by their smallest id.
    copies = materialize(marks.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n")), "copies")
    first = materialize(
        marks.select("digest", "id", "size", "bands", "sketch", "filled").join(copies.where("id IS NOT NULL").select("digest", "id"), ["digest", "id"]).drop("digest").dropDuplicates(["id"]),
        "first-copies",
    )
    members = first.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(members.join(shared.select("band", "b"), "band"), "buckets")
    tried = materialize(_first_pairs(buckets, first.select("id", "size", "sketch", "filled")), "tried")
    links = _links(tried, texts)
    groups = materialize(connected_components(links), "groups")
    still_open = _open_pairs(buckets.select("band", "id"), first, groups, texts).join(tried, ["a", "b"], "left_anti")
    more = _links(still_open, texts)
    groups = connected_components(links.union(more))
    named = copies.join(groups, "id", "left").where("n > 1 OR component < id")
    named = materialize(named.select("digest", F.coalesce("component", "id").alias("component")), "components")
    smallest = F.coalesce("component", "id")
    return marks.select("id", "size", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        smallest.alias("component_id"),
        F.col("id").eqNullSafe(smallest).alias("kept"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a folder."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id; columns as they are.

    All rows without words stay. Ids may be missing or repeated (see ``first_of_each``).
    """
    return first_of_each(docs, lambda rows, key: group_near_duplicates(rows, key).select(key, "component_id"))
