"""Finding and removing personal data, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by their form. Other terms
can still reveal them: a name that stands next to one address again and again
tells the reader whose address was removed. How much a term says about a protected
value is measured over all documents by pointwise mutual information. A term that
gives away most of a value's information is generalised together with it, wherever
it stands in a document that holds the value.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from npaflow.llm.bloom import build_filter, may_hold
from npaflow.llm.text import free_name, mix64, read_table, run_hashes, text_blocks
from npaflow.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
NEAR_WORDS = 8  # terms are looked for this many words before and after a protected value
LEAST_CONTEXTS = 3  # differing surroundings in which a term must have stood by the value
DISCLOSURE = 0.9  # share of a value's information that a term may not reach

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_private(text: str) -> list[tuple[int, int, int]]:
    """All (start, kind, end) of protected values in order; kinds as numbered in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = _NO_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A number for every letter of any script and every mark on letters, equal for both cases; 0 for other characters."""
    letters = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LM"]
    table = np.zeros(sys.maxunicode + 1, np.uint64)
    table[letters] = mix64(np.array([ord(chr(c).lower()[0]) for c in letters], np.uint64))
    return table


def split_terms(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of all terms of all texts in order, and each text's number of terms.

    A term is a run of letters of any length. Equal terms have equal hashes in
    every process, whatever their case.
    """
    values = _letters()[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)]
    edge = np.flatnonzero(np.diff(values != 0)) + 1
    starts, ends = edge[::2], edge[1::2]
    limits = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    sizes = np.diff(np.searchsorted(starts, limits, side="right"), prepend=0)
    begins = np.repeat(np.concatenate([[0], limits[:-1]]) + 1, sizes)
    return run_hashes(values, starts, ends).view(np.int64), starts - begins, ends - begins, sizes


def _outside(found: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the places from ``starts`` to ``ends`` touch none of the protected values."""
    reach = np.maximum.accumulate([0, *(b for _, _, b in found)])
    return reach[np.searchsorted([a for a, _, _ in found], ends)] <= starts


def _words_near(text: str, at: int, forward: bool) -> list[re.Match]:
    """The ``NEAR_WORDS`` whole words that end before ``at``, or start from there on; fewer at the text's edge."""
    reach = 16 * NEAR_WORDS
    while True:
        low, high = (at, min(len(text), at + reach)) if forward else (max(0, at - reach), at)
        found = [*_WORD.finditer(text, low, high)]
        # A word at the far edge may go on beyond it.
        if forward and high < len(text):
            found = [w for w in found if w.end() < high]
        elif not forward and low > 0:
            found = [w for w in found if w.start() > low]
        if len(found) >= NEAR_WORDS or (high == len(text) if forward else low == 0):
            return found[:NEAR_WORDS] if forward else found[-NEAR_WORDS:]
        reach *= 2


def _around(text: str, start: int, end: int) -> tuple[int, int, int]:
    """A hash of the words around a value, and where they start and end."""
    before, after = _words_near(text, start, False), _words_near(text, end, True)
    return _hash(" ".join(w[0] for w in before + after)), before[0].start() if before else start, after[-1].end() if after else end


_SPANS = "array<struct<start: long, kind: int, end: long>>"
_NEAR = "array<struct<value: long, surroundings: long, term: long>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Protected values with the terms near them, and the texts that hold any."""
    near_type = pa.list_(pa.struct([(x, pa.int64()) for x in ("value", "surroundings", "term")]))
    for block in text_blocks(batches, 2):
        texts = block.column(2).to_pylist()
        every = [find_private(text or "") for text in texts]
        hashes, starts, ends, sizes = split_terms([t if found else "" for t, found in zip(texts, every)])
        limits = np.concatenate([[0], np.cumsum(sizes)])
        spans, near, values = [], [], []
        for text, found, low, high in zip(texts, every, limits[:-1], limits[1:]):
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            values.append([_hash(text[a:b].lower()) for a, _, b in found])
            free = low + np.flatnonzero(_outside(found, starts[low:high], ends[low:high])) if found else []
            rows = []
            for value, (a, _, b) in zip(values[-1], found):
                surroundings, first, last = _around(text, a, b)
                close = free[np.searchsorted(ends[free], first, side="right") : np.searchsorted(starts[free], last)]
                rows += [{"value": value, "surroundings": surroundings, "term": h} for h in hashes[close].tolist()]
            near.append(rows)
        held = pa.array([t if found else None for t, found in zip(texts, every)], pa.string())
        yield pa.RecordBatch.from_arrays(
            [block.column(0), block.column(1), pa.array(spans, _SPAN_TYPE), pa.array(near, near_type), pa.array(values, pa.list_(pa.int64())), held],
            names=["row", "id", "spans", "near", "values", "text"],
        )


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each text's revealing terms outside its protected values."""
    kind = KINDS.index("term")
    for block in text_blocks(batches, 1):
        hashes, starts, ends, sizes = split_terms(block.column(1).to_pylist())
        limits = np.concatenate([[0], np.cumsum(sizes)])
        places = []
        for spans, terms, low, high in zip(block.column(2).to_pylist(), block.column(3).to_pylist(), limits[:-1], limits[1:]):
            at = low + np.flatnonzero(np.isin(hashes[low:high], np.array(terms, np.int64)))
            at = at[_outside([(s["start"], s["kind"], s["end"]) for s in spans], starts[at], ends[at])]
            places.append([{"start": a, "kind": kind, "end": b} for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        yield pa.RecordBatch.from_arrays([block.column(0), pa.array(places, _SPAN_TYPE)], names=["row", "terms"])


def _count_terms(texts: DataFrame, terms: DataFrame, repeated: DataFrame) -> DataFrame:
    """In how many different texts each of ``terms`` occurs: (term, documents).

    ``texts`` has each text with its digest, ``repeated`` the digests that occur more
    than once. A Bloom filter of the terms keeps almost all other words from being
    sent, and one of the repeated digests lets all other texts be counted on the spot.
    The others each send one list of terms, of which one for each digest counts.
    """
    context = texts.sparkSession.sparkContext
    table, copies = context.broadcast(build_filter(terms)), context.broadcast(build_filter(repeated))

    def rows(digests: np.ndarray | None, terms: np.ndarray, ends: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        digest = pa.nulls(len(n), pa.int64()) if digests is None else pa.array(digests)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(terms))
        return pa.RecordBatch.from_arrays([digest, lists, pa.array(n)], names=["digest", "terms", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in text_blocks(batches, 0):
            found, _, _, sizes = split_terms([t or "" for t in block.column(0).to_pylist()])
            hit = np.flatnonzero(may_hold(table.value, found))
            pairs = np.unique(np.stack([np.repeat(np.arange(len(sizes)), sizes)[hit], found[hit]]), axis=1)
            digests = block.column(1).to_numpy()
            copied = may_hold(copies.value, digests)
            once = pairs[1][~copied[pairs[0]]]
            terms, at = np.unique(np.concatenate([terms, once]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, np.ones(len(once))]), minlength=len(terms)).astype(np.int64)
            if len(terms) > 1_000_000:
                yield rows(None, terms, np.arange(1, len(terms) + 1), counts)
                terms, counts = terms[:0], counts[:0]
            _, first = np.unique(digests, return_index=True)
            listed = copied & np.isin(np.arange(len(digests)), first)
            ends = np.cumsum(np.bincount(pairs[0], minlength=len(digests))[listed])
            yield rows(digests[listed], pairs[1][listed[pairs[0]]], ends, np.ones(len(ends), np.int64))
        yield rows(None, terms, np.arange(1, len(terms) + 1), counts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = np.repeat(batch.column(1).to_numpy(), pc.list_value_length(batch.column(0)).to_numpy())
            term, at = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(np.bincount(at, times, minlength=len(term)).astype(np.int64))], names=["term", "n"])

    found = materialize(texts.mapInArrow(run, "digest long, terms array<long>, n long"), "term-lists")
    every = found.where("digest IS NULL").union(found.where("digest IS NOT NULL").dropDuplicates(["digest"])).select("terms", "n")
    return every.mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("documents")).join(terms, "term")


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (value, term) of which the term discloses the value.

    Copies of the same surroundings count once, and so do copies of a text. A
    value's information is that of meeting it in a random text; a term discloses it
    if knowing the term gives at least ``DISCLOSURE`` of that.
    """
    texts = texts.select("*", F.xxhash64(*texts.columns).alias("digest"))
    digests = materialize(texts.groupBy("digest").agg(F.count("*").alias("n")), "text-digests")
    met = near.select("value", "term", "surroundings").distinct().groupBy("value", "term").agg(F.count("*").alias("both"))
    met = materialize(met.where(F.col("both") >= LEAST_CONTEXTS), "terms-near")
    values = near.join(met.select("value").distinct(), "value", "left_semi").select("value", "surroundings").distinct()
    values = values.groupBy("value").agg(F.count("*").alias("contexts"))
    documents = _count_terms(texts, materialize(met.select("term").distinct(), "terms"), digests.where("n > 1").select("digest"))
    total = F.lit(float(max(2, digests.count())))
    information = F.log(total / F.col("contexts"))
    gained = F.log(total * F.col("both") / (F.greatest("documents", "both") * F.col("contexts")))
    return met.join(values, "value").join(documents, "term").where(gained >= DISCLOSURE * information).select("value", "term")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Protected values and revealing terms of every text: (id, base, spans).

    Both are lists of (start, kind, end) in code points by start, then kind;
    ``base`` holds the protected values only. A null text has none. Every row
    gets a row, repeated rows and rows without an id too.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = materialize(rows.mapInArrow(_find, f"row long, id {kind}, spans {_SPANS}, near {_NEAR}, values array<long>, text string"), "private")
    near = found.select(F.explode("near").alias("near")).select("near.*")
    revealing = revealing_terms(near, docs.select(text_col)).groupBy("value").agg(F.collect_set("term").alias("terms"))
    held = found.select("row", F.explode(F.array_distinct("values")).alias("value")).join(revealing, "value")
    held = held.groupBy("row").agg(F.flatten(F.collect_set("terms")).alias("terms"))
    more = found.select("row", "text", "spans").join(held, "row").select("row", "text", "spans", "terms").mapInArrow(_place, f"row long, terms {_SPANS}")
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms")))
    return found.join(more, "row", "left").select(F.col("id").alias(id_col), F.col("spans").alias("base"), spans.alias("spans"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind, like ``<EMAIL>``; ids must be unique."""

    @F.arrow_udf(StringType())
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for p in places or ():
                if p["start"] >= done:
                    parts += [text[done : p["start"]], f"<{KINDS[p['kind']].upper()}>"]
                done = max(done, p["end"])
            out.append(None if text is None else "".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    key, held = free_name(docs, "found_id"), free_name(docs, "found_spans")
    places = found.where(F.size("spans") > 0).select(F.col(id_col).alias(key), F.col("spans").alias(held))
    joined = docs.join(places, docs[id_col] == places[key], "left")
    return joined.select(*(replaced(docs[c], held).alias(c) if c == text_col else docs[c] for c in docs.columns))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in all documents of a folder."""
    found = find_private_data(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {k})) AS long)").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
