"""Exact deduplication: verdicts by hand, and an index that outlives a batch."""

import hashlib
import re

from npaflow.llm.digests import DigestIndex, deduplicate_exact, drop_exact_duplicates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def judged(docs, path):
    index = DigestIndex(docs.sparkSession, path)
    return {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in deduplicate_exact(docs, index).collect()}


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_texts_are_equal_up_to_runs_of_white_space(spark, scratch):
    texts = {5: "a  b", 3: "a\t\nb", 4: "a b ", 9: None, 8: "", 7: "a b", 6: "A b"}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    found = judged(docs, f"{scratch}/index")
    keep = {5: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 9: (8, 2, False), 8: (8, 2, True), 7: (7, 1, True), 6: (6, 1, True)}
    assert found == {(i, digest(texts[i])): v for i, v in keep.items()}


def test_a_later_batch_meets_the_documents_of_earlier_ones(spark, scratch):
    first = spark.createDataFrame([(10, "one"), (11, "two")], "doc_id bigint, text string")
    later = spark.createDataFrame([(1, "one"), (2, "three"), (3, "three")], "doc_id bigint, text string")
    judged(first, f"{scratch}/index")
    found = judged(later, f"{scratch}/index")
    assert found == {(1, digest("one")): (10, 1, False), (2, digest("three")): (2, 2, True), (3, digest("three")): (2, 2, False)}
    assert DigestIndex(spark, f"{scratch}/index").read().count() == 3


def test_long_texts_repeated_rows_and_rows_without_an_id(spark, scratch):
    long = "word " * 300_000
    docs = spark.createDataFrame([(1, long), (2, long), (2, long), (None, "x"), (None, "y"), (4, "y")], "doc_id bigint, text string")
    found = deduplicate_exact(docs, DigestIndex(spark, f"{scratch}/index")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 1, 3, True), (2, 1, 3, False), (2, 1, 3, False), (None, None, 1, True), (None, 4, 2, False), (4, 4, 2, True)], key=str
    )


def test_documents_keep_their_columns(spark):
    columns = f"{SCHEMA}, digest string, dropped_id int, kept string"
    docs = spark.createDataFrame([(1, "a b", "de", None, 3, "x", 1, "y"), (2, "a  b", None, "s", 4, "x", 1, "y")], columns)
    left = drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert [r.doc_id for r in left.collect()] == [1]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "A text"), (2, "only here"), (2, "A  text"), (None, "no id"), (None, "no id"), (3, "same"), (3, "same"), (None, "same"), (5, None), (4, "")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    expected = [(1, "A text"), (2, "only here"), (None, "no id"), (3, "same"), (4, "")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)
