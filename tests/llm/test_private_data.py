"""Personal data by plain patterns, revealing terms, redaction. All values are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from npaflow.llm.private_data import find_private, find_private_data, redact

CARD = "4111 1111 1111 1111"


def by_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m)

    def luhn(d):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))


def test_values_by_hand():
    text = f"ä a.b@x.org, 10.0.0.255 10.0.0.256, {CARD} +49 (30) 1234-567 x@y x@y@z.de"
    found = [(k, text[a:b]) for a, k, b in find_private(text)]
    assert found == [(0, "a.b@x.org"), (1, "10.0.0.255"), (2, CARD), (3, "+49 (30) 1234-567"), (0, "y@z.de")] == [(k, text[a:b]) for a, k, b in by_patterns(text)]


PARTS = st.sampled_from(["a", "@", ".", "-", "+", "1", "4", "25", "256", "0", " ", "(", ")", "ä", "x.y", "@b.c", "1.2.3.4", CARD, "+4930123456", "٣"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_equals_the_plain_patterns(text):
    assert find_private(text) == by_patterns(text)


def test_a_name_that_gives_an_address_away_is_a_span(spark):
    filler = ["the mail of", "write soon to", "ask again for", "a letter from", "greetings by"]
    rows = [(i, f"{filler[i % 5]} Zelmira number{i} zm@x.org and others") for i in range(10)]
    rows += [(i, f"{filler[i % 5]} somebody and others number{i}") for i in range(10, 400)]
    rows += [(400, "Zelmira alone"), (401, None), (402, ""), (None, "b@x.org"), (402, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_private_data(docs)
    spans = {r.doc_id: r for r in found.collect()}
    text = rows[0][1]
    assert [text[s.start : s.end] for s in spans[0].spans] == ["Zelmira", "zm@x.org"]
    assert [text[s.start : s.end] for s in spans[0].base] == ["zm@x.org"]
    assert found.count() == len(rows) and all(not spans[i].spans for i in range(10, 403))
    clean = {r.doc_id: r.text for r in redact(docs.where("doc_id < 402"), found).collect()}
    assert clean[0] == "the mail of <TERM> number0 <EMAIL> and others" and clean[10] == rows[10][1] and clean[401] is None
    assert find_private_data(docs.limit(0)).count() == 0


def spans_by_id(spark, rows):
    texts = dict(rows)
    found = find_private_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    return {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found.collect()}


def test_a_revealing_name_is_a_span_wherever_its_document_has_it(spark):
    far = " ".join(f"word{k}" for k in range(100))
    rows = [(i, f"note {i} by Zelmira for zm@x.org") for i in range(5)]
    rows += [(5, f"Zelmira {far} zm@x.org {far} ZELMIRA"), (6, "Zelmira alone")]
    rows += [(i, f"note {i} by somebody for others, word{i}") for i in range(7, 300)]
    found = spans_by_id(spark, rows)
    assert found[0] == ["Zelmira", "zm@x.org"] and found[5] == ["Zelmira", "zm@x.org", "ZELMIRA"]
    assert not found[6] and not found[7]


def test_copies_of_a_text_do_not_hide_a_revealing_name(spark):
    rows = [(i, f"note {'abcde'[i % 5] * 4} by Zelmira for zm@x.org") for i in range(500)]
    rows += [(i, f"note {i} by somebody for others") for i in range(500, 900)]
    found = spans_by_id(spark, rows)
    assert all(found[i] == ["Zelmira", "zm@x.org"] for i in range(500)) and not found[500]


def test_names_of_any_script_and_length_next_to_any_punctuation(spark):
    names = ["“Zelmira”", "王伟", "—Łucja—", "（हिन्दी）"]
    rows = [(i, f"note {i} by {names[i % 4]} for z{i % 4}@x.org") for i in range(20)]
    rows += [(20, "for z3@x.org by ŁUCJA"), (21, "for z2@x.org, ŁUCJA")]
    rows += [(i, f"note {i} by somebody for “others”") for i in range(22, 500)]
    found = spans_by_id(spark, rows)
    assert [found[i][0] for i in range(4)] == ["Zelmira", "王伟", "Łucja", "हिन्दी"]
    assert found[21] == ["z2@x.org", "ŁUCJA"] and found[20] == ["z3@x.org"] and not found[22]


def test_eight_words_around_a_value_count_however_long_they_are(spark):
    def words(i, k):
        return " ".join(f"{i}{j}" * 60 for j in range(k))

    rows = [(i, f"Zelmira {words(i, 7)} z@x.org {words(i, 7)} Łucja {words(i, 1)}") for i in range(20)]
    rows += [(20 + i, f"Oktavia {words(i, 8)} y@x.org") for i in range(10)]
    rows += [(i, f"note {i} by somebody for others") for i in range(40, 500)]
    found = spans_by_id(spark, rows)
    assert found[0] == ["Zelmira", "z@x.org", "Łucja"] and found[20] == ["y@x.org"]


def test_redaction_of_tables_with_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "to zm@x.org", 5, "a")], "doc_id bigint, text string, found_spans int, found_id string")
    assert redact(docs, find_private_data(docs)).collect() == [(1, "to <EMAIL>", 5, "a")]
