"""Quality rules: measures by hand, and the same verdict in any order of the rules."""

from itertools import permutations

from npaflow.llm.rules import RULES, TextStats, judge_quality, keep_good, passes, rank_rules

GOOD = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
TEXTS = [GOOD, "short", None, "", "one two three " * 40, GOOD + " $$$" * 30, GOOD.upper(), "12 34 " + " ".join(map(str, range(90))), "a " * 60, "\n".join([GOOD] * 2)]


def test_measures():
    s = TextStats("a b c\nx a b c a b c\n\n \na b c\n#*$ ä |")
    assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_lines) == (15, 19, 4, 1, 4)
    # Everything but "x" and the last two words stands in a window that occurs twice.
    assert s.n_repeat_words == 12


def test_order_of_the_rules_does_not_change_the_verdict():
    for text in TEXTS:
        assert len({passes(TextStats(text), order) for order in permutations(RULES, 7)}) == 1


def test_verdicts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert [i for i, r in found.items() if r.kept] == [0]
    assert sorted(i for i, r in found.items() if r.base_failed) == [1, 2, 3, 4, 8, 9]
    assert {r.doc_id for r in keep_good(docs).collect()} == {0}
    assert set(rank_rules(docs)) == set(RULES)


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(None, GOOD, "x", None), (1, GOOD, None, 1)], "doc_id bigint, text string, passing string, kept int")
    assert keep_good(docs).schema == docs.schema and keep_good(docs).count() == 2
    assert judge_quality(docs.limit(0)).count() == 0
