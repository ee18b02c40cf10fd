"""Column helpers: number parsing, names, segment rules, rounding, sigma."""

import math

import pytest
from pyspark.sql import functions as F

from npaflow.functions import (
    DEFAULT_SEGMENT_RULES,
    SUMMARY_PHRASES,
    classify_segment,
    display_name,
    is_summary_name,
    match_key,
    name_key,
    parse_amount,
    round_half_away,
    sigma,
    subtotal_label,
)

PARSE_CASES = [
    ("1,23,456.50", 123456.5),
    ("1 200", 1200.0),
    ("123,456.50", 123456.5),
    ("-", None),
    ("", None),
    ("0", None),
    ("0.0", None),
    (" 0 ", None),
    (" 0.0 ", None),
    (None, None),
    ("0.00", 0.0),
    ("n.a.", None),
    ("12.5%", 12.5),
    ("2.94%", 2.94),
    ("(12)", 0.0),
    ("Rs12", 0.0),
    ("-3.5", -3.5),
    ("1e3", 1000.0),
    ("1e4", 10000.0),
    (".5", 0.5),
    (".45", 0.45),
    ("12.", 12.0),
    ("+7", 7.0),
]


def test_parse_amount(spark):
    df = spark.createDataFrame([(c,) for c, _ in PARSE_CASES], "cell string")
    got = [r[0] for r in df.select(parse_amount("cell")).collect()]
    assert got == [e for _, e in PARSE_CASES]


def test_names(spark):
    rows = [("HDFC BANK LTD.",), ("  hdfc bank ltd.  ",), ("ÖSTER BANK",), (None,), ("Bank ",), ("",)]
    df = spark.createDataFrame(rows, "b string")
    got = df.select(name_key("b"), display_name("b")).collect()
    assert got[0] == ("hdfc bank ltd.", "Hdfc bank ltd.")
    assert got[1] == got[0]
    assert got[2] == ("öster bank", "Öster bank")
    assert got[3] == (None, None)
    # only ASCII spaces are trimmed; a no-break space stays
    assert got[4] == ("bank ", "Bank ")
    assert got[5] == ("", "")


def test_match_key_ignores_case_spacing_and_punctuation(spark):
    df = spark.createDataFrame([("Alpha  Bank Ltd.",), ("alpha bank ltd",), ("ALPHA-BANK, LTD",)], "b string")
    assert {r[0] for r in df.select(match_key("b")).collect()} == {"alphabankltd"}


def _rule_examples():
    # One name per default pattern, with the segment it must give.
    out = []
    for rule in DEFAULT_SEGMENT_RULES:
        out += [(p + " x", rule.label) for p in rule.starts_with]
        out += [("x " + p, rule.label) for p in rule.ends_with]
        out += [("x " + p + " x", rule.label) for p in rule.contains]
    return out


def test_every_default_rule_pattern(spark):
    examples = _rule_examples()
    df = spark.createDataFrame(examples, "k string, label string")
    got = df.select(classify_segment(F.col("k")).alias("g"), "label").collect()
    wrong = [(r["g"], r["label"]) for r in got if r["g"] != r["label"]]
    # public patterns are tested first, so a private name containing "of india"
    # would be public; the examples avoid such overlaps.
    assert not wrong


def test_rule_order_and_default(spark):
    df = spark.createDataFrame(
        [("state bank of atlantis",), ("offshore bank 9",), (None,), ("yes bank small finance",), ("x small finance bank",)],
        "k string",
    )
    got = [r[0] for r in df.select(classify_segment(F.col("k"))).collect()]
    assert got == ["PUBLIC SECTOR BANKS", "FOREIGN BANKS", "FOREIGN BANKS", "PRIVATE SECTOR BANKS", "SMALL FINANCE BANKS"]


def test_summary_names_and_subtotals(spark):
    keys = [p + " x" for p in SUMMARY_PHRASES] + ["", None, "note: provisional", "canara bank"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(is_summary_name(F.col("k"))).collect()]
    assert got == [True] * len(SUMMARY_PHRASES) + [True, True, False, False]
    labels = spark.createDataFrame([("public sector banks",), ("nationalised banks",), ("foreign banks",)], "k string")
    assert [r[0] for r in labels.select(subtotal_label(F.col("k"))).collect()] == ["PUBLIC SECTOR BANKS", None, "FOREIGN BANKS"]


@pytest.mark.parametrize(
    "value,places,expected",
    [(1.005, 2, 1.01), (2.675, 2, 2.68), (-2.5, 0, -3.0), (-0.125, 2, -0.13), (0.3536, 4, 0.3536), (None, 2, None)],
)
def test_round_half_away(spark, value, places, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(round_half_away("v", places)).first()[0] == expected


def test_sigma_modes(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (None,)], "v double")
    got = df.select(sigma(F.col("v"), "sqrt"), sigma(F.col("v"), "log10")).collect()
    assert math.isclose(got[0][0], math.sqrt(0.5))
    assert math.isclose(got[0][1], math.exp(0.5 * math.log10(0.5)))
    assert got[1] == (None, None) and got[2] == (None, None)
    with pytest.raises(ValueError):
        sigma(F.col("v"), "cube")
