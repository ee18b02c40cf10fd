"""Language identification and quality grades on texts that they have not seen."""

import random

import pytest

from npaflow.llm.grades import grade_documents, learn_grades
from npaflow.llm.languages import fit_languages, identify_languages, score_languages

SYLLABLES = {"aa": ["lo", "mi", "ta", "ne"], "bb": ["sch", "ung", "ein", "zt"], "cc": ["ça", "où", "eau", "ni"]}


def text(rng, syllables, n=30):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, SYLLABLES[lang]), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa"), (901, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs.where("doc_id % 2 = 0"))
    odd = [(1000, None), (1001, ""), (1002, "12 !"), (None, text(rng, SYLLABLES["bb"])), (1003, text(rng, SYLLABLES["cc"], 60_000))]
    unseen = docs.where("doc_id % 2 = 1 AND lang IS NOT NULL").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(unseen, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows if i % 2 and i < 900)
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[None][0] == "bb" and found[1003] == ("cc", pytest.approx(1.0))


def test_a_text_is_scored_alike_beside_any_other(spark):
    rng = random.Random(5)
    model = fit_languages(spark.createDataFrame([(text(rng, x), lang) for lang, x in SYLLABLES.items() for _ in range(40)], "text string, lang string"))
    texts = [text(rng, rng.choice(list(SYLLABLES.values())), rng.choice([1, 1, 2])) for _ in range(200)] + ["", "é", "1", "a b"]
    rng.shuffle(texts)
    together = list(zip(*score_languages(texts, model)))
    assert together == [tuple(x[0] for x in score_languages([t], model)) for t in texts]


def test_languages_without_examples_or_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs)
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), model).count() == 0


def test_grades_of_unseen_texts(spark):
    rng = random.Random(6)
    rows, ratings = [], []
    for i in range(900):
        grade = i % 3
        # A text's mark words tell its grade; the middle grade has some of both.
        marks = ["awful", "nasty"] if grade == 0 else ["fine", "clear"] if grade == 2 else ["awful", "clear"]
        rows.append((i, " ".join(rng.choices(SYLLABLES["aa"] + SYLLABLES["bb"], k=20) + marks)))
        ratings.append((i, grade))
    ratings += [(None, 1), (5000, 2), (3, None), (4, 9)]
    docs = spark.createDataFrame([*rows, (None, None), (1001, "")], "doc_id bigint, text string")
    model = learn_grades(docs.where("doc_id < 600"), spark.createDataFrame(ratings, "doc_id bigint, grade int").where("doc_id < 600"), 3)
    found = {r.doc_id: r for r in grade_documents(docs, model, least=2).collect()}
    assert len(found) == 902
    assert sum(found[i].kept == (i % 3 == 2) for i in range(600, 900)) > 290
    assert sum(round(found[i].expected_grade) == i % 3 for i in range(600, 900)) > 270
    assert grade_documents(docs.limit(0), model, least=2).count() == 0
