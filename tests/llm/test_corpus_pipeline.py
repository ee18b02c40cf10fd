"""The whole preparation of a corpus on a few documents."""

import numpy as np

import corpus_pipeline
from npaflow.llm.pieces import PieceVocabulary, decode, read_model


def text(k, n=80):
    return " ".join(f"word{chr(97 + (k * 7 + i) % 26)}{chr(97 + (k + i) % 23)}{chr(97 + k % 26)}" for i in range(n))


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int"


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_good_text_comes_out_once(spark, scratch):
    rows = [(i, text(i), "en", "a", None, 1) for i in range(12)]
    copies = [(20, text(1).replace(" ", "  "), None, "a", None, None), (21, text(2) + " end", "en", "a", 1, 1)]
    poor = [(22, "short", "en", "b", 1, 1), (23, None, None, None, None, None)]
    vocabulary = PieceVocabulary(read_model())
    found = sorted((r.doc_id, decode(np.array(r.pieces), np.array([r.n_pieces]), vocabulary)[0]) for r in run(spark, scratch, rows + copies + poor))
    assert found == [r[:2] for r in rows]


def test_no_documents(spark, scratch):
    assert run(spark, scratch, []) == []
