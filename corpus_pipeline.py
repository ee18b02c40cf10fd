"""Preparing a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the next
one; the last returns their piece ids. ``run`` writes each stage's result to the
shared folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from npaflow.llm.digests import drop_exact_duplicates
from npaflow.llm.mixing import repeat_to_mix
from npaflow.llm.near_duplicates import drop_near_duplicates
from npaflow.llm.pieces import encode_documents, read_model
from npaflow.llm.rules import keep_good
from npaflow.llm.text import read_table
from npaflow.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that the sources have their target weights."""
    return repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the documents."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
