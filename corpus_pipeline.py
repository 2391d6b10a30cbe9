"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder of the input tables) and returns a table;
``run`` writes each stage's result as Parquet and hands it, read back, to the
next. All stages but the last return the columns of ``documents``; mixing adds
each document's ``slot``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from onomast.llm import bpe, mixing, paragraphs, simhash, toxicity
from onomast.llm.queries import RANK_FILE
from onomast.session import new_run_dir, read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels finds toxic go."""
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents one stays."""
    return simhash.one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each passage that repeats across documents one occurrence stays."""
    return paragraphs.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in an order that holds every source to its target share throughout, with their ``slot`` in it."""
    return mixing.in_mixed_order(docs.drop("slot"), "slot")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and offsets of every document, with its ``slot`` in the mixed order, by which the rows are ranged.

    A reader of several files meets them in any order, so the slot is kept to restore it.
    Documents that come without slots are mixed first.
    """
    if "slot" not in docs.columns:
        docs = mix_sources(spark, docs, sf_dir)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(n, "slot", "doc_id").sortWithinPartitions("slot", "doc_id")
    return bpe.encode(ordered, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), keep=("doc_id", "slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}_{name}")
    return docs
