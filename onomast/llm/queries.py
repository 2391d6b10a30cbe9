"""The subpackage's jobs over a folder of input tables; each takes (spark, folder) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm import bpe, codes, infilling, language, mixing, mtree, pages, paragraphs, simhash, toxicity, urls, vptree
from onomast.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Web addresses whose verdict is known, as host and start of path.
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]
# One row in so many is a search query.
QUERY_STEP = 20


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's address."""
    return urls.verdicts(read_table(spark, folder, "pages"), BLOCKED, ALLOWED)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(read_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors that vantage-point trees find for every twentieth vector."""
    return vptree.nearest_by_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector, exactly."""
    return mtree.highest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The slot in which every document is served when sources are interleaved."""
    return mixing.interleave(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labels held out."""
    return toxicity.held_out_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats across documents, with its class."""
    return paragraphs.repeated_paragraphs(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.token_digests(read_table(spark, folder, "documents"), rank_path)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for training on filling in its middle."""
    return infilling.digests(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a third of the documents held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    return language.held_out_languages(read_table(spark, folder, "documents"), held_out)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector compressed to one code for each of its 16 parts."""
    return codes.codes_and_errors(read_table(spark, folder, "embeddings"))
