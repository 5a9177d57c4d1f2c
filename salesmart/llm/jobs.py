"""Run each text operator over the tables of a folder: ``(spark, folder)`` in, one ``DataFrame`` out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontaminate, html_templates, licenses, line_dedup, mixing, order_minhash, pitman_yor, quality, repeated_passages, shingle_join, whitening
from salesmart.llm.storage import read_table
from salesmart.llm.token_shards import encode_documents


def tokenizer_file() -> str:
    """The tokenizer of the corpus, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), ["doc_id"]).drop("probability")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words found in every document."""
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), ["doc_id"])


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded, written to shards and read back from them."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_file())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return order_minhash.near_duplicate_classes(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_templates.extract_pages(read_table(spark, folder, "pages"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), keep_bytes=False)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of the others."""
    return pitman_yor.score_documents(read_table(spark, folder, "documents"))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that stood before, exactly or nearly so."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """The documents connected by links between similar sets of shingles."""
    return shingle_join.link_documents(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in whitened components, one row for each."""
    return whitening.component_rows(whitening.whiten(read_table(spark, folder, "embeddings")))
