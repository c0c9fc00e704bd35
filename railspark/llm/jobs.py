"""Jobs over a folder of tables: each applies one operator to a whole table and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railspark.llm import (
    fingerprints,
    importance,
    language_id,
    language_model,
    lexical_search,
    line_dedup,
    mixing,
    near_duplicates,
    pieces,
    sharding,
    similar_vectors,
    url_filter,
    warc,
)
from railspark.llm.common import read_documents
from railspark.workspace import run_path

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model in ``folder`` (default: TOKENIZER_DIR), read once and sent to the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` table under ``root``: item_id, text."""
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ``pages`` table under ``root``: page_id, url, html."""
    return spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")


def encode_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    return pieces.piece_digests(read_documents(spark, root), piece_model(tokenizers))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and rate its likeness to an edited text and to its successor."""
    return fingerprints.compare_with_edits(read_documents(spark, root))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, root))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judge_urls(read_pages(spark, root))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    return mixing.mixed_words(read_documents(spark, root))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings by cosine."""
    return similar_vectors.link_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, with near-equal bytes per shard."""
    return sharding.shard_documents(read_documents(spark, root))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document."""
    return language_model.scored_documents(read_documents(spark, root))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return language_id.predicted_languages(read_documents(spark, root))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    return line_dedup.kept_line_digests(read_documents(spark, root))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.search(read_documents(spark, root), read_benchmark(spark, root))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark."""
    return importance.resample(read_documents(spark, root), read_benchmark(spark, root))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as the archives that hold it tell it."""
    return warc.archive_pages(read_pages(spark, root), run_path(spark, "archives"))
