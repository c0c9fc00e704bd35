"""Turn raw documents into token sequences for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame.  ``run`` stores
the result of a stage as Parquet in the shared workspace and reads it back for
the next one, so a lost executor never repeats earlier stages.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import jobs, language_id, line_dedup, mixing, near_duplicates, pieces
from railspark.llm.common import read_documents
from railspark.workspace import run_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no learned language; missing language labels are filled in."""
    found = language_id.identify(docs, language_id.fit_on(docs))
    kept = found.where(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave lines that ten documents or more share in the first of them alone.

    A document whose every line stands in an earlier one stays with an empty text.
    """
    kept = line_dedup.drop_repeated_lines(docs, keep_first=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that every source meets its target."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids of every text and the byte spans of its pieces."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs, folder = read_documents(spark, root), run_path(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
