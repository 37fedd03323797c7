"""From raw documents to training tokens, stage by stage.

Each stage takes what its predecessor kept and returns a DataFrame; ``run``
writes every result as Parquet to the shared scratch folder and reads it again
for the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import corpus_table, stored
from eventide.llm.decontaminate import without_leaks
from eventide.llm.minhash import without_copies
from eventide.llm.pieces import encode_documents, load_pieces
from eventide.llm.quality import keep_good
from eventide.llm.secrets import mask_secrets


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the table ``labels``."""
    return keep_good(docs, corpus_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of an item of the table ``benchmark``."""
    return without_leaks(docs, corpus_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return mask_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document: doc_id and token_ids."""
    return encode_documents(docs, load_pieces())


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
