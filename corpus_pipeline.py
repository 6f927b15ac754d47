"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``. All stages but the last return the
columns of ``documents``. Every stage accepts empty tables, null and empty texts, repeated rows
and extra columns; the operators' docstrings say what each case gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.common import stored, table
from lakeload.llm.exact_dedup import drop_exact_duplicates
from lakeload.llm.near_dedup import drop_near_duplicates
from lakeload.llm.packing import default_tokenizer, packed_documents
from lakeload.llm.quality import drop_low_quality
from lakeload.llm.secrets import mask_secrets


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on ``labels``, rejects."""
    return drop_low_quality(docs, table(spark, source_dir, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of documents that differ only in white space."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicate documents."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets within the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a source folder."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
