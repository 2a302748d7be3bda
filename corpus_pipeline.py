"""Turns raw documents into packed training sequences.

Each stage reads what the stage before it wrote, so a lost executor never costs more than the
stage that runs. All stages but the last return documents with the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, packing, passages, quality, simhash
from ledgerlens.llm.frames import staged
from ledgerlens.llm.queries import SEQUENCE, vocabulary


def _carried(docs: DataFrame) -> DataFrame:
    """Id and text of ``docs``, with the other columns beside them, whatever they are called."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def _with_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The carried rows in the columns of ``docs``, with ``clean_text`` as their text and its length."""
    new = {c: F.col("document")[c] for c in docs.columns if c != "text"} | {"text": F.col("clean_text")}
    if "n_chars" in new:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(new[c].alias(c) for c in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from those that stay.

    Documents without a text fail.
    """
    return _with_text(quality.assess(_carried(docs)).where("kept"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts; missing texts equal empty ones."""
    return exact_dedup.exact_groups(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints; rows without an id stay.

    Documents without a text form one group. Rows that share an id stay or go together.
    """
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of more than 50 words that repeat, and documents that held nothing else.

    Missing texts become empty and stay.
    """
    cut = passages.without_repeated_passages(_carried(docs), words=51)
    return _with_text(cut.where(r"removed_words = 0 OR clean_text RLIKE '\\S'"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenized documents in training sequences; a missing text is its end mark alone."""
    return packing.pack(packing.pieces(docs, vocabulary(), SEQUENCE), SEQUENCE)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
