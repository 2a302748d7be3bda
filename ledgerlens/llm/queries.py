"""The operators applied to whole tables with production settings.

Each function takes a session and the folder that holds the tables, and returns one row for
every row that it judges. Where a result is a text or a file, the row carries its digest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, exact_dedup, html_text, language, licenses, merkle, packing, quality, quality_model, repeats, simhash, warc, whitening
from ledgerlens.llm.frames import staged

#: Ids in one training sequence.
SEQUENCE = 2048


def vocabulary() -> str:
    """The vocabulary file that documents are tokenized with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it without the strings of 400 bytes that repeat."""
    docs = repeats.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), length=400)
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article without what surrounds it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    texts = html_text.main_text(pages)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the counts and the verdict of the quality rules."""
    docs = quality.assess(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select("doc_id", *counts, "base_failed", "kept", "lost_words")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = language.fit(docs.where(~held_out))
    return language.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the tokenized documents with its place in a training sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packing.pack(packing.pieces(docs, vocabulary(), SEQUENCE), SEQUENCE)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = bpe.encode(docs, vocabulary(), decoded=True)
    tokens = (F.octet_length("ids") / 4).cast("long")
    return texts.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that its text names."""
    found = licenses.scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.col("n_notices").alias("n_base"), "first_word", "last_word",
        F.col("statement_labels").alias("base_labels"), "labels", "score",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, radius=4)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as it is read back from the archives that hold all pages."""
    index = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"))
    records = warc.read_archives(index).select(
        "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    records = staged(records)
    # A revisit has the payload of the response that it refers to.
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    originals = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    full = records.where("record_type = 'response'").select(columns)
    return full.union(revisits.join(originals, "refers_to").select(columns))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the root digest of them all.

    To show what a proof finds, the documents whose hashed id 5 divides are tampered with: their
    texts lose their capital letters before they are verified.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate("text", letters, letters.lower()) if c == "text" else F.col(c) for c in columns]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.row_digest(*changed))
    proofs = merkle.prove(docs, merkle.row_digest(*map(F.col, columns)), tampered)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's place along the eight leading components of them all.

    Entries are taken in steps of 1/1024 and made positive.
    """
    vectors = whitening.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), scale=1024, offset=100_000)
    return whitening.whitened_components(vectors, 8).withColumn("deviation", F.col("deviation").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = quality_model.fit(docs, labels.where(~held_out), metadata=("n_chars",))
    scores = quality_model.score(docs, machine, metadata=("n_chars",))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
