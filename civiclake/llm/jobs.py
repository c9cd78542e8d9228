"""The document operators as named jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import byte_bpe, licenses, mixing, packing, personal_data, quality_classifier, quality_rules, ranked_search, simhash, syncmers, toxicity
from civiclake.llm.tables import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the word-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether the quality rules keep it."""
    scored = quality_rules.score_documents(_table(spark, folder, "documents"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "entropy")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near copies."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in training sequences of 4096."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer_file()).drop("ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind and the spans themselves."""
    marked = personal_data.with_base_spans(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    found = personal_data.with_credentials(written(marked, "personal-data"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(personal_data.written_out("base"), 256).alias("base_sha256"),
                        personal_data.written_out("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced, and how alike they are."""
    return syncmers.compare_neighbours(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels outside the held-out third."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality_classifier.score_documents(docs, labels, held_out=_remainder("doc_id", 3) == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic and where, learned from the labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.score_documents(docs, labels, held_out=_remainder("doc_id", 5) == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in every document, how much of it is there and where."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item's terms best."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level BPE tokens every document has, and digests of their ids and of the text decoded from them."""
    vocabulary = byte_bpe.load_vocabulary(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def _remainder(doc_id: str, by: int) -> Column:
    """Remainder of the CRC-32 of an id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % by
