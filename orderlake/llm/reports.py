"""The corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, data_dir)`` and runs one operator, with its
production parameters, over the whole ``documents`` table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bin_completion,
    exact_dedup,
    fingerprints,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    personal_data,
    secrets,
    spans,
    token_files,
)
from orderlake.session import job_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays among the documents with its text."""
    found = exact_dedup.index_digests(documents(spark, data_dir), f"text_digests_{uuid.uuid4().hex}",
                                      job_dir(spark, "llm/digest_index", fresh=True))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, packed into sequences of 1024 tokens."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids, written to token files and read back from them."""
    manifest = token_files.write_tokens(documents(spark, data_dir), job_dir(spark, "llm/token_files", fresh=True),
                                        tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of learning."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.learn_ratios(secrets.label_strings(docs)))
    return found.select("doc_id", *[spans.count_of("secrets", kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(spans.as_text("secrets", secrets.KINDS).cast("binary"), 256).alias("base_sha256"),
                        spans.as_text("secrets").alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its half-edited copy, and their likeness."""
    docs = documents(spark, data_dir)
    found = fingerprints.compare_with_next(docs, fingerprints.learn_lexicon(docs))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.scan_personal_data(docs, personal_data.learn_trees(docs))
    base = F.filter("personal_data", lambda span: span["score"].isNull())
    return found.select("doc_id", *[spans.count_of(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(spans.as_text(base).cast("binary"), 256).alias("base_sha256"),
                        spans.as_text("personal_data").alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on shingles of four words."""
    found = near_dedup.near_duplicates(documents(spark, data_dir), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in as few sequences of 1024 tokens as possible; only longer ones are cut."""
    return bin_completion.pack_whole(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2,
                                     with_ids=False)
