"""One function per corpus job, taking a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder
from . import (compression_quality, decontaminate, lattice_lm, quality_rules, secret_scan, sharding, source_mixture,
               token_alignment, token_files, warc)
from . import near_duplicates as near


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(folds: int) -> Column:
    """One of ``folds`` equal parts of the documents, by doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return source_mixture.mixture(_table(spark, folder, "documents"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated archives; the records read back from them."""
    archives = f"{scratch_folder(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a subword and a word model; one part in seven is held out."""
    return lattice_lm.score_documents(
        _table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model"), _fold(7) == 2)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels; one part in five is held out."""
    return compression_quality.score_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(5) == 0)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files; what the files hold per document."""
    return tokenized(_table(spark, folder, "documents"))


def tokenized(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """``docs`` as token files, read back; ``tokenizer`` is a file in the folder TOKENIZER_DIR names."""
    files = f"{scratch_folder(docs.sparkSession, 'token-files')}/ids"
    token_files.write_tokens(docs, files, _tokenizer_file(tokenizer).decode())
    return token_files.read_tokens(docs.sparkSession, files)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.digest(secret_scan.find_secrets(_table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents into which benchmark items leaked, with the items and scores."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "aligned_words", "score")


def quality_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Two tokenizers' tokens of every document, aligned, with how usual their links are."""
    return token_alignment.align_and_weigh(
        _table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json").decode(), _tokenizer_file("piece_bpe_32k.model"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, and the shard once there is one more."""
    return sharding.shard_documents(_table(spark, folder, "documents"))
