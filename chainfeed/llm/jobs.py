"""Corpus jobs: each operator applied to its whole table, one function per job.

Every function takes the session and the folder of the tables and returns a
DataFrame.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfeed.llm import (
    bpe,
    digests,
    host_reputation,
    language,
    mixing,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
    winnowing,
)
from chainfeed.sources.landed import table_path
from chainfeed.storage import fresh_dir

GOOD = 0.3
TOXIC = 0.5
END_OF_TEXT = 2
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3.0
SHINGLE_WORDS = 3
SIMHASH_BITS = 2
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those not held out."""
    docs = table(spark, data_dir, "documents")
    tagger = language.learn_languages(docs.filter(~held_out()))
    found = language.identify_language("text", tagger)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    found = digests.exact_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rules and by its host's reputation."""
    pages = table(spark, data_dir, "pages")
    return host_reputation.judge_urls(pages, host_reputation.spam_outcomes(pages), list(URL_RULES))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and the text."""
    coded = bpe.token_round_trip(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and index what is read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  tokenizer("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.token_file_index(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = mixing.sized_documents(table(spark, data_dir, "documents"))
    mixed = mixing.mix_sources(docs, list(SOURCE_WEIGHTS), MOST_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and how alike they are."""
    found = winnowing.spliced_fingerprints(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        winnowing.as_text("own").alias("fingerprint"),
        winnowing.as_text("edited").alias("edited_fingerprint"),
        winnowing.likeness("own", "edited").alias("near_edited"),
        winnowing.likeness("own", "following").alias("near_next"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which are too long for a context window."""
    return token_counts.token_counts(
        table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), CONTEXT_TOKENS)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    grammar = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score("text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings, with their errors and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
