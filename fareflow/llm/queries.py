"""The training-data jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``.

Every job reads the whole table that its operator is for.  Those that encode
texts find the vocabulary files in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    line_rules,
    near_dedup,
    piece_codec,
    quality_classifier,
    secrets,
    token_files,
    url_filter,
)
from fareflow.workspace import materialize, run_dir, table_path

SEQUENCE_TOKENS = 2048
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
GOOD_SCORE = 0.3

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _held_out() -> Column:
    """A fifth of the documents, which no classifier learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def judge_page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address: by rule, else by the words in host and path."""
    pages = _table(spark, data_dir, "pages")
    judged = url_filter.judge(pages, URL_RULES, url_filter.word_frequencies(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def delete_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    cut = line_dedup.without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "text", "deleted_lines")


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repetition per document and tell which documents pass line-first cleaning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    counted = line_rules.clean_lines(docs).withColumn("words", line_rules.words(text)).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        line_rules.duplicate_lines(text).cast("long").alias("n_dup_lines"),
        line_rules.repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "enough_left",
        "share_left",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("enough_left")).alias("kept"), "share_left",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays, the number of copies and the text's hash."""
    docs = _table(spark, data_dir, "documents")
    return exact_dedup.exact_groups(docs, carry={"text_sha256": exact_dedup.text_hash(F.col("text"))})


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each begins and a checksum of its ids."""
    path = run_dir(spark, "document-tokens")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )


def round_trip_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the sentencepiece model, decode it, and return hashes of ids and text."""
    digest = piece_codec.round_trip_digest(_vocabulary("piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", digest("text").alias("found"))
    return docs.select("doc_id", "found.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name theirs."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language_id.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    scored = docs.select(
        "doc_id", _held_out().alias("held_out"), quality_classifier.quality(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, with their number by kind."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    marked = F.filter("secrets", lambda s: s["kind"] != "guess")

    def places(listed: Column | str) -> Column:
        return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, secrets.KINDS), F.sha2(places(marked), 256).alias("base_sha256"), places("secrets").alias("spans")
    )
