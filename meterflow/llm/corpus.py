"""Jobs over the stored corpus tables: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    class_model,
    decontamination,
    fill_in_middle,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_archive,
    url_rules,
    web_archive,
)
from meterflow.session import new_run_folder, share_package
from meterflow.sources.tables import table_path

_WHITE = "[ \\t-\\r]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table; Python workers get this package, which the jobs over it need."""
    share_package(spark)
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it reads like one of the known languages."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_documents(documents).drop("text", "lang")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by host rules and by what labelled documents teach about urls.

    The first number in a page's path is the id of the document made from it.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labels = read(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(url_rules.path_of(F.col("url")), "/([0-9]{1,18})", 1)
    labelled = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return url_rules.judge_urls(pages, labelled)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    sample = 4000
    drawn = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = documents.join(drawn, "doc_id").select(F.col("doc_id").alias("id"), "text", "label")
    scores = quality_classifier.score_documents(documents, quality_classifier.fit_quality_model(known, sample))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates: 80 % of their two-word shingles in common."""
    documents = read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, shingle=2, percent=80)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with up to 15 % of its words edited."""
    return decontamination.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's whole text, paragraphs and lines grant."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report every record's payload."""
    files = web_archive.write_archives(read(spark, data_dir, "pages"), new_run_folder(spark, "web_archive"))
    whole = web_archive.read_archives(files).where("last")
    return whole.select(
        web_archive.page_of("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("declared_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        web_archive.page_of("refers_to").alias("refers_to"),
    )


def archived_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and report a checksum of each document."""
    files = token_archive.write_token_files(
        read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), new_run_folder(spark, "token_ids")
    )
    return token_archive.id_checksums(token_archive.read_token_files(files))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents that hold them in runs of 50, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a class-based language model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scores = class_model.score_texts(documents, class_model.fit_class_model(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    outputs = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return outputs.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
