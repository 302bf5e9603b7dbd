"""From raw documents to packed training sequences, one stage after another.

Every stage takes what its predecessor kept, with all columns of the documents, and is stored
before the next one begins, so a lost machine costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.corpus import read, tokenizer_file
from meterflow.llm.decontamination import without_benchmark_items
from meterflow.llm.near_duplicates import near_duplicate_groups
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality_rules import judge_documents
from meterflow.llm.repeated_passages import remove_repeated_passages
from meterflow.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, do not repeat themselves and read like a known language."""
    return judge_documents(docs).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles.

    Rows that repeat both id and text are one document, and so are rows without an id that have the same text.
    """
    copies = near_duplicate_groups(docs, shingle=5, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # texts are only compared where an id repeats or several rows have none
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return rest if unique else rest.dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds; empty rests go."""
    kept = remove_repeated_passages(docs, window=50).where("n_removed < n_words or n_words = 0")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a few words changed."""
    return without_benchmark_items(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result stays in a folder of its own."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_folder(spark, "corpus_pipeline", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
