"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left; the last one returns
the packed pieces with their token ids.  A stage's result has to be stored before
the next one starts, since that removes the helper tables of earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm import contamination, language, near_duplicates, packing, repeats
from hushwire.llm.tables import documents, noting_tables, remove_tables, saved, text_key
from hushwire.llm.tokens import PieceEncoder, tokenizer_file

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
PASSAGE = 51  # words in a row that may not occur twice

_helpers: list[str] = []


def stage(function: Stage) -> Stage:
    """Remove the helper tables of earlier stages first, and note those of this one."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _helpers, docs)
        with noting_tables(_helpers):
            return function(spark, docs, sf_dir)

    return run_stage


@stage
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language: texts without letters or with no clear language go."""
    content = language.samples(docs)
    return docs.where(~language.language_of(F.col("text"), content)["rejected"])


@stage
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words have no duplicates."""
    found = near_duplicates.near_duplicates(docs).where("kept")
    chosen = found.where("component is not null").groupBy("component").agg(
        F.min(F.struct("doc_id", "text_key")).alias("c")).select("c.*").unionByName(
            found.where("component is null").select("doc_id", "text_key"))
    keys = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), "_key"]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("_key")).select("row", *keys)
    wanted = chosen.withColumnRenamed("text_key", "_key").select(*keys).distinct()
    return rows.join(wanted, ["_id", "_key"]).dropDuplicates(["_id", "_key"]).select("row.*")


@stage
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated passages of over 50 words; those of which no word is left go."""
    changed = repeats.without_repeated_words(docs, PASSAGE).select(F.col("text_key").alias("_key"), F.col("kept").alias("_kept"))
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("_key")).join(changed, "_key", "left")
    text = F.coalesce("_kept", F.col("row.text"))
    new = {"text": text, "n_chars": F.when(F.col("_kept").isNull(), F.col("row.n_chars")).otherwise(
        F.length("_kept").cast("long"))}
    return rows.where(F.col("_kept").isNull() | F.col("_kept").rlike(r"\S")).select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


@stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hit = contamination.contamination(docs, benchmark).where("n_hit > 0").select(F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("_key"))
    return rows.join(hit, "_key", "left_anti").select("row.*")


@stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 token ids: one row per piece of a document."""
    path = tokenizer_file("word_bpe_49k.json")
    return packing.pack(saved(packing.tokenized(docs, path), "packing"), PieceEncoder.of(path).dtype.itemsize)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, function in STAGES:
        docs = saved(function(spark, docs, sf_dir), name.replace(" ", "-"))
    remove_tables(spark, _helpers, docs)
    return docs
