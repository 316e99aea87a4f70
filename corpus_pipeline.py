"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of the tables) and works on
all that the stage before it kept.  Between stages the documents are written as
Parquet, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import decontamination, line_dedup, packing, quality, simhash
from carteira.llm.queries import LEAST_QUALITY, held_out
from carteira.session import read_table, stage


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = quality.train_quality_model(docs, labels)
    scored = docs.withColumn("__score", quality.quality_score(docs, model))
    return scored.filter(F.col("__score") >= LEAST_QUALITY).drop("__score")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that another one keeps."""
    # columns that the operator would replace keep their values under other names meanwhile
    own = {c: f"__own_{c}" for c in docs.columns if c in ("n_lines", "n_dropped")}
    cleaned = line_dedup.drop_shared_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    cleaned = cleaned.withColumnsRenamed({new: c for c, new in own.items()})
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first_copies(docs).select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.without_benchmark_items(docs, benchmark).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per piece, with its token ids."""
    return packing.pack_texts(docs, special_tokens=packing.SPECIAL_TOKENS)


STAGES = [
    ("quality classifier", good_text),
    ("line dedup", own_lines),
    ("near-duplicate removal", first_copies),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
