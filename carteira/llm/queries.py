"""The operators of this package applied to whole tables.

Every function takes a SparkSession and the folder that holds the tables.  The
operators return texts, tokens and spans; these queries add digests of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (
    decontamination, line_dedup, main_text, packing, personal_data, quality, repeats, resampling, simhash, token_counts, top_k,
)
from carteira.session import read_table

#: Texts that score below it are rejected.
LEAST_QUALITY = 0.3


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    packed = packing.pack_texts(read_table(spark, sf_dir, "documents"), special_tokens=packing.SPECIAL_TOKENS)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(docs, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their values or with others."""
    docs, benchmark = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_benchmark_items(docs, benchmark)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when lines that others keep are dropped."""
    kept = line_dedup.drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens every document has, and whether they are more than a context of 1024."""
    docs = token_counts.with_token_counts(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the twentieth of them that is drawn by it."""
    docs, benchmark = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return resampling.resample(docs, benchmark)


def repeat_report(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in every document, the one with most periods, and digests of runs and of the text left."""
    found = repeats.collapse_repeats(docs.select("doc_id", "text"))
    line = lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("periods"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"),
    )))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
