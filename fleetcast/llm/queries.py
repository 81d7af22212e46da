"""Queries that run each operator over its full input table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import (
    bpe,
    jaccard,
    licenses,
    line_dedup,
    main_text,
    packing,
    pii,
    quality,
    substring_dedup,
    vector_search,
)
from fleetcast.plans.dataset import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the dataset directory."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    quantized = vector_search.quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return vector_search.top_k(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NEIGHBOURS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest document id in its near-duplicate cluster."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def _format_spans(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a digest of the rule-based matches."""
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    quality_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "reason")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed spans."""
    deduped_df = substring_dedup.dedup_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id", "text", n_removed_chars.alias("n_removed_chars"), "removed_spans"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without line blocks seen in earlier documents, plus the removed line numbers."""
    deduped_df = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long")
    return deduped_df.select(
        "doc_id", "text", n_removed_lines.alias("n_removed_lines"), "removed_lines"
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece, replacing its token ids with a checksum to avoid shuffling them."""
    pieces_df = packing.tokenize_and_split(
        docs,
        packing.FileTokenizer(vocabulary_path(TOKENIZER_FILE, tokenizer_dir)),
        END_ID,
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)
