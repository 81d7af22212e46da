"""Turn raw documents into packed training sequences: filter, deduplicate, mask, pack.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is materialized to shared storage and read back as
the next stage's ``docs``, so no stage is recomputed. All stages except the last preserve their input columns and
update ``n_chars``. See each stage's operator for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import jaccard, line_dedup, pii, quality
from fleetcast.llm.queries import packing_plan, read_table
from fleetcast.session import get_session, materialize


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the original row in a struct so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _restore_rows_with_new_text(edited: DataFrame) -> DataFrame:
    docs = edited.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on the dataset's labels."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop documents left blank as a result."""
    edited = line_dedup.dedup_lines(_pack_original_row(docs))
    return _restore_rows_with_new_text(
        edited.filter(
            (F.size("removed_lines") == 0) | F.col("text").rlike(quality.WORD_PATTERN)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster found by the Jaccard similarity join."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return _restore_rows_with_new_text(pii.mask_personal_data(_pack_original_row(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table of a dataset directory and return the final result.

    If ``output`` is set, each stage's result is written to a new subdirectory named after the stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if output:
            result.write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}") if output else materialize(result)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where the stages' results are stored"
    )
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data, args.output)
