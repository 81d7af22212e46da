"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """id version key row set size digest prefix words lines line number hash chunks matched finding edited
    found_id rejected duplicate stratum level shard piece length start ids spans matches kept count removed_lines"""


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples or plain texts, which use their index as the ID."""
    return make_df(
        spark,
        "doc_id long, text string",
        [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS.split()})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted by the first column, nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: (row[0] is None, row[0], str(row)))
