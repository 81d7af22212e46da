"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetcast.catalog import Family
from fleetcast.functions.timegrid import STEP
from fleetcast.operators.series import to_series
from fleetcast.schemas import SERIES

START = datetime(2024, 3, 4)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_readings(
    spark: SparkSession,
    values_by_host: Mapping[str, Sequence],
    provider_metric: str = "vm/cpu",
) -> DataFrame:
    """Create readings for each host at five-minute intervals, beginning at ``START``."""
    provider, metric = provider_metric.split("/")
    rows = [
        (provider, host, metric, START + index * STEP, value)
        for host, values in values_by_host.items()
        for index, value in enumerate(values)
    ]
    return make_df(spark, SERIES, rows)


def make_series(
    spark: SparkSession,
    values_by_host: Mapping[str, Sequence],
    provider_metric: str = "vm/cpu",
) -> DataFrame:
    return to_series(make_readings(spark, values_by_host, provider_metric))


def write_family_csv(
    output_dir: Path, family: Family, values_by_host: Mapping[str, Sequence]
) -> None:
    """Write five-minute readings as a metric family's CSV export, using the same value for every metric."""
    lines = [",".join(family.schema.names)]
    for host, values in values_by_host.items():
        lines += [
            f"{START + i * STEP},{host}" + f",{value}" * len(family.metrics)
            for i, value in enumerate(values)
        ]
    (output_dir / family.file_name).mkdir(exist_ok=True)
    (output_dir / family.file_name / "export.csv").write_text("\n".join(lines))


def count_rows_by_file(directory: str) -> dict[Path, int]:
    """Return the row count of each Parquet part file under ``directory``, including hidden subdirectories."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def collect_as_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_rows_equal(
    df: DataFrame, expected: pa.Table | Iterable[Sequence], tolerance: float = 1e-6
) -> None:
    """Assert that the rows match in any order, comparing floats with ``atol=tolerance`` and ``rtol=1e-9``."""
    actual = df.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
    else:
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pd.testing.assert_series_equal(
                actual[name].to_pandas(), expected[name].to_pandas(), obj=name
            )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
