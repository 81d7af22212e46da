"""Tests for readers with explicit schemas and for partition-level table overwrites and merges."""

import shutil
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetcast.operators.registry import resolve_models
from fleetcast.schemas import ALGORITHM_REGISTRY, FORECAST, INT, STRING, build_schema
from fleetcast.sources.files import MissingColumnsError
from fleetcast.sources.inputs import (
    REGISTRY_TABLE,
    read_algorithm_registry,
    read_metric_files,
    read_usage_trace,
)
from fleetcast.sources.metrics import read_metrics_csv, read_metrics_parquet
from fleetcast.sources.results import export_forecasts, forecast_table, write_forecasts
from fleetcast.sources.tables import SHARDS_SETTING, ParquetTable
from tests.helpers import START, assert_rows_equal, make_df, count_rows_by_file

NOON = datetime(2024, 5, 1, 12)


def forecasts(spark, **values):
    return make_df(
        spark,
        FORECAST,
        [
            ("vm", "a", metric, START, v, None, None, "Naive")
            for metric, v in values.items()
        ],
    )


@pytest.fixture
def table(tmp_path):
    return ParquetTable(
        str(tmp_path / "table"),
        build_schema(part=STRING, key=INT, value=INT),
        ("part",),
    )


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    # The malformed rows are synthetic test data.
    (tmp_path / "cpu.csv").write_text(
        "mean_cpu_usage,zone,host_name,datetime\n"
        "1.5,z,a ,2024-05-01 12:00:00\n"
        "n/a,z,b,2024-05-01 12:00:00\n"
        "NaN,z,c,2024-05-01T12:00:00\n"
        "2,z,,2024-05-01 12:00:00\n"
        "3,z,d,yesterday\n"
    )
    readings = read_metrics_csv(spark, str(tmp_path), ["vm/cpu"]).select(
        "host_id", "ts", "value"
    )
    assert_rows_equal(
        readings, [("a ", NOON, 1.5), ("b", NOON, None), ("c", NOON, None)]
    )


def test_reads_metric_files_with_and_without_path_metadata(spark, tmp_path):
    for subdir, text in (
        ("monday", "plain"),
        ("arrived_at=2024-05-01 12%3A00%3A00/file_id=7", "labelled"),
    ):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "cpu.csv").write_text(text)
    with_metadata, without_metadata = (
        read_metric_files(spark, str(tmp_path), "csv").orderBy("csv_text").collect()
    )
    assert with_metadata == (7, "cpu.csv", NOON, "labelled")
    assert (
        without_metadata.file_name == "cpu.csv" and without_metadata.arrived_at > NOON
    )


def test_parses_metric_file_metadata_from_file_name(spark, tmp_path):
    (tmp_path / "cpu.csv").mkdir()
    (
        tmp_path / "cpu.csv" / "arrived_at=2024-05-01%2012%3A00%3A00&file_id=7"
    ).write_text("labelled")
    assert_rows_equal(
        read_metric_files(spark, str(tmp_path), "csv"),
        [(7, "cpu.csv", NOON, "labelled")],
    )


def test_rejects_metric_family_with_missing_column(spark, tmp_path):
    incomplete_df = make_df(
        spark,
        "datetime timestamp_ntz, host_name string, mean_cpu_usage double",
        [(NOON, "a", 1.0)],
    )
    incomplete_df.write.parquet(str(tmp_path / "pod_metrics.parquet"))
    incomplete_df.write.csv(str(tmp_path / "pod.csv"), header=True)
    for reader in (read_metrics_parquet, read_metrics_csv):
        with pytest.raises(MissingColumnsError, match="mean_memory_usage"):
            reader(spark, str(tmp_path), ["pod"])


def test_reads_usage_trace_from_csv(spark, tmp_path):
    path = tmp_path / "trace.csv"
    path.write_text(
        "host_id,provider,seq,cpu_util_percent,mem_util_percent,net_in,net_out\na,vm,7,1,,3,4\n"
    )
    assert_rows_equal(
        read_usage_trace(spark, str(path), "csv"), [(7, "vm", "a", 1.0, None, 3.0, 4.0)]
    )


def test_reads_algorithm_registry_over_jdbc(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:registry;create=true"
    df = make_df(
        spark,
        ALGORITHM_REGISTRY,
        [(1, "openstack-a", "Y", "Autoreg"), (2, "k8s", "Y", "Auto arima")],
    )
    column_types = "PVDR_ID VARCHAR(40), USG_AT VARCHAR(2), ALGORITHM_NM VARCHAR(40)"
    writer = df.toDF(*map(str.upper, df.columns)).write.option(
        "createTableColumnTypes", column_types
    )
    writer.jdbc(url, REGISTRY_TABLE)
    models = resolve_models(read_algorithm_registry(spark, url))
    assert_rows_equal(
        models.select("provider", "model"), [("vm", "Autoreg"), ("pod", "Auto arima")]
    )


def test_write_forecasts_overwrites_scoped_partitions_even_with_empty_input(
    spark, tmp_path
):
    def write_and_read(scope, **values):
        write_forecasts(forecasts(spark, **values), str(tmp_path), scope)
        return (
            forecast_table(str(tmp_path)).read(spark).select("metric", "predict_value")
        )

    write_and_read(["vm/cpu", "vm/memory"], cpu=1.0, memory=2.0)
    assert_rows_equal(
        write_and_read(["vm/cpu"], cpu=3.0), [("cpu", 3.0), ("memory", 2.0)]
    )
    assert_rows_equal(write_and_read(["vm/cpu"]), [("memory", 2.0)])


def test_exports_forecasts_to_one_target_per_provider_and_metric(spark, tmp_path):
    for cpu in (1.0, 3.0):
        df = forecasts(spark, cpu=cpu, memory=2.0)
        export_forecasts(
            df, ["vm/cpu", "vm/memory"], "json", str(tmp_path / "{provider}-{metric}")
        )
    assert_rows_equal(
        spark.read.json(str(tmp_path / "vm-cpu")).select("metric", "predict_value"),
        [("cpu", 3.0)],
    )
    with pytest.raises(ValueError, match="overwrite each other"):
        export_forecasts(df, ["vm"], "json", str(tmp_path / "{provider}"))


def upsert(table, updates, key):
    table.merge(
        updates,
        lambda target, source: target.join(source, key, "left_anti").unionByName(
            source
        ),
    )


def test_merge_rewrites_only_affected_partitions_and_leaves_no_extra_copy(spark, table):
    assert table.read(spark).isEmpty()
    upsert(
        table,
        make_df(spark, table.schema, [("a", 1, 10), ("a", 2, 20), ("b", 3, 30)]),
        ["key"],
    )
    unaffected_files = table.read(spark, "b").inputFiles()
    upsert(table, make_df(spark, table.schema, [("a", 2, 21), ("c", 4, 40)]), ["key"])
    assert_rows_equal(
        table.read(spark), [("a", 1, 10), ("a", 2, 21), ("b", 3, 30), ("c", 4, 40)]
    )
    assert table.read(spark, "b").inputFiles() == unaffected_files
    assert sum(count_rows_by_file(table.location).values()) == 4


def test_table_keeps_initial_shard_count(spark, table):
    hosts = spark.range(99).selectExpr("'vm' AS provider", "string(id) AS host_id")
    spark.conf.set(SHARDS_SETTING, 3)
    table.sharded(hosts)
    spark.conf.unset(SHARDS_SETTING)
    assert_rows_equal(
        table.sharded(hosts).select("shard").distinct(), [(0,), (1,), (2,)]
    )


def test_merge_recovers_from_crash_during_partition_swap(spark, table, monkeypatch):
    def crash_between_delete_and_rename(*_):
        shutil.rmtree(f"{table.location}/part=a")
        raise InterruptedError

    upsert(table, make_df(spark, table.schema, [("a", 1, 10), ("a", 2, 20)]), ["key"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace", crash_between_delete_and_rename)
        upsert(table, make_df(spark, table.schema, [("a", 2, 21)]), ["key"])
    upsert(table, make_df(spark, table.schema, [("b", 3, 30)]), ["key"])
    assert_rows_equal(table.read(spark), [("a", 1, 10), ("a", 2, 21), ("b", 3, 30)])


def test_completed_merge_is_not_replayed_over_later_writes(spark, table):
    upsert(table, make_df(spark, table.schema, [("a", 1, 10)]), ["key"])
    table.replace(make_df(spark, table.schema, [("a", 2, 20)]))
    upsert(table, make_df(spark, table.schema, []), ["key"])
    assert_rows_equal(table.read(spark), [("a", 2, 20)])


def test_retried_write_tasks_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rows = [(part, key, 1) for part in "ab" for key in range(50)]
    table.replace(
        make_df(spark, table.schema, rows)
        .repartition(3)
        .mapInArrow(fail_first_attempt, table.schema)
    )
    upsert(
        table,
        make_df(spark, table.schema, [("b", 49, 2)]).mapInArrow(
            fail_first_attempt, table.schema
        ),
        ["part", "key"],
    )
    assert_rows_equal(table.read(spark), [*rows[:-1], ("b", 49, 2)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, table.schema, [("a", 1, 10)]))
    failing_df = spark.range(0, 4, numPartitions=4).select(
        F.lit("a").alias("part"),
        F.col("id").cast("int").alias("key"),
        F.expr("int(6 div (3 - id))").alias("value"),
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, covering=[("a",)])
    assert_rows_equal(table.read(spark), [("a", 1, 10)])


def test_evenly_spaced_timestamps_compress_well(spark, tmp_path):
    ts_expr = "timestamp_ntz '2024-01-01 00:00:00' + id * INTERVAL 5 MINUTES AS ts"
    df = spark.range(20_000, numPartitions=1).selectExpr(ts_expr, "'a' AS part")
    parquet_table = ParquetTable(str(tmp_path), df.schema.toNullable(), ("part",))
    parquet_table.replace(df)
    assert_rows_equal(parquet_table.read(spark), df.collect())
    assert sum(file.stat().st_size for file in count_rows_by_file(str(tmp_path))) < 5000
