"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from functools import partial

import pytest

from fleetcast.models.selection import forecast_with_registered_models
from fleetcast.operators.readings import in_scope
from fleetcast.plans import (
    capacity,
    dataset,
    forecasting,
    ingestion,
    preparation,
    seasonality,
)


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_additive,
        forecasting.forecast_autoreg,
        forecasting.forecast_auto_arima,
        forecasting.differencing_order,
        forecasting.apply_per_series,
        forecasting.filesystem_days_to_full,
        seasonality.seasonal_strength,
        seasonality.residual_anomalies,
        seasonality.decompose_stl,
    ],
)
def test_buckets_are_aggregated_before_single_shuffle_by_series_key(
    spark, data_dir, capsys, query
):
    series_exchange, *bucket_exchanges = re.findall(
        r"Exchange (.*)\n(.*)", get_query_plan(query(spark, data_dir), capsys)
    )
    assert re.match(
        r"hashpartitioning\(provider#\d+, host_id#\d+, metric#\d+, \d+\)",
        series_exchange[0],
    )
    assert bucket_exchanges
    for partitioning, child in bucket_exchanges:
        assert (
            re.match(r"hashpartitioning\(host_id#\d+, ts#", partitioning)
            and "partial_avg" in child
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_auto_arima,
        seasonality.decompose_day_and_week,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_row_udf(
    spark, data_dir, capsys, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|BatchEvalPython",
        get_query_plan(query(spark, data_dir), capsys),
    )


def test_arima_order_search_sorts_buckets_and_points_once_each(spark, data_dir, capsys):
    plan = get_query_plan(forecasting.arima_order_search(spark, data_dir), capsys)
    assert (plan.count("- Sort "), plan.count("- Window ")) == (2, 1)


def test_lookback_filter_is_pushed_down_to_every_scan(spark, data_dir, capsys):
    plan = get_query_plan(
        seasonality.seasonal_strength(spark, data_dir), capsys, "formatted"
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 6 and all(
        "GreaterThan(datetime,2024-01-30T13:00)" in filters
        for filters in pushed_filters
    )


def test_each_registered_model_scans_only_its_own_provider(spark, data_dir, capsys):
    registry_sql = "VALUES (1, 'openstack', 'Y', 'Autoreg'), (2, 'k8s', 'Y', 'Prophet')"
    registry = spark.sql(registry_sql).toDF(
        "algo_id", "pvdr_id", "usg_at", "algorithm_nm"
    )
    forecast = forecast_with_registered_models(
        partial(dataset.full_series, spark, data_dir), ["vm", "pod"], registry
    )
    assert get_query_plan(forecast, capsys).count("FileScan") == 6


def test_scope_filter_prunes_table_partitions(spark, data_dir, tmp_path, capsys):
    stored_df = ingestion.stack_metric_families(spark, data_dir, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*pod/cpu",
        get_query_plan(stored_df.filter(in_scope(["pod/cpu"])), capsys, "formatted"),
    )


def test_old_trace_blocks_are_filtered_before_shuffle_by_host(spark, data_dir, capsys):
    plan = get_query_plan(preparation.prepare_trace(spark, data_dir), capsys)
    assert (
        plan.index("row_number")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftAnti")
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(seasonality.fastest_growing_hosts(spark, data_dir), capsys),
    )


def test_single_instance_rightsizing_parallelizes_split_search(
    spark, data_dir, capsys, monkeypatch
):
    partition_counts = []
    parallelize = spark.sparkContext.parallelize

    def parallelize_spy(*args):
        rdd = parallelize(*args)
        partition_counts.append(rdd.getNumPartitions())
        return rdd

    monkeypatch.setattr(spark.sparkContext, "parallelize", parallelize_spy)
    result = capacity.rightsizing_single_instance(spark, data_dir)
    assert sum(
        count > 1 for count in partition_counts
    ) > result.count() and "SinglePartition" not in get_query_plan(result, capsys)


def test_additive_model_does_not_compute_cosine_per_row(spark, data_dir, capsys):
    assert "COS(" not in get_query_plan(
        forecasting.forecast_additive(spark, data_dir), capsys, "formatted"
    )


def test_arima_order_search_aggregates_points_in_one_pass(spark, data_dir, capsys):
    plan = get_query_plan(forecasting.arima_order_search(spark, data_dir), capsys)
    assert plan.count("- MapInArrow ") == 1 and "collect_list" not in plan


def test_stationarity_test_adds_no_window_over_points(spark, data_dir, capsys):
    assert (
        get_query_plan(forecasting.differencing_order(spark, data_dir), capsys).count(
            "- Window "
        )
        == 1
    )
