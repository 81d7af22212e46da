"""Tests for metric family lookup and scope resolution."""

import pytest

from fleetcast.catalog import (
    METRICS,
    NETWORK,
    group_metrics_by_family,
    resolve_metric_scope,
    get_metric,
)


@pytest.mark.parametrize(
    "provider, metric, file_name",
    [
        ("vm", "network-in", "network.csv"),
        ("vm", "filesystem", "filesystem.csv"),
        ("pod", "cpu", "pod.csv"),
    ],
)
def test_metric_maps_to_its_family(provider, metric, file_name):
    assert get_metric(provider, metric).family.file_name == file_name


def test_scope_preserves_order_and_removes_duplicates():
    assert list(map(str, resolve_metric_scope(["pod/memory", "vm/cpu", "pod"]))) == [
        "pod/memory",
        "vm/cpu",
        "pod/cpu",
    ]
    assert (
        resolve_metric_scope(["vm", "pod"]) == resolve_metric_scope(METRICS) == METRICS
    )
    assert list(group_metrics_by_family(["vm/network-out", "vm/network-in"])) == [
        NETWORK
    ]


@pytest.mark.parametrize("scope", [["VM"], ["vm/gpu"], ["pod/filesystem"], ["vm/"], []])
def test_rejects_unknown_or_empty_scope(scope):
    with pytest.raises(ValueError):
        resolve_metric_scope(scope)
