"""Tests that packing buckets into fewer rows for the shuffle produces the same series."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetcast.catalog import group_metrics_by_family
from fleetcast.functions.timegrid import STEP
from fleetcast.operators.series import fill_gaps, resample_families
from tests.helpers import START, assert_rows_equal, make_df


@pytest.mark.parametrize("step", [STEP, timedelta(days=1)])
def test_gap_filling_matches_for_packed_and_unpacked_buckets(spark, step):
    rng, (family,) = np.random.default_rng(0), group_metrics_by_family(["pod"])
    values = [None, float("nan"), float("inf"), *rng.normal(size=7).tolist()]
    hosts = {
        "dense": (START, 20),
        "sparse": (START, 900),
        "old": (datetime(1969, 12, 31, 23), 50),
        None: (START, 5),
    }
    rows = [
        (
            start + rng.uniform(0, n_steps) * step,
            host,
            rng.choice(values),
            rng.choice(values),
        )
        for host, (start, n_steps) in hosts.items()
        for _ in range(60)
    ]
    tables = {
        family: make_df(
            spark,
            family.schema,
            [*rows, (START, "lone", 1.0, None), (None, "dense", 1.0, 1.0)],
        )
    }
    unpacked_df, packed_df = (
        fill_gaps(resample_families(tables, ["pod"], step, packed), step)
        for packed in (False, True)
    )
    assert_rows_equal(packed_df, unpacked_df.toArrow(), tolerance=0)
