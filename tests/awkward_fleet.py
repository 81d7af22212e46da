"""Build the edge-case dataset: the smallest sample dataset plus hosts and files that test boundary conditions.

All added rows, including the malformed CSV text, are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from fleetcast.catalog import FAMILIES

END = pd.Timestamp("2024-04-30 12:00")
STEP = pd.Timedelta(minutes=5)
NAN, INF = float("nan"), float("inf")


def make_trend_with_seasonality(num_points: int) -> np.ndarray:
    t = np.arange(num_points)
    return 30 + 0.01 * t + 12 * np.sin(2 * np.pi * t / 288)


def build_edge_case_dataset(sample_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir``, appending the edge-case rows."""
    readings = _make_reading_rows()
    extra_rows = {
        family.table: [
            (ts, host, *[value] * len(family.metrics)) for ts, host, value in readings
        ]
        for family in FAMILIES
        if family.name in ("cpu", "filesystem", "pod")
    }
    extra_rows["vm_network"] = [
        (ts, host, value, value / 3) for ts, host, value in _make_byte_count_rows()
    ]
    extra_rows |= {
        "metric_files": _make_metric_file_rows(),
        "usage_trace": _make_trace_rows(),
        "instance_specs": _make_spec_rows(),
    }
    for name in {
        "algorithm_registry",
        *extra_rows,
        *(family.table for family in FAMILIES),
    }:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )


def make_host_rows(
    host: str, values, end: pd.Timestamp = END, every: int = 1
) -> list[tuple]:
    timestamps = pd.date_range(end=end, periods=len(values), freq=every * STEP)
    return [(ts, host, value) for ts, value in zip(timestamps, values)]


def _make_byte_count_rows() -> list[tuple]:
    """Return series that stress floating-point precision: large, near-constant, or almost entirely interpolated."""
    rng = np.random.default_rng(6)
    rows = 3 * make_host_rows("flat", [1234567.89] * 1500)
    rows += make_host_rows("straight", [1.1e6, 9.7e6], every=7000)
    rows += make_host_rows(
        "offset", 1e7 + make_trend_with_seasonality(1500) + rng.normal(0, 1, 1500)
    )
    rows += make_host_rows("spikes", 3e6 * (rng.uniform(size=1500) < 0.004))
    rows += make_host_rows("step", [0.0] * 777 + [5e6] * 723)
    rows += make_host_rows("daily", rng.uniform(1e6, 2e6, 25), every=288)
    rows += make_host_rows(
        "stray", [4e6], end=END - pd.Timedelta(days=200)
    ) + make_host_rows("stray", rng.normal(1e6, 1e4, 30))
    return rows


def _make_reading_rows() -> list[tuple]:
    rng = np.random.default_rng(7)
    rows = [(None, "no-time", 5.0), (END, None, 5.0), (None, None, None)]
    for num_points in (
        1,
        2,
        47,
        48,
        100,
        101,
        287,
        288,
        335,
        336,
        575,
        576,
        863,
        864,
        865,
        1151,
        1152,
        1439,
        1440,
    ):
        rows += make_host_rows(
            f"length-{num_points}",
            make_trend_with_seasonality(num_points) + rng.normal(0, 1, num_points),
        )
    for num_points in (100, 101):
        rows += make_host_rows(
            f"twice-summed-{num_points}",
            rng.normal(0.5, 1, num_points).cumsum().cumsum() / 50,
        )
    for host in (
        "",
        " ",
        "Twin",
        "twin",
        "twin ",
        'comma, "quote" and \\',
        "line\nbreak",
        "größe-😀",
        "null",
    ):
        rows += make_host_rows(host, rng.uniform(0, 100, 60))
    rows += make_host_rows("all-missing", [None, NAN, INF, -INF])
    rows += make_host_rows("partly-missing", [NAN, 3.0, None, INF, -1.0, 130.0, None])
    rows += 3 * make_host_rows("flat", [94.7] * 1500)
    rows += make_host_rows("straight", [10.1, 97.3], every=1600)
    levels = np.repeat([20, 55, 35], [100, 200, 200])
    rows += make_host_rows(
        "moved", levels + np.random.default_rng(8).normal(0, 2, 500), every=12
    )
    rows += make_host_rows("exact-sine", make_trend_with_seasonality(1500))
    rows += make_host_rows("explosive", 1.05 ** np.arange(120))
    rows += make_host_rows(
        "alternating", 50 + 20 * (-1.0) ** np.arange(400) + rng.normal(0, 1, 400)
    )
    rows += make_host_rows("jumps-at-the-end", [20.0] * 99 + [60.0])
    rows += make_host_rows(
        "leaking", 20 + 0.2 * (np.arange(500) % 200) + rng.normal(0, 0.3, 500)
    )
    rows += make_host_rows("cloned", rng.uniform(0, 100, 30)) + make_host_rows(
        "cloned", rng.uniform(0, 100, 20)
    )
    rows += make_host_rows(
        "near-saturation", 45 + make_trend_with_seasonality(900) + rng.normal(0, 1, 900)
    )
    rows += make_host_rows(
        "reports-tomorrow", rng.uniform(0, 100, 700), end=END + pd.Timedelta(days=1)
    )
    rows += make_host_rows(
        "past-midnight",
        make_trend_with_seasonality(700) + rng.normal(0, 1, 700),
        end=END.normalize(),
    )
    for boundary in (
        "2024-01-30 13:00",
        "2024-04-29 17:00",
        "2024-04-30 13:00",
        "2024-04-30 17:00",
    ):
        for micros in (-1, 0, 1):
            ts = pd.Timestamp(boundary) + pd.Timedelta(microseconds=micros)
            rows += [
                (ts, f"around {boundary}", 10.0 + micros),
                (ts, f"at {boundary} {micros:+}", 7.0),
            ]
    return rows


def _make_metric_file_rows() -> list[tuple]:
    header = "datetime,host_name,mean_cpu_usage"
    valid_ts = "2024-04-30 12:00:00"
    numbers = ["12.", ".5", "+1e2", "-0", "0"]
    numbers += [
        "1e999",
        "1d",
        "0x10",
        " 1",
        "1 ",
        "NaN",
        "Infinity",
        "",
        ".",
        "1_0",
        "٣",
    ]
    timestamps = [
        "2024-02-30 00:00:00",
        "2024-5-1 0:0:0",
        "2024-05-01T00:00:00",
        "2024-05-01 24:00:00",
    ]
    timestamps += [
        "2024-05-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-05-01 00:00:00.0",
        "2024-03-10 02:30:00",
    ]
    timestamps += ["0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"]
    csv_files = [
        ("cpu.csv", ""),
        ("cpu.csv", "\n"),
        ("cpu.csv", header),
        ("CPU.csv", f"{header}\n{valid_ts},a,1\n"),
        ("gpu.csv", ""),
        (
            "cpu.csv",
            "\n".join(
                [header, *(f"{valid_ts},numbers,{number}" for number in numbers)]
            ),
        ),
        ("cpu.csv", "\n".join([header, *(f"{ts},times,1" for ts in timestamps)])),
        (
            "cpu.csv",
            f"{header}\r\n\r\n{valid_ts},flat,1\r\n{header}\r\n{valid_ts},,2\r\n{valid_ts},flat,3,4\r\n{valid_ts},cut,5\r",
        ),
        (
            "cpu.csv",
            f"mean_cpu_usage,host_name,mean_cpu_usage,datetime\n1,first wins,2,{valid_ts}\n",
        ),
        ("cpu.csv", f"\n{header}\n{valid_ts},late-header,1\n"),
        ("cpu.csv", f"datetime,mean_cpu_usage\n{valid_ts},1\n"),
        (
            "pod.csv",
            f"{header}\n{valid_ts},no-memory,1\n2024-05-01 17:00:00,on-the-run,1\n",
        ),
        *3
        * [
            (
                "cpu.csv",
                f"{header}\n{valid_ts},flat,8\n{valid_ts},flat,9\n2024-05-01 17:00:00,on-the-run,1\n",
            )
        ],
    ]
    return [
        (
            10**9 - index,
            file_name,
            datetime(2024, 5, 1, 17, microsecond=index % 2),
            content,
        )
        for index, (file_name, content) in enumerate(csv_files)
    ]


def _make_trace_rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    usage_by_host = {
        "gappy": [
            (None, 1.0, None, NAN),
            (10.0, None, None, 8.0),
            (NAN, None, 4.0, None),
            (40.0, INF, None, None),
        ],
        "silent": [(None, NAN, None, INF)] * 3,
        "steady": [(5.0, 5.0, 5.0, None)] * 2400,
        "near-ties": [
            (50 + offset * 4e-10, 1.0, 1.0, 1.0) for offset in (0, 1, 2, 4, 3)
        ],
    }
    for num_rows in (288, 289, 336, 863, 864, 1151, 1152, 2304, 2305, 3000):
        usage_by_host[f"rows-{num_rows}"] = make_trend_with_seasonality(num_rows)[
            :, None
        ] + rng.normal(0, 1, (num_rows, 4))
    rows = [
        ("vm", host, *usage)
        for host, usages in usage_by_host.items()
        for usage in usages
    ]
    return [(10**12 + 977 * index, *row) for index, row in enumerate(rows)]


def _make_spec_rows() -> list[tuple]:
    hosts = [
        "",
        "twin",
        "flat",
        "past-midnight",
        "reports-tomorrow",
        "gappy",
        "silent",
        "steady",
        "near-ties",
    ]
    hosts += ["rows-288", "rows-289", "rows-2305", "rows-3000", "never-reported"]
    return [
        *((host, "vm", 4, 3.1, 16.0, 10.0) for host in hosts),
        ("twin", "pod", 2, 2.0, 4.0, 0.0),
        ("exact-sine", "pod", None, 2.0, NAN, 1.0),
        ("rows-864", "vm", 8, INF, None, -INF),
    ]
