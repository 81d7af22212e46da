"""Key columns and schemas for the library's input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HOST_KEY = ("provider", "host_id")
PROVIDER_METRIC_KEY = ("provider", "metric")
SERIES_KEY = ("provider", "host_id", "metric")
TRACE_KEY = ("provider", "host_id", "resource")

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


HOST = build_schema(provider=STRING, host_id=STRING)
RUN = build_schema(run_id=STRING)

# Input schemas. The wide metric tables are defined by ``catalog.Family.schema``.
USAGE_TRACE = build_schema(
    build_schema(seq=BIGINT),
    HOST,
    cpu_util_percent=DOUBLE,
    mem_util_percent=DOUBLE,
    net_in=DOUBLE,
    net_out=DOUBLE,
)
INSTANCE_SPECS = build_schema(
    HOST, vcpu=INT, cpu_perf=DOUBLE, memory=DOUBLE, network=DOUBLE
)
ALGORITHM_REGISTRY = build_schema(
    algo_id=BIGINT, pvdr_id=STRING, usg_at=STRING, algorithm_nm=STRING
)
METRIC_FILES = build_schema(
    file_id=BIGINT, file_name=STRING, arrived_at=TIMESTAMP, csv_text=STRING
)

# Output schemas.
SERIES = build_schema(HOST, metric=STRING, ts=TIMESTAMP, value=DOUBLE)
QUARANTINE = build_schema(
    file_id=BIGINT, file_name=STRING, line_no=INT, text=STRING, reason=STRING
)
FORECAST = build_schema(
    HOST,
    metric=STRING,
    timestamp=TIMESTAMP,
    predict_value=DOUBLE,
    predict_min=DOUBLE,
    predict_max=DOUBLE,
    model=STRING,
)
COMPONENTS = build_schema(
    RUN,
    HOST,
    metric=STRING,
    period=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    trend=DOUBLE,
    seasonal=DOUBLE,
    resid=DOUBLE,
)
SEASONALITY = build_schema(
    RUN, HOST, metric=STRING, period=STRING, strength=DOUBLE, is_seasonal=BOOLEAN
)
RUN_SETTINGS = build_schema(
    RUN,
    lookback_months=INT,
    step_seconds=INT,
    cycles=INT,
    threshold=DOUBLE,
    method=STRING,
)
SIZING = build_schema(
    HOST, resource=STRING, capacity=DOUBLE, peak_pct=DOUBLE, required=DOUBLE
)
