"""Dispatch to forecast models by their names in the algorithm registry."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from fleetcast.catalog import Metric, Scope, resolve_metric_scope
from fleetcast.models.base import HORIZON, format_forecast
from fleetcast.models.curves import forecast_additive
from fleetcast.operators.registry import ADDITIVE, resolve_models
from fleetcast.schemas import SERIES_KEY

# A model takes indexed series, their key columns and a horizon.
Model = Callable[..., DataFrame]

REGISTRY_MODELS: dict[str, Model] = {
    ADDITIVE: forecast_additive,
}


def forecast_with_registered_models(
    read_series: Callable[[Scope], DataFrame],
    scope: Scope,
    registry: DataFrame,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast every series in scope with its provider's model, using the forecast table schema.

    The model assignments, one row per provider, are collected to the driver first. Each model's branch of the plan
    then reads only its own metrics, and unused models add nothing to the plan.
    """
    model_by_provider = {
        row.provider: row.model for row in resolve_models(registry).collect()
    }
    metrics_by_model: dict[str, list[Metric]] = {}
    for metric in resolve_metric_scope(scope):
        metrics_by_model.setdefault(model_by_provider[metric.provider], []).append(
            metric
        )
    forecasts = [
        REGISTRY_MODELS[name](read_series(metrics), SERIES_KEY, horizon)
        for name, metrics in metrics_by_model.items()
    ]
    return reduce(DataFrame.unionByName, map(format_forecast, forecasts))
