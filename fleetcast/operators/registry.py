"""Resolve one forecast model per provider from the algorithm registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.catalog import PROVIDERS

# Model names as stored in the registry, and the values that mark enabled rows and VM installations.
ADDITIVE = "Prophet"
AUTO_ARIMA = "Auto arima"
AUTOREG = "Autoreg"
ENABLED_FLAG = "Y"
VM_MARKER = "openstack"


def filter_enabled_algorithms(registry_df: DataFrame) -> DataFrame:
    """Return the registry rows that are enabled and have a non-null installation ID."""
    return registry_df.filter(
        (F.col("usg_at") == ENABLED_FLAG) & F.col("pvdr_id").isNotNull()
    )


def classify_provider(installation_id: Column) -> Column:
    """Map an installation ID to its provider. The match is case-sensitive."""
    return F.when(installation_id.contains(VM_MARKER), "vm").otherwise("pod")


def resolve_models(registry_df: DataFrame) -> DataFrame:
    """Return exactly one row per provider: ``algo_id`` and ``registered`` of its latest entry, and ``model``.

    The registry is used only if it has an enabled entry for every provider; otherwise all providers fall back to the
    additive model, as does any provider whose entry has an unrecognized model name.
    """
    provider = classify_provider(F.col("pvdr_id"))
    entry = F.struct("algo_id", F.col("algorithm_nm").alias("registered"))
    latest_entries = [
        F.struct(
            F.lit(name).alias("provider"),
            F.max(F.when(provider == name, entry)).alias("choice"),
        )
        for name in PROVIDERS
    ]
    registered_model = F.col("registered")
    return (
        filter_enabled_algorithms(registry_df)
        .agg(F.array(*latest_entries).alias("choices"))
        .select(
            F.inline("choices"),
            F.forall("choices", lambda x: x["choice"].isNotNull()).alias("complete"),
        )
        .withColumn("choice", F.when(F.col("complete"), F.col("choice")))
        .select("provider", "choice.*")
        .withColumn(
            "model",
            F.when(
                registered_model.isin(AUTO_ARIMA, AUTOREG), registered_model
            ).otherwise(ADDITIVE),
        )
    )


def assign_model(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the provider's model to every row. The broadcast side has one row per provider."""
    models_df = F.broadcast(resolve_models(registry_df))
    return df.join(models_df, "provider", "left").select(
        *df.columns, "algo_id", "registered", "model"
    )
