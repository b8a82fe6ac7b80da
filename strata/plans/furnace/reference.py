"""DuckDB statements of what the furnace jobs return."""

from __future__ import annotations

from strata.plans import reference_sql

PKG = "strata.plans.furnace"


def statements() -> dict[str, str]:
    return {n: reference_sql.load(PKG, n) for n in
            ["furnace_batch_features", "faulty_batches", "batch_first_last_temperature",
             "heating_duration_stats", "standardize_features"]}
