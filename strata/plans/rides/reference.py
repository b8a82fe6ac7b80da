"""DuckDB statements of what the ride jobs return."""

from __future__ import annotations

from strata.plans import reference_sql
from strata.plans.rides import demand

PKG = "strata.plans.rides"


def statements() -> dict[str, str]:
    out = {n: reference_sql.load(PKG, n) for n in
           ["ride_price_accuracy", "ride_error_features", "ride_box_stats", "impute_quote_by_ratio",
            "one_hot_encode", "ordinal_encode", "hourly_ride_demand", "demand_lag_features",
            "demand_decomposition", "ride_profile"]}
    feats = out["demand_lag_features"].strip()
    out["split_chronological"] = reference_sql.load(PKG, "split_chronological", features=feats)
    out["demand_time_series_folds"] = reference_sql.load(PKG, "demand_time_series_folds", features=feats,
                                                         k=demand.FOLDS)
    return out
