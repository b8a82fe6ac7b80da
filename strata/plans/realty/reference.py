"""DuckDB statements of what the listing jobs return."""

from __future__ import annotations

from strata.plans import reference_sql

PKG = "strata.plans.realty"


def statements() -> dict[str, str]:
    return {n: reference_sql.load(PKG, n) for n in ["flat_listings_clean", "flat_missing_patterns"]}
