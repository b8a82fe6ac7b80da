"""DuckDB statements of what the gold process jobs return."""

from __future__ import annotations

from strata.plans import reference_sql

PKG = "strata.plans.refining"


def statements() -> dict[str, str]:
    return {n: reference_sql.load(PKG, n)
            for n in ["gold_process_clean", "gold_metal_by_stage", "gold_split_comparison", "gold_stage_readings"]}
