"""DuckDB statements of what the game jobs return."""

from __future__ import annotations

from strata.plans import reference_sql

PKG = "strata.plans.games"


def statements() -> dict[str, str]:
    return {n: reference_sql.load(PKG, n) for n in ["games_clean", "game_score_density", "game_year_patches"]}
