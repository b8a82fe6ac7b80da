"""DuckDB statements of what the text jobs return."""

from __future__ import annotations

from strata.plans import reference_sql
from strata.plans.text import terms

PKG = "strata.plans.text"


def statements() -> dict[str, str]:
    out = {n: reference_sql.load(PKG, n) for n in
           ["clean_comment_text", "comment_term_counts", "comment_tfidf", "distinct_text_term_counts",
            "class_weights"]}
    out["upsample_positives"] = reference_sql.load(PKG, "upsample_positives", repeat=terms.UPSAMPLE_REPEAT)
    return out
