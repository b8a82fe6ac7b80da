"""DuckDB statements of what the transfer jobs return at their default parameters."""

from __future__ import annotations

from strata.plans import reference_sql
from strata.plans.transfers import reporting

PKG = "strata.plans.transfers"


def statements() -> dict[str, str]:
    out = {n: reference_sql.load(PKG, n) for n in
           ["transfer_quarantine", "transfer_rule_audit", "transfer_duplicate_report",
            "customer_type_shares", "route_value_counts", "transfer_monthly_trend"]}
    out["regulatory_volume_report"] = reference_sql.load(
        PKG, "regulatory_volume_report", start=reporting.REPORT_START, end=reporting.REPORT_END,
        currency=reporting.CURRENCY)
    out["top_customers_by_volume"] = reference_sql.load(PKG, "top_customers_by_volume", k=reporting.TOP_CUSTOMERS)
    return out
