"""DuckDB statements of what the billing jobs return at their default parameters."""

from __future__ import annotations

from strata.plans import reference_sql
from strata.plans.billing import usage

PKG = "strata.plans.billing"


def statements() -> dict[str, str]:
    names = ["monthly_usage", "plan_revenue", "usage_dispersion", "idle_subscribers", "usage_rule_audit",
             "churn_rate_by_segment", "subscriber_lifespan", "session_order_check"]
    out = {n: reference_sql.load(PKG, n) for n in names}
    out["usage_histogram"] = reference_sql.load(PKG, "usage_histogram", bins=usage.HISTOGRAM_BINS)
    out["tariff_month_report"] = reference_sql.load(PKG, "tariff_month_report", usage=out["monthly_usage"])
    out["plan_switch_savings"] = reference_sql.load(PKG, "plan_switch_savings", usage=out["monthly_usage"])
    return out
