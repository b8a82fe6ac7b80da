"""Transfer jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from strata.plans.transfers import reference, reporting
from tests.oracle import compare, duck

JOBS = {
    "regulatory_volume_report": reporting.regulatory_volume_report_job,
    "transfer_quarantine": reporting.transfer_quarantine_job,
    "transfer_rule_audit": reporting.transfer_rule_audit_job,
    "transfer_duplicate_report": reporting.transfer_duplicate_report_job,
    "customer_type_shares": reporting.customer_type_shares_job,
    "route_value_counts": reporting.route_value_counts_job,
    "transfer_monthly_trend": reporting.transfer_monthly_trend_job,
    "top_customers_by_volume": reporting.top_customers_by_volume_job,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, con, name):
    compare(JOBS[name](spark, sf001), con, reference.statements()[name])
