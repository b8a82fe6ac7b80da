"""Ride jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from strata.plans.rides import demand, pricing, profile, reference
from tests.oracle import compare, duck

JOBS = {
    "ride_price_accuracy": pricing.ride_price_accuracy_job,
    "ride_error_features": pricing.ride_error_features_job,
    "ride_box_stats": pricing.ride_box_stats_job,
    "impute_quote_by_ratio": pricing.impute_quote_by_ratio_job,
    "one_hot_encode": pricing.one_hot_encode_job,
    "ordinal_encode": pricing.ordinal_encode_job,
    "hourly_ride_demand": demand.hourly_ride_demand_job,
    "demand_lag_features": demand.demand_lag_features_job,
    "demand_decomposition": demand.demand_decomposition_job,
    "split_chronological": demand.split_chronological_job,
    "demand_time_series_folds": demand.demand_time_series_folds_job,
    "ride_profile": profile.ride_profile_job,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, con, name):
    compare(JOBS[name](spark, sf001), con, reference.statements()[name])


def test_stationarity_row(spark, sf001):
    row = demand.demand_stationarity_test_job(spark, sf001).first()
    assert row["crit_1"] < row["crit_5"] < row["crit_10"] < 0
    assert row["stationary"] == (row["statistic"] < row["crit_5"])
