"""Gold process, games, flats, loans and user profiles: DuckDB statements and small worked examples."""

import math

import pytest

from strata.operators.ordered import forward_filled
from strata.operators.stats import pooled_t_test
from strata.plans.games import catalogue
from strata.plans.games import reference as games
from strata.plans.lending import defaults
from strata.plans.product import reference as product
from strata.plans.product import segments
from strata.plans.realty import listings
from strata.plans.realty import reference as realty
from strata.plans.refining import process
from strata.plans.refining import reference as refining
from tests.oracle import compare, duck

JOBS = {
    "gold_process_clean": (process.gold_process_clean_job, refining),
    "gold_metal_by_stage": (process.gold_metal_by_stage_job, refining),
    "gold_split_comparison": (process.gold_split_comparison_job, refining),
    "gold_stage_readings": (process.gold_stage_readings_job, refining),
    "games_clean": (catalogue.games_clean_job, games),
    "game_score_density": (catalogue.game_score_density_job, games),
    "game_year_patches": (catalogue.game_year_patches_job, games),
    "flat_missing_patterns": (listings.flat_missing_patterns_job, realty),
    "flat_listings_clean": (listings.flat_listings_clean_job, realty),
    "latest_user_profile": (segments.latest_user_profile_job, product),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    job, reference = JOBS[name]
    compare(job(spark, sf001), duck(sf001), reference.statements()[name])


def test_gaps_are_filled_across_ranges(spark):
    rows = [(g, i, float(i) if i % 97 == 5 else None) for g in (1, None) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, i int, x double").repartition(7)
    for row in forward_filled(df, ["g"], ["i"], ["x"]).collect():
        assert row["x"] == (None if row["i"] < 5 else (row["i"] - 5) // 97 * 97 + 5)


def test_pooled_test_by_hand(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 4.0), ("b", 6.0), ("c", 1.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["comparison"]: r for r in pooled_t_test(df, "x", [
        ("ab", "k", "a", "b"), ("ba", "k", "b", "a"), ("empty", "k", "a", "z"), ("one", "k", "c", "z")]).collect()}
    t = -2 / math.sqrt(2.5 * 2 / 3)
    root = math.sqrt(1 + t * t / 4)
    below = 0.5 + 3 / 8 * t / root * (1 - t * t / (12 * root * root))  # Student's distribution at 4 degrees
    assert got["ab"]["t"] == pytest.approx(t) and got["ab"]["df"] == 4
    assert got["ab"]["p_two_sided"] == pytest.approx(2 * below)
    assert got["ab"]["p_greater"] == pytest.approx(1 - below) == pytest.approx(1 - got["ba"]["p_greater"])
    for name in ("empty", "one"):
        assert [got[name][c] for c in ("t", "p_two_sided", "p_greater", "rejected")] == [None] * 4


def test_segments_cover_every_applicant_once(spark, sf001):
    rows = defaults.loan_default_by_segment_job(spark, sf001).collect()
    table = spark.read.parquet(f"{sf001}/bank_customers.parquet").select("customer_id", "debt").distinct()
    applicants, debts = table.count(), table.agg({"debt": "sum"}).first()[0]
    for dimension in {r["dimension"] for r in rows}:
        mine = [r for r in rows if r["dimension"] == dimension]
        assert (sum(r["applicants"] for r in mine), sum(r["defaults"] for r in mine)) == (applicants, debts)


def test_market_shares_add_up(spark, sf001):
    rows = catalogue.game_sales_shares_job(spark, sf001).collect()
    for region in catalogue.REGIONS:
        mine = [r for r in rows if r["region"] == region]
        assert len(mine) == catalogue.TOP_PLATFORMS + 1 and sum(r["share"] for r in mine) == pytest.approx(1)


def test_price_drivers_count_every_listing_per_trait(spark, sf001):
    rows = listings.realty_price_drivers_job(spark, sf001).collect()
    total = listings.flat_listings_clean_job(spark, sf001).count()
    assert {sum(r["flats"] for r in rows if r["trait"] == t) for t in {r["trait"] for r in rows}} == {total}
