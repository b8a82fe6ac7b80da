"""Report messages: the KPI digest and the full product report sections."""

from strata.plans.product import reports


def test_report_outbox_digest(spark, sf001):
    rows = reports.report_outbox_job(spark, sf001).collect()
    digest = [r for r in rows if r["kind"] == "kpi_digest"]
    assert len(digest) == 1
    lines = digest[0]["text"].split("\n")
    assert [line.split(" ")[0] for line in lines] == reports.KPI_METRICS
    assert all(any(m in line for m in (reports.UP, reports.DOWN, reports.FLAT)) for line in lines)
    assert all(r["kind"] in ("kpi_digest", "alert") for r in rows)


def test_full_product_report_sections(spark, sf001):
    rows = reports.full_product_report_job(spark, sf001).collect()
    assert {r["kind"] for r in rows} == {"period_comparison", "audience", "cohorts", "kpi_digest", "top_posts"}
    again = reports.full_product_report_job(spark, sf001).collect()
    assert len(again) == len(rows)
