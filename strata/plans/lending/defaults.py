"""Default rates of loan applicants by family, income and purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregate import rate_by_segments, with_totals
from strata.operators.ordered import running_totals
from strata.sources.tables import read_table

#: Words that tell a loan's purpose; the first that occurs decides.
PURPOSES = {"hous": "property", "real estate": "property", "wedding": "wedding", "car": "car", "educat": "education"}
#: More children than this are taken for a typing error, as are negative numbers.
MOST_CHILDREN = 15
#: Income bands are as wide as the income that this share of applicants stays below; the last is open.
BAND_SHARE, BANDS = 0.2, 5


def income_band_width(applicants: DataFrame) -> DataFrame:
    """One row: the income at position ``floor(BAND_SHARE * n)`` of the sorted known incomes, from 0."""
    counts = applicants.where("total_income is not null").groupBy("total_income").agg(F.count("*").alias("n"))
    placed = running_totals(counts, [], ["total_income"], {"upto": F.col("n")})
    return placed.where(F.col("upto") > F.floor(BAND_SHARE * F.col("upto_total"))).agg(
        F.min("total_income").alias("band_width"))


def loan_default_by_segment_job(spark: SparkSession, base: str) -> DataFrame:
    """Applicants, defaults and their rate for each value of every segment; unknown values are null."""
    applicants = read_table(spark, base, "bank_customers").dropDuplicates(["customer_id"])
    purpose = F.coalesce(*[F.when(F.col("purpose").contains(word), F.lit(name)) for word, name in PURPOSES.items()],
                         F.lit("other"))
    band = F.least(F.floor(F.try_divide("total_income", "band_width")) + 1, F.lit(BANDS))
    rates = rate_by_segments(with_totals(applicants, income_band_width(applicants)), "debt", {
        "children": F.when(F.col("children").between(0, MOST_CHILDREN), F.col("children")),
        "family_status": F.lower("family_status"), "education": F.lower("education"),
        "income_band": F.when(F.col("total_income").isNotNull(), band), "purpose": purpose})
    return rates.select("dimension", "value", F.col("users").alias("applicants"),
                        F.col("positives").alias("defaults"), "rate")
