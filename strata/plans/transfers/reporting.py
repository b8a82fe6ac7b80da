"""Validated transfer volumes for a regulator, with the quarantine of rejected rows.

Validation rules, in order: a transaction id used by more than one row is ambiguous
and all its rows are dropped; the amount must be positive; the customer must have a
holder row and the transfer must be dated on or after the customer's start date.
Ambiguous ids are found with a grouped count over the whole table joined back by id,
so a heavily reused id never has to sit in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import canonical_code, safe_ratio
from strata.operators.aggregate import value_counts, with_totals
from strata.operators.clean import copies_together, key_counts
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import source_tag, stored, table_path

REPORT_START = date(2025, 1, 1)
REPORT_END = date(2025, 12, 31)
CURRENCY = "GBP"
TOP_CUSTOMERS = 10
RULES = ["repeated_id", "non_positive_amount", "unknown_customer", "before_customer_since"]
MONEY = "decimal(38,2)"


def route_class(route: str | Column, currency: str = CURRENCY) -> Column:
    """'same' when both codes of the route are ``currency``, 'cross' when one is,
    'other' when neither, 'unknown' for a null route."""
    r = canonical_code(route)
    parts = F.split(r, "-", 2)
    hits = (F.coalesce((parts.getItem(0) == currency).cast("int"), F.lit(0))
            + F.coalesce((F.try_element_at(parts, F.lit(2)) == currency).cast("int"), F.lit(0)))
    return (F.when(r.isNull(), F.lit("unknown")).when(hits == 2, F.lit("same"))
            .when(hits == 1, F.lit("cross")).otherwise(F.lit("other")))


def flag_transfers(transfers: DataFrame, holders: DataFrame) -> DataFrame:
    """Every transfer row with the holder's country and one boolean per validation rule."""
    ids = key_counts(transfers, ["transaction_id"]).select("transaction_id", (F.col("_rows") > 1).alias("_repeated"))
    h = holders.select("customer_id", F.col("current_address_country").alias("country"),
                       "customer_since_date", F.lit(True).alias("_known"))
    j = transfers.join(ids, "transaction_id", "left").join(h, "customer_id", "left")
    return j.select(
        "transaction_id", "customer_id", "amount_gbp", "currency_route", "transaction_date", "country",
        F.coalesce("_repeated", F.lit(False)).alias("repeated_id"),
        (F.col("amount_gbp") <= 0).alias("non_positive_amount"),
        F.col("_known").isNull().alias("unknown_customer"),
        F.coalesce(F.col("transaction_date") < F.col("customer_since_date"), F.lit(False)).alias("before_customer_since"))


def is_valid() -> Column:
    bad = F.lit(False)
    for r in RULES:
        bad = bad | F.col(r)
    return ~bad


def reasons() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))


def load(spark: SparkSession, base: str):
    return read_table(spark, base, "transfers"), read_table(spark, base, "account_holders")


def regulatory_volume(flagged: DataFrame, start: date, end: date, currency: str = CURRENCY) -> DataFrame:
    """Raw and validated amount and count per (country, route class) for dates in [start, end]."""
    rows = flagged.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
    amount = F.col("amount_gbp").cast(MONEY)
    valid = is_valid()
    zero = F.lit(0).cast(MONEY)
    return rows.groupBy("country", route_class("currency_route", currency).alias("route_class")).agg(
        F.sum(amount).cast(MONEY).alias("raw_amount"),
        F.coalesce(F.sum(F.when(valid, amount)), zero).cast(MONEY).alias("validated_amount"),
        F.count(F.lit(1)).alias("raw_count"), F.count_if(valid).alias("validated_count"))


def regulatory_volume_report_job(spark: SparkSession, base: str, start: date = REPORT_START,
                                 end: date = REPORT_END) -> DataFrame:
    """Report rows; writes the validated transfers and the quarantine as tables.

    The flagged transfers are stored once, as the report and both tables come from them.
    """
    transfers, holders = load(spark, base)
    flagged = stored(flag_transfers(transfers, holders), "flagged-transfers")
    tag = source_tag(base)
    cols = transfers.columns
    sinks.write_table(flagged.where(is_valid()).select(*cols, "country"), table_path(spark, f"transfers_valid_{tag}"))
    sinks.write_table(flagged.where(~is_valid()).select(*cols, reasons().alias("reasons")),
                      table_path(spark, f"transfers_quarantine_{tag}"))
    return regulatory_volume(flagged, start, end)


def transfer_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Every transfer row failing validation, with all the rules it breaks, in rule order."""
    transfers, holders = load(spark, base)
    flagged = flag_transfers(transfers, holders)
    return flagged.where(~is_valid()).select(*transfers.columns, reasons().alias("reasons"))


def transfer_rule_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Violations per rule and for any rule, with the share of rows kept."""
    transfers, holders = load(spark, base)
    flagged = flag_transfers(transfers, holders)
    counts = flagged.agg(F.count(F.lit(1)).alias("total_rows"),
                         *[F.count_if(F.col(r)).alias(r) for r in RULES],
                         F.count_if(~is_valid()).alias("all"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"), F.col("total_rows").alias("total_rows"),
                 (F.lit(1.0) - safe_ratio(F.col(r), F.col("total_rows"))).alias("kept_share"))
        for r in RULES + ["all"]])))


def transfer_duplicate_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeat rows, reused ids and ids whose rows disagree."""
    transfers, _ = load(spark, base)
    copies = copies_together(transfers).groupBy(*transfers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("transaction_id").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    rows = copies.agg(F.sum("_copies").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    ids = per_id.agg(F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
                     F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("long").alias("rows_with_repeated_id"),
                     F.count_if(F.col("_variants") > 1).alias("conflicting_ids"))
    return with_totals(rows, ids).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
        "repeated_ids", "rows_with_repeated_id", "conflicting_ids")


def customer_type_shares_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of each customer type within each country, absent cells as 0."""
    _, holders = load(spark, base)
    typed = holders.select(F.col("current_address_country").alias("country"),
                           F.coalesce(canonical_code("customer_type"), F.lit("UNKNOWN")).alias("customer_type"))
    counts = typed.groupBy("country", "customer_type").agg(F.count(F.lit(1)).alias("customers"))
    types = counts.agg(F.sort_array(F.collect_set("customer_type")).alias("types"))  # a short list of categories
    per_country = counts.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("customer_type", "customers"))).alias("by_type"),
        F.sum("customers").alias("all"))
    grid = with_totals(per_country, types).withColumn("customer_type", F.explode("types"))
    customers = F.coalesce(F.try_element_at("by_type", F.col("customer_type")), F.lit(0)).cast("long")
    return grid.select("country", "customer_type", customers.alias("customers"),
                       F.coalesce(safe_ratio(customers, F.col("all")), F.lit(0.0)).alias("share"))


def route_value_counts_job(spark: SparkSession, base: str) -> DataFrame:
    transfers, _ = load(spark, base)
    return value_counts(transfers, canonical_code("currency_route"), name="route", count_name="transfers")


def top_customers_by_volume_job(spark: SparkSession, base: str, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` customers with the largest validated volume, with their share of it."""
    transfers, holders = load(spark, base)
    valid = flag_transfers(transfers, holders).where(is_valid())
    per = valid.groupBy("customer_id").agg(F.first("country").alias("country"),
                                          F.sum(F.col("amount_gbp").cast(MONEY)).cast(MONEY).alias("volume"),
                                          F.count(F.lit(1)).alias("transfers"))
    total = per.agg(F.sum("volume").alias("_total"))
    top = per.orderBy(F.desc("volume"), F.asc("customer_id")).limit(k)
    return with_totals(top, total).select(
        "customer_id", "country", "volume", "transfers",
        safe_ratio(F.col("volume"), F.col("_total")).alias("share"))


def monthly_trend(flagged: DataFrame) -> DataFrame:
    """Validated amount and count per (month, route class), with the change in amount
    against the previous calendar month of the same class (null when that month has
    no validated transfers)."""
    valid = flagged.where(is_valid())
    per = valid.groupBy(F.trunc("transaction_date", "month").alias("month"),
                        route_class("currency_route").alias("route_class")).agg(
        F.sum(F.col("amount_gbp").cast(MONEY)).cast(MONEY).alias("validated_amount"),
        F.count(F.lit(1)).alias("validated_count"))
    prev = per.select(F.add_months("month", 1).alias("month"), "route_class",
                      F.col("validated_amount").alias("previous_amount"))
    j = per.join(prev, ["month", "route_class"], "left")
    change = F.try_divide((F.col("validated_amount") - F.col("previous_amount")).cast("double") * 100.0,
                          F.when(F.col("previous_amount") != 0, F.col("previous_amount").cast("double")))
    return j.select("month", "route_class", "validated_amount", "validated_count", "previous_amount",
                    change.alias("change_pct"))


def transfer_monthly_trend_job(spark: SparkSession, base: str) -> DataFrame:
    transfers, holders = load(spark, base)
    return monthly_trend(flag_transfers(transfers, holders))
