"""Monthly usage, plan revenue and the analyses built on them.

Usage rows of the three services are brought to one long shape and summed in a
single aggregate keyed by (user, month), instead of three aggregates and two outer
joins. Minutes are rounded up per call; megabytes are summed exactly as decimals and
rounded up once per month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import safe_ratio
from strata.operators.aggregate import equal_width_histogram, quantiles_from_counts, rate_by_segments, with_totals
from strata.operators.ordered import with_previous
from strata.operators.stats import dispersion, welch_t_test
from strata.sources.tables import read_table

CAPITAL = "Velgrad"
HISTOGRAM_BINS = 20
USAGE_MEASURES = ["minutes", "messages", "mb_used"]


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def monthly_usage(calls: DataFrame, messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per (user, month) with any usage: calls, billed minutes, messages, megabytes."""
    zero_d = F.lit(0).cast("decimal(20,2)")
    long = (
        calls.select("user_id", month_of("call_date").alias("month"), F.lit(1).alias("c"),
                     F.ceil("duration").cast("long").alias("m"), F.lit(0).alias("s"), zero_d.alias("mb"))
        .unionByName(messages.select("user_id", month_of("message_date").alias("month"), F.lit(0).alias("c"),
                                     F.lit(0).cast("long").alias("m"), F.lit(1).alias("s"), zero_d.alias("mb")))
        .unionByName(sessions.select("user_id", month_of("session_date").alias("month"), F.lit(0).alias("c"),
                                     F.lit(0).cast("long").alias("m"), F.lit(0).alias("s"),
                                     F.col("mb_used").cast("decimal(20,2)").alias("mb"))))
    return long.groupBy("user_id", "month").agg(
        F.sum("c").cast("long").alias("calls"), F.sum("m").cast("long").alias("minutes"),
        F.sum("s").cast("long").alias("messages"), F.ceil(F.sum("mb")).cast("long").alias("mb_used"))


def load_usage(spark: SparkSession, base: str):
    return (read_table(spark, base, "calls"), read_table(spark, base, "messages"),
            read_table(spark, base, "sessions"))


def monthly_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_usage(*load_usage(spark, base))


def charges() -> dict[str, Column]:
    """Parts of a month's bill for a usage row beside a plan's row: fee, and what exceeds the allowances."""
    def over(used, included):
        return F.greatest(F.lit(0), F.col(used) - F.col(included))

    parts = {
        "fee_revenue": F.col("rub_monthly_fee"),
        "minutes_revenue": over("minutes", "minutes_included") * F.col("rub_per_minute"),
        "messages_revenue": over("messages", "messages_included") * F.col("rub_per_message"),
        "internet_revenue": F.ceil(over("mb_used", "mb_per_month_included") / F.lit(1024.0)) * F.col("rub_per_gb"),
    }
    return {name: c.cast("long") for name, c in parts.items()}


def with_revenue(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Usage rows with tariff, city and ``revenue``: fee plus overage on minutes, messages
    and whole gigabytes.

    The plan table has one row per tariff, so it is broadcast; subscribers join on
    user_id (one row each).
    """
    subs = subscribers.select("user_id", "tariff", F.trim("city").alias("city"))
    j = usage.join(subs, "user_id").join(plans, F.col("tariff") == F.col("plan_name"))
    j = j.withColumns(charges())
    return j.withColumn("revenue", sum((F.col(n) for n in charges()), F.lit(0)).cast("long"))


REVENUE_PARTS = ["fee_revenue", "minutes_revenue", "messages_revenue", "internet_revenue"]


def tariff_month_report(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Per tariff and month: subscribers with usage, total revenue and its parts (fee and
    overage per service), and the share of revenue that is overage."""
    rev = with_revenue(usage, subscribers, plans)
    out = rev.groupBy("tariff", "month").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("revenue").cast("long").alias("revenue"),
        *[F.sum(c).cast("long").alias(c) for c in REVENUE_PARTS])
    return out.withColumn("overage_share", safe_ratio(F.col("revenue") - F.col("fee_revenue"), F.col("revenue")))


def tariff_month_report_job(spark: SparkSession, base: str) -> DataFrame:
    return tariff_month_report(*revenue_job_inputs(spark, base))


def plan_revenue(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly revenue per subscriber."""
    return with_revenue(usage, subscribers, plans).select(
        "user_id", "month", "tariff", "city", "minutes", "messages", "mb_used", "revenue")


def revenue_job_inputs(spark: SparkSession, base: str):
    return (monthly_usage(*load_usage(spark, base)), read_table(spark, base, "subscribers"),
            read_table(spark, base, "plans"))


def plan_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return plan_revenue(*revenue_job_inputs(spark, base))


def tariff_revenue_ttest_job(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of mean monthly revenue, smart against ultra."""
    rev = plan_revenue(*revenue_job_inputs(spark, base))
    return welch_t_test(rev, "revenue", F.col("tariff"), "smart", "ultra",
                        names=("n_smart", "n_ultra", "mean_smart", "mean_ultra"))


def city_revenue_ttest_job(spark: SparkSession, base: str, capital: str = CAPITAL) -> DataFrame:
    """Welch test of mean monthly revenue, the capital against all other cities."""
    rev = plan_revenue(*revenue_job_inputs(spark, base))
    group = F.when(F.col("city") == F.lit(capital), F.lit("capital")).otherwise(F.lit("other"))
    return welch_t_test(rev, "revenue", group, "capital", "other",
                        names=("n_capital", "n_other", "mean_capital", "mean_other"))


def with_tariff(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    return usage.join(subscribers.select("user_id", "tariff"), "user_id")


def usage_dispersion_job(spark: SparkSession, base: str) -> DataFrame:
    usage = monthly_usage(*load_usage(spark, base))
    rows = with_tariff(usage, read_table(spark, base, "subscribers"))
    return dispersion(rows, ["tariff"], USAGE_MEASURES).select(
        "tariff", "measure", "n", "mean", "variance", "std")


def monthly_call_minutes(calls: DataFrame) -> DataFrame:
    return calls.groupBy("user_id", month_of("call_date").alias("month")).agg(
        F.sum(F.ceil("duration")).cast("long").alias("minutes"))


def usage_histogram_job(spark: SparkSession, base: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of monthly billed minutes per tariff (months with calls)."""
    minutes = with_tariff(monthly_call_minutes(read_table(spark, base, "calls")),
                          read_table(spark, base, "subscribers"))
    return equal_width_histogram(minutes, "minutes", ["tariff"], bins).select(
        "tariff", "bin", "lo", "hi", "count")


def usage_users(calls: DataFrame, messages: DataFrame, sessions: DataFrame) -> DataFrame:
    return (calls.select("user_id").unionByName(messages.select("user_id"))
            .unionByName(sessions.select("user_id")))


def idle_subscribers_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers with no call, message or session row at all."""
    subs = read_table(spark, base, "subscribers")
    active = usage_users(*load_usage(spark, base)).distinct()
    return subs.join(active, "user_id", "left_anti").select("user_id", "tariff", "reg_date", "churn_date")


def usage_rule_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Usage rows breaking integrity rules against the subscriber table."""
    calls, messages, sessions = load_usage(spark, base)
    subs = read_table(spark, base, "subscribers").select(
        "user_id", "reg_date", "churn_date", F.lit(True).alias("_known"))
    parts = []
    for name, df, date_col, zero in (("calls", calls, "call_date", F.col("duration") == 0),
                                     ("messages", messages, "message_date", None),
                                     ("sessions", sessions, "session_date", F.col("mb_used") == 0)):
        j = df.join(subs, "user_id", "left")
        rules = {
            "unknown_user": F.col("_known").isNull(),
            "before_registration": F.col(date_col) < F.col("reg_date"),
            "after_churn": F.col("churn_date").isNotNull() & (F.col(date_col) > F.col("churn_date")),
        }
        if zero is not None:
            rules["zero_usage"] = zero
        counts = j.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[F.count_if(F.coalesce(c, F.lit(False))).alias(r) for r, c in rules.items()])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"), F.col(r).alias("violations"),
                     F.col("total_rows").alias("total_rows"),
                     safe_ratio(F.col(r), F.col("total_rows")).alias("share")) for r in rules]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_rate_by_segment_job(spark: SparkSession, base: str) -> DataFrame:
    """Churn count and rate by tariff and by trimmed city, with shares of all churners and users."""
    subs = read_table(spark, base, "subscribers").withColumn("_churned", F.col("churn_date").isNotNull())
    out = rate_by_segments(subs, "_churned", {"tariff": F.col("tariff"), "city": F.trim("city")})
    return out.select("dimension", "value", "users", F.col("positives").alias("churned"), "rate",
                      F.col("share_of_positives").alias("share_of_churned"),
                      F.col("share_of_rows").alias("share_of_users"))


def subscriber_lifespan_job(spark: SparkSession, base: str) -> DataFrame:
    """Months from first to last month with usage, summarised per tariff."""
    usage = monthly_usage(*load_usage(spark, base))
    per_user = usage.groupBy("user_id").agg(
        (F.months_between(F.max("month"), F.min("month")).cast("long") + 1).alias("months"))
    rows = with_tariff(per_user, read_table(spark, base, "subscribers"))
    summary = rows.groupBy("tariff").agg(F.count(F.lit(1)).alias("users"), F.avg("months").alias("mean_months"),
                                         F.max("months").alias("max_months"))
    counts = rows.groupBy("tariff", "months").agg(F.count(F.lit(1)).alias("_w"))
    median = quantiles_from_counts(counts, ["tariff"], "months", "_w", {"median_months": 0.5})
    return summary.join(median, "tariff").select("tariff", "users", "mean_months", "median_months", "max_months")


SPLIT_WEIGHTS = {"train": 0.6, "validation": 0.2, "test": 0.2}
SPLIT_SEED = 42


def split_random_job(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 60/20/20 assignment of subscribers, fixed by seed and user_id alone."""
    from strata.operators.sampling import split_by_hash

    subs = read_table(spark, base, "subscribers").select("user_id")
    return split_by_hash(subs, "user_id", SPLIT_WEIGHTS, seed)


def plan_switch_savings_job(spark: SparkSession, base: str) -> DataFrame:
    """What each subscriber paid, and what the cheapest plan would have cost for the same usage.

    A month of usage is priced on every plan; the plan table has one row per tariff. Costs are
    summed per subscriber and plan before the plans are compared. The subscriber's own tariff wins a tie.
    """
    subscribers = read_table(spark, base, "subscribers").select("user_id", "tariff")
    months = monthly_usage(*load_usage(spark, base)).join(subscribers, "user_id").crossJoin(read_table(spark, base, "plans"))
    cost = F.sum(sum(charges().values(), F.lit(0))).cast("long")
    per_plan = months.groupBy("user_id", "tariff", "plan_name").agg(F.count("*").alias("months"), cost.alias("cost"))
    own = F.col("plan_name") == F.col("tariff")
    compared = per_plan.groupBy("user_id", "tariff").agg(
        F.max("months").alias("months"), F.max(F.when(own, F.col("cost"))).alias("paid"),
        F.min(F.struct("cost", (~own).alias("other"), "plan_name")).alias("best"))
    return compared.where("paid is not null").select(
        "user_id", "tariff", "months", "paid", F.col("best.plan_name").alias("best_plan"),
        F.col("best.cost").alias("best_cost"), (F.col("paid") - F.col("best.cost")).alias("saving"))


def session_order_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether the session export runs forward in time, and how far it ever steps back."""
    sessions = read_table(spark, base, "sessions").select("unnamed_0", "session_date")
    back = F.date_diff("previous_session_date", "session_date")
    steps = with_previous(sessions, "unnamed_0", ["session_date"]).withColumn("back", F.when(back > 0, back))
    return steps.agg(
        F.count("*").alias("sessions"), F.count("back").alias("steps_back"),
        F.min(F.when(F.col("back").isNotNull(), F.col("unnamed_0"))).alias("first_step_back"),
        F.coalesce(F.max("back"), F.lit(0)).alias("longest_step_days"), (F.count("back") == 0).alias("in_order"))
