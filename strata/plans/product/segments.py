"""Feed log quality checks and segment analyses: nulls, repeats, os spellings,
top posts by country, age bands, experiment tests, lifespans and quantiles."""

from __future__ import annotations

from datetime import time as dtime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import canonical_os, safe_ratio, threshold_category
from strata.operators.aggregate import quantiles_from_counts, top_k_per_group, with_totals
from strata.operators.clean import copies_together, distinct_rows
from strata.operators.stats import ols_line, welch_t_test
from strata.plans.product.events import FEED, MESSAGES, event_date, is_like, is_view, load_logs
from strata.sources import sinks
from strata.session import source_tag, table_path
from strata.sources.tables import read_table

# Age bands: the label of the first edge the age is below.
AGE_EDGES = [18, 25, 35, 45, 60]
AGE_LABELS = ["0-17", "18-24", "25-34", "35-44", "45-59", "60+"]


def null_report(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share of every column, from one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").alias("nulls"), F.col("_total").alias("total_rows"),
                 safe_ratio(F.col(f"_n{i}"), F.col("_total")).alias("share"))
        for i, c in enumerate(df.columns)])))


def feed_null_report_job(spark: SparkSession, base: str) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return null_report(feed, FEED).unionByName(null_report(messages, MESSAGES))


def duplicate_report(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and surplus rows, distinct rows repeated, and the largest copy count."""
    copies = copies_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.sum("_copies").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_rows"), F.max("_copies").alias("max_copies"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
             "repeated_rows", "max_copies")


def feed_duplicate_report_job(spark: SparkSession, base: str) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return duplicate_report(feed, FEED).unionByName(duplicate_report(messages, MESSAGES))


def os_value_counts(feed: DataFrame) -> DataFrame:
    """Rows per canonical os with the raw spellings merged into it, and shares."""
    d = feed.where(F.col("os").isNotNull()).select(canonical_os("os").alias("os_c"), F.col("os").alias("raw"))
    counted = d.groupBy(F.col("os_c").alias("os")).agg(
        F.count_distinct("raw").alias("raw_variants"), F.count(F.lit(1)).alias("feed_rows"))
    total = counted.agg(F.sum("feed_rows").alias("_total"))
    return with_totals(counted, total).select(
        "os", "raw_variants", "feed_rows", safe_ratio("feed_rows", "_total").alias("share"))


def os_value_counts_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return os_value_counts(feed)


def time_of_day_micros(c: str = "time") -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(c).cast("date").cast("timestamp_ntz"), F.col(c))


def top_posts_in_time_window(feed: DataFrame, weekday: int, t1: dtime, t2: dtime, k: int = 10) -> DataFrame:
    """Top ``k`` posts by views per country on weekday ``weekday`` (Monday = 0),
    strictly between times of day ``t1`` and ``t2``; ties by smaller post_id."""
    def micros(t):
        return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond

    tod = time_of_day_micros()
    views = (distinct_rows(feed)
             .where(is_view() & (F.weekday("time") == weekday)
                    & (tod > F.lit(micros(t1))) & (tod < F.lit(micros(t2))))
             .groupBy("country", "post_id").agg(F.count(F.lit(1)).alias("views")))
    ranked = top_k_per_group(views, ["country"], [F.desc("views"), F.asc("post_id")], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "post_id", "views")


def top_posts_in_time_window_job(spark: SparkSession, base: str, weekday: int = 0,
                                 t1: dtime = dtime(7, 0), t2: dtime = dtime(11, 0), k: int = 10) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return top_posts_in_time_window(feed, weekday, t1, t2, k)


def country_views_top_with_other(feed: DataFrame, k: int = 5) -> DataFrame:
    """Views per os and country: the top ``k`` countries by name, the rest as 'other'."""
    views = (distinct_rows(feed).where(is_view())
             .groupBy(canonical_os("os").alias("os"), "country").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("os").orderBy(F.desc("views"), F.asc("country"))
    labelled = views.withColumn("country", F.when(F.row_number().over(w) <= k, F.col("country"))
                                .otherwise(F.lit("other")))
    summed = labelled.groupBy("os", "country").agg(F.sum("views").cast("long").alias("views"))
    per_os = F.sum("views").over(Window.partitionBy("os"))
    return summed.withColumn("share", safe_ratio(F.col("views"), per_os))


def country_views_top_with_other_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return country_views_top_with_other(feed)


def ctr_by_age_band(feed: DataFrame) -> DataFrame:
    """Users, views, likes and ctr per (age band, gender); nulls become 'unknown'."""
    d = distinct_rows(feed)
    band = threshold_category("age", AGE_EDGES, AGE_LABELS, null_label="unknown")
    out = d.groupBy(band.alias("age_band"), F.coalesce("gender", F.lit("unknown")).alias("gender")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    return out.withColumn("ctr", safe_ratio("likes", "views"))


def ctr_by_age_band_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return ctr_by_age_band(feed)


def user_ctr(feed: DataFrame) -> DataFrame:
    """Per user: views, likes, ctr, and the experiment group when it is unique."""
    d = distinct_rows(feed)
    return (d.groupBy("user_id").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
        F.min("exp_group").alias("exp_group"), F.count_distinct("exp_group").alias("_groups"))
        .withColumn("ctr", safe_ratio("likes", "views")))


def exp_group_ctr_ttest(feed: DataFrame, g1: int, g2: int, alpha: float = 0.05) -> DataFrame:
    """Welch test of per-user ctr between experiment groups ``g1`` and ``g2``.

    Users with no view, or seen in more than one group, are left out.
    """
    users = user_ctr(feed).where((F.col("views") >= 1) & (F.col("_groups") == 1))
    return welch_t_test(users, "ctr", F.col("exp_group"), g1, g2, alpha=alpha)


def exp_group_ctr_ttest_job(spark: SparkSession, base: str, g1: int = 1, g2: int = 2) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return exp_group_ctr_ttest(feed, g1, g2)


def user_first_source(feed: DataFrame) -> Column:
    """Aggregate giving the source of a user's earliest row (ties: smaller source)."""
    return F.min(F.struct("time", "source")).getField("source")


def user_lifespan(feed: DataFrame) -> DataFrame:
    """Per source: users, mean and median lifespan in days, mean active days."""
    users = feed.groupBy("user_id").agg(
        (F.datediff(F.to_date(F.max("time")), F.to_date(F.min("time"))) + 1).alias("lifespan"),
        F.count_distinct(F.to_date("time")).alias("active_days"),
        user_first_source(feed).alias("source"))
    summary = users.groupBy("source").agg(
        F.count(F.lit(1)).alias("users"), F.avg("lifespan").alias("mean_lifespan"),
        F.avg("active_days").alias("mean_active_days"))
    counts = users.groupBy("source", "lifespan").agg(F.count(F.lit(1)).alias("_w"))
    median = quantiles_from_counts(counts, ["source"], "lifespan", "_w", {"median_lifespan": 0.5})
    return summary.join(median, "source").select(
        "source", "users", "mean_lifespan", "median_lifespan", "mean_active_days")


def user_lifespan_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return user_lifespan(feed)


QUANTILES = {"q10": 0.10, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q90": 0.90}


def user_views_quantiles(feed: DataFrame) -> DataFrame:
    """Quantiles of views per (user, date, os) by os, exact via counts of counts."""
    d = distinct_rows(feed).withColumn("os", canonical_os("os"))
    per_day = d.groupBy("user_id", event_date(), "os").agg(F.count_if(is_view()).alias("v"))
    counts = per_day.groupBy("os", "v").agg(F.count(F.lit(1)).alias("_w"))
    q = quantiles_from_counts(counts, ["os"], "v", "_w", QUANTILES)
    stats = counts.groupBy("os").agg(
        F.sum("_w").cast("long").alias("n"),
        (F.sum(F.col("v") * F.col("_w")) / F.sum("_w")).cast("double").alias("mean"))
    return stats.join(q, "os").select("os", "n", *QUANTILES, "mean")


def user_views_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return user_views_quantiles(feed)


def views_likes_trend(feed: DataFrame) -> DataFrame:
    """Least-squares line of likes on views across users, per first source."""
    d = distinct_rows(feed)
    users = d.groupBy("user_id").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
        user_first_source(d).alias("source"))
    line = ols_line(users, "views", "likes", ["source"])
    return line.select("source", F.col("n").alias("users"), "slope", "intercept", "r2")


def views_likes_trend_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return views_likes_trend(feed)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, fixed by the seed and the row values alone.

    Rows are ordered by a seeded hash of all their values (then by the values, so
    ties are fixed too) and the first ``n`` taken: each task keeps its own ``n``
    smallest before the merge, so nothing but ``n`` rows per task moves.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(key, *[F.asc_nulls_first(c) for c in cols]).limit(n)


def feed_sample_rows_job(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return sample_rows(feed, n, seed)


def feed_dedupe(feed: DataFrame) -> DataFrame:
    """Distinct rows after os canonicalisation, with the event date added."""
    return distinct_rows(feed.withColumn("os", canonical_os("os"))).withColumn("event_date", F.to_date("time"))


def feed_dedupe_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean log partitioned by event date (a rerun replaces it) and reads it back.

    Rows are gathered by date first, in parts of even size, so each date has few files.
    """
    feed, _ = load_logs(spark, base)
    path = table_path(spark, f"feed_clean_{source_tag(base)}")
    feed_clean = feed_dedupe(feed).hint("rebalance", F.col("event_date"))
    feed_clean.write.mode("overwrite").partitionBy("event_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*feed.columns, F.col("event_date").cast("date").alias("event_date"))


PROFILE = ("os", "gender", "age", "source", "city", "country", "exp_group")


def latest_user_profile(feed: DataFrame) -> DataFrame:
    """Each user's attributes on their latest row, nulls included; of several, the smallest with nulls last.

    Time is compared first, the latest before the others, so one partial aggregation finds the row
    however many a user has.
    """
    rows = feed.withColumn("os", canonical_os("os"))
    before = F.timestamp_diff("MICROSECOND", F.col("time"), F.lit("1970-01-01").cast("timestamp_ntz"))
    ordered = [part for c in PROFILE for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    latest = rows.groupBy("user_id").agg(F.min(F.struct(before.alias("before"), "time", *ordered)).alias("row"))
    return latest.select("user_id", F.col("row.time").alias("last_seen"), *[f"row.{c}" for c in PROFILE])


def latest_user_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_user_profile(read_table(spark, base, "feed_actions").where("time is not null"))
