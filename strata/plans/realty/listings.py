"""Flat listings: missing areas imputed, implausible values removed, and mean prices by trait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import round_half_even, safe_ratio
from strata.operators.aggregate import with_totals
from strata.operators.profile import missing_patterns
from strata.sources.tables import read_table

#: Spellings of a locality and the name they stand for.
LOCALITIES = {"settlement Murvo": "Murvo", "settl. Murvo": "Murvo"}
CITY = "Port Velden"
CEILINGS = (2.5, 4.5)
MOST_AREA, MOST_PRICE, MOST_PER_METRE = 550, 200_000_000, 600
LEAST_LIVING_PERCENT = 30
#: Thousands per square metre: listings at or below this in the city, or from this on elsewhere, are errors.
LEAST_IN_CITY, MOST_ELSEWHERE = 40, 200


def imputed_areas(flats: DataFrame) -> DataFrame:
    """Derive missing living and kitchen areas from the total area and the usual ratio to it.

    The living area's ratio is a mean over all flats, the kitchen's over flats with as many rooms.
    """
    def ratio(part: str) -> F.Column:
        return F.avg(F.when(F.col(part) > 0, F.col("total_area") / F.col(part)))

    def imputed(part: str, typical: str) -> F.Column:
        missing = F.coalesce(F.col(part) == 0, F.lit(True))
        return F.when(missing, round_half_even(safe_ratio("total_area", typical), 1)).otherwise(F.col(part))

    by_rooms = flats.groupBy(F.col("rooms").alias("_rooms")).agg(ratio("kitchen_area").alias("_kitchen"))
    known = with_totals(flats, flats.agg(ratio("living_area").alias("_living")))
    return (known.join(by_rooms, F.col("rooms").eqNullSafe(F.col("_rooms")), "left")
            .withColumns({"living_area": imputed("living_area", "_living"),
                          "kitchen_area": imputed("kitchen_area", "_kitchen")})
            .drop("_rooms", "_kitchen", "_living"))


def flat_listings_clean(flats: DataFrame) -> DataFrame:
    """Plausible listings with corrected names and distances, one row each."""
    ceiling = F.col("ceiling_height")
    floor_class = (F.when(F.col("floor") == 1, "first").when(F.col("floor") == F.col("floors_total"), "last")
                   .otherwise("other"))
    clean = imputed_areas(flats).replace(LOCALITIES, subset=["locality_name"]).select(
        "listing_id", "first_day_exposition", "last_price", "total_area", "living_area", "kitchen_area", "rooms",
        F.when(ceiling.between(*CEILINGS), ceiling).alias("ceiling_height"), "locality_name",
        F.coalesce("town_distance", "city_centers_nearest").alias("city_centers_nearest"),
        F.coalesce("parks_nearest", "ponds_nearest").alias("parks_nearest"), floor_class.alias("floor_class"),
        round_half_even(safe_ratio("last_price", 1000 * F.col("total_area"))).alias("price_per_metre"))
    price, in_city = F.col("price_per_metre"), F.coalesce(F.col("locality_name") == CITY, F.lit(False))
    living = round_half_even(safe_ratio(100 * F.col("living_area"), "total_area"))
    return clean.where((F.col("total_area") < MOST_AREA) & (F.col("last_price") < MOST_PRICE)
                       & (price < MOST_PER_METRE) & (living > LEAST_LIVING_PERCENT)
                       & F.when(in_city, price > LEAST_IN_CITY).otherwise(price < MOST_ELSEWHERE))


def flat_listings_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return flat_listings_clean(read_table(spark, base, "flats"))


def realty_price_drivers_job(spark: SparkSession, base: str) -> DataFrame:
    """Listings and mean price per square metre, in thousands, by each value of every trait."""
    day = F.col("first_day_exposition")
    traits = {"year": F.year(day), "month": F.month(day), "weekday": F.weekday(day), "rooms": F.col("rooms"),
              "floor_class": F.col("floor_class"), "locality": F.col("locality_name"),
              "centre_km": F.round(F.col("city_centers_nearest") / 1000).cast("int")}
    long = flat_listings_clean_job(spark, base).select("price_per_metre", F.inline(F.array(*[
        F.struct(F.lit(name).alias("trait"), c.cast("string").alias("value")) for name, c in traits.items()])))
    return long.groupBy("trait", "value").agg(F.count("*").alias("flats"),
                                              F.avg("price_per_metre").alias("mean_price_per_metre"))


def flat_missing_patterns_job(spark: SparkSession, base: str) -> DataFrame:
    """Which columns of the raw listings are missing together, and in how many flats."""
    return missing_patterns(read_table(spark, base, "flats")).withColumnRenamed("rows", "flats")
