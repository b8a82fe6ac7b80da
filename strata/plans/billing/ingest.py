"""Load the usage exports (calls, messages, sessions) from delimited text.

Each export is read with its declared schema and its header checked against it; the
leftover export index ``unnamed_0`` is dropped. The typed tables are written as
Parquet, and the job returns all usage rows in one long shape for reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import sinks
from strata.sources.delimited import read_delimited
from strata.sources.tables import SCHEMAS
from strata.session import table_path

USAGE_TABLES = {"calls": ("call_date", "duration"), "messages": ("message_date", None),
                "sessions": ("session_date", "mb_used")}
LEFTOVER_COLUMNS = ["unnamed_0"]


def load_usage_exports(spark: SparkSession, paths: dict[str, str], out_prefix: str) -> DataFrame:
    """Read, type-check and store each export; return (table_name, id, user_id, event_date, amount)."""
    parts = []
    for name, (date_col, amount_col) in USAGE_TABLES.items():
        typed = read_delimited(spark, paths[name], SCHEMAS[name]).drop(*LEFTOVER_COLUMNS)
        target = table_path(spark, f"{out_prefix}/{name}")
        sinks.write_table(typed, target)
        stored = spark.read.parquet(target)
        amount = F.col(amount_col).cast("double") if amount_col else F.lit(None).cast("double")
        parts.append(stored.select(F.lit(name).alias("table_name"), "id", "user_id",
                                   F.col(date_col).alias("event_date"), amount.alias("amount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
