"""Load customer and transaction sheet exports into typed tables.

The sheets come from a spreadsheet tool: a title and notes above the header, names
and values padded with spaces. Each is read against its declared schema (see
:func:`strata.sources.delimited.read_sheet_export`), the typed rows are written as
Parquet, rejected lines with their reasons beside them, and the job reports per sheet how
many there are of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import sinks
from strata.sources.delimited import read_sheet_export
from strata.sources.tables import SCHEMAS
from strata.session import table_path

REQUIRED = {"account_holders": ["customer_id"], "transfers": ["transaction_id", "customer_id"]}


def sheet_schema(name: str) -> T.StructType:
    """The table's schema with its identifying columns marked required."""
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in REQUIRED[name])
                         for f in SCHEMAS[name].fields])


def load_holder_sheets(spark: SparkSession, paths: dict[str, str], out_prefix: str) -> DataFrame:
    report = []
    for name in ("account_holders", "transfers"):
        rows, rejected, counts = read_sheet_export(spark, paths[name], sheet_schema(name))
        sinks.write_table(rows, table_path(spark, f"{out_prefix}/{name}"))
        sinks.write_table(rejected, table_path(spark, f"{out_prefix}/{name}_rejected"))
        report.append((name, *(counts[k] for k in ("header_rows", "rows", "rejected", "blank"))))
    return spark.createDataFrame(report, "table_name string, header_rows long, rows_loaded long, "
                                         "rows_rejected long, blank_lines long")
