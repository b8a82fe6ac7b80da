"""Delimited-text and spreadsheet-export readers with declared schemas.

Types are never inferred: every file is read against the schema the caller states.
With ``enforceSchema`` off, Spark compares each file's header with the schema's
column names and fails the read on a mismatch, so a reordered or renamed export is
rejected instead of being loaded into the wrong columns. ``FAILFAST`` turns any value
that does not parse into an error as well.

Spreadsheet exports often carry title lines above the header and pad names and
values with spaces. :func:`read_sheet_export` reads every cell as text, finds the
header row by its trimmed names, and keeps the rows whose cells parse as the
declared types. All other filled lines are returned with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   date_format: str = DATE_FORMAT) -> DataFrame:
    """Read CSV files with a header row, checked against ``schema``."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("dateFormat", date_format).option("nullValue", "")
            .csv(path))


def write_delimited(df: DataFrame, path: str, date_format: str = DATE_FORMAT) -> None:
    """Write CSV parts with a header, quoting where needed."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("dateFormat", date_format).option("nullValue", "").csv(path))


class HeaderNotFound(ValueError):
    """Raised when no row of a sheet export carries the expected column names."""


def read_sheet_export(spark: SparkSession, path: str, schema: T.StructType,
                      sep: str = ",") -> tuple[DataFrame, DataFrame, dict]:
    """Typed rows of a sheet export whose header may sit below title lines.

    Returns the typed rows, the rejected lines as ``(cells, reason)``, and a small report
    with the number of header rows, rows, rejected and blank lines. A line is rejected if a
    filled cell does not parse or a required one is empty; titles and notes end up there too.
    """
    names = [f.name for f in schema.fields]
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = (spark.read.schema(raw_schema).option("header", False).option("mode", "PERMISSIVE")
           .option("sep", sep).option("quote", '"').option("escape", '"').csv(path))
    cells = [F.nullif(F.trim(F.col(f"_c{i}")), F.lit("")) for i in range(len(names))]
    faults = []
    for cell, f in zip(cells, schema.fields):
        unread = cell.isNotNull() & cell.try_cast(f.dataType).isNull()
        faults.append(F.when(unread, F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), cell)))
        if not f.nullable:
            faults.append(F.when(cell.isNull(), F.lit(f"{f.name} is missing")))
    header = F.transform(F.array(*cells), F.lower) == F.array(*[F.lit(n.lower()) for n in names])
    kind = (F.when(F.coalesce(*cells).isNull(), "blank").when(header, "header")
            .when(F.concat_ws("; ", *faults) != "", "rejected").otherwise("row"))
    counts = {r["kind"]: r["count"] for r in raw.groupBy(kind.alias("kind")).count().collect()}
    if "header" not in counts:
        raise HeaderNotFound(f"no row of {path} holds the columns {names}")
    report = {"header_rows": counts["header"], "rows": counts.get("row", 0),
              "rejected": counts.get("rejected", 0), "blank": counts.get("blank", 0)}
    rows = raw.where(kind == "row").select(*[c.try_cast(f.dataType).alias(f.name)
                                             for c, f in zip(cells, schema.fields)])
    rejected = raw.where(kind == "rejected").select(F.array(*cells).alias("cells"),
                                                    F.concat_ws("; ", *faults).alias("reason"))
    return rows, rejected, report
