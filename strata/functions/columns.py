"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they run in the JVM under code generation;
none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical labels of the two mobile platforms in the event logs.
CANONICAL_OS = ("Android", "iOS")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_os(c: str | Column = "os") -> Column:
    """Trim and match case-insensitively to 'Android' or 'iOS'; other values stay trimmed."""
    trimmed = F.trim(col_(c))
    lowered = F.lower(trimmed)
    out = trimmed
    for label in CANONICAL_OS:
        out = F.when(lowered == label.lower(), F.lit(label)).otherwise(out)
    return out


def canonical_code(c: str | Column) -> Column:
    """Trim and upper-case a code such as a currency route or customer type."""
    return F.upper(F.trim(col_(c)))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places, on the decimal value as written.

    ``bround`` works on the decimal representation, so 2.675 rounds to 2.68 the way
    it reads, while 0.125 rounds to 0.12.
    """
    return F.bround(col_(c).cast("double"), digits)


def pct_gap(actual: str | Column, reference: str | Column, digits: int = 2) -> Column:
    """``round(100 * (actual - reference) / reference, digits)``; null for a 0 or null divisor."""
    ref = col_(reference)
    gap = F.try_divide((col_(actual) - ref) * 100.0, F.when(ref != 0, ref))
    return round_half_even(gap, digits)


def within_tolerance_flag(quote: str | Column, actual: str | Column, tol: float = 0.2) -> Column:
    """0 when ``(1 - tol) * actual <= quote <= (1 + tol) * actual``, else 1; a null quote gives 1."""
    q, a = col_(quote), col_(actual)
    ok = (q >= a * (1.0 - tol)) & (q <= a * (1.0 + tol))
    return F.when(ok, F.lit(0)).otherwise(F.lit(1))


def threshold_category(c: str | Column, edges: Sequence[float], labels: Sequence[str],
                       null_label: str | None = None) -> Column:
    """The label of the first edge the value is below, else the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    x = col_(c)
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        out = F.when(x < F.lit(edge), F.lit(label)).otherwise(out)
    if null_label is not None:
        out = F.when(x.isNull(), F.lit(null_label)).otherwise(out)
    return out


def right_closed_bin(c: str | Column, width: float, start: float = 0.0) -> Column:
    """Bins ``(start + (b-1)w, start + bw]`` numbered from 1; the start value falls in bin 1."""
    b = F.ceil((col_(c) - F.lit(start)) / F.lit(width))
    return F.greatest(F.lit(1).cast("long"), b)


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds with fractions between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(1_000_000.0)


def floor_time(c: str | Column, width: str) -> Column:
    """Start of the tumbling window of ``width`` (e.g. '15 minutes', '1 hour') holding the value."""
    return F.window(col_(c), width).start


def day_start(d) -> Column:
    """A date literal or column as the timestamp without time zone at its midnight."""
    return F.to_timestamp_ntz(F.lit(str(d)) if not isinstance(d, Column) else d.cast("string"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def is_missing(field: T.StructField) -> Column:
    """Whether a column has no value: null, or NaN where it is a floating-point number."""
    c = F.col(f"`{field.name}`")
    return c.isNull() | F.isnan(c) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else c.isNull()


def row_statistics(columns: Sequence[str]) -> dict[str, Column]:
    """Count, sum, extremes and span over the numeric values that one row has in several columns.

    Null and NaN are skipped. Without any value the sum is 0 and the extremes and the span are null.
    """
    given = F.filter(F.array(*[F.col(c).cast("double") for c in columns]), lambda x: x.isNotNull() & ~F.isnan(x))
    lowest, highest = F.array_min(given), F.array_max(given)
    return {"readings": F.size(given), "total": F.aggregate(given, F.lit(0.0), lambda total, x: total + x),
            "lowest": lowest, "highest": highest, "span": highest - lowest}


def grid_cell(c: str | Column, width: int, cells: int) -> Column:
    """Lower end of the cell that holds a value: ``cells`` cells of ``width`` from 0 on, the last one closed above.

    Null for a null or NaN value and for one outside the grid.
    """
    x = col_(c).cast("double")
    return F.when((x >= 0) & (x <= width * cells), F.least(F.floor(x / width), F.lit(cells - 1)) * width).cast("int")
