"""Missing values, lookups, grids and order on small rows."""

from strata.functions.columns import grid_cell, row_statistics
from strata.operators.clean import last_entries, patched
from strata.operators.ordered import with_previous
from strata.operators.profile import missing_patterns

NAN = float("nan")


def test_missing_patterns(spark):
    rows = [(1, None, 1.0), (2, None, 1.0), (3, "", NAN), (4, None, None), (5, "x", 0.0)]
    found = missing_patterns(spark.createDataFrame(rows, "id int, `a b` string, c double")).collect()
    assert {tuple(r) for r in found} == {("a b", 1, 2, 0.4), ("c", 1, 1, 0.2), ("a b,c", 2, 1, 0.2), ("", 0, 1, 0.2)}
    assert missing_patterns(spark.createDataFrame([], "id int")).collect() == []


def test_last_entry_of_a_repeated_key_overwrites(spark):
    lookup = spark.createDataFrame([("a", 1, 1990), ("a", 3, 1992), ("a", 2, 1991), ("a", 4, None), (None, 5, 1980)],
                                   "name string, id int, year int")
    rows = spark.createDataFrame([(1, "a", 2000), (2, "a", None), (3, "lacking", 2001), (4, None, 2002)], "id int, name string, year int")
    found = patched(rows, last_entries(lookup, "name", "year", "id"), "name", "year", "old").collect()
    assert sorted((r["id"], r["old"], r["year"], r["year_patch"]) for r in found) == [
        (1, 2000, 1992, 1992), (2, None, 1992, 1992), (3, 2001, 2001, None), (4, 2002, 2002, None)]


def test_row_statistics(spark):
    df = spark.createDataFrame([(1.5, None, -2.0), (NAN, None, None), (0.0, NAN, 3.0)], "a double, b double, c double")
    found = [tuple(r) for r in df.select(*[c.alias(n) for n, c in row_statistics(["a", "b", "c"]).items()]).collect()]
    assert found == [(2, -0.5, -2.0, 1.5, 3.5), (0, 0.0, None, None, None), (2, 3.0, 0.0, 3.0, 3.0)]


def test_borders_belong_to_the_higher_cell_but_the_last(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 9.9, 10.0, 90.0, 100.0, 100.1, -1.0, NAN, None)], "x double")
    assert [r[0] for r in df.select(grid_cell("x", 10, 10)).collect()] == [0, 0, 10, 90, 90, None, None, None, None]


def test_neighbours_meet_across_ranges(spark):
    """Every swapped pair is seen, also where one range ends and the next begins."""
    values = list(range(0, 3000, 3))
    for i in range(50, 1000, 100):
        values[i - 1], values[i] = values[i], values[i - 1]
    df = spark.createDataFrame([(7 * i, v) for i, v in enumerate(values)], "i int, v int").repartition(6)
    found = {r["i"] // 7: r["previous_v"] for r in with_previous(df, "i", ["v"]).collect()}
    assert found == {i: values[i - 1] if i else None for i in range(1000)}
    assert with_previous(df.limit(0), "i", ["v"]).collect() == []
