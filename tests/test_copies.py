"""Where copies of rows are grouped."""

import pytest

from strata.operators.clean import distinct_rows
from strata.plans.product.segments import duplicate_report


@pytest.mark.parametrize("grouped", [distinct_rows, lambda rows: duplicate_report(rows, "made_up")])
def test_rows_are_grouped_only_after_equal_ones_are_together(spark, capsys, grouped):
    rows = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (None, None, None), (None, None, None), (2, "b", -0.0), (2, "b", 0.0)],
                                 "n int, s string, x double")
    out = grouped(rows)
    out.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("keys=[n#") < plan.rindex("Exchange hashpartitioning(n#")
    assert plan.count("Exchange hashpartitioning") == 1
    found = out.collect()
    assert len(found) == 3 or (found[0]["distinct_rows"], found[0]["repeated_rows"], found[0]["max_copies"]) == (3, 3, 2)
