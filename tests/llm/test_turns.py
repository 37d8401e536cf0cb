"""Test that salting splits skewed groups without dropping rows."""

from __future__ import annotations

import pyarrow as pa

from tests.support import assert_rows_equal
from tillworks.llm.turns import salted_cogroup


def test_salted_cogroup_splits_hot_key_and_replicates_right_side(spark):
    def count_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"visitors": [len(left)], "hosts": [len(right)]})

    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id % 100) AS key")
    cogrouped = salted_cogroup(
        skewed_df, spark.range(200).toDF("key"), "key", "id", per_turn=100
    )
    sizes_df = cogrouped.applyInArrow(count_rows, "visitors long, hosts long")
    summary_df = sizes_df.selectExpr(
        "sum(visitors)", "max(visitors) < 150", "every(hosts = 1)"
    )
    assert_rows_equal(summary_df, [(6000, True, True)])
