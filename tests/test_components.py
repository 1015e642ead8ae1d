"""Tests for connected components on long chains."""

from tallyweir.operators.components import connected_components
from tests.compare import rows


def test_long_chain_does_not_inflate_plan_size_estimate(spark):
    components_df = connected_components(
        spark.range(600).selectExpr("id", "id + 1 AS next")
    )
    assert rows(components_df) == [(node, 0) for node in range(601)]
    estimated_bytes = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(estimated_bytes)) < 1 << 30
