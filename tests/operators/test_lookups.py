"""Tests that lookups are broadcast only if measured to be small, with the same result either way."""

import pytest

from lotline.operators import lookups
from tests.support import to_multiset, configured, get_physical_plan, table


@pytest.mark.parametrize(
    ("note", "join"), [("x", "BroadcastHashJoin"), ("x" * 2_000, "SortMerge")]
)
def test_join_strategy_depends_on_in_memory_size(spark, monkeypatch, note, join):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1_000)
    df = table(spark, "key long", [(1,), (1,), (2,), (None,)])
    lookup_df = table(
        spark, "key long, notes array<string>", [(1, [note, None]), (None, None)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookups.lookup_join(df, lookup_df, ["key"], "left")
        assert join in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        [*[(1, [note, None])] * 2, (2, None), (None, None)]
    )
