"""Long key lists of a merge stay out of the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans.maintenance import having_keys, written_keys


def test_only_short_key_lists_are_broadcast(spark):
    hinted = lambda n: "ResolvedHint" in written_keys(spark.range(n))._jdf.queryExecution().analyzed().toString()
    assert hinted(1_000)
    assert not hinted(600_000)


@pytest.mark.parametrize("how, left", [("left_semi", [1, 2]), ("left_anti", [0, 3])])
def test_keys_are_broadcast_only_if_marked(spark, how, left):
    keys = spark.range(1, 3)
    for marked in (True, False):
        found = having_keys(spark.range(4), F.broadcast(keys) if marked else keys, how)
        assert ("BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()) == marked
        assert sorted(r.id for r in found.collect()) == left
