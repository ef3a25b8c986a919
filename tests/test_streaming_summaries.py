"""The merge-and-reduce tree of weighted summaries. All points are made up."""

from __future__ import annotations

from lodestar.sources.tables import stored
from lodestar.streaming.jobs import merged_summaries

ROW = "seq long, point_id long, features array<double>, weight long"


def test_levels_count_like_binary_digits_and_weights_keep_their_sum(spark):
    state = None
    for batch in range(5):
        rows = [(batch * 100 + i, batch * 1000 + i, [float(i), float(batch)], 3) for i in range(4)]
        state = stored(merged_summaries(state, spark.createDataFrame(rows, ROW), 4))
        found = state.collect()
        assert {r.level for r in found} == {d for d in range(3) if (batch + 1) >> d & 1}
        assert sum(r.weight for r in found) == 12 * (batch + 1)
        assert all(r.point_id == r.seq // 100 * 1000 + r.seq % 100 for r in found)
        assert len(found) <= 4 * (batch + 1).bit_count()
