import collections

import numpy as np
import pytest
from blotter.operators.sampling import bootstrap_draws

MIXES, PENALTIES, RESAMPLES = [0.0, 0.3, 1.0], [0.06, 0.08, 0.1], 2


@pytest.mark.parametrize("n", [0, 1, 20, 3000])
def test_resamples_are_n_draws_with_replacement(spark, n):
    rows = [r["draws"] for r in bootstrap_draws(spark.range(n).repartition(3), ["id"], 5, 10).collect()]
    assert len(rows) == n and all(sum(column) == n for column in zip(*rows))
    if n == 3000:
        found = collections.Counter(x for row in rows for x in row)
        for k, share in enumerate((0.368, 0.368, 0.184, 0.061)):
            assert abs(found[k] / 30_000 - share) < 0.015
        one, other = (sorted(map(tuple, bootstrap_draws(spark.range(n).repartition(p), ["id"], 5, 10).collect())) for p in (1, 9))
        assert one == other
