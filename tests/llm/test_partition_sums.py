"""Tests for summing vectors across partitions with different fan-in values."""

import numpy as np
import pytest

from ridetrace.llm.tasks import sum_over_partitions


@pytest.mark.parametrize(("rows", "fan_in"), [(50_000, 3), (50_000, 1024), (0, 3)])
def test_sum_is_independent_of_fan_in(spark, rows, fan_in):
    size = 20_000

    def count_remainders(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % size, minlength=size)
            for batch in batches
        )

    total = sum_over_partitions(
        spark.range(0, rows, 1, 7), count_remainders, size, fan_in
    )
    assert np.array_equal(total, np.bincount(np.arange(rows) % size, minlength=size))
