import math
from collections import Counter

import numpy as np
import pytest

from footfall.operators.distribution import quantile, value_distribution
from tests.support import assert_same_rows, make_df

QUANTILE_PROBABILITIES = (0, 0.05, 1 / 3, 0.5, 0.9, 1)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    return {
        "spread": rng.normal(size=901).tolist(),
        "tied": [0.0] * 500 + rng.integers(-3, 9, 300).astype(float).tolist(),
        "single": [7.0],
        None: [1.0, 2.0],
    }


@pytest.fixture
def distribution(spark, groups, as_if_large):
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    return value_distribution(
        make_df(spark, rows, "name string, value double"), ["name"]
    )


def test_ranks_are_contiguous_across_range_partitions(distribution, groups):
    expected = [
        (
            name,
            value,
            count,
            sum(other < value for other in values),
            len(values),
            rank,
            len(set(values)),
        )
        for name, values in groups.items()
        for rank, (value, count) in enumerate(sorted(Counter(values).items()), start=1)
    ]
    assert_same_rows(distribution, expected)


def test_quantile_interpolation_matches_numpy(distribution, groups):
    quantiles_df = distribution.groupBy("name").agg(
        *[
            quantile(probability).alias(f"q{i}")
            for i, probability in enumerate(QUANTILE_PROBABILITIES)
        ]
    )
    assert_same_rows(
        quantiles_df,
        [
            (name, *np.quantile(values, QUANTILE_PROBABILITIES))
            for name, values in groups.items()
        ],
    )
