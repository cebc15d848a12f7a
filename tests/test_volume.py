import random
from datetime import timedelta

import pandas as pd
import pytest

from footfall.operators.volume import add_rolling_bands, build_volume_series
from tests.support import assert_same_rows, timestamp_at, make_df, collect_sorted_rows


def make_daily_counts_df(spark, counts):
    return make_df(
        spark,
        [(timestamp_at(days=day), n) for day, n in enumerate(counts)],
        "bucket timestamp_ntz, events bigint",
    )


def collect_anomalies(bands):
    return collect_sorted_rows(bands.where("is_anomaly"), "events", "deviation")


@pytest.mark.parametrize(
    ("grain", "frequency"),
    [
        ("hour", "h"),
        ("day", "D"),
        ("week", "W"),
        ("month", "ME"),
        ("quarter", "QE"),
        ("year", "YE"),
        (timedelta(hours=6), "6h"),
    ],
)
def test_buckets_match_pandas(spark, grain, frequency):
    rng = random.Random(1)
    timestamps = [
        timestamp_at(minutes=rng.randrange(-90_000, 600_000)) for _ in range(300)
    ] + [timestamp_at(), timestamp_at(microseconds=-1)]
    expected = pd.Series(1, index=timestamps).resample(frequency).size()
    series = build_volume_series(
        make_df(spark, [(1, "view", ts) for ts in timestamps]), grain
    )
    assert collect_sorted_rows(series) == list(expected.items())


def test_unknown_grain_raises(spark):
    with pytest.raises(ValueError, match="fortnight"):
        build_volume_series(make_df(spark, []), "fortnight")


@pytest.mark.parametrize("include_current", [True, False])
def test_bands_match_pandas(spark, include_current):
    counts = pd.Series(random.Random(2).choices(range(50), k=30))
    window = counts.shift(0 if include_current else 1).rolling(4)
    expected = pd.DataFrame(
        {
            "events": counts,
            "low": window.mean() - 1.5 * window.std(),
            "high": window.mean() + 1.5 * window.std(),
        }
    )
    expected["outside"] = (counts < expected.low) | (counts > expected.high)
    bands = add_rolling_bands(
        make_daily_counts_df(spark, counts),
        size=4,
        sigmas=1.5,
        include_current=include_current,
    )
    assert_same_rows(
        bands.select("events", "lower_bound", "upper_bound", "is_anomaly"),
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


def test_spike_is_detected_only_when_window_excludes_current_bucket(spark):
    series = make_daily_counts_df(spark, [10, 11, 9, 10, 11, 9, 10, 1000])
    assert collect_anomalies(add_rolling_bands(series)) == []
    assert collect_anomalies(add_rolling_bands(series, include_current=False)) == [
        (1000, pytest.approx(990 / (2 / 3) ** 0.5))
    ]


@pytest.mark.parametrize("scale", [1, 10**12 + 1])
def test_count_equal_to_upper_bound_is_not_an_anomaly(spark, scale):
    baseline_counts = [scale * n for n in (9, 11, 9, 11, 9, 11, 10)]
    assert (
        collect_anomalies(
            add_rolling_bands(
                make_daily_counts_df(spark, [*baseline_counts, 13 * scale]),
                include_current=False,
            )
        )
        == []
    )
    assert (
        len(
            collect_anomalies(
                add_rolling_bands(
                    make_daily_counts_df(spark, [*baseline_counts, 13 * scale + 1]),
                    include_current=False,
                )
            )
        )
        == 1
    )


def test_any_change_after_zero_variance_window_is_an_anomaly(spark):
    assert collect_anomalies(
        add_rolling_bands(
            make_daily_counts_df(spark, [5] * 8 + [4]), include_current=False
        )
    ) == [(4, None)]
