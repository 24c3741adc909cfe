"""Test change point detection against an exhaustive search. The feed failures are synthetic."""

import itertools
import math
import random
from datetime import date, datetime, timedelta
from functools import cache

import numpy as np

from leafline.models.change_points import feed_change_points, find_segment_bounds
from leafline.sources.tables import read_table
from tests import builders as build
from tests.compare import collect_sorted_rows


def period_cost(series: list[tuple[int, int]], start: int, end: int) -> float:
    n, k = map(sum, zip(*series[start:end]))
    return math.log(len(series)) - sum(
        count * math.log(count / n) for count in (k, n - k) if count
    )


def select_best_segmentation(
    candidates: list[tuple[float, list[int]]],
) -> tuple[float, list[int]]:
    min_cost = min(candidates)[0]
    return (
        min_cost,
        min(
            (len(bounds), bounds)
            for cost, bounds in candidates
            if cost <= min_cost + 1e-9
        )[1],
    )


def segment_brute_force(series: list[tuple[int, int]]) -> list[int]:
    n_days = len(series)
    segmentations = (
        [0, *splits, n_days]
        for n_splits in range(n_days)
        for splits in itertools.combinations(range(1, n_days), n_splits)
    )
    candidates = [
        (sum(period_cost(series, *span) for span in itertools.pairwise(bounds)), bounds)
        for bounds in segmentations
    ]
    return select_best_segmentation(candidates)[1]


def segment_without_pruning(series: list[tuple[int, int]]) -> list[int]:
    @cache
    def segment_suffix(start: int) -> tuple[float, list[int]]:
        ends = range(len(series), start, -1)
        candidates = [
            (
                period_cost(series, start, end) + segment_suffix(end)[0],
                [start, *segment_suffix(end)[1]],
            )
            for end in ends
        ]
        return select_best_segmentation(candidates or [(0, [start])])

    return segment_suffix(0)[1]


def random_series(rng: random.Random, n_days: int) -> list[tuple[int, int]]:
    rate, series = 0, []
    for n in rng.choices([1, 2, 2, 4, 30], k=n_days):
        rate = rng.choice([0, 0.1, 0.5, 1]) if rng.random() < 0.3 else rate
        series.append((n, sum(rng.random() < rate for _ in range(n))))
    return series


def test_matches_brute_force_on_short_series_and_ties():
    rng = random.Random(0)
    halves = [random_series(rng, rng.randint(1, 4)) for _ in range(300)]
    mirrored = [half + half[-2::-1] for half in halves]
    for series in [
        *halves,
        *mirrored,
        *(random_series(rng, 9) for _ in range(50)),
        [(4, 0), (2, 1), (4, 4)],
    ]:
        assert find_segment_bounds(*np.array(series).T) == segment_brute_force(
            series
        ), series


def test_matches_unpruned_search_on_long_series():
    for series in (random_series(random.Random(seed), 150) for seed in range(4)):
        assert find_segment_bounds(*np.array(series).T) == segment_without_pruning(
            series
        )


def test_detects_feed_failure_and_recovery(spark):
    records = [
        build.make_record(
            k,
            landed_at=datetime(2023, 1, 1) + timedelta(k // 10),
            latitude="n/a" if 40 <= k < 60 else 40,
        )
        for k in range(100)
    ]
    periods = feed_change_points(build.make_df(spark, "observation_records", records))
    assert collect_sorted_rows(
        periods.filter("rule = 4"), "start_date", "end_date", "rate", "previous_rate"
    ) == [
        (date(2023, 1, 1), date(2023, 1, 4), 0, None),
        (date(2023, 1, 5), date(2023, 1, 6), 1, 0),
        (date(2023, 1, 7), date(2023, 1, 10), 0, 1),
    ]
    assert periods.count() == 11
    assert feed_change_points(build.make_df(spark, "observation_records", [])).isEmpty()
