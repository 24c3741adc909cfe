"""Phenophase episodes are computed per plant and year with a single shuffle."""

import re
from datetime import date, timedelta
from itertools import product

from leafline.operators.phenology import find_phenophase_episodes
from tests.compare import collect_sorted_rows
from tests.effort import get_query_plan

STATUSES = {"y": [1], "n": [0], "b": [0, 1, 1]}


def test_finds_episodes_in_all_five_day_sequences_without_window(spark):
    days = [date(2020, 3, 1) + timedelta(3 * k) for k in range(5)]
    reports, expected = [], []
    for plant, sequence in enumerate(map("".join, product(STATUSES, repeat=len(days)))):
        reports += [
            (3, 371, plant, day, status)
            for day, code in zip(days, sequence)
            for status in STATUSES[code]
        ]
        spans = (run.span() for run in re.finditer("[yb]+", sequence))
        expected += [
            (3, 371, plant, days[start], days[end - 1], end - start, [*days, None][end])
            for start, end in spans
        ]
    plant = "species_id BIGINT, phenophase_id BIGINT, individual_id INT"
    observations = spark.createDataFrame(
        reports, f"{plant}, observation_date DATE, phenophase_status TINYINT"
    )
    plan = get_query_plan(find_phenophase_episodes(observations))
    assert collect_sorted_rows(find_phenophase_episodes(observations)) == expected
    assert plan.count("Exchange") == 1 and "Window" not in plan
