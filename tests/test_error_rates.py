"""The error rate model matches a reference EM implementation and beats majority voting. Noisy sites are synthetic."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leafline.models import error_rates
from leafline.models.error_rates import site_error_rates
from leafline.queries.landing import LandingZone
from tests import builders as build
from tests.compare import DuckDbReference, assert_same_rows

VERDICTS_SQL = """
    SELECT site_id, species_id, phenophase_id, date_trunc('week', observation_date)::DATE AS week_start,
        (avg(phenophase_status) > 0.5)::TINYINT AS verdict, floor(latitude) AS y, floor(longitude) AS x
    FROM clean_observations WHERE phenophase_status >= 0 GROUP BY ALL HAVING avg(phenophase_status) != 0.5"""


def reference_em(sql: DuckDbReference) -> pa.Table:
    rows = sql.query(VERDICTS_SQL, "clean_observations").to_pandas()
    rows["item"] = rows.groupby(
        ["species_id", "phenophase_id", "week_start", "y", "x"]
    ).ngroup()
    rows = rows[rows.duplicated("item", keep=False)]

    def estimate_error_rate(weight: pd.Series, is_error: pd.Series) -> pd.Series:
        errors, total = (
            values.groupby(rows.site_id).transform("sum")
            for values in (weight * is_error, weight)
        )
        return (1 + errors) / (2 + total)

    is_yes = rows.verdict == 1
    p_yes = rows.verdict.groupby(rows.item).transform("mean")
    prev_p_yes = 9
    while (p_yes - prev_p_yes).abs().max() > 1e-6:
        prior = (1 + p_yes.groupby(rows.item).first().sum()) / (2 + rows.item.nunique())
        false_yes = estimate_error_rate(1 - p_yes, is_yes)
        false_no = estimate_error_rate(p_yes, ~is_yes)
        joint_yes = prior * (1 - false_no).where(is_yes, false_no).groupby(
            rows.item
        ).transform("prod")
        joint_no = (1 - prior) * false_yes.where(is_yes, 1 - false_yes).groupby(
            rows.item
        ).transform("prod")
        p_yes, prev_p_yes = joint_yes / (joint_yes + joint_no), p_yes
    result = rows.drop(columns=["y", "x", "item"]).assign(
        p_yes=p_yes, false_yes_rate=false_yes, false_no_rate=false_no
    )
    return pa.Table.from_pandas(result, preserve_index=False)


def test_sharded_em_matches_reference_and_recovers_injected_error_rates(
    spark, monkeypatch
):
    monkeypatch.setattr(error_rates, "SPARE_ROUNDS", 4)
    rng = np.random.default_rng(0)
    false_yes, false_no = np.array(
        [[0.02, 0.02, 0.02, 0.6, 0.6, 0.5, 0.4], [0.02, 0.02, 0.02, 0.1, 0.3, 0.4, 0.4]]
    )
    truth = rng.random((1200, 1)) < 0.4
    reported = truth ^ (rng.random((1200, 7)) < np.where(truth, false_no, false_yes))
    weeks = [date(2000, 1, 3) + timedelta(weeks=week) for week in range(1200)]
    reports = [
        (site, 3, 371, weeks[k], int(is_yes), 40.5 + k % 2, -105.0)
        for (k, site), is_yes in np.ndenumerate(reported)
    ]
    base_schema = "site_id INT, species_id BIGINT, phenophase_id BIGINT, observation_date DATE, phenophase_status TINYINT"
    observations = spark.createDataFrame(
        reports, f"{base_schema}, latitude FLOAT, longitude FLOAT"
    )

    result = site_error_rates(observations, shard_verdicts=2500).toArrow()
    assert_same_rows(
        result,
        reference_em(DuckDbReference(clean_observations=observations.toArrow())),
        tolerance=2e-5,
    )
    rows = result.to_pandas()
    rates = (
        rows[["site_id", "false_yes_rate", "false_no_rate"]]
        .drop_duplicates()
        .sort_values("site_id")
    )
    empirical_rates = np.array(
        [
            reported[~truth.ravel()].mean(axis=0),
            1 - reported[truth.ravel()].mean(axis=0),
        ]
    )
    assert rates.to_numpy()[:, 1:].T == pytest.approx(empirical_rates, abs=0.02)
    n_misclassified = (
        (rows.groupby("week_start").p_yes.first() > 0.5) != truth.ravel()
    ).sum()
    assert 5 * n_misclassified < ((reported.mean(axis=1) > 0.5) != truth.ravel()).sum()


def test_single_site_returns_no_rows(spark, tmp_path):
    landing = LandingZone(
        spark,
        build.write_landing_tables(tmp_path, observation_records=[build.make_record()]),
    )
    assert site_error_rates(landing.observations()).collect() == []


def test_converged_shard_skips_updates_until_other_shards_change_its_rates():
    rng = np.random.default_rng(0)
    reported = (rng.random((300, 1)) < 0.4) ^ (rng.random((300, 5)) < 0.1)
    items, sites = np.indices(reported.shape).reshape(2, -1)
    verdicts = pa.table(
        {"item": items, "site_id": sites, "verdict": reported.ravel().astype(np.int8)}
    )
    # The counts that other shards contribute to the prior change after 500 rounds.
    other_counts = [0.0, 600.0, 0.0, 400.0] * 500 + [0.0, 100.0, 0.0, 900.0]
    shard = error_rates._Shard(
        verdicts,
        pa.table({"site_id": [-1], "own": [[0.0] * 4], "total": [other_counts]}),
        1000,
    )
    with_skips, no_skips = (
        [p_yes for _, _, p_yes, _ in shard.rounds(False, tolerance)]
        for tolerance in (1e-11, -1)
    )
    assert len(set(map(id, with_skips))) < 100 and len(set(map(id, no_skips))) == 1000
    assert (
        np.abs(np.array(with_skips) - no_skips).max() < 1e-10
        and np.abs(with_skips[499] - with_skips[-1]).max() > 0.01
    )
