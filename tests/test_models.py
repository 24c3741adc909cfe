"""Models converge to their optimum and beat simple baselines on held-out data, without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, median

from leafline.functions.geometry import KM_PER_DEGREE, ROW_STRIDE, cell_centre
from leafline.models import censoring, climate, kriging, status
from leafline.operators.phenology import plant_onsets
from leafline.plans import training
from leafline.queries import models
from leafline.queries.landing import LandingZone
from leafline.schemas import OBSERVATION_KEY, SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize
from leafline.storage.table import Table
from tests.builders import cell_centres
from tests.compare import assert_same_rows, collect_sorted_rows

USABLE_OBSERVATIONS_SQL = (
    "FROM observation_weather WHERE phenophase_status >= 0 AND gdd_sum IS NOT NULL"
)
ONSETS_ON_LAND_SQL = "FROM placed_onsets JOIN (SELECT DISTINCT i, j, lat, lon FROM weather_days) USING (i, j)"


@pytest.fixture(scope="module")
def odd_days(spark, odd_dir):
    landing = LandingZone(spark, odd_dir)
    return status.build_labelled_days(landing.observations(), landing.weather())


def _auc(predictions: pd.DataFrame) -> float:
    is_yes = predictions.phenophase_status == 1
    return (predictions.p_yes.rank()[is_yes].mean() - (is_yes.sum() + 1) / 2) / (
        ~is_yes
    ).sum()


def _mse(predictions: pd.DataFrame, p_yes) -> float:
    return ((predictions.phenophase_status - p_yes) ** 2).mean()


def _flip_labels(df, condition: str):
    return df.withColumn(
        "phenophase_status",
        expr(f"IF({condition}, 1 - phenophase_status, phenophase_status)"),
    )


def test_held_out_labels_do_not_leak_into_predictions(odd_days, tmp_path):
    def predict_test_year(df):
        return training.predict_status(df, str(tmp_path), 2022).select(
            *OBSERVATION_KEY, "p_yes"
        )

    def predict_test_fold(df):
        return (
            status.cross_validate(df)
            .where("fold = 2")
            .select(*OBSERVATION_KEY, "p_yes")
        )

    assert_same_rows(
        predict_test_year(odd_days),
        predict_test_year(_flip_labels(odd_days, "year(observation_date) = 2022")),
        0,
    )
    assert_same_rows(
        predict_test_fold(odd_days),
        predict_test_fold(_flip_labels(odd_days, "site_id % 5 = 2")),
        0,
    )


def test_unseen_species_use_shared_curve_and_unseen_phenophases_default_to_half(
    odd_days,
):
    model = status.fit_status_model(
        odd_days.where("species_id != 12 AND phenophase_id = 371")
    )
    predictions = status.predict(odd_days.where("species_id = 12"), model).toPandas()
    is_seen_phenophase = predictions.phenophase_id == 371
    assert _auc(predictions[is_seen_phenophase]) > 0.8
    assert set(predictions.p_yes[~is_seen_phenophase]) == {0.5}


def test_status_model_is_independent_of_shard_size(odd_days):
    def fit_and_predict(shard_rows):
        model = materialize(status.fit_status_model(odd_days, shard_rows=shard_rows))
        return status.predict(odd_days, model).select(*OBSERVATION_KEY, "p_yes")

    assert_same_rows(fit_and_predict(60), fit_and_predict(10**9), 1e-5)


def test_feature_importance_identifies_predictive_measure_and_window(spark):
    days = spark.range(6000, numPartitions=2).selectExpr(
        "id % 3 AS species_id",
        "371L AS phenophase_id",
        "int(id) AS observation_id",
        "date_add(DATE '2020-01-01', int(rand(1) * 365)) AS observation_date",
        "rand(2) * 900 AS gdd_sum",
        "bigint(rand(3) * 100) AS chill_days",
        *(f"rand({days}) * 20 AS tmean_{days}" for days in (30, 90)),
        "(tmean_30 + rand(4) * 20) / 2 AS tmean_7",
        *(
            f"rand({days + 1}) * 3 * {days} AS ppt_{days}"
            for days in status.WINDOW_DAYS
        ),
        "tinyint(array(gdd_sum > 400, ppt_30 > 45, tmean_30 > 10)[species_id]) AS phenophase_status",
    )
    model = status.fit_status_model(days.where("observation_id < 4500"))
    ranked = status.compute_feature_importance(
        days.where("observation_id >= 4500"), model
    ).toPandas()
    top_features = ranked[ranked.importance_rank == 1]
    assert dict(zip(top_features.species_id, top_features.measure, strict=True)) == {
        0: "gdd_sum",
        1: "ppt_30",
        2: "tmean_30",
    }
    assert (
        top_features.mse_increase.min() > 0.1
        and ranked[ranked.importance_rank > 1].mse_increase.abs().max() < 0.01
    )


def test_gdd_is_most_important_feature_in_sample_data(spark, sample_dir):
    ranked = models.weather_driver_importance(spark, sample_dir).toPandas()
    assert all(
        sorted(ranks) == list(range(1, 9))
        for _, ranks in ranked.groupby(list(SPECIES_PHENOPHASE_KEY)).importance_rank
    )
    assert ranked.groupby("measure").mse_increase.mean().idxmax() == "gdd_sum"
    assert "day_of_year" not in set(ranked.measure)


def test_onset_map_trained_on_single_onset_ignores_later_onsets(
    spark, odd_dir, tmp_path
):
    onsets = spark.createDataFrame(
        [(37.99, -105.39, 2021, 100), (37.99, -105.39, 2022, 300)],
        "latitude FLOAT, longitude FLOAT, year INT, onset_doy INT",
    )
    onset_map = training.predict_onset_map(
        onsets, LandingZone(spark, odd_dir).weather(), str(tmp_path), 2022
    )
    assert collect_sorted_rows(onset_map.select("predicted_doy").distinct()) == [(100,)]


def test_onset_distribution_handles_interval_and_right_censoring(spark):
    rng = np.random.default_rng(4)
    n_plants = 3000
    true_onsets = rng.normal(110, 12, n_plants).round()
    last_visits = rng.integers(100, 260, n_plants)
    plant_ids = np.repeat(np.arange(n_plants), 8)
    doy = rng.integers(1, 31, n_plants)[plant_ids] + 30 * np.tile(
        np.arange(8), n_plants
    )
    reports = pd.DataFrame(
        {
            "individual_id": plant_ids,
            "doy": doy,
            "yes": doy >= true_onsets[plant_ids],
            "species_id": 1,
        }
    )
    # Species 2 has one plant with onset between days 10 and 20, two right-censored, and one with only an unsure status.
    sparse_reports = [
        (1, 10, 0),
        (1, 20, 1),
        (1, 20, 0),
        (1, 30, 0),
        (2, 200, 0),
        (3, 100, 0),
        (4, 50, -1),
    ]
    sparse_reports = pd.DataFrame(
        sparse_reports, columns=["individual_id", "doy", "yes"]
    ).assign(species_id=2)
    reports = pd.concat(
        [reports[doy <= last_visits[plant_ids]], sparse_reports]
    ).astype(int)
    observations = spark.createDataFrame(reports).selectExpr(
        "species_id",
        "371L AS phenophase_id",
        "individual_id",
        "date_add(DATE '2020-12-31', int(doy)) AS observation_date",
        "yes AS phenophase_status",
        *(
            f"0 AS {name}"
            for name in ("observation_id", "site_id", "latitude", "longitude")
        ),
    )
    common_species, rare_species = collect_sorted_rows(
        censoring.onset_distribution(observations)
    )
    assert common_species[3] == n_plants > common_species[4]
    assert common_species[5:] == pytest.approx(
        np.percentile(true_onsets, censoring.PERCENTS), abs=2
    )
    assert (
        plant_onsets(observations).agg(median("onset_doy")).first()[0]
        > np.median(true_onsets) + 10
    )
    assert rare_species == (2, 371, 2021, 3, 1, 15.5, None, None)


def test_climate_zones(spark, sql):
    zones = models.climate_zones(spark, sql.data_dir)
    means_sql = """
        SELECT lat, lon, avg(ppt::DOUBLE) AS ppt_mean, avg(tmax::DOUBLE) AS tmax_mean, avg(tmin::DOUBLE) AS tmin_mean
        FROM clean_weather GROUP BY ALL HAVING ppt_mean + tmax_mean + tmin_mean IS NOT NULL"""
    assert_same_rows(zones.drop("zone"), sql.query(means_sql, "clean_weather"))

    zones = zones.toPandas()
    points = zones[list(climate.MEAN_COLUMNS)].pipe(
        lambda means: (means - means.mean()) / means.std()
    )
    centroids = points.groupby(zones.zone).mean()
    assert (
        list(centroids.index) == list(range(6))
        and centroids.tmax_mean.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == zones.zone).mean() >= 0.95
    assert (
        distances[np.arange(len(zones)), zones.zone].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("n_climates", [0, 1, 3, 6])
def test_few_distinct_climates_each_get_a_zone(spark, n_climates):
    cells = spark.range(100 * n_climates).selectExpr(
        "id / 24 AS lat",
        "0D AS lon",
        "1F AS ppt",
        f"float(pow(8, least(id, {n_climates - 1}))) AS tmax",
        "0F AS tmin",
    )
    zones = climate.climate_zones(cells)
    assert collect_sorted_rows(zones.select("tmax_mean", "zone").distinct()) == [
        (8**k, k) for k in range(n_climates)
    ]


def test_kriging_recovers_smooth_field_and_estimates_uncertainty(spark):
    rng = np.random.default_rng(3)
    lat, lon = (
        axis.ravel()
        for axis in np.meshgrid(
            cell_centres(960, 30), cell_centres(-2400, 60), indexing="ij"
        )
    )
    north = (lat - lat.min()) * KM_PER_DEGREE
    east = (lon - lon.min()) * KM_PER_DEGREE * 0.76
    winters = pd.DataFrame(
        {
            "lat": lat,
            "lon": lon,
            "year": np.int32(2021),
            "warmth": rng.normal(3, 1, len(lat)),
        }
    )
    field = 8 * np.sin(north / 18) * np.cos(east / 18)
    truth = winters.assign(field=field, day=120 - 4 * winters.warmth + field, east=east)
    truth["watched"] = (rng.random(len(lat)) < 0.3) & (east < 100)

    plants = truth[truth.watched].loc[lambda cells: cells.index.repeat(4)]
    species = np.tile([1, 1, 2, 2], truth.watched.sum())
    onsets = plants.assign(
        species_id=species,
        phenophase_id=371,
        latitude=plants.lat,
        longitude=plants.lon,
        onset_doy=np.round(
            plants.day + 30 * (species - 1.5) + rng.normal(0, 3, len(plants))
        ),
    )[[*SPECIES_PHENOPHASE_KEY, "year", "latitude", "longitude", "onset_doy"]]
    surface = kriging.krige_onset_surface(
        *map(spark.createDataFrame, (onsets, winters, winters[["lat", "lon"]]))
    )
    cells = (
        surface.toPandas()
        .merge(truth)
        .assign(error=lambda cells: cells.onset_doy - cells.day)
    )

    assert len(cells) == len(truth)
    interpolated = cells[~cells.watched & (cells.east < 100)]
    extrapolated = cells[cells.n_cells_nearby == 0]
    assert interpolated.error.abs().mean() < interpolated.field.abs().mean() / 2
    assert (interpolated.error.abs() < 2 * interpolated.stddev_days).mean() > 0.9
    assert (
        cells[cells.watched].stddev_days.mean()
        < interpolated.stddev_days.mean()
        < extrapolated.stddev_days.min()
    )


def test_kriged_surface_from_sparse_samples_is_continuous_and_complete(spark):
    rng = np.random.default_rng(5)
    north, east = np.indices((96, 96)).reshape(2, -1)
    land_cells = pd.DataFrame(
        {"lat": (960 + north + 0.5) / 24, "lon": (-2400 + east + 0.5) / 24}
    )
    true_doy = 120 + 12 * np.sin(north / 25) + 12 * np.cos(east / 30)
    winters = land_cells.assign(year=np.int32(2021), warmth=3 - north / 50)
    onsets = land_cells.assign(
        species_id=1, phenophase_id=371, year=np.int32(2021), onset_doy=true_doy.round()
    )
    onsets = onsets.rename(columns={"lat": "latitude", "lon": "longitude"}).iloc[
        rng.choice(len(land_cells), 65)
    ]
    is_missing_weather = (abs(north - 40) < 3) & (abs(east - 40) < 3)
    input_dfs = map(
        spark.createDataFrame, (onsets, winters[~is_missing_weather], land_cells)
    )
    surface = (
        kriging.krige_onset_surface(*input_dfs).toPandas().sort_values(["lat", "lon"])
    )

    assert surface[["lat", "lon"]].to_numpy().tolist() == land_cells.to_numpy().tolist()
    predicted_doy = surface.onset_doy.to_numpy().reshape(96, 96)
    diffs = np.abs(
        np.hstack([np.diff(predicted_doy, axis=0), np.diff(predicted_doy.T, axis=0)])
    )
    is_boundary = np.arange(1, 96) % kriging.NODE_SPACING == 0
    assert (
        diffs[is_boundary].mean() < 1.2 * diffs[~is_boundary].mean()
        and diffs[is_boundary].max() < 1
    )
    assert np.abs(predicted_doy.ravel() - true_doy).mean() < 1.5


def test_each_patch_uses_every_observed_cell_exactly_once(spark):
    cells = spark.range(3000).selectExpr(
        *(
            "371 AS phenophase_id",
            "2021 AS year",
            "0D AS residual",
            "1D AS error",
            "1D AS sill",
            "20 AS range_km",
        ),
        f"(2745 + pmod(hash(id), 600)) * {ROW_STRIDE}L + 1323 + pmod(hash(id, 1), 1392) AS cell",
    )
    snap_sql = f"DIV {kriging.NODE_SPACING} * {kriging.NODE_SPACING}"
    node_exprs = (
        f"cell DIV {ROW_STRIDE} {snap_sql} AS node_north",
        f"cell % {ROW_STRIDE} {snap_sql} AS node_east",
    )
    nodes = cells.limit(200).selectExpr("phenophase_id", "year", *node_exprs).distinct()
    boxes = kriging._select_boxes_for_patches(
        kriging._aggregate_into_boxes(cells.withColumns(cell_centre("cell"))), nodes
    )
    patches = (
        boxes.groupBy("node_north", "node_east")
        .agg(F.sum("n_cells"), count("*"))
        .collect()
    )
    assert len(patches) == nodes.count() and all(
        n_cells == 3000 and n_boxes < 500 for *_, n_cells, n_boxes in patches
    )
