"""Site-level operators: the site register, plant identity conflicts, peer agreement and interpolated weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, greatest, lit

from leafline.functions.geometry import CELLS_PER_DEGREE
from leafline.operators.features import filter_weather_to_cells, with_cell_id
from leafline.operators.phenology import WEEK_START_EXPR, drop_uncertain_reports
from leafline.operators.skew import force_shuffle_join, salted_join
from leafline.schemas import SPECIES_PHENOPHASE_KEY, VARIABLES
from leafline.storage.scratch import materialize

# Grouping key for site votes: species, phenophase, week and one-degree square.
VOTE_KEY = (*SPECIES_PHENOPHASE_KEY, "week_start", "lat_band", "lon_band")


def _build_site_histories(observations: DataFrame) -> DataFrame:
    """Return each site's most reported ``position``, counts and sorted distinct visit dates (``visits``).

    Positions, plants and dates are each deduplicated before the per-site aggregation.
    """
    grouping_sets = [
        ["site_id", "latitude", "longitude"],
        ["site_id", "individual_id"],
        ["site_id", "observation_date"],
    ]
    return (
        observations.groupingSets(
            grouping_sets,
            "site_id",
            "latitude",
            "longitude",
            "individual_id",
            "observation_date",
        )
        .agg(expr("count(*) AS n"))
        .groupBy("site_id")
        .agg(
            expr(
                "min(struct(-n, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL) AS position"
            ),
            expr("count(latitude) AS n_positions"),
            expr("sum(n) FILTER (WHERE latitude IS NOT NULL) AS n_observations"),
            expr("count(individual_id) AS n_plants"),
            expr("sort_array(collect_list(observation_date)) AS visits"),
        )
    )


def get_site_positions(observations: DataFrame) -> DataFrame:
    """Return each site's report count and most reported position, breaking ties by lowest latitude, then longitude."""
    position_counts = observations.groupBy("site_id", "latitude", "longitude").agg(
        expr("count(*) AS n")
    )
    sites = position_counts.groupBy("site_id").agg(
        expr("min(struct(-n, latitude, longitude)) AS position"),
        expr("sum(n) AS n_observations"),
    )
    return sites.select(
        "site_id", "position.latitude", "position.longitude", "n_observations"
    )


def build_site_register(observations: DataFrame) -> DataFrame:
    """Return one row per site with its position (as in ``get_site_positions``), counts and visit statistics."""
    gaps_expr = "sort_array(transform(slice(visits, 2, size(visits)), (day, i) -> datediff(day, visits[i]))) AS gaps"
    return (
        _build_site_histories(observations)
        .selectExpr("*", gaps_expr)
        .selectExpr(
            "site_id",
            "position.latitude",
            "position.longitude",
            "n_positions",
            "n_observations",
            "n_plants",
            "bigint(size(visits)) AS n_visits",
            "array_min(visits) AS first_date",
            "array_max(visits) AS last_date",
            "(get(gaps, int((size(gaps) - 1) DIV 2)) + get(gaps, int(size(gaps) DIV 2))) / 2 AS median_gap_days",
        )
    )


def find_plant_identity_conflicts(observations: DataFrame) -> DataFrame:
    """Find plants recorded with multiple (species, site) pairs; ``is_main`` flags the most reported pair."""
    identities = observations.groupBy("individual_id", "species_id", "site_id").agg(
        expr("count(*) AS n_observations"),
        expr("min(observation_date) AS first_date"),
        expr("max(observation_date) AS last_date"),
    )
    identities = materialize(identities)
    conflicts = (
        identities.groupBy("individual_id")
        .agg(
            expr("min(struct(-n_observations, species_id, site_id)) AS main"),
            expr("count(*) AS n_filings"),
        )
        .filter("n_filings > 1")
    )
    return salted_join(identities, conflicts, ["individual_id"]).selectExpr(
        *identities.columns,
        "species_id = main.species_id AND site_id = main.site_id AS is_main",
    )


def compute_weekly_votes(observations: DataFrame) -> DataFrame:
    """Compute each site's majority ``vote`` per ``VOTE_KEY``: 1 for yes, -1 for no. Ties are dropped."""
    return (
        drop_uncertain_reports(observations)
        .selectExpr(
            "*",
            WEEK_START_EXPR,
            "floor(latitude) AS lat_band",
            "floor(longitude) AS lon_band",
        )
        .groupBy(*VOTE_KEY, "site_id")
        .agg(expr("int(sign(sum(2 * phenophase_status - 1))) AS vote"))
        .filter("vote != 0")
    )


def compute_site_agreement(observations: DataFrame, min_peers: int = 3) -> DataFrame:
    """Compute each site's rate of agreement with the majority of nearby sites.

    A site gets one majority vote per species, phenophase and week, regardless of its report count. The
    vote is compared with those of other sites in the same one-degree square, if there are at least ``min_peers``
    and they are not tied. Peer votes are the group total minus the site's own, which avoids a pairwise self-join.
    """
    votes = materialize(compute_weekly_votes(observations))
    totals = votes.groupBy(*VOTE_KEY).agg(
        expr("count(*) AS n_sites"), expr("sum(vote) AS balance")
    )
    return (
        salted_join(votes, totals.filter(col("n_sites") > min_peers), VOTE_KEY)
        .withColumn("peers", expr("sign(balance - vote)"))
        .filter("peers != 0")
        .groupBy("site_id")
        .agg(
            expr("count(*) AS n_compared"),
            expr("count_if(vote > peers) AS n_lone_yes"),
            expr("count_if(vote < peers) AS n_lone_no"),
            expr("count_if(vote = peers) / count(*) AS agreement"),
        )
    )


def _explode_adjacent_centres(coordinate_col: str) -> Column:
    """Explode a coordinate into two rows: the cell centre at or below it and the next one above."""
    lower_centre = floor(col(coordinate_col) * CELLS_PER_DEGREE - 0.5) + 0.5
    return explode(
        array(lower_centre / CELLS_PER_DEGREE, (lower_centre + 1) / CELLS_PER_DEGREE)
    )


def _interpolation_weight(centre_col: str, coordinate_col: str) -> Column:
    return greatest(
        1 - CELLS_PER_DEGREE * F.abs(col(centre_col) - col(coordinate_col)), lit(0.0)
    )


def _weighted_mean(var: str) -> Column:
    filter_clause = f"FILTER (WHERE weight >= 1e-9 AND {var} IS NOT NULL)"
    return expr(
        f"sum({var} * weight) {filter_clause} / sum(weight) {filter_clause} AS {var}"
    )


def bilinear_site_weather(observations: DataFrame, weather: DataFrame) -> DataFrame:
    """Bilinearly interpolate the weather for each site and visit date from the four surrounding cells.

    Weights are renormalised over non-null cells, so shoreline sites still get a value.
    """
    sites = _build_site_histories(observations).selectExpr(
        "site_id",
        "double(position.latitude) AS y",
        "double(position.longitude) AS x",
        "visits",
    )
    corners = materialize(sites).withColumn("latitude", _explode_adjacent_centres("y"))
    corners = corners.withColumn("longitude", _explode_adjacent_centres("x"))
    visits = with_cell_id(corners).selectExpr(
        "site_id", "y", "x", "cell", "explode(visits) AS time"
    )
    return (
        salted_join(
            visits,
            force_shuffle_join(filter_weather_to_cells(weather, corners)),
            ["cell", "time"],
            "left",
        )
        .withColumn(
            "weight",
            _interpolation_weight("lat", "y") * _interpolation_weight("lon", "x"),
        )
        .groupBy("site_id", col("time").alias("observation_date"))
        .agg(*map(_weighted_mean, VARIABLES))
    )
