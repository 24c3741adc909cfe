"""Interpolate yearly onset-day surfaces with regression kriging.

For each phenophase, the onset day is modelled as the sum of

* a linear trend in the cell's late-winter warmth,
* a species offset, which removes the sampling bias from observing different species in different places,
* a smooth spatial field, independent between years, with covariance ``sill * exp(-distance / range_km)``,
* a cell-level effect with variance ``nugget`` and a plant-level effect with variance ``noise``.

The surface is the trend plus the field. Onsets are aggregated to one mean per cell before any spatial
step. The surface is then solved in overlapping patches, which are blended to avoid seams. Every patch
uses every observed cell: nearby cells individually, and the rest aggregated into boxes that grow with
distance. This bounds the matrix size regardless of the number of observed cells.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, explode, lit, nvl2

from leafline.functions.geometry import (
    EARTH_RADIUS_KM,
    ROW_STRIDE,
    cell_centre,
    cell_id,
    distance_km,
)
from leafline.operators.features import count_onsets
from leafline.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    repartition_for_compute,
    force_shuffle_join,
)
from leafline.schemas import SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

# Northward and eastward lags, in cells, at which the empirical covariance is measured.
LAGS = (1, 2, 3, 5, 8, 13, 21, 34, 55)
RANGES_KM = (5, 10, 20, 40, 80, 160, 320)

# Patches are centred on nodes this many cells apart. Each patch extends to the adjacent nodes.
NODE_SPACING = 16

# Cells within NEAR_CELLS of a patch's node are used individually; the rest are aggregated into boxes of these sizes.
NEAR_CELLS = 20
BOX_SIDES = (1, 4, 16, 64, 256)

_SURFACE_KEY = ["phenophase_id", "year"]
_PASSTHROUGH_COLUMNS = (
    *_SURFACE_KEY,
    "lat",
    "lon",
    "weight",
    "trend",
    "trend_variance",
)
_AXIS_EXPRS = {"north": f"(cell DIV {ROW_STRIDE})", "east": f"(cell % {ROW_STRIDE})"}


def _fit_trends(samples: DataFrame) -> DataFrame:
    """Fit each phenophase's linear trend and species offsets, shrinking the offsets of rare species towards 0."""
    sums = samples.groupBy(*SPECIES_PHENOPHASE_KEY).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * warmth) AS x"),
        F.expr("sum(n * onset_doy) AS y"),
        F.expr("sum(n * warmth * warmth) AS xx"),
        F.expr("sum(n * warmth * onset_doy) AS xy"),
    )
    means = sums.groupBy("phenophase_id").agg(
        *(F.expr(f"sum({s}) / sum(n) AS {s}") for s in ("x", "y", "xx", "xy"))
    )
    # A small ridge penalty shrinks the slope towards 0 when warmth has little variance.
    coefficients = means.selectExpr(
        "phenophase_id",
        "(xy - x * y) / (xx - x * x + 0.01) AS slope",
        "y - slope * x AS intercept",
    )
    return sums.join(coefficients, "phenophase_id").selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "slope",
        "intercept",
        "(y - slope * x - n * intercept) / (n + 1) AS offset",
    )


def fit_covariance(cells: DataFrame) -> DataFrame:
    """Estimate ``sill``, ``range_km``, ``nugget`` and ``noise`` per phenophase by the method of moments.

    ``cells`` holds the plant count ``n``, mean ``residual`` and ``variance`` per cell and year. For each candidate
    range, the sill is fitted to products of residuals by least squares, and the best-fitting range is selected.
    """
    lag_offsets = lit([lag * stride for lag in LAGS for stride in (1, ROW_STRIDE)])
    lagged = cells.withColumn("step", explode(lag_offsets)).selectExpr(
        *_SURFACE_KEY, "cell + step AS cell", "struct(lat, lon, residual) AS other"
    )
    lag_km = distance_km(col("lat"), col("lon"), col("other.lat"), col("other.lon"))
    fits = (
        cells.join(force_shuffle_join(lagged), [*_SURFACE_KEY, "cell"])
        .withColumn("range_km", explode(lit(list(RANGES_KM))))
        .withColumn("shape", exp(-lag_km / col("range_km")))
        .groupBy("phenophase_id", "range_km")
        .agg(
            F.expr("greatest(sum(shape * residual * other.residual), 0) AS fit"),
            F.expr("sum(shape * shape) AS size"),
        )
        .groupBy("phenophase_id")
        .agg(
            F.expr(
                "max(struct(fit * fit / size, range_km, fit / size AS sill)) AS best"
            )
        )
    )
    # Onsets are recorded in whole days, so floor the variances at 1.
    variances = cells.groupBy("phenophase_id").agg(
        F.expr("greatest(try_divide(sum(n * variance), sum(n - 1)), 1) AS noise"),
        F.expr(
            "greatest(avg(residual * residual) - noise * avg(1 / n), 1) AS between_cells"
        ),
    )
    return variances.join(fits, "phenophase_id", "left").selectExpr(
        "phenophase_id",
        "least(coalesce(best.sill, 0), between_cells) AS sill",
        f"coalesce(best.range_km, {RANGES_KM[0]}) AS range_km",
        "between_cells - sill AS nugget",
        "noise",
    )


def _to_cartesian(cells: pa.Table) -> np.ndarray:
    lat, lon = (np.radians(cells[axis].to_numpy()) for axis in ("lat", "lon"))
    return EARTH_RADIUS_KM * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _pairwise_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.subtract.outer(points_a[:, axis], points_b[:, axis]) ** 2
            for axis in range(3)
        )
    )


def _krige_patch(rows: pa.Table) -> pa.Table:
    targets = rows.filter(rows["weight"].is_valid())
    boxes = rows.filter(rows["weight"].is_null())
    sill, range_km, nugget = (
        targets[name][0].as_py() for name in ("sill", "range_km", "nugget")
    )
    box_xyz = _to_cartesian(boxes)
    distances = _pairwise_distances(box_xyz, _to_cartesian(targets))
    box_cov = sill * np.exp(-_pairwise_distances(box_xyz, box_xyz) / range_km)
    cross_cov = sill * np.exp(-distances / range_km)
    weights = np.linalg.solve(box_cov + np.diag(boxes["error"].to_numpy()), cross_cov)
    estimates = {
        "field": boxes["residual"].to_numpy() @ weights,
        "variance": np.maximum(sill + nugget - (weights * cross_cov).sum(axis=0), 0),
        "n_nearby": boxes["n_cells"].to_numpy() @ (distances <= range_km),
    }
    return pa.table({name: targets[name] for name in _PASSTHROUGH_COLUMNS} | estimates)


def _aggregate_into_boxes(cells: DataFrame) -> DataFrame:
    """Aggregate observed cells into boxes of every ``side`` length, each one sample at its weighted centroid.

    A box's ``error`` is the variance of its mean plus the variance of the field within the box.
    """

    def weighted_mean(expr: str) -> str:
        return f"sum({expr} / error) / sum(1 / error)"

    coord_variance = " + ".join(
        f"{weighted_mean(f'{axis} * {axis}')} - pow({weighted_mean(axis)}, 2)"
        for axis in ("lat", "lon")
    )
    spread_km = f"radians(sqrt(greatest({coord_variance}, 0))) * {EARTH_RADIUS_KM}"
    return (
        cells.withColumn("side", explode(lit(list(BOX_SIDES))))
        .groupBy(
            *_SURFACE_KEY,
            "side",
            *(
                F.expr(f"{sql} DIV side * side AS {axis}")
                for axis, sql in _AXIS_EXPRS.items()
            ),
        )
        .agg(
            *(
                F.expr(f"{weighted_mean(name)} AS mean_{name}")
                for name in ("lat", "lon", "residual")
            ),
            F.expr(
                f"1 / sum(1 / error) + max(sill) * (1 - exp(-{spread_km} / max(range_km))) AS mean_error"
            ),
            F.expr("count(*) AS n_cells"),
        )
        .withColumnsRenamed(
            {f"mean_{name}": name for name in ("lat", "lon", "residual", "error")}
        )
    )


def _select_boxes_for_patches(boxes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Select boxes that cover every observed cell exactly once per node, skipping those covered by smaller boxes.

    Boxes of each size cover a 4x4 window of *tiles* around the node, so tiles are the join key.
    The largest window spans the whole region of valid observations.
    """

    def tile_size(side: str) -> str:
        return f"greatest(4 * {side}, {NODE_SPACING})"

    def centre_tile(axis: str, side: str) -> str:
        return f"bigint(round(node_{axis} / {tile_size(side)}))"

    def in_window(side: str) -> str:
        radius = f"IF({side} = 1, {NEAR_CELLS}, 2 * {tile_size(side)})"
        offsets = (
            f"{axis} - {centre_tile(axis, side)} * {tile_size(side)}"
            for axis in _AXIS_EXPRS
        )
        return " AND ".join(
            f"{offset} BETWEEN -{radius} AND {radius} - 1" for offset in offsets
        )

    windows = nodes.withColumn("side", explode(lit(list(BOX_SIDES))))
    for axis in _AXIS_EXPRS:
        window_tiles = f"explode(sequence({centre_tile(axis, 'side')} - 2, {centre_tile(axis, 'side')} + 1))"
        windows = windows.withColumn(f"tile_{axis}", F.expr(window_tiles))
        boxes = boxes.withColumn(
            f"tile_{axis}", F.expr(f"{axis} DIV {tile_size('side')}")
        )
    candidates = force_shuffle_join(windows).join(
        boxes, [*_SURFACE_KEY, "side", "tile_north", "tile_east"]
    )
    return candidates.filter(
        f"{in_window('side')} AND (side = 1 OR NOT ({in_window('(side DIV 4)')}))"
    )


def krige(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Interpolate the residuals of ``cells`` onto ``targets`` by simple kriging, using their ``error`` variances.

    Targets must include the covariance parameters, ``trend`` and ``trend_variance``. Each target lies in four
    patches, whose estimates are blended with smoothstep weights that taper to zero at the patch edges.
    """
    patch_targets = targets.withColumn("weight", lit(1.0))
    for axis, sql in _AXIS_EXPRS.items():
        lower_node = f"{sql} DIV {NODE_SPACING} * {NODE_SPACING}"
        patch_targets = patch_targets.withColumn(
            f"node_{axis}",
            F.expr(f"explode(array({lower_node}, {lower_node} + {NODE_SPACING}))"),
        )
        proximity = F.expr(f"1 - abs({sql} + 0.5D - node_{axis}) / {NODE_SPACING}")
        patch_targets = patch_targets.withColumn(
            "weight", col("weight") * proximity * proximity * (3 - 2 * proximity)
        )

    patch_key = ["node_north", "node_east", *_SURFACE_KEY]
    boxes = _select_boxes_for_patches(
        _aggregate_into_boxes(cells), patch_targets.select(*patch_key).distinct()
    )
    samples = boxes.select(*patch_key, "lat", "lon", "residual", "error", "n_cells")
    patches = repartition_for_compute(
        patch_targets.unionByName(samples, allowMissingColumns=True), *patch_key
    ).groupBy(*patch_key)
    passthrough_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in patch_targets.select(*_PASSTHROUGH_COLUMNS).dtypes
    )
    estimates = patches.applyInArrow(
        _krige_patch,
        f"{passthrough_ddl}, field DOUBLE, variance DOUBLE, n_nearby BIGINT",
    )
    return estimates.groupBy(*_SURFACE_KEY, "lat", "lon").agg(
        F.expr("least(greatest(sum(weight * (trend + field)), 1), 366) AS onset_doy"),
        F.expr("sqrt(sum(weight * (trend_variance + variance))) AS stddev_days"),
        F.expr("int(round(sum(weight * n_nearby))) AS n_cells_nearby"),
    )


def _estimate_warmth(cell_years: DataFrame, winters: DataFrame) -> DataFrame:
    """Return ``warmth`` and its error variance, ``doubt``, for each ``cell`` and ``year`` in ``cell_years``.

    Missing values are imputed from a linear trend in latitude plus year and cell effects.
    """
    slope, intercept = winters.selectExpr(
        "coalesce(covar_pop(lat, warmth) / (var_pop(lat) + 0.01), 0) AS slope",
        "coalesce(avg(warmth) - slope * avg(lat), 0) AS level",
    ).first()
    lat_trend = col("lat") * slope + intercept
    residuals = winters.withColumn("departure", col("warmth") - lat_trend)
    # Safe to broadcast: one row per calendar year.
    year_effects = broadcast(
        residuals.groupBy("year").agg(F.expr("avg(departure) AS of_year"))
    )
    residuals = residuals.join(year_effects, "year").withColumn(
        "departure", F.expr("departure - of_year")
    )
    cell_effects = residuals.groupBy("cell").agg(
        F.expr("avg(departure) AS of_cell"), F.expr("var_samp(departure) AS scatter")
    )
    between_var, within_var = cell_effects.selectExpr(
        "coalesce(var_pop(of_cell), 0)", "coalesce(avg(scatter), 1)"
    ).first()
    joined = cell_years.join(
        force_shuffle_join(winters.select("cell", "year", "warmth")),
        ["cell", "year"],
        "left",
    )
    joined = (
        joined.join(year_effects, "year", "left")
        .join(cell_effects, "cell", "left")
        .withColumns(cell_centre("cell"))
    )
    error_var = nvl2(
        "warmth",
        lit(0.0),
        nvl2("of_cell", lit(within_var), lit(within_var + between_var)),
    )
    warmth = coalesce(
        "warmth", lat_trend + F.expr("coalesce(of_year, 0) + coalesce(of_cell, 0)")
    )
    return joined.select(
        "cell", "year", "lat", "lon", warmth.alias("warmth"), error_var.alias("doubt")
    )


def krige_onset_surface(
    onsets: DataFrame, winters: DataFrame, land: DataFrame
) -> DataFrame:
    """Interpolate an onset surface over all ``land`` cells for each phenophase and year with onsets.

    ``winters`` is the output of ``weather.summarise_late_winter``. ``onset_doy`` is the expected day for an average
    species, ``stddev_days`` its standard error, and ``n_cells_nearby`` the approximate number of observed cells within
    the covariance range. Far from any observed cell, the surface reverts to the warmth trend and uncertainty is
    highest. Missing warmth is imputed, which down-weights that cell's onsets and increases its uncertainty.
    """
    winters = materialize(winters.withColumn("cell", cell_id("lat", "lon")))
    land = materialize(land.select(cell_id("lat", "lon").alias("cell")))
    counts = materialize(count_onsets(onsets))
    years = [year for (year,) in counts.select("year").distinct().collect()]
    land_years = land.withColumn("year", explode(lit(years).cast("ARRAY<INT>")))
    cell_warmth = materialize(
        _estimate_warmth(
            land_years.union(counts.select("cell", "year")).distinct(), winters
        )
    )
    # Force a shuffle join: cell-year tables are so small in Parquet that Spark would broadcast millions of rows.
    samples = materialize(
        counts.join(force_shuffle_join(cell_warmth), ["cell", "year"])
    )
    cells = materialize(
        skew_aware_join(
            samples, materialize(_fit_trends(samples)), SPECIES_PHENOPHASE_KEY
        )
        .withColumn(
            "unexplained", F.expr("onset_doy - intercept - slope * warmth - offset")
        )
        .groupBy(*_SURFACE_KEY, "cell", "lat", "lon", "slope", "intercept", "doubt")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * unexplained) / sum(n) AS residual"),
            F.expr(
                "sum(n * pow(unexplained, 2)) / sum(n) - residual * residual AS variance"
            ),
        )
    )
    surface_params = (
        cells.select(*_SURFACE_KEY, "slope", "intercept")
        .distinct()
        .join(fit_covariance(cells), "phenophase_id")
    )
    surface_params = broadcast_if_small(materialize(surface_params))
    cells = cells.join(surface_params.drop("slope", "intercept"), _SURFACE_KEY)
    targets = (
        force_shuffle_join(cell_warmth)
        .join(land, "cell")
        .join(surface_params, "year")
        .selectExpr(
            *_SURFACE_KEY,
            *("cell", "lat", "lon", "sill", "range_km", "nugget"),
            "intercept + slope * warmth AS trend",
            "slope * slope * doubt AS trend_variance",
        )
    )
    return krige(
        cells.withColumn("error", F.expr("nugget + noise / n + slope * slope * doubt")),
        targets,
    )
