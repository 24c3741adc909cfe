"""Data profiling: volume, coverage and distribution summaries."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    spark_partition_id,
    struct,
)

from leafline.functions.file_names import (
    ARCHIVE_SUFFIX,
    GRID_SUFFIX,
    OBSERVATION_SUFFIX,
    is_input_file,
)
from leafline.functions.seasons import phenophase_year
from leafline.operators.catalog import get_common_names, get_phenophase_names
from leafline.schemas import SPECIES_PHENOPHASE_KEY, VARIABLES

# 2**14 registers give distinct counts a 0.8% standard error, and are nearly exact at low cardinality.
HLL_PRECISION = 14

# Number of intermediate groups used to merge map-side sketches before the final global merge.
SKETCH_MERGE_GROUPS = 256

_HAS_ROWS_OR_IS_TOTAL = "n_observations > 0 OR level = 'all'"


def summarise_landed_files(
    observation_files: DataFrame, archives: DataFrame, grid_files: DataFrame
) -> DataFrame:
    """Count input files, ignored files and empty input files per tile and file kind."""
    sources = (
        (
            "observations",
            observation_files,
            OBSERVATION_SUFFIX,
            "string(species_id)",
            "length(content) = 0",
        ),
        ("archives", archives, ARCHIVE_SUFFIX, "resolution", "length(content) = 0"),
        (
            "grids",
            grid_files,
            GRID_SUFFIX,
            "resolution",
            "band1 IS NULL OR size(band1) = 0",
        ),
    )
    metadata_dfs = [
        files.withColumn("listed", is_input_file(suffix)).selectExpr(
            "tile",
            f"'{kind}' AS kind",
            "listed",
            f"{folder_expr} AS folder",
            f"{is_empty_expr} AS empty",
            "landed_at",
        )
        for kind, files, suffix, folder_expr, is_empty_expr in sources
    ]
    return (
        reduce(DataFrame.union, metadata_dfs)
        .groupBy("tile", "kind")
        .agg(
            expr("count_if(listed) AS n_listed"),
            expr("count_if(NOT listed) AS n_overlooked"),
            expr("count(DISTINCT IF(listed, folder, NULL)) AS n_folders"),
            expr("count_if(listed AND empty) AS n_empty"),
            expr("max(IF(listed, landed_at, NULL)) AS last_landed_at"),
        )
    )


def _append_zero_row(counts: DataFrame) -> DataFrame:
    """Append a row with ``n = 0`` so that aggregating an empty input still produces a total."""
    zero_row = counts.sparkSession.sql("SELECT 0L AS n")
    return counts.unionByName(zero_row, allowMissingColumns=True)


def summarise_observation_coverage(
    observations: DataFrame, species: DataFrame, phenophases: DataFrame
) -> DataFrame:
    """Compute exact counts per species, phenophase and season, with names, subtotals and a grand total."""
    # Rollups and distinct counts expand their input rows, so pre-aggregate to plant level.
    plant_counts = observations.groupBy(
        *SPECIES_PHENOPHASE_KEY,
        phenophase_year("observation_date").alias("py"),
        "site_id",
        "individual_id",
    ).agg(expr("count(*) AS n"), expr("count_if(phenophase_status = 1) AS n_yes"))
    totals = (
        _append_zero_row(plant_counts)
        .rollup(*SPECIES_PHENOPHASE_KEY, "py")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'season', 'phenophase', 'species', 'all') AS level"
            ),
            expr("sum(n) AS n_observations"),
            expr("coalesce(sum(n_yes), 0) AS n_yes"),
            expr("count(DISTINCT site_id) AS n_sites"),
            expr("count(DISTINCT individual_id) AS n_plants"),
        )
    )
    enriched_totals = totals.filter(_HAS_ROWS_OR_IS_TOTAL).join(
        get_common_names(species), "species_id", "left"
    )
    return enriched_totals.join(
        get_phenophase_names(phenophases), "phenophase_id", "left"
    ).select(
        "level",
        *SPECIES_PHENOPHASE_KEY,
        "py",
        "common_name",
        "phenophase_name",
        "n_observations",
        "n_yes",
        "n_sites",
        "n_plants",
    )


def approx_distinct_plants(observations: DataFrame) -> DataFrame:
    """Estimate distinct plant and site counts by species and season, with subtotals for each and a grand total.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    sketches = observations.groupBy(
        "species_id", phenophase_year("observation_date").alias("py")
    ).agg(
        expr("count(*) AS n"),
        hll_sketch_agg("individual_id", HLL_PRECISION).alias("plants"),
        hll_sketch_agg("site_id", HLL_PRECISION).alias("sites"),
    )
    totals = (
        _append_zero_row(sketches)
        .cube("species_id", "py")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'species_season', 'species', 'season', 'all') AS level"
            ),
            expr("sum(n) AS n_observations"),
            expr("hll_sketch_estimate(hll_union_agg(plants)) AS n_plants"),
            expr("hll_sketch_estimate(hll_union_agg(sites)) AS n_sites"),
        )
    )
    return totals.filter(_HAS_ROWS_OR_IS_TOTAL).select(
        "level", "species_id", "py", "n_observations", "n_plants", "n_sites"
    )


def approx_weather_quantiles(
    weather: DataFrame,
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each variable's quantiles per one-degree latitude band and calendar month, within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(var).alias("var"),
            count(var).alias("n_values"),
            percentile_approx(var, probabilities, accuracy).alias("quantiles"),
        )
        for var in VARIABLES
    ]
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("percent", "value")
    return (
        weather.groupBy(
            expr("int(floor(lat)) AS lat_band"), month("time").alias("month")
        )
        .agg(array(*summaries).alias("summaries"))
        .select("lat_band", "month", inline("summaries"))
        .select("*", exploded_quantiles)
        .select("lat_band", "month", "var", "percent", "n_values", "value")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find frequent values in string columns and estimate their counts, in one pass with fixed memory.

    Returns every value with a relative frequency of at least ``min_support``, and none below half that
    threshold. The sketches are sized to keep count errors within ``min_support / 4`` of the row count.
    """
    max_tracked = math.ceil(10.5 / min_support)
    top_k = math.ceil(2 / min_support) + 1
    weighted_rows = _append_zero_row(df.select(*columns, lit(1).alias("n")))
    partial_sketches = weighted_rows.groupBy(
        spark_partition_id() % SKETCH_MERGE_GROUPS
    ).agg(
        expr("sum(n) AS n_rows"),
        *(
            expr(f"approx_top_k_accumulate(`{name}`, {max_tracked}) AS `{name}`")
            for name in columns
        ),
    )
    estimates_sql = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_tracked}), {top_k})"
        for name in columns
    )
    return (
        partial_sketches.selectExpr(
            "sum(n_rows) AS n_rows", f"map({estimates_sql}) AS estimates"
        )
        .selectExpr("n_rows", "explode(estimates) AS (field, items)")
        .selectExpr("n_rows", "field", "inline(items) AS (value, n)")
        .filter(
            col("value").isNotNull() & (col("n") >= 0.75 * min_support * col("n_rows"))
        )
        .drop("n_rows")
    )
