"""Weather and label tables bucketed by cell, for repeated joins without a shuffle.

Both tables use the same bucketing. A weather row is a *block* of consecutive days for one cell, stored as dense
arrays. A label row aggregates one cell and day. A cell therefore has at most one row per calendar day, and the
busiest site adds no more rows to its bucket than a site that reports once a day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    unix_date,
)

from leafline.functions.batches import coalesce_batches
from leafline.functions.geometry import block_id, cell_id
from leafline.operators.features import with_cell_id
from leafline.operators.phenology import drop_uncertain_reports
from leafline.operators.skew import n_tasks, force_shuffle_join, salted_join
from leafline.operators.weather import CELL_KEY
from leafline.plans.layouts import sequence_table
from leafline.schemas import SPECIES_PHENOPHASE_KEY, VARIABLES
from leafline.storage.buckets import BucketedTable
from leafline.storage.scratch import materialize
from leafline.storage.table import CommitMetadata, Table

BLOCK_DAYS = 128

# Approximate number of weather rows that a task packs per batch.
BATCH_ROWS = 500_000

# Side length, in cells, of the spatial bucket whose blocks are built together.
SPATIAL_BUCKET_CELLS = 16

_DAILY_COLUMNS = ("day", *VARIABLES)


def _pack_runs_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of daily rows into one *run* per cell: a row with parallel arrays of days and values."""
    for batch in coalesce_batches(batches, BATCH_ROWS):
        indexed = batch.select(CELL_KEY).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        cells = indexed.group_by(list(CELL_KEY), use_threads=False).aggregate(
            [("row", "list")]
        )
        row_idx = cells["row_list"].combine_chunks()
        ordered = batch.select(_DAILY_COLUMNS).take(row_idx.values)
        arrays = {
            name: pa.ListArray.from_arrays(
                row_idx.offsets, ordered[name].combine_chunks()
            )
            for name in _DAILY_COLUMNS
        }
        yield from pa.table(
            {axis: cells[axis] for axis in CELL_KEY} | arrays
        ).to_batches()


def _merge_runs_into_blocks(runs: pa.Table) -> pa.Table:
    """Scatter the daily values in ``runs`` into dense per-cell blocks of ``BLOCK_DAYS`` days."""
    centres = np.column_stack([runs[axis].to_numpy() for axis in CELL_KEY]).astype(
        np.float64
    )
    cell_idx = np.unique(centres.view(np.int64), axis=0, return_inverse=True)[1].ravel()
    run_idx = runs["day"].combine_chunks().value_parent_indices().to_numpy()
    daily = {name: runs[name].combine_chunks().flatten() for name in _DAILY_COLUMNS}
    block_numbers, day_offsets = np.divmod(
        daily["day"].to_numpy().astype(np.int64), BLOCK_DAYS
    )
    _, first_idx, block_idx = np.unique(
        (cell_idx[run_idx] << 32) + block_numbers,
        return_index=True,
        return_inverse=True,
    )
    target_idx = block_idx * BLOCK_DAYS + day_offsets
    source_idx = np.full(len(first_idx) * BLOCK_DAYS, -1)
    source_idx[target_idx] = np.arange(len(run_idx))
    if len(
        duplicate_run_idx := run_idx[source_idx[target_idx] != np.arange(len(run_idx))]
    ):
        lat, lon = centres[duplicate_run_idx[0]]
        raise ValueError(
            f"The cell at {lat}, {lon} has two rows of weather for one day"
        )
    take_idx = pa.array(source_idx, mask=source_idx < 0)
    list_offsets = np.arange(0, len(source_idx) + 1, BLOCK_DAYS, np.int32)
    arrays = {
        var: pa.ListArray.from_arrays(list_offsets, daily[var].take(take_idx))
        for var in VARIABLES
    }
    return pa.table(
        {axis: runs[axis].take(run_idx[first_idx]) for axis in CELL_KEY}
        | {"block": block_numbers[first_idx]}
        | arrays
    )


def _build_weather_blocks(weather: DataFrame) -> DataFrame:
    """Build dense weather blocks. Days are packed map-side, so input clustered by cell shuffles fewer rows."""
    daily = weather.select(*CELL_KEY, unix_date("time").alias("day"), *VARIABLES)
    arrays = [array(var).alias(var) for var in VARIABLES]
    run_schema = daily.select(
        *CELL_KEY, array("day").alias("day"), *arrays
    ).schema.toNullable()
    block_schema = daily.select(
        *CELL_KEY, expr("bigint(day) AS block"), *arrays
    ).schema.toNullable()
    runs = daily.mapInArrow(_pack_runs_by_cell, run_schema).withColumn(
        "cell", cell_id(*CELL_KEY)
    )
    spatial_buckets = runs.withColumn(
        "square", block_id("cell", SPATIAL_BUCKET_CELLS)
    ).groupBy("square")
    return spatial_buckets.applyInArrow(_merge_runs_into_blocks, block_schema).select(
        cell_id(*CELL_KEY).alias("cell"), "*"
    )


def _count_daily_labels(observations: DataFrame) -> DataFrame:
    return (
        with_cell_id(drop_uncertain_reports(observations))
        .groupBy("cell", "observation_date", *SPECIES_PHENOPHASE_KEY)
        .agg(
            expr("count_if(phenophase_status = 1) AS n_yes"),
            expr("count_if(phenophase_status = 0) AS n_no"),
        )
        .groupBy("cell", "observation_date")
        .agg(
            sort_array(
                collect_list(struct(*SPECIES_PHENOPHASE_KEY, "n_yes", "n_no"))
            ).alias("labels")
        )
    )


def _slice_trailing_window(date_col: str, n_days: int) -> list[Column]:
    """Slice a cell's ``blocks`` into one array per variable, covering the ``n_days`` days ending on ``date_col``."""
    if n_days < 1:
        raise ValueError("A sequence must hold at least one day")
    first_day = unix_date(date_col) - (n_days - 1)
    first_block = floor(first_day / BLOCK_DAYS)
    n_blocks = (n_days + BLOCK_DAYS - 2) // BLOCK_DAYS + 1
    null_block = array_repeat(lit(None).cast("float"), BLOCK_DAYS)

    def slice_variable(var: str) -> Column:
        blocks = (
            coalesce(col("blocks")[first_block + offset][var], null_block)
            for offset in range(n_blocks)
        )
        return F.slice(concat(*blocks), pmod(first_day, BLOCK_DAYS) + 1, n_days).alias(
            var
        )

    return [slice_variable(var) for var in VARIABLES]


class CellStore:
    """A folder with the bucketed tables ``weather`` and ``labels``, and the ``sequences`` built from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.weather = BucketedTable(spark, f"{folder}/weather")
        self.labels = BucketedTable(spark, f"{folder}/labels")

    def store_weather(
        self,
        weather: DataFrame,
        n_buckets: int | None = None,
        stamps: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the weather table from a 4km cube, unless its commit metadata already matches ``stamps``.

        By default an existing table keeps its bucket count, and a new one gets one bucket per shuffle partition.
        """
        if not (stamps and self.weather.has(stamps)):
            n_buckets = n_buckets or (
                self.weather.n_buckets if self.weather.exists() else n_tasks(weather)
            )
            self.weather.overwrite(
                _build_weather_blocks(weather), "cell", n_buckets, stamps
            )

    def store_labels(
        self, observations: DataFrame, stamps: CommitMetadata | None = None
    ) -> None:
        """Overwrite the labels table with daily yes/no observation counts, bucketed like the weather table."""
        n_buckets = self.weather.n_buckets
        if not (
            stamps and self.labels.has(stamps) and self.labels.n_buckets == n_buckets
        ):
            self.labels.overwrite(
                _count_daily_labels(observations), "cell", n_buckets, stamps
            )

    def _series(self) -> DataFrame:
        """Collect each cell's ``blocks`` into a map by block number. They share a file, so no shuffle is needed."""
        blocks = map_from_entries(collect_list(struct("block", struct(*VARIABLES))))
        return force_shuffle_join(
            self.weather.read()
            .groupBy("cell", "lat", "lon")
            .agg(blocks.alias("blocks"))
        )

    def sequences(self, n_days: int = 90) -> DataFrame:
        """Build one training example per labelled day for each cell that has weather.

        Each variable is an array over the ``n_days`` days up to and including that day, oldest first, with nulls
        for missing values. ``species_ids``, ``phenophase_ids``, ``n_yes`` and ``n_no`` are parallel arrays
        sorted by species and phenophase.
        """
        examples = self.labels.read().join(self._series(), "cell")
        label_ids = (
            col(f"labels.{name}").alias(f"{name}s") for name in SPECIES_PHENOPHASE_KEY
        )
        weather_arrays = _slice_trailing_window("observation_date", n_days)
        return examples.select(
            "lat",
            "lon",
            "observation_date",
            *weather_arrays,
            *label_ids,
            "labels.n_yes",
            "labels.n_no",
        )

    def store_sequences(self, n_days: int = 90) -> Table:
        """Write ``sequences`` to ``sequences/{n_days}``, partitioned by season."""
        table = sequence_table(self.spark, f"{self.folder}/sequences/{n_days}")
        table.overwrite(self.sequences(n_days))
        return table

    def with_sequences(self, df: DataFrame, date_col: str, n_days: int) -> DataFrame:
        """Add trailing weather arrays by ``latitude``, ``longitude`` and ``date_col``; null if no cell matches.

        Only distinct cell-date pairs are shuffled to the weather buckets. The results are joined back with
        a salted join, so the rows of a hot cell stay distributed across tasks.
        """
        with_cells = materialize(with_cell_id(df))
        counts = materialize(with_cells.groupBy("cell", date_col).count())
        lookup_keys = counts.select("cell", date_col).repartition(
            self.weather.n_buckets, "cell"
        )
        sequences = lookup_keys.join(self._series(), "cell").select(
            "cell", date_col, *_slice_trailing_window(date_col, n_days)
        )
        return salted_join(
            with_cells, sequences, ["cell", date_col], "left", counts
        ).select(*df.columns, *VARIABLES)
