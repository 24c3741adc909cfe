"""Extend matches along their diagonals to maximal repeats, without joining the texts themselves.

Each word window is identified by its first occurrence, so two windows are equal if and only if they have the same
first occurrence. A *chain* is a sequence of a text's windows whose first occurrences are consecutive positions
elsewhere, and a *segment* (the ``stretch`` column) is a sequence of chains with no gaps. Where a chain ends, its
source either differs or is itself a repeat. In the latter case a source segment starts at that position, and comparing
its chains with the text's following chains gives the length of the extension.

Matches are extended in both directions, 1 and -1 (the ``way`` column). Positions are multiplied by the direction, so
both are handled as forward scans. A *run* is a chain as traversed in one direction: its source, its start position
in that source, and its length.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from leafline.llm.rows import store
from leafline.operators.skew import skew_aware_join, salted_join


class _Chain(NamedTuple):
    """Windows ``[start, stop)`` of shard row ``owner``, which match the source at an offset of ``shift``."""

    owner: int
    doc_id: int
    stretch: int
    start: int
    stop: int
    source_id: int
    shift: int

    def run(self, direction: int) -> tuple[int, int, int]:
        return (
            self.source_id,
            (self.start if direction == 1 else 1 - self.stop) + direction * self.shift,
            self.stop - self.start,
        )


CHAIN_SCHEMA = ", ".join(f"{field} BIGINT" for field in ("receiver", *_Chain._fields))

_LINK_COLUMNS = ["source_id", "way", "at", "next_id", "next_at"]


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )[: len(columns[0])]


def build_chains(shard: int, windows: np.ndarray) -> pa.Table:
    """Build a shard's chains as a table with ``CHAIN_SCHEMA``.

    ``windows`` must be in order. Each has its row index, document id and position, followed by the document id and
    position of its first occurrence.
    """
    row_indices, doc_ids, positions, source_ids, source_positions = windows[
        :, (windows[1:3] != windows[3:]).any(axis=0)
    ]
    gaps = positions - np.arange(len(positions))
    shifts = source_positions - positions
    start_mask = _change_mask(row_indices, gaps, source_ids, shifts)
    segment_ids = np.cumsum(_change_mask(row_indices, gaps))
    start_columns = [
        column[start_mask] for column in (row_indices, doc_ids, segment_ids, positions)
    ]
    columns = [
        *start_columns,
        positions[np.roll(start_mask, -1)] + 1,
        source_ids[start_mask],
        shifts[start_mask],
    ]
    return pa.table(
        [np.full(start_mask.sum(), shard), *columns], ["receiver", *_Chain._fields]
    )


def with_source_segments(chains: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Union materialised chains with, for each shard, the ``runs`` of every source segment that extends a match in it.

    A duplicated id does not identify a single text, so it contributes no segments and runs sourced from it have
    zero length.
    """
    duplicate_ids = store(doc_ids.groupBy("doc_id").count().filter("count > 1"))
    joined_df = skew_aware_join(
        chains, duplicate_ids.toDF("source_id", "n_sources"), ["source_id"], "left"
    )
    directed_runs = joined_df.withColumn(
        "way", expr("explode(array(1, -1))")
    ).selectExpr(
        "*",
        "IF(way = 1, start, 1 - stop) AS entry",
        "struct(source_id AS id, entry + way * shift AS at, nvl2(n_sources, 0, stop - start) AS length) AS run",
    )
    segment_keys = ("receiver", "stretch", "way")
    runs_with_next = directed_runs.withColumn(
        "next", lead("run").over(Window.partitionBy(*segment_keys).orderBy("entry"))
    )
    links = runs_with_next.filter("next IS NOT NULL AND source_id < doc_id").selectExpr(
        "source_id", "way", "run.at + run.length", "next.id", "next.at", "receiver"
    )
    source_segments = (
        directed_runs.groupBy(*segment_keys, "doc_id")
        .agg(
            expr("min(entry) AS at"),
            expr("sort_array(collect_list(struct(entry, run))).run AS runs"),
        )
        .join(duplicate_ids, "doc_id", "left_anti")
        .selectExpr("doc_id", "way", "at", "runs[0].id", "runs[0].at", "runs")
    )
    matched_segments = salted_join(
        store(links.toDF(*_LINK_COLUMNS, "receiver").distinct()),
        source_segments.toDF(*_LINK_COLUMNS, "runs"),
        _LINK_COLUMNS,
    )
    return chains.unionByName(
        matched_segments.select("receiver", *_LINK_COLUMNS[:3], "runs"),
        allowMissingColumns=True,
    )


def _extension_length(
    segment: list[_Chain],
    chain_index: int,
    direction: int,
    source_segments: dict[tuple, np.ndarray],
) -> int:
    """Count the windows beyond ``segment[chain_index]`` in ``direction`` where the text still matches its source."""
    source_id, pos, length = segment[chain_index].run(direction)
    chain_end = pos = pos + length
    source_runs = iter(())
    for i in range(
        chain_index + direction, len(segment) if direction == 1 else -1, direction
    ):
        text_run = segment[i].run(direction)
        if (source_run := next(source_runs, None)) is None:
            source_runs = (
                tuple(run.tolist())
                for run in source_segments.get((source_id, direction, pos), ())
            )
            source_run = next(source_runs, (source_id, pos, text_run[2]))
        if text_run != source_run:
            return (
                pos
                - chain_end
                + (
                    min(text_run[2], source_run[2])
                    if text_run[:2] == source_run[:2]
                    else 0
                )
            )
        pos += text_run[2]
    return pos - chain_end


def _columns_to_lists(table: pa.Table, columns: Sequence[str]) -> list[list[int]]:
    return [table[column].to_numpy().tolist() for column in columns]


def maximal_repeats(shard_table: pa.Table) -> np.ndarray:
    """Return each repeat's owner, start, stop, source and shift, given a shard's rows from ``with_source_segments``.

    The repeats cover all chains whose source has a lower id. Each is maximal, and none is contained in another.
    """
    segment_table = shard_table.filter(shard_table["runs"].is_valid())
    runs = np.column_stack(
        [field.to_numpy() for field in pc.list_flatten(segment_table["runs"]).flatten()]
    )
    ends = np.cumsum(pc.list_value_length(segment_table["runs"]).to_numpy())
    source_segments = dict(
        zip(
            zip(*_columns_to_lists(segment_table, _LINK_COLUMNS[:3])),
            np.split(runs, ends),
        )
    )
    chain_table = shard_table.filter(shard_table["runs"].is_null()).select(
        _Chain._fields
    )
    chain_columns = _columns_to_lists(
        chain_table.sort_by([("stretch", "ascending"), ("start", "ascending")]),
        _Chain._fields,
    )
    repeats = []
    for _, chains in itertools.groupby(
        map(_Chain, *chain_columns), lambda chain: chain.stretch
    ):
        segment, segment_repeats = list(chains), []
        for chain_index, chain in enumerate(segment):
            if chain.source_id < chain.doc_id and not (
                segment_repeats and chain.stop <= segment_repeats[-1].stop
            ):
                n_before, n_after = (
                    _extension_length(segment, chain_index, direction, source_segments)
                    for direction in (-1, 1)
                )
                while (
                    segment_repeats
                    and segment_repeats[-1].start >= chain.start - n_before
                ):
                    segment_repeats.pop()
                segment_repeats.append(
                    chain._replace(
                        start=chain.start - n_before, stop=chain.stop + n_after
                    )
                )
        repeats += [(repeat.owner, *repeat[3:]) for repeat in segment_repeats]
    return np.array(repeats, np.int64).reshape(-1, 5).T
