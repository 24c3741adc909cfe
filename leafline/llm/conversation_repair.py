"""Repair conversations so that user and assistant turns strictly alternate after an optional system turn.

The minimum-cost edits are found by a parallel Viterbi pass that relies on rank convergence (Maleki, Musuvathi and
Mytkowicz, 2014), so that no task holds more than one chunk of a conversation:

1. Each chunk computes its backward costs speculatively, assuming it is the last chunk of its conversation.
2. Fix-up passes recompute chunks from the cost vectors seen at chunk boundaries, stopping early once a vector
   differs from the speculative one by a constant. The passes repeat until no new vector appears.
3. A prefix scan resolves the boundaries, and each chunk traces its edits from its actual vector and entry state.

A chunk may never converge, for example in a long run of turns from one role. Recomputing it only from its
neighbour's vector would then take one pass per chunk. Since there are few distinct vectors, each chunk is instead
recomputed from all of them, and the prefix scan doubles its stride on every iteration.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
)

from leafline.llm import turn_lattice as lattice
from leafline.llm.rows import store
from leafline.llm.turn_lattice import CLOSING_COSTS, STATES, ChunkBatch
from leafline.operators.skew import skew_aware_join, flag_last

CHUNK_ROWS = 256

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

# The join key wraps the conversation id in a struct, which makes joins null-safe.
_CHUNK_KEYS = ["key", "chunk"]

_WHITESPACE = r"' \t\n\u000B\u000C\r'"
_EDITS_SCHEMA = "ARRAY<STRUCT<initial STRING, cost INT, row INT, state INT>>"


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(STATES)).astype(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, len(STATES), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int32).ravel())


def _speculate_opening_costs(symbols: pa.Array) -> pa.Array:
    return _to_list_array(ChunkBatch(symbols).opening_costs(np.array(CLOSING_COSTS)))


def _recompute_opening_costs(
    symbols: pa.Array,
    speculative_openings: pa.Array,
    *,
    closings: Sequence[Sequence[int]],
) -> pa.Array:
    batch = ChunkBatch(symbols)
    speculative_closing = np.array(CLOSING_COSTS)
    openings = np.hstack(
        [
            batch.fix_up(
                np.array(closing), speculative_closing, _to_matrix(speculative_openings)
            )
            for closing in closings
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(symbols) + 1, dtype=np.int32) * len(closings),
        _to_list_array(openings),
    )


def _exit_states(symbols: pa.Array, closing: pa.Array) -> pa.Array:
    batch = ChunkBatch(symbols)
    costs = batch.backward_costs(_to_matrix(closing))
    return _to_list_array(
        np.column_stack([batch.trace(costs, state)[1] for state in STATES])
    )


def _trace_edits(symbols: pa.Array, closing: pa.Array, entry: pa.Array) -> pa.Array:
    batch = ChunkBatch(symbols)
    return batch.trace(batch.backward_costs(_to_matrix(closing)), entry.to_numpy())[0]


def _assign_chunks(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign consecutive ``chunk`` numbers to the rows of long conversations and flag duplicate content as ``seen``.

    Rows are ranked by a range-partitioned sort, which can split even identical rows across partitions. The
    broadcast offsets table has only one row per partition.
    """
    sort_cols = ("key", "turn", "content", "origin")
    sorted_df = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed_df = store(
        sorted_df.withColumns(
            {"task": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy("task").agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    offsets = partition_stats.select(
        "task",
        (F.sum("n").over(Window.orderBy("task")) - col("last") - 1).alias("offset"),
    )
    ranked_df = indexed_df.join(broadcast(offsets), "task").selectExpr(
        "key",
        "turn",
        "content",
        f"(place + offset) DIV {chunk_rows} AS chunk",
        "-place AS earliness",
    )
    return flag_last(ranked_df, ["key", "content"], ["earliness"]).withColumn(
        "seen", ~col("is_last")
    )


def _aggregate_chunks(df: DataFrame) -> DataFrame:
    """Return one row per chunk with its ordered ``turns``, each with its ``fault``, and their lattice ``symbols``."""
    last_char_expr = (
        f"right(trim(TRAILING {_WHITESPACE} FROM content.text), 1) AS ending"
    )
    turns_expr = """
        transform(rows, (row, i) -> struct(
            row.turn, row.content.role, row.content.text,
            CASE WHEN row.ending = '' THEN 'blank'
                 WHEN row.seen OR array_position(rows.content, row.content) <= i THEN 'duplicate'
                 WHEN row.ending NOT IN ('.', '!', '?') THEN 'truncated'
            END AS fault))"""
    symbols_expr = f"""
        transform(turns, turn -> IF(
            turn.fault IN ('blank', 'duplicate'),
            {lattice.UNUSABLE},
            CASE left(turn.role, 1)
                WHEN 's' THEN {lattice.SYSTEM} WHEN 'u' THEN {lattice.USER} WHEN 'a' THEN {lattice.ASSISTANT}
                ELSE {lattice.OTHER}
            END + IF(turn.fault = 'truncated', {lattice.TRUNCATED}, 0)))"""
    sorted_rows = expr(
        f"sort_array(collect_list(struct(turn, content, seen, {last_char_expr}))) AS rows"
    )
    chunks = df.groupBy(*_CHUNK_KEYS).agg(sorted_rows)
    return chunks.selectExpr(*_CHUNK_KEYS, f"{turns_expr} AS turns").withColumn(
        "symbols", expr(symbols_expr)
    )


def _build_boundary_maps(chunks: DataFrame) -> tuple[list[list[int]], DataFrame]:
    """Return the reachable boundary cost vectors and, per chunk, a ``map`` from closing vector to opening vector.

    Vectors are identified by their index in the list. The four entries of a vector differ by at most the cost of
    a few edits, so the list stays short for any input.
    """
    vectors = [list(CLOSING_COSTS)]
    speculative_openings = arrow_udf(_speculate_opening_costs, "ARRAY<INT>")("symbols")
    costs_df = store(
        chunks.select(
            *_CHUNK_KEYS, "symbols", array(speculative_openings).alias("openings")
        )
    )
    while True:
        distinct_openings = costs_df.select(explode("openings")).distinct().collect()
        new_vectors = sorted(
            vector for (vector,) in distinct_openings if vector not in vectors
        )
        if not new_vectors:
            vector_ids = transform(
                "openings",
                lambda vector: array_position(lit(vectors), vector).cast("int") - 1,
            )
            return vectors, costs_df.select(*_CHUNK_KEYS, vector_ids.alias("map"))
        recompute_udf = arrow_udf(
            lambda *columns: _recompute_opening_costs(*columns, closings=new_vectors),
            "ARRAY<ARRAY<INT>>",
        )
        costs_df = store(
            costs_df.withColumn(
                "openings",
                concat("openings", recompute_udf("symbols", col("openings")[0])),
            )
        )
        vectors += new_vectors


def _shift_chunk_values(chunks: DataFrame, offset: int, value_expr: str) -> DataFrame:
    """Select ``value_expr`` as ``outer``, re-keyed so that chunk ``i`` gets the value of chunk ``i + offset``."""
    return chunks.selectExpr(
        "key", f"chunk - ({offset}) AS chunk", f"{value_expr} AS outer"
    )


def _prefix_scan_maps(maps: DataFrame, direction: int, output_col: str) -> DataFrame:
    """Compute each chunk's incoming value by applying the ``map`` of every chunk in ``direction``, starting from 0.

    A converged chunk has a constant map, which resolves its neighbour immediately.
    """
    unresolved_expr = "array_min(map) < array_max(map)"
    neighbours = maps.select(*_CHUNK_KEYS).join(
        _shift_chunk_values(maps, direction, "map"), _CHUNK_KEYS, "left"
    )
    scan_df = neighbours.selectExpr(
        *_CHUNK_KEYS,
        "outer IS NULL AS is_outermost",
        "coalesce(outer, array(0)) AS map",
    )
    scan_df, stride = store(scan_df), direction
    while not scan_df.filter(unresolved_expr).isEmpty():
        composed_map = expr(
            f"IF({unresolved_expr}, transform(outer, value -> map[value]), map)"
        )
        joined_df = scan_df.join(
            _shift_chunk_values(scan_df, stride, "map"), _CHUNK_KEYS, "left"
        )
        scan_df = store(joined_df.withColumn("map", composed_map).drop("outer"))
        stride = 2 * stride
    return scan_df.selectExpr(*_CHUNK_KEYS, "is_outermost", f"map[0] AS {output_col}")


def _with_boundary_state(chunks: DataFrame) -> DataFrame:
    """Add the columns that depend on neighbouring chunks. ``chunks`` must already be materialised with ``store``.

    The columns are ``closing`` (backward costs at the end of the chunk), ``entry`` (initial state), ``before``
    (the preceding turn) and ``is_last``.
    """
    vectors, cost_maps = _build_boundary_maps(chunks)
    closings = _prefix_scan_maps(cost_maps, 1, "vector").select(
        *_CHUNK_KEYS,
        col("is_outermost").alias("is_last"),
        lit(vectors)[col("vector")].alias("closing"),
    )
    exit_states = arrow_udf(_exit_states, "ARRAY<INT>")("symbols", "closing")
    last_turn = expr(
        "struct(element_at(turns.turn, -1) AS turn, element_at(turns.role, -1) AS role) AS last_turn"
    )
    chunk_ends = chunks.select(*_CHUNK_KEYS, "symbols", last_turn).join(
        closings, _CHUNK_KEYS
    )
    chunk_ends = store(chunk_ends.withColumn("map", exit_states).drop("symbols"))
    boundaries = chunk_ends.join(
        _prefix_scan_maps(chunk_ends, -1, "entry"), _CHUNK_KEYS
    ).join(_shift_chunk_values(chunk_ends, -1, "last_turn"), _CHUNK_KEYS, "left")
    return chunks.join(
        boundaries.selectExpr(
            *_CHUNK_KEYS, "is_last", "closing", "entry", "outer AS before"
        ),
        _CHUNK_KEYS,
    )


def _apply_edits(chunks: DataFrame) -> DataFrame:
    """Trace each chunk's edits and apply them. The text stays in the JVM and is never sent to the UDF."""
    symbols = expr(f"IF(is_last, array_append(symbols, {lattice.END}), symbols)")
    prev_turn, prev_role = (
        f"IF(i = 0, before.{field}, turns[i - 1].{field})" for field in ("turn", "role")
    )
    gaps_expr = f"transform(turns, (t, i) -> IF(t.turn > {prev_turn}, try_subtract(t.turn - 1, {prev_turn}), 0))"
    illegal_expr = f"filter(turns, (t, i) -> concat(left({prev_role}, 1), left(t.role, 1)) NOT IN ('su', 'ua', 'au'))"
    repaired_expr = f"""
        transform(filter(edits, edit -> edit.initial != 'D'), edit -> struct(
            IF(edit.initial = 'I', NULL, turns[edit.row].turn) AS turn,
            CASE WHEN edit.initial = 'K' THEN turns[edit.row].role
                 WHEN edit.state = {lattice.AFTER_USER} THEN 'user'
                 ELSE 'assistant'
            END AS role,
            IF(edit.initial = 'I', '', turns[edit.row].text) AS text))"""
    return chunks.withColumn(
        "edits", arrow_udf(_trace_edits, _EDITS_SCHEMA)(symbols, "closing", "entry")
    ).selectExpr(
        "key.conv_id",
        "chunk",
        "is_last AND before IS NULL AS is_whole",
        f"aggregate({gaps_expr}, 0L, (total, n) -> try_add(total, n)) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"bigint(size({illegal_expr})) AS illegal",
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "array_join(edits.initial, '') AS audit",
        f"{repaired_expr} AS repaired",
    )


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repair a table of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation ``chunk``.

    A conversation of up to ``chunk_rows`` rows forms a single chunk, flagged ``is_whole``. For a longer one, combine
    the chunks in ``chunk`` order. The combined result does not depend on where the conversation is split.

    A row's fault is the first that applies of ``blank`` (no words), ``duplicate`` (same role and text as an earlier
    row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). The output counts each fault, the ``gaps`` in the
    turn numbers and the ``illegal`` transitions, whose role initials are not ``su``, ``ua`` or ``au``.

    Keeping a row costs 0, relabelling it as user or assistant 3, inserting an empty turn 3, and deleting a row 4.
    Blank and duplicate rows are always deleted. Retaining a truncated row costs an extra 3. ``audit`` holds the
    initials of the edit sequence with the lowest ``cost``, with ties broken alphabetically. ``repaired`` holds the
    resulting turns, each with its original ``turn``, or null if it was inserted.

    Rows are ordered by turn (nulls first), then by role and text, so identical rows are adjacent. A null role or
    text is treated as empty, and long texts are not truncated. Rows with a null ``conv_id`` form one conversation.
    ``gaps`` is null if it overflows a long. Other columns are ignored, and empty input produces empty output.
    """
    if chunk_rows < 1:
        raise ValueError("A chunk must hold at least one row")
    keyed_df = turns.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) AS turn",
        "struct(coalesce(string(role), '') AS role, coalesce(string(text), '') AS text) AS content",
    )
    long_conversations = store(
        keyed_df.groupBy("key").count().filter(col("count") > chunk_rows)
    )
    joined_df = skew_aware_join(keyed_df, long_conversations, ["key"], "left")
    chunks = _aggregate_chunks(
        joined_df.filter("count IS NULL").selectExpr(
            "*", "0L AS chunk", "false AS seen"
        )
    ).selectExpr(
        "*",
        "true AS is_last",
        f"array{CLOSING_COSTS} AS closing",
        f"{lattice.START} AS entry",
        "CAST(NULL AS STRUCT<turn BIGINT, role STRING>) AS before",
    )
    if not long_conversations.isEmpty():
        split_chunks = store(
            _aggregate_chunks(
                _assign_chunks(joined_df.filter("count IS NOT NULL"), chunk_rows)
            )
        )
        chunks = chunks.unionByName(_with_boundary_state(split_chunks))
    return _apply_edits(chunks)


def repaired_turns(chunks: DataFrame) -> DataFrame:
    """Explode repaired chunks into one row per turn. Sort by ``chunk`` and ``position`` for conversation order."""
    turns = chunks.selectExpr(
        "conv_id", "chunk", "posexplode(repaired) AS (position, repaired)"
    )
    return turns.select("conv_id", "chunk", "position", "repaired.*")


def repair_report(chunks: DataFrame) -> DataFrame:
    """Sum the ``COUNTS`` columns of the repaired chunks for each conversation."""
    totals = (
        expr(f"IF(count({name}) = count(*), try_sum({name}), NULL) AS {name}")
        for name in COUNTS
    )
    return chunks.groupBy("conv_id").agg(*totals)
