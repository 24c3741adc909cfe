"""Cluster near-duplicate documents using an exact, tiled comparison of their SimHash fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. So is
the sum of popcount differences over disjoint segments of the 64 bits, and more segments prune more
pairs. Distinct fingerprints are therefore bucketed into tiles by *profile*, their per-segment
popcounts. An equi-join pairs only tiles whose profiles are within the Hamming radius, and each pair
is compared bitwise in NumPy. Larger corpora use more segments, which keeps the number of comparisons
per fingerprint roughly constant without affecting the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
)

from leafline.llm.components import connected_components, find_component_roots
from leafline.llm.rows import select_ids_and_texts, deduplicate_by_group, row_key
from leafline.llm.texts import Words, concat_ranges, make_text_udf
from leafline.operators.skew import skew_aware_join, force_shuffle_join
from leafline.storage.scratch import materialize

SHINGLE_SEED = 42

# Comparing two tiles uses nine bytes of memory per fingerprint pair.
TILE_SIZE = 1024

# Limit profile granularity, because a tile is shuffled once for each profile it is paired with.
MAX_SEGMENTS, MAX_NEIGHBOURS = 16, 300

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    buffer, offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = offsets[first_words].tolist()
    ends = (offsets[first_words + np.repeat(widths, n_shingles)] - 1).tolist()
    data = buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], SHINGLE_SEED) for start, end in zip(starts, ends)],
        "<u8",
    )

    bin_offsets = words.owners[first_words] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, including duplicates.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces.
    A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )(text)


def _profile_offsets(n_segments: int, radius: int, base: int) -> list[int]:
    """List the offsets to all profiles within L1 distance ``radius``, encoded in ``base`` with a digit per segment."""
    if n_segments == 0:
        return [0]
    deltas = range(-radius, radius + 1)
    return [
        delta + base * rest
        for delta in deltas
        for rest in _profile_offsets(n_segments - 1, radius - abs(delta), base)
    ]


def _plan_profiles(
    n_fingerprints: int, radius: int, tile_size: int
) -> tuple[Column, list[int]]:
    """Return the coarsest profile whose expected bucket size fits a tile, and its non-negative neighbour offsets.

    The estimate assumes uniformly random fingerprints.
    """
    plan = None
    for n_segments in range(1, MAX_SEGMENTS + 1):
        masks = [
            sum(1 << bit for bit in range(segment, 64, n_segments))
            for segment in range(n_segments)
        ]
        base = masks[0].bit_count() + radius + 1
        offsets = [
            offset
            for offset in _profile_offsets(n_segments, radius, base)
            if offset >= 0
        ]
        if plan and len(offsets) > MAX_NEIGHBOURS:
            break
        signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
        popcounts = [
            bit_count(col("fingerprint").bitwiseAND(mask)).cast("long")
            for mask in signed_masks
        ]
        plan = (
            sum(
                popcount * base**position for position, popcount in enumerate(popcounts)
            ),
            offsets,
        )
        collision_prob = math.prod(
            math.comb(2 * bits, bits) / 4**bits for bits in map(int.bit_count, masks)
        )
        if n_fingerprints * collision_prob <= tile_size:
            break
    return plan


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            a = left.values.to_numpy()
            b = right.values.to_numpy()
            distances = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(b))
            is_distinct = a[rows] != b[columns]
            if is_distinct.any():
                yield find_component_roots(
                    a[rows[is_distinct]], b[columns[is_distinct]]
                )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized. Each tile pair emits a spanning forest of its matches, so a
    dense cluster never yields all its pairs. Skewed profiles are split into several tiles, whose pairs are
    distributed across tasks.
    """
    profile, offsets = _plan_profiles(fingerprints.count(), radius, tile_size)
    profiled = fingerprints.select("fingerprint", profile.alias("profile"))
    profiles = materialize(
        profiled.groupBy("profile").agg(ceil(count("*") / tile_size).alias("n_tiles"))
    )
    tiles = (
        skew_aware_join(profiled, profiles, ["profile"])
        .groupBy("profile", expr("pmod(xxhash64(fingerprint), n_tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("left"))
    )
    neighbours = profiles.withColumn("move", explode(lit(offsets))).withColumn(
        "other", expr("profile + move")
    )
    pairs = (
        force_shuffle_join(neighbours)
        .join(profiles.toDF("other", "n_other_tiles"), "other")
        .withColumn("tile", expr("explode(sequence(0, n_tiles - 1))"))
        .join(force_shuffle_join(tiles), ["profile", "tile"])
        .withColumn(
            "other_tile",
            expr("explode(sequence(IF(move = 0, tile, 0), n_other_tiles - 1))"),
        )
        .join(
            force_shuffle_join(tiles.toDF("other", "other_tile", "right")),
            ["other", "other_tile"],
        )
    )
    edges = pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius=radius), "node BIGINT, root BIGINT"
    )
    return edges.filter("node != root").toDF("a", "b")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (its cluster's smallest key, with null ids last)."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 64"
        )
    simhash = fingerprint("text", shingle_words)
    hashed = materialize(
        select_ids_and_texts(docs).select(
            row_key().alias("key"), simhash.alias("fingerprint")
        )
    )
    min_key = expr("min(struct(key.doc_id IS NULL AS no_id, key)) AS first")
    fingerprints = materialize(hashed.groupBy("fingerprint").agg(min_key))

    edges = materialize(link_fingerprints(fingerprints, max_distance, tile_size))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component_keys = (
        components.join(fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_keys = fingerprints.join(
        skew_aware_join(components, materialize(component_keys), ["component"]),
        "fingerprint",
        "left",
    )
    canonical_keys = materialize(
        canonical_keys.selectExpr(
            "fingerprint", "coalesce(leader, first).key AS keeper"
        )
    )
    return skew_aware_join(hashed, canonical_keys, ["fingerprint"])


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no words share
    fingerprint 0 and are matched like any other. ``component_id`` is null if every id in the cluster is null.

    Null texts have no words, and long texts are shingled in full. Duplicate rows produce duplicate results. Other
    columns are ignored, and empty input produces empty output.
    """
    clustered = _with_canonical_keys(docs, shingle_words, max_distance, tile_size)
    return clustered.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster found by ``cluster_near_duplicates``.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    return deduplicate_by_group(
        docs, _with_canonical_keys(docs, shingle_words, max_distance, TILE_SIZE)
    )
