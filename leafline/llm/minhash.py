"""Fingerprint documents with MinHash (Broder, 1997) and cluster those with similar shingle sets.

For each of many random permutations, a fingerprint stores 16 bits of the text's minimum shingle hash. The
fraction of positions at which two fingerprints match approximates the Jaccard similarity of the texts.
Texts that match on a whole *band* of positions share a locality-sensitive hashing (LSH) bucket, and are
connected by an edge if their exact similarity meets the threshold.

Buckets are never exploded into all candidate pairs. Members are first verified against one representative,
the *hub*, which resolves a large cluster of near-duplicates in linear time. Buckets that still span several
components are then compared in tiles, using each member's symmetric difference from the hub's shingle set,
so no text is read again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from leafline.llm.components import connected_components, find_component_roots
from leafline.llm.rows import select_ids_and_texts, deduplicate_by_group, row_key, store
from leafline.llm.texts import (
    Words,
    binary_array,
    concat_texts,
    sizes_to_offsets,
    concat_ranges,
    records,
    mix64,
    make_text_udf,
    text_slices,
    window_hashes,
)
from leafline.operators.skew import skew_aware_join, force_shuffle_join, salted_join

# A tile holds about TILE_TEXTS texts, or fewer if they differ from their hub by over SHINGLES_PER_TEXT shingles each.
TILE_TEXTS, SHINGLES_PER_TEXT = 1024, 512

# Tiles are multiplied in blocks of this many shingles, which bounds the matrix size and keeps float32 sums exact.
STRIP_SHINGLES = 2048

_IDENTITY = "struct(text_hash, xxhash64(fingerprint) AS print_hash) AS identity"


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are only comparable if computed with the same settings.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. A shorter text, including a null or
    empty one, yields a single shingle. Texts with similarity ``s`` share a band with probability
    ``1 - (1 - s ** band_size) ** n_bands``, which is 0.99995 at 0.8 with the defaults.
    """

    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.n_bands, self.band_size) < 1:
            raise ValueError("shingle_words, n_bands and band_size must be at least 1")

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and each text's start offset."""
        words = Words(pc.ascii_lower(texts))
        offsets = sizes_to_offsets(np.maximum(words.counts, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        n_shingles = np.diff(offsets) - self.shingle_words + 1
        hashes = window_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], n_shingles)
        ]
        return mix64(hashes), sizes_to_offsets(n_shingles)[:-1]

    def _shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in text_slices(texts):
            shingles, starts = self._shingles(texts[chunk])
            for sorted_hashes in map(
                np.sort, np.split(shingles.view(np.int64), starts[1:])
            ):
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute ``fingerprint`` for a small Arrow batch of texts within a task."""
        shingles, starts = self._shingles(texts)
        n_hashes = self.n_bands * self.band_size
        # With an odd multiplier, multiply-add modulo 2 ** 64 is a permutation from a universal hash family.
        multipliers, increments = mix64(
            mix64(np.arange(2 * n_hashes) + 1) + np.uint64(self.seed)
        ).reshape(2, -1)
        min_hashes = np.empty((len(texts), n_hashes), np.uint64)
        permuted = np.empty_like(shingles)
        for i, (multiplier, increment) in enumerate(
            zip(multipliers | np.uint64(1), increments, strict=True)
        ):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += increment
            min_hashes[:, i] = np.minimum.reduceat(permuted, starts)
        return binary_array(
            mix64(min_hashes).astype("<u2").ravel(),
            np.arange(len(texts) + 1) * 2 * n_hashes,
        )

    def _differences(self, texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        sizes, differences = [], []
        for shingles, hub_shingles in zip(
            self._shingle_sets(texts), self._shingle_sets(hub_texts), strict=True
        ):
            sizes.append((len(shingles), len(hub_shingles)))
            differences.append(np.setxor1d(shingles, hub_shingles, assume_unique=True))
        n_shingles, n_hub_shingles = np.array(sizes, np.int64).reshape(-1, 2).T
        diff_sizes = np.array([len(difference) for difference in differences], np.int64)
        return records(
            jaccard=_jaccard(n_shingles + n_hub_shingles, diff_sizes),
            n_shingles=n_shingles,
            difference=pa.array(differences, pa.list_(pa.int64())),
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the MinHash signature of the full text, two bytes per hash. Equal texts have equal fingerprints."""
        return make_text_udf(self.fingerprints, pa.binary())(text)

    def buckets(self, fingerprint: Column | str) -> Column:
        """Return an array of LSH bucket keys, one hash per band of the fingerprint."""
        band_bytes = 2 * self.band_size
        bands = (
            substring(fingerprint, i * band_bytes + 1, band_bytes)
            for i in range(self.n_bands)
        )
        return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))

    def compare(self, text: Column | str, other: Column | str) -> Column:
        """Return a struct of the exact ``jaccard``, the first text's ``n_shingles`` and the symmetric ``difference``."""
        return_type = "jaccard DOUBLE, n_shingles BIGINT, difference ARRAY<BIGINT>"
        return arrow_udf(
            lambda texts, other_texts: self._differences(texts, other_texts),
            return_type,
        )(text, other)


def _jaccard(summed_sizes: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
    """Compute Jaccard similarity from the sum of two sets' sizes and the size of their symmetric difference."""
    return (summed_sizes - diff_sizes) / (summed_sizes + diff_sizes)


def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``estimate_jaccard`` for an Arrow batch of fingerprint pairs within a task."""
    both_valid = pc.and_(left.is_valid(), right.is_valid())
    (left_data, offsets), (right_data, right_offsets) = (
        concat_texts(side.filter(both_valid)) for side in (left, right)
    )
    if not np.array_equal(offsets, right_offsets):
        raise ValueError("Fingerprints of different settings cannot be compared")
    n_equal = np.diff(
        sizes_to_offsets(left_data.view("<u2") == right_data.view("<u2"))[offsets // 2]
    )
    return pc.replace_with_mask(
        pa.nulls(len(left), pa.float64()),
        both_valid,
        pa.array(2 * n_equal / np.diff(offsets)),
    )


def estimate_jaccard(fingerprint: Column | str, other: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching fingerprint positions. Null if either is null."""
    return arrow_udf(likenesses, "double")(fingerprint, other)


def _bucket_members(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a (``bucket``, ``node``, ``hub``) row for each non-hub member of every bucket with multiple texts."""
    bands = texts.select(
        "node", explode(minhash.buckets("fingerprint")).alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("count")
    )
    shared_buckets = store(buckets.filter("count > 1"))
    return store(
        salted_join(
            bands, shared_buckets.drop("count"), ["bucket"], counts=shared_buckets
        ).filter("node != hub")
    )


def _verify_against_hubs(
    docs: DataFrame, texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Run ``MinHash.compare`` on each distinct (``node``, ``hub``) pair, fetching only texts that share a bucket."""
    candidates = store(members.select("node", "hub").distinct())
    candidate_nodes = candidates.selectExpr(
        "explode(array(node, hub)) AS node"
    ).distinct()
    lookup_keys = store(
        texts.join(candidate_nodes, "node").selectExpr(
            "struct(doc_id, text_hash) AS key", "node"
        )
    )
    matched_docs = skew_aware_join(
        docs.select(row_key().alias("key"), "text"), lookup_keys, ["key"]
    )
    node_texts = store(matched_docs.select("node", "text").dropDuplicates(["node"]))
    hub_texts = node_texts.toDF("hub", "hub_text").join(
        candidates.select("hub").distinct(), "hub"
    )
    with_text = candidates.join(force_shuffle_join(node_texts), "node")
    pairs = salted_join(
        with_text, hub_texts, ["hub"], counts=candidates.groupBy("hub").count()
    )
    comparisons = pairs.select(
        "node", "hub", minhash.compare("text", "hub_text").alias("compared")
    )
    return store(comparisons.select("node", "hub", "compared.*"))


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets in ``left`` and ``right`` by multiplying incidence matrices."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_incidence_blocks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        columns = pc.index_in(sets.flatten(), pa.array(common)).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        for start in range(0, len(common), STRIP_SHINGLES):
            block = np.zeros(
                (len(sets), min(STRIP_SHINGLES, len(common) - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + STRIP_SHINGLES)
            block[rows[in_block], columns[in_block] - start] = 1
            yield block

    counts = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        iter_incidence_blocks(left), iter_incidence_blocks(right), strict=True
    ):
        counts += left_block @ right_block.T
    return counts


def _link_tiles(
    batches: Iterator[pa.RecordBatch], min_jaccard: float
) -> Iterator[pa.RecordBatch]:
    """Merge the components of similar texts in each tile pair and yield their roots.

    The symmetric difference of two texts equals the symmetric difference of their differences from the hub.
    """
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            (a, sizes_a, diffs_a), (b, sizes_b, diffs_b) = (
                left.values.flatten(),
                right.values.flatten(),
            )
            a = a.to_numpy()
            b = b.to_numpy()
            summed_sizes = np.add.outer(sizes_a.to_numpy(), sizes_b.to_numpy())
            summed_diffs = np.add.outer(
                diffs_a.value_lengths().to_numpy(), diffs_b.value_lengths().to_numpy()
            )
            is_similar = (
                _jaccard(
                    summed_sizes,
                    summed_diffs - 2 * _intersection_sizes(diffs_a, diffs_b),
                )
                >= min_jaccard
            )
            rows, columns = np.nonzero(is_similar & (a[:, None] != b))
            if len(rows):
                yield find_component_roots(a[rows], b[columns])


def _find_remaining_edges(
    members: DataFrame,
    comparisons: DataFrame,
    components: DataFrame,
    min_jaccard: float,
    tile_texts: int,
) -> DataFrame:
    """Find edges (``a``, ``b``) that connect existing ``components`` wherever two bucket members are similar.

    Members of a bucket's largest component get their own tiles, which are never paired with each other.
    Buckets with the same members as another band's bucket are deduplicated.
    """
    tile_load = tile_texts * SHINGLES_PER_TEXT
    labeled = comparisons.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    loads = labeled.selectExpr(
        "node",
        "hub",
        "component",
        f"greatest(size(difference), {SHINGLES_PER_TEXT}) AS load",
    )
    unresolved_buckets = store(
        members.join(loads, ["node", "hub"])
        .groupBy("bucket", "hub", "component")
        .agg(expr("sum(load) AS load"), expr("bit_xor(xxhash64(node)) AS roll"))
        .groupBy("bucket", "hub")
        .agg(
            expr("max_by(component, struct(load, component)) AS largest"),
            expr(f"ceil((sum(load) - max(load)) / {tile_load}) AS n_mixed"),
            expr(f"ceil(max(load) / {tile_load}) AS n_pure"),
            expr("bit_xor(roll) AS roll"),
        )
        .filter("n_mixed > 0")
        .dropDuplicates(["hub", "roll"])
    )
    tile_expr = "IF(component = largest, n_mixed + pmod(xxhash64(node), n_pure), pmod(xxhash64(node), n_mixed))"
    member_expr = "struct(component, n_shingles, difference)"
    tile_pairs = (
        skew_aware_join(members, unresolved_buckets, ["bucket", "hub"])
        .join(force_shuffle_join(labeled), ["node", "hub"])
        .withColumn("tile", expr(tile_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_mixed + IF(tile < n_mixed, n_pure, 0) - 1))"),
        )
        .groupBy("bucket", least("tile", "other"), greatest("tile", "other"))
        .agg(
            expr(f"collect_list({member_expr}) FILTER (WHERE tile <= other) AS left"),
            expr(f"collect_list({member_expr}) FILTER (WHERE tile > other) AS right"),
            expr("every(tile = other) AS is_one_tile"),
        )
        .selectExpr("left", "IF(is_one_tile, left, right) AS right")
    )
    node_roots = tile_pairs.mapInArrow(
        partial(_link_tiles, min_jaccard=min_jaccard), "node BIGINT, root BIGINT"
    )
    return store(node_roots.filter("node != root").toDF("a", "b").distinct())


def _build_components(
    docs: DataFrame, minhash: MinHash, min_jaccard: float, tile_texts: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, each distinct text's ``node`` and minimum id, and each linked node's ``component``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    docs = select_ids_and_texts(docs)
    fingerprint = minhash.fingerprint("text").alias("fingerprint")
    fingerprints = store(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    distinct_texts = fingerprints.groupBy("text_hash", "fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    texts = store(distinct_texts.withColumn("node", monotonically_increasing_id()))

    members = _bucket_members(texts, minhash)
    comparisons = _verify_against_hubs(docs, texts, members, minhash)
    edges = comparisons.filter(col("jaccard") >= min_jaccard).selectExpr(
        "node AS a", "hub AS b"
    )
    components = connected_components(edges)
    remaining_edges = _find_remaining_edges(
        members, comparisons, components, min_jaccard, tile_texts
    )
    if not remaining_edges.isEmpty():
        components = connected_components(remaining_edges.union(components))
    return fingerprints, texts, components


def cluster_similar_documents(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    min_jaccard: float = 0.8,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``class_id``, the smallest id in its connected component.

    Two texts are connected if they share a band and their shingles have a Jaccard similarity of at least
    ``min_jaccard``. Every such edge counts regardless of bucket size, and ``tile_texts`` does not affect the result.

    Null texts are treated as empty, texts without words all match, and long texts are not truncated. Every row gets
    a result, including duplicates and rows with a null id; a cluster with only null ids has a null ``class_id``.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints, texts, components = _build_components(
        docs, minhash, min_jaccard, tile_texts
    )
    canonical_ids = store(
        components.join(texts, "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("leader"))
    )
    with_canonical = skew_aware_join(components, canonical_ids, ["component"])
    clusters = texts.selectExpr(_IDENTITY, "node", "doc_id").join(
        with_canonical, "node", "left"
    )
    clusters = store(
        clusters.selectExpr("identity", "coalesce(leader, doc_id) AS class_id")
    )
    clustered = skew_aware_join(
        fingerprints.selectExpr(_IDENTITY, "doc_id", "fingerprint"),
        clusters,
        ["identity"],
    )
    return clustered.select("doc_id", "fingerprint", "class_id")


def drop_similar(
    docs: DataFrame, minhash: MinHash = MinHash(), min_jaccard: float = 0.8
) -> DataFrame:
    """Deduplicate each cluster of ``cluster_similar_documents`` to the row with the smallest id, keeping all columns.

    Null ids sort last, and clusters with only null ids remain separate. Ties on id are broken by text hash, and ties
    on both id and text are broken arbitrarily. Texts without words form one cluster. Empty input gives empty output.
    """
    fingerprints, texts, components = _build_components(
        docs, minhash, min_jaccard, TILE_TEXTS
    )
    key = "struct(doc_id, text_hash) AS key"
    ranked = texts.selectExpr(
        _IDENTITY, "node", f"struct(doc_id IS NULL AS nameless, {key}) AS rank"
    )
    min_ranks = store(
        components.join(ranked, "node")
        .groupBy("component")
        .agg(F.min("rank").alias("leader"))
    )
    with_canonical = ranked.join(
        skew_aware_join(components, min_ranks, ["component"]), "node", "left"
    )
    kept_keys = store(
        with_canonical.selectExpr("identity", "coalesce(leader, rank).key AS keeper")
    )
    return deduplicate_by_group(
        docs,
        skew_aware_join(
            fingerprints.selectExpr(_IDENTITY, key), kept_keys, ["identity"]
        ),
    )
