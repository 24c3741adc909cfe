"""Fuzzy matching of species names using a symmetric-delete index.

If two strings are within n edits, deleting up to n characters from each makes them equal, and the same holds for
their ``KEY_LENGTH``-character prefixes. Each string is therefore indexed by the deletion variants of its prefix,
which gives a few dozen keys regardless of its length. An equi-join on those keys has no false negatives, and edit
distance is computed only for the resulting candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    levenshtein,
    lower,
    regexp_replace,
    row_number,
    split,
    trim,
)

from leafline.operators.catalog import MAX_BROADCAST_BYTES, with_species_names
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize

KEY_LENGTH = 10


def _normalise_text(text_col: str) -> Column:
    return trim(regexp_replace(lower(text_col), " +", " "))


def _explode_deletion_keys(
    df: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Explode each row by the distinct ``key`` values formed by up to ``max_distance`` deletions from its prefix."""
    keys_expr = f"array(left({text_col}, {KEY_LENGTH}))"
    for _ in range(max_distance):
        deletions_expr = "transform(sequence(1, length(key) + 1), place -> overlay(key PLACING '' FROM place FOR 1))"
        keys_expr = (
            f"array_distinct(flatten(transform({keys_expr}, key -> {deletions_expr})))"
        )
    return df.withColumn("key", explode(expr(keys_expr)))


def _explode_names(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog entry and searchable name (``matched_name``)."""
    common = _normalise_text("common_name")
    scientific = _normalise_text("scientific_name")
    names = concat(
        array(common, scientific), split(concat_ws(" ", common, scientific), " ")
    )
    exploded = with_species_names(catalog).withColumn(
        "matched_name", explode(array_distinct(names))
    )
    return exploded.filter("matched_name != ''").select(
        "entry_pos", "species_id", "matched_name"
    )


def suggest_species(
    searches: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the catalog entries with a name within ``max_distance`` edits of each search's ``query_text``.

    Entries match on their common name, scientific name or any word of either. Matching ignores case and extra
    spaces but is accent-sensitive. An edit inserts, deletes or replaces one code point. ``matched_name`` is the
    entry's closest name, with ties broken by code point order. ``match_rank`` orders a search's results by
    ``distance``, then by catalog position. A null or blank search returns no rows.

    Query texts are deduplicated before matching, so a ranking window never has more rows than the catalog.
    """
    queries = searches.select(
        "search_id", _normalise_text("query_text").alias("text")
    ).filter("text != ''")
    index = materialize(
        _explode_deletion_keys(_explode_names(catalog), "matched_name", max_distance)
    )
    index_bytes = index.selectExpr(
        "coalesce(sum(octet_length(matched_name) + octet_length(key) + 64), 0)"
    ).first()[0]
    index = index.hint("broadcast" if index_bytes < MAX_BROADCAST_BYTES else "merge")
    key_matches = (
        _explode_deletion_keys(queries.select("text").distinct(), "text", max_distance)
        .join(index, "key")
        .drop("key")
    )
    candidates = key_matches.filter(
        F.abs(length("text") - length("matched_name")) <= max_distance
    ).distinct()
    distance = levenshtein("text", "matched_name", max_distance)
    best_matches = (
        prevent_filter_pushdown(
            candidates.withColumn("distance", distance), ["distance"]
        )
        .filter("distance >= 0")
        .groupBy("text", "entry_pos", "species_id")
        .agg(expr("min(struct(distance, matched_name)) AS best"))
        .selectExpr(
            "text", "entry_pos", "species_id", "best.matched_name", "best.distance"
        )
    )
    rank = row_number().over(
        Window.partitionBy("text").orderBy("distance", "entry_pos")
    )
    return skew_aware_join(
        queries, materialize(best_matches.withColumn("match_rank", rank)), ["text"]
    ).drop("text")
