"""Name lookups and text search for the species and phenophase catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, contains, expr, lit, lower, min_by

# Maximum length of the character n-grams used to join searches to catalog entries.
NGRAM_LENGTH = 3

# The search index is broadcast only if its estimated size is below this threshold.
MAX_BROADCAST_BYTES = 64 << 20


def with_species_names(catalog: DataFrame) -> DataFrame:
    """Add ``scientific_name`` and the display ``label``, e.g. ``red maple (Acer rubrum)``."""
    entries = catalog.withColumn("scientific_name", concat_ws(" ", "genus", "species"))
    return entries.withColumn(
        "label", expr("concat(coalesce(common_name, ''), ' (', scientific_name, ')')")
    )


def get_common_names(catalog: DataFrame) -> DataFrame:
    """Return one row per species, with the common name from its first catalog entry."""
    return catalog.groupBy("species_id").agg(
        min_by("common_name", "entry_pos").alias("common_name")
    )


def get_phenophase_names(catalog: DataFrame) -> DataFrame:
    """Return one row per phenophase, with the name that sorts first."""
    return catalog.groupBy("phenophase_id").agg(
        F.min("phenophase_name").alias("phenophase_name")
    )


def _with_search_text(catalog: DataFrame) -> DataFrame:
    return with_species_names(catalog).selectExpr(
        "entry_pos",
        "species_id",
        "common_name",
        "scientific_name",
        "label",
        "lower(concat_ws(' ', common_name, genus, species)) AS scope",
    )


def lookup_species(catalog: DataFrame, query: str) -> DataFrame:
    """Return the entries whose common name, genus and species contain ``query``, in catalog order.

    The match is literal and case-insensitive, and may span the three fields.
    """
    matches = _with_search_text(catalog).filter(contains("scope", lower(lit(query))))
    return matches.drop("scope").orderBy("entry_pos")


def search_species(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run a batch of searches with ``lookup_species`` semantics, returning one row per search and matching entry.

    A name that contains a query also contains the query's prefix. The catalog is therefore indexed
    by its character n-grams, which turns the search into an equi-join, and only the resulting
    candidates are checked against the full query.
    """
    entries = _with_search_text(catalog)
    ngrams = f"""
        array_distinct(flatten(transform(
            sequence(0, {NGRAM_LENGTH}), n -> transform(sequence(1, length(scope) + 1), i -> substr(scope, i, n))
        )))"""
    index = entries.selectExpr("entry_pos", "scope", f"explode({ngrams}) AS gram")
    # Upper bound on size: the maximum index rows per entry, times a row size that bounds both an index row and the entry.
    row_bytes = "2 * octet_length(scope) + 64"
    estimated_bytes = entries.selectExpr(
        f"sum(bigint({NGRAM_LENGTH} * length(scope) + 2) * ({row_bytes}))"
    ).first()[0]
    join_strategy = (
        "broadcast" if (estimated_bytes or 0) < MAX_BROADCAST_BYTES else "merge"
    )
    queries = searches.selectExpr(
        "search_id", "lower(query_text) AS text", f"left(text, {NGRAM_LENGTH}) AS gram"
    )
    matches = (
        queries.join(index.hint(join_strategy), "gram")
        .filter("contains(scope, text)")
        .select("search_id", "entry_pos")
    )
    return matches.join(entries.drop("scope").hint(join_strategy), "entry_pos").select(
        "search_id",
        "entry_pos",
        "species_id",
        "common_name",
        "scientific_name",
        "label",
    )
