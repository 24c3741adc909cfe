"""Detect licenses by looking up digests of normalized text.

Normalization loosely follows the SPDX matching guidelines. It ignores case, copyright notices, list
markers, punctuation and all whitespace, and maps spelling variants to a canonical form. A text must
match a license in full, so a modified or added clause is never mistaken for the original.

Matching runs at three scopes: a whole document, such as a license file; a whole paragraph, such
as a file header; and a whole line, such as a one-line notice.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from leafline.llm.rows import select_ids_and_texts, row_key
from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize

# Match scopes, from widest to narrowest.
SCOPES = ("document", "paragraph", "line")

# Matches a lowercase copyright notice, including years and holders, up to the end of the line, the next sentence,
# or a common phrase that grants or reserves rights.
COPYRIGHT_NOTICE = (
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\) *+[0-9]{4})[^\n]{0,200}?"
    r"(?=\n|[.;] ++(?!and )[a-z]++ [a-z]++ [a-z]|all rights reserved|permission (?:is|to) |redistribution and )"
)

# Canonical form of "All rights reserved", which often follows a notice. It is ignored unless it appears on its own.
RIGHTS_RESERVED = "allrightsreserved"

# Matches the number or letter of a list item at the start of a line.
LIST_MARKER = r"[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)] "

# Maps spelling variants to their canonical spelling, with whitespace and punctuation removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def _normalise_lines(text: Column) -> Column:
    """Normalize each line to lowercase letters and digits, dropping a trailing ".0" from version numbers."""
    lowercased = replace(lower(coalesce(text, lit(""))), lit("&"), lit("and"))
    without_markers = regexp_replace(
        concat(lit("\n"), lowercased, lit("\n")), rf"\n{LIST_MARKER}", "\n"
    )
    without_copyright = regexp_replace(
        without_markers, f"(?=[c©(]){COPYRIGHT_NOTICE}", ""
    )
    return btrim(
        regexp_replace(
            without_copyright, r"[^\p{L}\p{N}\n]++(?:(?<=[0-9]\.)0(?![0-9]))?", ""
        ),
        lit("\n"),
    )


def _digest(normalized: Column) -> Column:
    """Hash normalized text. Lines are joined before spellings are standardized, because a phrase may span lines."""
    replacements = {"\n": "", RIGHTS_RESERVED: ""} | SPELLING_VARIANTS
    canonical = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        replacements.items(),
        normalized,
    )
    return sha2(
        when(normalized == RIGHTS_RESERVED, normalized).otherwise(canonical), 256
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text's canonical form."""
    return _digest(_normalise_lines(text))


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return each document's canonical ``digest`` and its ``matches`` in ``licenses``.

    Each license has a ``license_id`` and either a ``text`` or that text's ``digest``. Each match holds the ID and the
    widest ``scope`` it was found at: ``document``, ``paragraph`` or ``line``. A document-level match suppresses all
    other matches, such as sample notices quoted in the license. If licenses share a digest, the smallest ID is
    reported. Licenses with no letters or digits never match. Rows are deduplicated by ID and text.

    Null or empty texts have no matches, and long texts are not truncated. Null IDs are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    digest_sources = {"digest": col("digest"), "text": canonical_digest(col("text"))}
    digest = coalesce(
        *(expr for name, expr in digest_sources.items() if name in licenses.columns)
    )
    catalog = licenses.select(digest.alias("digest"), "license_id")
    catalog = catalog.filter(col("digest") != canonical_digest(lit(""))).groupBy(
        "digest"
    )
    catalog = materialize(catalog.agg(F.min("license_id").alias("license_id")))

    def tag_scope(scope: str, texts: Column) -> Column:
        return transform(
            texts,
            lambda text: struct(
                lit(SCOPES.index(scope)).alias("scope"), text.alias("bare")
            ),
        )

    normalized = select_ids_and_texts(docs).select(
        row_key().alias("key"), _normalise_lines(col("text")).alias("bare")
    )
    paragraphs = F.filter(
        split("bare", "\n\n+"), lambda part: part.contains("\n") & (part != col("bare"))
    )
    lines = F.filter(
        split("bare", "\n"), lambda part: (part != "") & (part != col("bare"))
    )
    parts = concat(
        tag_scope("document", array("bare")),
        tag_scope("paragraph", paragraphs),
        tag_scope("line", lines),
    )
    digests = normalized.select("key", inline(parts)).select(
        "key", "scope", _digest(col("bare")).alias("digest")
    )

    joined = skew_aware_join(digests, catalog, ["digest"], "left").filter(
        "scope = 0 OR license_id IS NOT NULL"
    )
    matches_by_doc = joined.groupBy("key").agg(
        F.expr("max(digest) FILTER (WHERE scope = 0) AS digest"),
        F.expr(
            "sort_array(collect_set(struct(license_id, scope)) FILTER (WHERE license_id IS NOT NULL)) AS matches"
        ),
    )
    widest_matches = F.expr(
        "filter(matches, (match, i) -> match.license_id IS DISTINCT FROM get(matches, i - 1).license_id)"
    )
    widest_matches = F.filter(
        widest_matches,
        lambda match: (match.scope == 0) | (array_min("matches.scope") > 0),
    )
    matches = transform(
        widest_matches,
        lambda match: match.withField("scope", lit(list(SCOPES))[match.scope]),
    )
    return matches_by_doc.select("key.doc_id", "digest", matches.alias("matches"))
