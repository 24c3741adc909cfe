"""Detect and redact secrets using regex patterns and statistical randomness tests, in pure Spark SQL.

The patterns match known secret formats. Any other long token is a *candidate* if it uses a common
encoding. Six test statistics, each approximately standard normal for a random token, are combined into a
non-randomness score. Three are chi-squared tests against a uniform alphabet: per symbol, pooled into common
and other symbols, and pooled into character classes such as digits and uppercase letters. Two are runs tests:
above and below the alphabet's midpoint, and within a character class. The last is serial correlation.

The null hypothesis is that a candidate is ordinary text, such as an identifier or a path, whose score
grows with the square root of its length. Short tokens can therefore give only weak evidence of randomness.
Candidates are stratified by encoding and length. If the clearly non-random tokens in a stratum score lower
or vary more than usual, their empirical distribution is used as its null. The Benjamini-Hochberg procedure
is applied per stratum across the whole corpus to control the false discovery rate (FDR), the expected
fraction of reported tokens that are ordinary text.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    cbrt,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    log2,
    percentile,
    positive,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from leafline.llm.expressions import let, running_totals

# A keyword and its assigned value. Matches whose value is too short are filtered out afterwards.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# Secret kinds, in tie-break order for secrets with the same start offset.
KINDS = ("assign", "access", "hex", "random")

# The twelve most frequent letters, which make up about 80% of Latin-alphabet text.
COMMON_LOWER = "etaoinsrhldc"
COMMON_UPPER = "ETAOINSRHLDC"

# Alphabets, narrowest first, each paired with the symbols that are common in non-random text.
# A token is assigned the first encoding whose alphabet contains all of its characters.
ENCODINGS = {
    "hex": (digits + "abcdef", digits),
    "upper hex": (digits + "ABCDEF", digits),
    "base32": ("234567" + ascii_uppercase, COMMON_UPPER),
    "upper base36": (digits + ascii_uppercase, COMMON_UPPER),
    "base36": (digits + ascii_lowercase, COMMON_LOWER),
    "base62": (digits + ascii_uppercase + ascii_lowercase, COMMON_UPPER + COMMON_LOWER),
    "base64": (
        "+/" + digits + ascii_uppercase + ascii_lowercase,
        COMMON_UPPER + COMMON_LOWER,
    ),
    "base64url": (
        "-_" + digits + ascii_uppercase + ascii_lowercase,
        COMMON_UPPER + COMMON_LOWER,
    ),
}

# These character classes cover every symbol of every alphabet.
CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Encoded bytes mix letters with digits or switch case mid-token. Numbers and plain words do not.
MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"

# Weights of the non-randomness score. The weighted sum has variance close to 1 for random tokens of any encoding.
WEIGHTS = {
    "uniformity": 0.25,
    "pooled": 0.5,
    "runs": 0.125,
    "serial": 0.125,
    "classes": 0.25,
    "class_runs": 0.5,
}

# The mean non-randomness score of ordinary text is assumed to be at most this value times sqrt(length).
TEXT_ORDER = 0.75

# Tokens scoring above this are clearly non-random and are used to estimate their stratum's empirical null.
PLAIN_ORDER = 3

# A token is non-random if any statistic exceeds this in absolute value, regardless of the others.
MAX_STATISTIC = 4.5

# Evidence is rounded down to discrete levels so that its corpus-wide histogram stays small.
LEVELS_PER_SIGMA, MAX_LEVEL = 20, 160

# Texts are redacted in chunks of this many characters, because seeking to an offset requires a scan from the start.
PIECE_CHARS = 1024


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value``, ``start`` and ``end`` in code points."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_totals(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _detect_encoding(token: Column) -> Column:
    alphabets = [alphabet for alphabet, _ in ENCODINGS.values()]
    matches = [
        when(translate(token, alphabet, "") == "", index)
        for index, alphabet in enumerate(alphabets)
    ]
    return when(token.rlike(MIXED), coalesce(*matches))


def _total(items: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + term(item))


def _normalise_chi_squared(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to an approximate z-score with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return (
        cbrt(greatest(F.round(chi_squared, 9), lit(0.0)) / dof) - 1 + variance
    ) / sqrt(variance)


def char_class_statistics(token: Column, alphabet: Column) -> Column:
    """Compute the ``classes`` and ``class_runs`` statistics. The alphabet must span several ``CHAR_CLASSES``."""
    n = length(token)
    labels = digits[: len(CHAR_CLASSES)]

    def to_class_labels(symbols: Column) -> Column:
        return translate(
            symbols,
            "".join(CHAR_CLASSES),
            "".join(label * len(chars) for label, chars in zip(labels, CHAR_CLASSES)),
        )

    def compute_proportions(classes: Column) -> Column:
        return transform(
            lit(list(labels)),
            lambda label: 1 - length(replace(classes, label)) / length(classes),
        )

    def compute_statistics(classes: Column, expected: Column) -> Column:
        terms = zip_with(
            compute_proportions(classes),
            expected,
            lambda observed, p: try_divide((observed - p) ** 2, p),
        )
        chi_squared = n * _total(array_compact(terms), positive)
        dof = size(array_remove(expected, 0)) - 1
        p_same_pair, p_same_triple = (
            _total(expected, lambda p: p**power) for power in (2, 3)
        )
        n_same_pairs = regexp_count(classes, lit(r"(.)(?=\1)"))
        variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
            p_same_triple - p_same_pair**2
        )
        class_runs = (n_same_pairs - (n - 1) * p_same_pair) / sqrt(variance)
        return struct(
            _normalise_chi_squared(chi_squared, dof).alias("classes"),
            class_runs.alias("class_runs"),
        )

    expected_proportions = let(to_class_labels(alphabet), compute_proportions)
    return let(
        to_class_labels(token),
        lambda classes: let(
            expected_proportions, lambda expected: compute_statistics(classes, expected)
        ),
    )


def randomness_statistics(token: Column, alphabet: Column, common: Column) -> Column:
    """Compute the ``uniformity``, ``pooled``, ``runs`` and ``serial`` statistics. Positive values suggest structure."""
    n = length(token).cast("double")
    k = length(alphabet).cast("double")

    def count_symbol(symbol: Column) -> Column:
        return n - length(replace(token, symbol))

    # Short tokens leave most bins empty, so two pooled bins give more power. Use the signed root of their chi-squared.
    p_common = length(common) / k
    pooled = (_total(split(common, ""), count_symbol) - n * p_common) / sqrt(
        n * p_common * (1 - p_common)
    )
    squared_counts = _total(
        split(alphabet, ""), lambda symbol: count_symbol(symbol) ** 2
    )
    uniformity = _normalise_chi_squared(squared_counts * k / n - n, k - 1)

    def compute_statistics(centred_ranks: Column) -> Column:
        def score_adjacent_pairs(term: Callable[[Column], Column]) -> Column:
            indices = sequence(lit(1), length(token) - 1)
            return _total(
                indices, lambda i: term(centred_ranks[i - 1] * centred_ranks[i])
            ) / sqrt(n - 1)

        runs = score_adjacent_pairs(signum)
        serial = score_adjacent_pairs(lambda product: product * 12 / (k * k - 1))
        statistics = {
            "uniformity": uniformity,
            "pooled": pooled,
            "runs": runs,
            "serial": serial,
        }
        return struct(*(value.alias(name) for name, value in statistics.items()))

    return let(
        transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - (k + 1) / 2
        ),
        compute_statistics,
    )


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` (encoding and length bucket) and the ``level`` of evidence that it is random.

    Level 0 is the assumed mean for ordinary text. A token that fails any test is capped at 0, so it can never be a
    false discovery. ``is_plain`` flags tokens that pass every test but whose combined score is clearly non-random.
    """

    def combine_statistics(stratum: Column, tests: Column) -> Column:
        statistics = [
            tests["by_class" if name.startswith("class") else "by_symbol"][name]
            for name in WEIGHTS
        ]
        score = sum(
            weight * statistic
            for weight, statistic in zip(WEIGHTS.values(), statistics, strict=True)
        )
        evidence = floor((TEXT_ORDER * sqrt(length(token)) - score) * LEVELS_PER_SIGMA)
        passes_tests = greatest(*map(F.abs, statistics)) <= MAX_STATISTIC
        level = greatest(
            least(evidence, passes_tests.cast("int") * MAX_LEVEL), lit(-MAX_LEVEL)
        ).cast("int")
        is_plain = passes_tests & (score > PLAIN_ORDER)
        return struct(
            stratum.alias("stratum"), level.alias("level"), is_plain.alias("is_plain")
        )

    def score_with_encoding(encoding: Column) -> Column:
        stratum = (
            floor(2 * log2(length(token) + 0.5)).cast("int") * len(ENCODINGS) + encoding
        )
        alphabet, common = (
            lit(list(symbols))[encoding] for symbols in zip(*ENCODINGS.values())
        )
        by_symbol = randomness_statistics(token, alphabet, common)
        by_class = char_class_statistics(token, alphabet)
        tests = struct(by_symbol.alias("by_symbol"), by_class.alias("by_class"))
        return when(
            encoding.isNotNull(),
            let(tests, lambda tests: combine_statistics(stratum, tests)),
        )

    return let(_detect_encoding(token), score_with_encoding)


def _fdr_thresholds(docs: DataFrame, false_discovery_rate: float) -> Column:
    """Build a map from each stratum to its lowest significant level. There are at most a few hundred strata.

    A stratum's empirical null takes its median from the ``is_plain`` tokens and its scale from their more random
    half. Each level gets the more conservative p-value of the theoretical and empirical nulls.
    """
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(CANDIDATE), 0)).alias("token")
    )
    scored = tokens.select(inline(array(_score_token(col("token"))))).dropna()
    counts = scored.groupBy("stratum", "level").agg(
        expr("count(*) AS n"), expr("count_if(is_plain) AS n_plain")
    )
    window = Window.partitionBy("stratum")
    level = col("level")
    median, p84 = (
        percentile(level, lit(quantile), col("n_plain")).over(window)
        for quantile in (0.5, 0.84)
    )
    empirical_level = floor(
        (level - median) / greatest((p84 - median) / LEVELS_PER_SIGMA, lit(1))
    )
    p_values = lit(
        [
            math.erfc(step / LEVELS_PER_SIGMA / math.sqrt(2)) / 2
            for step in range(MAX_LEVEL + 1)
        ]
    )
    p_value = p_values[greatest(least(level, empirical_level), lit(0))]
    rank_fraction = F.sum("n").over(window.orderBy(level.desc())) / F.sum("n").over(
        window
    )
    flagged = counts.withColumn(
        "passes", p_value <= false_discovery_rate * rank_fraction
    )
    cutoffs = (
        flagged.filter("passes AND level > 0")
        .groupBy("stratum")
        .agg(F.min("level"))
        .collect()
    )
    return create_map(*(lit(value) for cutoff in cutoffs for value in cutoff)).cast(
        "MAP<INT, INT>"
    )


def _build_secrets_column(docs: DataFrame, false_discovery_rate: float) -> Column:
    """Build an array column of the secrets in each row of ``docs``, sorted by start offset and then kind."""
    cutoffs = _fdr_thresholds(docs, false_discovery_rate)
    text = coalesce("text", lit(""))

    def has_min_value_length(match: Column) -> Column:
        return length(regexp_extract(match.value, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS

    def is_random(match: Column) -> Column:
        return let(
            _score_token(match.value),
            lambda scored: scored.level >= cutoffs[scored.stratum],
        )

    def to_sort_keys(rank: int, matches: Column) -> Column:
        def build_key(match: Column) -> Column:
            return struct(
                match.start.alias("start"),
                lit(rank).alias("rank"),
                match.end.alias("end"),
            )

        return transform(matches, build_key)

    def to_secret(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    by_kind = (
        F.filter(_find_matches(text, ASSIGNMENT), has_min_value_length),
        _find_matches(text, ACCESS_KEY),
        _find_matches(text, LONG_HEX),
        F.filter(_find_matches(text, CANDIDATE), is_random),
    )
    return transform(
        sort_array(concat(*(to_sort_keys(*entry) for entry in enumerate(by_kind)))),
        to_secret,
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each document's ``secrets``, each with a ``kind``, ``start`` and exclusive ``end`` in code points.

    An ``assign`` span runs from the keyword to the end of the value. Spans of different kinds may overlap.
    Whether a token is classified as ``random`` depends on the other candidates in ``docs``, including duplicates.

    Null and empty texts have no secrets, and long texts are scanned in full. Every row produces a result, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _build_secrets_column(docs, false_discovery_rate).alias("secrets")
    )


def _redact_spans(text: Column, secrets: Column, placeholder: str) -> Column:
    """Replace merged spans with ``placeholder``. Sorting starts and ends separately yields the uncovered gaps."""
    gap_starts = concat(array(lit(0)), sort_array(secrets.end))
    gap_ends = concat(sort_array(secrets.start), array(length(text)))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(secrets))
    )

    def extract_unredacted(chunks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            first, last = (
                (bound / PIECE_CHARS).cast("int") for bound in (gap.start, gap.end)
            )
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substr(chunk_text, gap.start % PIECE_CHARS + 1, gap.end - gap.start)

        return transform(valid_gaps, extract_gap)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{PIECE_CHARS}}}+"), 0)
    return when(
        size(secrets) > 0, array_join(let(chunks, extract_unredacted), placeholder)
    ).otherwise(text)


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return all rows, replacing each region covered by ``find_secrets`` with ``placeholder``. Null texts stay null."""
    secrets = _build_secrets_column(docs, false_discovery_rate)
    return docs.withColumn(
        "text",
        let(secrets, lambda spans: _redact_spans(col("text"), spans, placeholder)),
    )
