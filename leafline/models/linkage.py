"""Record linkage for reports of the same plant visit, using a Fellegi-Sunter (1969) model fitted with EM.

Reports are compared within blocks. Each field of a pair agrees, disagrees or is missing, and the model learns the
likelihood ratio of each outcome for matches (same visit) versus non-matches (different visits).

Nearly all blocks are small. Each small block is stored as one row, so its pairs are compared without a shuffle.

Pairs are never generated for large blocks, so the cost stays linear even for a site with millions of reports on one
day. Instead, reports are grouped by every subset of their non-null fields. The group sizes give the number of pairs
that agree on *at least* that subset, and inclusion-exclusion converts these to exact pattern counts. A report's best
match is in the highest-weight group that it shares with another report.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from leafline.operators import cleaning
from leafline.operators.skew import broadcast_if_small, force_shuffle_join, salted_join
from leafline.schemas import OBSERVATION_KEY, SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

# Ids are sequential, so reports submitted together usually fall in the same id range of this length.
ID_RUN_LENGTH = 64

TOLERANCE, MAX_ITERATIONS = 1e-10, 10_000

# Up to this block size, pairwise comparison is cheaper than enumerating field subsets.
MAX_PAIRED = 128

# Target reports per hash bucket. Counting by bucket detects oversized blocks with almost no shuffle.
BUCKET_REPORTS = 4096

_BLOCK_KEY = [*SPECIES_PHENOPHASE_KEY, "blocking", "owner", "day"]
_GROUP_KEY = [*_BLOCK_KEY, "subset", "values"]
_VISIT_KEY = [*SPECIES_PHENOPHASE_KEY, "visit"]


@dataclass(frozen=True)
class BlockingRule:
    """A blocking key (the SQL expressions ``owner`` and ``day``) and the ``fields`` to compare within each block.

    Only reports of the same species and phenophase are compared. A visit is identified by plant and date. The
    blocking key fixes one of the two, and the first field is the other.
    """

    name: str
    owner: str
    day: str
    fields: tuple[str, ...]


BLOCKING_RULES = (
    BlockingRule(
        "same plant and day of year",
        "individual_id",
        "coalesce(dayofyear(observation_date), day_of_year)",
        ("observation_date", "src_file", "site_id", "id_run", "phenophase_status"),
    ),
    BlockingRule(
        "same site and date",
        "site_id",
        "unix_date(observation_date)",
        ("individual_id", "position", "id_run", "phenophase_status"),
    ),
)
_N_FIELDS = max(len(rule.fields) for rule in BLOCKING_RULES)


@dataclass(frozen=True)
class MatchModel:
    """A candidate pair's match ``prior`` and per-field agreement rates for matches (``m``) and non-matches (``u``).

    A comparison pattern is two bitmasks: the fields ``known`` (non-null) on both sides, and the subset that ``agree``.
    """

    prior: float
    m: np.ndarray
    u: np.ndarray

    def p_match(self, known: np.ndarray, agree: np.ndarray) -> np.ndarray:
        """Return the match probability for each comparison pattern."""
        known = _unpack_bits(known, len(self.m))
        agree = _unpack_bits(agree, len(self.m))
        match_weight = agree @ np.log(self.m / self.u) + (known - agree) @ np.log(
            (1 - self.m) / (1 - self.u)
        )
        return 1 / (1 + (1 - self.prior) / self.prior * np.exp(-match_weight))


def _unpack_bits(masks: np.ndarray, n_fields: int) -> np.ndarray:
    return np.asarray(masks, np.int64)[..., None] >> np.arange(n_fields) & 1


def fit_match_model(
    pattern_counts: Mapping[tuple[int, int], int], n_fields: int
) -> MatchModel:
    """Fit a match model with unsupervised EM from the number of pairs per comparison pattern.

    When the first field is non-null on both sides it determines the match status, which anchors the two classes. Other
    pairs are soft-assigned by their current probability. Agreement weights are constrained to be non-negative.
    """
    masks = np.array(list(pattern_counts), np.int64).reshape(-1, 2).T
    counts = np.array(list(pattern_counts.values()), float)
    known, agree = (_unpack_bits(mask, n_fields) for mask in masks)

    def smoothed_rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.clip((count + 0.5) / (total + 1), 1e-15, 1 - 1e-15)

    p, pooled = np.where(known[:, 0], agree[:, 0], 0.5), smoothed_rate(
        counts @ agree, counts @ known
    )
    for _ in range(MAX_ITERATIONS):
        m, u = (
            smoothed_rate(weights @ agree, weights @ known)
            for weights in (counts * p, counts * (1 - p))
        )
        model = MatchModel(
            float(smoothed_rate(counts @ p, counts.sum())),
            *np.where(m > u, [m, u], pooled),
        )
        p, prev_p = np.where(known[:, 0], agree[:, 0], model.p_match(*masks)), p
        if np.abs(p - prev_p).max(initial=0) < TOLERANCE:
            break
    return model


def _prepare_reports(records: DataFrame) -> DataFrame:
    """Keep the latest record of each observation with a valid id, and set invalid values to null."""
    rule_numbers = {
        "site_id": 2,
        "individual_id": 3,
        "day_of_year": 6,
        "observation_date": 7,
        "phenophase_status": 9,
    }
    deduplicated = cleaning.enforce_schema(
        cleaning.deduplicate_records(records).filter(cleaning.HAS_VALID_KEY)
    )
    return deduplicated.selectExpr(
        *OBSERVATION_KEY,
        *(
            f"IF(getbit(faults, {rule - 1}) = 0, {field}, NULL) AS {field}"
            for field, rule in rule_numbers.items()
        ),
        "IF(getbit(faults, 3) + getbit(faults, 4) = 0, struct(latitude, longitude), NULL) AS position",
        "src_file",
    )


def _with_visit_key(reports: DataFrame) -> DataFrame:
    """Add ``id_run`` and ``visit`` (null if incomplete). Both derive from other columns, so add them after shuffles."""
    is_complete = expr("individual_id IS NOT NULL AND observation_date IS NOT NULL")
    visit = when(is_complete, struct("individual_id", "observation_date"))
    return reports.withColumns(
        {"id_run": expr(f"observation_id DIV {ID_RUN_LENGTH}"), "visit": visit}
    )


def _build_candidate_blocks(
    reports: DataFrame, rule_index: int, n_buckets: int
) -> DataFrame:
    """Collect ``entries`` for one blocking rule: one row per small block, and one row per report for other blocks.

    An entry is a report with its field ``hashes`` and a ``known`` bitmask of non-null fields. Reports in hot buckets
    are never collected together, to avoid skew. In the remaining buckets, singleton blocks are dropped.
    """
    rule = BLOCKING_RULES[rule_index]
    block_key = [*SPECIES_PHENOPHASE_KEY, "owner", "day"]
    keyed = reports.selectExpr("*", f"{rule.owner} AS owner", f"{rule.day} AS day")
    keyed = keyed.dropna(subset=["owner", "day"]).withColumn(
        "bucket", pmod(xxhash64(*block_key), n_buckets)
    )
    hot_buckets = materialize(
        keyed.groupBy("bucket").count().filter(col("count") > 4 * BUCKET_REPORTS)
    )
    candidates = (
        keyed.join(broadcast_if_small(hot_buckets), "bucket", "left")
        .withColumn("piece", expr("nvl2(count, observation_id, NULL)"))
        .withColumn(
            "size",
            F.count("*").over(
                Window.partitionBy("owner", "day", *SPECIES_PHENOPHASE_KEY, "piece")
            ),
        )
        .filter("size > 1 OR piece IS NOT NULL")
    )
    hashes = array(*map(xxhash64, rule.fields)).alias("hashes")
    known = expr(
        " + ".join(
            f"nvl2({field}, {1 << bit}, 0)" for bit, field in enumerate(rule.fields)
        )
    )
    return (
        _with_visit_key(candidates)
        .groupBy(
            "owner",
            "day",
            *SPECIES_PHENOPHASE_KEY,
            "piece",
            expr(f"IF(size > {MAX_PAIRED}, observation_id, NULL)"),
        )
        .agg(
            collect_list(
                struct("observation_id", "visit", hashes, known.alias("known"))
            ).alias("entries")
        )
        .select(*block_key, lit(rule_index).alias("blocking"), "entries")
    )


def _pairs(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ordered pairs, with bitmasks of the fields ``known`` to both and the agreeing ``subset``."""
    agree_terms = (
        f"IF(get(own.hashes, {bit}) = get(other.hashes, {bit}), {1 << bit}, 0)"
        for bit in range(_N_FIELDS)
    )
    return (
        blocks.withColumn("own", explode("entries"))
        .withColumn("other", explode("entries"))
        .filter("own.observation_id != other.observation_id")
        .withColumn("known", expr("own.known & other.known"))
        .withColumn("subset", expr(f"known & ({' + '.join(agree_terms)})"))
    )


def _explode_field_subsets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per ``subset`` of its non-null fields, with a hash of their ``values``."""
    values_hash = xxhash64(
        *(
            expr(f"IF(getbit(subset, {bit}) = 1, hashes[{bit}], 0)")
            for bit in range(_N_FIELDS)
        )
    )
    subsets = entries.withColumn("subset", expr("explode(sequence(0, known))")).filter(
        "subset & known = subset"
    )
    return subsets.withColumn("values", values_hash).drop("hashes")


def _groups(entries: DataFrame) -> DataFrame:
    """Group reports that agree on a field subset, dropping singleton groups.

    ``kinds`` holds the report count and lowest-id report for each bitmask of non-null fields.
    """
    visit_cols = (
        min_by(f"visit.{field}", "observation_id").alias(field)
        for field in ("individual_id", "observation_date")
    )
    first_report = struct(
        F.min("observation_id").alias("observation_id"),
        struct(*visit_cols).alias("visit"),
    )
    return (
        _explode_field_subsets(entries)
        .groupBy(*_GROUP_KEY, "known")
        .agg(F.count("*").alias("n"), first_report.alias("partner"))
        .groupBy(*_GROUP_KEY)
        .agg(
            collect_list(struct("known", "n", "partner")).alias("kinds"),
            F.sum("n").alias("count"),
        )
        .filter("count > 1")
    )


def _count_patterns(pairs: DataFrame, groups: DataFrame) -> list[Counter]:
    """Count pairs per pattern for each blocking rule. Safe to collect: five fields give at most 243 patterns."""
    n_ordered_sql = (
        "CAST(a.n AS DECIMAL(18)) * CAST(b.n - int(a.known = b.known) AS DECIMAL(18))"
    )
    subset_counts = (
        groups.withColumn("a", explode("kinds"))
        .withColumn("b", explode("kinds"))
        .groupBy("blocking", expr("a.known & b.known"), "subset")
        .agg(expr(f"sum({n_ordered_sql})"))
    )
    pattern_counts = [Counter() for _ in BLOCKING_RULES]
    for rule_index, known, agree, n_ordered in (
        pairs.groupBy("blocking", "known", "subset").count().collect()
    ):
        pattern_counts[rule_index][known, agree] += n_ordered // 2
    for rule_index, known, subset, n_ordered in subset_counts.collect():
        for agree in (mask for mask in range(subset + 1) if mask & subset == mask):
            pattern_counts[rule_index][known, agree] += (-1) ** (
                subset ^ agree
            ).bit_count() * (int(n_ordered) // 2)
    return [+counts for counts in pattern_counts]


class RecordLinker:
    """Link raw records into visits, fitting one match model for each of ``BLOCKING_RULES``."""

    def __init__(self, records: DataFrame):
        self.spark = records.sparkSession
        reports = materialize(_prepare_reports(records))
        self.reports = _with_visit_key(reports)
        n_buckets = reports.count() // BUCKET_REPORTS + 1
        blocks = (
            _build_candidate_blocks(reports, rule_index, n_buckets)
            for rule_index in range(len(BLOCKING_RULES))
        )
        blocks = materialize(
            reduce(DataFrame.union, blocks).withColumn("n_entries", size("entries"))
        )
        self._pairs = _pairs(blocks.filter("n_entries > 1"))
        self._entries = blocks.filter("n_entries = 1").select(
            *_BLOCK_KEY, inline("entries")
        )
        self._groups = materialize(_groups(self._entries))
        self.n_pairs = _count_patterns(self._pairs, self._groups)
        self.models = [
            fit_match_model(counts, len(rule.fields))
            for counts, rule in zip(self.n_pairs, BLOCKING_RULES, strict=True)
        ]

    def weights(self) -> DataFrame:
        """Return each field's agreement and disagreement weights: their contribution to the match log-odds, in bits."""
        rows = [
            (rule.name, field, model.prior, m, u)
            for rule, model in zip(BLOCKING_RULES, self.models, strict=True)
            for field, m, u in zip(
                rule.fields, model.m.tolist(), model.u.tolist(), strict=True
            )
        ]
        params = self.spark.createDataFrame(
            rows, "blocking STRING, field STRING, prior DOUBLE, m DOUBLE, u DOUBLE"
        )
        return params.selectExpr(
            "*",
            "log2(m / u) AS agreement_bits",
            "log2((1 - m) / (1 - u)) AS disagreement_bits",
        )

    def _p_match(self, known: Column) -> Column:
        """Look up the match probability for agreement on exactly ``subset``, a lower bound if more fields agree."""
        n_masks = 1 << _N_FIELDS
        known_masks, subsets = np.indices((n_masks, n_masks))
        lookup_table = np.ravel(
            [model.p_match(known_masks, subsets & known_masks) for model in self.models]
        )
        probabilities = expr(
            f"array({', '.join(f'{p!r}D' for p in lookup_table.tolist())})"
        )
        return probabilities[
            (col("blocking") * n_masks + known) * n_masks + col("subset")
        ]

    def _best_partners(self, min_probability: float) -> DataFrame:
        """Return each report's highest match probability ``p`` against complete reports with a compatible visit.

        Matches below ``min_probability`` are dropped. For a report missing its plant or date, ``partner`` is the
        lowest-id complete report with that probability.
        """
        is_compatible = "visit IS NULL OR getbit(subset, 0) = 1"
        compatible_subsets = _explode_field_subsets(self._entries).filter(is_compatible)
        group_candidates = (
            salted_join(
                force_shuffle_join(compatible_subsets),
                self._groups.drop("count"),
                _GROUP_KEY,
                counts=self._groups,
            )
            .withColumn("kind", explode("kinds"))
            .filter("getbit(kind.known, 0) = 1 AND kind.n > int(kind.known = known)")
            .select(
                *OBSERVATION_KEY,
                "visit",
                "kind.partner",
                self._p_match(expr("known & kind.known")).alias("p"),
            )
        )
        partner = struct("other.observation_id", "other.visit")
        pair_candidates = (
            self._pairs.select("*", "own.observation_id", "own.visit")
            .filter(f"other.visit IS NOT NULL AND ({is_compatible})")
            .select(*OBSERVATION_KEY, "visit", partner, self._p_match(col("known")))
        )
        matches = group_candidates.union(pair_candidates).filter(
            col("p") >= min_probability
        )
        best_matches = matches.groupBy(*OBSERVATION_KEY, "visit").agg(
            expr("min(struct(-p AS doubt, partner)) AS best")
        )
        return best_matches.selectExpr(
            *OBSERVATION_KEY, "visit", "-best.doubt AS p", "best.partner"
        )

    def visits(self, min_probability: float = 0.5) -> DataFrame:
        """Return each report's ``visit_id`` (its cluster's lowest id), ``n_reports`` and ``p_match`` (null if unlinked).

        Complete reports with the same plant and date form a cluster. A report missing either is assigned to the visit
        of its best match, so a cluster never spans two plants or two dates. Every link must meet ``min_probability``.
        """
        linked_ids_sql = "IF(visit IS NULL, array(observation_id, partner.observation_id), array(observation_id))"
        members = materialize(
            self._best_partners(min_probability)
            .withColumn("observation_id", explode(expr(linked_ids_sql)))
            .withColumn("visit", coalesce("visit", "partner.visit"))
            .groupBy(*OBSERVATION_KEY, "visit")
            .agg(F.max("p").alias("p_match"))
        )
        visits = members.groupBy(*_VISIT_KEY).agg(
            expr("min(observation_id) AS visit_id"), expr("count(*) AS n")
        )
        return self.reports.join(
            salted_join(members, visits, _VISIT_KEY), list(OBSERVATION_KEY), "left"
        ).selectExpr(
            *OBSERVATION_KEY,
            "coalesce(visit_id, observation_id) AS visit_id",
            "coalesce(n, 1) AS n_reports",
            "p_match",
        )
