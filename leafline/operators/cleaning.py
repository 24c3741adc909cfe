"""Clean raw observation records and report on the records that were dropped.

This module uses three table schemas. *Records* hold the raw string fields plus the source columns.
*Validated* records hold the parsed fields and a ``faults`` bitmask. *Observations* are clean and typed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, struct, when

from leafline.functions.parsing import parse_date, parse_number
from leafline.functions.rules import (
    RULE_LABELS,
    violated_rule_numbers,
    violation_mask,
    invalid_id,
    observation_rules,
)
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.operators.skew import dedup_keep_last, flag_last
from leafline.schemas import (
    OBSERVATION_FIELDS,
    OBSERVATION_KEY,
    OBSERVATION_TYPES,
    RECORD_FIELDS,
    RECORD_ORDER,
    RECORD_SOURCE_COLUMNS,
    SPECIES_PHENOPHASE_KEY,
)

NUMERIC_FIELDS = tuple(field for field in RECORD_FIELDS if field != "observation_date")

# Columns that identify duplicates of an observation. The id comes first because it is the most selective.
DEDUP_KEY = ("observation_id", "id_text", *SPECIES_PHENOPHASE_KEY)

# True for validated records whose key is valid for a clean observation.
HAS_VALID_KEY = "phenophase_id IS NOT NULL AND getbit(faults, 0) = 0"


def select_phenophase(records: DataFrame, phenophase_id: int) -> DataFrame:
    """Return the raw records for one phenophase, matching its id by numeric value regardless of formatting."""
    return records.filter(parse_number("phenophase_id") == phenophase_id).select(
        *RECORD_SOURCE_COLUMNS, *OBSERVATION_FIELDS
    )


def coerce_numeric(
    records: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Parse string columns as doubles. Non-numeric values become null."""
    return records.withColumns({name: parse_number(name) for name in columns})


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each record's fields and apply the validation rules. No rows are dropped and other columns pass through.

    ``faults`` is a bitmask of violated rules, 0 for a valid record. ``phenophase_id`` is null unless
    it is a valid id. ``id_text`` preserves non-numeric observation ids so that those records can still
    be deduplicated. Numbers remain doubles because bounds must be checked before downcasting.
    """
    parsed = coerce_numeric(records.withColumn("id_text", col("observation_id")))
    parsed = prevent_filter_pushdown(
        parsed.withColumn("observation_date", parse_date("observation_date")),
        RECORD_FIELDS,
    )
    phenophase = col("phenophase_id")
    return parsed.withColumns(
        {
            "phenophase_id": when(~invalid_id(phenophase), phenophase).cast("bigint"),
            "id_text": expr("IF(observation_id IS NULL, id_text, NULL)"),
            "faults": violation_mask(observation_rules()),
        }
    )


def _get_field_types(fields: Sequence[str]) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in OBSERVATION_TYPES.items()
        if name in (*OBSERVATION_KEY, *fields)
    }


def deduplicate_records(
    records: DataFrame, fields: Sequence[str] = OBSERVATION_FIELDS
) -> DataFrame:
    """Return the latest validated record for each observation with a valid phenophase, plus ``n_copies``.

    Deduplication runs before invalid records are dropped, so an invalid revision supersedes an earlier valid record.

    All fields are validated, but only the key and ``fields`` are returned. Each record is sorted and shuffled
    as a single struct, from which Spark cannot prune fields that are unused downstream.
    """
    validated = validate_records(
        records.select(*RECORD_SOURCE_COLUMNS, *RECORD_FIELDS)
    ).filter("phenophase_id IS NOT NULL")
    pruned = validated.drop(
        *(OBSERVATION_TYPES.keys() - _get_field_types(fields).keys())
    )
    return dedup_keep_last(
        pruned, DEDUP_KEY, RECORD_ORDER, expr("count(*) AS n_copies")
    )


def drop_invalid(validated: DataFrame) -> DataFrame:
    """Drop the validated records that violate any rule."""
    return validated.filter("faults = 0")


def enforce_schema(
    validated: DataFrame, types: Mapping[str, str] = OBSERVATION_TYPES
) -> DataFrame:
    """Cast columns to their target types. Other columns pass through."""
    return validated.withColumns(
        {name: expr(f"try_cast(`{name}` AS {dtype})") for name, dtype in types.items()}
    )


def to_observations(
    validated: DataFrame, fields: Sequence[str] = OBSERVATION_FIELDS
) -> DataFrame:
    """Drop invalid records, then cast and select the key and ``fields`` in the clean table's column order."""
    types = _get_field_types(fields)
    return enforce_schema(drop_invalid(validated), types).select(
        *SPECIES_PHENOPHASE_KEY, *types
    )


def clean_observations(
    records: DataFrame, fields: Sequence[str] = OBSERVATION_FIELDS
) -> DataFrame:
    """Deduplicate, validate and cast raw records in one shuffle. ``fields`` does not affect which rows are returned."""
    return to_observations(deduplicate_records(records, fields), fields)


def count_rule_failures(
    validated: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return ``n_records`` and ``failures``, an array of violation counts by rule, for each key.

    ``weight`` is a SQL expression for the number of records that each row represents.
    """
    failures = ", ".join(
        f"sum({weight} * getbit(faults, {bit}))" for bit in range(len(RULE_LABELS))
    )
    return validated.groupBy(*keys).agg(
        expr(f"sum({weight}) AS n_records"), expr(f"array({failures}) AS failures")
    )


def explode_rule_failures(counts: DataFrame) -> DataFrame:
    """Explode ``failures`` into one row per violated rule, with columns ``issue`` and ``n``."""
    failures_by_label = map_from_arrays(lit(list(RULE_LABELS)), "failures")
    return (
        counts.select("*", explode(failures_by_label).alias("issue", "n"))
        .filter("n > 0")
        .drop("failures")
    )


def validation_report(deduplicated: DataFrame, weight: str = "1") -> DataFrame:
    """Count violations of each rule per species and phenophase in the output of ``deduplicate_records``."""
    return explode_rule_failures(
        count_rule_failures(deduplicated, SPECIES_PHENOPHASE_KEY, weight)
    ).drop("n_records")


def summarise_retention(
    deduplicated: DataFrame,
    keys: Sequence[str] = SPECIES_PHENOPHASE_KEY,
    weight: str = "1",
) -> DataFrame:
    """Count the loaded, unique and retained records per key from the output of ``deduplicate_records``."""
    return deduplicated.groupBy(*keys).agg(
        expr("coalesce(sum(n_copies), 0) AS n_records"),
        expr(f"coalesce(sum({weight}), 0) AS n_unique"),
        expr(f"coalesce(sum({weight}) FILTER (WHERE faults = 0), 0) AS n_kept"),
    )


def get_rejected_observations(records: DataFrame) -> DataFrame:
    """Return every record that cleaning drops, with its source, raw fields and rejection reason.

    ``reason`` is ``no_phenophase``, ``superseded`` (a later duplicate exists) or ``invalid``. ``rules``
    lists the rules that the record itself violates, regardless of the reason.
    """
    validated = validate_records(
        records.select(
            *RECORD_SOURCE_COLUMNS, *RECORD_FIELDS, struct(*RECORD_FIELDS).alias("raw")
        )
    )
    reason = expr("""
        CASE WHEN phenophase_id IS NULL THEN 'no_phenophase'
             WHEN NOT is_last THEN 'superseded'
             WHEN faults != 0 THEN 'invalid'
        END AS reason""")
    return (
        flag_last(validated, DEDUP_KEY, RECORD_ORDER)
        .select(
            *RECORD_SOURCE_COLUMNS,
            "raw.*",
            reason,
            violated_rule_numbers("faults").alias("rules"),
        )
        .filter("reason IS NOT NULL")
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Return the observations that have duplicate records.

    ``status_conflict`` is true when the valid duplicates disagree on the status. ``lost`` is true when
    the latest record is invalid and supersedes an earlier valid one.
    """
    per_file = (
        validate_records(records)
        .filter(HAS_VALID_KEY)
        .groupBy(
            expr("try_cast(observation_id AS INT) AS observation_id"),
            *SPECIES_PHENOPHASE_KEY,
            "src_file",
            "tile",
        )
        .agg(
            expr("count(*) AS n_copies"),
            expr("count_if(faults = 0) AS n_valid"),
            expr("min(phenophase_status) FILTER (WHERE faults = 0) AS lowest"),
            expr("max(phenophase_status) FILTER (WHERE faults = 0) AS highest"),
            expr("max_by(faults, src_pos) AS last_faults"),
        )
    )
    per_observation = per_file.groupBy("observation_id", *SPECIES_PHENOPHASE_KEY).agg(
        expr("sum(n_copies) AS n_copies"),
        expr("count(*) AS n_files"),
        expr("sum(n_valid) AS n_valid"),
        expr("coalesce(min(lowest) < max(highest), false) AS status_conflict"),
        expr(
            "max_by(last_faults, struct(src_file, tile)) != 0 AND sum(n_valid) > 0 AS lost"
        ),
    )
    return per_observation.filter("n_copies > 1").select(
        *OBSERVATION_KEY, "n_copies", "n_files", "n_valid", "status_conflict", "lost"
    )
