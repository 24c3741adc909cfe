"""Queries for loading, cleaning and auditing observations."""

from pyspark.sql import DataFrame, SparkSession

from leafline.models import change_points, linkage
from leafline.operators import cleaning, profiling
from leafline.plans import labels, layouts
from leafline.queries.landing import LandingZone, resolve_output_dir, create_reporter
from leafline.schemas import RECORD_FIELDS, RECORD_SOURCE_COLUMNS
from leafline.sources import observations as json_files
from leafline.storage.reports import Reporter
from leafline.storage.table import Table

FIRST_LEAVES_PHENOPHASE_ID = 371


def audit_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each observation file against the loader's requirements and report any errors."""
    return json_files.audit_observation_files(
        LandingZone(spark, data_dir).files("observation_files")
    )


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the valid observation files as strings, with their source file and position."""
    parsed = json_files.parse_observation_files(
        LandingZone(spark, data_dir).files("observation_files")
    )
    return json_files.scan_observations(parsed).select(
        "path", *RECORD_SOURCE_COLUMNS, *RECORD_FIELDS
    )


def load_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phenophase_id: int = FIRST_LEAVES_PHENOPHASE_ID,
    strict: bool = False,
) -> DataFrame:
    """Load one phenophase's raw observations from the yearly JSON files of every species."""
    files = LandingZone(spark, data_dir).files("observation_files")
    return labels.load_phenophase(
        files, phenophase_id, create_reporter(spark, output_dir, strict)
    )


def store_observation_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append downloaded species-years to the observation store, skipping those already stored."""
    landing = LandingZone(spark, data_dir)
    store = layouts.record_store(
        spark, f"{resolve_output_dir(spark, output_dir)}/records"
    )
    files = landing.files("observation_files")
    history = landing.table("observation_records")
    return labels.store_observation_years(files, store, history)


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, validate and cast the stored observations, reporting the records dropped by each rule."""
    return labels.clean_and_report(
        LandingZone(spark, data_dir).records(), create_reporter(spark, output_dir)
    )


def observation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each cleaned observation with its validity interval (SCD Type 2)."""
    return labels.store_history(
        LandingZone(spark, data_dir).records(), resolve_output_dir(spark, output_dir)
    )


def files_to_clean_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed JSON files into a table of cleaned observations and write data quality reports."""
    files = LandingZone(spark, data_dir).files("observation_files")
    return labels.build_clean_labels(
        files, resolve_output_dir(spark, output_dir), strict
    )


def upsert_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed files into the cleaned observations table and return every row with its change type."""
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    table = layouts.species_table(spark, f"{folder}/observations")
    if not table.exists():
        table.overwrite(landing.observations())
    files = landing.files("observation_files")
    reporter = Reporter(f"{folder}/reports")
    return labels.upsert_observations(files, table, reporter, with_unchanged=True)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated observations that fail each validation rule, per species and phenophase."""
    return cleaning.validation_report(
        cleaning.deduplicate_records(LandingZone(spark, data_dir).records(), fields=())
    )


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, unique and retained observations per species and phenophase."""
    return cleaning.summarise_retention(
        cleaning.deduplicate_records(LandingZone(spark, data_dir).records())
    )


def rejected_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records dropped by cleaning, with raw values, and return their source and rejection reason."""
    quarantine = Table(spark, f"{resolve_output_dir(spark, output_dir)}/quarantine")
    quarantine.overwrite(
        cleaning.get_rejected_observations(LandingZone(spark, data_dir).records())
    )
    return quarantine.read().select(
        *RECORD_SOURCE_COLUMNS, "observation_id", "reason", "rules"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated observations, flagging conflicting values and valid records superseded by an invalid one."""
    return cleaning.duplicate_conflicts(LandingZone(spark, data_dir).records())


def link_repeat_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link records of the same plant visit that have different ids, and report each field's match weight."""
    linker = linkage.RecordLinker(LandingZone(spark, data_dir).records())
    create_reporter(spark, output_dir).keep("field_weights", linker.weights())
    return linker.visits()


def feed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each rule's failure rate to identify when a tile's feed broke or recovered."""
    return change_points.feed_change_points(LandingZone(spark, data_dir).records())


def observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cleaned observation coverage per species, phenophase and season, to help choose what to model."""
    landing = LandingZone(spark, data_dir)
    return profiling.summarise_observation_coverage(
        landing.observations(),
        landing.table("species_catalog"),
        landing.table("phenophase_catalog"),
    )


def approx_distinct_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of plants and sites per species and season, with totals."""
    observations = LandingZone(spark, data_dir).observations(
        ("site_id", "individual_id", "observation_date")
    )
    return profiling.approx_distinct_plants(observations)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw field's most frequent values, to detect placeholders and dominant sites."""
    return profiling.approx_frequent_values(
        LandingZone(spark, data_dir).table("observation_records"), RECORD_FIELDS
    )
