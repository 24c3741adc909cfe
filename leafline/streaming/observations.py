"""Streaming jobs for observation files and records.

Each job is a class that writes to an output folder: ``start`` runs it on a stream, and ``read`` returns its
current result. The result is independent of arrival order and batch size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, to_date, when
from pyspark.sql.streaming import StreamingQuery

from leafline.operators import cleaning
from leafline.operators.skew import dedup_keep_last, spread
from leafline.plans.layouts import species_table, year_table
from leafline.schemas import (
    RECORD_FIELDS,
    RECORD_ORDER,
    RECORD_SOURCE_COLUMNS,
    SPECIES_PHENOPHASE_KEY,
    STORED_FIELDS,
)
from leafline.sources.observations import parse_observation_files, scan_observations
from leafline.storage.scratch import cached
from leafline.storage.table import CommitMetadata, Table
from leafline.streaming import runner


class FileIngest:
    """Appends records from valid files to ``raw`` and routes invalid files to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.raw = Table(spark, f"{folder}/raw")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of observation files."""
        return runner.start(files_df, self.folder, self._absorb, every)

    def _absorb(self, files_df: DataFrame, metadata: CommitMetadata) -> None:
        parsed_df = parse_observation_files(spread(files_df, "path"), STORED_FIELDS)
        invalid_content_sql = (
            "IF(status = 'ok', NULL, content)"
            if "content" in files_df.columns
            else "binary(NULL)"
        )
        with cached(
            parsed_df.withColumn("content", expr(invalid_content_sql))
        ) as parsed_df:
            if not self.raw.has(metadata):
                self.raw.accumulate(scan_observations(parsed_df), metadata)
            if not self.quarantine.has(metadata):
                self.quarantine.accumulate(
                    parsed_df.filter("status != 'ok'").drop("records", "first_pos"),
                    metadata,
                )

    def read(self) -> DataFrame:
        """Return whether each file was accepted, along with its total and valid record counts."""
        accepted_df = (
            cleaning.validate_records(self.raw.read())
            .groupBy("path")
            .agg(
                expr("true AS accepted"),
                expr("count(*) AS n_records"),
                expr("count_if(faults = 0) AS n_valid"),
            )
        )
        return accepted_df.union(
            self.quarantine.read().selectExpr("path", "false", "0L", "0L")
        )


class CleanObservations:
    """Incrementally maintains the clean observation table.

    The table stores the latest version of each observation along with its ``RECORD_ORDER`` columns.
    An invalid latest version is kept as a tombstone, so a late-arriving older version cannot restore the observation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = species_table(spark, folder)

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of raw records."""
        return runner.start(
            records_df.select(*RECORD_SOURCE_COLUMNS, *RECORD_FIELDS),
            self.table.path,
            self._absorb,
            every,
        )

    def _absorb(self, df: DataFrame, metadata: CommitMetadata) -> None:
        validated_df = cleaning.validate_records(
            spread(df, *RECORD_SOURCE_COLUMNS)
        ).filter(cleaning.HAS_VALID_KEY)
        updates_df = cleaning.enforce_schema(validated_df).drop("id_text")
        keys = ("observation_id", *SPECIES_PHENOPHASE_KEY)
        runner.merge_into_partitions(
            self.table,
            updates_df,
            lambda rows: dedup_keep_last(rows, keys, RECORD_ORDER),
            metadata,
        )

    def read(self) -> DataFrame:
        """Return the clean observations."""
        return cleaning.to_observations(self.table.read())


class ValidationCounts:
    """Counts records and validation rule failures per arrival date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, rebalance=True)

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of raw records."""
        validated_df = cleaning.validate_records(records_df).withColumn(
            "landed_date", to_date("landed_at")
        )
        counts_df = cleaning.explode_rule_failures(
            cleaning.count_rule_failures(validated_df, ["landed_date"])
        )
        return runner.start_upsert_stream(
            counts_df, self.table, ["landed_date", "issue"], every
        )

    def read(self) -> DataFrame:
        """Return the failure count per arrival date and failed rule, along with that date's total record count."""
        return self.table.read().select("landed_date", "issue", "n", "n_records")


class FirstSightings:
    """Tracks the earliest positive observation per species, phenophase, year and one-degree latitude band."""

    KEY = (*SPECIES_PHENOPHASE_KEY, "year", "lat_band")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = year_table(spark, folder)

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of raw records. A later revision does not retract a sighting."""
        valid_df = cleaning.drop_invalid(cleaning.validate_records(records_df))
        sightings_df = valid_df.filter(
            "phenophase_id IS NOT NULL AND phenophase_status = 1"
        )
        earliest_df = (
            sightings_df.selectExpr(
                "*",
                "year(observation_date) AS year",
                "int(floor(latitude)) AS lat_band",
            )
            .groupBy(*self.KEY)
            .agg(
                expr(
                    "min(struct(observation_date AS first_date, int(site_id) AS site_id)) AS first"
                )
            )
        )
        return runner.start_upsert_stream(
            earliest_df.select(*self.KEY, "first.*"), self.table, self.KEY, every
        )

    def read(self) -> DataFrame:
        """Return the date and site of each first sighting, breaking ties by lowest site ID."""
        return self.table.read()


class SiteCampaigns:
    """Sessionizes each site's visits into campaigns, with at most ``max_gap_days`` between consecutive visits.

    Each visit starts as a one-day campaign, and campaigns within the maximum gap are merged. The stored
    campaigns are therefore the only state needed, and a late-arriving visit can still bridge two of them.
    Each batch writes only its own campaigns; merging across batches happens on read or during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_days: int = 14):
        self.table = Table(spark, folder, sort_by=["site_id"])
        self.max_gap_days = max_gap_days

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of raw records. ``max_gap_days`` must not change across restarts."""
        return runner.start(
            records_df.select(*RECORD_SOURCE_COLUMNS, *RECORD_FIELDS),
            self.table.path,
            self._absorb,
            every,
        )

    def _absorb(self, df: DataFrame, metadata: CommitMetadata) -> None:
        valid_df = cleaning.enforce_schema(
            cleaning.drop_invalid(
                cleaning.validate_records(spread(df, *RECORD_SOURCE_COLUMNS))
            )
        )
        visits_df = valid_df.selectExpr(
            "site_id", "observation_date AS start_date", "observation_date AS end_date"
        )
        visits_df = visits_df.groupBy(*visits_df.columns).agg(
            expr("count(*) AS n_records")
        )
        if not self.table.has(metadata):
            self.table.accumulate(visits_df, metadata, self._merge_campaigns)

    def _merge_campaigns(self, campaigns_df: DataFrame) -> DataFrame:
        site_window = Window.partitionBy("site_id").orderBy("start_date", "end_date")
        max_previous_end = F.max("end_date").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_campaign_flag = when(
            datediff("start_date", max_previous_end) > self.max_gap_days, 1
        )
        return (
            campaigns_df.withColumn("opens", new_campaign_flag)
            .withColumn("campaign", count("opens").over(site_window))
            .groupBy("site_id", "campaign")
            .agg(
                expr("min(start_date) AS start_date"),
                expr("max(end_date) AS end_date"),
                expr("sum(n_records) AS n_records"),
            )
            .drop("campaign")
        )

    def read(self) -> DataFrame:
        """Return each campaign's site, start and end dates, and record count."""
        return self._merge_campaigns(self.table.read())
