"""Queries on phenophase status and timing."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import onsets, phenology
from leafline.queries.landing import LandingZone


def daily_plant_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations to one label per plant, phenophase and day, and flag observer disagreement."""
    return phenology.compute_daily_plant_status(
        LandingZone(spark, data_dir).observations()
    )


def plant_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onset date per plant, phenophase and year, and the last negative observation before it."""
    return LandingZone(spark, data_dir).onsets()


def phenophase_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive positive observations into episodes, per plant and phenophase."""
    return phenology.find_phenophase_episodes(
        LandingZone(spark, data_dir).observations()
    )


def weekly_activity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly proportion of observed plants in each phenophase, per species."""
    return phenology.compute_weekly_activity(
        LandingZone(spark, data_dir).observations()
    )


def onset_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the early, median and late onset day per year and degree of latitude."""
    return onsets.summarise_onsets_by_latitude(LandingZone(spark, data_dir).onsets())


def onset_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag onsets that are outliers among comparable plants as likely labelling errors."""
    return onsets.find_onset_outliers(LandingZone(spark, data_dir).onsets())


def onset_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' onset trend in days per year."""
    return onsets.fit_onset_trends(LandingZone(spark, data_dir).onsets())


def phenophase_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days between two phenophases of the same plant, such as first leaves and blooms."""
    return onsets.compute_phenophase_lags(LandingZone(spark, data_dir).onsets())
