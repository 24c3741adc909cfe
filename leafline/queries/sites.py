"""Queries on observation sites, their locations and their data quality."""

from pyspark.sql import DataFrame, SparkSession

from leafline.models import error_rates
from leafline.operators import clusters, neighbours, sites
from leafline.operators.weather import get_land_cells
from leafline.queries.landing import LandingZone


def site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per observation site, with its representative coordinates and visit frequency."""
    return sites.build_site_register(LandingZone(spark, data_dir).observations())


def plant_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants recorded under more than one site or species, which row-level validation cannot detect."""
    return sites.find_plant_identity_conflicts(
        LandingZone(spark, data_dir).observations()
    )


def site_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's agreement rate with neighbouring sites, to find unreliable labels."""
    return sites.compute_site_agreement(LandingZone(spark, data_dir).observations())


def site_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate true weekly status and per-site false positive and negative rates, to detect label errors."""
    return error_rates.site_error_rates(LandingZone(spark, data_dir).observations())


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbours within 25 km, for cross-checking its observations."""
    return neighbours.nearest_sites(LandingZone(spark, data_dir).sites())


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sites up to 1 km apart, so that a park or trail counts as one location."""
    return clusters.site_clusters(LandingZone(spark, data_dir).sites())


def nearest_land_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site to the nearest cell with weather data, to cover sites on water or just outside the grid."""
    landing = LandingZone(spark, data_dir)
    return neighbours.nearest_land_cells(
        landing.sites(), get_land_cells(landing.weather(by_place=True))
    )


def bilinear_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather at each site's coordinates on each visit date using bilinear interpolation."""
    landing = LandingZone(spark, data_dir)
    return sites.bilinear_site_weather(landing.observations(), landing.weather())
