"""Run the streaming jobs on data roots instead of landing tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leafline.sources.listing import FILES_PER_BATCH
from leafline.sources.roots import DataRoots
from leafline.streaming import observations, weather
from leafline.streaming.archives import ArchiveIngest

# Maps each job name to its class and source landing table.
JOBS = {
    "archives": (ArchiveIngest, "weather_archives"),
    "complete-days": (weather.CompleteWeatherDays, "grid_files"),
    "degree-days": (weather.DegreeDays, "grid_files"),
    "files": (observations.FileIngest, "observation_files"),
    "labels": (observations.CleanObservations, "observation_records"),
    "failures": (observations.ValidationCounts, "observation_records"),
    "sightings": (observations.FirstSightings, "observation_records"),
    "campaigns": (observations.SiteCampaigns, "observation_records"),
}


class WatchJob:
    """Runs one of ``JOBS`` on files as they arrive in the data roots, writing to an output folder."""

    def __init__(
        self,
        roots: DataRoots,
        folder: str,
        job: str = "archives",
        files_per_batch: int = FILES_PER_BATCH,
    ):
        job_class, source_table = JOBS[job]
        options = {"decoder": roots.decoder} if job_class is ArchiveIngest else {}
        self.job = job_class(roots.spark, folder, **options)
        self._stream = partial(
            roots.stream, source_table, f"{folder}/_listings", files_per_batch
        )

    def start(self, every: str) -> StreamingQuery:
        """Start polling for new files at an interval such as ``"10 minutes"``."""
        return self.job.start(self._stream(), every)

    def catch_up(self) -> DataFrame:
        """Process files until a poll finds no new ones, then stop the query and return the job's result."""
        query = self.start(every="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.job.read()
