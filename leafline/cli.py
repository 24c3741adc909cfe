"""The command line: ``python -m leafline --help``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leafline.operators.catalog import lookup_species
from leafline.operators.suggestions import suggest_species
from leafline.operators.weather import clean_weather
from leafline.plans import cubes, labels, layouts, studies
from leafline.plans.cell_store import CellStore
from leafline.plans.refresh import Warehouse
from leafline.plans.weather_store import WeatherStore
from leafline.schemas import DEFAULT_RESOLUTION, LANDING_TABLES
from leafline.session import get_session
from leafline.sources import folders
from leafline.sources.catalogs import read_catalog
from leafline.sources.grids import DECODERS
from leafline.sources.roots import DataRoots
from leafline.storage.reports import Reporter
from leafline.storage.table import Table
from leafline.streaming.watching import JOBS, WatchJob

QUERY_MODULES = (
    "downloads",
    "observations",
    "phenology",
    "sites",
    "grids",
    "weather",
    "features",
    "models",
    "streams",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query of ``leafline.queries`` by name."""
    modules = [
        importlib.import_module(f"leafline.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _create_reporter(args: argparse.Namespace) -> Reporter:
    return Reporter(f"{args.output_dir}/reports", args.strict)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of landing tables."""
    query = get_named_queries()[args.name]
    options = {
        name: value
        for name in ("output_dir", "strict")
        if (value := getattr(args, name))
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take {' or '.join(sorted(unknown))}")
    return query(spark, args.data_dir, **options)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find a species' id by part of its common or scientific name."""
    return lookup_species(read_catalog(spark, args.root, "species"), args.text).select(
        "species_id", "label"
    )


def _suggest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find a species' id by a name that may be misspelt."""
    search = spark.createDataFrame([(0, args.text)], LANDING_TABLES["species_searches"])
    found = suggest_species(search, read_catalog(spark, args.root, "species"))
    return found.orderBy("match_rank").select("species_id", "matched_name", "distance")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query data roots in place, as the tables records, grids, observation_files and weather_files."""
    DataRoots(spark, args.roots, DECODERS[args.grid_format]).create_views()
    return spark.sql(args.statement)


def _studies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of requests from data roots, with clean observations and their day's weather."""
    requests = spark.read.schema(LANDING_TABLES["observation_requests"]).parquet(
        args.requests
    )
    roots = DataRoots(spark, args.roots, DECODERS[args.grid_format])
    return studies.store_studies(roots, requests, args.output_dir, strict=args.strict)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Feed a streaming job with the files that have landed in data roots since its last run."""
    watch = WatchJob(
        DataRoots(spark, args.roots, DECODERS[args.grid_format]),
        args.output_dir,
        args.job,
    )
    if args.every:
        watch.start(args.every).awaitTermination()
    return watch.catch_up()


def _cells(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a table of clean observations and a 4km cube by cell, so that they join without a shuffle."""
    store = CellStore(spark, args.store)
    observations = Table(spark, args.observations)
    cube = Table(spark, args.cube)
    store.store_weather(clean_weather(cube.read()), stamps={cube.path: cube.version})
    store.store_labels(observations.read(), {observations.path: observations.version})
    return store.labels.read()


def _sequences(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a training set from a store of cells: each watched day with its labels and the weather before it."""
    return CellStore(spark, args.store).store_sequences(args.days).read()


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the clean observations as they stood at a moment, from the output of the query observation_history."""
    return labels.observations_as_of(
        spark, args.output_dir, datetime.fromisoformat(args.moment)
    )


def _labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the observation files of data roots into a stored table."""
    return labels.files_to_clean_labels(spark, args.roots, args.output_dir, args.strict)


def _unpack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack the weather archives of data roots into new data roots."""
    archives = folders.weather_files(spark, args.roots)
    reporter = Reporter(f"{args.output_dir}/_reports", args.strict)
    return cubes.extract_weather_archives(archives, args.output_dir, reporter)


def _cube(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assemble the unpacked grids of data roots into a stored cube, skipping finished seasons."""
    index = cubes.index_weather(
        folders.weather_files(spark, args.roots),
        args.resolution,
        _create_reporter(args),
    )
    table = layouts.season_table(spark, f"{args.output_dir}/cube")
    cubes.build_weather_cube(
        index,
        table,
        args.resolution,
        DECODERS[args.grid_format],
        _create_reporter(args),
    )
    return table.read()


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a store of cubes up to date with the archives and grids of data roots, in every variable found."""
    store = WeatherStore(spark, args.output_dir, args.strict)
    files = folders.weather_files(spark, args.roots)
    store.sync(files, files, args.variables, DECODERS[args.grid_format])
    return store.read()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the files and archives of data roots into stored labels and weather, and update their join."""
    warehouse = Warehouse.at(spark, args.output_dir, args.strict)
    files = folders.observation_files(spark, args.roots)
    archives = folders.weather_files(spark, args.roots)
    warehouse.refresh(files, archives, DECODERS[args.grid_format])
    return warehouse.joined.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leafline", description="Plant phenology and weather data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(
                name,
                metavar=name.upper(),
                choices=list(get_named_queries()) if name == "name" else None,
            )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        sub.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="print this many rows if not saving",
        )
        return sub

    command(_search, "root", "text")
    command(_suggest, "root", "text")
    command(_history, "output_dir", "moment")
    command(_cells, "observations", "cube", "store")
    command(_sequences, "store").add_argument(
        "--days", type=int, default=90, help="the length of each sequence"
    )
    sql = command(_sql, "roots", "statement")
    watch = command(_watch, "roots", "output_dir")
    watch.add_argument("--job", choices=list(JOBS), default="archives")
    watch.add_argument(
        "--every", metavar="INTERVAL", help="keep watching, as in '10 minutes'"
    )
    query = command(_query, "name", "data_dir")
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    jobs = {
        run: command(run, "roots", "output_dir")
        for run in (_labels, _unpack, _cube, _sync, _refresh)
    }
    jobs[_studies] = command(_studies, "roots", "requests", "output_dir")
    for sub in (query, *jobs.values()):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of reporting it",
        )
    for sub in (sql, watch, jobs[_cube], jobs[_sync], jobs[_refresh], jobs[_studies]):
        sub.add_argument("--grid-format", choices=list(DECODERS), default="netcdf")
    jobs[_cube].add_argument("--resolution", default=DEFAULT_RESOLUTION)
    jobs[_sync].add_argument("--variables", nargs="+", metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leafline").setLevel(logging.INFO)
    result = args.run(get_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
