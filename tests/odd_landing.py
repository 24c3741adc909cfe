"""Generate small synthetic landing tables with nulls, ties, duplicates, boundary values and corrupt data."""

import itertools
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np

from leafline.schemas import VARIABLES
from tests import builders as build

# Each tile's first row, first column and shape. Two tiles are adjacent across a task block boundary.
TILES = {"t1": (910, -2531, 4, 3), "t2": (910, -2528, 4, 2), "t3": (1100, -1800, 2, 2)}

# The weather data covers a leap day, two season starts and two year ends, with long gaps between ranges.
DATE_RANGES = (
    (date(2020, 2, 25), 12),
    (date(2020, 5, 20), 25),
    (date(2020, 12, 15), 190),
    (date(2021, 12, 20), 110),
)
DAYS = [start + timedelta(k) for start, length in DATE_RANGES for k in range(length)]

BAD_NUMBERS = (
    "-9999",
    "NaN",
    "inf",
    "Infinity",
    "7d",
    "0x1F",
    "1_000",
    "40,5",
    "7.5",
    "1e400",
    "3000000000",
    "٧",
)
BAD_DATES = ("2021-02-29", "2021-03-05 00:00:00", " 2021-03-05", "1500-03-06")
MALFORMED_VALUES = (
    None,
    "",
    "n/a",
    "TRUE",
    "\t7",
    "7\n",
    "-0",
    *BAD_NUMBERS,
    *BAD_DATES,
)
NUMBER_FORMATS = ("{}.0", " {}", "{} ", "+{}", "0{}", "{}e0")


def _make_grid_values(
    rng: np.random.Generator, tile: str, day: date, var: str
) -> np.ndarray:
    shape = TILES[tile][2:]
    if var == "ppt":
        values = rng.choice([0, 0, 0, 0.9, 1, 12.3], shape) * (day.day % 17 < 3)
    else:
        seasonal_temp = (
            9
            - 11 * np.cos(day.timetuple().tm_yday / 58)
            + day.year % 3
            - 4 * (tile == "t3")
        )
        values = np.round(
            seasonal_temp + rng.normal(5 if var == "tmax" else -4, 3, shape),
            day.day % 2,
        )
    values = np.where(
        rng.random(shape) < 0.08,
        rng.choice([np.nan, np.nan, -9999, 999.9, np.inf, 60], shape),
        values,
    )
    values[0, 0] = np.nan
    return values


def _make_grid(
    rng: np.random.Generator, tile: str, day: date, var: str, **options
) -> dict:
    row, column, n_rows, n_columns = TILES[tile]
    lat_step, lon_step = rng.choice([1, -1], 2)
    lat = build.cell_centres(row, n_rows)[::lat_step]
    lon = build.cell_centres(column, n_columns)[::lon_step]
    landed_at = datetime(2022, 6, 1) + timedelta(hours=int(rng.integers(3)))
    values = _make_grid_values(rng, tile, day, var)[::lat_step, ::lon_step]
    return build.make_grid_file(
        day, var, values, lat, lon, tile, landed_at=landed_at, **options
    )


def _make_grid_files(rng: np.random.Generator) -> list[dict]:
    files = []
    for tile, day, var in itertools.product(TILES, DAYS, VARIABLES):
        is_outage = day.toordinal() % 61 < (9 if var == "tmin" and tile == "t1" else 1)
        if is_outage or (day.month > 1 and rng.random() < 0.04):
            continue
        files.append(_make_grid(rng, tile, day, var))
        for prefix in ("a_rev", "wx_rev"):
            if rng.random() < 0.05:
                corrupt_fields = [
                    {},
                    {},
                    {},
                    {"band1": None},
                    {"lat": None},
                    {"band1": [1.0]},
                    {"band1": []},
                ][rng.integers(7)]
                files.append(
                    _make_grid(
                        rng,
                        tile,
                        day,
                        var,
                        name=build.make_grid_name(day, var, tile, prefix=prefix),
                    )
                    | corrupt_fields
                )
    files[5]["band1"][1] = None
    day = DAYS[50]
    names = (
        "ppt_20210101.nc",
        "wx_ppt_t1_4km_20211301.nc",
        "wx_ppt_t1_4km_2021011.nc",
        "wx_ppt_t1_4km_00000101.nc",
        "wx_ppt_t1_4km_20210101.NC",
        "wx_ppt_t1_4km_20210101.nc.tmp",
        "wx_PPT_t1_4km_20210101.nc",
        "old/wx_ppt_t1_4km_20210101.nc",
        "tmin_a_b_20190531.nc",
        "___20210101.nc",
        ".nc",
    )
    files += [_make_grid(rng, "t1", day, "ppt", name=name) for name in names]
    files += [
        _make_grid(rng, "t1", day, "tmean"),
        build.make_grid_file(day, "ppt", np.zeros((0, 0)), tile="t4"),
    ]
    lat = build.cell_centres(4550, 20, 120)
    lon = build.cell_centres(-12655, 15, 120)[::-1]
    for var in ("tmax", "tmean"):
        files.append(
            build.make_grid_file(
                day,
                var,
                rng.choice([np.nan, 1.5, 7], (20, 15)),
                lat,
                lon,
                resolution="800m",
            )
        )
    return files


def _make_archives(rng: np.random.Generator, existing_grids: list[dict]) -> list[dict]:
    days = [*DAYS[45:48], *(date(2022, 5, 29) + timedelta(k) for k in range(36))]
    grids = [
        _make_grid(rng, *grid_key)
        for grid_key in itertools.product(TILES, days, VARIABLES)
        if rng.random() < 0.5
    ]
    late_grid = _make_grid(rng, "t1", DAYS[60], "tmax")
    name = late_grid["file_name"]
    content = build.to_npz_bytes(late_grid)
    valid_zip = build.to_zip_bytes({name: content})
    return [
        *map(build.archive_of, grids),
        build.archive_of(existing_grids[0]),
        build.archive_of(_make_grid(rng, "t1", DAYS[60], "tmax"), "again.zip"),
        build.archive(
            "20210701_ppt.zip",
            build.to_zip_bytes(
                {"a.txt": b"", f"sub/{name}": content, f"alt_{name}": b"x"}
            ),
        ),
        build.archive("20210702_ppt.zip", b""),
        build.archive("20210703_ppt.zip", b"<html>Try later</html>"),
        build.archive("20210704_ppt.zip", valid_zip[:-30]),
        build.archive(
            "20210705_ppt.zip",
            valid_zip[:200] + bytes([valid_zip[200] ^ 1]) + valid_zip[201:],
        ),
        build.archive("20210706_ppt.zip", build.to_zip_bytes({name.upper(): content})),
        build.archive(
            "20210707_ppt.zip", build.to_zip_bytes({"ppt_20210707.nc": content})
        ),
        build.archive(
            "20210708_ppt.zip",
            build.to_zip_bytes({build.make_grid_name(DAYS[62], "ppt"): content[:90]}),
        ),
        build.archive("20210709_ppt.zip.tmp", valid_zip),
        build.archive("old/20210710_ppt.zip", valid_zip),
        build.archive("20210711_ppt.zip", valid_zip, resolution="800m"),
    ]


def _make_sites(rng: random.Random) -> dict[int, tuple[float, float]]:
    """Return two sites at a cell centre, two at region corners, one at a cell corner, a transect and random sites."""
    sites = {7: (37.9375, -105.354167), 8: (37.9375, -105.354167), 60: (38.0, -105.375)}
    sites |= {9: (24.396308, -124.848974), 0: (49.384358, -66.885444)}
    sites |= {50 + k: (round(37.95 + 0.008 * k, 6), -105.3) for k in range(6)}
    for site in range(10, 50):
        row, column, n_rows, n_columns = TILES[rng.choice(list(TILES))]
        row = row + rng.uniform(-1, n_rows + 1)
        column = column + rng.uniform(-1, n_columns + 1)
        sites[site] = round(row / 24, 6), round(column / 24, 6)
    return sites


def _make_reports(rng: random.Random) -> list[tuple[int, dict]]:
    """Return (species, report) pairs. Site 7 and species 3 each account for about a third of them."""
    sites, reports = _make_sites(rng), []
    for plant, primary_site in enumerate([*sites, *[7] * 24]):
        species = rng.choice([3, 12, 99])
        days = rng.sample(DAYS, rng.choice([1, 2, 25, 25])) + [date(2019, 12, 31)] * (
            plant % 9 == 0
        )
        for day, (phenophase, start_doy) in itertools.product(
            days, ((371, 50), (501, 75))
        ):
            for _ in range(rng.choice([1, 1, 1, 2])):
                is_active = (
                    start_doy
                    < build.make_date_fields(day)["day_of_year"]
                    < start_doy + 50
                )
                site = primary_site if rng.random() > 0.02 else rng.choice(list(sites))
                latitude, longitude = sites[site if rng.random() > 0.02 else 8]
                report = build.make_report(
                    observation_id=len(reports),
                    site_id=site,
                    latitude=latitude,
                    longitude=longitude,
                    individual_id=plant,
                    phenophase_id=phenophase,
                    phenophase_status=(
                        int(is_active)
                        if rng.random() > 0.1
                        else rng.choice([-1, 0, 1, "true", "false"])
                    ),
                    **build.make_date_fields(day),
                )
                reports.append((species, report))
    return reports


def _corrupt_report(rng: random.Random, report: dict) -> dict:
    report = dict(report)
    for field, value in report.items():
        if rng.random() < 0.012:
            report[field] = rng.choice(MALFORMED_VALUES)
        elif type(value) is int and value >= 0 and rng.random() < 0.05:
            report[field] = rng.choice(NUMBER_FORMATS).format(value)
        elif field == "observation_date" and rng.random() < 0.1:
            report[field] = value.replace("-0", "-")
    return report


def _make_records(rng: random.Random, reports: list[tuple[int, dict]]) -> list[dict]:
    """Build records from the reports, adding revisions and one hot key whose duplicates make up a third of the rows."""
    revisions = [
        (species, report | {"phenophase_status": 0})
        for species, report in rng.sample(reports, 200)
    ]
    return [
        build.make_record(
            position,
            rng.choice(["2020.json", "2021.json", "2021 copy.json"]),
            rng.choice(["t1", "t2"]),
            species,
            datetime(2023, 1, 1) + timedelta(seconds=rng.choice([-1, 0, 86399, 86400])),
            **_corrupt_report(rng, report),
        )
        for position, (species, report) in enumerate(
            [*reports, *revisions, *[reports[3]] * 1500]
        )
    ]


def _make_observation_files(
    rng: random.Random, reports: list[tuple[int, dict]]
) -> list[dict]:
    files = []
    for species, tile, name in itertools.product(
        (3, 12), TILES, ("2021.json", "2022.json", "2022 copy.json")
    ):
        sampled_reports = rng.sample(
            [report for report_species, report in reports if report_species == species],
            60,
        )
        overrides = [
            {},
            {},
            {"observation_id": 90_000 + rng.randrange(40)},
            {"phenophase_status": True, "extra": [1]},
        ]
        content = [
            _corrupt_report(rng, report | rng.choice(overrides))
            for report in sampled_reports
        ]
        files.append(build.make_observation_file(content, name, tile, species))
    valid_json = json.dumps([build.make_report()]).encode()
    edge_case_json = (
        b"[]",
        b'{"a": 1}',
        b"null",
        b"7",
        b'"x"',
        b"[{}, 1]",
        b"[{}, null]",
        b"[[{}]]",
        b"[{}]",
    )
    malformed_json = (
        b"[{",
        b"",
        b'[{"a": "\xff"}]',
        b"\xef\xbb\xbf" + valid_json,
        valid_json + b"[]",
        valid_json + b" x",
    )
    for year, content in enumerate(
        (*edge_case_json, *malformed_json, b" \n" + valid_json + b"\r\n"), 2000
    ):
        files.append(build.make_observation_file(content, f"{year}.json", "t3", 99))
    files += [
        build.make_observation_file(valid_json, name)
        for name in ("2019.JSON", "2019.json.tmp", "old/2019.json")
    ]
    return [
        *files,
        build.make_observation_file(b"[{", "2020.json"),
        build.make_observation_file(valid_json, "notes.txt", "t9"),
    ]


def _make_numbered_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts with the row index as the first column."""
    return [
        dict(zip(columns.split(), (index, *row), strict=True))
        for index, row in enumerate(rows)
    ]


def _make_requests() -> dict[str, list[dict]]:
    year_ranges = ((2019, 2023), (2021, 2021), (2022, 2020), (None, 2021), (2000, 2003))
    request_rows = [
        (tile, species, *years)
        for tile in ("t1", "t3")
        for species in (3, 12, 99, None)
        for years in year_ranges
    ]
    weather = _make_numbered_rows(
        "request_id tile resolution variables start_year end_year",
        ("t1", None, None, 2020, 2021),
        ("t1", "4km", ["ppt", None, "ppt"], 2021, 2022),
        ("t1", "800m", ["ppt", "tmean"], 2021, 2021),
        ("t2", None, [], 2021, 2021),
        ("t2", None, None, 2022, 2021),
        ("t2", None, None, None, 2021),
        ("t8", None, [None], 2021, 2021),
    )
    observations = _make_numbered_rows(
        "request_id tile species_id start_year end_year", *request_rows
    )
    return {"observation_requests": observations * 2, "weather_requests": weather * 2}


def _make_catalogs() -> dict[str, list[dict]]:
    long_name = "é" * 400
    searches = (
        "MAPLE",
        "maple acer",
        "",
        None,
        "r.d",
        "%",
        "_",
        " ",
        "  ",
        "ñ",
        "ÑOVIA",
        "a b",
        "ma",
        long_name + "é",
    )
    downloaded_species = [
        {"species_id": 3, "common_name": " Érable ", "more": 1},
        {"species_id": 3, "genus": "Acer"},
        {},
        {},
    ]
    return {
        "species_searches": _make_numbered_rows(
            "search_id query_text", *((text,) for text in (*searches, long_name))
        ),
        "species_catalog": _make_numbered_rows(
            "entry_pos species_id common_name genus species",
            (3, "Red  Maple", "Acer", "rubrum"),
            (12, None, "Ñovia", None),
            (12, "second name", "A", "b"),
            (40, "100% elm (x)", None, "a_b"),
            (41, None, None, None),
            (42, "", "", long_name),
        ),
        "phenophase_catalog": [
            {"phenophase_id": phenophase_id, "phenophase_name": name}
            for phenophase_id, name in (
                (371, "b"),
                (371, "B"),
                (371, "B"),
                (501, None),
                (None, "x"),
            )
        ],
        "catalog_downloads": _make_numbered_rows(
            "download_id catalog_name fetched_at content",
            ("species", datetime(2024, 1, 3), b"[{"),
            ("species", datetime(2024, 1, 2), b"[]"),
            ("species", datetime(2024, 1, 2), json.dumps(downloaded_species).encode()),
            ("species", datetime(2024, 1, 1), b"[{}]"),
            ("phenophases", datetime(2024, 1, 3), b"[1]"),
            ("other", datetime(2024, 1, 4), b"[]"),
        ),
    }


def write(output_dir: Path, seed: int = 1) -> str:
    """Write the landing tables and return their directory."""
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    reports = _make_reports(rng)
    grids = _make_grid_files(np_rng)
    return build.write_landing_tables(
        output_dir,
        observation_records=_make_records(rng, reports),
        observation_files=_make_observation_files(rng, reports),
        grid_files=grids,
        weather_archives=_make_archives(np_rng, grids),
        **_make_requests(),
        **_make_catalogs(),
    )
