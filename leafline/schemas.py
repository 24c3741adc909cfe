"""Table schemas and column groups shared across jobs."""

# Field types of a cleaned observation, in column order.
OBSERVATION_TYPES = {
    "observation_id": "INT",
    "site_id": "INT",
    "latitude": "FLOAT",
    "longitude": "FLOAT",
    "individual_id": "INT",
    "observation_date": "DATE",
    "day_of_year": "SMALLINT",
    "phenophase_status": "TINYINT",
}
OBSERVATION_FIELDS = tuple(OBSERVATION_TYPES)
RECORD_FIELDS = (*OBSERVATION_FIELDS, "phenophase_id")
STORED_FIELDS = (*RECORD_FIELDS, "remarks")

# Identifies one phenophase (life stage) of one species.
SPECIES_PHENOPHASE_KEY = ("species_id", "phenophase_id")
OBSERVATION_KEY = (*SPECIES_PHENOPHASE_KEY, "observation_id")
CLEAN_COLUMNS = (*SPECIES_PHENOPHASE_KEY, *OBSERVATION_FIELDS)

# Lineage columns of a raw record, and the ordering used to deduplicate records.
RECORD_SOURCE_COLUMNS = ("tile", "species_id", "src_file", "src_pos")
RECORD_ORDER = ("src_file", "tile", "src_pos")

VARIABLES = ("ppt", "tmax", "tmin")
DEFAULT_RESOLUTION = "4km"
CUBE_KEY = ("time", "lat", "lon")

# Ordering used to select the latest version of a grid.
EDITION_ORDER = ("landed_at", "path")

_WEATHER_FILE_SCHEMA = "path STRING, tile STRING, resolution STRING, file_name STRING, landed_at TIMESTAMP_NTZ"

LANDING_TABLES = {
    "observation_records": (
        ", ".join(f"{field} STRING" for field in STORED_FIELDS)
        + ", tile STRING, species_id BIGINT, src_file STRING, src_pos BIGINT, landed_at TIMESTAMP_NTZ"
    ),
    "observation_files": (
        "path STRING, tile STRING, species_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY"
    ),
    "grid_files": f"{_WEATHER_FILE_SCHEMA}, lat ARRAY<DOUBLE>, lon ARRAY<DOUBLE>, band1 ARRAY<FLOAT>",
    "weather_archives": f"{_WEATHER_FILE_SCHEMA}, content BINARY",
    "observation_requests": "request_id BIGINT, tile STRING, species_id BIGINT, start_year INT, end_year INT",
    "weather_requests": (
        "request_id BIGINT, tile STRING, resolution STRING, variables ARRAY<STRING>, start_year INT, end_year INT"
    ),
    "species_searches": "search_id BIGINT, query_text STRING",
    "species_catalog": "species_id BIGINT, common_name STRING, genus STRING, species STRING, entry_pos BIGINT",
    "phenophase_catalog": "phenophase_id BIGINT, phenophase_name STRING, category STRING",
    "catalog_downloads": "download_id BIGINT, catalog_name STRING, fetched_at TIMESTAMP_NTZ, content BINARY",
}
