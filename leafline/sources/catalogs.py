"""Readers for the species and phenophase JSON catalogs."""

from pyspark.sql import DataFrame, SparkSession

from leafline.sources.folders import METADATA_FOLDER, list_files, with_content
from leafline.sources.json_arrays import parse_json_arrays
from leafline.storage.reports import STRICT
from leafline.storage.scratch import materialize

CATALOG_FIELDS = {
    "species": {
        "species_id": "BIGINT",
        "common_name": "STRING",
        "genus": "STRING",
        "species": "STRING",
    },
    "phenophases": {
        "phenophase_id": "BIGINT",
        "phenophase_name": "STRING",
        "category": "STRING",
    },
}

# A catalog may be empty, but it must be an array of objects.
IS_READABLE_CATALOG = "status IN ('ok', 'empty_array')"


def parse_catalogs(responses_df: DataFrame) -> DataFrame:
    """Parse the ``content`` of responses that may contain either catalog."""
    fields = [field for catalog in CATALOG_FIELDS.values() for field in catalog]
    return parse_json_arrays(responses_df, fields).drop("content")


def extract_catalog_entries(parsed_df: DataFrame, name: str) -> DataFrame:
    """Explode a parsed response into typed entries, with each entry's array index in ``entry_pos``."""
    cast_exprs = [
        f"try_cast(entry.{field} AS {dtype}) AS {field}"
        for field, dtype in CATALOG_FIELDS[name].items()
    ]
    entries_df = parsed_df.selectExpr("posexplode(records) AS (position, entry)")
    return entries_df.selectExpr(*cast_exprs, "bigint(position) AS entry_pos")


def read_catalog(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the ``species`` or ``phenophases`` catalog from a data root. Raise if the file is missing or corrupt."""
    files_df = list_files(spark, root, METADATA_FOLDER, only=f"{name}.json")
    parsed_df = materialize(parse_catalogs(with_content(files_df)))
    if parsed_df.isEmpty():
        raise FileNotFoundError(
            f"The {name} catalog is missing from {root}/{METADATA_FOLDER}"
        )
    STRICT.problems(
        "unreadable_catalogs",
        parsed_df.filter(f"NOT {IS_READABLE_CATALOG}").select("path", "status"),
    )
    return extract_catalog_entries(parsed_df, name)
