"""Pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Its result is
materialized before the next stage starts, so losing an executor recomputes at most one stage.

All stages process texts without truncation, preserve extra columns of any name, and return empty output for
empty input. As a script, ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`` runs ``build_mixture``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from leafline.llm import (
    classifier,
    decontamination,
    mixing,
    queries,
    secret_scan,
    simhash,
)
from leafline.llm.bundles import ArtifactBundle
from leafline.session import get_session
from leafline.storage.scratch import materialize

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, using a classifier trained on ``labels``.

    Null, empty and blank texts are always dropped, and duplicate rows are treated identically. The threshold is
    inclusive. If there are no usable labels, every non-blank text is kept.
    """
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return classifier.filter_by_score(
        docs.filter(col("text").rlike(r"\S")), model, queries.MIN_QUALITY_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per cluster of near-duplicates.

    The document with the smallest id is kept; null ids sort last, and ties are broken by text hash.
    Identical rows count as duplicates, as do all null, empty and blank texts.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``.

    Null and empty texts are kept, ids are ignored, and duplicate rows are treated identically.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in text length.

    All rows are kept, including duplicates. A null text or a null ``n_chars`` stays null.
    """
    text_length = coalesce(length("text"), lit(0))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources with temperature sampling and shuffle the documents.

    Null is treated as its own source, null and empty texts count as one character, and duplicate rows are each
    sampled. The added columns ``copy`` and ``shuffle_key`` overwrite existing columns with those names.
    """
    return mixing.mix_sources(
        docs, mixing.temperature_weights(docs, queries.MIXING_TEMPERATURE)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Intermediate results are kept until the application ends."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _files_digest(df: DataFrame) -> int | None:
    """Hash the names, sizes and modification times of a DataFrame's source files without reading data columns."""
    files = df.selectExpr(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().selectExpr("bit_xor(xxhash64(*))").first()[0]


def build_mixture(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, ArtifactBundle]:
    """Like ``run``, but checkpoint each stage's ``documents`` under ``output_dir`` and return the bundles by stage.

    An interrupted run resumes after the last completed stage. Raises ``ValueError`` if a checkpoint was built from
    different input files. Reading the last stage's files in name order yields the shuffled order.
    """
    input_digests = {
        table: _files_digest(queries.read(spark, data_dir, table))
        for table in INPUT_TABLES
    }
    docs = queries.read(spark, data_dir, "documents")
    bundles = {}
    for name, stage in STAGES:
        bundle = bundles[name] = ArtifactBundle(spark, f"{output_dir}/{name}")
        if not bundle.exists():
            bundle.save(
                {"documents": stage(spark, docs, data_dir)}, {"inputs": input_digests}
            )
        if bundle.values["inputs"] != input_digests:
            raise ValueError(
                f"{output_dir} was built from other input files; choose a new folder"
            )
        docs = bundle.table("documents")
    return bundles


def main() -> None:
    """Build a mixture and print each stage's output document count and location."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mixture."
    )
    parser.add_argument(
        "data_dir", help=f"the folder with the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "output_dir",
        help="where the stages are kept; name it again to go on after a stop",
    )
    args = parser.parse_args()
    for name, bundle in build_mixture(
        get_session(), args.data_dir, args.output_dir
    ).items():
        print(
            f"{name}: {bundle.table('documents').count()} documents in {bundle.location('documents')}"
        )


if __name__ == "__main__":
    main()
