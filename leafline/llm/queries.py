"""Corpus queries that run each operator with its production settings, given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text), each stored as ``{table}.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from leafline.llm import (
    classifier,
    decontamination,
    known_licenses,
    language_model,
    license_scan,
    line_quality,
    mixing,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
)

# One of this many folds is held out of training, so that each model can be evaluated on unseen text.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 13

# Sources are weighted by the square root of their size.
MIXING_TEMPERATURE = 2.0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout set. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def quality_model(docs: DataFrame, labels: DataFrame) -> classifier.Classifier:
    """Fit a classifier for the ``quality`` label on the documents that are not held out."""
    return classifier.fit(
        docs,
        labels.filter(~held_out(CLASSIFIER_FOLDS)).selectExpr(
            "doc_id", "quality AS label"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is ``contaminated`` by the benchmark, and the location of each leak."""
    leaks = decontamination.find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the resulting ``predicted`` label."""
    docs = read(spark, data_dir, "documents")
    scores = classifier.score(
        docs, quality_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model of the corpus and a smoothed unigram baseline."""
    docs = read(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Each document's number of tokens under the pieces of a SentencePiece model."""
    return token_counts.count_tokens(
        read(spark, data_dir, "documents"), token_counts.read_pieces(tokenizer_path)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, upsampling small sources and downsampling large ones."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.temperature_weights(docs, MIXING_TEMPERATURE)
    )


def document_licenses(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect each document's ``licenses`` and their ``scopes``, using built-in licenses and any in ``license_dir``."""
    licenses = known_licenses.built_in_licenses(spark)
    if license_dir is not None:
        licenses = licenses.unionByName(
            known_licenses.read_licenses(spark, license_dir), allowMissingColumns=True
        )
    return license_scan.scan_licenses(
        read(spark, data_dir, "documents"), licenses
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS has_license",
        "array_join(array_distinct(matches.license_id), ',') AS licenses",
        "array_join(matches.scope, ',') AS scopes",
        "digest",
    )


def content_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and boilerplate metrics, and whether it is ``kept``."""
    docs = read(spark, data_dir, "documents")
    return line_quality.evaluate_documents(docs, line_quality.fit_line_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeats(
        read(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
