"""A distributed n-gram language model with Katz backoff, trained on a full corpus and never collected to one node.

For a token ``w`` after a context ``h``, where ``h'`` is the context without its first token:

    P(w | h) = discounted(count(h w)) / total(h)      if ``h w`` was seen,
               backoff(h) * P(w | h')                 if only ``h`` was seen,
               P(w | h')                              otherwise.

Good-Turing discounting is applied to small counts, and ``backoff(h)`` redistributes exactly the leftover
probability mass to tokens not seen after ``h``. A context with no leftover mass has its total incremented
by one instead. Leftover unigram mass goes to out-of-vocabulary words. No n-grams are pruned.

Tokens are ASCII-lowercased words, plus one end token per text. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, floor, lit, log2

from leafline.llm import parcels
from leafline.llm.bundles import ArtifactBundle
from leafline.llm.parcels import Columns, TaskLimits
from leafline.llm.rows import select_ids_and_texts, store
from leafline.llm.texts import Words, sizes_to_offsets, mix64, text_slices
from leafline.operators.skew import skew_aware_join

# Default maximum n-gram order.
ORDER = 2

# The padding token for the context before a text's first word, and the sentinel hash of the end token.
START, END_HASH = 0, 0

# Flag bit marking a token as the hash of a rare word rather than the rank of a frequent word.
RARE = np.uint64(1 << 63)

SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
)
CONTEXT_SUMS_SCHEMA = (
    "bucket BIGINT, context ARRAY<BIGINT>, seen BIGINT, freed DOUBLE, lower_seen DOUBLE"
)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute Katz discount factors for counts 0 to k + 1, given how many n-grams occur 1 to k + 1 times.

    The last factor is 1 and applies to all larger counts. Estimates outside (0, 1) are also set to 1.
    """
    n = np.asarray(counts_of_counts, float)
    counts = np.arange(1, len(n))
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = len(n) * n[-1] / n[0]
        factors = ((counts + 1) * n[1:] / (counts * n[:-1]) - cutoff_ratio) / (
            1 - cutoff_ratio
        )
    return np.concatenate(
        [
            [1],
            np.where((cutoff_ratio < 1) & (factors > 0) & (factors < 1), factors, 1),
            [1],
        ]
    )


def _apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, len(factors) - 1)]


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = Words(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.offsets[1:], END_HASH), words.counts + 1


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Build n-grams as columns: the ``order - 1`` context tokens, followed by the token itself."""
    columns = [tokens]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][sizes_to_offsets(lengths)[:-1]] = START
    return columns


@dataclass(frozen=True)
class _Layout:
    """The token encoding and n-gram bucketing scheme.

    The most frequent words are encoded by 1-based rank, which compresses far better than a hash. Only these
    words are broadcast: ``frequent`` indexes their hashes by rank. They have few distinct counts, so
    ``counts`` is run-length encoded, with each run starting at the corresponding entry of ``first_ranks``.
    """

    frequent: Broadcast
    first_ranks: np.ndarray
    counts: np.ndarray
    buckets: parcels.Buckets
    piece_records: int

    @classmethod
    def of(
        cls, frequent_words: DataFrame, buckets: parcels.Buckets, piece_records: int
    ) -> "_Layout":
        """Build a layout by ranking ``word`` hashes by their count ``n``. The words must fit in driver memory."""
        ranked = frequent_words.toArrow().sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        hashes = pd.Index(ranked["word"].to_numpy().astype(np.uint64))
        counts = np.concatenate([[0], ranked["n"].to_numpy(), [0]])
        first_ranks = np.flatnonzero(np.diff(counts, prepend=-1))
        return cls(
            frequent=frequent_words.sparkSession.sparkContext.broadcast(hashes),
            first_ranks=first_ranks.astype(np.uint64),
            counts=counts[first_ranks].astype(np.uint64),
            buckets=buckets,
            piece_records=piece_records,
        )

    def frequent_words(self) -> pa.Table:
        """Return the word hashes and counts used to build the layout."""
        hashes = self.frequent.value.to_numpy()
        counts = self.frequent_counts(np.arange(1, len(hashes) + 1, dtype=np.uint64))
        return pa.table({"word": hashes.view(np.int64), "n": counts.view(np.int64)})

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all encoded tokens and the token count of each text."""
        hashes, lengths = _token_hashes(texts)
        ranks = self.frequent.value.get_indexer(hashes) + 1
        return np.where(ranks > 0, ranks.view(np.uint64), hashes | RARE), lengths

    def frequent_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the training count of each frequent token, and 0 for all other tokens."""
        return self.counts[np.searchsorted(self.first_ranks, tokens, side="right") - 1]

    def ngram_buckets(self, ngrams: Columns) -> np.ndarray:
        """Assign buckets that co-locate each n-gram with its suffix, unless the suffix is a frequent word.

        N-grams ending in a rare word are bucketed by that word. The rest are bucketed by their second-to-last
        word, salted to limit skew: the more frequent that word is, the more salt values it gets.
        """
        bucket_keys = mix64(ngrams[-1])
        if len(ngrams) > 1:
            n_salts = self.frequent_counts(ngrams[-2]) // np.uint64(
                self.piece_records
            ) + np.uint64(1)
            bucket_keys = np.where(
                ngrams[-1] < RARE,
                mix64(ngrams[-2]) + bucket_keys % n_salts,
                bucket_keys,
            )
        return bucket_keys % np.uint64(self.buckets.count)

    def context_buckets(self, contexts: Columns) -> np.ndarray:
        """Assign buckets by hashing the full context."""
        hashes = reduce(lambda acc, column: mix64(acc + column), contexts, np.uint64(0))
        return hashes % np.uint64(self.buckets.count)


def _plan_layout(texts: DataFrame, max_frequent: int, sizes: TaskLimits) -> _Layout:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_chunks = [
                _token_hashes(batch["text"][span])[0]
                for span in text_slices(batch["text"], sizes.shard_bytes)
            ]
            word_counts = pc.value_counts(
                pa.chunked_array(
                    [chunk.view(np.int64) for chunk in hash_chunks], pa.int64()
                )
            )
            yield pa.record_batch(word_counts.flatten(), ["word", "n"])

    partial_counts = texts.mapInArrow(count_words, "word BIGINT, n BIGINT")
    vocab = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Select whole frequency bins so that no task has to rank the full vocabulary.
    histogram = vocab.groupBy(floor(4 * log2("n"))).agg(
        F.min("n").alias("least"), count("*"), F.sum("n")
    )
    _, min_counts, n_words, n_tokens = map(
        np.asarray, histogram.orderBy(desc("least")).toArrow().columns
    )
    threshold = min_counts[np.cumsum(n_words) <= max_frequent].min(
        initial=np.iinfo(np.int64).max
    )
    buckets = parcels.Buckets.for_records(
        texts.sparkSession, int(n_tokens.sum()), sizes
    )
    return _Layout.of(
        vocab.where(col("n") >= int(threshold)),
        buckets,
        math.ceil(sizes.bucket_records / 16),
    )


def _sum_counts(places: np.ndarray, counts: Columns) -> Columns:
    return [np.bincount(places, column).astype(np.uint64) for column in counts]


def _count_ngrams(
    texts: DataFrame, layout: _Layout, order: int, max_discounted: int, shard_bytes: int
) -> DataFrame:
    """Build the n-gram count table, with one message per order (``topic``) and bucket (``receiver``).

    Each row also holds the suffix counts of its n-grams and the counts of counts used for discounting.
    """

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_slices(batch["text"], shard_bytes):
                columns = _ngrams(*layout.tokens(batch["text"][span]), order)
                # No replies are sent, so the sender ID can be any number that varies between shards.
                sender = int(columns[-1].sum()) >> 1
                for n in range(1, order + 1):
                    ngrams, inverse = parcels.distinct_records(columns[-n:])
                    messages = layout.buckets.send(
                        sender,
                        layout.ngram_buckets(ngrams),
                        ngrams,
                        [np.bincount(inverse)],
                        n,
                    )
                    yield from messages.to_batches()

    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        rows, lower_order = [], None
        for n in np.unique(messages["topic"]).tolist():
            keys, partial_counts = parcels.decode_messages(
                parcels.filter_by_topic(messages, n)
            )
            ngrams, inverse = parcels.distinct_records(keys)
            (counts,) = _sum_counts(inverse, partial_counts)
            suffix_counts = (
                parcels.lookup_values(*lower_order, ngrams[1:])[0]
                if lower_order
                else np.zeros_like(counts)
            )
            if n == 2:
                # A frequent word may be in any bucket, so its count is read from the layout instead.
                suffix_counts[ngrams[1] < RARE] = 0
            histogram = np.bincount(
                counts[counts <= max_discounted + 1].view(np.int64),
                minlength=max_discounted + 2,
            )
            row = parcels.send(
                0,
                np.full(len(counts), messages["receiver"][0].as_py()),
                ngrams,
                [counts],
                topic=n,
            )
            stats = {
                "suffix_counts": parcels.compress_integers(
                    suffix_counts, [0, len(counts)]
                ),
                "counts_of_counts": [histogram[1:]],
                "n_tokens": [int(counts.sum())],
            }
            rows.append(
                pa.table(dict(zip(row.column_names, row.columns, strict=True)) | stats)
            )
            lower_order = ngrams, [counts]
        return pa.concat_tables(rows)

    schema = f"{parcels.MESSAGE_SCHEMA}, suffix_counts BINARY, counts_of_counts ARRAY<BIGINT>, n_tokens BIGINT"
    partial_counts = layout.buckets.deliver(
        texts.mapInArrow(count_shards, parcels.MESSAGE_SCHEMA), _sum_counts
    )
    return store(
        parcels.per_bucket(partial_counts, aggregate_bucket, schema), ["topic"]
    )


def _context_sums(
    counts: DataFrame, layout: _Layout, n: int, discounts: dict[int, np.ndarray]
) -> DataFrame:
    """Aggregate each context's ``total``, leftover mass (``freed``) and the lower-order mass of its continuations."""

    def sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in parcels.iter_rows(batches):
            ngrams, (ngram_counts,) = parcels.decode_messages(row)
            suffix_counts = parcels.decompress_integers(
                row["suffix_counts"].to_pylist()
            )
            if n == 2:
                suffix_counts += layout.frequent_counts(ngrams[1])
            contexts, inverse = parcels.distinct_records(ngrams[:-1])
            flattened = np.column_stack(contexts).ravel().view(np.int64)
            sums = {
                "bucket": layout.context_buckets(contexts).view(np.int64),
                "context": pa.ListArray.from_arrays(
                    np.arange(0, len(flattened) + 1, n - 1, np.int32), flattened
                ),
                "seen": np.bincount(inverse, ngram_counts).astype(np.int64),
                "freed": np.bincount(
                    inverse, ngram_counts - _apply_discounts(ngram_counts, discounts[n])
                ),
                "lower_seen": np.bincount(
                    inverse, _apply_discounts(suffix_counts, discounts[n - 1])
                ),
            }
            yield pa.record_batch(sums)

    partial_sums = counts.where(col("topic") == n).mapInArrow(
        sum_buckets, CONTEXT_SUMS_SCHEMA
    )
    return partial_sums.groupBy("bucket", "context").agg(
        expr("sum(seen) + IF(sum(freed) = 0, 1, 0) AS total"),
        expr("IF(sum(freed) = 0, 1, sum(freed)) AS freed"),
        F.sum("lower_seen").alias("lower_seen"),
    )


def _backoff_weights(
    counts: DataFrame, layout: _Layout, discounts: dict[int, np.ndarray], total: int
) -> DataFrame:
    """Build the table of each context's ``total`` and ``backoff`` weight, by ``length`` and ``bucket``."""
    weight_dfs, lower_order = [], None
    for n in range(2, len(discounts) + 1):
        sums = _context_sums(counts, layout, n, discounts)
        sums = store(sums) if len(discounts) > 2 else sums
        if lower_order is None:
            contexts = sums.withColumn("lower_total", lit(total))
        else:
            contexts = skew_aware_join(
                sums.withColumn("suffix", F.slice("context", 2, n - 2)),
                lower_order,
                ["suffix"],
            )
        backoff_expr = (
            "freed / total * lower_total / (lower_total - lower_seen) AS backoff"
        )
        weight_dfs.append(
            contexts.selectExpr(
                f"{n - 1} AS length", "bucket", "context", "total", backoff_expr
            )
        )
        lower_order = sums.selectExpr("context AS suffix", "total AS lower_total")
    return store(reduce(DataFrame.unionByName, weight_dfs), ["length"])


@dataclass(frozen=True)
class Unigrams:
    """Unigram statistics: training token count ``n_tokens``, vocabulary size ``n_types`` and normalizer ``total``.

    The model assumes ``n_unseen`` equally likely out-of-vocabulary words, the smallest number for which none is
    more likely than a word seen once.
    """

    n_tokens: int
    n_types: int
    total: int
    n_unseen: int
    unknown_probability: float


@dataclass(frozen=True)
class KatzModel:
    """A trained model: materialized tables of n-gram counts and backoff weights, plus their metadata."""

    counts: DataFrame
    backoffs: DataFrame
    layout: _Layout
    discounts: dict[int, np.ndarray]
    unigrams: Unigrams

    def save(self, path: str) -> None:
        """Save the model to a directory that does not already contain one, preserving table partitioning."""
        spark = self.counts.sparkSession
        frequent_words = spark.createDataFrame(self.layout.frequent_words())
        tables = {
            "counts": self.counts,
            "backoffs": self.backoffs,
            "frequent_words": frequent_words,
        }
        metadata = {
            "buckets": asdict(self.layout.buckets),
            "piece_records": self.layout.piece_records,
            "discounts": [self.discounts[n].tolist() for n in sorted(self.discounts)],
            "unigrams": asdict(self.unigrams),
        }
        ArtifactBundle(spark, path).save(
            tables, metadata, partition_by=["topic", "length"]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a saved model. Its scores do not depend on the cluster size."""
        bundle = ArtifactBundle(spark, path)
        buckets = parcels.Buckets(**bundle.values["buckets"])
        return cls(
            counts=bundle.table("counts"),
            backoffs=bundle.table("backoffs"),
            layout=_Layout.of(
                bundle.table("frequent_words"), buckets, bundle.values["piece_records"]
            ),
            discounts={
                n: np.array(factors)
                for n, factors in enumerate(bundle.values["discounts"], 1)
            },
            unigrams=Unigrams(**bundle.values["unigrams"]),
        )


def train(
    docs: DataFrame,
    order: int = ORDER,
    max_discounted: int = 5,
    max_frequent: int = 1 << 21,
    sizes: TaskLimits = TaskLimits(),
) -> KatzModel:
    """Train a model on all n-grams of up to ``order`` tokens, discounting counts up to ``max_discounted``.

    Rows are not deduplicated, and an empty or null text counts as a single end token. With empty input,
    every token maps to a single unknown word with probability 1. ``max_frequent`` limits how many
    words are broadcast and does not affect the probabilities.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = select_ids_and_texts(docs).select("text")
    layout = _plan_layout(texts, max_frequent, sizes)
    counts = _count_ngrams(texts, layout, order, max_discounted, sizes.shard_bytes)

    histogram_expr = array(
        *(F.sum(col("counts_of_counts")[index]) for index in range(max_discounted + 1))
    )
    totals = (
        counts.groupBy("topic")
        .agg(histogram_expr, F.sum("size"), F.sum("n_tokens"))
        .collect()
    )
    stats = {n: rest for n, *rest in totals} or dict.fromkeys(
        range(1, order + 1), ([0] * (max_discounted + 1), 0, 0)
    )
    discounts = {n: good_turing_discounts(stats[n][0]) for n in range(1, order + 1)}
    counts_of_counts, n_types, n_tokens = stats[1]
    leftover_mass = float(
        np.arange(1, max_discounted + 2) * counts_of_counts @ (1 - discounts[1][1:])
    )
    leftover_mass, total = (
        (leftover_mass, n_tokens) if leftover_mass else (1.0, n_tokens + 1)
    )
    n_unseen = math.ceil(round(leftover_mass / discounts[1][1], 6))
    unigrams = Unigrams(
        n_tokens, n_types, total, n_unseen, leftover_mass / total / n_unseen
    )
    backoffs = _backoff_weights(counts, layout, discounts, total)
    return KatzModel(counts, backoffs, layout, discounts, unigrams)


def _lookup_counts(stored: pa.Table, requests: pa.Table) -> pa.Table:
    if not len(requests):
        return requests
    keys, _ = parcels.decode_messages(requests)
    counts = (
        parcels.lookup_values(*parcels.decode_messages(stored), keys)
        if len(stored)
        else [np.zeros_like(keys[0])]
    )
    return parcels.build_replies(requests, counts)


def _lookup_contexts(stored: pa.Table, requests: pa.Table) -> pa.Table:
    if not len(requests):
        return requests
    keys, _ = parcels.decode_messages(requests)
    contexts = (
        pc.list_flatten(stored["context"])
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, len(keys))
        .T
    )
    weights = [stored[name].to_numpy() for name in ("total", "backoff")]
    return parcels.build_replies(
        requests, parcels.lookup_values(contexts, weights, keys)
    )


@dataclass(frozen=True)
class _Scorer:
    """Per-shard scoring. Lookup requests use topic n for n-grams and the negated context length for contexts."""

    layout: _Layout
    discounts: dict[int, np.ndarray]
    unigrams: Unigrams
    smoothing: float

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, bytes]:
        """Encode a shard as per-text token counts and compressed tokens."""
        tokens, lengths = self.layout.tokens(texts)
        return lengths, parcels.compress_integers(tokens, [0, len(tokens)])[0]

    def _columns(self, row: pa.Table) -> list[np.ndarray]:
        tokens = parcels.decompress_integers([row["content"][0].as_py()])
        return _ngrams(tokens, row["lengths"][0].values.to_numpy(), len(self.discounts))

    def _needs(
        self, columns: Columns, topic: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return a topic's distinct lookup keys, their buckets, and the inverse index mapping tokens to keys."""
        keys, inverse = parcels.distinct_records(
            columns[-topic:] if topic > 0 else columns[topic - 1 : -1]
        )
        return (
            keys,
            (
                self.layout.ngram_buckets(keys)
                if topic > 0
                else self.layout.context_buckets(keys)
            ),
            inverse,
        )

    def request(
        self, batches: Iterator[pa.RecordBatch], topics: range
    ) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests that route each shard's keys to their buckets."""
        for row in parcels.iter_rows(batches):
            shard_id = row["shard"][0].as_py()
            columns = self._columns(row)
            for topic in topics:
                keys, buckets, _ = self._needs(columns, topic)
                yield from self.layout.buckets.send(
                    shard_id, buckets, keys, topic=topic
                ).to_batches()

    def evaluate(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        """Score every token with the Katz backoff recursion and sum the results per document."""
        columns = self._columns(row)
        lengths = row["lengths"][0].values.to_numpy()
        unigrams = self.unigrams

        def read_lookup(topic: int, n_columns: int) -> np.ndarray:
            _, buckets, inverse = self._needs(columns, topic)
            return parcels.read_replies(replies, buckets, n_columns, topic)[:, inverse]

        def compute_probabilities(n: int) -> np.ndarray:
            if n == 1:
                known_probs = (
                    _apply_discounts(word_counts, self.discounts[1]) / unigrams.total
                )
                return np.where(
                    word_counts > 0, known_probs, unigrams.unknown_probability
                )
            lower_order_probs = compute_probabilities(n - 1)
            (counts,), (totals, backoffs) = read_lookup(n, 1), read_lookup(1 - n, 2)
            backoff_probs = np.where(
                totals > 0,
                backoffs.view(np.float64) * lower_order_probs,
                lower_order_probs,
            )
            return np.divide(
                _apply_discounts(counts, self.discounts[n]),
                totals,
                out=backoff_probs,
                where=counts > 0,
            )

        (word_counts,) = read_lookup(1, 1)
        smoothed_probs = (word_counts + self.smoothing) / (
            unigrams.n_tokens + self.smoothing * (unigrams.n_types + 1)
        )
        token_metrics = {
            "n_known": (word_counts > 0).astype(np.int64),
            "unigram_score": np.log10(smoothed_probs),
            "score": np.log10(compute_probabilities(len(columns))),
        }
        sums = {
            name: np.add.reduceat(values, sizes_to_offsets(lengths)[:-1])
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"doc_id": row["doc_ids"][0].values, "n_tokens": lengths, **sums}
        )


def score(
    docs: DataFrame,
    model: KatzModel,
    smoothing: float = 0.1,
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary token count ``n_known`` and log10 probability ``score``.

    ``unigram_score`` is a baseline: the log10 probability under a unigram model with additive
    ``smoothing``. An empty or null text is scored as a single end token. Each shard of documents fetches
    only the model entries needed for its own n-grams.

    Texts are never truncated. Each input row produces one output row, even if its ID is null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    scorer = _Scorer(model.layout, model.discounts, model.unigrams, smoothing)
    order = len(model.discounts)
    shards = parcels.store_shards(docs, scorer.encode, sizes.shard_bytes)

    def query_table(
        table: DataFrame,
        topics: range,
        lookup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        def handle_requests(routed_requests: DataFrame) -> DataFrame:
            cogrouped = table.groupBy("topic", "receiver").cogroup(
                routed_requests.groupBy("topic", "receiver")
            )
            return cogrouped.applyInArrow(lookup_fn, parcels.MESSAGE_SCHEMA)

        requests = shards.mapInArrow(
            partial(scorer.request, topics=topics), parcels.MESSAGE_SCHEMA
        )
        return model.layout.buckets.ask(requests, handle_requests)

    ngrams = model.counts.select("topic", "receiver", "size", "keys", "values")
    contexts = model.backoffs.selectExpr(
        "-length AS topic", "bucket AS receiver", "context", "total", "backoff"
    )
    counts = query_table(ngrams, range(1, order + 1), _lookup_counts)
    weights = query_table(contexts, range(1 - order, 0), _lookup_contexts)
    return parcels.apply_per_shard(
        shards, counts.unionByName(weights), scorer.evaluate, SCORES_SCHEMA
    )
