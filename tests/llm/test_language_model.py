"""Test the Katz backoff model against a dictionary-based reference with brute-force normalisation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from leafline.llm import language_model, queries
from leafline.llm.parcels import TaskLimits
from tests.llm.corpus import Rows, ascii_lower, documents, edge_case_rows, split_words

START, END = " start", " end"


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][token] += 1
        self.n = Counter(
            (len(context), count)
            for context, token_counts in self.followers.items()
            for count in token_counts.values()
        )
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return [
            (tuple(padded[i : i + self.order - 1]), token)
            for i, token in enumerate(tokenize_text(text))
        ]

    def discounted(self, context_length: int, count: int) -> float:
        if count > 5 or not 6 * self.n[context_length, 6] < self.n[context_length, 1]:
            return count
        correction = 6 * self.n[context_length, 6] / self.n[context_length, 1]
        estimate = (
            (count + 1)
            * self.n[context_length, count + 1]
            / self.n[context_length, count]
            - count * correction
        ) / (1 - correction)
        return estimate if 0 < estimate < count else count

    def distribution(self, context: tuple) -> tuple[dict, float]:
        """Return the probabilities of the tokens observed after the context, and its backoff weight.

        For the empty context, the second value is the probability of an out-of-vocabulary word.
        """
        discounted_counts = {
            token: self.discounted(len(context), count)
            for token, count in self.followers[context].items()
        }
        total = self.followers[context].total() + (
            discounted_counts == self.followers[context]
        )
        reserved_mass = total - math.fsum(discounted_counts.values())
        if context:
            normalizer = 1 - math.fsum(
                self.probability(context[1:], token) for token in discounted_counts
            )
        else:
            normalizer = math.ceil(round(reserved_mass / self.discounted(0, 1), 6))
        return {
            token: count / total for token, count in discounted_counts.items()
        }, reserved_mass / total / normalizer

    def probability(self, context: tuple, token: str) -> float:
        probabilities, backoff_weight = self.distribution(context)
        return probabilities.get(token) or backoff_weight * (
            self.probability(context[1:], token) if context else 1
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        unigrams = self.followers[()]
        counts = [unigrams[token] for token in tokenize_text(text)]
        total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        unigram_score = sum(math.log10((count + 0.1) / total) for count in counts)
        score = sum(math.log10(self.probability(*event)) for event in self.events(text))
        return doc_id, len(counts), sum(map(bool, counts)), unigram_score, score


def zipf_rows(seed: int, n_rows: int) -> Rows:
    rng = random.Random(seed)
    return [
        (
            i,
            " ".join(
                f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40))
            ),
        )
        for i in range(n_rows)
    ]


def assert_scores_match(actual: list, expected: list) -> None:
    def sort_rows(rows: list) -> list:
        return sorted((str(row[:3]), row[3:]) for row in rows)

    assert sort_rows(actual) == [
        (counts, pytest.approx(scores, rel=1e-9))
        for counts, scores in sort_rows(expected)
    ]


@pytest.mark.parametrize(
    "order, max_frequent, direct_buckets", [(2, 0, 1), (3, 20, 100), (4, 10_000, 1)]
)
def test_scores_are_independent_of_partitioning(
    spark, order, max_frequent, direct_buckets
):
    training = zipf_rows(0, 150)
    scored = zipf_rows(0, 200)
    limits = TaskLimits(2000, 150, direct_buckets)
    model = language_model.train(
        documents(spark, training), order, max_frequent=max_frequent, sizes=limits
    )
    reference = ReferenceKatzModel([text for _, text in training], order)
    actual = language_model.score(
        documents(spark, scored), model, sizes=limits
    ).collect()
    assert_scores_match(actual, [reference.row(*row) for row in scored])

    vocabulary = list(reference.followers[()])
    unigrams = model.unigrams
    assert (unigrams.n_tokens, unigrams.n_types) == (
        reference.followers[()].total(),
        len(vocabulary),
    )
    assert all(0 < discounts[1] < 1 for discounts in model.discounts.values())
    for context, _ in reference.events(scored[-1][1]):
        vocabulary_mass = sum(
            reference.probability(context, token) for token in vocabulary
        )
        assert vocabulary_mass + unigrams.n_unseen * reference.probability(
            context, "unknown"
        ) == pytest.approx(1, abs=1e-12)


def test_good_turing_discounts_match_hand_computed_values():
    # With k = 2, the Katz correction term (k + 1) * n_(k+1) / n_1 is 3 * 10 / 100.
    expected = [1, (2 * 30 / 100 - 0.3) / 0.7, (3 * 10 / 60 - 0.3) / 0.7, 1]
    assert language_model.good_turing_discounts(
        [100, 30, 10]
    ).tolist() == pytest.approx(expected)
    assert language_model.good_turing_discounts([0, 5, 0]).tolist() == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "training, scored",
    [
        (edge_case_rows(), edge_case_rows()),
        ([], edge_case_rows()[:5]),
        ([(1, "a a")] * 9, [(2, "a b")]),
        ([], []),
    ],
    ids=["odd", "untrained", "no small counts", "empty"],
)
def test_edge_case_inputs(spark, training, scored):
    model = language_model.train(documents(spark, training, "word n topic score"))
    actual = language_model.score(
        documents(spark, scored, "shard n_tokens score"), model
    ).collect()
    reference = ReferenceKatzModel([text for _, text in training], len(model.discounts))
    assert_scores_match(actual, [reference.row(*row) for row in scored])


def test_query_trains_on_90_percent_and_beats_unigram_baseline_on_holdout(
    spark, sample_dir, sample_rows
):
    held_out = {
        doc_id
        for doc_id, _ in sample_rows
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in sample_rows if doc_id not in held_out],
        language_model.ORDER,
    )
    result = queries.language_model_scores(spark, sample_dir)
    actual = result.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "held_out",
        "train_tokens",
    ).collect()
    assert_scores_match(
        [row[:5] for row in actual], [reference.row(*row) for row in sample_rows]
    )
    assert {row.train_tokens for row in actual} == {reference.followers[()].total()}
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order, n_training", [(3, 150), (2, 0)])
def test_saved_model_is_self_contained(spark, tmp_path, order, n_training):
    training = zipf_rows(0, n_training)
    scored = zipf_rows(1, 60)
    trained = language_model.train(
        documents(spark, training), order, max_frequent=20, sizes=TaskLimits(2000, 150)
    )
    trained.save(str(tmp_path))
    model = language_model.KatzModel.load(spark, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in model.counts.inputFiles() + model.backoffs.inputFiles()
    )
    reference = ReferenceKatzModel([text for _, text in training], order)
    assert_scores_match(
        language_model.score(documents(spark, scored), model).collect(),
        [reference.row(*row) for row in scored],
    )
