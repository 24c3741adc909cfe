"""Test secret scanning against Python regexes and reference randomness statistics. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyspark
import pytest
from pyspark.sql.functions import lit

from leafline.llm import queries, secret_scan
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    uses_python_udf,
)

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)

BASE62, _ = secret_scan.ENCODINGS["base62"]
NOUNS = "user account request handler factory buffer stream config manager service element index table cache".split()


def find_pattern_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def random_identifier(rng: random.Random) -> str:
    nouns = rng.choices(NOUNS, k=rng.randint(4, 7))
    camel_case = "get" + "".join(map(str.title, nouns))
    return rng.choice(
        (
            camel_case,
            "_".join(nouns) + "_v2",
            "/".join(nouns) + "/v1",
            "".join(nouns) + "9",
        )
    )


def reference_statistics(token: str, alphabet: str, common_symbols: str) -> list[float]:
    n, k = len(token), len(alphabet)

    def get_char_class(symbol: str) -> tuple:
        return symbol.isdigit(), symbol.isupper(), symbol.islower()

    def chi_squared_z_score(key_fn) -> float:
        observed = Counter(map(key_fn, token))
        bin_sizes = Counter(map(key_fn, alphabet))
        statistic = sum(
            (observed[c] - n * m / k) ** 2 / (n * m / k) for c, m in bin_sizes.items()
        )
        dof = len(bin_sizes) - 1
        return (math.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(
            2 / (9 * dof)
        )

    products = [
        a * b
        for a, b in pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in token)
    ]
    p_common = len(common_symbols) / k
    n_same_class_pairs = sum(a == b for a, b in pairwise(map(get_char_class, token)))
    p2, p3 = (
        sum((m / k) ** power for m in Counter(map(get_char_class, alphabet)).values())
        for power in (2, 3)
    )
    return [
        chi_squared_z_score(str),
        (sum(symbol in common_symbols for symbol in token) - n * p_common)
        / math.sqrt(n * p_common * (1 - p_common)),
        np.sign(products).sum() / math.sqrt(n - 1),
        sum(products) * 12 / (k * k - 1) / math.sqrt(n - 1),
        chi_squared_z_score(get_char_class),
        (n_same_class_pairs - (n - 1) * p2)
        / math.sqrt((n - 1) * p2 * (1 - p2) + 2 * (n - 2) * (p3 - p2 * p2)),
    ]


def reference_discoveries(rows, false_discovery_rate: float = 0.05) -> set:
    """Compute a p-value per candidate and return the spans selected by Benjamini-Hochberg within each stratum."""
    strata, discoveries = defaultdict(list), set()
    for doc_id, text in rows:
        for match in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
            token, encodings = match[0], secret_scan.ENCODINGS.values()
            encoding = next(
                (encoding for encoding in encodings if set(token) <= set(encoding[0])),
                None,
            )
            if encoding and re.search(secret_scan.MIXED, token):
                statistics = reference_statistics(token, *encoding)
                structure_score = np.dot(statistics, list(secret_scan.WEIGHTS.values()))
                passes_tests = max(map(abs, statistics)) <= 4.5
                length_bucket = int(2 * math.log2(len(token) + 0.5))
                score_bin = np.clip(
                    math.floor((0.75 * math.sqrt(len(token)) - structure_score) * 20),
                    -160,
                    160 * passes_tests,
                )
                strata[encoding, length_bucket].append(
                    (
                        score_bin,
                        passes_tests and structure_score > 3,
                        (doc_id, *match.span()),
                    )
                )
    for candidates in strata.values():
        median, p84 = np.quantile(
            [score_bin for score_bin, is_baseline, _ in candidates if is_baseline]
            or [0],
            [0.5, 0.84],
        )
        candidates.sort(reverse=True)
        for rank, (score_bin, *_) in enumerate(candidates, 1):
            z_score = (
                min(
                    score_bin,
                    math.floor((score_bin - median) / max((p84 - median) / 20, 1)),
                )
                / 20
            )
            if math.erfc(
                z_score / math.sqrt(2)
            ) / 2 <= false_discovery_rate * rank / len(candidates):
                discoveries |= {span for *_, span in candidates[:rank]}
    return discoveries


def get_ids_flagged_as_random(spark, tokens: list[str]) -> set[int]:
    result = secret_scan.find_secrets(
        documents(spark, [(i, f"é {token} x") for i, token in enumerate(tokens)])
    )
    return {
        row.doc_id
        for row in result.collect()
        if ("random", 2, 2 + len(tokens[row.doc_id])) in row.secrets
    }


def test_patterns_handle_boundary_values_and_edge_case_rows(spark):
    texts = [
        '😀 PassWord\' :  "abc.de" secret=abcde APIKEY=123456 api_key:\t1234567 ſecret=abcdef',
        "token=token = abcdefgh",
        "AKIA" + "B" * 15 + " AKIA" + "B" * 16 + " AKIAAKIA" + "1" * 30,
        "a" * 23 + " " + "b" * 24 + "é" + "0" * 25,
        " ".join(f"😀{number:024x}" for number in range(20_000)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = secret_scan.find_secrets(
        documents(spark, rows, "secrets token level")
    ).collect()
    pattern_spans = Counter(
        (row.doc_id, tuple(span for span in row.secrets if span.kind != "random"))
        for row in result
    )
    assert pattern_spans == Counter(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []


def test_randomness_statistics_match_hand_computed_values(spark):
    # The centred symbol indices of "aabd" are -1.5, -1.5, -0.5 and 1.5; chi-squared is 2 with 3 degrees of freedom.
    statistics = (
        spark.range(1)
        .select(secret_scan.randomness_statistics(lit("aabd"), lit("abcd"), lit("ab")))
        .first()[0]
    )
    uniformity = ((2 / 3) ** (1 / 3) - 1 + 2 / 27) / math.sqrt(2 / 27)
    assert tuple(statistics) == pytest.approx(
        (uniformity, 1, 1 / math.sqrt(3), 2.25 / 1.25 / math.sqrt(3))
    )


def test_detects_random_tokens_with_low_false_discovery_rate(spark):
    rng = random.Random(0)
    alphabets = [alphabet for alphabet, _ in secret_scan.ENCODINGS.values()]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice([32, 40, 64])))
        for _ in range(600)
    ]
    non_random_tokens = [
        "0123456789abcdef" * 4,
        "a1" * 20,
        "deadbeef00" * 4,
        "1" * 40,
        "Donaudampfschifffahrtsgesellschaft",
    ]
    flagged_ids = get_ids_flagged_as_random(
        spark, keys + non_random_tokens + [random_identifier(rng) for _ in range(2000)]
    )
    assert len(flagged_ids & set(range(600))) >= 0.9 * 600
    assert not flagged_ids & set(range(600, 605)) and len(
        flagged_ids - set(range(600))
    ) <= 0.05 * len(flagged_ids)


def test_detects_keys_injected_into_real_source_code(spark):
    rng = random.Random(0)
    alphabets = [alphabet for alphabet, _ in secret_scan.ENCODINGS.values()]
    files = [
        *Path(random.__file__).parent.glob("*.py"),
        *Path(pyspark.__file__).parent.glob("[ms]*/*.py"),
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice([24, 32, 40, 64])))
        for _ in files
    ]
    rows = [
        (i, f'"{keys[i]}"\n{file.read_text(errors="ignore")}')
        for i, file in enumerate(sorted(files))
    ]
    result = secret_scan.find_secrets(documents(spark, rows).repartition(8)).collect()
    detected = {
        (row.doc_id, start, end)
        for row in result
        for kind, start, end in row.secrets
        if kind == "random"
    }
    injected = {(i, 1, 1 + len(key)) for i, key in enumerate(keys)}
    assert len(detected & injected) >= 0.9 * len(injected) and len(
        detected - injected
    ) <= 0.05 * len(detected)
    assert detected == reference_discoveries(rows)


def test_short_token_threshold_rises_with_many_non_random_tokens_of_same_length(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(BASE62, k=length)) for length in [20] * 100 + [64] * 100
    ]
    baseline_ids = get_ids_flagged_as_random(spark, keys)
    ids_with_negatives = get_ids_flagged_as_random(
        spark, keys + ["settleLittleLetters1"] * 5000
    )
    assert (
        len(baseline_ids - ids_with_negatives) > 20
        and ids_with_negatives <= baseline_ids
        and max(baseline_ids - ids_with_negatives) < 100
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "".join(random.Random(2).choices(BASE62, k=48))
    cases = {
        f'😀 token = "{"ab" * 20}" and {key}': '😀 [X]" and [X]',
        f"{key} {key}\n": "[X] [X]\n",
        key: "[X]",
    }
    for gap in (
        "😀é" * (secret_scan.PIECE_CHARS // 2 + offset)
        for offset in (-24, -10, 0, 1, 900)
    ):
        cases[gap.join(["", key, key, "\r\n"])] = gap.join(["", "[X]", "[X]", "\r\n"])
    docs = documents(spark, [*enumerate(cases), *edge_case_rows()], "secrets found")
    result = secret_scan.redact_secrets(docs, "[X]")
    assert result.dtypes == docs.dtypes
    assert collect_multiset(result, "doc_id", "text") == Counter(
        [*enumerate(cases.values()), *edge_case_rows()]
    )


def test_query_counts_and_hashes_pattern_spans_without_python_udfs(
    spark, sample_dir, sample_rows
):
    expected = Counter()
    for doc_id, text in sample_rows:
        spans = find_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS),
            digest,
        ] += 1
    result = queries.secret_spans(spark, sample_dir)
    assert (
        collect_multiset(
            result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
    assert not uses_python_udf(result)
