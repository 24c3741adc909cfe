"""Record linkage finds duplicate reports of a visit, even corrupted ones. Duplicates and corruption are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from leafline.models.linkage import BLOCKING_RULES, RecordLinker, fit_match_model
from leafline.queries.observations import link_repeat_reports
from leafline.sources.tables import read_table
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import assert_same_rows
from tests.effort import stored_steps


def test_pair_counts_and_links_match_brute_force(spark, odd_dir):
    linker = RecordLinker(read_table(spark, odd_dir, "observation_records"))
    blocks = defaultdict(list)
    counts = [Counter(), Counter()]
    candidates = defaultdict(list)
    for report in linker.reports.collect():
        day = (
            report.observation_date.timetuple().tm_yday
            if report.observation_date
            else report.day_of_year
        )
        for rule_index, block_key in enumerate(
            [(report.individual_id, day), (report.site_id, report.observation_date)]
        ):
            if None not in block_key:
                blocks[rule_index, report[:2], block_key].append(report)
    for (rule_index, *_), reports in blocks.items():
        for a, b in itertools.combinations(reports, 2):
            values = [
                (1 << bit, a[field], b[field])
                for bit, field in enumerate(BLOCKING_RULES[rule_index].fields)
            ]
            known_mask = sum(
                bit for bit, left, right in values if None not in (left, right)
            )
            agree_mask = (
                sum(bit for bit, left, right in values if left == right) & known_mask
            )
            counts[rule_index][known_mask, agree_mask] += 1
            if (
                p_match := float(
                    linker.models[rule_index].p_match(known_mask, agree_mask)
                )
            ) >= 0.5:
                for source, target in ((a, b), (b, a)):
                    if target.visit and source.visit in (None, target.visit):
                        candidates[source].append((-p_match, target[:3]))
    assert linker.n_pairs == counts

    linked = {row[:3]: row for row in linker.visits().filter("n_reports > 1").collect()}
    assert linked.keys() == {
        key
        for source, matches in candidates.items()
        for key in (source[:3], min(matches)[1])
    }
    for source, matches in candidates.items():
        assert linked[source[:3]].visit_id == linked[min(matches)[1]].visit_id
        assert linked[source[:3]].p_match == pytest.approx(-min(matches)[0])
    assert any(source.visit is None for source in candidates)


def test_em_recovers_parameters_from_mostly_unlabelled_pairs():
    prior = 0.2
    m = np.array([0.9, 0.95, 0.7])
    u = np.array([0.3, 0.1, 0.4])
    n_pairs = Counter()
    for agree_mask in range(8):
        bits = np.array([agree_mask >> bit & 1 for bit in range(3)])
        joint_match = prior * np.where(bits, m, 1 - m).prod()
        joint_nonmatch = (1 - prior) * np.where(bits, u, 1 - u).prod()
        n_pairs[0b1110, agree_mask << 1] = round(1e9 * (joint_match + joint_nonmatch))
    n_pairs |= {(0b1111, 0b1111): 1000, (0b1111, 0): 1000}
    model = fit_match_model(n_pairs, 4)
    assert [model.prior, *model.m[1:], *model.u[1:]] == pytest.approx(
        [prior, *m, *u], abs=1e-3
    )


def test_large_site_block_is_not_expanded_into_pairs(spark):
    n = 40_000
    template = build.make_df(spark, "observation_records", [build.make_record()]).drop(
        "observation_id", "individual_id", "src_pos"
    )
    records = template.selectExpr(
        "*", f"explode(sequence(0L, {n - 1})) AS src_pos"
    ).selectExpr(
        "*",
        "string(src_pos) AS observation_id",
        "string(src_pos DIV 2) AS individual_id",
    )
    linker = RecordLinker(records)
    assert [counts.total() for counts in linker.n_pairs] == [n // 2, n * (n - 1) // 2]
    assert (
        linker.visits()
        .filter("n_reports = 2 AND visit_id = observation_id DIV 2 * 2")
        .count()
        == n
    )


def test_small_blocks_are_not_expanded_into_subsets(spark):
    records = [
        build.make_record(k, observation_id=k, site_id=k // 2, individual_id=k // 2)
        for k in range(200)
    ]
    with stored_steps() as steps:
        visits = RecordLinker(
            build.make_df(spark, "observation_records", records)
        ).visits()
    assert visits.filter("n_reports = 2").count() == 200
    assert max(df.count() for _, df in steps) == 200


def test_pairwise_and_grouped_strategies_produce_same_links(
    spark, odd_dir, monkeypatch
):
    records = read_table(spark, odd_dir, "observation_records")
    pairwise_linker = RecordLinker(records)
    monkeypatch.setattr("leafline.models.linkage.MAX_PAIRED", 1)
    monkeypatch.setattr("leafline.models.linkage.BUCKET_REPORTS", 1)
    grouped_linker = RecordLinker(records)
    assert grouped_linker.n_pairs == pairwise_linker.n_pairs
    assert_same_rows(grouped_linker.visits(), pairwise_linker.visits())


def test_empty_input_returns_no_visits(spark):
    assert (
        RecordLinker(build.make_df(spark, "observation_records", [])).visits().isEmpty()
    )
