"""Test that packed records round-trip and that the array helpers match pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm import parcels
from leafline.llm.texts import Words, balanced_slices
from tests.llm.corpus import split_words

uint64_values = st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1))
no_deadline = settings(deadline=None, database=None)


def to_column_arrays(records: list[tuple], n_columns: int) -> list[np.ndarray]:
    return [
        np.array([record[i] for record in records], np.uint64) for i in range(n_columns)
    ]


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 3), uint64_values, uint64_values, uint64_values),
        min_size=1,
    )
)
def test_replies_preserve_request_order(records):
    receivers, *fields = to_column_arrays(records, 4)
    requests = parcels.send(7, receivers, fields[:2], fields[2:])
    shuffled = requests.take(list(reversed(range(len(requests)))))
    keys, values = parcels.decode_messages(shuffled)
    replies = parcels.build_replies(shuffled, keys + values)
    assert set(replies["receiver"].to_pylist()) == {7}
    assert np.array_equal(parcels.read_replies(replies, receivers, 3), fields)


def test_hot_key_is_preaggregated_to_one_record_per_relay(spark):
    buckets = parcels.Buckets(count=100, per_relay=10)
    ones = np.ones(1, np.uint64)
    shard_requests = [
        buckets.send(shard, 37 * ones, [5 * ones], [shard * ones])
        for shard in range(2000)
    ]
    requests_df = spark.createDataFrame(
        pa.concat_tables(shard_requests).combine_chunks()
    )

    def sum_by_key(
        key_indices: np.ndarray, values: list[np.ndarray]
    ) -> list[np.ndarray]:
        return [np.bincount(key_indices, values[0]).astype(np.uint64)]

    def reply_with_count_and_sum(requests: pa.Table) -> pa.Table:
        _, (values,) = parcels.decode_messages(requests)
        return parcels.build_replies(
            requests,
            [np.full_like(values, total) for total in (len(values), values.sum())],
        )

    replies = buckets.ask(
        requests_df,
        lambda routed_df: parcels.per_bucket(routed_df, reply_with_count_and_sum),
        sum_by_key,
    ).toArrow()
    assert sorted(replies["receiver"].to_pylist()) == list(range(2000))
    assert set(zip(*parcels.decode_messages(replies)[1])) == {(10, sum(range(2000)))}


@no_deadline
@given(
    st.dictionaries(st.tuples(uint64_values, uint64_values), st.integers(1, 99)),
    st.lists(st.tuples(uint64_values, uint64_values)),
)
def test_records_are_deduplicated_and_looked_up(table, lookup_keys):
    distinct, inverse_indices = parcels.distinct_records(
        to_column_arrays(lookup_keys, 2)
    )
    assert list(zip(*distinct)) == sorted(set(lookup_keys))
    assert [sorted(set(lookup_keys))[i] for i in inverse_indices] == lookup_keys
    (actual,) = parcels.lookup_values(
        to_column_arrays(list(table), 2),
        [np.array(list(table.values()))],
        to_column_arrays(lookup_keys, 2),
    )
    assert actual.tolist() == [table.get(key, 0) for key in lookup_keys]


@no_deadline
@given(st.lists(st.one_of(st.none(), st.text(" \t\n\r\x0b\x0c\x1c aé😀"))))
def test_word_splitting_matches_reference_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@no_deadline
@given(st.lists(st.integers(1, 30)), st.integers(1, 40))
def test_slices_cover_all_items_within_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in balanced_slices(np.array(sizes, int), budget)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) <= budget for batch in batches)
