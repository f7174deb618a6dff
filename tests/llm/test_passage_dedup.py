import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import passage_dedup, queries
from barloom.llm.batches import byte_view
from barloom.llm.frames import MAX_DOC_ID
from barloom.llm.passage_dedup import ShufflePass, drop_repeated_passages
from barloom.llm.prefix_free import (
    ParseSettings,
    Parse,
    build_suffix_array,
    parse_texts,
    find_repeated_spans,
    suffix_ranks,
)
from tests.compare import assert_same_rows
from tests.llm import corpora

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab", b"abba", b"baab\xff"]), max_size=30
).map(b"".join)


def brute_force_dedup(rows, match_length=50):
    """Yield the document ID, remaining bytes and removed spans for each row."""
    docs = [
        (doc_id, MAX_DOC_ID if doc_id is None else doc_id, as_bytes(text))
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for _, sort_key, text in sorted(docs, key=lambda row: -row[1]):
        first_doc_by_window.update(
            (text[pos : pos + match_length], sort_key)
            for pos in range(len(text) - match_length + 1)
        )
    for doc_id, sort_key, text in docs:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - match_length + 1):
            if first_doc_by_window[text[pos : pos + match_length]] < sort_key:
                removal_mask[pos : pos + match_length] = b"x" * match_length
        remaining = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, remaining, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ]


def as_bytes(text):
    return text if isinstance(text, bytes) else (text or "").encode()


def build_parse(texts, parse_settings, first_doc=0):
    doc_ids = first_doc + np.arange(len(texts))
    return Parse.joined(
        list(
            parse_texts(
                *byte_view(pa.array(texts)), doc_ids, 0 * doc_ids, parse_settings
            )
        )
    )


def partition_parse(parse, buckets, stride=1, crowded=()):
    shuffle_pass = ShufflePass(buckets, stride, np.unique(np.array(crowded, np.uint64)))
    return pa.Table.from_batches(
        passage_dedup._partition_entries(parse, ParseSettings(), shuffle_pass)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = corpora.read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, remaining, spans) in zip(rows, brute_force_dedup(rows))
    ]
    assert_same_rows(queries.dedup_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [corpora.make_edge_case_documents(), [(1, None), (2, "a")], []],
    ids=["odd", "short", "empty"],
)
def test_edge_case_documents_match_brute_force(spark, rows):
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    deduped_df = drop_repeated_passages(docs, bucket_entries=5000)
    assert_same_rows(
        deduped_df.select("doc_id", "kept", "spans"), brute_force_dedup(rows)
    )


def test_hot_triggers_and_many_buckets_match_brute_force(spark):
    shared_text = corpora.prose("common", 14)
    rows = [
        (
            doc_id,
            f"{corpora.prose(doc_id, 6)} {shared_text[doc_id % 40 :]} {corpora.prose(-doc_id, 6)}",
        )
        for doc_id in range(400)
    ]
    deduped_df = drop_repeated_passages(
        corpora.create_documents_df(spark, rows), bucket_entries=100
    )
    assert_same_rows(
        deduped_df.select("doc_id", "kept", "spans"), brute_force_dedup(rows)
    )


@pytest.mark.parametrize(
    ("buckets", "strides"),
    [(1, [1]), (100, [1]), (101, [11, 1]), (10_000, [100, 1]), (10_001, [484, 22, 1])],
)
def test_strides_minimize_shuffle_passes_for_fan_out(buckets, strides):
    assert passage_dedup._compute_strides(buckets, fan_out=100) == strides


def test_partitioning_emits_few_blocks_and_is_independent_of_input_order():
    parse = build_parse(
        [corpora.prose(doc_id % 150, 100) for doc_id in range(200)], ParseSettings()
    )
    shuffled = parse.take(np.random.default_rng(0).permutation(len(parse)))
    blocks = partition_parse(parse, buckets=1_000_000, stride=10_000)
    assert len(parse) > 5000 and len(blocks) == 101
    assert blocks.equals(partition_parse(shuffled, buckets=1_000_000, stride=10_000))


def test_duplicate_text_across_map_tasks_does_not_skew_buckets():
    task_parses = (
        build_parse(
            [corpora.prose("copied", 60)] * 20, ParseSettings(), first_doc=20 * task
        )
        for task in range(200)
    )
    blocks_per_bucket = Counter(
        bucket
        for parse in task_parses
        for bucket in partition_parse(parse, 400, stride=20)["bucket"].to_pylist()
    )
    assert max(blocks_per_bucket.values()) < 25


def test_splitting_hot_triggers_in_varied_text_less_than_doubles_shuffle_size():
    parse = build_parse(
        [corpora.prose(doc_id, 100) for doc_id in range(200)], ParseSettings()
    )
    assert (
        partition_parse(parse, 4, crowded=ParseSettings().keys(parse.contexts)).nbytes
        < 2 * partition_parse(parse, 4).nbytes
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=5),
    st.integers(1, 4),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_pieces_cover_every_window_once_and_equal_windows_share_a_key(
    texts, trigger_length, context_length, modulus
):
    texts, parse_settings = [*texts, b"z" * 13], ParseSettings(
        trigger_length + context_length, trigger_length, modulus
    )
    expected_positions = [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - parse_settings.match + 1)
    ]
    for size in parse_settings.piece_sizes:
        pieces = build_parse(texts, parse_settings).pieces(parse_settings, size)
        entries, back_offsets = pieces.windows(parse_settings)
        positions = list(
            zip(pieces.docs[entries], pieces.places[entries, 1] - back_offsets)
        )
        windows = [
            texts[doc_id][pos : pos + parse_settings.match] for doc_id, pos in positions
        ]
        assert (
            sorted(positions) == expected_positions
            and np.bincount(entries).max() <= size
        )
        assert len(
            set(zip(windows, pieces.piece_keys(parse_settings, size)[entries]))
        ) == len(set(windows))


def test_match_requires_fifty_bytes_in_one_earlier_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text[:79]),
        (4, f"!{text[30:]}!"),
        (5, "{" * 200),
    ]
    spans = dict(
        drop_repeated_passages(corpora.create_documents_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    assert spans == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_spans_can_be_widened_to_utf8_character_boundaries(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, [(1, f"é{'-' * 50}é"), (2, f"aĩ{'-' * 50}èb")]
        )
    )
    widened_df = drop_repeated_passages(docs, whole_characters=True)
    assert (
        drop_repeated_passages(docs).filter("doc_id = 2").first().kept == b"a\xc4\xa8b"
    )
    assert widened_df.filter("doc_id = 2").first().kept == b"ab"
    corpora.assert_conflicting_columns_preserved(widened_df)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=5),
    st.integers(1, 4),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_repeated_spans_match_brute_force_for_any_parse_settings(
    texts, trigger_length, context_length, modulus
):
    texts = [*texts, b"z" * 13]
    parse_settings = ParseSettings(
        trigger_length + context_length, trigger_length, modulus
    )
    spans = find_repeated_spans(
        build_parse(texts, parse_settings), parse_settings
    ).tolist()
    expected = brute_force_dedup(enumerate(texts), parse_settings.match)
    assert {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    } == {
        (doc_id, pos)
        for doc_id, _, expected_spans in expected
        for span in expected_spans
        for pos in range(*span)
    }


def test_builds_suffix_array_from_dictionary_and_parse():
    """Triggers are frequent enough that every window contains one, so the order is fully lexicographic."""
    texts = [
        " ".join(map(corpora.prose, (doc_id % 3, doc_id, 0), (40, 5, 20))).encode()
        for doc_id in range(9)
    ]
    parse_settings = ParseSettings(match=50, trigger=4, modulus=2)
    parse = build_parse(texts, parse_settings)
    entries, back_offsets, is_new = build_suffix_array(parse, parse_settings)
    windows = [
        texts[doc_id][pos:][:50]
        for doc_id, pos in zip(
            parse.docs[entries], parse.places[entries, 1] - back_offsets
        )
    ]
    assert windows == sorted(
        text[pos : pos + 50] for text in texts for pos in range(len(text) - 49)
    )
    assert is_new.tolist() == [
        window != previous for previous, window in zip([None, *windows], windows)
    ]


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES_STRATEGY.filter(len), min_size=1, max_size=4))
def test_dictionary_suffixes_are_ranked_lexicographically(phrases):
    ranks = suffix_ranks(
        np.frombuffer(b"".join(phrases), np.uint8),
        np.array([len(phrase) for phrase in phrases]),
    )
    suffixes = [phrase[pos:] for phrase in phrases for pos in range(len(phrase))]
    assert np.unique(ranks, return_inverse=True)[1].tolist() == list(
        map(sorted(set(suffixes)).index, suffixes)
    )
