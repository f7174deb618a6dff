import heapq
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import queries
from barloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from barloom.llm.tokens import pack_ids, tokenize, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import corpora

DOC_LENGTH_SCHEMA = "doc_id bigint, length bigint"
BOUNDARY_LENGTH_DOCS = [(9, "a " * 2047), (10, "a " * 2048)]


def assert_valid_plan(plan, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(pack_ids(piece)), len(ids))
            )
    assert_same_rows((row[:5] for row in plan), expected)
    return get_sequence_lengths(plan, 2048)


def get_sequence_lengths(rows, max_length):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths))) and all(
        length <= max_length for length in lengths.values()
    )
    return list(lengths.values())


def test_sample_documents_are_packed_with_little_padding(spark, sample_dir):
    plan = queries.pack_documents(spark, sample_dir).collect()
    lengths = assert_valid_plan(
        plan, corpora.read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize(
    "rows",
    [[*corpora.make_edge_case_documents(), *BOUNDARY_LENGTH_DOCS], []],
    ids=["odd", "empty"],
)
def test_edge_case_documents_produce_valid_plan(spark, rows):
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    assert_valid_plan(queries.build_packing_plan(docs).collect(), rows)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        current_length = (
            heapq.heappop(pack_lengths)
            if pack_lengths and pack_lengths[0] + length <= 24
            else 0
        )
        heapq.heappush(pack_lengths, current_length + length)

    patterns = shortest_pack_first(histogram, 24)
    sequences = [
        list(Counter(dict(pattern)).elements())
        for pattern, count in patterns
        for _ in range(count)
    ]
    assert sorted(map(sum, sequences)) == sorted(pack_lengths)
    assert Counter(length for sequence in sequences for length in sequence) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_skewed_lengths_pack_without_padding_regardless_of_partitioning(spark):
    pieces = corpora.create_documents_df(
        spark,
        [(doc_id, 30 if doc_id % 4 else 10) for doc_id in range(4000)],
        DOC_LENGTH_SCHEMA,
    )
    packed_rows = pack_pieces(pieces, 100).collect()
    assert get_sequence_lengths(packed_rows, 100) == [100] * 1000
    assert_same_rows(pack_pieces(pieces.repartition(7), 100), packed_rows)


def test_preserves_extra_columns(spark):
    pieces = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, [(1, 3), (1, 3), (None, 2)], DOC_LENGTH_SCHEMA
        )
    )
    corpora.assert_conflicting_columns_preserved(pack_pieces(pieces, 8))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            corpora.create_documents_df(spark, [(1, length)], DOC_LENGTH_SCHEMA), 8
        )


def test_assemble_sequences_concatenates_and_pads_pieces(spark):
    rows = [(1, pack_ids([5, 6, 7, 8, 9])), (2, None), (3, pack_ids([4, 4]))]
    encoded = corpora.create_documents_df(spark, rows, "doc_id bigint, ids binary")
    sequences = assemble_sequences(
        pack_pieces(split_into_pieces(encoded, 4), 4), 4, pad_id=300
    ).collect()
    assert sorted(
        (row.ids, row.n_tokens, [piece.doc_id for piece in row.pieces])
        for row in sequences
    ) == [
        (pack_ids([4, 4, 1, 300]), 3, [3]),
        (pack_ids([5, 6, 7, 8]), 4, [1]),
        (pack_ids([9, 1, 1, 300]), 3, [1, 2]),
    ]


def test_tokenizing_by_word_equals_tokenizing_whole_texts(spark):
    docs = corpora.create_documents_df(spark, corpora.make_edge_case_documents())
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    assert_same_rows(tokenize(docs, path, by_word=True), tokenize(docs, path))
