import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import bpe, queries
from barloom.llm.tokens import WordEncoder, pack_ids, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import corpora

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\v\x1c\x85\xa0  　'sé9.,Σİ́🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
    ).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def fragments(definition):
    return bpe.FragmentEncoder(definition)


def expected_digests(tokenizer, docs):
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), hashlib.sha256(
            pack_ids(ids)
        ).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def test_sample_documents_match_reference_tokenizer(spark, sample_dir, library):
    docs = corpora.read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir), expected_digests(library, docs)
    )


@pytest.mark.parametrize(
    "rows",
    [[*corpora.make_edge_case_documents(), (9, "ab" * 100_000)], []],
    ids=["odd", "empty"],
)
def test_edge_case_documents_match_reference_tokenizer(spark, tmp_path, library, rows):
    data_dir = corpora.store(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows)),
        tmp_path,
        "documents",
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, data_dir), expected_digests(library, rows)
    )


def test_encoding_matches_reference_tokenizer_when_cache_overflows(library, fragments):
    encoder = WordEncoder(fragments.encode, cache_bytes=600)

    @settings(max_examples=500, deadline=None)
    @given(TEXTS_STRATEGY)
    def check(texts):
        expected = [
            pack_ids(library.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder(pa.array(texts, pa.string())).to_pylist() == expected

    check()


def test_decoding_matches_reference_tokenizer(library, definition):
    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=12))
    def check(ids):
        decoded = bpe.decode_batch(
            pa.array([pack_ids(ids), None]), definition
        ).to_pylist()
        assert decoded == [library.decode(ids, skip_special_tokens=False), ""]

    check()


def test_boundaries_are_forced_exactly_where_no_token_contains_the_byte_pair(
    library, fragments
):
    word = "thingqzXquickjq"
    vocab_text = " ".join(library.get_vocab())
    expected = [
        pos for pos in range(1, len(word)) if word[pos - 1 : pos + 1] not in vocab_text
    ]
    assert len(expected) > 1
    assert np.flatnonzero(
        fragments.forced_boundaries(np.array(list(word.encode())))
    ).tolist() == [0, *expected]


def test_long_and_short_fragments_match_reference_tokenizer(library, fragments):
    texts = [
        corpora.prose(num_words, num_words).replace(" ", "")
        for num_words in range(1, 60)
    ] + ["a" * 65, "=" * 200]
    expected = [pack_ids(library.encode(text).ids) for text in texts]
    assert fragments.encode(texts).to_pylist() == expected


def test_preserves_extra_columns(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a b")])
    )
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    for result in (
        bpe.decode(bpe.encode(docs, path), path),
        bpe.round_trip(docs, path),
    ):
        assert_same_rows(result.select("ids", "text"), [(pack_ids([64, 275]), "a b")])
        corpora.assert_conflicting_columns_preserved(result)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        bpe.encode(
            corpora.create_documents_df(spark, []),
            resolve_tokenizer_path(queries.WORD_TOKENIZER),
        )
