"""Tokenization of full texts, with word-level caching.

Token ids are stored as binary values of little-endian uint32, the format that training data loaders memory-map.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from barloom.llm.batches import (
    binary_array,
    byte_view,
    concat_runs,
    prepare_workers,
    release_memory,
)

ID_BYTES = 4
CACHE_BYTES = 32 << 20
WORDS_PER_BATCH = 8192

ASCII_SPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
CLAUSE_END_MASK = np.isin(np.arange(256), list(b".,;:!?"))
# The last two UTF-8 bytes of each non-ASCII whitespace character. There are none above U+3000.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Its size depends on the vocabulary, not on the corpus."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32."""
    return pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts using a size-bounded cache keyed by word, including its leading whitespace.

    The result is exact for any tokenizer that always starts a new token at whitespace after a non-whitespace character,
    and at clause-ending punctuation after a letter.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        boundaries = _find_word_boundaries(data, offsets)
        num_cached = len(self._words)
        # Dictionary codes are assigned in order of first appearance, so cached words keep their codes.
        dict_encoded = pa.concat_arrays(
            [self._words, binary_array(data, boundaries)]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].cast(pa.large_string())
        codes = dict_encoded.indices[num_cached:]
        batches = (
            new_words.slice(start, WORDS_PER_BATCH).to_pylist()
            for start in range(0, len(new_words), WORDS_PER_BATCH)
        )
        new_ids = (
            pa.array(self._encode_words(batch), pa.large_binary()) for batch in batches
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._remember(dict_encoded.dictionary, ids, codes.to_numpy())
        return concat_runs(ids.take(codes), np.searchsorted(boundaries, offsets)).cast(
            pa.binary()
        )

    def _remember(self, words: pa.Array, ids: pa.Array, codes: np.ndarray) -> None:
        counts = np.bincount(codes, minlength=len(words))
        counts[: len(self._uses)] += self._uses
        while len(words) and words.nbytes + ids.nbytes > self._cache_bytes:
            most_frequent = np.argsort(-counts)[: len(words) // 2]
            words = words.take(most_frequent)
            ids = ids.take(most_frequent)
            counts = counts[most_frequent] // 2
        self._words, self._ids, self._uses = words, ids, counts


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits occur at text boundaries, at ASCII whitespace after a non-whitespace character, and at clause-ending
    punctuation after a letter.
    """
    is_space = ASCII_SPACE_MASK[data]
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    preceding_bytes = (
        data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~np.isin(preceding_bytes, UNICODE_SPACE_SUFFIXES)]] = True
    punctuation_offsets = np.flatnonzero(CLAUSE_END_MASK[data])
    is_boundary[
        punctuation_offsets[ASCII_LETTER_MASK[data[punctuation_offsets - 1]]]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def tokenize(docs: DataFrame, tokenizer_file: str, by_word: bool = False) -> DataFrame:
    """Add or replace ``ids`` with the full text's token ids, using any ``tokenizers`` file and no added special tokens.

    ``by_word`` is many times faster, but requires a tokenizer compatible with :class:`WordEncoder`. A null text
    produces empty ``ids``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return release_memory(_build_library_encoder(definition.value, by_word)(texts))

    return docs.withColumn("ids", encode_texts("text"))


@lru_cache(maxsize=1)
def _build_library_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]

    if by_word:
        return WordEncoder(encode)
    return lambda texts: pa.array(encode(texts.fill_null("").to_pylist()), pa.binary())
