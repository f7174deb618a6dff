"""Byte-level BPE tokenization using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be split between them
before merging. The resulting fragments are encoded independently and their token ids concatenated. Fragments are
short, so a whole batch can be merged in vectorized steps, with the number of steps bounded by the longest fragment.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.batches import binary_array, byte_view, concat_runs, release_memory
from barloom.llm.tokens import ID_BYTES, WordEncoder, broadcast_tokenizer

MAX_SHORT_FRAGMENT_LENGTH = 64
MERGED_SENTINEL = -1

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest, in order, to U+0100 onward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)
# This module maps each special token to a single placeholder character, starting at this code point.
FIRST_SPECIAL = 0x100 + len(NON_PRINTABLE_BYTES)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` and add or replace the ``ids`` column, matching the ``tokenizers`` library exactly.

    No special tokens are added, and there is no truncation or padding. Special token strings in the text are encoded
    as those tokens. Null or empty text produces no token ids. Rows are encoded independently, regardless of document
    ids, duplicates and other columns.
    """
    definition = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("binary")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return release_memory(_build_encoder(definition.value)(texts))

    return docs.withColumn("ids", bpe_encode("text"))


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``text`` column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_byte_level_tokenizer(
        encoded_df.sparkSession, tokenizer_file
    )

    @arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return release_memory(decode_batch(ids, definition.value))

    return encoded_df.withColumn("text", bpe_decode("ids"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single UDF pass."""
    definition = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("struct<ids: binary, text: string>")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = _build_encoder(definition.value)(texts)
        return release_memory(
            pa.StructArray.from_arrays(
                [ids, decode_batch(ids, definition.value)], ["ids", "text"]
            )
        )

    result = bpe_round_trip("text")
    return docs.withColumns({"ids": result["ids"], "text": result["text"]})


class FragmentEncoder:
    """Vectorized BPE encoder built from a vocabulary's merge rules and the byte pairs that occur within its tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._sorted_pairs, self._sorted_ranks = map(
            np.array, zip(*sorted(self._ranks.items()), (2**62, 0))
        )

        self._special = {
            token["content"]: chr(code)
            for code, token in enumerate(added_tokens, FIRST_SPECIAL)
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

        byte_ids = [
            vocab.get(chr(code), MERGED_SENTINEL) for code in range(FIRST_SPECIAL)
        ]
        self._first_ids = np.array(
            byte_ids + [token["id"] for token in added_tokens], np.int64
        )
        self._is_inner_pair = np.zeros((FIRST_SPECIAL + 1, FIRST_SPECIAL + 1), bool)
        codes = np.minimum(_to_code_points(" ".join(vocab)), FIRST_SPECIAL)
        self._is_inner_pair[codes[:-1], codes[1:]] = True

    def encode(self, texts: list[str]) -> pa.Array:
        """Split texts at special tokens, pre-tokenizer word boundaries and forced boundaries, then apply merges."""
        words = [self._words(text) for text in texts]
        flat_words = list(chain.from_iterable(words))
        codes = _to_code_points("".join(flat_words))
        word_offsets = np.cumsum([0, *map(len, flat_words)])
        is_start = self.forced_boundaries(codes)
        is_start[word_offsets[:-1]] = True

        ids = self.merge(self._first_ids[codes], is_start)
        token_positions = np.flatnonzero(ids != MERGED_SENTINEL)
        text_offsets = np.searchsorted(
            token_positions, word_offsets[np.cumsum([0, *map(len, words)])]
        )
        return binary_array(ids[token_positions].astype("<u4"), ID_BYTES * text_offsets)

    def forced_boundaries(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of fragment starts: bytes that never follow the preceding byte in any vocabulary token."""
        codes, is_start = np.minimum(codes, FIRST_SPECIAL), np.ones(len(codes), bool)
        is_start[1:] = ~self._is_inner_pair[codes[:-1], codes[1:]]
        return is_start

    def merge(self, ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply merges in place within each fragment, in rank order with ties broken left to right.

        A merged token's id is stored at the position of its first byte; the other positions hold ``MERGED_SENTINEL``.
        """
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(ids))
        is_long = lengths > MAX_SHORT_FRAGMENT_LENGTH
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            ids[start:end] = self._merge_long(ids[start:end].tolist())

        # Each iteration applies the lowest-rank merge in every active fragment and re-ranks only the adjacent pairs.
        active = np.flatnonzero(np.repeat(~is_long, lengths))
        ranks = np.zeros_like(ids)
        stale = np.arange(len(active))
        while len(active):
            left = active[stale]
            right = active.take(stale + 1, mode="wrap")
            ranks[left] = np.where(
                is_start[right],
                self._no_merge,
                self._rank(ids[left] << 32 | ids[right]),
            )
            heads = np.flatnonzero(is_start[active])
            rank, pos = np.divmod(
                np.minimum.reduceat(
                    ranks[active] * len(active) + np.arange(len(active)), heads
                ),
                len(active),
            )
            has_merge = rank < self._no_merge
            pos = pos[has_merge]
            ids[active[pos]], ids[active[pos + 1]] = (
                self._merged_ids[rank[has_merge]],
                MERGED_SENTINEL,
            )
            keep_mask = np.repeat(has_merge, np.diff(heads, append=len(active)))
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            pos = np.cumsum(keep_mask)[pos] - 1
            stale = np.concatenate([pos - 1, pos])
        return ids

    def _rank(self, pairs: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self._no_merge,
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply merges to one long fragment in O(n log n), using a priority queue and a doubly linked list."""
        ranks, end = self._ranks, len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        pairs = (left << 32 | right for left, right in pairwise(ids))
        heap = sorted(
            (ranks[pair], pos) for pos, pair in enumerate(pairs) if pair in ranks
        )

        def rank_at(left: int) -> int | None:
            return (
                ranks.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0 and next_pos[left] < end
                else None
            )

        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                ids[pos], ids[next_pos[pos]] = (
                    int(self._merged_ids[rank]),
                    MERGED_SENTINEL,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (new_rank := rank_at(left)) is not None:
                        heapq.heappush(heap, (new_rank, left))
        return ids

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into special token placeholders and words in the byte-level alphabet."""
        if text in self._special:
            return [self._special[text]]
        if self._around_special.search(text):
            return [
                word
                for part in self._around_special.split(text)
                for word in self._words(part)
            ]
        return [word for word, _ in self._split(text)]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def decode_batch(ids: pa.Array, definition: str) -> pa.Array:
    """Decode a batch of binary-packed token ids into strings."""
    token_bytes = _token_bytes(definition)
    data, offsets = byte_view(ids)
    raw_texts = concat_runs(
        token_bytes.take(np.minimum(data.view("<u4"), len(token_bytes) - 1)),
        offsets // ID_BYTES,
    )
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> WordEncoder:
    return WordEncoder(FragmentEncoder(definition).encode)


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with an empty last entry for unknown ids."""
    config = json.loads(definition)
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(NON_PRINTABLE_BYTES).encode(
                "latin-1"
            )
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _broadcast_byte_level_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    definition = broadcast_tokenizer(spark, tokenizer_file)
    config = json.loads(definition.value)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{tokenizer_file} is no plain byte-level BPE; barloom.llm.tokens.tokenize takes any kind"
        )
    return definition
