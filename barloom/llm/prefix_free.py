"""Prefix-free parsing (Boucher et al., 2019) of a batch of texts, and suffix sorting based on the parse.

A rolling hash marks some short strings as triggers, and a phrase runs up to and including the next trigger. No phrase
suffix is then a proper prefix of another, so two text suffixes are ordered by their phrase suffixes, with ties broken by
the parse suffixes that follow.

Finding repeats only needs suffixes sorted up to the match length. A parse entry therefore stores only the bytes that a
match can cover, and entries that end in different triggers never need to be compared. If a window has no trigger, the
string with the lowest hash (its minimizer) is used instead, which bounds the phrase length and keeps equal windows
adjacent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.batches import mix64, concat_ranges, run_start_mask

HASH_BASE = 0x9E3779B1
# Bytes parsed at a time. Positions within a chunk fit in the low half of a 32-bit key whose high half is the hash.
CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class ParseSettings:
    """Matches are ``match`` bytes long and triggers ``trigger`` bytes; one in ``modulus`` strings is a trigger.

    An entry's context is a row of bytes: up to ``reach`` bytes of the phrase before its trigger, the trigger, and up to
    ``reach`` bytes of the following phrases. The last two columns hold the byte counts before and after the trigger. The
    rest is zero padding.
    """

    match: int = 50
    trigger: int = 12
    modulus: int = 32

    def __post_init__(self):
        if self.trigger < 1 or self.modulus < 1 or not 0 < self.reach < 256:
            raise ValueError(
                "A match must be 1 to 255 bytes longer than a trigger, and the modulus positive"
            )

    @property
    def reach(self) -> int:
        """Maximum number of bytes a match can extend on either side of its trigger."""
        return self.match - self.trigger

    @property
    def width(self) -> int:
        """Context width in bytes, padded to a multiple of eight."""
        return (self.match + self.reach + 9) // 8 * 8

    @property
    def piece_sizes(self) -> tuple[int, int, int]:
        """Maximum number of windows in a whole entry and in the successively smaller pieces it can be split into."""
        return self.reach + 1, self.reach // 2 + 1, 1

    @cached_property
    def masks(self) -> np.ndarray:
        """Byte masks indexed by the byte counts before and after the trigger: 255 in text columns, 0 elsewhere."""
        left, right, column = np.ogrid[: self.reach + 1, : self.reach + 1, : self.width]
        return (
            (column >= self.reach - left) & (column < self.match + right)
        ) * np.uint8(255)

    def trimmed(
        self, rows: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Convert rows of bytes around triggers into contexts, in place."""
        rows &= self.masks[left, right]
        rows[:, -2], rows[:, -1] = left, right
        return rows

    def keys(self, contexts: np.ndarray, left: int = 0, right: int = 0) -> np.ndarray:
        """Hash each trigger together with ``left`` bytes before it and ``right`` bytes after it."""
        mask = self.masks[left, right].view(np.uint64)
        used_words = np.flatnonzero(mask)
        return row_hashes(
            contexts.view(np.uint64)[:, used_words[0] : used_words[-1] + 1]
            & mask[used_words]
        )


@dataclass(frozen=True)
class Parse:
    """Parse entries, each with a context, a document, and ``counts`` occurrences (variant, trigger position) in ``places``."""

    contexts: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.docs)

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the entries of several parses."""
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def sides(self) -> np.ndarray:
        """Return the number of bytes before and after the trigger of each entry."""
        return self.contexts[:, -2:].T.astype(np.int64)

    def take(self, indices: np.ndarray) -> Self:
        """Return the entries at the given indices."""
        counts = self.counts[indices]
        occurrences = self.places.take(
            concat_ranges(np.cumsum(self.counts)[indices] - counts, counts), axis=0
        )
        return Parse(
            self.contexts.take(indices, axis=0), self.docs[indices], counts, occurrences
        )

    def merged(self) -> tuple[Self, Self]:
        """Deduplicate entries by context.

        Return one entry per context with its occurrences in the document with the smallest id, and the duplicate
        entries from the other documents.
        """
        hashes = row_hashes(self.contexts)
        order = np.argsort(hashes)
        is_group_start = run_start_mask(hashes[order])
        hash_ties = np.flatnonzero(~is_group_start)
        words = self.contexts.view(np.uint64)
        is_group_start[hash_ties] = (
            words[order[hash_ties]] != words[order[hash_ties - 1]]
        ).any(axis=1)

        is_duplicate = _exceeds_group_min(self.docs[order], is_group_start)
        originals = order[~is_duplicate]
        counts = self.counts[originals]
        group_starts = np.flatnonzero(
            run_start_mask(np.cumsum(is_group_start)[~is_duplicate])
        )
        occurrences = self.places.take(
            concat_ranges(np.cumsum(self.counts)[originals] - counts, counts), axis=0
        )
        contexts = self.contexts.take(originals[group_starts], axis=0)
        docs = self.docs[originals[group_starts]]
        return Parse(
            contexts, docs, np.add.reduceat(counts, group_starts), occurrences
        ), self.take(order[is_duplicate])

    def windows(self, settings: ParseSettings) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index of every match-length window, and how many bytes before the trigger it starts."""
        left, right = self.sides()
        counts = left + right - settings.reach + 1
        return np.repeat(np.arange(len(self)), counts), concat_ranges(
            settings.reach - right, counts
        )

    def pieces(self, settings: ParseSettings, size: int) -> Self:
        """Split entries where the distance before the trigger is a multiple of ``size``, preserving all windows."""
        left, right = self.sides()
        first_piece = (settings.reach - right) // size
        counts = left // size - first_piece + 1
        entries = np.repeat(np.arange(len(self)), counts)
        min_lookback = concat_ranges(first_piece, counts) * size
        pieces = self.take(entries)
        sides = np.minimum(left[entries], min_lookback + size - 1), np.minimum(
            right[entries], settings.reach - min_lookback
        )
        settings.trimmed(pieces.contexts, *sides)
        return pieces

    def piece_keys(self, settings: ParseSettings, size: int) -> np.ndarray:
        """For each piece of the given size, hash the bytes shared by all windows between its two split points."""
        if size > settings.reach:
            return settings.keys(self.contexts)
        min_lookback = (settings.reach - self.sides()[1]) // size * size
        return row_hashes(
            self.contexts
            & settings.masks[
                min_lookback, np.maximum(settings.reach + 1 - min_lookback - size, 0)
            ]
        )

    def spans(self, settings: ParseSettings) -> np.ndarray:
        """Return the span covered by each occurrence of each entry, as rows of document, variant, start and end."""
        left, right = np.repeat(self.sides(), self.counts, axis=1)
        variants, trigger_pos = self.places.T
        return np.column_stack(
            [
                np.repeat(self.docs, self.counts),
                variants,
                trigger_pos - left,
                trigger_pos + settings.trigger + right,
            ]
        )


def parse_texts(
    data: np.ndarray,
    offsets: np.ndarray,
    docs: np.ndarray,
    variants: np.ndarray,
    settings: ParseSettings,
) -> Iterator[Parse]:
    """Parse concatenated texts one chunk at a time. Every window inside a text belongs to exactly one entry."""
    match, reach = settings.match, settings.reach
    context_view = sliding_window_view(
        np.pad(data, (reach, settings.width)), settings.width
    )
    for chunk_start in range(0, len(data) - match + 1, CHUNK_BYTES - match + 1):
        triggers = _find_closing_triggers(
            data[chunk_start : chunk_start + CHUNK_BYTES], settings
        )
        is_entry_start = run_start_mask(triggers)
        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + CHUNK_BYTES])
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate([boundaries, boundaries - match + 1])
        is_entry_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_entry_start))]
        ] = True

        first = np.flatnonzero(is_entry_start)
        last = np.append(first[1:], len(is_entry_start)) - 1
        text_idx = np.searchsorted(offsets, chunk_start + first, "right") - 1
        in_bounds = chunk_start + last + match <= offsets[text_idx + 1]
        first = first[in_bounds]
        last = last[in_bounds]
        text_idx = text_idx[in_bounds]
        trigger_pos = triggers[first].astype(np.int64)
        contexts = settings.trimmed(
            context_view[chunk_start + trigger_pos],
            trigger_pos - first,
            last + reach - trigger_pos,
        )
        occurrences = np.column_stack(
            [variants[text_idx], chunk_start + trigger_pos - offsets[text_idx]]
        )
        yield Parse(
            contexts, docs[text_idx], np.ones(len(trigger_pos), np.int64), occurrences
        )


def build_suffix_array(
    parse: Parse, settings: ParseSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows (see :meth:`Parse.windows`) in suffix order, and a mask of those that differ from the previous one."""
    left, _ = parse.sides()
    phrases, parse_suffixes = np.hsplit(
        parse.contexts[:, : settings.match + settings.reach], [settings.match]
    )

    phrase_keys = _as_byte_strings(np.column_stack([phrases, left.astype(np.uint8)]))
    _, dictionary, phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    lengths = left[dictionary] + settings.trigger
    phrase_bytes = phrases[dictionary][
        np.arange(settings.match, 0, -1) <= lengths[:, None]
    ]
    dictionary_rank = suffix_ranks(phrase_bytes, lengths)

    # Parse suffixes are ordered by the text they expand to.
    parse_order = np.argsort(_as_byte_strings(parse_suffixes))
    parse_rank = np.argsort(parse_order)
    differs = np.diff(parse_suffixes[parse_order], axis=0) != 0
    prefix_group_ids = np.pad(
        np.logical_or.accumulate(differs, axis=1), ((1, 0), (1, 0))
    ).cumsum(axis=0, dtype=np.int32)

    entries, lookback = parse.windows(settings)
    suffix_rank = dictionary_rank[
        (np.cumsum(lengths) - settings.trigger)[phrase_ids[entries]] - lookback
    ]
    order = np.argsort(suffix_rank * len(parse) + parse_rank[entries])
    entries = entries[order]
    lookback = lookback[order]
    return (
        entries,
        lookback,
        run_start_mask(
            suffix_rank[order],
            prefix_group_ids[parse_rank[entries], settings.reach - lookback],
        ),
    )


def suffix_ranks(phrase_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank every suffix of the concatenated phrases by prefix doubling. Equal suffixes share a rank."""
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(phrase_bytes)
    )
    rank, depth = phrase_bytes.astype(np.int64) + 1, 1
    while depth < lengths.max(initial=0):
        rank = rank * (rank.max() + 1) + np.where(
            suffix_lengths > depth, np.roll(rank, -depth), 0
        )
        if rank.max() >= 1 << 31:
            rank = np.unique(rank, return_inverse=True)[1] + 1
        depth *= 2
    return rank


def find_repeated_spans(parse: Parse, settings: ParseSettings) -> np.ndarray:
    """Return the spans of windows that also occur in a document with a smaller id.

    The parse must contain every occurrence of each of its windows.
    """
    distinct, duplicates = parse.take(_find_candidate_entries(parse, settings)).merged()
    if not len(distinct):
        return duplicates.spans(settings)
    entries, lookback, is_group_start = build_suffix_array(distinct, settings)
    is_duplicate = _exceeds_group_min(distinct.docs[entries], is_group_start)

    repeat_mask = np.zeros((len(distinct), settings.reach + 3), np.int8)
    repeat_mask[entries[is_duplicate], lookback[is_duplicate] + 1] = 1
    transitions = np.diff(repeat_mask, axis=1)
    (run_entries, run_starts), (_, run_ends) = np.nonzero(transitions == 1), np.nonzero(
        transitions == -1
    )
    repeated_pieces = distinct.take(run_entries)
    settings.trimmed(
        repeated_pieces.contexts, run_ends - 1, settings.reach - run_starts
    )
    return np.concatenate([duplicates.spans(settings), repeated_pieces.spans(settings)])


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per row. Hashes are only used for grouping; equality is decided by comparing bytes."""
    words = rows.view(np.uint64)
    multipliers = mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    return mix64((words ^ (words >> np.uint64(29))) @ multipliers)


def _find_closing_triggers(chunk: np.ndarray, settings: ParseSettings) -> np.ndarray:
    """Return the position of each window's first trigger, or of its lowest hash if it has none."""
    n_positions = len(chunk) - settings.trigger + 1
    byte_values = chunk.astype(np.uint32)
    hashes = np.zeros(n_positions, np.uint32)
    for shift in range(settings.trigger):
        hashes += byte_values[shift : shift + n_positions]
        hashes *= np.uint32(HASH_BASE)
    hashes *= hashes > (2**32 - 1) // settings.modulus
    keys = hashes & np.uint32(0xFFFF0000) | np.arange(n_positions, dtype=np.uint32)
    covered = 1
    while covered <= settings.reach:
        shift = min(covered, settings.reach + 1 - covered)
        keys = np.minimum(keys[:-shift], keys[shift:])
        covered += shift
    return keys.astype(np.uint16)


def _find_candidate_entries(parse: Parse, settings: ParseSettings) -> np.ndarray:
    """Return the indices of entries that could contain a match and so need sorting.

    A match covers at least half the reach on one side of its trigger, so another document must share those bytes.
    """
    left, right = parse.sides()
    half_reach = (settings.reach + 1) // 2
    is_candidate = np.zeros(len(parse), bool)
    for long_enough, sides in (
        (left >= half_reach, (half_reach, 0)),
        (right >= half_reach, (0, half_reach)),
    ):
        entries = np.flatnonzero(long_enough)
        keys = settings.keys(parse.contexts, *sides)
        entries = entries[np.argsort(keys[entries])]
        is_group_start = run_start_mask(keys[entries])
        is_shared = np.logical_or.reduceat(
            _exceeds_group_min(parse.docs[entries], is_group_start),
            np.flatnonzero(is_group_start),
        )
        is_candidate[entries[is_shared[np.cumsum(is_group_start) - 1]]] = True
    return np.flatnonzero(is_candidate)


def _exceeds_group_min(docs: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    return (
        docs
        > np.minimum.reduceat(docs, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
