"""Weighted word shingles of a batch of texts, their ProbMinHash signatures (Ertl, 2020), and their exact similarity.

The similarity is the probability Jaccard index, which equals the plain Jaccard index when no shingle repeats.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barloom.llm.batches import mix64, concat_ranges, run_start_mask

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
ARRIVALS_PER_BATCH = 1 << 16
SLOT_BITS = 20


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text, sorted by hash and weighted by count. ``bounds`` holds the per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, text: int) -> slice:
        """Return the slice that holds the shingles of the text at the given index."""
        return slice(self.bounds[text], self.bounds[text + 1])

    def owners(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of lowercased words, split on ASCII whitespace. A text with too few words yields one shingle."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word)
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero padding after each text keeps its shingles from crossing into the next text.
    word_counts = np.bincount(text_indices.to_numpy(), minlength=len(texts))
    padded_hashes = np.zeros(len(encoded) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(encoded)) + shingle_size * text_indices.to_numpy()] = (
        word_hashes[encoded.indices.to_numpy()]
    )
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(
                np.cumsum(word_counts + shingle_size) - word_counts - shingle_size,
                shingle_counts,
            )
        ]
    )
    bounds = np.append(0, np.cumsum(shingle_counts))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)).astype(float),
        np.searchsorted(run_starts, bounds),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Return a signature of ``size`` shingle hashes per text.

    The probability that two signatures agree in a slot equals the probability Jaccard index of their texts.

    Each shingle generates a Poisson process with its weight as the rate. Arrivals are assigned to random slots, and each
    slot keeps the shingle that arrives first. A shingle stops once its latest arrival passes the largest slot minimum of
    its text, since it can no longer update any slot. This takes a few draws per shingle rather than one per slot.
    """
    min_times = np.full(len(shingles) * size, np.inf)
    signatures = np.zeros(len(shingles) * size, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = shingles.owners()
    last_arrivals = np.zeros(len(hashes))
    total_draws = 0
    while len(hashes):
        n_draws = min(size, ARRIVALS_PER_BATCH // len(hashes) + 1)
        bits = mix64(
            hashes
            + GOLDEN_RATIO
            * np.arange(total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        slots = text_indices * size + (
            (bits.view(np.int64) & (1 << SLOT_BITS) - 1) * size >> SLOT_BITS
        )
        uniform = ((bits >> np.uint64(SLOT_BITS)).view(np.int64) + 0.5) / 2.0 ** (
            64 - SLOT_BITS
        )
        times = -np.log(uniform) / rates
        for arrivals in times:
            arrivals += last_arrivals
            last_arrivals = arrivals

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        draw_idx, shingle_idx = np.nonzero(times == min_times[slots])
        signatures[slots[draw_idx, shingle_idx]] = hashes[shingle_idx]
        active = np.flatnonzero(
            last_arrivals < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_arrivals = last_arrivals[active]
        total_draws += n_draws
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a hash per text and LSH band, seeded with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slots in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = mix64(keys * GOLDEN_RATIO + slots)
    return keys.view(np.int64)


def similarity(shingles: Shingles, first: int, second: int) -> float:
    """Return the probability Jaccard index of two texts with shingle weights x and y.

    This is the sum, over shared shingles i, of 1 / (the sum over all shingles j of max(x_j / x_i, y_j / y_i)).
    """
    x_slice = shingles.of(first)
    y_slice = shingles.of(second)
    _, x_indices, y_indices = np.intersect1d(
        shingles.hashes[x_slice], shingles.hashes[y_slice], True, return_indices=True
    )
    x = shingles.weights[x_slice][x_indices]
    y = shingles.weights[y_slice][y_indices]
    # In descending order of x / y, the x term is the maximum up to i, and the y term after it.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_sums = shingles.weights[x_slice].sum() - x.sum() + np.cumsum(x)
    y_sums = shingles.weights[y_slice].sum() - np.cumsum(y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


class SimilarityBounds:
    """Upper bounds on the similarity of a text to each target text, from an inverted index of the targets' shingles.

    Collapsing all shared shingles into one can only raise the similarity, and the bound is exact if none of them repeats.
    """

    def __init__(self, shingles: Shingles, is_target: np.ndarray):
        text_indices = shingles.owners()
        postings = np.flatnonzero(is_target[text_indices])
        postings = postings[np.argsort(shingles.hashes[postings])]
        self._shingles = shingles
        self._totals = np.add.reduceat(shingles.weights, shingles.bounds[:-1])
        self._hashes = shingles.hashes[postings]
        self._weights = shingles.weights[postings]
        self._owners = text_indices[postings]

    def __call__(self, text: int) -> np.ndarray:
        query_slice = self._shingles.of(text)
        n_texts = len(self._shingles)
        starts, ends = (
            np.searchsorted(self._hashes, self._shingles.hashes[query_slice], side)
            for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        text_indices = self._owners[postings]
        query_overlap = (
            np.bincount(
                text_indices,
                np.repeat(self._shingles.weights[query_slice], ends - starts),
                n_texts,
            )
            / self._totals[text]
        )
        target_overlap = (
            np.bincount(text_indices, self._weights[postings], n_texts) / self._totals
        )
        return np.divide(
            query_overlap * target_overlap,
            query_overlap + target_overlap - query_overlap * target_overlap,
            out=np.zeros(n_texts),
            where=query_overlap > 0,
        )
