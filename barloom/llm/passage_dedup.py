"""Exact substring deduplication with suffix arrays: remove every passage that also occurs in a document with a smaller id.

Tasks parse their texts into prefix-free phrases and merge equal entries, which resolves duplicates and very common
passages before any shuffle. The rest is partitioned by closing trigger into buckets of bounded size. Each bucket combines
the suffix arrays of its dictionary and its parse into its part of the corpus suffix order, where equal windows are
adjacent. The entries of a hot trigger (one too frequent for a single bucket) are split in half, since each half has more
shared bytes to use as a partition key. Windows are partitioned individually only where those keys are hot as well.

Entries are shuffled as compressed payloads. If there are too many buckets for a task to fill a payload for each, the
shuffle takes several passes, each into narrower bucket ranges. Every pass merges equal entries again, so a passage that
occurs in all tasks reaches its bucket only a bounded number of times.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, desc
from xxhash import xxh3_64_intdigest

from barloom.functions.frames import aggregate
from barloom.llm.batches import (
    binary_array,
    byte_view,
    prepare_workers,
    release_memory,
    run_start_mask,
)
from barloom.llm.frames import (
    DOC_KEY,
    VARIANT_KEY,
    apply_doc_results,
    select_keyed_texts,
    materialize,
    get_shuffle_partitions,
)
from barloom.llm.prefix_free import (
    ParseSettings,
    Parse,
    parse_texts,
    find_repeated_spans,
    row_hashes,
)

BUCKET_ENTRIES = 200_000
MAX_HOT_KEYS = 1_000_000
# The hot-key sample is sized so that a trigger that would fill a bucket appears in it about this many times.
SAMPLES_PER_BUCKET = 400
# Below this many entries per payload, the serialization overhead costs more than an extra shuffle pass.
MIN_PAYLOAD_ENTRIES = 24

PAYLOAD_SCHEMA = "bucket int, letters binary, numbers binary"
SPAN_COLUMNS = ("doc", "variant", "start", "end")


class ShufflePass(NamedTuple):
    """One shuffle pass, which routes each entry to the range of ``stride`` buckets containing its final bucket."""

    buckets: int
    stride: int
    crowded: np.ndarray

    def is_crowded(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys found in ``crowded``, the sorted array of hot keys."""
        return np.searchsorted(self.crowded, keys, "right") > np.searchsorted(
            self.crowded, keys
        )

    def next_buckets(self, keys: np.ndarray, salt: int) -> np.ndarray:
        """Return the target bucket of each key. A sender uses one bucket per range, selected by its ``salt``."""
        return (
            keys % np.uint64(self.buckets) // self.stride * self.stride
            + salt % self.stride
        )


def drop_repeated_passages(
    docs: DataFrame,
    settings: ParseSettings = ParseSettings(),
    whole_characters: bool = False,
    bucket_entries: int = BUCKET_ENTRIES,
) -> DataFrame:
    """Add or replace ``spans``, the maximal runs of repeated UTF-8 bytes, and ``kept``, the remaining bytes in order.

    A byte is repeated if it is part of a ``settings.match``-byte substring that also occurs in a document with a smaller
    id. Substrings are matched against the original input and never cross documents. ``whole_characters`` widens the
    spans so that ``kept`` is valid UTF-8. The other settings affect only performance, never the result.

    Every row is returned. A null text is treated as empty, and a text shorter than a match is left intact. Repeats
    within one id are kept, even across its rows, and a null id sorts last. Texts of any length are parsed in bounded
    chunks.
    """
    prepare_workers(docs.sparkSession)
    n_bytes, ids_unique = docs.selectExpr(
        "sum(octet_length(text))", f"count(*) = count(DISTINCT {DOC_KEY})"
    ).first()
    # If the id alone identifies a row, entries do not need to carry the hash of their text.
    variant = "0L" if ids_unique else VARIANT_KEY
    spans = _find_spans(
        select_keyed_texts(docs, variant), n_bytes or 0, settings, bucket_entries
    )
    spans_by_doc = materialize(
        aggregate(
            spans, ["doc", "variant"], {"spans": "collect_set(struct(start, end))"}
        ),
        "passages",
    )

    @arrow_udf("struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(texts, span_lists, whole_characters)

    def build_output_columns(result_col: str) -> dict[str, Column]:
        cleaned = remove_spans_udf("text", f"{result_col}.spans")
        return {"kept": cleaned["kept"], "spans": cleaned["spans"]}

    return apply_doc_results(docs, spans_by_doc, build_output_columns, variant)


def _find_spans(
    texts: DataFrame, n_bytes: int, settings: ParseSettings, bucket_entries: int
) -> DataFrame:
    entries_per_byte = max(1 / settings.modulus, 2 / (settings.reach + 2))
    min_buckets = max(1, math.ceil(n_bytes * entries_per_byte / bucket_entries))
    n_tasks = min(min_buckets, get_shuffle_partitions(texts.sparkSession))
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_keys(texts, settings, bucket_entries)
    )
    first_stride, *remaining_strides = _compute_strides(
        n_buckets, max(2, bucket_entries // MIN_PAYLOAD_ENTRIES)
    )

    def parse_and_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for parse in _parse_batches(batches, settings, bucket_entries):
            yield from _partition_entries(
                parse, settings, ShufflePass(n_buckets, first_stride, hot_keys.value)
            )
        release_memory()

    def group_by_bucket(payloads: DataFrame) -> GroupedData:
        # Buckets are similar in size, so round-robin assignment balances the tasks better than hash partitioning.
        return payloads.repartitionById(n_tasks, "bucket").groupBy("bucket")

    def reshuffle(payloads: DataFrame, stride: int) -> DataFrame:
        return group_by_bucket(payloads).applyInArrow(
            lambda table: release_memory(
                _repartition_payloads(
                    table, settings, ShufflePass(n_buckets, stride, hot_keys.value)
                )
            ),
            PAYLOAD_SCHEMA,
        )

    # Sort for determinism: what a task merges depends on its row order, and a retried task must emit the same payloads.
    initial_payloads = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        parse_and_partition, PAYLOAD_SCHEMA
    )
    grouped_payloads = group_by_bucket(
        reduce(reshuffle, remaining_strides, initial_payloads)
    )
    schema = ", ".join(f"{name} bigint" for name in SPAN_COLUMNS)
    return grouped_payloads.applyInArrow(
        lambda table: release_memory(_find_bucket_spans(table, settings)), schema
    )


def _compute_strides(n_buckets: int, fan_out: int) -> list[int]:
    """Return the strides of the fewest passes in which no sender writes to more than ``fan_out`` buckets. The last is 1."""
    n_passes = next(n_passes for n_passes in count(1) if fan_out**n_passes >= n_buckets)
    radix = next(radix for radix in count(1) if radix**n_passes >= n_buckets)
    return [radix**remaining for remaining in reversed(range(n_passes))]


def _find_hot_keys(
    texts: DataFrame, settings: ParseSettings, bucket_entries: int
) -> np.ndarray:
    """Return the trigger and half-entry keys that would fill half a bucket. Missing one only makes its bucket larger."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parse in _parse_batches(batches, settings, bucket_entries):
            for size in settings.piece_sizes[:-1]:
                distinct, _ = parse.pieces(settings, size).merged()
                keys, counts = np.unique(
                    distinct.piece_keys(settings, size).view(np.int64),
                    return_counts=True,
                )
                yield pa.record_batch({"key": keys, "seen": counts})

    sample_modulus = max(1, bucket_entries // SAMPLES_PER_BUCKET)
    sample = texts.filter(f"pmod(xxhash64(doc, variant), {sample_modulus}) = 0")
    key_counts = aggregate(
        sample.mapInArrow(count_keys, "key bigint, seen bigint"),
        ["key"],
        {"seen": "sum(seen)"},
    )
    hot_keys = (
        key_counts.filter(f"seen * {2 * sample_modulus} >= {bucket_entries}")
        .orderBy(desc("seen"))
        .limit(MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _parse_batches(
    batches: Iterable[pa.RecordBatch], settings: ParseSettings, target_entries: int
) -> Iterator[Parse]:
    """Parse a task's texts, yielding about ``target_entries`` entries at a time."""
    pending, size = [], 0
    for batch in batches:
        keys = batch["doc"].to_numpy(), batch["variant"].to_numpy()
        for part in parse_texts(*byte_view(batch["text"]), *keys, settings):
            pending.append(part)
            size += len(part)
            if size >= target_entries:
                combined = Parse.joined(pending)
                pending = []
                size = 0
                yield combined
    if size:
        yield Parse.joined(pending)


def _partition_entries(
    parse: Parse,
    settings: ParseSettings,
    shuffle_pass: ShufflePass,
    split_depth: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket payloads for entries that have already been split ``split_depth`` times."""
    size, *smaller_sizes = settings.piece_sizes[split_depth:]
    # The salt differs between senders that hold copies of the same text, and does not depend on entry order.
    salt = xxh3_64_intdigest(np.append(np.sort(parse.docs), parse.places.sum()))
    distinct, duplicates = parse.merged()
    # Spans already known to be duplicates go through the same shuffle, under negative bucket ids.
    yield _to_payload_batch(
        [
            (
                -1 - salt % shuffle_pass.buckets,
                b"",
                _compress_ints(_merge_spans(duplicates.spans(settings)).T.ravel()),
            )
        ]
    )

    keys = distinct.piece_keys(settings, size)
    needs_split = shuffle_pass.is_crowded(keys) & bool(smaller_sizes)
    yield _serialize_payloads(
        distinct,
        np.flatnonzero(~needs_split),
        shuffle_pass.next_buckets(keys[~needs_split], salt),
        settings,
    )
    if needs_split.any():
        hot_entries = np.flatnonzero(needs_split)
        step = len(parse) * smaller_sizes[0] // size + 1
        for start in range(0, len(hot_entries), step):
            pieces = distinct.take(hot_entries[start : start + step]).pieces(
                settings, smaller_sizes[0]
            )
            yield from _partition_entries(
                pieces, settings, shuffle_pass, split_depth + 1
            )


def _repartition_payloads(
    payloads: pa.Table, settings: ParseSettings, shuffle_pass: ShufflePass
) -> pa.Table:
    if _contains_spans(payloads):
        return payloads
    return pa.Table.from_batches(
        _partition_entries(_read_entries(payloads, settings), settings, shuffle_pass)
    )


def _serialize_payloads(
    parse: Parse, entries: np.ndarray, bucket_ids: np.ndarray, settings: ParseSettings
) -> pa.RecordBatch:
    """Serialize entries into one compressed row per bucket, so the shuffle moves few rows and about half the bytes."""
    order = np.lexsort((parse.docs[entries], bucket_ids))
    parse = parse.take(entries[order])
    bucket_ids = bucket_ids[order]
    left, right = parse.sides()
    occurrence_offsets = np.append(0, np.cumsum(parse.counts))
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(bucket_ids)), len(parse)]
    ):
        part = slice(start, end)
        text_bytes = parse.contexts[part][settings.masks[left[part], right[part]] != 0]
        entry_fields = (
            left[part],
            right[part],
            np.diff(parse.docs[part], prepend=0),
            parse.counts[part],
        )
        metadata = np.concatenate(
            [
                [end - start],
                *entry_fields,
                *parse.places[occurrence_offsets[start] : occurrence_offsets[end]].T,
            ]
        )
        rows.append(
            (
                int(bucket_ids[start]),
                compressor.compress(text_bytes),
                _compress_ints(metadata),
            )
        )
    return _to_payload_batch(rows)


def _deserialize_payload(
    compressed_text: bytes, compressed_metadata: bytes, settings: ParseSettings
) -> Parse:
    metadata = _decompress_ints(compressed_metadata)
    entry_fields, occurrences = np.split(metadata[1:], [4 * metadata[0]])
    left, right, doc_deltas, counts = entry_fields.reshape(4, -1)
    contexts = settings.masks[left, right]
    contexts[contexts != 0] = np.frombuffer(
        zstandard.decompress(compressed_text), np.uint8
    )
    contexts[:, -2], contexts[:, -1] = left, right
    return Parse(contexts, np.cumsum(doc_deltas), counts, occurrences.reshape(2, -1).T)


def _to_payload_batch(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    row_type = pa.struct(
        {"bucket": pa.int32(), "letters": pa.binary(), "numbers": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, since most of their high bytes are zero."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(np.int64)
    )


def _contains_spans(payloads: pa.Table) -> bool:
    return payloads["bucket"][0].as_py() < 0


def _read_entries(payloads: pa.Table, settings: ParseSettings) -> Parse:
    rows = zip(payloads["letters"].to_pylist(), payloads["numbers"].to_pylist())
    return Parse.joined(
        [_deserialize_payload(text, metadata, settings) for text, metadata in rows]
    )


def _find_bucket_spans(payloads: pa.Table, settings: ParseSettings) -> pa.Table:
    if _contains_spans(payloads):
        spans = np.concatenate(
            [
                _decompress_ints(compressed).reshape(4, -1).T
                for compressed in payloads["numbers"].to_pylist()
            ]
        )
    else:
        spans = find_repeated_spans(_read_entries(payloads, settings), settings)
    return pa.table(dict(zip(SPAN_COLUMNS, _merge_spans(spans).T)))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    docs, variants, starts, ends = spans[np.lexsort(spans.T[2::-1])].T
    text_offsets = np.cumsum(run_start_mask(docs, variants)) << 32
    running_max_end = np.maximum.accumulate(ends + text_offsets)
    group_starts = np.flatnonzero(
        starts + text_offsets > np.append(0, running_max_end)[:-1]
    )
    return np.column_stack(
        [
            docs[group_starts],
            variants[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = byte_view(texts)
    rows = span_lists.value_parent_indices().to_numpy()
    starts, ends = (
        offsets[rows] + span_lists.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    rows, _, starts, ends = _merge_spans(np.column_stack([rows, rows, starts, ends])).T

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    kept_bytes, _ = byte_view(binary_array(data, boundaries)[::2])
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            binary_array(kept_bytes, offsets - removed_before).cast(pa.binary()),
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["kept", "spans"],
    )
