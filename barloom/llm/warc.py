"""Web archives: WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``, which stores each record's
bundle, frame, and offset and length in that frame. Tasks write bundles under unique names and Spark commits the index,
so a bundle orphaned by a failed task is never read. The folder may be on any file system that both Spark and PyArrow
can access.
"""

import base64
import datetime
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.functions.frames import extend, project
from barloom.llm.batches import BATCH_BYTES, prepare_workers
from barloom.llm.frames import with_group_aggregates
from barloom.llm.seekable import SeekableReader, SeekableWriter
from barloom.sources.storage import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
FRAMES_PER_READ = 8
ROW_OVERHEAD_BYTES = 1024
# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options. Smaller frames make single-record reads cheaper but lower the compression ratio."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 1000


def write_archive(
    pages: DataFrame,
    path: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record, and the others as revisit records that refer to it and have no payload. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    A null html is written as an empty payload. A null id or url is omitted from the header, and null ids sort lowest.
    Spaces, control characters and non-ASCII characters in a url are percent-encoded. Rows tied for the largest id are
    all responses; rows identical in all three columns share a record id. A page larger than a frame gets its own frame.
    Other columns are ignored, and empty input produces an empty index. Raises an error if the archive already exists.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_bundles = partial(
        _write_bundles,
        folder=_resolve_bundle_folder(spark, path),
        date=date,
        settings=settings,
    )
    index_df = _plan_records(pages, settings.min_revisit_bytes).mapInArrow(
        lambda batches: _to_record_batches(write_bundles(_rows(batches)), INDEX_SCHEMA),
        from_arrow_schema(INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index: ``record_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` in that frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or those whose ``record_id`` is in ``wanted``. Only the required frames are read.

    The result follows ``RECORD_SCHEMA``. A revisit record has an empty payload, and its ``refers_to_record`` is the id
    of the original response.
    """
    prepare_workers(spark)
    index_df = read_index(spark, path)
    if wanted is not None:
        index_df = index_df.join(
            wanted.select("record_id").distinct(), "record_id", "semi"
        )
    sorted_index_df = index_df.repartition(
        "bundle", expr(f"frame DIV {FRAMES_PER_READ}")
    ).sortWithinPartitions("bundle", "frame", "offset")
    folder = _resolve_bundle_folder(spark, path)
    return sorted_index_df.mapInArrow(
        lambda batches: _to_record_batches(
            _read_records(_rows(batches), folder), RECORD_SCHEMA
        ),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _resolve_bundle_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the bundle folder, with a scheme that PyArrow can open on the executors."""
    scheme, rest = Location(spark, f"{path}/bundles").uri().split(":", 1)
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its record id and either its payload or, for a revisit, the ``original`` it duplicates."""
    payloads_df = project(
        pages,
        ["url"],
        {
            "page_id": "cast(page_id AS bigint)",
            "payload": "cast(coalesce(html, '') AS binary)",
        },
    )
    # WARC headers conventionally carry a SHA-1 digest, but SHA-1 has known collisions, so deduplicate on SHA-256.
    hashed_df = extend(
        payloads_df, {"digest": "sha1(payload)", "content": "sha2(payload, 256)"}
    )
    records_df = extend(
        hashed_df,
        {
            "name": "md5(to_json(struct(page_id, url, content)))",
            "n_bytes": "length(payload)",
        },
    )
    aggregations = {
        "copies": (f"count_if(n_bytes >= {min_revisit_bytes})", "sum"),
        "latest": ("max(struct(page_id, name, url))", "max"),
    }
    grouped_df = with_group_aggregates(
        records_df, ["content"], "name", aggregations, "copies > 1", "left"
    )
    is_revisit = (
        "latest.page_id IS NOT NULL AND latest.page_id IS DISTINCT FROM page_id"
    )
    return project(
        grouped_df,
        ["page_id", "url", "name", "digest"],
        {
            "original": f"IF({is_revisit}, latest, NULL)",
            "payload": f"IF({is_revisit}, X'', payload)",
        },
    )


def _write_bundles(
    pages: Iterator[dict], folder: str, date: str, settings: ArchiveSettings
) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    for first_page in pages:
        bundle_id = uuid.uuid4()
        bundle = f"{bundle_id.hex}.warc.zst"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, settings.frame_bytes, settings.level)
            warcinfo_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<{bundle_id.urn}>",
                "WARC-Date": date,
            }
            warcinfo_fields |= {
                "WARC-Filename": bundle,
                "Content-Type": "application/warc-fields",
            }
            writer.append(
                _serialize_record(
                    warcinfo_fields,
                    b"software: barloom\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                record = _serialize_page_record(page, date)
                frame, offset = writer.append(record)
                yield dict(
                    zip(
                        INDEX_SCHEMA.names,
                        (
                            _format_record_id(page["name"]),
                            bundle,
                            frame,
                            offset,
                            len(record),
                        ),
                    )
                )
                if writer.bytes_written >= settings.bundle_bytes:
                    break
            writer.finish()


def _read_records(index_entries: Iterator[dict], folder: str) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    for bundle, bundle_entries in groupby(index_entries, itemgetter("bundle")):
        with fs.open_input_file(f"{root}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                for entry in frame_entries:
                    yield _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )


def _serialize_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["name"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_record(
        fields,
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + BLANK_LINE
        + page["payload"],
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": body[: int(fields["Content-Length"])].partition(BLANK_LINE)[2],
    }


def _format_record_id(name: str) -> str:
    return f"<{uuid.UUID(name, version=3).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and quote(url, safe=punctuation)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
