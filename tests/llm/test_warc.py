import base64
import datetime
import hashlib
import io
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
import zstandard
from pyspark.errors import AnalysisException

from barloom.llm import queries, queries_sql, warc
from barloom.llm.seekable import SeekableReader, SeekableWriter
from barloom.llm.warc import ArchiveSettings, read_archive, write_archive
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    prose,
    store,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. Some embed fake WARC headers and records to check that the reader does not misparse them.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "é" * 500),
    (9, "http://b.example/", "é" * 500),
    (9, "http://b.example/", "é" * 500),
    (9, "http://c.example/", "é" * 500),
    (None, None, "é" * 500),
    (2, "", "x" * 999),
    (3, "http://a.example/ü b\r\nWARC-Type: revisit", "x" * 999),
    (4, None, None),
    (5, "http://a.example/", ""),
    (6, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (7, "http://a.example/", prose(7, 500_000)),
    (None, "http://d.example/", "y" * 1000),
    (None, "http://e.example/", "y" * 1000),
]


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archive_pages(spark, sample_dir),
        queries_sql.ARCHIVED_PAYLOADS_SQL,
        sample_dir,
        "pages",
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql(spark, tmp_path, rows):
    data_dir = store(
        with_conflicting_columns(create_documents_df(spark, rows, PAGE_SCHEMA)),
        tmp_path,
        "pages",
    )
    assert_matches_sql(
        queries.archive_pages(spark, data_dir),
        queries_sql.ARCHIVED_PAYLOADS_SQL,
        data_dir,
        "pages",
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = [
        (page_id, f"http://a.example/{page_id}", prose(page_id % 150, 300))
        for page_id in range(200)
    ]
    path = tmp_path_factory.mktemp("web archive")
    settings = ArchiveSettings(frame_bytes=8000, bundle_bytes=20_000)
    warc_date = datetime.datetime(2024, 5, 1, 12, tzinfo=datetime.UTC)
    return (
        path,
        pages,
        write_archive(
            create_documents_df(spark, pages, PAGE_SCHEMA),
            str(path),
            settings,
            warc_date,
        ),
    )


def test_standard_zstd_reader_yields_well_formed_records(archive):
    path, pages, _ = archive
    records = []
    for bundle in path.glob("bundles/*.warc.zst"):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while content:
            header, content = content.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert content[length : length + 4] == b"\r\n\r\n"
            records.append((fields, content[:length]))
            content = content[length + 4 :]

    by_page_id = {
        int(fields["WARC-Page-ID"]): (fields, block)
        for fields, block in records
        if "WARC-Page-ID" in fields
    }
    assert len({fields["WARC-Record-ID"] for fields, _ in records}) == len(records)
    for page_id, url, html in pages:
        fields, block = by_page_id[page_id]
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            url,
            "2024-05-01T12:00:00Z",
        )
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"][5:])
            == hashlib.sha1(html.encode()).digest()
        )
        assert block.split(b"\r\n\r\n", 1)[1] == (
            b"" if page_id < 50 else html.encode()
        )
        assert fields.get("WARC-Refers-To") == (
            by_page_id[page_id + 150][0]["WARC-Record-ID"] if page_id < 50 else None
        )


def test_index_locates_records_in_independent_frames(archive):
    path, _, index_df = archive
    entries = index_df.collect()
    assert (
        len({entry.bundle for entry in entries}) > 3
        and max(entry.frame for entry in entries) > 3
    )
    for entry in entries:
        with Path(path, "bundles", entry.bundle).open("rb") as source:
            record = SeekableReader(source).frame(entry.frame)[entry.offset :][
                : entry.length
            ]
        assert (
            record.startswith(b"WARC/1.1")
            and f"WARC-Record-ID: {entry.record_id}".encode() in record
        )


def test_fetches_records_by_id_and_ignores_orphaned_bundles(spark, archive):
    path, pages, _ = archive
    Path(path, "bundles", "left-by-a-lost-task").write_bytes(b"half a frame")
    requested_df = read_archive(spark, str(path)).filter("page_id IN (60, 199)")
    fetched = read_archive(spark, str(path), requested_df.union(requested_df)).collect()
    assert sorted((row.page_id, row.url, row.payload.decode()) for row in fetched) == [
        pages[60],
        pages[199],
    ]


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(create_documents_df(spark, [], PAGE_SCHEMA), str(archive[0]))


@pytest.mark.parametrize(
    ("given", "opened"), [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs"), ("gs", "gs")]
)
def test_bundle_uri_uses_arrow_compatible_scheme(monkeypatch, given, opened):
    # The URI is a placeholder; no connection is made.
    monkeypatch.setattr(
        warc, "Location", lambda spark, path: SimpleNamespace(uri=lambda: path)
    )
    assert (
        warc._resolve_bundle_folder(None, f"{given}://example/crawl")
        == f"{opened}://example/crawl/bundles"
    )


def test_corruption_is_isolated_to_one_frame():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=10)
    assert [writer.append(record) for record in (b"abcd", b"efg", b"x" * 30, b"h")] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(sink.getvalue().replace(b"abcd", b"abce")))
    assert (len(reader), reader.frame(2), reader.frame(1)) == (3, b"h", b"x" * 30)
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(io.BytesIO(sink.getvalue()[:-1]))
