"""Test parsing of raw CSV files and JSON requests. All files and request bodies, including malformed ones, are synthetic."""

import contextlib
import csv
import datetime
import io
import json
import math
import random

import pytest

from barloom.functions.frames import create_literal_df
from barloom.plans import end_to_end, ingest, serving
from barloom.plans.inputs_sql import FEATURES, VALUE_COLUMNS
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.raw_files import LandingFolder, LandingTable, open_raw_files
from barloom.sources.requests import parse_requests
from barloom.sources.tables import SCHEMAS, read_table
from tests import odd_tables
from tests.compare import assert_same_rows

DAY = datetime.date(2023, 1, 2)
VALUE_HEADERS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")


def write_files(folder, files):
    for file_id, (kind, content) in enumerate(files):
        (folder / kind).mkdir(parents=True, exist_ok=True)
        (folder / kind / f"delivery [{file_id}] 100%.csv").write_bytes(content.encode())
    return str(folder)


@pytest.fixture(params=["table", "small files", "large files"])
def landing(request, spark, tmp_path):
    def create_source(kind, *contents):
        if request.param != "table":
            folder = write_files(tmp_path, [(kind, content) for content in contents])
            return (
                LandingFolder(spark, folder, 0)
                if request.param == "large files"
                else open_raw_files(spark, folder)
            )
        rows = [
            (file_id, kind, None, content) for file_id, content in enumerate(contents)
        ]
        return LandingTable(create_literal_df(spark, rows, SCHEMAS["csv_files"]))

    return create_source


def test_resolves_columns_by_header_name_per_file(landing):
    source = landing(
        "bars",
        "Date,Symbol,Close,Volume\n2023-01-02,NA,1.5,10\n\n2023-01-02, A ,2\n2023-01-02,B,NA,null",
        '\ufeff"Volume","Note","Symbol","close"\r\n"7","a,""b""\r\nc","","9",surplus\r\n',
        "Date,Symbol,Close\n",
    )
    expected = [
        ("NA", DAY, 1.5, 10.0),
        (" A ", DAY, 2.0, None),
        (None, None, None, 7.0),
    ]
    assert_same_rows(
        source.bars().select("symbol", "date", "close", "volume"), expected
    )
    other_cells = [row.other_cells for row in source.bars().orderBy("symbol").collect()]
    assert other_cells == [{"Note": 'a,"b"\r\nc', "close": "9"}, {}, {}]


def test_handles_mixed_line_endings_around_multiline_records(landing):
    def build_lines(count, line_ending):
        return "".join(f"A,{volume},{line_ending}" for volume in range(count))

    header = "Symbol,Volume,Note\r\n"
    multiline_record = 'B,7,"x\r\ny"\r\n'
    mixed_content = (
        header + build_lines(1000, "\r\n") + multiline_record + build_lines(500, "\n")
    )
    source = landing(
        "bars", mixed_content, header + multiline_record + build_lines(1000, "\n")
    )
    expected = [
        ("A", float(volume)) for count in (1000, 500, 1000) for volume in range(count)
    ] + [("B", 7.0)] * 2
    assert_same_rows(source.bars().select("symbol", "volume"), expected)


def test_preserves_quoted_crlf(landing):
    companies_df = landing("companies", 'Symbol,Shortname\nA,"x\r\ny"\n').companies()
    assert_same_rows(companies_df.select("shortname"), [("x\r\ny",)])


def test_keeps_whitespace_only_record(landing):
    index_df = landing("index", "\r\n\nDate,S&P500\n   \n2023-01-02,1\r").index()
    assert_same_rows(index_df.drop("file_id"), [(None, None), (DAY, 1.0)])


def test_whole_file_and_split_reads_match_on_random_input(spark, tmp_path):
    """Include malformed files: stray and unclosed quotes, lone carriage returns and mid-file byte order marks."""
    rng = random.Random(0)
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    tokens = [
        "a",
        "é",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ',"',
        '",',
        " ",
        "﻿",
    ]
    headers = ["a,b,c\n", '﻿"b",a\r\n', '\n"c\n",a,b\n', ""]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(200)))
        for _ in range(25)
    ]
    folder = write_files(tmp_path, [("bars", content) for content in contents])
    whole_file_df, split_df = (
        LandingFolder(session, folder, small_file_bytes)
        .cells("bars", ["a", "b", "c"])
        .selectExpr("to_json(struct(*))")
        for session, small_file_bytes in ((spark, 10_000), (split_session, 0))
    )
    assert whole_file_df.count() > 200
    assert_same_rows(split_df, whole_file_df)


def test_parses_only_valid_dates_and_finite_decimals(landing):
    valid_numbers = {" 1e3 ": 1000.0, "-.5": -0.5, "+2.": 2.0}
    invalid_numbers = ['"1,000"', "1f", "0x10", "NaN", "Infinity", "1e999", "1 2", "١"]
    invalid_dates = [
        "2023-02-30",
        "2023-1-2",
        "2023-01-02 ",
        "2023-01-02T00:00",
        "0000-01-01",
        "2023",
        "NA",
        "",
    ]
    lines = [f"2023-01-02,{text}" for text in valid_numbers] + [
        f"{date},{text}"
        for date, text in zip(invalid_dates, invalid_numbers, strict=True)
    ]
    index_df = (
        landing("index", "\n".join(["Date,S&P500", *lines])).index().drop("file_id")
    )
    assert_same_rows(
        index_df,
        [(DAY, value) for value in valid_numbers.values()]
        + [(None, None)] * len(invalid_numbers),
    )


def test_preserves_long_quoted_field(landing):
    name = 'Zoë "Works",\nLtd. ' * 30_000
    content = 'Shortname,Symbol\n"' + name.replace('"', '""') + '",NA\n'
    companies_df = landing("companies", content).companies()
    assert_same_rows(
        companies_df.select("symbol", "shortname", "sector"), [("NA", name, None)]
    )


def test_landing_folder_matches_landing_table(spark, sample_dir, tmp_path):
    folder = write_files(
        tmp_path,
        read_table(spark, sample_dir, "csv_files").select("kind", "content").collect(),
    )
    loaders = (
        ingest.load_bar_files,
        ingest.load_index_files,
        ingest.load_company_files,
    )
    for job in (*loaders, end_to_end.features_from_files):
        assert_same_rows(
            job(spark, folder).drop("file_id"), job(spark, sample_dir).drop("file_id")
        )


@pytest.mark.parametrize("symbol", ["A", '"A\nB"'], ids=["plain", "quoted line breaks"])
def test_large_file_is_split_across_partitions(spark, tmp_path, symbol):
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    split_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = "Volume,Symbol\n" + "".join(
        f"{volume},{symbol}\n" for volume in range(5000)
    )
    bars_df = LandingFolder(
        split_session, write_files(tmp_path, [("bars", content)]), small_file_bytes=4096
    ).bars()
    assert bars_df.selectExpr("spark_partition_id() AS task").distinct().count() > 4
    assert bars_df.selectExpr("count(*)", "sum(volume)").first() == (
        5000,
        sum(range(5000)),
    )


def test_large_file_in_landing_table_is_repartitioned(spark):
    def build_file_row(file_id, num_records):
        return (
            file_id,
            "bars",
            None,
            "Volume,Symbol\n"
            + "".join(f"{i},{i * 7919:032x}\n" for i in range(num_records)),
        )

    files_df = create_literal_df(
        spark, [build_file_row(0, 150_000), build_file_row(1, 10)], SCHEMAS["csv_files"]
    )
    bars_df = LandingTable(
        files_df.repartition(spark.sparkContext.defaultParallelism)
    ).bars()
    partition_counts = (
        bars_df.selectExpr("file_id", "spark_partition_id() AS task")
        .groupBy("file_id", "task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 150_010
    assert max(row["count"] for row in partition_counts) < 150_000


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_raw_files(spark, str(tmp_path))


def test_input_files_can_be_specified_by_path_or_glob(spark, tmp_path):
    (tmp_path / "stocks-1.csv").write_text(
        "Date,Symbol,Close\n2023-01-02,A,1\n2023-01-02,A,2\n"
    )
    (tmp_path / "stocks-2.csv").write_text("Symbol,Volume\nB,5\nB,\n")
    (tmp_path / "index [1].csv").write_text("Date,S&P500\n2023-01-02,\n")
    paths = {
        "bars": "stocks-*.csv",
        "index": f"{tmp_path}/index [1].csv",
        "companies": "firms-*.csv",
    }
    report_df = ingest.ingest_named_files(
        spark, tmp_path, settings=DEFAULT_SETTINGS.updated(input=paths)
    )
    expected = [
        ("bars", 3, 2, DAY, DAY, 1, 16),
        ("index", 1, 0, DAY, DAY, 0, 1),
        ("companies", 0, 0, None, None, 0, 0),
    ]
    assert_same_rows(report_df, expected)

    missing_file_settings = DEFAULT_SETTINGS.updated(
        input=paths | {"companies": "firms.csv"}
    )
    with pytest.raises(FileNotFoundError, match="input.companies"):
        end_to_end.end_to_end_run(
            spark, tmp_path, output_dir=tmp_path / "out", settings=missing_file_settings
        )
    assert not (tmp_path / "out").exists()


def test_extra_column_can_be_used_as_feature(spark, tmp_path):
    lines = [
        f"{DAY + datetime.timedelta(i)},A,{'9,' * 4}{9 + i % 3},5,{i if i != 55 else ''}"
        for i in range(70)
    ]
    header = "Date,Symbol,Open,High,Low,Close,Adj Close,Volume,P/E x.1"
    folder = write_files(tmp_path, [("bars", "\n".join([header, *lines]))])
    settings = DEFAULT_SETTINGS.updated(features={"extra_columns": ["P/E x.1"]})
    features_df = end_to_end.features_from_files(
        spark, folder, output_dir=tmp_path / "out", settings=settings
    )
    assert sorted(row["P/E x.1"] for row in features_df.collect()) == [
        i for i in range(49, 65) if i != 55
    ]

    odd_tables.write_parquet_file(
        tmp_path / "out/tables/model_terms.parquet",
        "model_terms",
        [(1, 0, "P/E x.1", 0.01)],
    )
    signal = serving.latest_signals(
        spark, tmp_path / "out/tables", settings=settings
    ).first()
    assert signal.probability == pytest.approx(1 / (1 + math.exp(-0.69)))


def test_reject_reason_is_first_validation_error(spark):
    bar = {
        "symbol": "A",
        "open": 1,
        "high": 2,
        "low": 0.5,
        "close": " 1e0 ",
        "adj_close": -1,
        "volume": 0,
    }
    valid_body = json.dumps(bar)
    expected_reasons = {
        valid_body: None,
        json.dumps(bar | {"symbol": "", "rsi_14": None, "other": {"open": "x"}}): None,
        '{"open": "x", ' + valid_body[1:]: None,
        valid_body[:-1] + ', "open": "x"}': "open",
        json.dumps(bar | {"symbol": 7, "open": None}): "symbol",
        valid_body.replace('"A"', "1e999"): "symbol",
        valid_body.replace("high", "High"): "high",
        valid_body.replace("0.5", "1e999"): "low",
        json.dumps(bar | {"volume": True, "rsi_14": "x"}): "volume",
        json.dumps(bar | {"rsi_14": "NaN"}): "rsi_14",
        json.dumps(bar | {"rsi_14": "1\n"}): "rsi_14",
        json.dumps(bar | {"rsi_14": [1]}): "rsi_14",
        "{}": "symbol",
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "null",
                "7",
                valid_body[:-1],
                f"[{valid_body}]",
                f"{valid_body} x",
                f"{valid_body}]",
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            [
                f"{valid_body},{valid_body}",
                f"{valid_body},{valid_body}]",
                valid_body.replace('"', "'"),
                valid_body[:-1] + ",}",
            ],
            "bad_json",
        ),
        valid_body.replace("0.5", "NaN"): "bad_json",
        valid_body.replace("0.5", "00.5"): "bad_json",
    }
    requests_df = create_literal_df(
        spark,
        [(i, None, body) for i, body in enumerate(expected_reasons)],
        SCHEMAS["score_requests"],
    )
    assert (
        dict(
            parse_requests(requests_df, ["rsi_14"])
            .select("body", "reject_reason")
            .collect()
        )
        == expected_reasons
    )


def test_body_exceeding_json_parser_limits_is_quarantined(spark):
    def build_fields(scale):
        nesting_depth = int(1000 * scale)
        num_digits = int(1000 * scale)
        key_length = int(50_000 * scale)
        return [
            '"x": ' + "[" * nesting_depth + "]" * nesting_depth,
            '"x": ' + "1" * num_digits,
            f'"{"x" * key_length}": 1',
        ]

    valid_body = json.dumps({"symbol": "A", **dict.fromkeys(VALUE_COLUMNS, 1)})
    rows = [
        (i, None, f"{valid_body[:-1]}, {field}}}")
        for i, field in enumerate(build_fields(0.9) + build_fields(1.1))
    ]
    parsed_df = parse_requests(
        create_literal_df(spark, rows, SCHEMAS["score_requests"]), []
    ).orderBy("request_id")
    assert [row.reject_reason for row in parsed_df.collect()] == [None] * 3 + [
        "bad_json"
    ] * 3


def parse_finite_float(value):
    if (
        isinstance(value, bool)
        or not isinstance(value, str | int | float)
        or set(str(value)) - set("0123456789+-.eE ")
    ):
        return None
    with contextlib.suppress(ValueError):
        return float(value) if math.isfinite(float(value)) else None


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_file_parsing_matches_csv_module(spark, request, folder):
    def parse_iso_date(text):
        with contextlib.suppress(ValueError):
            return (
                datetime.datetime.strptime(text, "%Y-%m-%d").date()
                if len(text or "") == 10
                else None
            )

    data_dir = request.getfixturevalue(folder)
    expected = []
    for file in (
        read_table(spark, data_dir, "csv_files").filter("kind = 'bars'").collect()
    ):
        for record in csv.DictReader(
            io.StringIO(file.content.removeprefix("\ufeff"), newline="")
        ):
            values = [parse_finite_float(record.get(name)) for name in VALUE_HEADERS]
            if values != [None] * 6:
                expected.append(
                    (
                        file.file_id,
                        record.get("Symbol") or None,
                        parse_iso_date(record.get("Date")),
                        *values,
                    )
                )
    assert_same_rows(ingest.load_bar_files(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_request_parsing_matches_json_module(spark, request, folder):
    def get_reject_reason(body):
        try:
            fields = json.loads(body or "", parse_constant=int)
        except ValueError:
            return "bad_json"
        if not isinstance(fields, dict):
            return "bad_json"
        if not isinstance(fields.get("symbol"), str):
            return "symbol"
        numeric_fields = [
            *VALUE_COLUMNS,
            *(name for name in FEATURES if fields.get(name) is not None),
        ]
        return next(
            (
                name
                for name in numeric_fields
                if parse_finite_float(fields.get(name)) is None
            ),
            None,
        )

    requests_df = read_table(spark, request.getfixturevalue(folder), "score_requests")
    for row in parse_requests(requests_df, FEATURES).collect():
        assert row.reject_reason == get_reject_reason(row.body)
        if row.reject_reason is None:
            payload = json.loads(row.body)
            assert row.symbol == payload["symbol"]
            assert all(
                row[name] == parse_finite_float(payload.get(name))
                for name in (*VALUE_COLUMNS, *FEATURES)
            )
