"""Queries that apply each operator to a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, project
from barloom.llm import (
    bpe,
    html_extraction,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    search,
    sharding,
    tokens,
    warc,
)
from barloom.llm.frames import TEXT, materialize
from barloom.operators.groups import salted_join
from barloom.sources.storage import create_scratch_dir
from barloom.sources.tables import get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table with all its stored columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and report the payload that each record resolves to."""
    path = archive_dir or create_scratch_dir(spark, "archive")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), path)
    summary_exprs = {
        "response": "coalesce(refers_to_record, record_id)",
        "payload_bytes": "cast(length(payload) AS bigint)",
        "payload_digest": "sha1(payload)",
    }
    records = materialize(
        project(
            warc.read_archive(spark, path), ["page_id", "record_type"], summary_exprs
        ),
        "records",
    )
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved = salted_join(
        records.select("page_id", "record_type", "response"),
        responses.distinct(),
        ["response"],
        "page_id",
    )
    return project(
        resolved,
        ["page_id", "payload_bytes", "payload_digest", "record_type"],
        {"refers_to": "IF(record_type = 'revisit', original, NULL)"},
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token sequences, with a checksum of its token ids."""
    encoded = tokens.tokenize(
        docs, tokens.resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    pieces = extend(packing.split_into_pieces(encoded), {"ids_crc32": "crc32(ids)"})
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] if with_ids else []
    packed = packing.pack_pieces(pieces.select(*metadata_cols, *payload_cols))
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of the ids and the decoded text."""
    path = tokens.resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    summary_exprs = {
        "n_tokens": f"length(ids) DIV {tokens.ID_BYTES}",
        "ids_sha256": "sha2(ids, 256)",
        "decoded_sha256": "sha2(text, 256)",
    }
    return project(
        bpe.round_trip(read_corpus(spark, data_dir), path), ["doc_id"], summary_exprs
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards with equal row counts. A document's size includes one separator byte."""
    summary_exprs = {
        "size": f"octet_length({TEXT}) + 1L",
        "text_crc32": f"crc32({TEXT})",
    }
    doc_sizes = materialize(
        project(read_corpus(spark, data_dir), ["doc_id"], summary_exprs), "sizes"
    )
    return sharding.assign_shards(doc_sizes).selectExpr(
        *doc_sizes.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in earlier documents, and report line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(read_corpus(spark, data_dir))
    return project(
        cleaned, ["doc_id", "n_lines", "n_dropped"], {"kept_sha256": "sha2(text, 256)"}
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    vectors = search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return search.top_k(search.build_index(vectors), vectors.filter("vec_id % 20 = 0"))


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-byte substrings that occur in earlier documents, and report byte counts and a digest of the remainder."""
    summary_exprs = {
        "n_bytes": f"bigint(octet_length({TEXT}))",
        "n_removed": f"bigint(octet_length({TEXT}) - length(kept))",
        "n_spans": "bigint(size(spans))",
        "kept_sha256": "sha2(kept, 256)",
    }
    return project(
        passage_dedup.drop_repeated_passages(read_corpus(spark, data_dir)),
        ["doc_id"],
        summary_exprs,
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = html_extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return project(
        extracted, ["page_id", "url", "text"], {"n_chars": "bigint(char_length(text))"}
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return near_dedup.find_near_duplicate_clusters(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, and whether it passes the base rules and its language and source's outlier check."""
    return quality.score_quality(read_corpus(spark, data_dir))
