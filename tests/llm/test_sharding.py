import zlib
from statistics import correlation

import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm import corpora


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 10_001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=-3)
    permuted_df = spark.range(size).selectExpr(
        "id", f"{permutation.forward('id')} AS position"
    )
    rows = permuted_df.selectExpr(
        "*", f"{permutation.backward('position')} AS back"
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_does_not_overflow_at_a_trillion_rows(spark):
    size = 10**12 + 1
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 500, size).selectExpr(
        "id", f"{permutation.forward('id')} AS position"
    )
    assert (
        permuted_df.filter(
            f"position < {size} AND {permutation.backward('position')} = id"
        ).count()
        == 500
    )


def test_shuffle_depends_on_seed_not_partitioning(spark):
    docs = spark.range(0, 6000, 3).withColumnRenamed("id", "doc_id")
    rows = sorted(assign_shards(docs).collect())
    assert [row.row_number for row in rows] == list(range(2000))
    assert (
        abs(correlation([row.row_number for row in rows], [row.slot for row in rows]))
        < 0.1
    )
    assert rows == sorted(assign_shards(docs.repartition(5)).collect())
    assert len(set(rows) & set(assign_shards(docs, seed=1).collect())) < 10


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_documents() * 3, []], ids=["odd", "empty"]
)
def test_assigns_each_row_a_unique_slot(spark, tmp_path, rows):
    data_dir = corpora.store(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows)),
        tmp_path,
        "documents",
    )
    sharded_rows = queries.shard_documents(spark, data_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in encoded
    ]
    assert_same_rows((row[:4] for row in sharded_rows), expected)
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(i, 16) for i in range(len(rows))
    ]


def test_preserves_extra_columns(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    corpora.assert_conflicting_columns_preserved(assign_shards(docs))


def test_written_shards_are_sorted_by_slot(spark, sample_dir, tmp_path):
    write_shards(
        assign_shards(queries.read_corpus(spark, sample_dir), shards=4),
        str(tmp_path / "shards"),
    )
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
