import corpus_pipeline
from barloom.llm.frames import materialize
from barloom.llm.packing import assemble_sequences
from barloom.llm.sharding import assign_shards, write_shards
from tests.llm import corpora

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_corpus_df(spark, rows):
    docs = corpora.create_documents_df(
        spark,
        [(*row, "en", None, row[1] and len(row[1]) or None) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return corpora.with_conflicting_columns(docs).withColumns(
        {name: docs.lang for name in ("kept", "spans", "n_lines")}
    )


def test_each_stage_removes_only_its_injected_defects(spark):
    clean_texts = {doc_id: corpora.prose(doc_id, 200) for doc_id in range(60)}
    clean_texts[0] += "\nall rights reserved"
    unique_text = corpora.prose("own", 100)
    duplicate_passage = clean_texts[2][100:500]
    defective_texts = {
        100: "far too short",
        101: corpora.prose("spam", 100).replace(" ", " ### "),
        102: corpora.prose("line", 100) + "\nall rights reserved",
        103: clean_texts[1] + " and more",
        104: f"{unique_text}({duplicate_passage})",
    }
    changes_per_stage = [
        {100: None, 101: None},
        {102: corpora.prose("line", 100)},
        {103: None},
        {104: f"{unique_text}()"},
    ]

    expected = clean_texts | defective_texts
    docs = create_corpus_df(spark, expected.items())
    for (name, run_stage), changes in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], changes_per_stage, strict=True
    ):
        result = materialize(run_stage(spark, docs, ""), name)
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert result.dtypes == docs.dtypes
        assert sorted(
            map(tuple, result.select("doc_id", "text", "n_chars", "kept").collect())
        ) == [(doc_id, text, len(text), "en") for doc_id, text in expected.items()]
        docs = result
    corpora.assert_conflicting_columns_preserved(docs)
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs, "").collect()
    } == set(expected)


def test_handles_edge_case_documents_end_to_end(spark, tmp_path):
    data_dir = corpora.store(
        create_corpus_df(spark, corpora.make_edge_case_documents() * 2),
        tmp_path,
        "documents",
    )
    first_pieces = corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()
    assert sorted((piece.doc_id for piece in first_pieces), key=str) == [
        4,
        5,
        5,
        7,
        None,
    ]


def test_output_can_be_assembled_and_sharded(spark, tiny_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, tiny_dir)
    write_shards(
        assign_shards(assemble_sequences(pieces), shards=4, order=["sequence_id"]),
        f"{tmp_path}/shards",
    )
    shard_stats = spark.read.parquet(f"{tmp_path}/shards").selectExpr(
        "sum(n_tokens)", "collect_set(length(ids))"
    )
    assert shard_stats.first() == (
        pieces.selectExpr("sum(length)").first()[0],
        [4 * 2048],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, corpora.store(create_corpus_df(spark, []), tmp_path, "documents")
        ).collect()
        == []
    )
