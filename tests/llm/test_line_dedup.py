import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.line_dedup import drop_repeated_lines
from tests.llm import corpora


def test_sample_documents_match_sql(spark, sample_dir):
    result = queries.dedup_lines(spark, sample_dir)
    corpora.assert_matches_sql(
        result, queries_sql.REMAINING_LINES_SQL, sample_dir, "documents"
    )


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_documents_match_sql(spark, tmp_path, rows):
    data_dir = corpora.store(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows)),
        tmp_path,
        "documents",
    )
    corpora.assert_matches_sql(
        queries.dedup_lines(spark, data_dir),
        queries_sql.REMAINING_LINES_SQL,
        data_dir,
        "documents",
    )


def test_removes_duplicate_lines_after_normalization(spark):
    rows = [
        (1, "Accept all\nAccept all\nnine char\nÉcole du Nord\n🙂🙂🙂🙂🙂"),
        (2, "\f ACCEPT ALL\v\r\nnine char\nécole du nord\nÉCOLE DU NORD\n🙂🙂🙂🙂🙂\n"),
        (3, "accept all"),
        (4, " accept all"),
        (5, None),
    ]
    assert sorted(
        map(
            tuple,
            drop_repeated_lines(corpora.create_documents_df(spark, rows)).collect(),
        )
    ) == [
        (*rows[0], 5, 0),
        (2, "nine char\nécole du nord\n🙂🙂🙂🙂🙂\n", 6, 2),
        (3, "", 1, 1),
        (*rows[3], 1, 0),
        (5, "", 1, 0),
    ]


def test_min_docs_counts_distinct_documents_not_lines(spark):
    rows = [
        (1, "twice\ntwice\nthrice"),
        (1, "twice"),
        (2, "thrice\ntwice"),
        (3, "thrice"),
    ]
    deduped_df = drop_repeated_lines(
        corpora.create_documents_df(spark, rows),
        min_docs=3,
        min_chars=1,
        keep_first=False,
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "twice"),
        (1, "twice\ntwice"),
        (2, "twice"),
        (3, ""),
    ]


def test_preserves_extra_columns(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a long line"), (2, "a long line")])
    )
    corpora.assert_conflicting_columns_preserved(drop_repeated_lines(docs))
