"""Test that large change sets shuffle only stored rows near the changed keys and give the same tables as small ones."""

from barloom import warehouse
from barloom.functions.frames import create_literal_df
from barloom.plans import features, features_sql
from barloom.sources import journal
from barloom.sources.journal import KeyedTable
from tests.compare import assert_matches_sql, assert_same_rows


def count_shuffled_rows(plan):
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_unaffected_rows_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FEW_KEYS", 0)
    session = spark.newSession()
    schema = "name int, day int, value int"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(
        session,
        f"{tmp_path}/t",
        schema,
        ["name", "day"],
        partition="day DIV 10",
        changes_by="name",
    )
    rows = [(name, day, 0) for name in range(50) for day in range(20)]
    table.replace(create_literal_df(session, rows, schema))
    changes_df = create_literal_df(session, [(0, 0, None), (0, 1, 7)], schema)
    table.upsert(changes_df, delete_where="value IS NULL")

    for result_df, expected in [
        (table.read(), [(0, 1, 7), *rows[2:]]),
        (table.read_keys(changes_df), [(0, 1, 7)]),
    ]:
        assert_same_rows(result_df, expected)
        assert (
            0 < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan()) < 50
        )


def test_large_table_refresh_matches_full_rebuild(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(journal, "FEW_KEYS", 0)
    monkeypatch.setattr(journal, "SLOTS", 101)
    monkeypatch.setattr(warehouse, "MIN_ROWS_PER_FILE", 0)
    assert_matches_sql(
        features.refresh_feature_table(spark, odd_dir),
        features_sql.REFRESHED_FEATURES,
        odd_dir,
    )
