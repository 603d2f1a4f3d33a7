"""Integrity audits, quarantine, erasure and defaults: expected-result SQL and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from compare import assert_same
from parley.operators import integrity as C
from parley.operators import integrity_sql as Q
from parley.plans import jobs
from parley.schema import CHAT_TABLES
from parley.sources.tables import SchemaMismatch, Tables, read_table

CASES = [
    ("audit_columns", Q.AUDIT_COLUMNS),
    ("audit_unique_keys", Q.AUDIT_UNIQUE_KEYS),
    ("audit_foreign_keys", Q.AUDIT_FOREIGN_KEYS),
    ("integrity_audit", Q.INTEGRITY_AUDIT),
    ("delete_users", Q.DELETE_USERS),
    ("delete_channels", Q.DELETE_CHANNELS),
    ("delete_workspaces", Q.DELETE_WORKSPACES),
    ("read_tables_job", Q.READ_TABLES),
    ("write_tables_job", Q.WRITE_TABLES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_quarantine_keeps_every_row(spark):
    t = Tables(spark, data_dir("odd"))
    clean, quarantine = C.quarantine_invalid_rows(t)
    q = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    for table in CHAT_TABLES:
        assert clean[table].count() + q.get(table, 0) == t[table].count(), table
    # every clean table is free of findings
    ct = Tables(spark, None, clean)
    assert C.audit_columns(ct).count() == 0
    assert C.audit_unique_keys(ct).count() == 0
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert {"duplicate_row", "null"} <= reasons


def test_deletes_leave_no_orphans(spark):
    t = Tables(spark, data_dir("odd"))
    before = C.audit_foreign_keys(t).select("table_name", "column_name", "row_key").distinct()
    ws = t.workspaces.limit(3).select("workspace_id")
    nxt, report = C.delete_workspaces(t, ws)
    after = C.audit_foreign_keys(nxt).select("table_name", "column_name", "row_key").distinct()
    assert after.subtract(before).count() == 0
    assert report.where("outcome = 'deleted'").count() == 3


def test_delete_users_refuses_blockers_and_nulls_senders(spark):
    t = Tables(spark, data_dir("odd"))
    creators = t.workspaces.select(F.col("creator_id").alias("user_id")).distinct()
    loners = (t.users.select("user_id")
              .join(creators, "user_id", "left_anti")
              .join(t.channels.select(F.col("creator_id").alias("user_id")), "user_id", "left_anti")
              .join(t.workspace_invitations.select(F.col("inviter_id").alias("user_id")), "user_id", "left_anti")
              .join(t.channel_invitations.select(F.col("inviter_id").alias("user_id")), "user_id", "left_anti")
              .join(t.channel_invitations.select(F.col("invitee_id").alias("user_id")), "user_id", "left_anti"))
    targets = creators.limit(2).unionByName(loners.limit(2))
    nxt, report, refused = C.delete_users(t, targets)
    outcomes = {r["user_id"]: r["outcome"] for r in report.collect()}
    assert sorted(outcomes.values()) == ["deleted", "deleted", "refused", "refused"]
    assert {r["blocking_rule"] for r in refused.collect()} == {"workspace_creator"}
    gone = [u for u, o in outcomes.items() if o == "deleted"]
    assert nxt.users.where(F.col("user_id").isin(gone)).count() == 0
    assert nxt.messages.where(F.col("sender_id").isin(gone)).count() == 0
    assert nxt.messages.count() == t.messages.count()


def test_apply_defaults_fills_only_omitted_columns(spark):
    rows = spark.createDataFrame(
        [("c1", "u1", "u2"), ("c1", "u1", "u2"), ("c2", None, "u3")],
        "channel_id string, inviter_id string, invitee_id string")
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    out = C.apply_defaults("channel_invitations", rows, as_of).collect()
    assert len(out) == 3
    assert len({r["invitation_id"] for r in out}) == 3
    assert all(r["status"] == "pending" for r in out)
    assert all(r["expiry_at"] - r["created_at"] == dt.timedelta(days=7) for r in out)
    assert [r["inviter_id"] for r in out].count(None) == 1


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    # A made-up users file with a deliberately mistyped column.
    spark.createDataFrame([("a", 1)], "user_id string, email int").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch, match="users"):
        read_table(spark, str(tmp_path), "users")


def test_write_tables_refuses_its_own_source(spark, tmp_path):
    from parley.sources.tables import write_tables
    src = Tables(spark, data_dir("odd"))
    write_tables(src, str(tmp_path / "copy"), names=("workspaces",))
    copy = Tables(spark, str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="refusing"):
        write_tables(copy, str(tmp_path / "copy"), names=("workspaces",))
    counts = write_tables(src, str(tmp_path / "copy"), mode="append", names=("workspaces",)).collect()
    assert counts[0]["rows_written"] == src.workspaces.count()
    assert Tables(spark, str(tmp_path / "copy")).workspaces.count() == 2 * src.workspaces.count()


def test_sound_rows_are_not_shuffled_to_find_the_others(spark):
    clean = C.clean_rows(C.classify_rows(Tables(spark, data_dir("odd"))))
    assert "Exchange hashpartitioning" not in clean["messages"]._jdf.queryExecution().toString()


def test_deletions_leave_messages_where_they_are(spark):
    t = Tables(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # far below the tables, above the deletions
    try:
        nxt, _ = C.delete_channels(t, t.write_requests.where("kind = 'delete_channel'").selectExpr("target_id AS channel_id"))
        nxt, _, _ = C.delete_users(nxt, t.write_requests.where("kind = 'delete_user'").selectExpr("target_id AS user_id"))
        assert "Exchange hashpartitioning" not in nxt.messages._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
