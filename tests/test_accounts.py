"""Merged accounts leave no trace and lose nothing."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from parley.operators.accounts import duplicate_accounts, merge_accounts
from parley.schema import CHAT_TABLES, FOREIGN_KEYS, SCHEMAS, empty
from parley.sources.tables import Tables


def test_nothing_names_a_merged_account_and_a_second_run_merges_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    # Every tenth account or so gets the address of some others in another spelling, made up for the test.
    shared = F.concat(F.lit(" Team"), F.abs(F.hash("user_id")) % 20, F.lit("@X.test"))
    t = t.replace(users=t.users.withColumn("email", F.when(F.hash("username") % 10 == 0, F.when(
        F.hash("username") % 20 == 0, F.lower(shared)).otherwise(shared)).otherwise(F.col("email"))))
    duplicates = duplicate_accounts(t.users).cache()
    merged = duplicates.where("user_id <> kept_user_id").select("user_id").cache()
    after = merge_accounts(t, duplicates)
    assert merged.count() > 0
    assert after.users.count() == t.users.count() - merged.count()
    assert duplicate_accounts(after.users).isEmpty()
    for table, column, parent, _, _ in FOREIGN_KEYS:
        if parent == "users":
            assert after[table].join(merged, after[table][column] == merged["user_id"]).isEmpty(), (table, column)
    for table in ("workspaces", "channels", "workspace_invitations", "channel_invitations", "messages"):
        assert after[table].count() == t[table].count()
        assert after[table].columns == t[table].columns


def test_memberships_and_profiles_that_fall_together(spark):
    def at(day):
        return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)

    def table(name, *rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    frames = {name: empty(spark, name) for name in CHAT_TABLES}
    frames["users"] = table("users", *[(u, e, u, "-", at(d), at(d)) for u, e, d in [
        ("old", "Anna@x.test", 1), ("mid", "anna@x.test ", 2), ("new", "anna@X.test", 3), ("bob", "bob@x.test", 1),
        ("blank1", " ", 1), ("blank2", "", 1)]])
    frames["profiles"] = table("profiles", ("new", "N", "bio", None, at(4)), ("mid", "M", None, None, at(5)),
                               ("bob", "B", None, None, at(5)))
    frames["workspace_memberships"] = table(
        "workspace_memberships", ("w", "old", "member", at(6)), ("w", "new", "administrator", at(7)),
        ("w", "mid", "member", at(5)), ("v", "mid", "member", at(8)), ("w", "bob", "member", at(5)))
    frames["channel_memberships"] = table("channel_memberships", ("c", "new", at(3)), ("c", "mid", at(2)))
    t = Tables(spark, None, frames)
    after = merge_accounts(t, duplicate_accounts(t.users))
    assert {r["user_id"] for r in after.users.collect()} == {"old", "bob", "blank1", "blank2"}
    assert {(r["user_id"], r["nickname"], r["bio"]) for r in after.profiles.collect()} == {("old", "M", None), ("bob", "B", None)}
    seats = after.workspace_memberships.selectExpr("workspace_id", "user_id", "role", "day(joined_at)")
    assert sorted(map(tuple, seats.collect())) == [
        ("v", "old", "member", 8), ("w", "bob", "member", 5), ("w", "old", "administrator", 5)]
    assert [tuple(r) for r in after.channel_memberships.selectExpr("user_id", "day(joined_at)").collect()] == [("old", 2)]
