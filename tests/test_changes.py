"""Snapshot comparison, and sidebars that follow deletions."""

import shutil

import pytest

from compare import rows_of_df
from conftest import data_dir
from parley.operators import changes as C
from parley.operators.integrity import delete_channels
from parley.schema import CHAT_TABLES, SCHEMAS
from parley.session import scratch_dir
from parley.sources.tables import Tables, write_tables
from parley.streaming import feeds as L


@pytest.fixture(scope="module")
def snapshots(spark):
    earlier = Tables(spark, data_dir("odd"))
    later, _ = delete_channels(earlier, earlier.channels.where("type = 'private'").limit(5))
    users = later.users.withColumn("username", later.users["username"]).where("user_id NOT LIKE 'a%'")
    return earlier, later.replace(
        users=users, workspaces=later.workspaces.selectExpr(
            "workspace_id", "upper(name) AS name", "coalesce(description, repeat('x', 500)) AS description", "creator_id", "created_at"))


def test_changes_equal_a_comparison_of_rows(spark, snapshots):
    earlier, later = snapshots
    got = {(r.table_name, r.row_key): (r.change, r.changed_columns)
           for r in C.write_changes(earlier, later, scratch_dir(spark, "changes")).collect()}
    want = {}
    for name in CHAT_TABLES:
        keys = C.PRIMARY_KEYS[name]
        before, after = ({"/".join(r[k] for k in keys): r.asDict() for r in t[name].collect()} for t in snapshots)
        for key in before.keys() | after.keys():
            if key not in after:
                want[name, key] = ("deleted", None)
            elif key not in before:
                want[name, key] = ("added", None)
            elif before[key] != after[key]:
                want[name, key] = ("changed", [c for c in before[key] if before[key][c] != after[key][c]])
    assert got == want and {c for c, _ in want.values()} == {"deleted", "changed"}


def test_changes_lead_from_one_snapshot_to_the_other(spark, snapshots):
    for earlier, later in (snapshots, snapshots[::-1]):
        out = scratch_dir(spark, "changes")
        C.write_changes(earlier, later, out)
        after = C.apply_changes(earlier, out)
        for name in ("users", "channels", "messages", "workspaces"):
            assert rows_of_df(after[name].distinct()) == rows_of_df(later[name].select(SCHEMAS[name].fieldNames()).distinct())
    assert C.table_changes(earlier.messages, earlier.messages, "messages").count() == 0


def test_deleted_channels_leave_the_sidebars(spark, tmp_path):
    root, removals = str(tmp_path / "tables"), str(tmp_path / "removals")
    before = Tables(spark, data_dir("odd"))
    write_tables(before, root)
    L.write_sidebar_removals(before, before, removals)

    def sidebars():
        L.live_sidebar(spark, root, str(tmp_path / "out"), str(tmp_path / "checkpoint"), removals=removals)
        return L.latest_sidebars(spark, str(tmp_path / "out"))

    shown = [r.item_id for r in sidebars().where("section = 'channel'").select("item_id", "user_id").distinct()
             .orderBy("user_id", "item_id").collect()]
    gone = {shown[0], shown[-1]}  # a public and a private channel
    after, _ = delete_channels(before, before.channels.where(before.channels["channel_id"].isin(*gone)))
    write_tables(after, str(tmp_path / "next"))
    L.write_sidebar_removals(before, after, removals)
    for name in ("channels", "channel_memberships", "channel_invitations"):
        shutil.rmtree(f"{root}/{name}.parquet")
        shutil.copytree(tmp_path / "next" / f"{name}.parquet", f"{root}/{name}.parquet")
    spark.catalog.clearCache()
    left = {r.item_id for r in sidebars().where("section IN ('channel', 'invitation')").select("item_id").collect()}
    assert left and not gone & left
