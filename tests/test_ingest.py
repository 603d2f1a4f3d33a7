"""Bulk writes equal a one-at-a-time replay of the same requests."""

import pytest

import serial_model as S
from conftest import data_dir
from parley.operators import ingest as W
from parley.plans import jobs
from parley.sources.tables import Tables

CASES = [
    ("post_messages", S.post_messages),
    ("create_workspaces", S.create_workspaces),
    ("invite_to_workspaces", S.invite_to_workspaces),
    ("accept_workspace_invitations", S.accept_workspace_invitations),
    ("create_channels", S.create_channels),
    ("create_public_channels_script", lambda w, b: S.create_channels(w, b, normalize=False)),
    ("invite_to_channels", S.invite_to_channels),
    ("accept_channel_invitations", S.accept_channel_invitations),
    ("get_or_create_direct_channels", S.get_or_create_direct_channels),
    ("register_users", S.register_users),
]


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,model", CASES, ids=[c[0] for c in CASES])
def test_batch_equals_serial_replay(spark, scale, name, model):
    root = data_dir(scale)
    got = sorted((_key(r) for r in getattr(jobs, name)(spark, root).collect()))
    want = sorted(_key(r) for r in model(S.World(root), jobs.BATCH_ID))
    diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
    assert len(got) == len(want) and not diff, diff


def _requests(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_register_chain_accepts_first_and_third(spark):
    # Made-up registrations whose keys collide in a chain.
    t = Tables(spark, data_dir("odd"))
    req = _requests(spark, [(1, "a@x", "x", "h", None), (2, "a@x", "y", "h", "nick"), (3, "b@x", "y", "h", None)],
                    "request_id bigint, email string, username string, password_hash string, nickname string")
    res = W.register_users(t, req, jobs.AS_OF)
    got = {r["request_id"]: r["outcome"] for r in res.report.collect()}
    assert got == {1: "accepted", 2: "email_taken", 3: "accepted"}


def test_self_direct_channel_sees_pair_created_earlier(spark):
    t = Tables(spark, data_dir("odd"))
    # two workspace members with no direct channel between them in that workspace
    ws_members = {}
    for r in t.workspace_memberships.join(t.users.select("user_id"), "user_id").collect():
        ws_members.setdefault(r["workspace_id"], []).append(r["user_id"])
    direct = {(r["channel_id"]) for r in t.channels.where("type = 'direct'").collect()}
    in_dm = {r["user_id"] for r in t.channel_memberships.collect() if r["channel_id"] in direct}
    ws, users = next((w, [u for u in us if u not in in_dm]) for w, us in ws_members.items()
                     if len([u for u in us if u not in in_dm]) >= 2)
    a, b = users[:2]
    req = _requests(spark, [(1, ws, a, a), (2, ws, a, b), (3, ws, a, a), (4, ws, b, b), (5, ws, b, a)],
                    "request_id bigint, workspace_id string, actor_id string, target_id string")
    res = W.get_or_create_direct_channels(t, req, jobs.AS_OF, "t")
    got = {r["request_id"]: (r["outcome"], r["channel_id"], r["n_members"]) for r in res.report.collect()}
    self_a = S.new_id("channels", "t", 1)
    pair = S.new_id("channels", "t", 2)
    assert got[1] == ("created", self_a, 1)
    assert got[2] == ("created", pair, 2)
    assert got[3] == ("found", min(self_a, pair), 1 if min(self_a, pair) == self_a else 2)
    assert got[4] == ("found", pair, 2)
    assert got[5] == ("found", pair, 2)


SQL_CASES = ["post_messages", "create_workspaces", "invite_to_workspaces", "accept_workspace_invitations",
             "create_channels", "create_public_channels_script", "invite_to_channels", "accept_channel_invitations"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_batch_matches_reference_sql(spark, scale, name):
    from compare import assert_same
    from parley.operators import ingest_sql
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(ingest_sql, name.upper()))
