"""A small hand-made team (5 people, 2 workspaces, 6 channels, 17 messages) and
the results a chat application's rules give for it.

All names and message texts are made up for this test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators import access as A
from parley.operators import ingest as W
from parley.operators import integrity as C
from parley.operators import invitations as I
from parley.operators import messages as M
from parley.schema import ALL_TABLES, SCHEMAS
from parley.sources.tables import Tables

AS_OF = dt.datetime(2026, 3, 20)


def at(day, hh, mm):
    return dt.datetime(2026, 3, day, hh, mm)


# Messages: id, channel, sender, text, time. Bodies marked by the word "launch"
# in some form are the ones a search for it must find.
MESSAGES = [
    ("m01", "ch1", "U1", "Morning all, coffee is ready", at(5, 9, 6)),
    ("m02", "ch1", "U2", "Standup moved to ten", at(5, 9, 36)),
    ("m03", "ch1", "U3", "Reviewing the budget sheet", at(5, 10, 6)),
    ("m04", "ch1", "U4", "The launch checklist is done", at(6, 8, 6)),
    ("m05", "ch1", "U5", "We launched the beta tonight", at(6, 9, 6)),
    ("m06", "ch2", "U1", "Design sync at noon", at(5, 9, 11)),
    ("m07", "ch2", "U2", "Launching the survey now", at(5, 9, 41)),
    ("m08", "ch2", "U4", "Two launches planned next week", at(6, 8, 11)),
    ("m09", "ch3", "U1", "Salary bands draft attached", at(5, 9, 16)),
    ("m10", "ch3", "U2", "Thanks, reading it", at(5, 9, 46)),
    ("m11", "ch4", "U1", "Lunch tomorrow", at(6, 10, 5)),
    ("m12", "ch4", "U2", "Sure, at one", at(6, 10, 30)),
    ("m13", "ch5", "U3", "Welcome to the second space", at(6, 10, 6)),
    ("m14", "ch5", "U4", "Glad to be here", at(6, 11, 6)),
    ("m15", "ch5", "U5", "Launch party on Friday", at(7, 8, 6)),
    ("m16", "ch6", "U3", "Quick question about invoices", at(7, 9, 5)),
    ("m17", "ch6", "U4", "Answered in the doc", at(7, 9, 20)),
]


@pytest.fixture(scope="module")
def seed(spark):
    t0 = at(1, 8, 0)
    users = [(f"U{i}", f"u{i}@example.com", f"u{i}", "hash", t0, t0) for i in range(1, 6)]
    profiles = [(f"U{i}", f"Nick {i}", None, None, t0) for i in range(1, 6)]
    workspaces = [("ws1", "Zeta Works", "first", "U1", t0), ("ws2", "Alpha Lab", None, "U3", t0)]
    wm = ([("ws1", u, "administrator" if u in ("U1", "U2") else "member", t0) for u in ("U1", "U2", "U3", "U4", "U5")]
          + [("ws2", u, "administrator" if u == "U3" else "member", t0) for u in ("U3", "U4", "U5")])
    wi = ([(f"wi{u}", "ws1", "U1", f"{u.lower()}@example.com", "accepted", t0, t0 + dt.timedelta(days=7))
           for u in ("U2", "U3", "U4", "U5")]
          + [(f"wj{u}", "ws2", "U3", f"{u.lower()}@example.com", "accepted", t0, t0 + dt.timedelta(days=7))
             for u in ("U4", "U5")])
    channels = [("ch1", "ws1", "lobby", "public", "U1", at(5, 9, 5)), ("ch2", "ws1", "design", "public", "U2", at(5, 9, 10)),
                ("ch3", "ws1", "people", "private", "U1", at(5, 9, 15)), ("ch4", "ws1", "u1-u2", "direct", "U1", at(6, 10, 0)),
                ("ch5", "ws2", "welcome", "public", "U3", at(6, 10, 5)), ("ch6", "ws2", "u3-u4", "direct", "U3", at(7, 9, 0))]
    members = {"ch1": ["U1", "U2", "U3", "U4", "U5"], "ch2": ["U1", "U2", "U4"], "ch3": ["U1", "U2"],
               "ch4": ["U1", "U2"], "ch5": ["U3", "U4", "U5"], "ch6": ["U3", "U4"]}
    cm = [(c, u, t0) for c, us in members.items() for u in us]
    ci = [("inv1", "ch2", "U1", "U3", "pending", at(10, 8, 0), at(17, 8, 0)),
          ("inv2", "ch2", "U1", "U5", "pending", at(10, 8, 5), at(17, 8, 5)),
          ("inv3", "ch3", "U1", "U2", "accepted", at(5, 9, 20), at(12, 9, 20))]
    rows = dict(users=users, profiles=profiles, workspaces=workspaces, workspace_memberships=wm,
                workspace_invitations=wi, channels=channels, channel_memberships=cm, channel_invitations=ci,
                messages=MESSAGES)
    return Tables(spark, None, {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in ALL_TABLES})


def _search_req(spark, user, keyword, workspace=None):
    return spark.createDataFrame([(1, user, workspace, keyword)],
                                 "request_id bigint, user_id string, workspace_id string, keyword string")


def _ids(df, order="seq"):
    return [r["message_id"] for r in df.orderBy(order).collect()]


def test_row_counts(seed):
    counts = [seed[n].count() for n in ALL_TABLES[:9]]
    assert counts == [5, 5, 2, 8, 6, 6, 17, 3, 17]


def test_admins(seed):
    got = sorted((r["workspace_name"], r["admin_username"]) for r in A.workspace_admins(seed).collect())
    assert got == [("Alpha Lab", "u3"), ("Zeta Works", "u1"), ("Zeta Works", "u2")]


def test_stale_invites_in_first_workspace(seed):
    got = [(r["channel_id"], r["pending_invites_count"]) for r in I.stale_invite_counts(seed, AS_OF).collect()]
    assert got == [("ch2", 2)]
    assert I.stale_invite_counts(seed, at(15, 8, 5)).collect()[0]["pending_invites_count"] == 1
    assert I.stale_invite_counts(seed, at(15, 8, 0)).count() == 0


def test_channel_history(seed):
    got = M.channel_timeline(seed).where("channel_id = 'ch1'")
    assert _ids(got) == ["m01", "m02", "m03", "m04", "m05"]


def test_user_history_oldest_first(seed):
    got = M.user_message_history(seed, ascending=True).where("user_id = 'U1'")
    assert _ids(got) == ["m01", "m06", "m09", "m11"]


def test_sidebars(spark, seed):
    views = spark.createDataFrame([(1, "ws1", "U1"), (2, "ws1", "U3")],
                                  "request_id bigint, workspace_id string, user_id string")
    vis = {}
    for r in A.visible_channels(seed, views).orderBy("seq").collect():
        vis.setdefault(r["request_id"], []).append(r["channel_id"])
    assert vis == {1: ["ch1", "ch2", "ch3"], 2: ["ch1", "ch2"]}
    dms = [(r["request_id"], r["channel_id"], r["name"]) for r in A.direct_conversations(seed, views).collect()]
    assert dms == [(1, "ch4", "u2")]
    assert I.pending_channel_invitations(seed, views).count() == 0


def test_erasing_an_unblocked_user(spark, seed):
    targets = spark.createDataFrame([(u,) for u in ("U1", "U2", "U3", "U4", "U5")], "user_id string")
    nxt, report, _ = C.delete_users(seed, targets)
    got = {r["user_id"]: r for r in report.collect()}
    assert {u for u, r in got.items() if r["outcome"] == "refused"} == {"U1", "U2", "U3", "U5"}
    u4 = got["U4"]
    assert (u4["outcome"], u4["n_profiles"], u4["n_workspace_memberships"], u4["n_channel_memberships"],
            u4["n_messages_nulled"]) == ("deleted", 1, 2, 4, 4)
    orphaned = sorted(r["message_id"] for r in nxt.messages.where(F.col("sender_id").isNull()).collect())
    assert orphaned == ["m04", "m08", "m14", "m17"]


def test_erasing_channel_and_workspace(spark, seed):
    _, ch = C.delete_channels(seed, spark.createDataFrame([("ch2",)], "channel_id string"))
    r = ch.collect()[0]
    assert (r["n_channel_memberships"], r["n_channel_invitations"], r["n_messages"]) == (3, 2, 3)
    nxt, ws = C.delete_workspaces(seed, spark.createDataFrame([("ws2",)], "workspace_id string"))
    r = ws.collect()[0]
    assert (r["n_workspace_memberships"], r["n_workspace_invitations"], r["n_channels"], r["n_channel_memberships"],
            r["n_channel_invitations"], r["n_messages"]) == (3, 2, 2, 5, 0, 5)
    assert C.audit_foreign_keys(nxt).count() == 0


def test_registration_and_channel_creation(spark, seed):
    reg = spark.createDataFrame([(1, "new@example.com", "newbie", "h", "Newbie")],
                                "request_id bigint, email string, username string, password_hash string, nickname string")
    res = W.register_users(seed, reg, AS_OF)
    after = res.apply(seed)
    assert A.user_profiles(after).where("username = 'newbie'").count() == 1
    req = spark.createDataFrame([(1, "ws1", "U1", "Roadmap", "public"), (2, "ws2", "U1", "outsider", "public")],
                                "request_id bigint, workspace_id string, creator_id string, name string, channel_type string")
    res = W.create_channels(seed, req, AS_OF, normalize=False)
    got = {r["request_id"]: r["outcome"] for r in res.report.collect()}
    assert got == {1: "accepted", 2: "not_workspace_member"}
    after = res.apply(seed)
    new_id = res.report.where("request_id = 1").collect()[0]["channel_id"]
    members = [r["user_id"] for r in A.channel_members(after).where(F.col("channel_id") == new_id).collect()]
    assert members == ["U1"]
    assert res.inserts["channels"].count() == 1


def test_scoped_forms_match_the_filtered_whole(spark, seed):
    ch1 = spark.createDataFrame([("ch1",)], "channel_id string")
    assert _ids(M.channel_timeline(seed, scope=ch1)) == _ids(M.channel_timeline(seed).where("channel_id = 'ch1'"))
    u1 = spark.createDataFrame([("U1",)], "user_id string")
    assert _ids(M.user_message_history(seed, scope=u1)) == ["m11", "m09", "m06", "m01"]
    names = spark.createDataFrame([("u2",), ("nobody",)], "username string")
    assert [r["user_id"] for r in A.user_profiles(seed, scope=names).collect()] == ["U2"]
    ws2 = spark.createDataFrame([("ws2",)], "workspace_id string")
    assert I.stale_invite_counts(seed, AS_OF, scope=ws2).count() == 0
    assert A.workspace_roster(seed, scope=ws2).count() == 3
    assert A.user_workspaces(seed, scope=u1).count() == 1


def test_header_form_of_direct_conversations(spark, seed):
    views = spark.createDataFrame([(1, "ws1", "U1"), (2, "ws2", "U4")],
                                  "request_id bigint, workspace_id string, user_id string")
    got = sorted((r["request_id"], r["channel_id"], r["name"])
                 for r in A.direct_conversations(seed, views, keep_solo=True).collect())
    assert got == [(1, "ch4", "u2"), (2, "ch6", "u3")]


def test_generic_cards_and_screens(spark, seed):
    hits = M.search_workspace_messages(seed, _search_req(spark, "U1", "lunch", "ws1"))
    cards = M.message_cards(hits, "search").collect()
    assert [(c["initial"], c["channel_label"], c["time_label"]) for c in cards] == [("U", "@u2", "2026-03-06 10:05")]
    req = spark.createDataFrame([(1, "ch2", "U3"), (2, "ch2", "U4")], "request_id bigint, channel_id string, invitee_id string")
    got = {r["request_id"]: r["has_pending"] for r in I.has_pending_invitation(seed, req, "channel", AS_OF).collect()}
    assert got == {1: True, 2: False}
    with pytest.raises(ValueError):
        I.has_pending_invitation(seed, req, "group", AS_OF)


def test_replay_rejects_a_post_before_its_sender_joins(spark, seed):
    from parley.plans import replay as R

    cols = SCHEMAS["write_requests"].fieldNames()

    def req(rid, kind, **kw):
        row = dict.fromkeys(cols)
        row.update(request_id=rid, kind=kind, requested_at=AS_OF, **kw)
        return tuple(row[c] for c in cols)

    # Made-up log: U1 posts in Alpha Lab before joining it; U4 posts where it is already a member.
    log = spark.createDataFrame([
        req(1, "post_message", workspace_id="ws2", channel_id="ch5", actor_id="U1", body="early hello"),
        req(2, "accept_workspace_invitation", invitation_id="none", workspace_id="ws2", actor_id="U1"),
        req(3, "post_message", workspace_id="ws2", channel_id="ch5", actor_id="U4", body="hi"),
    ], SCHEMAS["write_requests"])
    nxt, outcomes = R.replay_write_requests(seed, log, AS_OF)
    got = {r["request_id"]: r["outcome"] for r in outcomes.collect()}
    assert got == {1: "not_workspace_member", 2: "accepted", 3: "accepted"}
    assert nxt.messages.count() == seed.messages.count() + 1
