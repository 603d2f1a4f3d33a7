"""Edge cases on small tables built here: patterns, trimming, names, ties, expiry."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from parley.functions.text import normalize_channel_name, utc_label
from parley.operators import access as A
from parley.operators import ingest as W
from parley.operators import invitations as I
from parley.operators import messages as M
from parley.operators.integrity import quarantine_invalid_rows
from parley.plans.replay import replay_write_requests
from parley.schema import ALL_TABLES, SCHEMAS
from parley.sources.tables import Tables, ntz_as_utc

AS_OF = dt.datetime(2026, 3, 20)
T0 = dt.datetime(2026, 3, 5, 9, 0)


def tables(spark, **rows):
    """A bundle of the given rows (tuples in declared column order); other tables empty."""
    return Tables(spark, None, {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in ALL_TABLES})


def small_workspace(spark, bodies):
    """One workspace w1 with users u1..u3 (all members), public channel c1 holding
    ``bodies`` from u1, private channel c2 with u1 only, and a DM c3 of u1 and u2.

    Accounts, addresses, hashes and texts are made up for these tests."""
    users = [(f"u{i}", f"u{i}@example.com", f"user{i}", "hash", T0, T0) for i in (1, 2, 3)]
    msgs = [(f"m{i:02d}", "c1", "u1", b, T0 + dt.timedelta(minutes=i)) for i, b in enumerate(bodies)]
    return tables(
        spark,
        users=users,
        workspaces=[("w1", "Team", None, "u1", T0)],
        workspace_memberships=[("w1", u, "member", T0) for u in ("u1", "u2", "u3")],
        channels=[("c1", "w1", "general", "public", "u1", T0), ("c2", "w1", "secret", "private", "u1", T0),
                  ("c3", "w1", None, "direct", "u1", T0)],
        channel_memberships=[("c1", "u1", T0), ("c1", "u2", T0), ("c2", "u1", T0), ("c3", "u1", T0),
                             ("c3", "u2", T0)],
        messages=msgs + [("p1", "c2", "u1", "abc in private", T0), ("d1", "c3", "u2", "abc in direct", T0)],
    )


def search(spark, t, keyword, user="u1"):
    req = spark.createDataFrame([(1, "w1", user, keyword)],
                                "request_id bigint, workspace_id string, user_id string, keyword string")
    return {r["message_id"] for r in M.search_workspace_messages(t, req).collect()}


BODIES = ["abc", "a_c", "ab", "100% sure", "xa%", "ABC upper", "nothing a%b"]


@pytest.mark.parametrize("keyword,want", [
    ("   ", set()),
    (None, set()),
    ("%", {"m00", "m01", "m02", "m03", "m04", "m05", "m06", "p1", "d1"}),
    ("a_c", {"m00", "m01", "m05", "p1", "d1"}),
    ("a\\_c", {"m01"}),
    ("a\\b", {"m00", "m02", "m05", "p1", "d1"}),
    ("a\\", {"m04"}),
    (" abc\t", {"m00", "m05", "p1", "d1"}),
])
def test_keyword_is_a_trimmed_case_insensitive_pattern(spark, keyword, want):
    t = small_workspace(spark, BODIES)
    assert search(spark, t, keyword) == want


def test_workspace_search_hides_unjoined_private_and_direct(spark):
    t = small_workspace(spark, BODIES)
    assert search(spark, t, "abc", user="u3") == {"m00", "m05"}
    labels = {r["message_id"]: r["channel_name"] for r in M.search_workspace_messages(
        t, spark.createDataFrame([(1, "w1", "u2", "direct")], "request_id bigint, workspace_id string, "
                                 "user_id string, keyword string")).collect()}
    assert labels == {"d1": "user1"}


def test_channel_name_normalisation(spark):
    df = spark.createDataFrame([("\t Q3  Road Map\n",), ("Plan B",), ("a\u000bb",)], "n string")
    got = [r[0] for r in df.select(normalize_channel_name("n")).collect()]
    assert got == ["q3-road-map", "plan b", "a-b"]


def test_posting_trims_like_java(spark):
    t = small_workspace(spark, [])
    req = spark.createDataFrame(
        [(1, "w1", "c1", "u1", "\t\t"), (2, "w1", "c1", "u1", " hi  "), (3, "w1", "c1", "u3", "x"),
         (4, "w1", None, "u1", "x"), (5, "w1", "zz", "u1", "x")],
        "request_id bigint, workspace_id string, channel_id string, sender_id string, body string")
    got = {r["request_id"]: (r["outcome"], r["body"]) for r in W.post_messages(t, req, AS_OF).report.collect()}
    assert got[1] == ("blank_body", None)
    assert got[2] == ("accepted", "hi ")
    assert got[3][0] == "accepted"  # channel membership is not checked
    assert got[4][0] == "null_value" and got[5][0] == "unknown_reference"



def test_timeline_ties_break_on_message_id_and_copies_count_once(spark):
    t = small_workspace(spark, [])
    same = T0 + dt.timedelta(hours=1)
    msgs = spark.createDataFrame([("b", "c1", "u1", "x", same), ("a", "c1", "u1", "y", same),
                                  ("a", "c1", "u1", "y", same), ("c", "c1", None, "z", T0)], SCHEMAS["messages"])
    rows = M.channel_timeline(t.replace(messages=msgs)).orderBy("seq").collect()
    assert [(r["message_id"], r["seq"], r["sender_name"]) for r in rows] == [
        ("c", 1, None), ("a", 2, "user1"), ("b", 3, "user1")]


def test_expiry_is_strict_for_workspace_invitations_and_ignored_for_channels(spark):
    t = small_workspace(spark, [])
    t = t.replace(
        workspace_invitations=spark.createDataFrame(
            [("i1", "w1", "u1", "new@example.com", "pending", AS_OF - dt.timedelta(days=7), AS_OF),
             ("i2", "w1", "u1", "new@example.com", "pending", AS_OF, AS_OF + dt.timedelta(seconds=1))],
            SCHEMAS["workspace_invitations"]),
        channel_invitations=spark.createDataFrame(
            [("j1", "c1", "u1", "u3", "pending", AS_OF - dt.timedelta(days=30), AS_OF - dt.timedelta(days=23)),
             ("j2", "c1", "u1", "u3", "rejected", AS_OF - dt.timedelta(days=6), AS_OF),
             ("j3", "c1", "u1", "u3", "pending", AS_OF - dt.timedelta(days=5), AS_OF)],
            SCHEMAS["channel_invitations"]))
    opened = [r["invitation_id"] for r in I.open_workspace_invitations(t, AS_OF).collect()]
    assert opened == ["i2"]
    req = spark.createDataFrame([(1, "c1", "u3")], "request_id bigint, channel_id string, invitee_id string")
    assert I.has_pending_channel_invitation(t, req).collect()[0]["has_pending"] is True
    stale = {r["channel_id"]: r["pending_invites_count"] for r in I.stale_invite_counts(t, AS_OF).collect()}
    assert stale == {"c1": 2}  # rows, not people; created exactly 5 days before is not stale
    pend = {r["channel_id"]: r["pending_invites_count"]
            for r in I.stale_invite_counts(t, AS_OF, pending_only=True).collect()}
    assert pend == {"c1": 1}


def test_self_direct_lookup_matches_any_direct_channel_of_the_actor(spark):
    t = small_workspace(spark, [])
    req = spark.createDataFrame([(1, "w1", "u1", "u1"), (2, "w1", "u3", "u3"), (3, "w1", "u2", "u1")],
                                "request_id bigint, workspace_id string, actor_id string, target_id string")
    got = {r["request_id"]: r["channel_id"] for r in A.find_direct_channels(t, req).collect()}
    assert got == {1: "c3", 3: "c3"}
    headers = {(r["channel_id"], r["user_id"]): r["header"] for r in A.direct_channel_headers(t).collect()}
    assert headers == {("c3", "u1"): "user2", ("c3", "u2"): "user1"}


def test_labels_use_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 5, 9, 6, 59),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(utc_label("ts", "MM-dd HH:mm")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "03-05 09:06"


def test_direct_matches_include_an_oversized_direct_channel(spark):
    t = small_workspace(spark, [])
    # A made-up "direct" channel with three members, older than c3.
    channels = t.channels.unionByName(spark.createDataFrame(
        [("c9", "w1", None, "direct", "u3", T0 - dt.timedelta(days=1))], SCHEMAS["channels"]))
    cm = t.channel_memberships.unionByName(spark.createDataFrame(
        [("c9", u, T0) for u in ("u1", "u2", "u3")], SCHEMAS["channel_memberships"]))
    t = t.replace(channels=channels, channel_memberships=cm)
    req = spark.createDataFrame([(1, "w1", "u1", "u2"), (2, "w1", "u3", "u3"), (3, "w1", "u2", "u3"),
                                 (4, "w1", "u3", "u4")],
                                "request_id bigint, workspace_id string, actor_id string, target_id string")
    got = {r["request_id"]: r["channel_id"] for r in A.find_direct_channels(t, req).collect()}
    assert got == {1: "c9", 2: "c9", 3: "c9"}
    every = sorted((r["request_id"], r["channel_id"]) for r in A.direct_channel_matches(t, req).collect())
    assert every == [(1, "c3"), (1, "c9"), (2, "c9"), (3, "c9")]


def test_accounts_that_share_a_value_keep_one_row_per_key_and_request(spark):
    # Made-up accounts: two share an address and a name.
    at = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([("u2", "a@x.org", "ann", "h", at, at), ("u1", "a@x.org", "ann", "h", at, at)],
                                  "user_id string, email string, username string, password_hash string, created_at timestamp, updated_at timestamp")
    members = spark.createDataFrame([("w1", "u1", "member", at), ("w1", "u2", "member", at)],
                                    "workspace_id string, user_id string, role string, joined_at timestamp")
    t = SimpleNamespace(users=users, workspace_memberships=members)
    for by, value in (("email", "a@x.org"), ("username", "ann")):
        keys = spark.createDataFrame([(value,), ("none",)], "lookup_key string")
        assert {tuple(r)[:2] for r in A.resolve_users(t, keys, by).collect()} == {(value, "u1"), ("none", None)}
    asked = spark.createDataFrame([(1, "w1", " A@x.org")], "request_id bigint, workspace_id string, email string")
    assert [tuple(r) for r in A.workspace_access_by_email(t, asked).collect()] == [(1, "a@x.org", True)]


def test_times_hold_on_clock_change_days(spark):
    """06:30 and 05:30 UTC share a wall clock in New York on 1 November; 8 March has a gap at 07:00 UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    moments = ["2026-11-01 05:30:00", "2026-11-01 06:30:00", "2026-03-08 02:30:00", "2026-03-08 07:30:00"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(m,) for m in moments], "text string") \
            .withColumn("plain", F.col("text").cast("timestamp_ntz")).withColumn("ts", ntz_as_utc("plain"))
        rows = df.select("text", utc_label("ts", "yyyy-MM-dd HH:mm:ss").alias("label"), F.unix_seconds("ts").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for text, label, seconds in rows:
        assert label == text
        assert dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") == text


def test_replay_sees_what_deletions_free_in_log_order(spark):
    t = small_workspace(spark, [])
    cols = SCHEMAS["write_requests"].fieldNames()

    def req(rid, kind, **values):
        return tuple({**dict.fromkeys(cols), "request_id": rid, "kind": kind, "requested_at": AS_OF, **values}[c]
                     for c in cols)

    # Made-up log: names freed by deletions are asked for again; user 2 is deleted before creating a channel.
    log = spark.createDataFrame([
        req(1, "delete_user", target_id="u3"),
        req(2, "register_user", email="u3@example.com", username="again", password_hash="hash"),
        req(3, "delete_channel", target_id="c1"),
        req(4, "create_channel", workspace_id="w1", actor_id="u1", name="General", channel_type="public"),
        req(5, "delete_user", target_id="u2"),
        req(6, "create_channel", workspace_id="w1", actor_id="u2", name="new", channel_type="public"),
        req(7, "create_workspace", actor_id="u1", name="Other"),
    ], SCHEMAS["write_requests"])
    _, outcomes = replay_write_requests(t, log, AS_OF)
    got = [r["outcome"] for r in outcomes.orderBy("request_id").collect()]
    assert got == ["deleted", "accepted", "deleted", "accepted", "deleted", "not_workspace_member", "accepted"]


def test_quarantine_names_the_first_reason_of_every_row(spark):
    def channel(key, workspace="w1", name="x", kind="public"):
        return key, workspace, name, kind, "u1", T0

    t = small_workspace(spark, [])
    rows = [channel("a", workspace=None, kind="odd"), channel("a", workspace=None, kind="odd"),
            channel("b", name="b", kind="odd"), channel("c", name="c"), channel("c", name="c"),
            channel("c", workspace="gone", name="c2"), channel("d", workspace="gone", name="d"),
            channel("e", name="e"), channel("e", name="e"), channel("e", name="e")]
    t = t.replace(channels=spark.createDataFrame(
        rows, "channel_id string, workspace_id string, name string, type string, creator_id string, created_at timestamp"))
    clean, quarantine = quarantine_invalid_rows(t)
    got = sorted((r["row_key"], r["reason"]) for r in quarantine.where("table_name = 'channels'").collect())
    assert got == [("a", "null"), ("a", "null"), ("b", "domain"), ("c", "duplicate_key"), ("c", "duplicate_key"),
                   ("c", "duplicate_row"), ("d", "unknown_reference"), ("e", "duplicate_row"), ("e", "duplicate_row")]
    assert [r["channel_id"] for r in clean["channels"].collect()] == ["e"]
