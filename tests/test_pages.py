"""Composite pages: consistency with their parts."""

from pyspark.sql import functions as F

from conftest import data_dir
from parley.operators import access as A
from parley.operators import invitations as I
from parley.operators import messages as M
from parley.plans import pages as P
from parley.sources.tables import Tables


def test_channel_page_matches_its_parts(spark):
    t = Tables(spark, data_dir("odd"))
    req = t.write_requests.where("kind = 'post_message'").select(
        "request_id", "workspace_id", "channel_id", F.col("actor_id").alias("user_id"))
    page = P.channel_page(t, req)
    verdicts = page.where("section = 'verdict'")
    assert verdicts.count() == req.count()
    allowed = {r["request_id"] for r in verdicts.where("flag").collect()}
    pointers = {r["request_id"]: (r["channel_id"], r["n"]) for r in page.where("section = 'history'").collect()}
    assert set(pointers) == allowed
    # each opened channel's history appears once, numbered 1..n, and matches the timeline
    msgs = page.where("section = 'message'")
    assert msgs.where("request_id IS NOT NULL").count() == 0
    per_channel = {r["channel_id"]: (r["n"], r["top"]) for r in msgs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("seq").alias("top")).collect()}
    assert all(n == top for n, top in per_channel.values())
    timeline = {r["channel_id"]: r["count"] for r in M.channel_timeline(t).groupBy("channel_id").count().collect()}
    for channel, n in pointers.values():
        assert n == timeline.get(channel, 0) == per_channel.get(channel, (0, 0))[0]
    assert page.where("section = 'header'").count() == len(allowed)


def test_sidebar_sections_match_the_flat_lists(spark):
    t = Tables(spark, data_dir("odd"))
    req = t.search_requests.where(F.col("workspace_id").isNotNull())
    page = P.search_page(t, req).select("request_id", "section", "workspace_id", "item_id", "flag").collect()
    gates = {r["request_id"]: r["workspace_id"] for r in page if r["section"] == "gate" and r["flag"]}
    denied = {r["request_id"] for r in page if r["section"] == "gate" and not r["flag"]}
    assert gates and denied and not any(r["request_id"] in denied and r["section"] != "gate" for r in page)
    views = req.where(F.col("request_id").isin(list(gates))).select("request_id", "workspace_id", "user_id")

    def listed(section):
        return sorted((r["request_id"], r["item_id"]) for r in page if r["section"] == section)

    def shared(section):
        return sorted((request, r["item_id"]) for request, workspace in gates.items()
                      for r in page if r["section"] == section and r["workspace_id"] == workspace)

    def flat(df, item):
        return sorted((r["request_id"], r[item]) for r in df.select("request_id", item).collect())

    assert sorted(listed("channel") + shared("public_channel")) == flat(A.visible_channels(t, views), "channel_id")
    assert shared("member") == flat(A.workspace_members_for_viewers(t, views, False), "user_id")
    assert listed("direct") == flat(A.direct_conversations(t, views), "channel_id")
    assert listed("invitation") == flat(I.pending_channel_invitations(t, views), "invitation_id")
    cards = views.select("request_id", "user_id").join(A.user_workspaces(t), "user_id")
    assert listed("workspace") == flat(cards, "workspace_id")


def test_search_page_counts_its_hits(spark):
    t = Tables(spark, data_dir("odd"))
    req = t.search_requests.where(F.col("workspace_id").isNotNull())
    page = P.search_page(t, req)
    counts = {r["request_id"]: r["n"] for r in page.where("section = 'count'").collect()}
    hits = page.where("section = 'hit'").groupBy("request_id").count().collect()
    for r in hits:
        assert counts[r["request_id"]] == r["count"]
    members = {r["request_id"] for r in page.where("section = 'gate' AND flag").collect()}
    assert set(counts) == members


def test_overview_nests_the_flat_lists(spark):
    t = Tables(spark, data_dir("odd"))
    views = t.search_requests.where(F.col("workspace_id").isNotNull()).select("request_id", "workspace_id", "user_id")
    rows = {r["request_id"]: r for r in P.workspace_overview(t, views).collect()}
    assert len(rows) == views.count()
    flat = A.visible_channels(t, views).groupBy("request_id").count().collect()
    for r in flat:
        if rows[r["request_id"]]["is_member"]:
            assert len(rows[r["request_id"]]["channels"]) == r["count"]
    parts = P.workspace_overview(t, views, members_per_row=3).where("is_member").collect()
    listed = {}
    for r in parts:
        assert len(r["members"] or []) <= 3
        listed.setdefault(r["request_id"], []).extend(m["user_id"] for m in r["members"] or [])
    assert max(len(m) for m in listed.values()) > 3
    for request, members in listed.items():
        assert len(members) == len(set(members)) == rows[request]["member_count"]
