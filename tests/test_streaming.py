"""Streams equal their batch forms across micro-batches and a restart."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_df
from conftest import data_dir
from parley.operators import ingest as W
from parley.plans.jobs import AS_OF
from parley.sources.tables import Tables
from parley.streaming import feeds as L


def _split_copy(spark, src, dest, table, key):
    """Copy ``table`` into dest/<table>.parquet/ as two files: the first half now,
    the second half (plus repeats of a few first-half rows) returned for later."""
    df = Tables(spark, src)[table]
    first = df.where(F.abs(F.xxhash64(key)) % 2 == 0)
    second = df.where(F.abs(F.xxhash64(key)) % 2 == 1).unionByName(first.limit(25))
    first.coalesce(1).write.parquet(f"{dest}/{table}.parquet", mode="overwrite")
    return second


def _copy(spark, src, dest, *tables):
    for t in tables:
        Tables(spark, src)[t].write.parquet(f"{dest}/{t}.parquet")


def test_stream_posting_equals_bulk_posting(spark, tmp_path):
    src, root = data_dir("odd"), str(tmp_path / "tables")
    log = Tables(spark, src).write_requests
    log.where("request_id % 2 = 0").coalesce(1).write.parquet(f"{root}/write_requests.parquet")
    _copy(spark, src, root, "users", "workspace_memberships", "channels")
    out, ck = str(tmp_path / "post"), str(tmp_path / "ck")
    L.stream_post_messages(spark, root, out, ck, AS_OF)
    log.where("request_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{root}/write_requests.parquet")
    L.stream_post_messages(spark, root, out, ck, AS_OF)
    got = L.read_output(spark, f"{out}/outcomes", L.POST_SCHEMA).select(
        "request_id", "outcome", "channel_id", "sender_id", "body")
    t = Tables(spark, src)
    req = log.where(F.col("kind") == "post_message").select(
        "request_id", "workspace_id", "channel_id", F.col("actor_id").alias("sender_id"), "body")
    want = W.post_messages(t, req, AS_OF, L.POST_STREAM_BATCH).report.select(
        "request_id", "outcome", "channel_id", "sender_id", "body")
    assert rows_of_df(got) == rows_of_df(want)
    msgs = L.read_output(spark, f"{out}/messages", L.POSTED_SCHEMA)
    assert msgs.count() == want.where("outcome = 'accepted'").count()
    assert msgs.where(F.col("posted_at") != F.lit(dt.datetime(2026, 7, 1))).count() == 0


def _fresh_sidebars(spark, root, got):
    return L.sidebar_rows(Tables(spark, root), got.select("workspace_id", "user_id").distinct())


def test_sidebar_tracks_members_and_channels(spark, tmp_path):
    src, root = data_dir("odd"), str(tmp_path / "tables")
    later = _split_copy(spark, src, root, "channel_memberships", "user_id")
    _copy(spark, src, root, "users", "workspace_memberships", "channels", "channel_invitations")
    out, ck = str(tmp_path / "side"), str(tmp_path / "ck")
    L.live_sidebar(spark, root, out, ck)
    later.dropDuplicates().coalesce(1).write.mode("append").parquet(f"{root}/channel_memberships.parquet")
    workspace = Tables(spark, root).channels.where("type = 'public' AND workspace_id IS NOT NULL").first()["workspace_id"]
    t = Tables(spark, root)
    joined = [(workspace, "late-joiner", "member", dt.datetime(2026, 6, 1))]
    spark.createDataFrame(joined, t.workspace_memberships.schema).coalesce(1) \
        .write.mode("append").parquet(f"{root}/workspace_memberships.parquet")
    opened = t.channels.limit(1).select(
        *[F.lit({"channel_id": "late-channel", "workspace_id": workspace, "name": "late", "type": "public"}.get(c))
          .cast("string").alias(c) if c != "created_at" else F.col(c) for c in t.channels.columns])
    opened.write.mode("append").parquet(f"{root}/channels.parquet")
    L.live_sidebar(spark, root, out, ck)
    got = L.latest_sidebars(spark, out)
    assert rows_of_df(got) == rows_of_df(_fresh_sidebars(spark, root, got))
    assert got.where("user_id = 'late-joiner' AND section = 'sidebar'").count() == 1
    assert got.where("item_id = 'late-channel'").select("workspace_id", "user_id").collect() == [(workspace, None)]


def test_a_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    src, before, after, out = data_dir("odd"), str(tmp_path / "before"), str(tmp_path / "after"), str(tmp_path / "side")
    for root in (before, after):
        _copy(spark, src, root, "users", "workspace_memberships", "channel_memberships", "channel_invitations")
    t = Tables(spark, src)
    gone = t.channels.where("type = 'public'").first()["channel_id"]
    t.channels.write.parquet(f"{before}/channels.parquet")
    t.channels.where(F.col("channel_id") != gone).write.parquet(f"{after}/channels.parquet")
    changes = t.channels.select(F.lit("channel").alias("source"), "workspace_id", "channel_id",
                                F.col("creator_id").alias("user_id"))
    L.sidebar_writer(spark, before, out)(changes, 0)
    assert L.latest_sidebars(spark, out).where(F.col("item_id") == gone).count() > 0
    L.sidebar_writer(spark, after, out)(changes, 0)
    got = L.latest_sidebars(spark, out)
    assert got.where(F.col("item_id") == gone).count() == 0
    L.sidebar_writer(spark, after, out)(changes.limit(0), 0)
    assert L.latest_sidebars(spark, out).count() == 0


def test_running_feed_shows_senders_who_joined_or_changed_names_since(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "feed")
    t = Tables(spark, data_dir("sf0.001"))
    posts = t.messages.where("sender_id IS NOT NULL").join(t.users.select(F.col("user_id").alias("sender_id")),
                                                           "sender_id", "left_semi").dropDuplicates(["message_id"])
    one, two = [posts.where(f"message_id = '{r['message_id']}'").select(t.messages.columns)
                for r in posts.orderBy("message_id").limit(2).collect()]
    t.users.limit(0).write.parquet(f"{root}/users.parquet")
    one.write.parquet(f"{root}/messages.parquet")
    query = L.live_channel_feed(spark, root, out, str(tmp_path / "ck"), once=False, interval="0 seconds")
    try:
        query.processAllAvailable()
        t.users.write.mode("append").parquet(f"{root}/users.parquet")
        two.write.mode("append").parquet(f"{root}/messages.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    names = {r["message_id"]: r["sender_name"] for r in L.read_feed(spark, out).collect()}
    assert names[one.first()["message_id"]] is None and names[two.first()["message_id"]] is not None


def test_one_large_batch_is_read_without_moving_its_rows(spark, tmp_path):
    out = str(tmp_path / "feed")
    rows = spark.range(1000).select(*[F.col("id").cast("string").alias(c) for c in (
        "message_id", "channel_id", "sender_id", "body")], F.timestamp_seconds("id").alias("posted_at"),
        F.lit("anna").alias("sender_name"))
    for attempt in (0, 1):
        rows.write.parquet(f"{out}/batch_id=0/attempt={attempt}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a feed larger than any broadcast
    try:
        feed = L.read_feed(spark, out)
        assert feed.count() == 1000
        assert "SortMergeJoin" not in feed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_sidebars_of_one_large_batch_are_not_gathered_by_batch(spark, tmp_path):
    out = str(tmp_path / "sidebar")
    rows = spark.range(1000).select(
        F.lit("w").alias("workspace_id"), F.col("id").cast("string").alias("user_id"), F.lit("sidebar").alias("section"),
        *[F.lit(None).cast("string").alias(c) for c in ("item_id", "label")], F.lit(None).cast("timestamp").alias("created_at"))
    rows.write.parquet(f"{out}/batch_id=0/attempt=0")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for sidebars larger than any broadcast
    try:
        latest = L.latest_sidebars(spark, out)
        assert latest.count() == 1000
        assert "BroadcastHashJoin" in latest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changes_without_a_channel_do_not_meet_in_one_task(spark):
    t = Tables(spark, data_dir("odd"))
    changes = t.channels.select(F.lit("channel").alias("source"), "workspace_id", "channel_id", F.col("creator_id").alias("user_id")) \
        .unionByName(t.workspace_memberships.select(F.lit("workspace_member").alias("source"), "workspace_id",
                                                    F.lit(None).cast("string").alias("channel_id"), "user_id"))
    plan = L.affected_sidebars(t, changes)._jdf.queryExecution().optimizedPlan().toString()
    looked_up = [part.split("Relation")[0] for part in plan.split("Join LeftOuter")[1:]]
    assert looked_up and all("isnotnull(channel_id" in rows for rows in looked_up)
