"""Mentions against their expected-result SQL and on small made-up messages."""

import datetime as dt
import re

import pytest

from compare import assert_same
from conftest import data_dir
from parley.operators.mentions import mention_inbox, mentioned_names
from parley.operators.messages_sql import MENTION_INBOX
from parley.schema import SCHEMAS, empty
from parley.plans import jobs
from parley.sources.tables import Tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    result = jobs.mention_inbox(spark, root)
    assert_same(result, root, MENTION_INBOX)
    assert result.where("answered_at IS NOT NULL").count() > 0


def test_what_counts_as_a_mention(spark):
    bodies = {  # made up for the test
        "ops@anna.test": [], "(@anna)": ["anna"], "@anna": ["anna"], "@Anna": [], "@annabel @ann": ["ann"],
        "@anna.b, @anna.": ["anna", "anna.b"], "@@anna@anna": ["anna"], "@anná": [], "\U0001d400@anna": [],
        "\U0001f600@anna\U0001f600": ["anna"], "@a@b": ["a@b"], "@anna2": [], "@": [], "": [], "x\n@anna\ny": ["anna"],
        "word " * 20_000 + "@anna": ["anna"], None: [],
    }
    names = spark.createDataFrame([(n,) for n in ("anna", "ann", "anna.b", "a@b", "", "anna", None)], "username string")
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "message_id string, body string")
    got = {}
    for r in mentioned_names(rows, names).collect():
        got.setdefault(int(r["message_id"]), []).append(r["username"])
    want = {i: names for i, names in enumerate(bodies.values()) if names}
    assert {i: sorted(n) for i, n in got.items()} == want
    assert mentioned_names(rows, names.limit(0)).count() == 0


def test_next_post_is_strictly_later_and_may_be_hours_away(spark):
    def at(hour, minute=0):
        return dt.datetime(2026, 1, 1, hour, minute, tzinfo=dt.timezone.utc)

    def table(name, *rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    posts = [("m1", "c", "bob", "@anna", at(1)), ("m2", "c", "anna", "yes", at(1)), ("m3", "c", "anna", "@anna", at(1, 5)),
             ("m4", "c", "anna", "late", at(9)), ("m5", "c", "bob", "@anna @anna", at(9)), ("m3", "c", "anna", "@anna", at(1, 5))]
    frames = {
        "users": table("users", ("anna", "a@x", "anna", "-", at(0), at(0)), ("bob", "b@x", "bob", "-", at(0), at(0))),
        "workspace_memberships": table("workspace_memberships", ("w", "anna", "member", at(0))),
        "channels": table("channels", ("c", "w", "talk", "public", "bob", at(0))),
        "channel_memberships": empty(spark, "channel_memberships"), "messages": table("messages", *posts),
    }
    rows = mention_inbox(Tables(spark, None, frames)).selectExpr("message_id", "hour(answered_at) * 60 + minute(answered_at)")
    assert sorted(map(tuple, rows.collect())) == [("m1", 65), ("m3", 540), ("m5", None)]
    frames["channels"] = table("channels", ("c", "w", "talk", "private", "bob", at(0)))
    assert mention_inbox(Tables(spark, None, frames)).count() == 0


def test_messages_without_a_mention_are_left_out_before_copies_are_compared(spark):
    plan = mention_inbox(Tables(spark, data_dir("odd")))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    copies = [i for i, line in enumerate(lines) if re.search(
        r"Aggregate \[message_id#\d+, channel_id#\d+, posted_at#\d+\S*\],", line)]
    assert copies
    assert all("Contains(body" in "".join(lines[i + 1:i + 4]) for i in copies)
