"""Message and search jobs against their expected-result SQL, on generated tables."""

import datetime as dt
import os
from urllib.parse import urlparse

import pytest

from conftest import data_dir
from compare import assert_same
from parley.operators import messages as M
from parley.operators import messages_sql as Q
from parley.plans import jobs
from parley.schema import SCHEMAS
from parley.session import checkpoint_root
from parley.sources.tables import Tables

CASES = [
    ("channel_timeline", Q.CHANNEL_TIMELINE),
    ("channel_timeline_known_senders", Q.CHANNEL_TIMELINE_KNOWN_SENDERS),
    ("user_message_history", Q.USER_MESSAGE_HISTORY),
    ("user_message_history_oldest_first", Q.USER_MESSAGE_HISTORY_OLDEST_FIRST),
    ("search_member_messages", Q.SEARCH_MEMBER_MESSAGES),
    ("search_workspace_messages", Q.SEARCH_WORKSPACE_MESSAGES),
    ("search_hit_counts", Q.SEARCH_HIT_COUNTS),
    ("message_cards_timeline", Q.MESSAGE_CARDS_TIMELINE),
    ("message_cards_search", Q.MESSAGE_CARDS_SEARCH),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_many_searches_of_one_channel_write_its_messages_once(spark):
    """Sixty members search a channel of 200 long messages: 12,000 hits, 400 kB of text."""
    now = dt.datetime(2026, 6, 1)
    people = [f"u{i}" for i in range(60)]
    rows = {
        "users": [(p, f"{p}@a.test", p, "x", now, now) for p in people],
        "workspaces": [("w", "team", None, "u0", now)],
        "workspace_memberships": [("w", p, "member", now) for p in people],
        "channels": [("c", "w", "general", "public", "u0", now)],
        "channel_memberships": [("c", p, now) for p in people],
        # Made-up bodies that don't compress.
        "messages": [(f"m{i:03}", "c", "u0", os.urandom(1000).hex(), now + dt.timedelta(seconds=i)) for i in range(200)],
    }
    t = Tables(spark, None, {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
    requests = spark.createDataFrame([(i, p, "%") for i, p in enumerate(people)], "request_id long, user_id string, keyword string")
    shared = urlparse(checkpoint_root(spark)).path

    def written() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(shared) for f in files)

    before = written()
    hits = M.search_member_messages(t, requests)
    assert [tuple(r) for r in hits.where("request_id = 7").orderBy("seq").select("message_id", "seq").collect()] \
        == [(f"m{i:03}", i + 1) for i in range(200)]
    assert hits.count() == 12_000
    assert written() - before < 1_000_000


def test_a_written_history_is_not_made_again_from_the_message_log(spark):
    history = M.channel_timeline(Tables(spark, data_dir("odd")))
    assert not [f for f in history.inputFiles() if "messages.parquet" in f]
