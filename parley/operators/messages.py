"""Message timelines, user histories, permission-aware searches and export cards.

Every operator takes DataFrames and returns a DataFrame; nothing is collected.
Repeated identical message rows (a message log delivered at least once) count
once: copies are collapsed inside the sort that numbers the rows, so the dedupe
costs no extra shuffle.

Three searches exist and deliberately differ (see each docstring):

* ``search_member_messages`` -- across all of a user's workspaces, a channel is
  visible only when the user is a member of both the channel and its workspace;
  deleted senders are kept; oldest first.
* ``search_workspace_messages`` -- inside one workspace: every public channel plus
  private and direct channels the user belongs to; deleted senders are dropped;
  newest first; direct channels are labelled by the partner.
* ``search_fulltext`` (in :mod:`parley.operators.fulltext`) -- whole stemmed words.

Keyword matching is distributed as follows: requests are expanded to the
channels they may read, the distinct (channel, pattern) pairs are matched
against the messages once (so a thousand users searching the same word in the
same busy channel scan it once), and hits are joined back to the requests. With a
substring index (:mod:`parley.operators.substrings`) only messages that hold all
three-character pieces of the keyword are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from ..functions.ordering import sequence_within
from ..functions.text import (
    body_matches,
    initial,
    keyword_literal,
    keyword_pattern,
    pattern_anchor,
    utc_label,
)
from ..sources.tables import Tables
from .substrings import SubstringIndex, candidate_messages

DIRECT_FALLBACK_LABEL = "Direct Message"


def _user_names(t: Tables) -> DataFrame:
    return t.users.select(F.col("user_id").alias("_uid"), F.col("username").alias("_uname"))


def with_sender_name(messages: DataFrame, t: Tables, name: str = "sender_name",
                     require_sender: bool = False) -> DataFrame:
    """Attach the sender's username; keep (left join) or drop unknown senders."""
    users = _user_names(t)
    how = "inner" if require_sender else "left"
    out = messages.join(users, messages["sender_id"] == users["_uid"], how)
    return out.withColumnRenamed("_uname", name).drop("_uid")


def channel_timeline(t: Tables, require_sender: bool = False, scope: DataFrame | None = None) -> DataFrame:
    """Every channel's distinct messages, oldest first, with the sender's username.

    ``scope`` (rows with channel_id) limits the job to those channels; the
    semi-join sits directly above the message scan. Messages must name an
    existing channel. With ``require_sender=False`` a
    message whose sender is NULL or unknown stays, with a NULL name; with
    ``True`` such messages are dropped before positions are given. ``seq`` is
    the 1-based position within the channel by (posted_at, message_id); late
    rows take their place by posted_at.
    """
    msgs = t.messages.select("channel_id", "message_id", "sender_id", "body", "posted_at")
    if scope is not None:
        msgs = msgs.join(scope.select("channel_id"), "channel_id", "left_semi")
    msgs = msgs.join(t.channels.select("channel_id"), "channel_id", "left_semi")
    msgs = with_sender_name(msgs, t, require_sender=require_sender)
    # Whole rows are put in order and written, so that a history can be counted and returned from one copy.
    return sequence_within(msgs, ["channel_id"], ["posted_at", "message_id"], dedupe=True).select(
        "channel_id", "message_id", "sender_id", "body", "posted_at", "sender_name", "seq"
    )


def user_message_history(t: Tables, ascending: bool = False, scope: DataFrame | None = None) -> DataFrame:
    """Everything each existing user posted, with workspace and channel names.

    ``scope`` (rows with user_id) limits the job to those users.

    Membership is not checked. The channel and its workspace must exist.
    ``seq`` runs newest first by default (``ascending=True`` gives oldest first),
    ties broken by message_id ascending.
    """
    users = t.users.select("user_id")
    msgs = t.messages.select("message_id", "channel_id", F.col("sender_id").alias("user_id"),
                             "body", "posted_at")
    if scope is not None:
        users = users.join(scope.select("user_id"), "user_id", "left_semi")
        msgs = msgs.join(scope.select("user_id").distinct(), "user_id", "left_semi")
    ch = t.channels.select("channel_id", "workspace_id", F.col("name").alias("channel_name"))
    ws = t.workspaces.select("workspace_id", F.col("name").alias("workspace_name"))
    rows = (msgs.join(users, "user_id", "left_semi")
            .join(ch, "channel_id")
            .join(ws, "workspace_id"))
    out = sequence_within(rows, ["user_id"], ["posted_at", "message_id"],
                          descending=() if ascending else ("posted_at",), dedupe=True, key_cols=["message_id"])
    return out.select("user_id", "message_id", "workspace_name", "channel_name",
                      "posted_at", "body", "seq")


def _search_requests(requests: DataFrame) -> DataFrame:
    """Normalise search keywords; blank or NULL keywords drop out."""
    return (requests
            .withColumn("_pattern", keyword_pattern("keyword"))
            .withColumn("_literal", keyword_literal("keyword"))
            .where(F.col("_pattern").isNotNull()))


def _matches(access: DataFrame, messages: DataFrame, index: SubstringIndex | None = None) -> DataFrame:
    """The messages that match each distinct (channel_id, _pattern) of the access rows.

    Message copies collapse here. With an ``index``, patterns that have a
    three-character piece are looked up in it; only the others scan the index's
    messages.
    """
    pairs = access.select("channel_id", "_pattern", "_literal").distinct() \
        .withColumn("_anchor", pattern_anchor("_pattern"))
    columns = ["message_id", "channel_id", "sender_id", "body", "posted_at"]
    matches = body_matches("body", "_pattern", "_literal", "_anchor")
    if index is None:
        hits = messages.select(columns).join(pairs, "channel_id").where(matches) \
            .dropDuplicates(["channel_id", "_pattern", "message_id"])
    else:
        pairs = stored(pairs, "searched-channels")
        in_index = F.length("_anchor") >= 3
        found = candidate_messages(index, pairs.where(in_index).select("_pattern").distinct())
        hits = found.select("_pattern", *columns).join(pairs.where(in_index), ["channel_id", "_pattern"]).where(matches)
        short = pairs.where(~in_index)
        if not short.isEmpty():
            hits = hits.unionByName(index.messages.select(columns).join(short, "channel_id").where(matches))
    return hits.drop("_literal", "_anchor")


def _match(access: DataFrame, messages: DataFrame, index: SubstringIndex | None = None) -> DataFrame:
    """Join (request, channel) access rows to the messages matching each keyword."""
    return access.join(_matches(access, messages, index), ["channel_id", "_pattern"])


def ordered_hits(access: DataFrame, found: DataFrame, by: list[str], newest_first: bool = False,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every request's messages of ``found``, numbered by ``seq``, oldest first unless told otherwise.

    ``access`` (request_id, the columns ``by`` and those to ``keep``) meets ``found`` (``by``,
    message_id, posted_at and more, one row per match) on ``by``. Many requests
    can hit the same messages of a busy channel. So the matches are written once
    in order of time, and a hit is only a request and a place in that order until
    it has its number.
    """
    order = [F.desc("posted_at") if newest_first else F.asc("posted_at"), F.asc("message_id")]
    found = stored(found.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "matches")
    hits = access.select("request_id", *by, *keep).join(found.select(*by, "_place"), by).select("request_id", "_place", *keep)
    return sequence_within(hits, ["request_id"], ["_place"]).join(found, "_place")


def member_visible_channels(t: Tables, viewers: DataFrame) -> DataFrame:
    """Expand ``viewers`` (any rows with user_id) to the channels they may search:
    channels the user is a member of, whose existing workspace the user is also
    a member of. Adds channel_id, workspace_id, channel_name, workspace_name.

    Starting from the viewers keeps the membership joins proportional to the
    requests, not to the whole membership tables.
    """
    cm = t.channel_memberships.select("channel_id", "user_id")
    ch = t.channels.select("channel_id", "workspace_id", F.col("name").alias("channel_name"))
    ws = t.workspaces.select("workspace_id", F.col("name").alias("workspace_name"))
    wm = t.workspace_memberships.select("workspace_id", "user_id")
    return (viewers.join(cm, "user_id")
            .join(ch, "channel_id")
            .join(wm, ["workspace_id", "user_id"], "left_semi")
            .join(ws, "workspace_id"))


def search_member_messages(t: Tables, requests: DataFrame, index: SubstringIndex | None = None) -> DataFrame:
    """Substring search across all of each requester's workspaces.

    ``requests`` has (request_id, user_id, keyword). A message is visible when
    the user is a member of its channel and of that channel's workspace, for
    any channel type. Messages of deleted or unknown senders are kept with a
    NULL ``posted_by``. ``seq`` orders hits oldest first within the request.
    With an ``index`` the messages are those it was written from.
    """
    req = _search_requests(requests.select("request_id", "user_id", "keyword"))
    access = member_visible_channels(t, req)
    names = access.select("channel_id", "channel_name", "workspace_name").distinct()
    found = with_sender_name(_matches(access, t.messages, index), t, name="posted_by").join(names, "channel_id")
    return ordered_hits(access, found, ["channel_id", "_pattern"]).select(
        "request_id", "message_id", "channel_name", "workspace_name", "posted_by", "body", "posted_at", "seq")


def two_smallest_members(t: Tables) -> DataFrame:
    """Per direct channel, its two smallest (username, user_id) members that exist
    in users, as structs ``_first`` and ``_second`` (NULL when missing).

    Two map-side-combined aggregates, so no member pairs are ever enumerated.
    """
    direct = t.channels.where(F.col("type") == "direct").select("channel_id")
    members = t.channel_memberships.select("channel_id", "user_id").join(direct, "channel_id", "left_semi")
    named = members.join(t.users.select("user_id", "username"), "user_id")
    key = F.struct("username", "user_id")
    first = named.groupBy("channel_id").agg(F.min(key).alias("_first"))
    second = (named.join(first, "channel_id")
              .where(F.col("user_id") != F.col("_first.user_id"))
              .groupBy("channel_id").agg(F.min(key).alias("_second")))
    return first.join(second, "channel_id", "left")


def direct_partner_names(t: Tables) -> DataFrame:
    """For every member of every direct channel: the smallest username among the
    channel's other members that exist in users (NULL when there is none)."""
    direct = t.channels.where(F.col("type") == "direct").select("channel_id")
    members = t.channel_memberships.select("channel_id", "user_id").join(direct, "channel_id", "left_semi")
    best = two_smallest_members(t)
    return (members.join(best, "channel_id", "left")
            .select("channel_id", "user_id",
                    F.when(F.col("_first.user_id") != F.col("user_id"), F.col("_first.username"))
                    .otherwise(F.col("_second.username")).alias("partner_name")))


def workspace_search_access(t: Tables, requests: DataFrame) -> DataFrame:
    """(request, channel) rows a workspace search may read, with channel labels.

    The requester must be a member of the workspace. Public channels of the
    workspace are all readable; private and direct ones need channel
    membership. A direct channel is labelled with its partner's username, or
    'Direct Message' when the requester is alone in it.
    """
    wm = t.workspace_memberships.select("workspace_id", "user_id")
    req = requests.join(wm, ["workspace_id", "user_id"], "left_semi")
    ch = t.channels.select("channel_id", "workspace_id", F.col("type").alias("channel_type"),
                           F.col("name").alias("stored_name"))
    public = (req.join(ch.where(F.col("channel_type") == "public"), "workspace_id"))
    cm = t.channel_memberships.select("channel_id", "user_id")
    member_ch = ch.where(F.col("channel_type").isin("private", "direct")).join(cm, "channel_id")
    private = req.join(member_ch, ["workspace_id", "user_id"])
    access = public.unionByName(private)
    partners = direct_partner_names(t)
    access = access.join(partners, ["channel_id", "user_id"], "left")
    label = F.when(F.col("channel_type") == "direct",
                   F.coalesce(F.col("partner_name"), F.lit(DIRECT_FALLBACK_LABEL))) \
        .otherwise(F.col("stored_name"))
    return access.withColumn("channel_name", label).drop("partner_name", "stored_name")


def workspace_search_hits(t: Tables, requests: DataFrame, index: SubstringIndex | None = None) -> DataFrame:
    """Unnumbered hits of the in-workspace search (see ``search_workspace_messages``)."""
    req = _search_requests(requests.select("request_id", "workspace_id", "user_id", "keyword"))
    access = workspace_search_access(t, req)
    hits = _match(access, t.messages, index)
    return with_sender_name(hits, t, require_sender=True)


def search_workspace_messages(t: Tables, requests: DataFrame, index: SubstringIndex | None = None) -> DataFrame:
    """Substring search inside one workspace per request, newest first.

    ``requests`` has (request_id, workspace_id, user_id, keyword). Requesters who
    are not members of the workspace get nothing. Messages whose sender is NULL
    or unknown are dropped. ``seq`` runs by posted_at descending, then
    message_id. With an ``index`` the messages are those it was written from.
    """
    access = workspace_search_access(t, _search_requests(requests.select("request_id", "workspace_id", "user_id", "keyword")))
    found = with_sender_name(_matches(access, t.messages, index), t, require_sender=True)
    return ordered_hits(access, found, ["channel_id", "_pattern"], newest_first=True, keep=("channel_type", "channel_name")).select("request_id", "message_id", "channel_id", "sender_id", "body", "posted_at",
                      "sender_name", "channel_type", "channel_name", "seq")


def search_hit_counts(t: Tables, requests: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Hits of ``search_workspace_messages`` per authorised request, zero included.

    A request is authorised when its user is a member of its workspace; blank
    keywords count 0. Counting is a map-side-combined aggregate joined back.
    """
    if hits is None:
        hits = workspace_search_hits(t, requests)
    wm = t.workspace_memberships.select("workspace_id", "user_id")
    authorised = requests.join(wm, ["workspace_id", "user_id"], "left_semi").select("request_id")
    counts = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_hits"))
    return (authorised.join(counts, "request_id", "left")
            .select("request_id", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits")))


def message_cards(rows: DataFrame, style: str = "timeline") -> DataFrame:
    """Rows with sender_name, posted_at and body (plus channel_type and
    channel_name for the search style) as the pages render them.

    Adds ``initial`` (the sender name's first character upper-cased) and
    ``time_label`` (the UTC time as 'MM-dd HH:mm' for the timeline style, or
    'yyyy-MM-dd HH:mm' for the search style); the search style also adds
    ``channel_label``: '#name' for public and private channels, '@partner' for
    direct ones. Bodies are kept exactly as stored.
    """
    if style not in ("timeline", "search"):
        raise ValueError("style must be 'timeline' or 'search'")
    fmt = "MM-dd HH:mm" if style == "timeline" else "yyyy-MM-dd HH:mm"
    out = rows.withColumn("initial", initial("sender_name")).withColumn("time_label", utc_label("posted_at", fmt))
    if style == "search":
        badge = F.when(F.col("channel_type") == "direct", F.lit("@")).otherwise(F.lit("#"))
        out = out.withColumn("channel_label", F.concat(badge, F.coalesce("channel_name", F.lit(""))))
    return out


def message_cards_timeline(t: Tables) -> DataFrame:
    """Every distinct message as the channel page shows it.

    initial is the sender name's first character upper-cased; time_label is the
    UTC time as 'MM-dd HH:mm'; the body is unchanged.
    """
    msgs = t.messages.select("message_id", "channel_id", "sender_id", "body", "posted_at") \
        .dropDuplicates(["message_id"])
    return message_cards(with_sender_name(msgs, t), "timeline").select(
        "message_id", "channel_id", "initial", "sender_name", "time_label", "body")


def message_cards_search(search_hits: DataFrame) -> DataFrame:
    """In-workspace search hits as the search page shows them.

    time_label is the UTC time as 'yyyy-MM-dd HH:mm'; channel_label is '#name'
    for public and private channels and '@partner' for direct ones.
    """
    return message_cards(search_hits, "search").select(
        "request_id", "message_id", "initial", "sender_name", "time_label", "channel_label", "body")
