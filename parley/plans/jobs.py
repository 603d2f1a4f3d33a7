"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
derives its requests from the request logs, runs the operators and returns the
result DataFrame lazily, ready to be written or collected by the caller. Jobs
that must persist tables write them under a fresh folder in the session's
shared checkpoint folder and return a report DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access as A
from ..operators import accounts as U
from ..operators import archives as V
from ..operators import fulltext as X
from ..operators import ingest as W
from ..operators import integrity as C
from ..operators import invitations as I
from ..operators import mentions as N
from ..operators import messages as M
from ..operators import stewardship as S
from ..operators import substrings as G
from ..schema import ALL_TABLES, CHAT_TABLES
from ..session import scratch_dir, stored
from ..sources.tables import Tables, read_tables, table_row_counts, write_tables
from ..streaming import feeds as L
from . import pages as P
from . import replay as R


# The fixed "now" of the chat data set: all reports and writes use it.
AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _page_views(t: Tables) -> DataFrame:
    """Search requests that name a workspace, read as workspace page views."""
    return t.search_requests.where(F.col("workspace_id").isNotNull()) \
        .select("request_id", "workspace_id", "user_id")


def _cross_workspace_searches(t: Tables) -> DataFrame:
    return t.search_requests.where(F.col("workspace_id").isNull()) \
        .select("request_id", "user_id", "keyword")


def _workspace_searches(t: Tables) -> DataFrame:
    return t.search_requests.where(F.col("workspace_id").isNotNull()) \
        .select("request_id", "workspace_id", "user_id", "keyword")


def _writes(t: Tables, kind: str) -> DataFrame:
    return t.write_requests.where(F.col("kind") == kind)


# -- messages and search -----------------------------------------------------

def channel_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every channel's history, oldest first, with sender names (deleted kept)."""
    return M.channel_timeline(_t(spark, root))


def channel_timeline_known_senders(spark: SparkSession, root: str) -> DataFrame:
    """Every channel's history, only messages whose sender still exists."""
    return M.channel_timeline(_t(spark, root), require_sender=True)


def user_message_history(spark: SparkSession, root: str) -> DataFrame:
    """Everything each user posted, newest first, with workspace and channel."""
    return M.user_message_history(_t(spark, root))


def user_message_history_oldest_first(spark: SparkSession, root: str) -> DataFrame:
    """Everything each user posted, oldest first (the form a per-user audit reads)."""
    return M.user_message_history(_t(spark, root), ascending=True)


def search_member_messages(spark: SparkSession, root: str) -> DataFrame:
    """Cross-workspace keyword search for every search request without a workspace."""
    t = _t(spark, root)
    return M.search_member_messages(t, _cross_workspace_searches(t))


def search_workspace_messages(spark: SparkSession, root: str) -> DataFrame:
    """In-workspace keyword search for every search request naming a workspace."""
    t = _t(spark, root)
    return M.search_workspace_messages(t, _workspace_searches(t))


def build_substring_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the index that substring searches look keywords up in; return how often each piece occurs."""
    index = G.write_substring_index(_t(spark, root).messages, scratch_dir(spark, "substrings"))
    return index.pieces.groupBy("piece").agg(F.sum(F.bit_count("mask")).alias("n_messages"))


def search_indexed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the substring index, then serve every in-workspace keyword search from it."""
    t = _t(spark, root)
    index = G.write_substring_index(t.messages, scratch_dir(spark, "substrings"))
    return M.search_workspace_messages(t, _workspace_searches(t), index)


def search_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hit count per authorised in-workspace search request."""
    t = _t(spark, root)
    return M.search_hit_counts(t, _workspace_searches(t))


def mention_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Every user's mentions in channels they can read, with when they next wrote there."""
    return N.mention_inbox(_t(spark, root))


def message_cards_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every message as a channel-page card."""
    return M.message_cards_timeline(_t(spark, root))


def message_cards_search(spark: SparkSession, root: str) -> DataFrame:
    """In-workspace search hits as search-page cards."""
    t = _t(spark, root)
    return M.message_cards_search(M.workspace_search_hits(t, _workspace_searches(t)))


# -- directory and access ----------------------------------------------------

def _distinct_keys(t: Tables, column: str) -> DataFrame:
    return t.write_requests.where(F.col(column).isNotNull()) \
        .select(F.col(column).alias("lookup_key")).distinct()


def resolve_users_by_username(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every distinct username named in the write log to an account."""
    t = _t(spark, root)
    return A.resolve_users(t, _distinct_keys(t, "username"), by="username")


def resolve_users_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every distinct e-mail named in the write log to an account."""
    t = _t(spark, root)
    return A.resolve_users(t, _distinct_keys(t, "email"), by="email")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Accounts joined with their profiles."""
    return A.user_profiles(_t(spark, root))


def workspace_admins(spark: SparkSession, root: str) -> DataFrame:
    """Administrators of every workspace."""
    return A.workspace_admins(_t(spark, root))


def workspace_admins_with_profile(spark: SparkSession, root: str) -> DataFrame:
    """Administrators who have a profile, with nickname and joining time."""
    return A.workspace_admins(_t(spark, root), with_profile=True)


def workspace_roster(spark: SparkSession, root: str) -> DataFrame:
    """Member list of every workspace."""
    return A.workspace_roster(_t(spark, root))


def workspace_invite_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per page view, the other members who can be invited to a channel."""
    t = _t(spark, root)
    return A.workspace_members_for_viewers(t, _page_views(t), exclude_viewer=True)


def dm_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per page view, the members one can message directly, the viewer flagged."""
    t = _t(spark, root)
    return A.workspace_members_for_viewers(t, _page_views(t), exclude_viewer=False)


def user_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Every user's joined workspaces as dashboard cards."""
    return A.user_workspaces(_t(spark, root))


def workspace_access(spark: SparkSession, root: str) -> DataFrame:
    """The workspace membership gate per page view."""
    t = _t(spark, root)
    return A.workspace_access(t, _page_views(t))


def workspace_access_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Membership check by normalised e-mail for every workspace invitation request."""
    t = _t(spark, root)
    req = _writes(t, "invite_to_workspace").where(F.col("email").isNotNull())
    return A.workspace_access_by_email(t, req)


def visible_channels(spark: SparkSession, root: str) -> DataFrame:
    """Per page view, the sidebar's channels, oldest first."""
    t = _t(spark, root)
    return A.visible_channels(t, _page_views(t))


def channel_members(spark: SparkSession, root: str) -> DataFrame:
    """Every channel with its members."""
    return A.channel_members(_t(spark, root))


def channel_members_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Channel lookups by (workspace, exact name) from channel-creation requests."""
    t = _t(spark, root)
    return A.channel_members_by_name(t, _writes(t, "create_channel").select("request_id", "workspace_id", "name"))


def channel_access(spark: SparkSession, root: str) -> DataFrame:
    """The channel page verdict for every posting request read as a page open."""
    t = _t(spark, root)
    req = _writes(t, "post_message").select("request_id", "workspace_id", "channel_id",
                                            F.col("actor_id").alias("user_id"))
    return A.channel_access(t, req)


def find_direct_channels(spark: SparkSession, root: str) -> DataFrame:
    """The shared direct channel for every open-direct-channel request."""
    t = _t(spark, root)
    return A.find_direct_channels(t, _writes(t, "open_direct_channel"))


def direct_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Per page view, the viewer's direct conversations, one per partner."""
    t = _t(spark, root)
    return A.direct_conversations(t, _page_views(t))


def direct_channel_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header each member sees on each direct channel page."""
    return A.direct_channel_headers(_t(spark, root))


# -- invitations ---------------------------------------------------------------

def stale_invite_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per public channel, invitations older than five days not answered by joining."""
    return I.stale_invite_counts(_t(spark, root), AS_OF)


def stale_pending_invite_counts(spark: SparkSession, root: str) -> DataFrame:
    """As stale_invite_counts, counting only invitations still pending."""
    return I.stale_invite_counts(_t(spark, root), AS_OF, pending_only=True)


def pending_workspace_invitations(spark: SparkSession, root: str) -> DataFrame:
    """Open invitations addressed to each registered address."""
    return I.pending_workspace_invitations(_t(spark, root), AS_OF)


def actionable_invitations(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the open invitations they can act on."""
    return I.actionable_invitations(_t(spark, root), AS_OF)


def has_pending_workspace_invitation(spark: SparkSession, root: str) -> DataFrame:
    """Open-invitation screen for every workspace invitation request."""
    t = _t(spark, root)
    return I.has_pending_workspace_invitation(t, _writes(t, "invite_to_workspace"), AS_OF)


def has_pending_channel_invitation(spark: SparkSession, root: str) -> DataFrame:
    """Pending-invitation screen for every channel invitation request."""
    t = _t(spark, root)
    req = _writes(t, "invite_to_channel").select("request_id", "channel_id",
                                                 F.col("target_id").alias("invitee_id"))
    return I.has_pending_channel_invitation(t, req)


def pending_channel_invitations(spark: SparkSession, root: str) -> DataFrame:
    """Per page view, pending invitations to private channels of the workspace."""
    t = _t(spark, root)
    return I.pending_channel_invitations(t, _page_views(t))


def dashboard_view(spark: SparkSession, root: str) -> DataFrame:
    """Every user's workspace and invitation counts."""
    return I.dashboard_view(_t(spark, root), AS_OF)


# -- tables, integrity and erasure ---------------------------------------------

def read_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the eleven tables with their declared schemas; row count per table.

    Fails, naming the table, when a declared column is missing or mistyped.
    """
    return table_row_counts(read_tables(spark, root, ALL_TABLES), ALL_TABLES)


def write_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the nine chat tables to a fresh folder as a full refresh."""
    return write_tables(_t(spark, root), scratch_dir(spark, "tables"), mode="refresh", for_lookups=True)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Channel invitations reduced to their references, refilled with defaults."""
    rows = _t(spark, root).channel_invitations.select("channel_id", "inviter_id", "invitee_id")
    return C.apply_defaults("channel_invitations", rows, AS_OF)


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns and out-of-domain enum values."""
    return C.audit_columns(_t(spark, root))


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary and unique key values."""
    return C.audit_unique_keys(_t(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parents."""
    return C.audit_foreign_keys(_t(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the three audits, write their findings, and summarise per table and rule."""
    t = _t(spark, root)
    out = scratch_dir(spark, "integrity")
    C.audit_columns(t).write.parquet(f"{out}/column_findings.parquet")
    C.audit_unique_keys(t).write.parquet(f"{out}/key_findings.parquet")
    C.audit_foreign_keys(t).write.parquet(f"{out}/reference_findings.parquet")
    summary = C.integrity_summary(
        spark.read.parquet(f"{out}/column_findings.parquet"),
        spark.read.parquet(f"{out}/key_findings.parquet"),
        spark.read.parquet(f"{out}/reference_findings.parquet"),
    )
    summary.write.parquet(f"{out}/summary.parquet")
    return spark.read.parquet(f"{out}/summary.parquet")


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Classify every row once, then write the clean tables, the quarantine and
    its counts from that to a fresh folder; return the quarantine."""
    t = _t(spark, root)
    out = scratch_dir(spark, "quarantine")
    classified = C.classify_rows(t)
    C.quarantine_rows(classified).write.parquet(f"{out}/quarantine.parquet")
    write_tables(Tables(spark, None, C.clean_rows(classified)), f"{out}/clean", mode="refresh", names=CHAT_TABLES)
    q = spark.read.parquet(f"{out}/quarantine.parquet")
    q.groupBy("table_name", "reason").count().write.parquet(f"{out}/quarantine_counts.parquet")
    return q


def _targets(t: Tables, kind: str, name: str) -> DataFrame:
    return _writes(t, kind).select(F.col("target_id").alias(name))


def delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase every user named by a delete_user request; write the next snapshot."""
    t = _t(spark, root)
    nxt, report, refused = C.delete_users(t, _targets(t, "delete_user", "user_id"))
    out = scratch_dir(spark, "delete_users")
    write_tables(nxt, f"{out}/tables", mode="refresh",
                 names=("users", "profiles", "workspace_memberships", "channel_memberships", "messages"))
    refused.write.parquet(f"{out}/refused.parquet")
    return report


def delete_channels(spark: SparkSession, root: str) -> DataFrame:
    """Erase every channel named by a delete_channel request; write the next snapshot."""
    t = _t(spark, root)
    nxt, report = C.delete_channels(t, _targets(t, "delete_channel", "channel_id"))
    write_tables(nxt, f"{scratch_dir(spark, 'delete_channels')}/tables", mode="refresh",
                 names=("channels", "channel_memberships", "channel_invitations", "messages"))
    return report


def delete_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Erase every workspace named by a delete_workspace request; write the next snapshot."""
    t = _t(spark, root)
    nxt, report = C.delete_workspaces(t, _targets(t, "delete_workspace", "workspace_id"))
    write_tables(nxt, f"{scratch_dir(spark, 'delete_workspaces')}/tables", mode="refresh",
                 names=("workspaces", "workspace_memberships", "workspace_invitations", "channels",
                        "channel_memberships", "channel_invitations", "messages"))
    return report


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables with accounts of one address united; return what every account became."""
    t = _t(spark, root)
    out = scratch_dir(spark, "merge_accounts")
    duplicates = stored(U.duplicate_accounts(t.users), "duplicate-accounts")
    write_tables(U.merge_accounts(t, duplicates), f"{out}/tables", mode="refresh")
    U.merge_report(t, duplicates).write.parquet(f"{out}/accounts.parquet")
    return spark.read.parquet(f"{out}/accounts.parquet")


# -- bulk ingestion ----------------------------------------------------------------

BATCH_ID = "write-log"


def _persist(spark: SparkSession, label: str, result: W.IngestResult) -> DataFrame:
    """Write a batch's report, rejections, appended rows and updated tables to a
    fresh folder, and return the report as written."""
    out = scratch_dir(spark, label)
    result.report.write.parquet(f"{out}/report.parquet")
    report = spark.read.parquet(f"{out}/report.parquet")
    W.IngestResult(report).rejected().write.parquet(f"{out}/rejected.parquet")
    for table, rows in result.inserts.items():
        W._conform(table, rows).write.mode("append").parquet(f"{out}/appended/{table}.parquet")
    if result.updates:
        write_tables(Tables(spark, None, result.updates), f"{out}/updated", mode="refresh",
                     names=tuple(result.updates))
    return report


def post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Apply every post_message request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "post_message").select("request_id", "workspace_id", "channel_id",
                                            F.col("actor_id").alias("sender_id"), "body")
    return _persist(spark, "post_messages", W.post_messages(t, req, AS_OF, BATCH_ID))


def create_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Apply every create_workspace request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "create_workspace").select("request_id", F.col("actor_id").alias("creator_id"),
                                                "name", "description")
    return _persist(spark, "create_workspaces", W.create_workspaces(t, req, AS_OF, BATCH_ID))


def invite_to_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Apply every invite_to_workspace request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "invite_to_workspace").select("request_id", "workspace_id",
                                                   F.col("actor_id").alias("inviter_id"), "email")
    return _persist(spark, "invite_to_workspaces", W.invite_to_workspaces(t, req, AS_OF, BATCH_ID))


def accept_workspace_invitations(spark: SparkSession, root: str) -> DataFrame:
    """Apply every accept_workspace_invitation request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "accept_workspace_invitation").select("request_id", "invitation_id", "workspace_id",
                                                           F.col("actor_id").alias("user_id"))
    return _persist(spark, "accept_workspace_invitations",
                    W.accept_workspace_invitations(t, req, AS_OF, BATCH_ID))


def _channel_requests(t: Tables) -> DataFrame:
    return _writes(t, "create_channel").select("request_id", "workspace_id",
                                               F.col("actor_id").alias("creator_id"), "name", "channel_type")


def create_channels(spark: SparkSession, root: str) -> DataFrame:
    """Apply every create_channel request with the application's rules."""
    t = _t(spark, root)
    return _persist(spark, "create_channels", W.create_channels(t, _channel_requests(t), AS_OF, BATCH_ID))


def create_public_channels_script(spark: SparkSession, root: str) -> DataFrame:
    """Apply every create_channel request in the plain form: public channels, raw names, no outsiders."""
    t = _t(spark, root)
    return _persist(spark, "create_public_channels",
                    W.create_channels(t, _channel_requests(t), AS_OF, BATCH_ID, normalize=False))


def get_or_create_direct_channels(spark: SparkSession, root: str) -> DataFrame:
    """Apply every open_direct_channel request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "open_direct_channel").select("request_id", "workspace_id", "actor_id", "target_id")
    return _persist(spark, "direct_channels", W.get_or_create_direct_channels(t, req, AS_OF, BATCH_ID))


def invite_to_channels(spark: SparkSession, root: str) -> DataFrame:
    """Apply every invite_to_channel request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "invite_to_channel").select("request_id", "workspace_id", "channel_id",
                                                 F.col("actor_id").alias("inviter_id"),
                                                 F.col("target_id").alias("invitee_id"))
    return _persist(spark, "invite_to_channels", W.invite_to_channels(t, req, AS_OF, BATCH_ID))


def accept_channel_invitations(spark: SparkSession, root: str) -> DataFrame:
    """Apply every accept_channel_invitation request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "accept_channel_invitation").select("request_id", "invitation_id",
                                                         F.col("actor_id").alias("user_id"))
    return _persist(spark, "accept_channel_invitations",
                    W.accept_channel_invitations(t, req, AS_OF, BATCH_ID))


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Apply every register_user request of the write log."""
    t = _t(spark, root)
    req = _writes(t, "register_user").select("request_id", "email", "username", "password_hash", "nickname")
    return _persist(spark, "register_users", W.register_users(t, req, AS_OF, BATCH_ID))


# -- full-text ---------------------------------------------------------------------

def build_term_postings(spark: SparkSession, root: str) -> DataFrame:
    """Write the postings table of all messages, range-partitioned and sorted by
    term so lookups of one term touch few files; a common term spans several.
    Return the table as written."""
    out = f"{scratch_dir(spark, 'postings')}/postings.parquet"
    X.sorted_postings(_t(spark, root).messages).write.parquet(out)
    return spark.read.parquet(out)


def search_fulltext(spark: SparkSession, root: str) -> DataFrame:
    """Stemmed whole-word search for every search request without a workspace."""
    t = _t(spark, root)
    return X.search_fulltext(t, _cross_workspace_searches(t))


# -- streaming -----------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def live_channel_feed(spark: SparkSession, root: str) -> DataFrame:
    """Run the live feed over the message log until caught up; return the feed."""
    out, ck = _stream_dirs(spark, "feed")
    L.live_channel_feed(spark, root, out, ck)
    return L.read_feed(spark, out)


def stream_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Post from the write log read as a stream until caught up; return the outcomes."""
    out, ck = _stream_dirs(spark, "posting")
    L.stream_post_messages(spark, root, out, ck, AS_OF)
    return L.read_output(spark, f"{out}/outcomes", L.POST_SCHEMA).select(
        "request_id", "outcome", "channel_id", "sender_id", "body")


def stream_term_postings(spark: SparkSession, root: str) -> DataFrame:
    """Index the message log as a stream until caught up; return the postings."""
    out, ck = _stream_dirs(spark, "postings-stream")
    L.stream_term_postings(spark, root, out, ck)
    return L.read_output(spark, out, L.POSTINGS_SCHEMA)


def live_sidebar(spark: SparkSession, root: str) -> DataFrame:
    """Maintain sidebars from the channel, membership and invitation tables read
    as change streams until caught up; return every member's latest sidebar."""
    out, ck = _stream_dirs(spark, "sidebar")
    L.live_sidebar(spark, root, out, ck)
    return L.latest_sidebars(spark, out)


# -- usage, breaches, personal data, stored text -----------------------------------------

def workspace_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily messages, people posting, new members, channels and invitations of every workspace."""
    return S.workspace_activity(_t(spark, root))


def audit_access_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Channels, memberships, invitations and posts by people outside the workspace or channel."""
    return S.audit_access_breaches(_t(spark, root))


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many members of each joining week still post in every week after, by workspace."""
    return S.member_retention(_t(spark, root), AS_OF)


def export_workspace_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every workspace's members, channels and messages to a folder of its own; return the manifest."""
    return stored(V.write_workspace_archives(_t(spark, root), scratch_dir(spark, "archives")), "archive-manifest")


def export_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Write all that the tables hold about each user, sorted by user; return its index."""
    out = scratch_dir(spark, "personal-data")
    index = None
    for section, rows in S.personal_records(_t(spark, root)).items():
        path = f"{out}/{section}.parquet"
        rows.sortWithinPartitions("user_id", "record_id").write.parquet(path)
        part = spark.read.parquet(path).select("user_id", F.lit(section).alias("section"), "record_id", "recorded_at")
        index = part if index is None else index.unionByName(part)
    return index


def normalise_stored_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables with names, addresses and bodies as today's write rules store them, and the
    values left as they are; return every differing value with its outcome."""
    t = _t(spark, root)
    changes = stored(S.text_changes(t), "text-changes")
    out = scratch_dir(spark, "normalised")
    after = S.with_text_changes(t, changes)
    for name in ("workspaces", "workspace_invitations", "channels", "messages"):
        after[name].write.parquet(f"{out}/{name}.parquet")
    changes.where("outcome <> 'changed'").write.parquet(f"{out}/left_unchanged.parquet")
    return changes


# -- pages and whole-log replay --------------------------------------------------------

def channel_page(spark: SparkSession, root: str) -> DataFrame:
    """Serve every post_message request as a channel page open."""
    t = _t(spark, root)
    req = _writes(t, "post_message").select("request_id", "workspace_id", "channel_id",
                                            F.col("actor_id").alias("user_id"))
    return P.channel_page(t, req)


def search_page(spark: SparkSession, root: str) -> DataFrame:
    """Serve every in-workspace search request as a search page."""
    t = _t(spark, root)
    return P.search_page(t, _workspace_searches(t))


def workspace_overview(spark: SparkSession, root: str) -> DataFrame:
    """The nested sidebar row for every workspace page view."""
    t = _t(spark, root)
    return P.workspace_overview(t, _page_views(t))


def replay_write_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole write log; write the next snapshot; return every outcome."""
    t = _t(spark, root)
    nxt, outcomes = R.replay_write_requests(t, t.write_requests, AS_OF)
    out = scratch_dir(spark, "replay")
    write_tables(nxt, f"{out}/tables", mode="refresh")
    outcomes.write.parquet(f"{out}/outcomes.parquet")
    return spark.read.parquet(f"{out}/outcomes.parquet")
