"""Invitation reports and screens.

Workspace invitations name an e-mail address and are live while
``expiry_at > as_of``. Channel invitations name an existing user; their stored
expiry is never read, so an expired pending invitation still shows and still
blocks a new one. ``as_of`` replaces the wall clock and is always passed in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_email
from ..functions.time import instant
from ..sources.tables import Tables


def _ts(as_of: dt.datetime):
    return instant(as_of)


def stale_invite_counts(t: Tables, as_of: dt.datetime, days: int = 5,
                        pending_only: bool = False, scope: DataFrame | None = None) -> DataFrame:
    """Per public channel, channel invitations created before ``as_of - days``
    whose invitee has not joined the channel.

    Rows are counted, not people; expiry is ignored; every status counts unless
    ``pending_only``. Channels with a zero count are absent. ``scope`` (rows
    with workspace_id) limits the report to those workspaces.
    """
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(days))
    ci = t.channel_invitations.where(F.col("created_at") < cutoff)
    if pending_only:
        ci = ci.where(F.col("status") == "pending")
    ci = ci.select("channel_id", F.col("invitee_id").alias("user_id"))
    cm = t.channel_memberships.select("channel_id", "user_id")
    open_rows = ci.join(cm, ["channel_id", "user_id"], "left_anti")
    counts = open_rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("pending_invites_count"))
    ch = t.channels.where(F.col("type") == "public") \
        .select("workspace_id", "channel_id", F.col("name").alias("channel_name"))
    if scope is not None:
        ch = ch.join(scope.select("workspace_id"), "workspace_id", "left_semi")
    return ch.join(counts, "channel_id").select(
        "workspace_id", "channel_id", "channel_name", "pending_invites_count")


def open_workspace_invitations(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Pending, unexpired workspace invitations whose workspace and inviter exist,
    with workspace and inviter names, keyed by the stored address."""
    wi = t.workspace_invitations.where((F.col("status") == "pending") & (F.col("expiry_at") > _ts(as_of)))
    ws = t.workspaces.select("workspace_id", F.col("name").alias("workspace_name"))
    inviters = t.users.select(F.col("user_id").alias("inviter_id"), F.col("username").alias("inviter_name"))
    return (wi.select("invitation_id", "workspace_id", "inviter_id", F.col("invitee_email").alias("email"))
            .join(ws, "workspace_id").join(inviters, "inviter_id")
            .select("email", "invitation_id", "workspace_id", "workspace_name", "inviter_name"))


def pending_workspace_invitations(t: Tables, as_of: dt.datetime, scope: DataFrame | None = None) -> DataFrame:
    """Open invitations for each registered address (trimmed and lower-cased).

    An invitation belongs to a key when its stored address equals the key
    exactly, so stored addresses with capitals or spaces match no key.
    ``scope`` (rows with email) gives the addresses to look up instead of every
    registered one; they are normalised the same way, and NULL gives none.
    """
    source = t.users if scope is None else scope
    keys = source.select(normalize_email("email").alias("email")).where(F.col("email").isNotNull()).distinct()
    return keys.join(open_workspace_invitations(t, as_of), "email")


def actionable_invitations(t: Tables, as_of: dt.datetime, scope: DataFrame | None = None) -> DataFrame:
    """Per user, open invitations to the user's normalised address for workspaces
    the user has not joined (any role); ``scope`` (rows with user_id) limits it
    to those users."""
    users = t.users.select("user_id", normalize_email("email").alias("email"))
    if scope is not None:
        users = users.join(scope.select("user_id"), "user_id", "left_semi")
    rows = users.join(open_workspace_invitations(t, as_of), "email")
    rows = rows.join(t.workspace_memberships.select("workspace_id", "user_id"),
                     ["workspace_id", "user_id"], "left_anti")
    return rows.select("user_id", "invitation_id", "workspace_id", "workspace_name", "inviter_name")


def has_pending_workspace_invitation(t: Tables, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Screen (request_id, workspace_id, email) requests for an open, unexpired
    invitation to the same workspace and exactly the normalised address."""
    live = (t.workspace_invitations
            .where((F.col("status") == "pending") & (F.col("expiry_at") > _ts(as_of)))
            .select("workspace_id", F.col("invitee_email").alias("_email"))
            .distinct().withColumn("_hit", F.lit(True)))
    req = requests.select("request_id", "workspace_id", normalize_email("email").alias("_email"))
    return req.join(live, ["workspace_id", "_email"], "left").select(
        "request_id", F.col("_hit").isNotNull().alias("has_pending"))


def has_pending_channel_invitation(t: Tables, requests: DataFrame) -> DataFrame:
    """Screen (request_id, channel_id, invitee_id) requests for an invitation still
    marked pending, however old."""
    live = (t.channel_invitations.where(F.col("status") == "pending")
            .select("channel_id", "invitee_id").distinct().withColumn("_hit", F.lit(True)))
    req = requests.select("request_id", "channel_id", "invitee_id")
    return req.join(live, ["channel_id", "invitee_id"], "left").select(
        "request_id", F.col("_hit").isNotNull().alias("has_pending"))


def has_pending_invitation(t: Tables, requests: DataFrame, kind: str, as_of: dt.datetime) -> DataFrame:
    """Screen candidates for an open invitation: ``kind`` 'workspace' takes
    (request_id, workspace_id, email) and checks expiry; 'channel' takes
    (request_id, channel_id, invitee_id) and ignores it."""
    if kind == "workspace":
        return has_pending_workspace_invitation(t, requests, as_of)
    if kind == "channel":
        return has_pending_channel_invitation(t, requests)
    raise ValueError("kind must be 'workspace' or 'channel'")


def pending_channel_invitations(t: Tables, views: DataFrame) -> DataFrame:
    """Per page view, the viewer's pending invitations to private channels of the
    workspace, with the inviter's name. Expiry is ignored."""
    ci = t.channel_invitations.where(F.col("status") == "pending") \
        .select("invitation_id", "channel_id", "inviter_id", F.col("invitee_id").alias("user_id"))
    ch = t.channels.where(F.col("type") == "private") \
        .select("channel_id", "workspace_id", F.col("name").alias("channel_name"),
                F.col("type").alias("channel_type"))
    inviters = t.users.select(F.col("user_id").alias("inviter_id"), F.col("username").alias("inviter_name"))
    return (views.select("request_id", "workspace_id", "user_id")
            .join(ci, "user_id")
            .join(ch, ["channel_id", "workspace_id"])
            .join(inviters, "inviter_id")
            .select("request_id", "invitation_id", "channel_name", "channel_id", "channel_type",
                    "inviter_name"))


def dashboard_view(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per user: joined workspaces that exist, and actionable invitations."""
    n_ws = (t.workspace_memberships.select("workspace_id", "user_id")
            .join(t.workspaces.select("workspace_id"), "workspace_id", "left_semi")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_workspaces")))
    n_inv = actionable_invitations(t, as_of).groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("n_invitations"))
    return (t.users.select("user_id", "username")
            .join(n_ws, "user_id", "left").join(n_inv, "user_id", "left")
            .select("user_id", "username",
                    F.coalesce("n_workspaces", F.lit(0)).cast("long").alias("n_workspaces"),
                    F.coalesce("n_invitations", F.lit(0)).cast("long").alias("n_invitations")))
