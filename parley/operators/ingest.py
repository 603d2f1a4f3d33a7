"""Validated bulk ingestion: the application's write paths applied to batches.

Each operator takes the input tables, a DataFrame of requests with a unique,
increasing ``request_id`` and the batch's ``as_of`` instant. It returns an
:class:`IngestResult` with one report row per request (outcome is 'accepted'
-- or 'found'/'created' for direct channels -- or the first failing reason),
the rows to append per table, and any tables whose rows were updated.

**The result equals replaying the requests one at a time in request_id order**,
each seeing the input tables plus the rows accepted before it. Instead of a
sequential loop, the replay is expressed with set operations:

* checks that depend only on the input tables are joins against distinct keys;
* a key that can be claimed once in a batch (an open invitation, a channel
  name, a membership) is settled by "the first request per key that passes
  every other check wins": a map-side-combined ``min(request_id)`` per key,
  joined back, so a hot key never lands in one task;
* each batch's decisions (one row per request) are checkpointed once, so the
  report, the appended rows and the rejections all read the same decided rows
  instead of re-running the checks;
* registration has two unique keys (e-mail and username), where one pass is not
  enough; conflicts that form chains are settled in order, a bounded number of
  requests at a time.

New ids are the md5 of (table, batch id, request id) in UUID layout: stable
under task retries and reproducible when parent and child rows are written by
separate actions.

The access checks reproduce the application's, holes included; they are **not
a security boundary** (posting checks only workspace membership; workspace
invitations do not check the inviter; channel invitations check neither the
inviter's channel nor the invitee's workspace).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, java_trim, new_id, normalize_channel_name, normalize_email
from ..functions.time import days_after, instant
from .access import direct_channel_matches
from ..schema import CHANNEL_TYPES, SCHEMAS
from ..session import pin
from ..sources.tables import Tables

INVITATION_LIFETIME_DAYS = 7


@dataclass
class IngestResult:
    """Per-request report, rows to append per table, and replaced tables."""

    report: DataFrame
    inserts: dict[str, DataFrame] = field(default_factory=dict)
    updates: dict[str, DataFrame] = field(default_factory=dict)

    def rejected(self, accepted=("accepted", "found", "created")) -> DataFrame:
        return self.report.where(~F.col("outcome").isin(*accepted)) \
            .select("request_id", F.col("outcome").alias("reason"))

    def apply(self, t: Tables) -> Tables:
        """The next snapshot: updated tables replaced, inserts appended."""
        frames = dict(self.updates)
        for name, rows in self.inserts.items():
            base = frames.get(name, t[name])
            frames[name] = base.unionByName(_conform(name, rows))
        return t.replace(**frames)


def _conform(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def _flag(keys: DataFrame, name: str) -> DataFrame:
    """Key rows that may repeat, made distinct, with a TRUE marker for left joins."""
    return keys.distinct().withColumn(name, F.lit(True))


def _key_flag(keys: DataFrame, name: str) -> DataFrame:
    """Values of a key the schema makes unique (a primary key or membership
    pair), with a TRUE marker; no dedupe shuffle is needed."""
    return keys.withColumn(name, F.lit(True))


def _has(name: str) -> F.Column:
    return F.col(name).isNotNull()


def _first_reason(checks: list[tuple[F.Column, str]]) -> F.Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _first_passing(df: DataFrame, keys: list[str], passes: F.Column, name: str = "_first") -> DataFrame:
    """Add ``name``: the smallest request_id in the row's key group that passes."""
    firsts = df.where(passes).groupBy(*keys).agg(F.min("request_id").alias(name))
    return df.join(firsts, keys, "left")


def _member_flag(t: Tables, ws_col: str, user_col: str, name: str) -> DataFrame:
    return _key_flag(t.workspace_memberships.select(F.col("workspace_id").alias(ws_col),
                                                F.col("user_id").alias(user_col)), name)


def _user_flag(t: Tables, col: str, name: str) -> DataFrame:
    return _key_flag(t.users.select(F.col("user_id").alias(col)), name)


# -- posting -----------------------------------------------------------------------

def post_messages(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch",
                  materialize: bool = True) -> IngestResult:
    """Post messages. Requests: (request_id, workspace_id, channel_id, sender_id, body).

    Reasons: 'not_workspace_member' (sender not in the named workspace; the
    channel's workspace and channel membership are not checked), 'blank_body',
    'null_value' (no channel), 'unknown_reference' (channel or sender missing).
    Requests are independent, so with ``materialize=False`` (no checkpoint of
    the decisions) the same plan runs directly on a stream.
    """
    rows = (req.select("request_id", "workspace_id", "channel_id", "sender_id", "body")
            .join(_member_flag(t, "workspace_id", "sender_id", "_wm"), ["workspace_id", "sender_id"], "left")
            .join(_key_flag(t.channels.select("channel_id"), "_ch"), "channel_id", "left")
            .join(_user_flag(t, "sender_id", "_u"), "sender_id", "left"))
    reason = _first_reason([
        (~_has("_wm"), "not_workspace_member"),
        (is_blank("body"), "blank_body"),
        (F.col("channel_id").isNull(), "null_value"),
        (~_has("_ch") | ~_has("_u"), "unknown_reference"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("messages"), F.lit(batch_id), "request_id")).alias("message_id"),
        "channel_id", "sender_id", F.when(ok, java_trim("body")).alias("body"))
    if materialize:
        report = pin(report)
    inserts = report.where(ok).select(
        "message_id", "channel_id", "sender_id", "body", instant(as_of).alias("posted_at"))
    return IngestResult(report, {"messages": inserts})


# -- workspaces --------------------------------------------------------------------

def create_workspaces(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch") -> IngestResult:
    """Create workspaces. Requests: (request_id, creator_id, name, description).

    Reasons: 'blank_name', 'null_value' (no creator), 'unknown_reference' (no
    such user). Name and description are trimmed (a NULL description stays
    NULL). The creator becomes administrator. Names may repeat, so requests
    are independent.
    """
    rows = req.select("request_id", "creator_id", "name", "description") \
        .join(_user_flag(t, "creator_id", "_u"), "creator_id", "left")
    reason = _first_reason([
        (is_blank("name"), "blank_name"),
        (F.col("creator_id").isNull(), "null_value"),
        (~_has("_u"), "unknown_reference"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("workspaces"), F.lit(batch_id), "request_id")).alias("workspace_id"),
        F.when(ok, java_trim("name")).alias("name"), F.when(ok, java_trim("description")).alias("description"),
        "creator_id"))
    acc = report.where(ok)
    now = instant(as_of)
    return IngestResult(report, {
        "workspaces": acc.select("workspace_id", "name", "description", "creator_id", now.alias("created_at")),
        "workspace_memberships": acc.select("workspace_id", F.col("creator_id").alias("user_id"),
                                            F.lit("administrator").alias("role"), now.alias("joined_at")),
    })


def invite_to_workspaces(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch") -> IngestResult:
    """Invite e-mail addresses. Requests: (request_id, workspace_id, inviter_id, email).

    The address is trimmed and lower-cased. Reasons: 'blank_email', 'member'
    (a member's stored address equals it exactly), 'duplicate' (an open,
    unexpired invitation for the workspace and address exists, including one
    accepted earlier in the batch), 'null_value', 'unknown_reference'.
    """
    now = instant(as_of)
    member_emails = _key_flag(t.workspace_memberships.select("workspace_id", "user_id")
                          .join(t.users.select("user_id", F.col("email").alias("_email")), "user_id")
                          .select("workspace_id", "_email").distinct(), "_member")
    open_inv = _flag(t.workspace_invitations
                     .where((F.col("status") == "pending") & (F.col("expiry_at") > now))
                     .select("workspace_id", F.col("invitee_email").alias("_email")), "_open")
    rows = (req.select("request_id", "workspace_id", "inviter_id", normalize_email("email").alias("_email"))
            .join(member_emails, ["workspace_id", "_email"], "left")
            .join(open_inv, ["workspace_id", "_email"], "left")
            .join(_key_flag(t.workspaces.select("workspace_id"), "_ws"), "workspace_id", "left")
            .join(_user_flag(t, "inviter_id", "_u"), "inviter_id", "left"))
    blank = F.col("_email").isNull() | (F.length("_email") == 0)
    nulls = F.col("workspace_id").isNull() | F.col("inviter_id").isNull()
    missing = ~_has("_ws") | ~_has("_u")
    passes = ~blank & ~_has("_member") & ~_has("_open") & ~nulls & ~missing
    rows = _first_passing(rows, ["workspace_id", "_email"], passes)
    reason = _first_reason([
        (blank, "blank_email"),
        (_has("_member"), "member"),
        (_has("_open") | (F.col("request_id") > F.col("_first")), "duplicate"),
        (nulls, "null_value"),
        (missing, "unknown_reference"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("workspace_invitations"), F.lit(batch_id), "request_id")).alias("invitation_id"),
        "workspace_id", F.col("_email").alias("invitee_email"), "inviter_id"))
    inserts = report.where(ok).select(
        "invitation_id", "workspace_id", "inviter_id", "invitee_email", F.lit("pending").alias("status"),
        now.alias("created_at"), days_after(as_of, INVITATION_LIFETIME_DAYS).alias("expiry_at"))
    return IngestResult(report.drop("inviter_id"), {"workspace_invitations": inserts})


def accept_workspace_invitations(t: Tables, req: DataFrame, as_of: dt.datetime,
                                 batch_id: str = "batch") -> IngestResult:
    """Accept workspace invitations. Requests: (request_id, invitation_id, workspace_id, user_id).

    As in the application, the invitation's existence, owner, workspace,
    status and expiry are never checked. Reasons: 'already_member' (including
    memberships added earlier in the batch), 'null_value', 'unknown_reference'.
    An accepted request adds a 'member' row and, if the named invitation exists,
    marks it accepted.
    """
    rows = (req.select("request_id", "invitation_id", "workspace_id", "user_id")
            .join(_member_flag(t, "workspace_id", "user_id", "_wm"), ["workspace_id", "user_id"], "left")
            .join(_key_flag(t.workspaces.select("workspace_id"), "_ws"), "workspace_id", "left")
            .join(_user_flag(t, "user_id", "_u"), "user_id", "left")
            .join(_key_flag(t.workspace_invitations.select("invitation_id"), "_inv"), "invitation_id", "left"))
    nulls = F.col("workspace_id").isNull() | F.col("user_id").isNull()
    missing = ~_has("_ws") | ~_has("_u")
    rows = _first_passing(rows, ["workspace_id", "user_id"], ~_has("_wm") & ~nulls & ~missing)
    reason = _first_reason([
        (_has("_wm") | (F.col("request_id") > F.col("_first")), "already_member"),
        (nulls, "null_value"),
        (missing, "unknown_reference"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select("request_id", "outcome", "workspace_id", "user_id",
                         (ok & _has("_inv")).alias("invitation_updated"), "invitation_id"))
    acc = report.where(ok)
    touched = _flag(acc.where("invitation_updated").select("invitation_id"), "_acc")
    wi = t.workspace_invitations.join(touched, "invitation_id", "left")
    wi = wi.withColumn("status", F.when(_has("_acc"), F.lit("accepted")).otherwise(F.col("status"))) \
        .drop("_acc")
    return IngestResult(
        report.drop("invitation_id"),
        {"workspace_memberships": acc.select("workspace_id", "user_id", F.lit("member").alias("role"),
                                             instant(as_of).alias("joined_at"))},
        {"workspace_invitations": _conform("workspace_invitations", wi)},
    )


# -- channels ----------------------------------------------------------------------

def create_channels(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch",
                    normalize: bool = True) -> IngestResult:
    """Create channels. Requests: (request_id, workspace_id, creator_id, name, channel_type).

    ``normalize=True`` is the application's form: the name is trimmed,
    lower-cased and ASCII white-space runs become '-'; reasons are
    'not_workspace_member', 'blank_name', 'bad_type', 'name_taken',
    'null_value', 'unknown_reference'. ``normalize=False`` is the plain
    form: public channels only, the raw name, and reasons
    'not_workspace_member', 'null_value', 'name_taken', 'unknown_reference'.
    The creator joins the new channel.
    """
    name = normalize_channel_name("name") if normalize else F.col("name")
    ctype = F.col("channel_type") if normalize else F.lit("public")
    taken = _flag(t.channels.select("workspace_id", F.col("name").alias("_name")), "_taken")
    rows = (req.select("request_id", "workspace_id", "creator_id", F.col("name").alias("_raw"),
                       name.alias("_name"), ctype.alias("_type"))
            .join(_member_flag(t, "workspace_id", "creator_id", "_wm"), ["workspace_id", "creator_id"], "left")
            .join(taken, ["workspace_id", "_name"], "left")
            .join(_key_flag(t.workspaces.select("workspace_id"), "_ws"), "workspace_id", "left")
            .join(_user_flag(t, "creator_id", "_u"), "creator_id", "left"))
    not_member = ~_has("_wm")
    missing = ~_has("_ws") | ~_has("_u")
    if normalize:
        blank = is_blank("_raw")
        bad_type = ~F.coalesce(F.col("_type").isin(*CHANNEL_TYPES), F.lit(False))
        nulls = F.col("workspace_id").isNull() | F.col("creator_id").isNull()
        checks_before = [(not_member, "not_workspace_member"), (blank, "blank_name"), (bad_type, "bad_type")]
        after = [(nulls, "null_value"), (missing, "unknown_reference")]
        passes = ~not_member & ~blank & ~bad_type & ~_has("_taken") & ~nulls & ~missing
    else:
        nulls = F.col("_raw").isNull() | F.col("creator_id").isNull() | F.col("workspace_id").isNull()
        checks_before = [(not_member, "not_workspace_member"), (nulls, "null_value")]
        after = [(missing, "unknown_reference")]
        passes = ~not_member & ~nulls & ~_has("_taken") & ~missing
    rows = _first_passing(rows, ["workspace_id", "_name"], passes)
    taken_now = _has("_taken") | (F.col("request_id") > F.col("_first"))
    reason = _first_reason(checks_before + [(taken_now, "name_taken")] + after)
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("channels"), F.lit(batch_id), "request_id")).alias("channel_id"),
        "workspace_id", F.col("_name").alias("name"), F.col("_type").alias("type"), "creator_id"))
    acc = report.where(ok)
    now = instant(as_of)
    inserts = {
        "channels": acc.select("channel_id", "workspace_id", "name", "type", "creator_id",
                               now.alias("created_at")),
        "channel_memberships": acc.select("channel_id", F.col("creator_id").alias("user_id"),
                                          now.alias("joined_at")),
    }
    cols = ["request_id", "outcome", "channel_id", "workspace_id", "name"] + (["type"] if normalize else [])
    return IngestResult(report.select(*cols), inserts)


def invite_to_channels(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch") -> IngestResult:
    """Invite users to channels. Requests: (request_id, workspace_id, channel_id, inviter_id, invitee_id).

    Reasons: 'not_workspace_member' (inviter outside the named workspace; the
    channel's workspace is not checked), 'user_already_member',
    'invitation_pending' (a pending invitation for the channel and invitee,
    however old, including one accepted earlier in the batch), 'null_value',
    'unknown_reference' (channel, inviter or invitee missing).
    """
    now = instant(as_of)
    cm = _key_flag(t.channel_memberships.select("channel_id", F.col("user_id").alias("invitee_id")), "_cm")
    pending = _flag(t.channel_invitations.where(F.col("status") == "pending")
                    .select("channel_id", "invitee_id"), "_pending")
    rows = (req.select("request_id", "workspace_id", "channel_id", "inviter_id", "invitee_id")
            .join(_member_flag(t, "workspace_id", "inviter_id", "_wm"), ["workspace_id", "inviter_id"], "left")
            .join(cm, ["channel_id", "invitee_id"], "left")
            .join(pending, ["channel_id", "invitee_id"], "left")
            .join(_key_flag(t.channels.select("channel_id"), "_ch"), "channel_id", "left")
            .join(_user_flag(t, "inviter_id", "_ui"), "inviter_id", "left")
            .join(_user_flag(t, "invitee_id", "_ue"), "invitee_id", "left"))
    nulls = F.col("channel_id").isNull() | F.col("invitee_id").isNull() | F.col("inviter_id").isNull()
    missing = ~_has("_ch") | ~_has("_ui") | ~_has("_ue")
    passes = _has("_wm") & ~_has("_cm") & ~_has("_pending") & ~nulls & ~missing
    rows = _first_passing(rows, ["channel_id", "invitee_id"], passes)
    reason = _first_reason([
        (~_has("_wm"), "not_workspace_member"),
        (_has("_cm"), "user_already_member"),
        (_has("_pending") | (F.col("request_id") > F.col("_first")), "invitation_pending"),
        (nulls, "null_value"),
        (missing, "unknown_reference"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("channel_invitations"), F.lit(batch_id), "request_id")).alias("invitation_id"),
        "channel_id", "invitee_id", "inviter_id"))
    inserts = report.where(ok).select(
        "invitation_id", "channel_id", "inviter_id", "invitee_id", F.lit("pending").alias("status"),
        now.alias("created_at"), days_after(as_of, INVITATION_LIFETIME_DAYS).alias("expiry_at"))
    return IngestResult(report.drop("inviter_id"), {"channel_invitations": inserts})


def accept_channel_invitations(t: Tables, req: DataFrame, as_of: dt.datetime,
                               batch_id: str = "batch") -> IngestResult:
    """Accept channel invitations. Requests: (request_id, invitation_id, user_id).

    Only the invitee may accept, and only while the invitation is exactly
    'pending' (one accepted earlier in the batch no longer is); otherwise
    'no_pending_invitation'. Expiry is ignored. The membership is added unless
    it exists already (including one added earlier in the batch).
    """
    inv = t.channel_invitations.select("invitation_id", F.col("channel_id").alias("_channel"),
                                       F.col("invitee_id").alias("_invitee"), F.col("status").alias("_status"))
    rows = req.select("request_id", "invitation_id", "user_id").join(inv, "invitation_id", "left")
    eligible = (F.col("_invitee") == F.col("user_id")) & (F.col("_status") == "pending")
    eligible = F.coalesce(eligible, F.lit(False))
    rows = _first_passing(rows, ["invitation_id"], eligible)
    ok = eligible & (F.col("request_id") == F.col("_first"))
    rows = rows.withColumn("outcome", F.when(ok, F.lit("accepted")).otherwise(F.lit("no_pending_invitation")))
    acc = rows.where(F.col("outcome") == "accepted")
    cm = _key_flag(t.channel_memberships.select(F.col("channel_id").alias("_channel"), "user_id"), "_cm")
    acc = _first_passing(acc.join(cm, ["_channel", "user_id"], "left"), ["_channel", "user_id"],
                         ~_has("_cm"), "_first_add")
    added = acc.select("request_id", (F.col("request_id") == F.col("_first_add")).alias("membership_added"))
    report = pin(rows.join(added, "request_id", "left").select(
        "request_id", "outcome",
        F.when(F.col("outcome") == "accepted", F.col("_channel")).alias("channel_id"),
        F.when(F.col("outcome") == "accepted", F.coalesce("membership_added", F.lit(False)))
        .alias("membership_added"), "user_id", "invitation_id"))
    accepted = report.where(F.col("outcome") == "accepted")
    touched = _flag(accepted.select("invitation_id"), "_acc")
    ci = t.channel_invitations.join(touched, "invitation_id", "left") \
        .withColumn("status", F.when(_has("_acc"), F.lit("accepted")).otherwise(F.col("status"))).drop("_acc")
    return IngestResult(
        report.drop("user_id", "invitation_id"),
        {"channel_memberships": accepted.where("membership_added").select(
            "channel_id", "user_id", instant(as_of).alias("joined_at"))},
        {"channel_invitations": _conform("channel_invitations", ci)},
    )


def get_or_create_direct_channels(t: Tables, req: DataFrame, as_of: dt.datetime,
                                  batch_id: str = "batch") -> IngestResult:
    """Open direct conversations. Requests: (request_id, workspace_id, actor_id, target_id).

    'not_workspace_member' when the actor is outside the workspace (the target
    is not checked). Otherwise the earliest existing direct channel of the
    workspace with both users as members is 'found'; for a self-request any
    direct channel of the workspace the actor is in matches. Without a match
    the first request for the pair 'created' an unnamed channel with both
    members (one for a self-request), which later requests find. Creation
    needs both users to exist, and a missing or NULL target gives
    'unknown_reference'. ``n_members`` is the channel's member count afterwards.

    Pair requests are settled per unordered (workspace, pair) key. A
    self-request also sees direct channels created earlier in the batch by
    pair requests involving the actor: a running minimum over that actor's
    self-requests and creations, partitioned by (workspace, actor) and fed only
    for actors that have self-requests.
    """
    now = instant(as_of)
    rows = (req.select("request_id", "workspace_id", "actor_id", "target_id")
            .join(_member_flag(t, "workspace_id", "actor_id", "_wm"), ["workspace_id", "actor_id"], "left")
            .join(_user_flag(t, "actor_id", "_ua"), "actor_id", "left")
            .join(_user_flag(t, "target_id", "_ut"), "target_id", "left"))
    members = t.channel_memberships.select("channel_id", "user_id")
    # Existing matches: direct channels of the workspace with both users as members.
    cand = direct_channel_matches(t, rows.where(_has("_wm") & F.col("target_id").isNotNull()))
    existing = cand.groupBy("request_id").agg(F.min(F.struct("created_at", "channel_id")).alias("_e")) \
        .select("request_id", F.col("_e.channel_id").alias("_existing"))
    # Settling pairs and self-requests reads these rows many times; the lookup runs once.
    rows = pin(rows.join(existing, "request_id", "left"))
    is_self = F.col("actor_id") == F.col("target_id")
    base_reason = _first_reason([
        (~_has("_wm"), "not_workspace_member"),
        (F.col("target_id").isNull(), "unknown_reference"),
    ])
    rows = rows.withColumn("_base", base_reason)
    live = F.col("_base").isNull() & ~_has("_existing")
    # Pair requests without an existing channel: the first per unordered pair creates.
    pair = (rows.where(live & ~is_self)
            .withColumn("_lo", F.least("actor_id", "target_id"))
            .withColumn("_hi", F.greatest("actor_id", "target_id")))
    pair = _first_passing(pair, ["workspace_id", "_lo", "_hi"], _has("_ut"))
    pair = pair.withColumn("_new", new_id(F.lit("channels"), F.lit(batch_id), F.col("_first")))
    pair = pair.withColumn(
        "_pair_outcome",
        F.when(F.col("request_id") == F.col("_first"), F.lit("created"))
        .when(F.col("request_id") > F.col("_first"), F.lit("found")).otherwise(F.lit("unknown_reference")))
    created_pairs = pair.where(F.col("_pair_outcome") == "created")
    # Self-requests without an existing channel see pair channels created before them.
    events = created_pairs.select(
        "workspace_id", F.explode(F.array("actor_id", "target_id")).alias("actor_id"),
        "request_id", F.col("_new").alias("_event_channel"))
    selfs = rows.where(live & is_self).select("request_id", "workspace_id", "actor_id", "_ua")
    # Only actors with self-requests need the running view; an actor who only
    # opens conversations with others (an onboarding bot, say) never enters it.
    events = events.join(selfs.select("workspace_id", "actor_id").distinct(), ["workspace_id", "actor_id"],
                         "left_semi")
    timeline = (selfs.select("workspace_id", "actor_id", "request_id", F.lit(None).cast("string").alias("_event_channel"),
                             F.lit(1).alias("_is_req"), "_ua")
                .unionByName(events.select("workspace_id", "actor_id", "request_id", "_event_channel",
                                           F.lit(0).alias("_is_req"), F.lit(True).alias("_ua"))))
    before = Window.partitionBy("workspace_id", "actor_id").orderBy("request_id", "_is_req") \
        .rowsBetween(Window.unboundedPreceding, -1)
    timeline = timeline.withColumn("_seen", F.min("_event_channel").over(before))
    selfs = timeline.where(F.col("_is_req") == 1)
    # The first self-request with nothing seen creates a one-member channel, if the actor exists.
    creator = selfs.where(F.col("_seen").isNull() & _has("_ua")) \
        .groupBy("workspace_id", "actor_id").agg(F.min("request_id").alias("_self_first"))
    selfs = selfs.join(creator, ["workspace_id", "actor_id"], "left")
    self_new = new_id(F.lit("channels"), F.lit(batch_id), F.col("_self_first"))
    later_self = F.col("_self_first").isNotNull() & (F.col("request_id") > F.col("_self_first"))
    seen = F.when(later_self, F.least(F.coalesce("_seen", self_new), self_new)).otherwise(F.col("_seen"))
    selfs = selfs.select(
        "request_id",
        F.when(F.col("request_id") == F.col("_self_first"), F.lit("created"))
        .when(seen.isNotNull(), F.lit("found")).otherwise(F.lit("unknown_reference")).alias("_self_outcome"),
        F.when(F.col("request_id") == F.col("_self_first"), self_new).otherwise(seen).alias("_self_channel"))
    out = (rows.join(pair.select("request_id", "_pair_outcome", "_new"), "request_id", "left")
           .join(selfs, "request_id", "left"))
    outcome = (F.when(F.col("_base").isNotNull(), F.col("_base"))
               .when(_has("_existing"), F.lit("found"))
               .when(is_self, F.col("_self_outcome"))
               .otherwise(F.col("_pair_outcome")))
    channel = (F.when(F.col("_base").isNotNull(), F.lit(None))
               .when(_has("_existing"), F.col("_existing"))
               .when(is_self, F.col("_self_channel"))
               .when(F.col("_pair_outcome") != "unknown_reference", F.col("_new")))
    out = pin(out.select("request_id", outcome.alias("outcome"), channel.alias("channel_id"), "workspace_id",
                         "actor_id", "target_id"))
    # New channels and their members.
    new_channels = out.where(F.col("outcome") == "created")
    inserts_channels = new_channels.select(
        "channel_id", "workspace_id", F.lit(None).cast("string").alias("name"), F.lit("direct").alias("type"),
        F.col("actor_id").alias("creator_id"), now.alias("created_at"))
    inserts_members = new_channels.select(
        "channel_id", F.explode(F.array_distinct(F.array("actor_id", "target_id"))).alias("user_id"),
        now.alias("joined_at"))
    counts = (members.join(out.select("channel_id").distinct(), "channel_id", "left_semi")
              .unionByName(inserts_members.select("channel_id", "user_id"))
              .groupBy("channel_id").agg(F.countDistinct("user_id").alias("n_members")))
    report = out.join(counts, "channel_id", "left").select(
        "request_id", "outcome", "channel_id",
        F.when(F.col("channel_id").isNotNull(), F.coalesce("n_members", F.lit(0))).cast("int").alias("n_members"))
    return IngestResult(report, {"channels": inserts_channels, "channel_memberships": inserts_members})


# -- accounts ----------------------------------------------------------------------

CLAIMS_IN_ORDER = 1_000_000  # requests, of three short columns, that one task settles one after another


def _claims_in_order(batches):
    """The requests that get both keys when taken in the order given."""
    emails, usernames = set(), set()
    for batch in batches:
        free = []
        for email, username in zip(batch["email"], batch["username"]):
            free.append(email not in emails and username not in usernames)
            if free[-1]:
                emails.add(email)
                usernames.add(username)
        yield batch[free]


def _first_claims(cand: DataFrame) -> DataFrame:
    """The requests (request_id, email, username) that serial replay would accept.

    First, all requests that come first on both keys win at once, and those that
    share a key with them are out, however many want the same name. That leaves
    chains, where each decision waits for the one before. They are short of
    parallel work by nature, so the earliest ``CLAIMS_IN_ORDER`` requests left are
    settled in order by one task. Both steps repeat until no request is left.
    """
    accepted = []

    def others(winners: DataFrame) -> DataFrame:
        accepted.append(winners)
        return pin(cand.join(winners.select("email"), "email", "left_anti")
                   .join(winners.select("username"), "username", "left_anti"))

    while True:
        first_e = cand.groupBy("email").agg(F.min("request_id").alias("_fe"))
        first_u = cand.groupBy("username").agg(F.min("request_id").alias("_fu"))
        cand = others(pin(cand.join(first_e, "email").join(first_u, "username")
                          .where((F.col("request_id") == F.col("_fe")) & (F.col("request_id") == F.col("_fu")))
                          .select("request_id", "email", "username")))
        if cand.isEmpty():
            break
        block = cand.select("request_id", "email", "username").orderBy("request_id").limit(CLAIMS_IN_ORDER)
        cand = others(pin(block.coalesce(1).sortWithinPartitions("request_id")
                          .mapInPandas(_claims_in_order, block.schema)))
        if cand.isEmpty():
            break
    return reduce(DataFrame.unionByName, accepted)


def register_users(t: Tables, req: DataFrame, as_of: dt.datetime, batch_id: str = "batch") -> IngestResult:
    """Register accounts. Requests: (request_id, email, username, password_hash, nickname).

    Reasons: 'email_taken', 'username_taken' (exact text, nothing trimmed,
    against existing users and users accepted earlier in the batch),
    'null_value'. A profile is created when a nickname is given. Hashes arrive
    precomputed.

    With two unique keys a single "first per key" pass is wrong: for (a,x),
    (a,y), (b,y) serial replay accepts the first and the third. See
    ``_first_claims`` for how conflicts within the batch are settled.
    """
    users_e = _flag(t.users.select(F.col("email")), "_e_taken")
    users_u = _flag(t.users.select(F.col("username")), "_u_taken")
    rows = (req.select("request_id", "email", "username", "password_hash", "nickname")
            .join(users_e, "email", "left").join(users_u, "username", "left"))
    nulls = F.col("email").isNull() | F.col("username").isNull() | F.col("password_hash").isNull()
    rows = pin(rows.withColumn("_cand", ~_has("_e_taken") & ~_has("_u_taken") & ~nulls))
    accepted = _first_claims(rows.where("_cand").select("request_id", "email", "username"))
    win_e = accepted.select("email", F.col("request_id").alias("_we"))
    win_u = accepted.select("username", F.col("request_id").alias("_wu"))
    first_win_e = win_e.groupBy("email").agg(F.min("_we").alias("_we"))
    first_win_u = win_u.groupBy("username").agg(F.min("_wu").alias("_wu"))
    rows = rows.join(first_win_e, "email", "left").join(first_win_u, "username", "left")
    reason = _first_reason([
        (_has("_e_taken") | (F.col("_we") < F.col("request_id")), "email_taken"),
        (_has("_u_taken") | (F.col("_wu") < F.col("request_id")), "username_taken"),
        (nulls, "null_value"),
    ])
    rows = rows.withColumn("outcome", F.coalesce(reason, F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    report = pin(rows.select(
        "request_id", "outcome",
        F.when(ok, new_id(F.lit("users"), F.lit(batch_id), "request_id")).alias("user_id"),
        "email", "username", F.when(ok, F.col("nickname").isNotNull()).alias("has_profile"),
        "password_hash", "nickname"))
    acc = report.where(ok)
    now = instant(as_of)
    inserts = {
        "users": acc.select("user_id", "email", "username", "password_hash", now.alias("created_at"),
                            now.alias("updated_at")),
        "profiles": acc.where("has_profile").select(
            "user_id", "nickname", F.lit(None).cast("string").alias("bio"),
            F.lit(None).cast("string").alias("avatar"), now.alias("updated_at")),
    }
    return IngestResult(report.drop("password_hash", "nickname"), inserts)
