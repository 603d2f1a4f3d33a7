"""Directory lookups, membership gates, sidebars and direct conversations.

These reproduce the application's read paths as whole-table or per-request
jobs. The access verdicts mirror what the application allows, holes included;
they are **not a security boundary**:

* reading a channel checks only private channels -- not direct-channel
  membership, nor that a public or direct channel belongs to the workspace;
* sidebars and candidate lists apply no membership gate of their own.

Requests are DataFrames of page views (request_id, workspace_id, user_id) or
other keyed rows; each request gets its own result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import sequence_within
from ..functions.text import initial, normalize_email, utc_label
from ..sources.tables import Tables
from .messages import direct_partner_names

SELF_CONVERSATION_HEADER = "Unknown"
NO_DESCRIPTION_LABEL = "No description"

_USER_COLUMNS = ("user_id", "email", "username", "created_at", "updated_at")


def _flag(keys: DataFrame, name: str) -> DataFrame:
    """Rows of a key the schema makes unique (a primary key, a membership pair, a
    member's e-mail per workspace) with a TRUE marker, for existence tests by
    left join."""
    return keys.withColumn(name, F.lit(True))


def resolve_users(t: Tables, keys: DataFrame, by: str = "username") -> DataFrame:
    """Resolve ``keys`` (column ``lookup_key``) to accounts by exact match.

    ``by`` is ``"username"`` or ``"email"``. Case, accents and spaces count;
    nothing is trimmed. Misses keep their key with NULL account columns. The
    password hash is never output. Of accounts that share a value, the one with
    the smallest user_id is returned, so every key keeps one row.
    """
    if by not in ("username", "email"):
        raise ValueError("by must be 'username' or 'email'")
    users = t.users.groupBy(by).agg(F.min_by(F.struct(*_USER_COLUMNS), "user_id").alias("u")).select("u.*")
    out = keys.join(users, keys["lookup_key"] == users[by], "left")
    return out.select("lookup_key", *[users[c] for c in _USER_COLUMNS])


def user_profiles(t: Tables, scope: DataFrame | None = None) -> DataFrame:
    """Accounts that have a profile, with the profile's nickname.

    ``scope`` (rows with username) limits the result to those accounts.
    """
    users = t.users.select("user_id", "username", "email")
    if scope is not None:
        users = users.join(scope.select("username"), "username", "left_semi")
    return users.join(t.profiles.select("user_id", "nickname"), "user_id") \
        .select("user_id", "username", "email", "nickname")


def workspace_admins(t: Tables, with_profile: bool = False) -> DataFrame:
    """Administrators (role exactly 'administrator') of existing workspaces.

    The plain form gives usernames and e-mails; ``with_profile=True`` keeps only
    administrators with a profile and gives nickname and ``admin_since``.
    """
    wm = t.workspace_memberships.where(F.col("role") == "administrator") \
        .select("workspace_id", "user_id", F.col("joined_at").alias("admin_since"))
    ws = t.workspaces.select("workspace_id", F.col("name").alias("workspace_name"))
    users = t.users.select("user_id", F.col("username").alias("admin_username"),
                           F.col("email").alias("admin_email"))
    rows = wm.join(ws, "workspace_id").join(users, "user_id")
    if not with_profile:
        return rows.select("workspace_id", "user_id", "workspace_name", "admin_username", "admin_email")
    rows = rows.join(t.profiles.select("user_id", "nickname"), "user_id")
    return rows.select("workspace_id", "user_id", "workspace_name", "admin_username", "nickname",
                       "admin_since")


def workspace_roster(t: Tables, scope: DataFrame | None = None) -> DataFrame:
    """Every membership whose user exists, with account details and the stored
    role; ``scope`` (rows with workspace_id) limits it to those workspaces."""
    users = t.users.select("user_id", "username", "email", "created_at")
    wm = t.workspace_memberships.select("workspace_id", "user_id", "role")
    if scope is not None:
        wm = wm.join(scope.select("workspace_id"), "workspace_id", "left_semi")
    return (wm.join(users, "user_id")
            .select("workspace_id", "user_id", "username", "email", "created_at", "role"))


def workspace_members_for_viewers(t: Tables, views: DataFrame, exclude_viewer: bool) -> DataFrame:
    """Per page view, the workspace's members that have an account.

    ``exclude_viewer=True`` gives the channel-invite candidates (viewer removed);
    ``False`` gives the direct-message candidates with ``is_viewer`` flagged.
    No membership gate applies to the viewer.
    """
    members = t.workspace_memberships.select("workspace_id", "user_id") \
        .join(t.users.select("user_id", "username"), "user_id")
    rows = views.select("request_id", "workspace_id", F.col("user_id").alias("viewer_id")) \
        .join(members, "workspace_id")
    if exclude_viewer:
        return rows.where(F.col("user_id") != F.col("viewer_id")).select("request_id", "user_id", "username")
    return rows.select("request_id", "user_id", "username",
                       (F.col("user_id") == F.col("viewer_id")).alias("is_viewer"))


def user_workspaces(t: Tables, scope: DataFrame | None = None) -> DataFrame:
    """Every membership of an existing user in an existing workspace, as a card;
    ``scope`` (rows with user_id) limits it to those users."""
    ws = t.workspaces.select("workspace_id", "name", "description", "creator_id", "created_at")
    wm = t.workspace_memberships.select("workspace_id", "user_id")
    if scope is not None:
        wm = wm.join(scope.select("user_id"), "user_id", "left_semi")
    rows = (wm
            .join(t.users.select("user_id"), "user_id", "left_semi")
            .join(ws, "workspace_id"))
    desc = F.when(F.col("description").isNull() | (F.col("description") == ""),
                  F.lit(NO_DESCRIPTION_LABEL)).otherwise(F.col("description"))
    return rows.select(
        "user_id", "workspace_id", "name", "description", "creator_id", "created_at",
        initial("name").alias("initial"), desc.alias("description_label"),
        utc_label("created_at", "yyyy-MM-dd HH:mm").alias("created_label"),
    )


def workspace_access(t: Tables, views: DataFrame) -> DataFrame:
    """The membership gate per page view: is_member, and the workspace if so.

    A missing workspace looks the same as a denied one.
    """
    ws = t.workspaces.select("workspace_id", "name", "description", "creator_id", "created_at")
    member = _flag(t.workspace_memberships.select("workspace_id", "user_id"), "_m")
    rows = (views.select("request_id", "workspace_id", "user_id")
            .join(member, ["workspace_id", "user_id"], "left")
            .join(ws.withColumnRenamed("workspace_id", "_wid"),
                  F.col("workspace_id") == F.col("_wid"), "left"))
    ok = F.col("_m").isNotNull() & F.col("_wid").isNotNull()
    return rows.select(
        "request_id", ok.alias("is_member"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("_wid", "name", "description", "creator_id", "created_at")],
    ).withColumnRenamed("_wid", "workspace_id").select(
        "request_id", "is_member", "workspace_id", "name", "description", "creator_id", "created_at")


def workspace_access_by_email(t: Tables, requests: DataFrame) -> DataFrame:
    """Does a member of the workspace have exactly the normalised address?

    ``requests`` has (request_id, workspace_id, email). The address is trimmed
    and lower-cased; stored addresses are compared as stored, so ones with
    capitals or spaces never match.
    """
    member_emails = _flag(
        t.workspace_memberships.select("workspace_id", "user_id")
        .join(t.users.select("user_id", "email"), "user_id")
        .select("workspace_id", F.col("email").alias("email_checked")).distinct(), "_m")
    req = requests.select("request_id", "workspace_id", normalize_email("email").alias("email_checked"))
    return (req.join(member_emails, ["workspace_id", "email_checked"], "left")
            .select("request_id", "email_checked", F.col("_m").isNotNull().alias("is_member")))


def public_channels(t: Tables, scope: DataFrame) -> DataFrame:
    """The public channels of the workspaces in ``scope`` (rows with workspace_id)."""
    return (t.channels.where(F.col("type") == "public")
            .select("workspace_id", "channel_id", "name", "type", "creator_id", "created_at")
            .join(scope.select("workspace_id"), "workspace_id", "left_semi"))


def joined_private_channels(t: Tables, views: DataFrame) -> DataFrame:
    """Per page view, the private channels of the workspace that the viewer belongs to."""
    private = t.channels.where(F.col("type") == "private") \
        .select("channel_id", "workspace_id", "name", "type", "creator_id", "created_at")
    joined = private.join(t.channel_memberships.select("channel_id", "user_id"), "channel_id")
    return views.select("request_id", "workspace_id", "user_id").join(joined, ["workspace_id", "user_id"]) \
        .select("request_id", "channel_id", "name", "type", "creator_id", "created_at")


def visible_channels(t: Tables, views: DataFrame) -> DataFrame:
    """Per page view, the sidebar channels: all public channels of the workspace
    and the private ones the viewer belongs to, oldest first (``seq``).

    The two halves are disjoint by type, so no dedupe is needed.
    """
    public = views.select("request_id", "workspace_id").join(public_channels(t, views), "workspace_id")
    rows = public.drop("workspace_id").unionByName(joined_private_channels(t, views))
    return sequence_within(rows, ["request_id"], ["created_at", "channel_id"], key_cols=["request_id", "channel_id"])


def channel_members(t: Tables) -> DataFrame:
    """Every channel with each of its members; a channel without members gives
    one row with NULL member columns."""
    ch = t.channels.select("channel_id", "workspace_id", "name", "type")
    cm = t.channel_memberships.select("channel_id", "user_id", "joined_at")
    return ch.join(cm, "channel_id", "left").select(
        "channel_id", "workspace_id", "name", "type", "user_id", "joined_at")


def channel_members_by_name(t: Tables, lookups: DataFrame) -> DataFrame:
    """Resolve (workspace_id, name) lookups to channels by exact name and list members.

    ``lookups`` has (request_id, workspace_id, name). An unmatched lookup gives
    one row of NULLs; a matched channel without members gives one row with
    NULL member columns.
    """
    ch = t.channels.select(F.col("channel_id"), F.col("workspace_id").alias("_ws"),
                           F.col("name").alias("_name"))
    matched = lookups.join(ch, (F.col("workspace_id") == F.col("_ws")) & (F.col("name") == F.col("_name")),
                           "left")
    cm = t.channel_memberships.select(F.col("channel_id").alias("_cid"), "user_id", "joined_at")
    return matched.join(cm, F.col("channel_id") == F.col("_cid"), "left").select(
        "request_id", "channel_id", "user_id", "joined_at")


def channel_access(t: Tables, requests: DataFrame) -> DataFrame:
    """The channel page's verdict per request (workspace_id, channel_id, user_id).

    The first failing check gives the reason: 'not_workspace_member',
    'unknown_channel', then 'private_denied' for a private channel that is not
    both in the named workspace and joined by the user. Public and direct
    channels, and channels of other workspaces, pass. ``is_member`` reports real
    channel membership beside the verdict. Not a security boundary.
    """
    wm = _flag(t.workspace_memberships.select("workspace_id", "user_id"), "_wm")
    cm = _flag(t.channel_memberships.select("channel_id", "user_id"), "_cm")
    ch = t.channels.select("channel_id", F.col("workspace_id").alias("_ch_ws"), F.col("type").alias("_type"))
    rows = (requests.select("request_id", "workspace_id", "channel_id", "user_id")
            .join(wm, ["workspace_id", "user_id"], "left")
            .join(ch, "channel_id", "left")
            .join(cm, ["channel_id", "user_id"], "left"))
    is_member = F.col("_cm").isNotNull()
    reason = (F.when(F.col("_wm").isNull(), F.lit("not_workspace_member"))
              .when(F.col("_ch_ws").isNull(), F.lit("unknown_channel"))
              .when((F.col("_type") == "private")
                    & ~((F.col("_ch_ws") == F.col("workspace_id")) & is_member), F.lit("private_denied")))
    return rows.select("request_id", reason.isNull().alias("allowed"), reason.alias("reason"),
                       is_member.alias("is_member"))


def _direct_memberships(t: Tables) -> DataFrame:
    """(workspace_id, channel_id, user_id, name, created_at) for direct channels."""
    direct = t.channels.where(F.col("type") == "direct") \
        .select("channel_id", "workspace_id", "name", "created_at")
    return t.channel_memberships.select("channel_id", "user_id").join(direct, "channel_id")


def direct_channel_matches(t: Tables, requests: DataFrame) -> DataFrame:
    """Every direct channel of the request's workspace that has both actor and
    target as members (for actor = target: every direct channel the actor is in).

    ``requests`` has (request_id, workspace_id, actor_id, target_id); returns
    (request_id, channel_id, name, created_at). Direct channels have one or two
    members, so all ordered member pairs of a channel -- (u, u) included -- are
    at most four rows: requests join that bounded pair index on the exact
    (workspace, actor, target) key, and a user with direct channels to everyone
    does not multiply anyone's requests. A direct channel with more members
    (outside the schema's promise) is matched by the plain membership join.
    """
    dm = _direct_memberships(t)
    sizes = dm.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_n"))
    small = dm.join(sizes.where(F.col("_n") <= 2), "channel_id", "left_semi")
    members = small.groupBy("channel_id", "workspace_id", "name", "created_at") \
        .agg(F.collect_set("user_id").alias("_us"))
    pairs = members.select("channel_id", "workspace_id", "name", "created_at", "_us",
                           F.explode("_us").alias("actor_id")) \
        .select("channel_id", "workspace_id", "name", "created_at", "actor_id", F.explode("_us").alias("target_id"))
    req = requests.select("request_id", "workspace_id", "actor_id", "target_id")
    found = req.join(pairs, ["workspace_id", "actor_id", "target_id"]) \
        .select("request_id", "channel_id", "name", "created_at")
    big = dm.join(sizes.where(F.col("_n") > 2), "channel_id", "left_semi")
    cm = t.channel_memberships.select("channel_id", F.col("user_id").alias("target_id"))
    found_big = (req.join(big.withColumnRenamed("user_id", "actor_id"), ["workspace_id", "actor_id"])
                 .join(cm, ["channel_id", "target_id"], "left_semi")
                 .select("request_id", "channel_id", "name", "created_at"))
    return found.unionByName(found_big)


def find_direct_channels(t: Tables, requests: DataFrame) -> DataFrame:
    """The earliest direct channel of the workspace shared by actor and target.

    ``requests`` has (request_id, workspace_id, actor_id, target_id). When actor
    and target are the same user, any direct channel of the workspace the actor
    is in matches. Earliest is by (created_at, channel_id); requests without a
    match are absent.
    """
    cand = direct_channel_matches(t, requests)
    best = cand.groupBy("request_id").agg(F.min(F.struct("created_at", "channel_id", "name")).alias("_b"))
    return best.select("request_id", F.col("_b.channel_id").alias("channel_id"),
                       F.col("_b.name").alias("name"), F.col("_b.created_at").alias("created_at"))


def direct_conversations(t: Tables, views: DataFrame, keep_solo: bool = False) -> DataFrame:
    """Per page view, the viewer's direct conversations in the workspace, one row
    per other participant that has an account, named by that participant.

    Conversations with only the viewer are absent. ``keep_solo=True`` gives the
    page-header form instead: one row per conversation, named by the smallest
    partner username, or 'Unknown' when the viewer is alone in it.
    """
    dm = _direct_memberships(t)
    mine = views.select("request_id", "workspace_id", "user_id").join(dm, ["workspace_id", "user_id"])
    if keep_solo:
        partners = direct_partner_names(t)
        return mine.join(partners, ["channel_id", "user_id"], "left").select(
            "request_id", "channel_id",
            F.coalesce("partner_name", F.lit(SELF_CONVERSATION_HEADER)).alias("name"), "created_at")
    others = dm.select("channel_id", F.col("user_id").alias("other_user_id")) \
        .join(t.users.select(F.col("user_id").alias("other_user_id"), F.col("username").alias("_other")),
              "other_user_id")
    rows = mine.select("request_id", "channel_id", "user_id", "created_at").join(others, "channel_id") \
        .where(F.col("other_user_id") != F.col("user_id"))
    return rows.select("request_id", "channel_id", "other_user_id", F.col("_other").alias("name"),
                       "created_at")


def direct_channel_headers(t: Tables) -> DataFrame:
    """For each member of each direct channel, the page header: the smallest
    partner username, or 'Unknown' when the member is alone."""
    return direct_partner_names(t).select(
        "channel_id", "user_id",
        F.coalesce("partner_name", F.lit(SELF_CONVERSATION_HEADER)).alias("header"))
