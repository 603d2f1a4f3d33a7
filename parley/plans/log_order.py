"""Split a mixed write log into waves that keep its order.

Two requests must keep their order only if they touch the same thing (a user, a
workspace, a channel, a name, a seat in a channel ...) and at least one of them
changes it. Within a wave, kinds are applied one after the other in bulk. A
request therefore moves to a later wave exactly when an earlier request that it
must follow belongs to a kind applied after its own. Most requests share
nothing with others and stay in the first wave.

Ids of rows that the log creates are unknown to whoever wrote the log, so
requests are assumed to name only rows that exist before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_channel_name, normalize_email
from ..session import stored
from ..sources.tables import Tables

MEMBER_KINDS = ("post_message", "create_channel", "open_direct_channel", "invite_to_channel")
HOLDING_KINDS = ("create_channel", "open_direct_channel", "invite_to_workspace", "invite_to_channel")


def _thing(what: str, *ids: str | F.Column) -> F.Column:
    """The name of one thing; NULL if any id is, as nothing depends on it then."""
    return F.concat(F.lit(what), *[part for i in ids for part in (F.lit("/"), F.col(i) if isinstance(i, str) else i)])


def _resolved(t: Tables, log: DataFrame) -> DataFrame:
    """Requests with what they name indirectly: an invitation's channel, a channel's workspace, a user's address."""
    kind = F.col("kind")
    seats = t.channel_invitations.select(F.col("invitation_id").alias("_ci"), F.col("channel_id").alias("seat_channel"),
                                         F.col("invitee_id").alias("seat_user"))
    invited = t.workspace_invitations.select(F.col("invitation_id").alias("_wi"),
                                             F.col("workspace_id").alias("invited_workspace"),
                                             F.col("invitee_email").alias("invited_email"))
    channels = t.channels.select(F.col("channel_id").alias("_c"), F.col("workspace_id").alias("home"),
                                 F.col("name").alias("stored_name"), F.col("type").alias("stored_type"))
    users = t.users.select(F.col("user_id").alias("_u"), F.col("email").alias("stored_email"),
                           F.col("username").alias("stored_username"))
    rows = log.drop("body", "password_hash", "description", "nickname", "requested_at")
    # Channels and workspaces never come back, so only the first deletion of one changes anything.
    first = log.where(kind.isin("delete_channel", "delete_workspace")).groupBy("kind", "target_id") \
        .agg(F.min("request_id").alias("first_deletion"))
    rows = rows.join(first, ["kind", "target_id"], "left")
    rows = rows.join(seats, (kind == "accept_channel_invitation") & (F.col("invitation_id") == F.col("_ci")), "left")
    rows = rows.join(invited, (kind == "accept_workspace_invitation") & (F.col("invitation_id") == F.col("_wi")), "left")
    rows = rows.withColumns({
        "channel": F.when(kind == "delete_channel", F.col("target_id")).otherwise(
            F.coalesce("seat_channel", "channel_id")),
        "person": F.when(kind == "delete_user", F.col("target_id")).when(
            kind == "accept_workspace_invitation", F.col("actor_id"))})
    return rows.join(channels, F.col("channel") == F.col("_c"), "left") \
        .join(users, F.col("person") == F.col("_u"), "left")


def _held_users(t: Tables, log: DataFrame) -> DataFrame:
    """(user_id, workspace_id, channel_id): rows that keep a user whom the log deletes from being deleted."""
    home = t.channels.select("channel_id", "workspace_id")
    none = F.lit(None).cast("string").alias("channel_id")
    invitations = t.channel_invitations.select("channel_id", F.array("inviter_id", "invitee_id").alias("users")) \
        .unionByName(log.where("kind = 'invite_to_channel'").select(
            "channel_id", F.array("actor_id", "target_id").alias("users")))
    held = [
        t.workspaces.select(F.col("creator_id").alias("user_id"), "workspace_id", none),
        t.workspace_invitations.select(F.col("inviter_id").alias("user_id"), "workspace_id", none),
        t.channels.select(F.col("creator_id").alias("user_id"), "workspace_id", "channel_id"),
        invitations.select("channel_id", F.explode("users").alias("user_id")).join(home, "channel_id")
        .select("user_id", "workspace_id", "channel_id"),
        log.where(F.col("kind").isin(*HOLDING_KINDS)).select(F.col("actor_id").alias("user_id"), "workspace_id", none),
    ]
    deleted = log.where("kind = 'delete_user'").select(F.col("target_id").alias("user_id")).distinct()
    return reduce(DataFrame.unionByName, held).join(deleted, "user_id", "left_semi").distinct()


def touched_things(t: Tables, log: DataFrame) -> DataFrame:
    """(request_id, kind, thing, changes): what each request's outcome depends on or alters."""
    kind = F.col("kind")
    direct = F.lit("direct")
    deletes = F.col("request_id") == F.col("first_deletion")

    def touch(thing: F.Column, changes: bool, *kinds: str, where: F.Column | None = None) -> F.Column:
        applies = kind.isin(*kinds) if kinds else ~kind.isin("delete_user", "delete_workspace", "delete_channel")
        if where is not None:
            applies = applies & where
        return F.struct(F.when(applies, thing).alias("thing"), F.lit(changes).alias("changes"))

    address = normalize_email("email")
    touches = [
        touch(_thing("user", "actor_id"), False),
        touch(_thing("user", "target_id"), False, "open_direct_channel", "invite_to_channel"),
        touch(_thing("user", "target_id"), True, "delete_user"),
        touch(_thing("workspace", "workspace_id"), False),
        touch(_thing("workspace", "home"), False, "post_message", "invite_to_channel", "accept_channel_invitation",
              "delete_channel"),
        touch(_thing("workspace", "invited_workspace"), False, "accept_workspace_invitation"),
        touch(_thing("workspace", "target_id"), True, "delete_workspace", where=deletes),
        touch(_thing("workspace", "target_id"), False, "delete_workspace"),
        touch(_thing("channel", "channel"), False, "post_message", "invite_to_channel", "accept_channel_invitation"),
        touch(_thing("channel", "channel"), True, "delete_channel", where=deletes),
        touch(_thing("channel", "channel"), False, "delete_channel"),
        touch(_thing("member", "workspace_id", "actor_id"), False, *MEMBER_KINDS),
        touch(_thing("member", "workspace_id", "actor_id"), True, "accept_workspace_invitation"),
        # An address and a username belong to one account at a time.
        touch(_thing("account", "email"), True, "register_user"),
        touch(_thing("account", "stored_email"), True, "delete_user"),
        touch(_thing("username", "username"), True, "register_user"),
        touch(_thing("username", "stored_username"), True, "delete_user"),
        # Inviting an address depends on its members and open invitations.
        touch(_thing("address", address), False, "invite_to_workspace"),
        touch(_thing("address", "stored_email"), True, "delete_user"),
        touch(_thing("invited", "workspace_id", address), True, "invite_to_workspace"),
        touch(_thing("invited", "workspace_id", "stored_email"), True, "accept_workspace_invitation"),
        touch(_thing("invited", "invited_workspace", "invited_email"), True, "accept_workspace_invitation"),
        touch(_thing("name", "workspace_id", normalize_channel_name("name")), True, "create_channel"),
        touch(_thing("name", "home", "stored_name"), True, "delete_channel", where=deletes),
        touch(_thing("seat", "channel", "target_id"), True, "invite_to_channel"),
        touch(_thing("seat", "channel", "seat_user"), True, "accept_channel_invitation"),
        # Direct channels are looked up by their members.
        touch(_thing("direct", "workspace_id", "actor_id"), True, "open_direct_channel"),
        touch(_thing("direct", "workspace_id", "target_id"), True, "open_direct_channel"),
        touch(_thing("direct", "workspace_id", "actor_id"), True, "create_channel",
              where=F.col("channel_type") == direct),
        touch(_thing("direct", "home", "seat_user"), True, "accept_channel_invitation",
              where=F.col("stored_type") == direct),
    ]
    rows = stored(_resolved(t, log), "log-order")
    named = rows.select("request_id", "kind", F.explode(F.array(*touches)).alias("t")) \
        .select("request_id", "kind", "t.thing", "t.changes")
    # Deleting a channel or workspace frees the users that its rows held, and a direct channel's members.
    deletions = rows.where(deletes).select("request_id", "kind", "target_id")
    held = _held_users(t, log)
    freed = [deletions.where(kind == f"delete_{what}").join(held, F.col("target_id") == F.col(f"{what}_id"))
             .select("request_id", "kind", _thing("user", "user_id").alias("thing"), F.lit(False).alias("changes"))
             for what in ("channel", "workspace")]
    partners = rows.where(deletes & (kind == "delete_channel") & (F.col("stored_type") == direct)) \
        .select("request_id", "kind", "channel", "home") \
        .join(t.channel_memberships.select(F.col("channel_id").alias("channel"), "user_id"), "channel") \
        .select("request_id", "kind", _thing("direct", "home", "user_id").alias("thing"), F.lit(True).alias("changes"))
    return reduce(DataFrame.unionByName, [named, *freed, partners]).where(F.col("thing").isNotNull()).distinct()


def with_waves(t: Tables, log: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``log`` with ``wave``, from 0; ``kinds`` is the order in which a wave applies its kinds.

    Waves rise until nothing changes. This ends, as requests wait only for
    earlier ones. Per thing, kind and wave only the first request matters, so a
    thing that many requests share never pairs them with each other.
    """
    place = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind")).cast("int")
    touched = stored(touched_things(t, log).withColumn("place", place).drop("kind"), "log-order")
    shared = touched.groupBy("thing").agg(F.max("changes").alias("changed"), F.min("request_id").alias("first"),
                                          F.max("request_id").alias("last")).where("changed AND first < last")
    state = stored(touched.join(shared.select("thing"), "thing", "left_semi").withColumn("wave", F.lit(0)), "log-order")
    while True:
        firsts = state.groupBy("thing", F.col("place").alias("p"), F.col("changes").alias("c"), F.col("wave").alias("w")) \
            .agg(F.min("request_id").alias("first"))
        needed = state.join(firsts, "thing").where("first < request_id AND (changes OR c)") \
            .groupBy("request_id").agg(F.max(F.col("w") + (F.col("p") > F.col("place")).cast("int")).alias("needed"))
        state = stored(state.join(needed, "request_id", "left")
                       .withColumn("rises", F.coalesce(F.col("needed") > F.col("wave"), F.lit(False)))
                       .withColumn("wave", F.greatest("wave", "needed")).drop("needed"), "log-order")
        if state.where("rises").isEmpty():
            break
        state = state.drop("rises")
    waves = state.where("wave > 0").select("request_id", "wave").distinct()
    return log.join(waves, "request_id", "left").withColumn("wave", F.coalesce("wave", F.lit(0)))
