"""Upkeep of the stored data: usage figures, breaches of membership rules,
copies of personal data and text that predates the current write rules."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import java_trim, normalize_channel_name, normalize_email
from ..functions.time import instant
from ..sources.tables import Tables
from .integrity import missing_values

ACTIVE_DAYS = 28  # length of the running count of people posting


def utc_day(moment: F.Column | str) -> F.Column:
    """The UTC date of an instant, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(moment) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def workspace_activity(t: Tables) -> DataFrame:
    """Usage of every workspace per UTC day on which anything was posted, joined, created or sent.

    ``n_posters_28d`` counts each person once over the 28 days ending with the
    row's day. Each day a person posts covers the days up to their next post, 28
    at most; the running sum of these covers gives the count without pairing
    days with each other. Identical copies of a message count once.
    """
    measures = ["n_messages", "n_posters", "n_active_channels", "n_new_members", "n_new_channels", "n_invitations"]
    home = t.channels.select("channel_id", "workspace_id").distinct()
    posts = t.messages.select("message_id", "channel_id", "sender_id", "posted_at", F.xxhash64("body").alias("body")) \
        .distinct().join(home, "channel_id") \
        .groupBy("workspace_id", utc_day("posted_at").alias("day"), "channel_id", "sender_id") \
        .agg(F.count(F.lit(1)).alias("n"))

    def counted(rows: DataFrame, moment: str, name: str) -> DataFrame:
        return rows.groupBy("workspace_id", utc_day(moment).alias("day")).agg(F.count(F.lit(1)).alias(name))

    person_days = posts.where(F.col("sender_id").isNotNull()).select("workspace_id", "sender_id", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("workspace_id", "sender_id").orderBy("day"))
    ends = F.least(F.date_add("day", ACTIVE_DAYS), following)
    covers = person_days.withColumn("change", F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).alias("by")), F.struct(ends.alias("day"), F.lit(-1).alias("by")))) \
        .select("workspace_id", F.explode("change").alias("c")).select("workspace_id", "c.day", "c.by")
    parts = [
        posts.groupBy("workspace_id", "day").agg(F.sum("n").alias("n_messages")),
        person_days.groupBy("workspace_id", "day").agg(F.count(F.lit(1)).alias("n_posters")),
        posts.select("workspace_id", "day", "channel_id").distinct().groupBy("workspace_id", "day")
        .agg(F.count(F.lit(1)).alias("n_active_channels")),
        counted(t.workspace_memberships, "joined_at", "n_new_members"),
        counted(t.channels, "created_at", "n_new_channels"),
        counted(t.workspace_invitations, "created_at", "n_invitations"),
        covers.groupBy("workspace_id", "day").agg(F.sum("by").alias("by")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) \
        .groupBy("workspace_id", "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in [*measures, "by"]])
    so_far = Window.partitionBy("workspace_id").orderBy("day")  # one row per day, so a partition stays small
    return days.withColumn("n_posters_28d", F.sum("by").over(so_far)) \
        .where(reduce(lambda a, b: a | b, [F.col(m) > 0 for m in measures])) \
        .join(t.workspaces.select("workspace_id"), "workspace_id", "left_semi") \
        .select("workspace_id", "day", "n_messages", "n_posters", "n_posters_28d", "n_active_channels",
                "n_new_members", "n_new_channels", "n_invitations")


def _monday(moment: F.Column | str) -> F.Column:
    """The Monday on or before the UTC date of an instant."""
    day = utc_day(moment)
    return F.date_sub(day, F.weekday(day))


def member_retention(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per workspace and joining week, how many of those who joined posted in each week up to ``as_of``.

    ``n_active`` counts members of the cohort who sent a message in that week to
    any channel of the workspace, by its posting time; weeks without any have 0.
    Weeks are UTC and begin on Monday. A person's posts of a week are one row
    before they meet the memberships.
    """
    joined = t.workspace_memberships.join(t.workspaces.select("workspace_id"), "workspace_id", "left_semi") \
        .groupBy("workspace_id", "user_id").agg(F.min("joined_at").alias("joined_at")) \
        .select("workspace_id", "user_id", _monday("joined_at").alias("cohort_week"))
    home = t.channels.select("channel_id", "workspace_id").distinct()
    active = t.messages.select("channel_id", F.col("sender_id").alias("user_id"), _monday("posted_at").alias("week")).distinct() \
        .join(home, "channel_id").select("workspace_id", "user_id", "week").distinct()
    posted = joined.join(active, ["workspace_id", "user_id"]).groupBy("workspace_id", "cohort_week", "week") \
        .agg(F.count(F.lit(1)).alias("n_active"))
    last = _monday(instant(as_of))
    weeks = joined.groupBy("workspace_id", "cohort_week").agg(F.count(F.lit(1)).alias("n_joined")) \
        .where(F.col("cohort_week") <= last) \
        .withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))))
    return weeks.join(posted, ["workspace_id", "cohort_week", "week"], "left").select(
        "workspace_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "n_joined",
        F.coalesce("n_active", F.lit(0)).alias("n_active"))


def audit_access_breaches(t: Tables) -> DataFrame:
    """Stored rows that membership should have kept out, one row per row and rule broken.

    Users outside a workspace who created a channel, joined one, invited someone
    or posted there, and posts in private or direct channels by people who are
    not in them. Roles, and whether the user still exists, don't matter.
    """
    home = t.channels.select("channel_id", "workspace_id", "type").distinct()

    def acts(table: str, key: F.Column, rule: str, user: str, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(user).isNotNull()).select(
            F.lit(table).alias("table_name"), key.alias("row_key"), F.lit(rule).alias("rule"),
            "workspace_id", F.col(user).alias("user_id"))

    # Both rules for posts start from the same rows, so messages are shuffled to their channels once.
    posts = t.messages.where("sender_id IS NOT NULL").select("message_id", "channel_id", "sender_id").join(home, "channel_id")
    seat = F.concat_ws("/", "channel_id", "user_id")
    in_workspace = reduce(DataFrame.unionByName, [
        acts("channels", F.col("channel_id"), "creator_outside_workspace", "creator_id", t.channels),
        acts("channel_memberships", seat, "member_outside_workspace", "user_id",
             t.channel_memberships.join(home, "channel_id")),
        acts("workspace_invitations", F.col("invitation_id"), "inviter_outside_workspace", "inviter_id",
             t.workspace_invitations),
        acts("channel_invitations", F.col("invitation_id"), "inviter_outside_workspace", "inviter_id",
             t.channel_invitations.join(home, "channel_id")),
        acts("messages", F.col("message_id"), "sender_outside_workspace", "sender_id", posts),
    ]).join(t.workspace_memberships.select("workspace_id", "user_id"), ["workspace_id", "user_id"], "left_anti")
    # An outer join stays behind the lookup of channels; an anti join would be moved before it and shuffle all messages again.
    seats = t.channel_memberships.select("channel_id", F.col("user_id").alias("sender_id"), F.lit(True).alias("seated"))
    closed = posts.where(F.col("type").isin("private", "direct")).join(seats, ["channel_id", "sender_id"], "left") \
        .where("seated IS NULL")
    in_channel = acts("messages", F.col("message_id"), "sender_outside_channel", "sender_id", closed)
    return in_workspace.unionByName(in_channel).distinct() \
        .select("table_name", "row_key", "rule", "workspace_id", "user_id")


def personal_records(t: Tables) -> dict[str, DataFrame]:
    """Per section, the full rows held about each user: ``user_id``, ``record_id``, ``recorded_at`` and ``record``.

    ``record`` has every column of the stored row but the password hash. An
    invitation by address belongs to every account with that address, compared
    trimmed and in lower case. Identical copies of a row count once: they meet in
    the shuffle that places rows by user and record, the only one of whole rows.
    """
    sections = {
        "account": ("users", "user_id", "user_id", "created_at"),
        "profile": ("profiles", "user_id", "user_id", "updated_at"),
        "workspace_created": ("workspaces", "creator_id", "workspace_id", "created_at"),
        "channel_created": ("channels", "creator_id", "channel_id", "created_at"),
        "workspace_membership": ("workspace_memberships", "user_id", "workspace_id", "joined_at"),
        "channel_membership": ("channel_memberships", "user_id", "channel_id", "joined_at"),
        "workspace_invitation_sent": ("workspace_invitations", "inviter_id", "invitation_id", "created_at"),
        "channel_invitation_sent": ("channel_invitations", "inviter_id", "invitation_id", "created_at"),
        "channel_invitation_received": ("channel_invitations", "invitee_id", "invitation_id", "created_at"),
        "workspace_invitation_received": ("workspace_invitations", "invitee_email", "invitation_id", "created_at"),
        "message": ("messages", "sender_id", "message_id", "posted_at"),
    }
    addresses = t.users.select(F.col("user_id").alias("_owner"), normalize_email("email").alias("_address")).distinct()
    out = {}
    for section, (table, owner, record_id, moment) in sections.items():
        rows = t[table].drop("password_hash")
        columns = rows.columns
        if owner == "invitee_email":
            rows = rows.withColumn("_address", normalize_email(owner)).join(addresses, "_address").drop("_address")
            owner = "_owner"
        elif table != "users":
            gone = missing_values(rows, owner, t.users.select("user_id")).toDF("_gone")
            rows = rows.where(F.col(owner).isNotNull()).join(gone, F.col(owner) == F.col("_gone"), "left_anti")
        rows = rows.repartitionByRange(owner, record_id).distinct()
        out[section] = rows.select(F.col(owner).alias("user_id"), F.col(record_id).alias("record_id"),
                                   F.col(moment).alias("recorded_at"), F.struct(*columns).alias("record"))
    return out


# Per stored text, the rule that today's writes apply to it.
TEXT_RULES = {
    ("workspaces", "name"): java_trim, ("workspaces", "description"): java_trim, ("channels", "name"): normalize_channel_name,
    ("workspace_invitations", "invitee_email"): normalize_email, ("messages", "body"): java_trim,
}


def text_changes(t: Tables) -> DataFrame:
    """Stored names, addresses and bodies that differ from what the write rules would store today.

    ``outcome`` is 'blank' where nothing would be left (descriptions may be
    empty), 'name_taken' where another channel of the workspace has the new name
    or an earlier one takes it now, else 'changed'.
    """
    def differing(table: str, key: str, column: str, *more: str) -> DataFrame:
        new = TEXT_RULES[table, column](column)
        rows = t[table].select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                               F.lit(column).alias("column_name"), F.col(column).alias("old_value"),
                               new.alias("new_value"), *more)
        return rows.where(F.col("old_value") != F.col("new_value")).distinct()

    blank = F.col("new_value") == ""
    plain = reduce(DataFrame.unionByName, [
        differing("workspaces", "workspace_id", "name"),
        differing("workspaces", "workspace_id", "description"),
        differing("workspace_invitations", "invitation_id", "invitee_email"),
        differing("messages", "message_id", "body"),
    ]).withColumn("outcome", F.when(blank & (F.col("column_name") != "description"), "blank").otherwise("changed"))
    names = differing("channels", "channel_id", "name", "workspace_id", "created_at")
    stored = t.channels.select("workspace_id", F.col("name").alias("new_value"), F.lit(True).alias("stored")).distinct()
    names = names.join(stored, ["workspace_id", "new_value"], "left")
    turn = F.struct("created_at", "row_key")
    first = names.where(F.col("stored").isNull()).groupBy("workspace_id", "new_value").agg(F.min(turn).alias("first"))
    names = names.join(first, ["workspace_id", "new_value"], "left").withColumn(
        "outcome", F.when(blank, "blank").when(F.col("stored") | (turn > F.col("first")), "name_taken").otherwise("changed"))
    return plain.unionByName(names.select(plain.columns))


def with_text_changes(t: Tables, changes: DataFrame) -> Tables:
    """The tables with every 'changed' value of ``changes`` in place of the old one.

    ``changes`` comes from ``text_changes``, so only rows that a rule would alter
    are compared with it; all others pass through without a shuffle.
    """
    keys = {"workspaces": ("workspace_id", ["name", "description"]), "channels": ("channel_id", ["name"]),
            "workspace_invitations": ("invitation_id", ["invitee_email"]), "messages": ("message_id", ["body"])}
    out = {}
    for table, (key, columns) in keys.items():
        altered = reduce(lambda a, b: a | b, [
            F.coalesce(F.col(c) != TEXT_RULES[table, c](c), F.lit(False)) for c in columns])
        rows = t[table].where(altered)
        for column in columns:
            new = changes.where((F.col("table_name") == table) & (F.col("column_name") == column)
                                & (F.col("outcome") == "changed")) \
                .select(F.col("row_key").alias(key), F.col("old_value").alias(column), F.col("new_value").alias("_new"))
            rows = rows.join(new, [key, column], "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
        out[table] = t[table].where(~altered).unionByName(rows.select(t[table].columns))
    return t.replace(**out)
