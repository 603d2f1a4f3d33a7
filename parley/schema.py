"""Declared schemas, keys and value domains of the chat tables and request logs.

The nine chat tables form a small relational model: accounts (``users``,
``profiles``), workspaces with their memberships and e-mail invitations, channels
with their memberships and invitations, and the append-only ``messages`` log.
Two request logs (``write_requests`` and ``search_requests``) drive the bulk jobs.

Times are UTC instants (``TimestampType``); ids are UUID text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, L = T.StringType(), T.TimestampType(), T.LongType()


def _struct(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", S, False), ("email", S, False), ("username", S, False),
        ("password_hash", S, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    "profiles": _struct(
        ("user_id", S, False), ("nickname", S, False), ("bio", S, True),
        ("avatar", S, True), ("updated_at", TS, False),
    ),
    "workspaces": _struct(
        ("workspace_id", S, False), ("name", S, False), ("description", S, True),
        ("creator_id", S, False), ("created_at", TS, False),
    ),
    "workspace_memberships": _struct(
        ("workspace_id", S, False), ("user_id", S, False), ("role", S, False),
        ("joined_at", TS, False),
    ),
    "workspace_invitations": _struct(
        ("invitation_id", S, False), ("workspace_id", S, False), ("inviter_id", S, False),
        ("invitee_email", S, False), ("status", S, False), ("created_at", TS, False),
        ("expiry_at", TS, False),
    ),
    "channels": _struct(
        ("channel_id", S, False), ("workspace_id", S, False), ("name", S, True),
        ("type", S, False), ("creator_id", S, False), ("created_at", TS, False),
    ),
    "channel_memberships": _struct(
        ("channel_id", S, False), ("user_id", S, False), ("joined_at", TS, False),
    ),
    "channel_invitations": _struct(
        ("invitation_id", S, False), ("channel_id", S, False), ("inviter_id", S, False),
        ("invitee_id", S, False), ("status", S, False), ("created_at", TS, False),
        ("expiry_at", TS, False),
    ),
    "messages": _struct(
        ("message_id", S, False), ("channel_id", S, False), ("sender_id", S, True),
        ("body", S, False), ("posted_at", TS, False),
    ),
    "write_requests": _struct(
        ("request_id", L, False), ("kind", S, False), ("requested_at", TS, False),
        ("actor_id", S, True), ("workspace_id", S, True), ("channel_id", S, True),
        ("target_id", S, True), ("invitation_id", S, True), ("email", S, True),
        ("username", S, True), ("password_hash", S, True), ("nickname", S, True),
        ("name", S, True), ("description", S, True), ("channel_type", S, True),
        ("body", S, True),
    ),
    "search_requests": _struct(
        ("request_id", L, False), ("user_id", S, False), ("workspace_id", S, True),
        ("keyword", S, True), ("requested_at", TS, False),
    ),
}

# The nine chat tables, parents before children (the order a loader must respect).
CHAT_TABLES: tuple[str, ...] = (
    "users", "profiles", "workspaces", "workspace_memberships", "workspace_invitations",
    "channels", "channel_memberships", "channel_invitations", "messages",
)
REQUEST_LOGS: tuple[str, ...] = ("write_requests", "search_requests")
ALL_TABLES: tuple[str, ...] = CHAT_TABLES + REQUEST_LOGS

# Primary key of each chat table; findings name a row by these values joined with '/'.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "profiles": ("user_id",),
    "workspaces": ("workspace_id",),
    "workspace_memberships": ("workspace_id", "user_id"),
    "workspace_invitations": ("invitation_id",),
    "channels": ("channel_id",),
    "channel_memberships": ("channel_id", "user_id"),
    "channel_invitations": ("invitation_id",),
    "messages": ("message_id",),
}

# Unique keys besides the primary keys.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("users", ("email",)),
    ("users", ("username",)),
    ("channels", ("workspace_id", "name")),
)

# Columns that may hold NULL; every other chat-table column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "profiles": ("bio", "avatar"),
    "workspaces": ("description",),
    "channels": ("name",),
    "messages": ("sender_id",),
}

# Enumerated text columns and their allowed values (compared exactly).
CHANNEL_TYPES = ("public", "private", "direct")
ROLES = ("administrator", "member")
STATUSES = ("pending", "accepted", "rejected")
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("workspace_memberships", "role"): ROLES,
    ("channels", "type"): CHANNEL_TYPES,
    ("workspace_invitations", "status"): STATUSES,
    ("channel_invitations", "status"): STATUSES,
}

# Foreign keys: (child table, child column, parent table, parent column, on delete).
# 'cascade' removes the child, 'set_null' clears the column, 'restrict' refuses the delete.
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("profiles", "user_id", "users", "user_id", "cascade"),
    ("workspaces", "creator_id", "users", "user_id", "restrict"),
    ("workspace_memberships", "workspace_id", "workspaces", "workspace_id", "cascade"),
    ("workspace_memberships", "user_id", "users", "user_id", "cascade"),
    ("workspace_invitations", "workspace_id", "workspaces", "workspace_id", "cascade"),
    ("workspace_invitations", "inviter_id", "users", "user_id", "restrict"),
    ("channels", "workspace_id", "workspaces", "workspace_id", "cascade"),
    ("channels", "creator_id", "users", "user_id", "restrict"),
    ("channel_memberships", "channel_id", "channels", "channel_id", "cascade"),
    ("channel_memberships", "user_id", "users", "user_id", "cascade"),
    ("channel_invitations", "channel_id", "channels", "channel_id", "cascade"),
    ("channel_invitations", "inviter_id", "users", "user_id", "restrict"),
    ("channel_invitations", "invitee_id", "users", "user_id", "restrict"),
    ("messages", "channel_id", "channels", "channel_id", "cascade"),
    ("messages", "sender_id", "users", "user_id", "set_null"),
)


def required_columns(table: str) -> list[str]:
    """Columns of a chat table that must never be NULL."""
    optional = set(NULLABLE.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


def empty(spark, table: str):
    """An empty DataFrame with the declared schema of ``table``."""
    return spark.createDataFrame([], SCHEMAS[table])
