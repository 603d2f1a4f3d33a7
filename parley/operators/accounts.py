"""Uniting accounts that one person opened under different spellings of one address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_email
from ..schema import FOREIGN_KEYS
from ..sources.tables import Tables

# Tables with one row per user, or per user and place, where merged rows fall together.
_ONE_PER_USER = ("profiles", "workspace_memberships", "channel_memberships")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_user_id) for every account whose address another account shares.

    Addresses are compared trimmed and in lower case; an empty one matches no
    other. The earliest account by (created_at, user_id) is kept and is listed too.
    """
    rows = users.select("user_id", "created_at", normalize_email("email").alias("address")) \
        .where(F.col("address") != "")
    groups = rows.groupBy("address").agg(
        F.min(F.struct("created_at", "user_id"))["user_id"].alias("kept_user_id"),
        F.max("user_id").alias("last"), F.min("user_id").alias("first"))
    return rows.join(groups.where(F.col("first") != F.col("last")), "address").select("user_id", "kept_user_id")


def merge_accounts(t: Tables, duplicates: DataFrame) -> Tables:
    """The tables with kept accounts in place of merged ones.

    ``duplicates`` lists the accounts of every group (user_id, kept_user_id).
    Every column that names a user follows. Memberships of one place that fall
    together become one, with the earliest joined_at, and the role administrator
    if any had it. A kept account without a profile gets that of the earliest
    account of its group that has one. Rows of other users are not touched.
    """
    merged = duplicates.where(F.col("user_id") != F.col("kept_user_id"))
    out = {"users": t.users.join(merged.select("user_id"), "user_id", "left_anti").select(t.users.columns)}
    for table, column, parent, _, _ in FOREIGN_KEYS:
        if parent != "users" or table in _ONE_PER_USER:
            continue
        rows = out.get(table, t[table])
        new = merged.select(F.col("user_id").alias(column), F.col("kept_user_id").alias("_kept"))
        out[table] = rows.join(new, column, "left").withColumn(column, F.coalesce("_kept", column)).select(t[table].columns)

    age = t.users.select("user_id", F.struct("created_at", "user_id").alias("_age"))
    ranked = duplicates.join(age, "user_id")

    def united(table: str, place: list[str], **chosen) -> DataFrame:
        rows = t[table]
        others = rows.join(duplicates.select("user_id"), "user_id", "left_anti")
        together = rows.join(ranked, "user_id").withColumn("user_id", F.col("kept_user_id")) \
            .groupBy(*place, "user_id").agg(*[value.alias(name) for name, value in chosen.items()])
        return others.select(rows.columns).unionByName(together.select(rows.columns))

    earliest = F.min_by(F.struct("nickname", "bio", "avatar", "updated_at"), "_age")
    out["profiles"] = united("profiles", [], **{c: earliest[c] for c in ("nickname", "bio", "avatar", "updated_at")})
    role = F.when(F.max(F.col("role") == "administrator"), F.lit("administrator")) \
        .otherwise(F.min_by("role", F.struct("joined_at", "_age")))
    out["workspace_memberships"] = united("workspace_memberships", ["workspace_id"], joined_at=F.min("joined_at"), role=role)
    out["channel_memberships"] = united("channel_memberships", ["channel_id"], joined_at=F.min("joined_at"))
    return t.replace(**out)


def merge_report(t: Tables, duplicates: DataFrame) -> DataFrame:
    """One row per account: the account it became and how many distinct messages it had sent."""
    sent = t.messages.select("message_id", F.col("sender_id").alias("user_id")).distinct() \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_messages"))
    return t.users.select("user_id").join(duplicates, "user_id", "left").join(sent, "user_id", "left") \
        .select("user_id", F.coalesce("kept_user_id", "user_id").alias("kept_user_id"),
                F.coalesce("n_messages", F.lit(0)).alias("n_messages"))
