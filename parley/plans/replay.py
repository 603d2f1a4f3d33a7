"""Apply a whole mixed write log to the chat tables, producing the next snapshot.

The log holds twelve kinds of requests, and the result equals applying them one
at a time in request_id order. The log is first split into waves (see
``log_order``). In each wave every kind is applied as one bulk stage, in this order:

    register_user, create_workspace, invite_to_workspace,
    accept_workspace_invitation, create_channel, open_direct_channel,
    invite_to_channel, accept_channel_invitation, post_message,
    delete_channel, delete_workspace, delete_user

Each stage checkpoints only its decisions, which are as small as its requests.
Between waves the tables that checks read are written and read back, which keeps
plans short. The last wave's tables are left to the caller. Messages, the largest table, are never read by a check: they stay one
lazy plan, which the caller writes once at the end.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ingest as W
from ..operators import integrity as C
from ..schema import CHAT_TABLES
from ..session import pin, stored
from ..sources.tables import Tables
from .log_order import with_waves

STAGES = (
    "register_user", "create_workspace", "invite_to_workspace", "accept_workspace_invitation",
    "create_channel", "open_direct_channel", "invite_to_channel", "accept_channel_invitation",
    "post_message", "delete_channel", "delete_workspace", "delete_user",
)


def _requests(log: DataFrame, kind: str) -> DataFrame:
    r = log.where(F.col("kind") == kind)
    cols = {
        "register_user": ["request_id", "email", "username", "password_hash", "nickname"],
        "create_workspace": ["request_id", F.col("actor_id").alias("creator_id"), "name", "description"],
        "invite_to_workspace": ["request_id", "workspace_id", F.col("actor_id").alias("inviter_id"), "email"],
        "accept_workspace_invitation": ["request_id", "invitation_id", "workspace_id",
                                        F.col("actor_id").alias("user_id")],
        "create_channel": ["request_id", "workspace_id", F.col("actor_id").alias("creator_id"), "name",
                           "channel_type"],
        "open_direct_channel": ["request_id", "workspace_id", "actor_id", "target_id"],
        "invite_to_channel": ["request_id", "workspace_id", "channel_id", F.col("actor_id").alias("inviter_id"),
                              F.col("target_id").alias("invitee_id")],
        "accept_channel_invitation": ["request_id", "invitation_id", F.col("actor_id").alias("user_id")],
        "post_message": ["request_id", "workspace_id", "channel_id", F.col("actor_id").alias("sender_id"),
                         "body"],
    }
    return r.select(*cols[kind]) if kind in cols else r.select("request_id", "target_id")


_BULK = {
    "register_user": W.register_users,
    "create_workspace": W.create_workspaces,
    "invite_to_workspace": W.invite_to_workspaces,
    "accept_workspace_invitation": W.accept_workspace_invitations,
    "create_channel": W.create_channels,
    "open_direct_channel": W.get_or_create_direct_channels,
    "invite_to_channel": W.invite_to_channels,
    "accept_channel_invitation": W.accept_channel_invitations,
    "post_message": W.post_messages,
}


def _delete(t: Tables, kind: str, req: DataFrame) -> tuple[Tables, DataFrame]:
    """Apply one deletion stage. The first request for a target deletes it; later ones find it gone."""
    table, key = {"delete_channel": ("channels", "channel_id"), "delete_workspace": ("workspaces", "workspace_id"),
                  "delete_user": ("users", "user_id")}[kind]
    targets = req.select(F.col("target_id").alias(key))
    known = t[table].select(F.col(key).alias("target_id"), F.lit("deleted").alias("outcome")).distinct()
    if kind == "delete_channel":
        nxt, _ = C.delete_channels(t, targets)
    elif kind == "delete_workspace":
        nxt, _ = C.delete_workspaces(t, targets)
    else:
        nxt, _, refused = C.delete_users(t, targets)
        refused = refused.select(F.col("user_id").alias("target_id"), F.lit(True).alias("refused"))
        known = known.join(refused, "target_id", "left").select(
            "target_id", F.when(F.col("refused"), F.lit("refused")).otherwise(F.col("outcome")).alias("outcome"))
    first = req.groupBy("target_id").agg(F.min("request_id").alias("first"))
    late = (F.col("outcome") == "deleted") & (F.col("request_id") > F.col("first"))
    return nxt, pin(req.join(known, "target_id", "left").join(first, "target_id", "left").select(
        "request_id", F.when(F.col("target_id").isNull(), F.lit("null_value"))
        .when(F.col("outcome").isNull() | late, F.lit("unknown")).otherwise(F.col("outcome")).alias("outcome")))


def replay_write_requests(t: Tables, log: DataFrame, as_of: dt.datetime,
                          batch_id: str = "replay") -> tuple[Tables, DataFrame]:
    """Apply ``log`` (write_requests rows) to ``t`` in request_id order; return the
    next snapshot and one (request_id, kind, outcome) row per request."""
    log = stored(with_waves(t, log, STAGES), "log-waves")
    stages = {(r["wave"], r["kind"]) for r in log.select("wave", "kind").distinct().collect()}
    reports = []
    last = max((w for w, _ in stages), default=0)
    for wave in range(last + 1):
        before = t
        for kind in STAGES:
            if (wave, kind) not in stages:
                continue
            req = _requests(log.where(F.col("wave") == wave), kind)
            if kind in _BULK:
                result = _BULK[kind](t, req, as_of, batch_id)
                report, t = result.report, result.apply(t)
            else:
                t, report = _delete(t, kind, req)
            reports.append(report.select("request_id", F.lit(kind).alias("kind"), "outcome"))
        if wave < last:
            changed = [name for name in CHAT_TABLES if name != "messages" and t[name] is not before[name]]
            with ThreadPoolExecutor(len(CHAT_TABLES)) as writers:  # small tables fill the executors together
                t = t.replace(**dict(zip(changed, writers.map(lambda name: stored(t[name], name), changed))))
    return t, reduce(DataFrame.unionByName, reports)
