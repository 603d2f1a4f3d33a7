"""Whole-table integrity audits, quarantine and cascading erasure.

A relational database enforces these rules row by row as data arrives; here
they run as Spark jobs over whole tables:

* ``audit_columns`` -- NULLs in required columns and values outside the enums;
* ``audit_unique_keys`` -- repeated primary and unique key values;
* ``audit_foreign_keys`` -- references to missing parents;
* ``quarantine_invalid_rows`` -- split tables into clean rows and rejected rows;
* ``delete_users`` / ``delete_channels`` / ``delete_workspaces`` -- the schema's
  ON DELETE rules (cascade, set null, restrict) applied in bulk.

Findings name rows by their primary key values joined with '/'. Each table is
scanned once per audit; every check is a projection, a map-side-combined
aggregate or an anti join, so no group is ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import days_after, instant
from ..schema import (
    CHAT_TABLES,
    DOMAINS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SCHEMAS,
    UNIQUE_KEYS,
    required_columns,
)
from ..session import stored
from ..sources.tables import Tables

INVITATION_LIFETIME_DAYS = 7
COPIES_AT_ONCE = 10_000


def row_key(table: str) -> F.Column:
    """The primary key values of a row joined with '/'."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _column_checks(table: str) -> list[tuple[str, F.Column, F.Column]]:
    """(column, is_null, breaks_domain) for every checked column of a table."""
    checks = []
    for c in required_columns(table):
        domain = DOMAINS.get((table, c))
        bad = (~F.col(c).isin(*domain)) if domain else F.lit(False)
        checks.append((c, F.col(c).isNull(), F.col(c).isNotNull() & bad))
    return checks


def audit_columns(t: Tables) -> DataFrame:
    """(table_name, column_name, rule, row_key) for NULLs in required columns
    ('null') and enum values outside their domain ('domain').

    One scan per table: each row yields an array of its findings, exploded.
    Identical repeated rows give one finding.
    """
    parts = []
    for table in CHAT_TABLES:
        findings = []
        for c, is_null, bad in _column_checks(table):
            findings.append(F.when(is_null, F.struct(F.lit(c).alias("c"), F.lit("null").alias("r"))))
            if (table, c) in DOMAINS:
                findings.append(F.when(bad, F.struct(F.lit(c).alias("c"), F.lit("domain").alias("r"))))
        f = (t[table].select(row_key(table).alias("row_key"),
                             F.filter(F.array(*findings), lambda x: x.isNotNull()).alias("_f"))
             .where(F.size("_f") > 0)
             .select(F.lit(table).alias("table_name"), "row_key", F.explode("_f").alias("_x")))
        parts.append(f.select("table_name", F.col("_x.c").alias("column_name"),
                              F.col("_x.r").alias("rule"), "row_key"))
    return _union_all(parts).distinct()


def _all_keys() -> list[tuple[str, tuple[str, ...]]]:
    return [(tb, PRIMARY_KEYS[tb]) for tb in CHAT_TABLES] + list(UNIQUE_KEYS)


def audit_unique_keys(t: Tables) -> DataFrame:
    """(table_name, key_name, key_value, n) for every primary or unique key value
    held by more than one row (identical repeats counted). Values containing a
    NULL never collide."""
    parts = []
    for table, key in _all_keys():
        df = t[table].select(*key).dropna(subset=list(key))
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("/".join(key)).alias("key_name"),
                                F.concat_ws("/", *[F.col(c) for c in key]).alias("key_value"),
                                F.col("n").cast("long").alias("n")))
    return _union_all(parts)


def audit_foreign_keys(t: Tables) -> DataFrame:
    """(table_name, column_name, row_key, value) for each non-NULL reference with
    no parent, over the fifteen foreign keys. Identical repeated rows give one
    finding."""
    parts = []
    for child, col, parent, pcol, _ in FOREIGN_KEYS:
        parents = t[parent].select(F.col(pcol).alias("_p"))
        rows = t[child].where(F.col(col).isNotNull()).select(row_key(child).alias("row_key"),
                                                              F.col(col).alias("value"))
        orphans = rows.join(parents, rows["value"] == parents["_p"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                    "row_key", "value"))
    return _union_all(parts).distinct()


def integrity_summary(columns: DataFrame, unique_keys: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """(table_name, rule, n_findings) from the three audits' findings.

    For 'duplicate_key' the count is of repeated key values, not rows.
    """
    rows = _union_all([
        columns.select("table_name", "rule"),
        unique_keys.select("table_name", F.lit("duplicate_key").alias("rule")),
        foreign_keys.select("table_name", F.lit("unknown_reference").alias("rule")),
    ])
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("long").alias("n_findings"))


def missing_values(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The distinct values of ``column`` that ``parents``, a table of one column, does not hold.

    Only this column is shuffled. The values found are usually few and written with
    their true size, so joining them leaves the wide rows where they are.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return stored(values.join(parents.toDF("_parent"), F.col(column) == F.col("_parent"), "left_anti"), "missing-values")


def _any(conditions: list[F.Column]) -> F.Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _classify(t: Tables, table: str) -> DataFrame:
    cols = SCHEMAS[table].fieldNames()
    keys = [key for name, key in _all_keys() if name == table]
    checks = _column_checks(table)
    is_null, off_domain = _any([c[1] for c in checks]), _any([c[2] for c in checks])

    rows, repeated, unknown = t[table], [], []
    for i, key in enumerate(keys):
        # A digest is enough here: a chance match only sends a sound row to the exact check below.
        seen = t[table].dropna(subset=list(key)).groupBy(F.xxhash64(*key).alias(f"_key{i}")).agg(F.count(F.lit(1)).alias("_n"))
        seen = stored(seen.where(F.col("_n") > 1).select(f"_key{i}"), "repeated-keys")
        rows = rows.join(seen, F.xxhash64(*key) == F.col(f"_key{i}"), "left")
        repeated.append(F.col(f"_key{i}").isNotNull())
    for j, (_, col, parent, pcol, _) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == table):
        missing = missing_values(t[table], col, t[parent].select(pcol)).toDF(f"_missing{j}")
        rows = rows.join(missing, F.col(col) == F.col(f"_missing{j}"), "left")
        unknown.append(F.col(f"_missing{j}").isNotNull())
    rows = rows.select(*cols, _any(unknown).alias("_orphan"), _any([is_null, off_domain, *repeated, *unknown]).alias("_suspect"))

    g = stored(rows.where("_suspect").groupBy(*cols, "_orphan").agg(F.count(F.lit(1)).alias("_copies")), "suspect-rows")
    shared = []
    for i, key in enumerate(keys):
        held = g.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
            .select(*[F.col(c).alias(f"_k{i}_{c}") for c in key])
        g = g.join(held, [g[c] == held[f"_k{i}_{c}"] for c in key], "left")
        shared.append(F.col(f"_k{i}_{key[0]}").isNotNull())
    first = (F.when(is_null, F.lit("null"))
             .when(off_domain, F.lit("domain"))
             .when(_any(shared), F.lit("duplicate_key"))
             .when(F.col("_orphan"), F.lit("unknown_reference")))
    suspects = stored(g.select(*cols, "_copies", first.alias("_reason")), "classified-rows")
    sound = rows.where("NOT _suspect").select(*cols, F.lit(1).cast("long").alias("_copies"),
                                              F.lit(None).cast("string").alias("_reason"))
    return sound.unionByName(suspects)


def classify_rows(t: Tables) -> dict[str, DataFrame]:
    """Every chat table's distinct rows with ``_copies`` (how many identical
    input rows each stands for) and ``_reason``, the first rule the row breaks
    among 'null', 'domain', 'duplicate_key' and 'unknown_reference' (NULL when
    clean).

    Narrow passes find the key values held more than once and the references
    without a parent. Only rows that have one of these, or break a rule by
    themselves, are compared with each other and written; all others are single,
    clean rows and are read from their table again when they are needed.
    """
    with ThreadPoolExecutor(len(CHAT_TABLES)) as tables:  # small tables fill the executors together
        return dict(zip(CHAT_TABLES, tables.map(lambda table: _classify(t, table), CHAT_TABLES)))


def clean_rows(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that break no rule, one per group of identical copies."""
    return {table: g.where(F.col("_reason").isNull()).drop("_copies", "_reason")
            for table, g in classified.items()}


def quarantine_rows(classified: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, reason) for every quarantined input row.

    Rows failing a per-row rule are quarantined with every copy; otherwise all
    copies but one are 'duplicate_row' and the one left carries the key or
    reference reason, if any. Copies are written out ``COPIES_AT_ONCE`` at a time,
    so a row delivered very often never becomes one huge array.
    """
    parts = []
    for table, g in classified.items():
        per_row = F.col("_reason").isin("null", "domain")
        named = g.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), "_reason", "_copies")
        parts.append(named.where(F.col("_reason").isNotNull()).select("table_name", "row_key", F.col("_reason").alias("reason")))
        more = named.where(F.col("_copies") > 1).select(
            "table_name", "row_key", F.when(per_row, F.col("_reason")).otherwise("duplicate_row").alias("reason"),
            (F.col("_copies") - 1).alias("_more"))
        more = more.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_more") - 1,
                                                             F.lit(COPIES_AT_ONCE).cast("long"))))
        left = F.least(F.col("_more") - F.col("_from"), F.lit(COPIES_AT_ONCE)).cast("int")
        parts.append(more.withColumn("_one", F.explode(F.array_repeat(F.lit(1), left)))
                     .select("table_name", "row_key", "reason"))
    return _union_all(parts)


def quarantine_invalid_rows(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split every chat table into clean rows and a quarantine.

    Each input row gets the first reason that applies: 'null', 'domain',
    'duplicate_row' (an identical copy of a row that stays), 'duplicate_key'
    (its primary or unique key value is shared with a non-identical row),
    'unknown_reference' (judged against the input tables). Returns the clean
    tables and the quarantine (table_name, row_key, reason); clean plus
    quarantined rows equal the input row count of every table. Jobs that need
    both should call ``classify_rows`` once and derive both from it.
    """
    classified = classify_rows(t)
    return clean_rows(classified), quarantine_rows(classified)


# -- erasure ---------------------------------------------------------------------

def _flag_keys(keys: DataFrame, name: str) -> DataFrame:
    """Primary-key values with a TRUE marker column (keys are unique by the schema)."""
    return keys.withColumn(name, F.lit(True))


def _count_by(df: DataFrame, key: str, name: str, distinct_col: str | None = None) -> DataFrame:
    agg = F.countDistinct(distinct_col) if distinct_col else F.count(F.lit(1))
    return df.groupBy(key).agg(agg.cast("long").alias(name))


def _outcomes(targets: DataFrame, key: str, counts: list[DataFrame], count_names: list[str]) -> DataFrame:
    """Outcome rows with their counts; counts are 0 unless the target was deleted."""
    out = targets.withColumn("_deleted", F.col("outcome") == "deleted")
    for c in counts:
        out = out.join(c, key, "left")
    return out.select(
        key, F.col("outcome"),
        *[F.when(F.col("_deleted"), F.coalesce(F.col(n), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(n)
          for n in count_names])


def delete_users(t: Tables, targets: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Erase the users named in ``targets`` (user_id) under the schema's rules.

    A target is 'unknown' without a user row; 'refused' if it created any
    workspace or channel, sent any invitation, or is the invitee of any channel
    invitation (whatever the status); else 'deleted'. Deleting cascades to the
    profile and memberships and sets the sender of the user's messages to NULL.
    Refusals depend only on the input tables.

    Returns the next snapshot, the outcome report (with counts of affected
    rows) and the refused targets with the first blocking rule.
    """
    targets = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = targets.join(t.users.select("user_id"), "user_id", "left_semi")
    blockers = _union_all([
        t.workspaces.select(F.col("creator_id").alias("user_id"), F.lit(1).alias("_p"),
                            F.lit("workspace_creator").alias("rule")),
        t.channels.select(F.col("creator_id").alias("user_id"), F.lit(2).alias("_p"),
                          F.lit("channel_creator").alias("rule")),
        t.workspace_invitations.select(F.col("inviter_id").alias("user_id"), F.lit(3).alias("_p"),
                                       F.lit("workspace_inviter").alias("rule")),
        t.channel_invitations.select(F.col("inviter_id").alias("user_id"), F.lit(4).alias("_p"),
                                     F.lit("channel_inviter").alias("rule")),
        t.channel_invitations.select(F.col("invitee_id").alias("user_id"), F.lit(5).alias("_p"),
                                     F.lit("channel_invitee").alias("rule")),
    ]).join(known, "user_id", "left_semi")
    refused = blockers.groupBy("user_id").agg(F.min(F.struct("_p", "rule")).alias("_b")) \
        .select("user_id", F.col("_b.rule").alias("blocking_rule"))
    deleted = known.join(refused, "user_id", "left_anti")
    refused = stored(refused, "refused-users")
    # The verdicts are as small as the target list. Written with their true size, they
    # are broadcast to every count and every rewritten table, which then stay unshuffled.
    outcome = stored(targets.join(known.withColumn("_known", F.lit(True)), "user_id", "left")
                  .join(refused.withColumn("_refused", F.lit(True)), "user_id", "left")
                  .select("user_id", F.when(F.col("_known").isNull(), F.lit("unknown"))
                          .when(F.col("_refused").isNotNull(), F.lit("refused"))
                          .otherwise(F.lit("deleted")).alias("outcome")), "user-verdicts")
    d = outcome.where(F.col("outcome") == "deleted").select("user_id")
    counts = [
        _count_by(t.profiles.join(d, "user_id", "left_semi"), "user_id", "n_profiles"),
        _count_by(t.workspace_memberships.join(d, "user_id", "left_semi"), "user_id",
                  "n_workspace_memberships"),
        _count_by(t.channel_memberships.join(d, "user_id", "left_semi"), "user_id",
                  "n_channel_memberships"),
        _count_by(t.messages.select(F.col("sender_id").alias("user_id"), "message_id")
                  .join(d, "user_id", "left_semi"), "user_id", "n_messages_nulled", "message_id"),
    ]
    report = _outcomes(outcome, "user_id", counts,
                       ["n_profiles", "n_workspace_memberships", "n_channel_memberships", "n_messages_nulled"])
    gone = d.withColumn("_gone", F.lit(True))
    msgs = t.messages.join(gone.withColumnRenamed("user_id", "sender_id"), "sender_id", "left")
    msgs = msgs.select(*[F.when(F.col("_gone").isNull(), F.col("sender_id")).alias("sender_id")
                         if c == "sender_id" else F.col(c) for c in SCHEMAS["messages"].fieldNames()])
    nxt = t.replace(
        users=t.users.join(d, "user_id", "left_anti"),
        profiles=t.profiles.join(d, "user_id", "left_anti"),
        workspace_memberships=t.workspace_memberships.join(d, "user_id", "left_anti"),
        channel_memberships=t.channel_memberships.join(d, "user_id", "left_anti"),
        messages=msgs,
    )
    return nxt, report, refused


def _channel_cascade(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """Tables without the rows that cascade from deleting channels ``gone``."""
    return {
        "channels": t.channels.join(gone, "channel_id", "left_anti"),
        "channel_memberships": t.channel_memberships.join(gone, "channel_id", "left_anti"),
        "channel_invitations": t.channel_invitations.join(gone, "channel_id", "left_anti"),
        "messages": t.messages.join(gone, "channel_id", "left_anti"),
    }


def delete_channels(t: Tables, targets: DataFrame) -> tuple[Tables, DataFrame]:
    """Erase channels named in ``targets`` (channel_id) with their memberships,
    invitations and messages. Unknown targets are reported as 'unknown'.
    Counts are taken on the input tables; messages count distinct ids."""
    targets = targets.select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
    known = _flag_keys(t.channels.select("channel_id"), "_k")
    outcome = stored(targets.join(known, "channel_id", "left").select(
        "channel_id", F.when(F.col("_k").isNull(), "unknown").otherwise("deleted").alias("outcome")), "channel-verdicts")
    d = outcome.where(F.col("outcome") == "deleted").select("channel_id")
    counts = [
        _count_by(t.channel_memberships.join(d, "channel_id", "left_semi"), "channel_id", "n_channel_memberships"),
        _count_by(t.channel_invitations.join(d, "channel_id", "left_semi"), "channel_id", "n_channel_invitations"),
        _count_by(t.messages.join(d, "channel_id", "left_semi"),
                  "channel_id", "n_messages", "message_id"),
    ]
    report = _outcomes(outcome, "channel_id", counts,
                       ["n_channel_memberships", "n_channel_invitations", "n_messages"])
    return t.replace(**_channel_cascade(t, d)), report


def delete_workspaces(t: Tables, targets: DataFrame) -> tuple[Tables, DataFrame]:
    """Erase workspaces named in ``targets`` (workspace_id) with their memberships,
    invitations and channels, cascading through the channels. Never refused."""
    targets = targets.select("workspace_id").where(F.col("workspace_id").isNotNull()).distinct()
    known = _flag_keys(t.workspaces.select("workspace_id"), "_k")
    outcome = stored(targets.join(known, "workspace_id", "left").select(
        "workspace_id", F.when(F.col("_k").isNull(), "unknown").otherwise("deleted").alias("outcome")), "workspace-verdicts")
    d = outcome.where(F.col("outcome") == "deleted").select("workspace_id")
    chans = stored(t.channels.select("channel_id", "workspace_id").join(d, "workspace_id", "left_semi"), "erased-channels")
    gone_channels = chans.select("channel_id")

    def via_channel(df: DataFrame, name: str, distinct_col: str | None = None) -> DataFrame:
        rows = df.join(chans, "channel_id")
        return _count_by(rows, "workspace_id", name, distinct_col)

    counts = [
        _count_by(t.workspace_memberships.join(d, "workspace_id", "left_semi"), "workspace_id",
                  "n_workspace_memberships"),
        _count_by(t.workspace_invitations.join(d, "workspace_id", "left_semi"), "workspace_id",
                  "n_workspace_invitations"),
        _count_by(chans, "workspace_id", "n_channels"),
        via_channel(t.channel_memberships, "n_channel_memberships"),
        via_channel(t.channel_invitations, "n_channel_invitations"),
        via_channel(t.messages.select("channel_id", "message_id"),
                    "n_messages", "message_id"),
    ]
    names = ["n_workspace_memberships", "n_workspace_invitations", "n_channels", "n_channel_memberships",
             "n_channel_invitations", "n_messages"]
    report = _outcomes(outcome, "workspace_id", counts, names)
    cascade = _channel_cascade(t, gone_channels)
    cascade.update(
        workspaces=t.workspaces.join(d, "workspace_id", "left_anti"),
        workspace_memberships=t.workspace_memberships.join(d, "workspace_id", "left_anti"),
        workspace_invitations=t.workspace_invitations.join(d, "workspace_id", "left_anti"),
    )
    return t.replace(**cascade), report


# -- defaults --------------------------------------------------------------------

ID_COLUMNS = {"users": "user_id", "workspaces": "workspace_id", "workspace_invitations": "invitation_id",
              "channels": "channel_id", "channel_invitations": "invitation_id", "messages": "message_id"}
TIME_COLUMNS = ("created_at", "updated_at", "joined_at", "posted_at")


def apply_defaults(table: str, rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fill the columns ``rows`` omits with the schema defaults of ``table``.

    Omitted ids get a new random UUID text; omitted times get ``as_of``; role
    gets 'member'; status 'pending'; expiry_at ``as_of`` plus seven days. A
    column that is present keeps its value, NULL included. Row count and
    repeats are preserved. Columns without a default that are omitted stay NULL
    (the insert would then be rejected by the NOT NULL rule).
    """
    present = set(rows.columns)
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in present:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif ID_COLUMNS.get(table) == f.name:
            out.append(F.expr("uuid()").alias(f.name))
        elif f.name in TIME_COLUMNS:
            out.append(instant(as_of).alias(f.name))
        elif f.name == "role":
            out.append(F.lit("member").alias(f.name))
        elif f.name == "status":
            out.append(F.lit("pending").alias(f.name))
        elif f.name == "expiry_at":
            out.append(days_after(as_of, INVITATION_LIFETIME_DAYS).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*out)
