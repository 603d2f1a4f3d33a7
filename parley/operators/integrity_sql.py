"""Expected-result SQL (DuckDB dialect) for the integrity audits and erasure reports.

The statements are spelled out per table from the declared schema lists; the
DataFrame code checks the same rules with array-of-findings scans and joins.
"""

from ..schema import CHAT_TABLES, DOMAINS, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS, required_columns


def _key(table: str, alias: str = "") -> str:
    cols = [f"CAST({alias}{c} AS VARCHAR)" for c in PRIMARY_KEYS[table]]
    return cols[0] if len(cols) == 1 else "concat_ws('/', " + ", ".join(cols) + ")"


def _audit_columns() -> str:
    parts = []
    for t in CHAT_TABLES:
        for c in required_columns(t):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, {_key(t)} AS row_key "
                         f"FROM {t} WHERE {c} IS NULL")
            if (t, c) in DOMAINS:
                vals = ", ".join(f"'{v}'" for v in DOMAINS[(t, c)])
                parts.append(f"SELECT '{t}', '{c}', 'domain', {_key(t)} FROM {t} "
                             f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _audit_unique_keys() -> str:
    parts = []
    for t, key in [(t, PRIMARY_KEYS[t]) for t in CHAT_TABLES] + list(UNIQUE_KEYS):
        cols = ", ".join(key)
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in key)
        value = key[0] if len(key) == 1 else "concat_ws('/', " + cols + ")"
        parts.append(f"SELECT '{t}' AS table_name, '{'/'.join(key)}' AS key_name, {value} AS key_value, "
                     f"CAST(count(*) AS BIGINT) AS n FROM {t} WHERE {notnull} GROUP BY {cols} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _audit_foreign_keys() -> str:
    parts = []
    for child, col, parent, pcol, _ in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS column_name, {_key(child, 'x.')} AS row_key, "
                     f"x.{col} AS value FROM {child} x WHERE x.{col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = x.{col})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


AUDIT_COLUMNS = _audit_columns()
AUDIT_UNIQUE_KEYS = _audit_unique_keys()
AUDIT_FOREIGN_KEYS = _audit_foreign_keys()

INTEGRITY_AUDIT = f"""
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS n_findings FROM (
  SELECT table_name, rule FROM ({AUDIT_COLUMNS})
  UNION ALL SELECT table_name, 'duplicate_key' FROM ({AUDIT_UNIQUE_KEYS})
  UNION ALL SELECT table_name, 'unknown_reference' FROM ({AUDIT_FOREIGN_KEYS})
) GROUP BY table_name, rule
"""

DELETE_USERS = """
WITH tg AS (SELECT DISTINCT target_id AS user_id FROM write_requests
            WHERE kind = 'delete_user' AND target_id IS NOT NULL),
o AS (
  SELECT tg.user_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = tg.user_id) THEN 'unknown'
              WHEN EXISTS (SELECT 1 FROM workspaces w WHERE w.creator_id = tg.user_id)
                OR EXISTS (SELECT 1 FROM channels c WHERE c.creator_id = tg.user_id)
                OR EXISTS (SELECT 1 FROM workspace_invitations wi WHERE wi.inviter_id = tg.user_id)
                OR EXISTS (SELECT 1 FROM channel_invitations ci
                           WHERE ci.inviter_id = tg.user_id OR ci.invitee_id = tg.user_id) THEN 'refused'
              ELSE 'deleted' END AS outcome
  FROM tg)
SELECT o.user_id, o.outcome,
  CAST(CASE WHEN o.outcome = 'deleted' THEN (SELECT count(*) FROM profiles p WHERE p.user_id = o.user_id) ELSE 0 END AS BIGINT) AS n_profiles,
  CAST(CASE WHEN o.outcome = 'deleted' THEN (SELECT count(*) FROM workspace_memberships x WHERE x.user_id = o.user_id) ELSE 0 END AS BIGINT) AS n_workspace_memberships,
  CAST(CASE WHEN o.outcome = 'deleted' THEN (SELECT count(*) FROM channel_memberships x WHERE x.user_id = o.user_id) ELSE 0 END AS BIGINT) AS n_channel_memberships,
  CAST(CASE WHEN o.outcome = 'deleted' THEN (SELECT count(DISTINCT message_id) FROM messages m WHERE m.sender_id = o.user_id) ELSE 0 END AS BIGINT) AS n_messages_nulled
FROM o
"""

DELETE_CHANNELS = """
WITH tg AS (SELECT DISTINCT target_id AS channel_id FROM write_requests
            WHERE kind = 'delete_channel' AND target_id IS NOT NULL),
o AS (SELECT tg.channel_id, EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = tg.channel_id) AS ok FROM tg)
SELECT o.channel_id, CASE WHEN o.ok THEN 'deleted' ELSE 'unknown' END AS outcome,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM channel_memberships x WHERE x.channel_id = o.channel_id) ELSE 0 END AS BIGINT) AS n_channel_memberships,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM channel_invitations x WHERE x.channel_id = o.channel_id) ELSE 0 END AS BIGINT) AS n_channel_invitations,
  CAST(CASE WHEN o.ok THEN (SELECT count(DISTINCT message_id) FROM messages x WHERE x.channel_id = o.channel_id) ELSE 0 END AS BIGINT) AS n_messages
FROM o
"""

DELETE_WORKSPACES = """
WITH tg AS (SELECT DISTINCT target_id AS workspace_id FROM write_requests
            WHERE kind = 'delete_workspace' AND target_id IS NOT NULL),
o AS (SELECT tg.workspace_id, EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = tg.workspace_id) AS ok FROM tg)
SELECT o.workspace_id, CASE WHEN o.ok THEN 'deleted' ELSE 'unknown' END AS outcome,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM workspace_memberships x WHERE x.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_workspace_memberships,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM workspace_invitations x WHERE x.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_workspace_invitations,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM channels x WHERE x.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_channels,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM channel_memberships x JOIN channels c ON c.channel_id = x.channel_id WHERE c.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_channel_memberships,
  CAST(CASE WHEN o.ok THEN (SELECT count(*) FROM channel_invitations x JOIN channels c ON c.channel_id = x.channel_id WHERE c.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_channel_invitations,
  CAST(CASE WHEN o.ok THEN (SELECT count(DISTINCT x.message_id) FROM messages x JOIN channels c ON c.channel_id = x.channel_id WHERE c.workspace_id = o.workspace_id) ELSE 0 END AS BIGINT) AS n_messages
FROM o
"""

READ_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in CHAT_TABLES + ("write_requests", "search_requests")
)

WRITE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {t}" for t in CHAT_TABLES
)
