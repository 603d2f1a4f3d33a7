"""Expected-result SQL (DuckDB dialect) for usage, breaches, personal data and stored text."""

WORKSPACE_ACTIVITY = """
WITH p AS (SELECT DISTINCT c.workspace_id, CAST(m.posted_at AS DATE) AS day, m.*
           FROM (SELECT DISTINCT * FROM messages) m
           JOIN (SELECT DISTINCT channel_id AS cid, workspace_id FROM channels) c ON c.cid = m.channel_id),
e AS (SELECT workspace_id, day, 'm' AS what FROM p
      UNION ALL SELECT workspace_id, CAST(joined_at AS DATE), 'j' FROM workspace_memberships
      UNION ALL SELECT workspace_id, CAST(created_at AS DATE), 'c' FROM channels
      UNION ALL SELECT workspace_id, CAST(created_at AS DATE), 'i' FROM workspace_invitations),
d AS (SELECT workspace_id, day, count(*) FILTER (what = 'm') AS n_messages, count(*) FILTER (what = 'j') AS n_new_members,
             count(*) FILTER (what = 'c') AS n_new_channels, count(*) FILTER (what = 'i') AS n_invitations
      FROM e WHERE workspace_id IN (SELECT workspace_id FROM workspaces) GROUP BY ALL)
SELECT d.*, count(DISTINCT p.sender_id) FILTER (p.day = d.day) AS n_posters,
       count(DISTINCT p.channel_id) FILTER (p.day = d.day) AS n_active_channels,
       count(DISTINCT p.sender_id) AS n_posters_28d
FROM d LEFT JOIN p ON p.workspace_id = d.workspace_id AND p.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""

AUDIT_ACCESS_BREACHES = """
WITH c AS (SELECT DISTINCT channel_id, workspace_id, type FROM channels),
acts AS (
  SELECT 'channels' AS table_name, channel_id AS row_key, 'creator_outside_workspace' AS rule, workspace_id,
         creator_id AS user_id FROM channels
  UNION ALL SELECT 'channel_memberships', channel_id || '/' || user_id, 'member_outside_workspace', workspace_id, user_id
  FROM channel_memberships JOIN c USING (channel_id)
  UNION ALL SELECT 'workspace_invitations', invitation_id, 'inviter_outside_workspace', workspace_id, inviter_id
  FROM workspace_invitations
  UNION ALL SELECT 'channel_invitations', invitation_id, 'inviter_outside_workspace', workspace_id, inviter_id
  FROM channel_invitations JOIN c USING (channel_id)
  UNION ALL SELECT 'messages', message_id, 'sender_outside_workspace', workspace_id, sender_id
  FROM messages JOIN c USING (channel_id))
SELECT DISTINCT * FROM acts a WHERE user_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM workspace_memberships m WHERE m.workspace_id = a.workspace_id AND m.user_id = a.user_id)
UNION ALL
SELECT DISTINCT 'messages', m.message_id, 'sender_outside_channel', c.workspace_id, m.sender_id
FROM messages m JOIN c USING (channel_id)
WHERE c.type IN ('private', 'direct') AND m.sender_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM channel_memberships s WHERE s.channel_id = m.channel_id AND s.user_id = m.sender_id)
"""

_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

EXPORT_PERSONAL_DATA = f"""
WITH u AS (SELECT DISTINCT user_id, lower({_TRIM.format('email')}) AS address FROM users),
r AS (
  SELECT user_id, 'account' AS section, user_id AS record_id, created_at AS recorded_at FROM users
  UNION SELECT user_id, 'profile', user_id, updated_at FROM profiles
  UNION SELECT creator_id, 'workspace_created', workspace_id, created_at FROM workspaces
  UNION SELECT creator_id, 'channel_created', channel_id, created_at FROM channels
  UNION SELECT user_id, 'workspace_membership', workspace_id, joined_at FROM workspace_memberships
  UNION SELECT user_id, 'channel_membership', channel_id, joined_at FROM channel_memberships
  UNION SELECT inviter_id, 'workspace_invitation_sent', invitation_id, created_at FROM workspace_invitations
  UNION SELECT inviter_id, 'channel_invitation_sent', invitation_id, created_at FROM channel_invitations
  UNION SELECT invitee_id, 'channel_invitation_received', invitation_id, created_at FROM channel_invitations
  UNION SELECT u.user_id, 'workspace_invitation_received', invitation_id, created_at
  FROM workspace_invitations i JOIN u ON u.address = lower({_TRIM.format('i.invitee_email')})
  UNION SELECT sender_id, 'message', message_id, posted_at FROM messages)
SELECT * FROM r WHERE user_id IN (SELECT user_id FROM u)
"""

_CHANNEL_NAME = rf"regexp_replace(lower({_TRIM.format('name')}), '[ \t\n\x0b\f\r]+', '-', 'g')"

NORMALISE_STORED_TEXT = f"""
WITH v AS (
  SELECT 'workspaces' AS table_name, workspace_id AS row_key, 'name' AS column_name, name AS old_value,
         {_TRIM.format('name')} AS new_value FROM workspaces
  UNION SELECT 'workspaces', workspace_id, 'description', description, {_TRIM.format('description')} FROM workspaces
  UNION SELECT 'workspace_invitations', invitation_id, 'invitee_email', invitee_email,
               lower({_TRIM.format('invitee_email')}) FROM workspace_invitations
  UNION SELECT 'messages', message_id, 'body', body, {_TRIM.format('body')} FROM messages),
c AS (SELECT DISTINCT workspace_id, channel_id, created_at, name, {_CHANNEL_NAME} AS new_value FROM channels),
n AS (SELECT *, EXISTS (SELECT 1 FROM channels o WHERE o.workspace_id = c.workspace_id AND o.name = c.new_value) AS stored
      FROM c WHERE name <> new_value)
SELECT *, CASE WHEN new_value = '' AND column_name <> 'description' THEN 'blank' ELSE 'changed' END AS outcome
FROM v WHERE old_value <> new_value
UNION ALL
SELECT 'channels', channel_id, 'name', name, new_value,
       CASE WHEN new_value = '' THEN 'blank'
            WHEN stored OR row_number() OVER (PARTITION BY workspace_id, new_value ORDER BY created_at, channel_id) > 1
            THEN 'name_taken' ELSE 'changed' END
FROM n
"""

MEMBER_RETENTION = """
WITH j AS (SELECT workspace_id, user_id, CAST(date_trunc('week', joined_at) AS DATE) AS cohort_week
           FROM workspace_memberships WHERE workspace_id IN (SELECT workspace_id FROM workspaces)),
a AS (SELECT DISTINCT c.workspace_id, m.sender_id AS user_id, CAST(date_trunc('week', m.posted_at) AS DATE) AS week
      FROM messages m JOIN channels c USING (channel_id)),
n AS (SELECT workspace_id, cohort_week, count(*) AS n_joined FROM j GROUP BY ALL),
w AS (SELECT *, CAST(unnest(generate_series(0, date_diff('day', cohort_week, DATE '2026-06-29') // 7)) AS INTEGER) AS week_no FROM n),
p AS (SELECT workspace_id, cohort_week, date_diff('day', cohort_week, week) // 7 AS week_no, count(*) AS n
      FROM j JOIN a USING (workspace_id, user_id) GROUP BY ALL)
SELECT workspace_id, cohort_week, week_no, n_joined, coalesce(n, 0) AS n_active
FROM w LEFT JOIN p USING (workspace_id, cohort_week, week_no)
"""

EXPORT_WORKSPACE_ARCHIVES = """
SELECT workspace_id, 'members' AS section, NULL AS channel_id, NULL AS day,
       (SELECT count(*) FROM workspace_memberships m WHERE m.workspace_id = w.workspace_id) AS n_rows FROM workspaces w
UNION ALL
SELECT workspace_id, 'channels', NULL, NULL,
       (SELECT count(DISTINCT channel_id) FROM channels c WHERE c.workspace_id = w.workspace_id) FROM workspaces w
UNION ALL
SELECT workspace_id, 'messages', channel_id, CAST(posted_at AS DATE), count(DISTINCT message_id)
FROM messages JOIN channels USING (channel_id) JOIN workspaces USING (workspace_id) GROUP BY ALL
"""

MERGE_DUPLICATE_ACCOUNTS = """
WITH u AS (SELECT user_id, created_at, lower(trim(email, (SELECT string_agg(chr(i::INT), '') FROM range(1, 33) r(i)))) AS address
           FROM users),
s AS (SELECT sender_id, count(DISTINCT message_id) AS n FROM messages GROUP BY sender_id)
SELECT u.user_id, CASE WHEN address = '' THEN u.user_id ELSE first_value(u.user_id) OVER (
       PARTITION BY address ORDER BY u.created_at, u.user_id) END AS kept_user_id, coalesce(s.n, 0) AS n_messages
FROM u LEFT JOIN s ON s.sender_id = u.user_id
"""
