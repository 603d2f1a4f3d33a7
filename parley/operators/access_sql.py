"""Expected-result SQL (DuckDB dialect) for the directory and access operators.

Requests come from the logs exactly as the ready-made jobs derive them: search
requests naming a workspace are page views; write requests of a kind are
lookups or page opens.
"""

_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_PAGE_VIEWS = "SELECT request_id, workspace_id, user_id FROM search_requests WHERE workspace_id IS NOT NULL"

RESOLVE_USERS_BY_USERNAME = """
WITH k AS (SELECT DISTINCT username AS lookup_key FROM write_requests WHERE username IS NOT NULL)
SELECT k.lookup_key, u.user_id, u.email, u.username, u.created_at, u.updated_at
FROM k LEFT JOIN users u ON u.username = k.lookup_key
"""

RESOLVE_USERS_BY_EMAIL = """
WITH k AS (SELECT DISTINCT email AS lookup_key FROM write_requests WHERE email IS NOT NULL)
SELECT k.lookup_key, u.user_id, u.email, u.username, u.created_at, u.updated_at
FROM k LEFT JOIN users u ON u.email = k.lookup_key
"""

USER_PROFILES = """
SELECT u.user_id, u.username, u.email, p.nickname FROM users u JOIN profiles p ON p.user_id = u.user_id
"""

WORKSPACE_ADMINS = """
SELECT wm.workspace_id, wm.user_id, w.name AS workspace_name, u.username AS admin_username, u.email AS admin_email
FROM workspace_memberships wm
JOIN workspaces w ON w.workspace_id = wm.workspace_id
JOIN users u ON u.user_id = wm.user_id
WHERE wm.role = 'administrator'
"""

WORKSPACE_ADMINS_WITH_PROFILE = """
SELECT wm.workspace_id, wm.user_id, w.name AS workspace_name, u.username AS admin_username,
       p.nickname, wm.joined_at AS admin_since
FROM workspace_memberships wm
JOIN workspaces w ON w.workspace_id = wm.workspace_id
JOIN users u ON u.user_id = wm.user_id
JOIN profiles p ON p.user_id = wm.user_id
WHERE wm.role = 'administrator'
"""

WORKSPACE_ROSTER = """
SELECT wm.workspace_id, wm.user_id, u.username, u.email, u.created_at, wm.role
FROM workspace_memberships wm JOIN users u ON u.user_id = wm.user_id
"""

WORKSPACE_INVITE_CANDIDATES = f"""
SELECT v.request_id, wm.user_id, u.username
FROM ({_PAGE_VIEWS}) v
JOIN workspace_memberships wm ON wm.workspace_id = v.workspace_id
JOIN users u ON u.user_id = wm.user_id
WHERE wm.user_id <> v.user_id
"""

DM_CANDIDATES = f"""
SELECT v.request_id, wm.user_id, u.username, wm.user_id = v.user_id AS is_viewer
FROM ({_PAGE_VIEWS}) v
JOIN workspace_memberships wm ON wm.workspace_id = v.workspace_id
JOIN users u ON u.user_id = wm.user_id
"""

USER_WORKSPACES = """
SELECT wm.user_id, w.workspace_id, w.name, w.description, w.creator_id, w.created_at,
       CASE WHEN length(w.name) > 0 THEN upper(substr(w.name, 1, 1)) END AS initial,
       CASE WHEN w.description IS NULL OR w.description = '' THEN 'No description' ELSE w.description END
         AS description_label,
       strftime(w.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS created_label
FROM workspace_memberships wm
JOIN workspaces w ON w.workspace_id = wm.workspace_id
WHERE wm.user_id IN (SELECT user_id FROM users)
"""

WORKSPACE_ACCESS = f"""
WITH v AS ({_PAGE_VIEWS}),
g AS (
  SELECT v.request_id, v.workspace_id,
         EXISTS (SELECT 1 FROM workspace_memberships wm
                 WHERE wm.workspace_id = v.workspace_id AND wm.user_id = v.user_id)
         AND EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = v.workspace_id) AS ok
  FROM v)
SELECT g.request_id, g.ok AS is_member,
       CASE WHEN g.ok THEN w.workspace_id END AS workspace_id,
       CASE WHEN g.ok THEN w.name END AS name,
       CASE WHEN g.ok THEN w.description END AS description,
       CASE WHEN g.ok THEN w.creator_id END AS creator_id,
       CASE WHEN g.ok THEN w.created_at END AS created_at
FROM g LEFT JOIN workspaces w ON w.workspace_id = g.workspace_id
"""

WORKSPACE_ACCESS_BY_EMAIL = f"""
WITH r AS (
  SELECT request_id, workspace_id, lower({_TRIM.format('email')}) AS email_checked
  FROM write_requests WHERE kind = 'invite_to_workspace' AND email IS NOT NULL)
SELECT r.request_id, r.email_checked,
       EXISTS (SELECT 1 FROM workspace_memberships wm JOIN users u ON u.user_id = wm.user_id
               WHERE wm.workspace_id = r.workspace_id AND u.email = r.email_checked) AS is_member
FROM r
"""

VISIBLE_CHANNELS = f"""
WITH v AS ({_PAGE_VIEWS}),
vis AS (
  SELECT v.request_id, c.channel_id, c.name, c.type, c.creator_id, c.created_at
  FROM v JOIN channels c ON c.workspace_id = v.workspace_id
  WHERE c.type = 'public'
     OR (c.type = 'private' AND EXISTS (SELECT 1 FROM channel_memberships cm
                                        WHERE cm.channel_id = c.channel_id AND cm.user_id = v.user_id)))
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY created_at, channel_id) AS INTEGER) AS seq
FROM vis
"""

CHANNEL_MEMBERS = """
SELECT c.channel_id, c.workspace_id, c.name, c.type, cm.user_id, cm.joined_at
FROM channels c LEFT JOIN channel_memberships cm ON cm.channel_id = c.channel_id
"""

CHANNEL_MEMBERS_BY_NAME = """
SELECT r.request_id, c.channel_id, cm.user_id, cm.joined_at
FROM write_requests r
LEFT JOIN channels c ON c.workspace_id = r.workspace_id AND c.name = r.name
LEFT JOIN channel_memberships cm ON cm.channel_id = c.channel_id
WHERE r.kind = 'create_channel'
"""

CHANNEL_ACCESS = """
WITH r AS (
  SELECT request_id, workspace_id, channel_id, actor_id AS user_id FROM write_requests WHERE kind = 'post_message'),
f AS (
  SELECT r.request_id,
         EXISTS (SELECT 1 FROM workspace_memberships wm
                 WHERE wm.workspace_id = r.workspace_id AND wm.user_id = r.user_id) AS ws_member,
         c.channel_id IS NOT NULL AS known, c.type, c.workspace_id = r.workspace_id AS same_ws,
         EXISTS (SELECT 1 FROM channel_memberships cm
                 WHERE cm.channel_id = r.channel_id AND cm.user_id = r.user_id) AS is_member
  FROM r LEFT JOIN channels c ON c.channel_id = r.channel_id),
v AS (
  SELECT request_id, is_member,
         CASE WHEN NOT ws_member THEN 'not_workspace_member'
              WHEN NOT known THEN 'unknown_channel'
              WHEN type = 'private' AND NOT (same_ws AND is_member) THEN 'private_denied' END AS reason
  FROM f)
SELECT request_id, reason IS NULL AS allowed, reason, is_member FROM v
"""

FIND_DIRECT_CHANNELS = """
WITH r AS (SELECT request_id, workspace_id, actor_id, target_id FROM write_requests WHERE kind = 'open_direct_channel'),
cand AS (
  SELECT r.request_id, c.channel_id, c.name, c.created_at
  FROM r JOIN channels c ON c.workspace_id = r.workspace_id AND c.type = 'direct'
  WHERE EXISTS (SELECT 1 FROM channel_memberships a WHERE a.channel_id = c.channel_id AND a.user_id = r.actor_id)
    AND EXISTS (SELECT 1 FROM channel_memberships b WHERE b.channel_id = c.channel_id AND b.user_id = r.target_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at, channel_id) AS k FROM cand)
SELECT request_id, channel_id, name, created_at FROM ranked WHERE k = 1
"""

DIRECT_CONVERSATIONS = f"""
SELECT v.request_id, c.channel_id, o.user_id AS other_user_id, u.username AS name, c.created_at
FROM ({_PAGE_VIEWS}) v
JOIN channel_memberships me ON me.user_id = v.user_id
JOIN channels c ON c.channel_id = me.channel_id AND c.workspace_id = v.workspace_id AND c.type = 'direct'
JOIN channel_memberships o ON o.channel_id = c.channel_id AND o.user_id <> v.user_id
JOIN users u ON u.user_id = o.user_id
"""

DIRECT_CHANNEL_HEADERS = """
SELECT cm.channel_id, cm.user_id,
       coalesce((SELECT min(u.username) FROM channel_memberships o JOIN users u ON u.user_id = o.user_id
                 WHERE o.channel_id = cm.channel_id AND o.user_id <> cm.user_id), 'Unknown') AS header
FROM channel_memberships cm JOIN channels c ON c.channel_id = cm.channel_id
WHERE c.type = 'direct'
"""
