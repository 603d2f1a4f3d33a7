"""Expected-result SQL (DuckDB dialect) for the message and search operators.

Each constant states, independently of the DataFrame code, what one operator
returns over the tables registered as views under their own names. The test
suite runs them in DuckDB and compares results row for row.
"""

# Trim U+0000..U+0020 at both ends, as the application does.
_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_DISTINCT_MESSAGES = "SELECT DISTINCT message_id, channel_id, sender_id, body, posted_at FROM messages"

CHANNEL_TIMELINE = f"""
WITH m AS ({_DISTINCT_MESSAGES})
SELECT m.channel_id, m.message_id, m.sender_id, m.body, m.posted_at, u.username AS sender_name,
       CAST(row_number() OVER (PARTITION BY m.channel_id ORDER BY m.posted_at, m.message_id) AS INTEGER) AS seq
FROM m LEFT JOIN users u ON u.user_id = m.sender_id
WHERE m.channel_id IN (SELECT channel_id FROM channels)
"""

CHANNEL_TIMELINE_KNOWN_SENDERS = f"""
WITH m AS ({_DISTINCT_MESSAGES})
SELECT m.channel_id, m.message_id, m.sender_id, m.body, m.posted_at, u.username AS sender_name,
       CAST(row_number() OVER (PARTITION BY m.channel_id ORDER BY m.posted_at, m.message_id) AS INTEGER) AS seq
FROM m JOIN users u ON u.user_id = m.sender_id
WHERE m.channel_id IN (SELECT channel_id FROM channels)
"""

USER_MESSAGE_HISTORY = f"""
WITH m AS ({_DISTINCT_MESSAGES})
SELECT u.user_id, m.message_id, w.name AS workspace_name, c.name AS channel_name, m.posted_at, m.body,
       CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY m.posted_at DESC, m.message_id) AS INTEGER) AS seq
FROM m
JOIN users u ON u.user_id = m.sender_id
JOIN channels c ON c.channel_id = m.channel_id
JOIN workspaces w ON w.workspace_id = c.workspace_id
"""

USER_MESSAGE_HISTORY_OLDEST_FIRST = USER_MESSAGE_HISTORY.replace("m.posted_at DESC", "m.posted_at")

SEARCH_MEMBER_MESSAGES = f"""
WITH r AS (
  SELECT request_id, user_id, {_TRIM.format('keyword')} AS kw
  FROM search_requests WHERE workspace_id IS NULL
), q AS (
  SELECT request_id, user_id, '%' || lower(kw) || '%' AS pat FROM r WHERE kw IS NOT NULL AND kw <> ''
), vis AS (
  SELECT DISTINCT q.request_id, q.pat, c.channel_id, c.name AS channel_name, w.name AS workspace_name
  FROM q
  JOIN channel_memberships cm ON cm.user_id = q.user_id
  JOIN channels c ON c.channel_id = cm.channel_id
  JOIN workspaces w ON w.workspace_id = c.workspace_id
  WHERE EXISTS (SELECT 1 FROM workspace_memberships wm
                WHERE wm.workspace_id = c.workspace_id AND wm.user_id = q.user_id)
), m AS ({_DISTINCT_MESSAGES})
SELECT vis.request_id, m.message_id, vis.channel_name, vis.workspace_name, u.username AS posted_by,
       m.body, m.posted_at,
       CAST(row_number() OVER (PARTITION BY vis.request_id ORDER BY m.posted_at, m.message_id) AS INTEGER) AS seq
FROM vis JOIN m ON m.channel_id = vis.channel_id
LEFT JOIN users u ON u.user_id = m.sender_id
WHERE lower(m.body) LIKE vis.pat ESCAPE '\\'
"""

_WORKSPACE_SEARCH_ACCESS = f"""
r AS (
  SELECT request_id, workspace_id, user_id, {_TRIM.format('keyword')} AS kw
  FROM search_requests WHERE workspace_id IS NOT NULL
), q AS (
  SELECT request_id, workspace_id, user_id, '%' || lower(kw) || '%' AS pat FROM r
  WHERE kw IS NOT NULL AND kw <> ''
    AND EXISTS (SELECT 1 FROM workspace_memberships wm
                WHERE wm.workspace_id = r.workspace_id AND wm.user_id = r.user_id)
), acc AS (
  SELECT q.request_id, q.user_id, q.pat, c.channel_id, c.type, c.name
  FROM q JOIN channels c ON c.workspace_id = q.workspace_id
  WHERE c.type = 'public'
     OR (c.type IN ('private', 'direct')
         AND EXISTS (SELECT 1 FROM channel_memberships cm
                     WHERE cm.channel_id = c.channel_id AND cm.user_id = q.user_id))
)"""

SEARCH_WORKSPACE_MESSAGES = f"""
WITH {_WORKSPACE_SEARCH_ACCESS}, m AS ({_DISTINCT_MESSAGES})
SELECT acc.request_id, m.message_id, m.channel_id, m.sender_id, m.body, m.posted_at,
       u.username AS sender_name, acc.type AS channel_type,
       CASE WHEN acc.type = 'direct' THEN coalesce(
              (SELECT min(u2.username) FROM channel_memberships cm2 JOIN users u2 ON u2.user_id = cm2.user_id
               WHERE cm2.channel_id = acc.channel_id AND cm2.user_id <> acc.user_id),
              'Direct Message')
            ELSE acc.name END AS channel_name,
       CAST(row_number() OVER (PARTITION BY acc.request_id ORDER BY m.posted_at DESC, m.message_id) AS INTEGER) AS seq
FROM acc JOIN m ON m.channel_id = acc.channel_id
JOIN users u ON u.user_id = m.sender_id
WHERE lower(m.body) LIKE acc.pat ESCAPE '\\'
"""

SEARCH_HIT_COUNTS = f"""
WITH hits AS ({SEARCH_WORKSPACE_MESSAGES})
SELECT s.request_id, CAST(count(h.message_id) AS BIGINT) AS n_hits
FROM search_requests s LEFT JOIN hits h ON h.request_id = s.request_id
WHERE s.workspace_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM workspace_memberships wm
              WHERE wm.workspace_id = s.workspace_id AND wm.user_id = s.user_id)
GROUP BY s.request_id
"""

MESSAGE_CARDS_TIMELINE = f"""
WITH m AS ({_DISTINCT_MESSAGES})
SELECT m.message_id, m.channel_id, upper(substr(u.username, 1, 1)) AS initial, u.username AS sender_name,
       strftime(m.posted_at AT TIME ZONE 'UTC', '%m-%d %H:%M') AS time_label, m.body
FROM m LEFT JOIN users u ON u.user_id = m.sender_id
"""

MESSAGE_CARDS_SEARCH = f"""
WITH hits AS ({SEARCH_WORKSPACE_MESSAGES})
SELECT request_id, message_id, upper(substr(sender_name, 1, 1)) AS initial, sender_name,
       strftime(posted_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS time_label,
       CASE WHEN channel_type = 'direct' THEN '@' ELSE '#' END || coalesce(channel_name, '') AS channel_label,
       body
FROM hits
"""

MENTION_INBOX = r"""
WITH m AS (SELECT DISTINCT * FROM messages),
a AS (SELECT message_id, body, unnest(range(1, length(body) + 1)) AS i FROM m WHERE contains(body, '@')),
n AS (SELECT a.message_id, a.i, u.user_id, length(u.username) AS n FROM a JOIN users u
      ON u.username <> '' AND substr(a.body, a.i + 1, length(u.username)) = u.username
      WHERE substr(a.body, a.i, 1) = '@'
        AND (a.i = 1 OR NOT regexp_matches(substr(a.body, a.i - 1, 1), '[\pL\pM\pN]'))
        AND NOT regexp_matches(substr(a.body, a.i + 1 + length(u.username), 1), '[\pL\pM\pN]')),
hit AS (SELECT DISTINCT message_id, user_id FROM (SELECT *, max(n) OVER (PARTITION BY message_id, i) AS best FROM n)
        WHERE n = best)
SELECT hit.user_id, m.message_id, c.workspace_id, m.channel_id, m.sender_id, m.posted_at, m.body,
       (SELECT min(o.posted_at) FROM m o WHERE o.sender_id = hit.user_id AND o.channel_id = m.channel_id
        AND o.posted_at > m.posted_at) AS answered_at
FROM hit JOIN m USING (message_id) JOIN channels c ON c.channel_id = m.channel_id
WHERE EXISTS (SELECT 1 FROM workspace_memberships w WHERE w.workspace_id = c.workspace_id AND w.user_id = hit.user_id)
  AND (c.type = 'public' OR (c.type IN ('private', 'direct') AND EXISTS (
       SELECT 1 FROM channel_memberships s WHERE s.channel_id = c.channel_id AND s.user_id = hit.user_id)))
"""
