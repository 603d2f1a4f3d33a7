"""Expected-result SQL (DuckDB dialect) for the invitation reports, at the data
set's fixed "now", 2026-07-01 00:00 UTC."""

_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

_STALE = f"""
SELECT c.workspace_id, c.channel_id, c.name AS channel_name, CAST(count(*) AS BIGINT) AS pending_invites_count
FROM channel_invitations ci JOIN channels c ON c.channel_id = ci.channel_id
WHERE c.type = 'public'
  AND ci.created_at < {_AS_OF} - INTERVAL 5 DAY
  AND {{status}}
  AND NOT EXISTS (SELECT 1 FROM channel_memberships cm
                  WHERE cm.channel_id = ci.channel_id AND cm.user_id = ci.invitee_id)
GROUP BY c.workspace_id, c.channel_id, c.name
"""

STALE_INVITE_COUNTS = _STALE.format(status="TRUE")
STALE_PENDING_INVITE_COUNTS = _STALE.format(status="ci.status = 'pending'")

_OPEN = f"""
SELECT wi.invitee_email AS email, wi.invitation_id, wi.workspace_id, w.name AS workspace_name,
       u.username AS inviter_name
FROM workspace_invitations wi
JOIN workspaces w ON w.workspace_id = wi.workspace_id
JOIN users u ON u.user_id = wi.inviter_id
WHERE wi.status = 'pending' AND wi.expiry_at > {_AS_OF}
"""

PENDING_WORKSPACE_INVITATIONS = f"""
WITH k AS (SELECT DISTINCT lower({_TRIM.format('email')}) AS email FROM users)
SELECT o.* FROM k JOIN ({_OPEN}) o ON o.email = k.email
"""

ACTIONABLE_INVITATIONS = f"""
SELECT u.user_id, o.invitation_id, o.workspace_id, o.workspace_name, o.inviter_name
FROM users u JOIN ({_OPEN}) o ON o.email = lower({_TRIM.format('u.email')})
WHERE NOT EXISTS (SELECT 1 FROM workspace_memberships wm
                  WHERE wm.workspace_id = o.workspace_id AND wm.user_id = u.user_id)
"""

HAS_PENDING_WORKSPACE_INVITATION = f"""
SELECT r.request_id,
       EXISTS (SELECT 1 FROM workspace_invitations wi
               WHERE wi.workspace_id = r.workspace_id AND wi.invitee_email = lower({_TRIM.format('r.email')})
                 AND wi.status = 'pending' AND wi.expiry_at > {_AS_OF}) AS has_pending
FROM write_requests r WHERE r.kind = 'invite_to_workspace'
"""

HAS_PENDING_CHANNEL_INVITATION = """
SELECT r.request_id,
       EXISTS (SELECT 1 FROM channel_invitations ci
               WHERE ci.channel_id = r.channel_id AND ci.invitee_id = r.target_id
                 AND ci.status = 'pending') AS has_pending
FROM write_requests r WHERE r.kind = 'invite_to_channel'
"""

PENDING_CHANNEL_INVITATIONS = """
SELECT v.request_id, ci.invitation_id, c.name AS channel_name, c.channel_id, c.type AS channel_type,
       u.username AS inviter_name
FROM search_requests v
JOIN channel_invitations ci ON ci.invitee_id = v.user_id AND ci.status = 'pending'
JOIN channels c ON c.channel_id = ci.channel_id AND c.workspace_id = v.workspace_id AND c.type = 'private'
JOIN users u ON u.user_id = ci.inviter_id
WHERE v.workspace_id IS NOT NULL
"""

DASHBOARD_VIEW = f"""
SELECT u.user_id, u.username,
       CAST((SELECT count(*) FROM workspace_memberships wm JOIN workspaces w ON w.workspace_id = wm.workspace_id
             WHERE wm.user_id = u.user_id) AS BIGINT) AS n_workspaces,
       CAST((SELECT count(*) FROM ({ACTIONABLE_INVITATIONS}) a WHERE a.user_id = u.user_id) AS BIGINT)
         AS n_invitations
FROM users u
"""
