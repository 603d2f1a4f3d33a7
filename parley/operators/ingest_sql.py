"""Expected-result SQL (DuckDB dialect) for the bulk write reports over the write log.

Requests of one kind are decided as the application would decide them one at a
time; where a later request can only fail because an earlier one of the same
key was accepted, the statement says so with a window over the key. New ids are
the md5 of (table, batch, request id) in UUID layout, as the jobs make them,
with the batch label of the ready-made jobs.
"""

_BATCH = "write-log"
_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _new_id(table: str) -> str:
    h = f"md5('{table}' || chr(1) || '{_BATCH}' || chr(1) || CAST(request_id AS VARCHAR))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


def _member(ws: str, user: str) -> str:
    return f"EXISTS (SELECT 1 FROM workspace_memberships wm WHERE wm.workspace_id = {ws} AND wm.user_id = {user})"


def _user(user: str) -> str:
    return f"EXISTS (SELECT 1 FROM users u WHERE u.user_id = {user})"


POST_MESSAGES = f"""
WITH r AS (
  SELECT request_id, workspace_id, channel_id, actor_id AS sender_id, {_trim('body')} AS tb
  FROM write_requests WHERE kind = 'post_message'),
o AS (
  SELECT *, CASE
      WHEN NOT {_member('r.workspace_id', 'r.sender_id')} THEN 'not_workspace_member'
      WHEN tb IS NULL OR tb = '' THEN 'blank_body'
      WHEN channel_id IS NULL THEN 'null_value'
      WHEN NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = r.channel_id)
        OR NOT {_user('r.sender_id')} THEN 'unknown_reference'
      ELSE 'accepted' END AS outcome
  FROM r)
SELECT request_id, outcome, CASE WHEN outcome = 'accepted' THEN {_new_id('messages')} END AS message_id,
       channel_id, sender_id, CASE WHEN outcome = 'accepted' THEN tb END AS body
FROM o
"""

CREATE_WORKSPACES = f"""
WITH r AS (
  SELECT request_id, actor_id AS creator_id, {_trim('name')} AS tn, {_trim('description')} AS td
  FROM write_requests WHERE kind = 'create_workspace'),
o AS (
  SELECT *, CASE
      WHEN tn IS NULL OR tn = '' THEN 'blank_name'
      WHEN creator_id IS NULL THEN 'null_value'
      WHEN NOT {_user('r.creator_id')} THEN 'unknown_reference'
      ELSE 'accepted' END AS outcome
  FROM r)
SELECT request_id, outcome, CASE WHEN outcome = 'accepted' THEN {_new_id('workspaces')} END AS workspace_id,
       CASE WHEN outcome = 'accepted' THEN tn END AS name,
       CASE WHEN outcome = 'accepted' THEN td END AS description, creator_id
FROM o
"""

INVITE_TO_WORKSPACES = f"""
WITH r AS (
  SELECT request_id, workspace_id, actor_id AS inviter_id, lower({_trim('email')}) AS e
  FROM write_requests WHERE kind = 'invite_to_workspace'),
f AS (
  SELECT r.*,
         (e IS NULL OR e = '') AS blank,
         EXISTS (SELECT 1 FROM workspace_memberships wm JOIN users u ON u.user_id = wm.user_id
                 WHERE wm.workspace_id = r.workspace_id AND u.email = r.e) AS member,
         EXISTS (SELECT 1 FROM workspace_invitations wi
                 WHERE wi.workspace_id = r.workspace_id AND wi.invitee_email = r.e
                   AND wi.status = 'pending' AND wi.expiry_at > {_AS_OF}) AS open,
         (workspace_id IS NULL OR inviter_id IS NULL) AS nulls,
         (NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = r.workspace_id)
          OR NOT {_user('r.inviter_id')}) AS missing
  FROM r),
g AS (
  SELECT *, min(CASE WHEN NOT blank AND NOT member AND NOT open AND NOT nulls AND NOT missing
                     THEN request_id END) OVER (PARTITION BY workspace_id, e) AS first_ok
  FROM f),
o AS (
  SELECT *, CASE WHEN blank THEN 'blank_email' WHEN member THEN 'member'
                 WHEN open OR request_id > first_ok THEN 'duplicate'
                 WHEN nulls THEN 'null_value' WHEN missing THEN 'unknown_reference'
                 ELSE 'accepted' END AS outcome
  FROM g)
SELECT request_id, outcome,
       CASE WHEN outcome = 'accepted' THEN {_new_id('workspace_invitations')} END AS invitation_id,
       workspace_id, e AS invitee_email
FROM o
"""

ACCEPT_WORKSPACE_INVITATIONS = f"""
WITH r AS (
  SELECT request_id, invitation_id, workspace_id, actor_id AS user_id
  FROM write_requests WHERE kind = 'accept_workspace_invitation'),
f AS (
  SELECT r.*, {_member('r.workspace_id', 'r.user_id')} AS member,
         (workspace_id IS NULL OR user_id IS NULL) AS nulls,
         (NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = r.workspace_id)
          OR NOT {_user('r.user_id')}) AS missing
  FROM r),
g AS (
  SELECT *, min(CASE WHEN NOT member AND NOT nulls AND NOT missing THEN request_id END)
              OVER (PARTITION BY workspace_id, user_id) AS first_ok
  FROM f),
o AS (
  SELECT *, CASE WHEN member OR request_id > first_ok THEN 'already_member'
                 WHEN nulls THEN 'null_value' WHEN missing THEN 'unknown_reference'
                 ELSE 'accepted' END AS outcome
  FROM g)
SELECT request_id, outcome, workspace_id, user_id,
       outcome = 'accepted' AND EXISTS (SELECT 1 FROM workspace_invitations wi
                                        WHERE wi.invitation_id = o.invitation_id) AS invitation_updated
FROM o
"""

_CHANNEL_REQUESTS = f"""
  SELECT request_id, workspace_id, actor_id AS creator_id, name AS raw, channel_type,
         regexp_replace(lower({_trim('name')}), '[ \\t\\n\\x0B\\f\\r]+', '-', 'g') AS norm
  FROM write_requests WHERE kind = 'create_channel'"""

CREATE_CHANNELS = f"""
WITH r AS ({_CHANNEL_REQUESTS}),
f AS (
  SELECT r.*, {_member('r.workspace_id', 'r.creator_id')} AS member,
         ({_trim('raw')} IS NULL OR {_trim('raw')} = '') AS blank,
         coalesce(channel_type NOT IN ('public', 'private', 'direct'), TRUE) AS bad_type,
         EXISTS (SELECT 1 FROM channels c WHERE c.workspace_id = r.workspace_id AND c.name = r.norm) AS taken,
         (workspace_id IS NULL OR creator_id IS NULL) AS nulls,
         (NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = r.workspace_id)
          OR NOT {_user('r.creator_id')}) AS missing
  FROM r),
g AS (
  SELECT *, min(CASE WHEN member AND NOT blank AND NOT bad_type AND NOT taken AND NOT nulls AND NOT missing
                     THEN request_id END) OVER (PARTITION BY workspace_id, norm) AS first_ok
  FROM f),
o AS (
  SELECT *, CASE WHEN NOT member THEN 'not_workspace_member' WHEN blank THEN 'blank_name'
                 WHEN bad_type THEN 'bad_type' WHEN taken OR request_id > first_ok THEN 'name_taken'
                 WHEN nulls THEN 'null_value' WHEN missing THEN 'unknown_reference'
                 ELSE 'accepted' END AS outcome
  FROM g)
SELECT request_id, outcome, CASE WHEN outcome = 'accepted' THEN {_new_id('channels')} END AS channel_id,
       workspace_id, norm AS name, channel_type AS type
FROM o
"""

CREATE_PUBLIC_CHANNELS_SCRIPT = f"""
WITH r AS ({_CHANNEL_REQUESTS}),
f AS (
  SELECT r.*, {_member('r.workspace_id', 'r.creator_id')} AS member,
         (raw IS NULL OR creator_id IS NULL OR workspace_id IS NULL) AS nulls,
         EXISTS (SELECT 1 FROM channels c WHERE c.workspace_id = r.workspace_id AND c.name = r.raw) AS taken,
         (NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = r.workspace_id)
          OR NOT {_user('r.creator_id')}) AS missing
  FROM r),
g AS (
  SELECT *, min(CASE WHEN member AND NOT nulls AND NOT taken AND NOT missing THEN request_id END)
              OVER (PARTITION BY workspace_id, raw) AS first_ok
  FROM f),
o AS (
  SELECT *, CASE WHEN NOT member THEN 'not_workspace_member' WHEN nulls THEN 'null_value'
                 WHEN taken OR request_id > first_ok THEN 'name_taken'
                 WHEN missing THEN 'unknown_reference' ELSE 'accepted' END AS outcome
  FROM g)
SELECT request_id, outcome, CASE WHEN outcome = 'accepted' THEN {_new_id('channels')} END AS channel_id,
       workspace_id, raw AS name
FROM o
"""

INVITE_TO_CHANNELS = f"""
WITH r AS (
  SELECT request_id, workspace_id, channel_id, actor_id AS inviter_id, target_id AS invitee_id
  FROM write_requests WHERE kind = 'invite_to_channel'),
f AS (
  SELECT r.*, {_member('r.workspace_id', 'r.inviter_id')} AS member,
         EXISTS (SELECT 1 FROM channel_memberships cm
                 WHERE cm.channel_id = r.channel_id AND cm.user_id = r.invitee_id) AS joined,
         EXISTS (SELECT 1 FROM channel_invitations ci WHERE ci.channel_id = r.channel_id
                   AND ci.invitee_id = r.invitee_id AND ci.status = 'pending') AS pending,
         (channel_id IS NULL OR invitee_id IS NULL OR inviter_id IS NULL) AS nulls,
         (NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = r.channel_id)
          OR NOT {_user('r.inviter_id')} OR NOT {_user('r.invitee_id')}) AS missing
  FROM r),
g AS (
  SELECT *, min(CASE WHEN member AND NOT joined AND NOT pending AND NOT nulls AND NOT missing
                     THEN request_id END) OVER (PARTITION BY channel_id, invitee_id) AS first_ok
  FROM f),
o AS (
  SELECT *, CASE WHEN NOT member THEN 'not_workspace_member' WHEN joined THEN 'user_already_member'
                 WHEN pending OR request_id > first_ok THEN 'invitation_pending'
                 WHEN nulls THEN 'null_value' WHEN missing THEN 'unknown_reference'
                 ELSE 'accepted' END AS outcome
  FROM g)
SELECT request_id, outcome,
       CASE WHEN outcome = 'accepted' THEN {_new_id('channel_invitations')} END AS invitation_id,
       channel_id, invitee_id
FROM o
"""

ACCEPT_CHANNEL_INVITATIONS = """
WITH r AS (
  SELECT request_id, invitation_id, actor_id AS user_id
  FROM write_requests WHERE kind = 'accept_channel_invitation'),
f AS (
  SELECT r.*, ci.channel_id,
         coalesce(ci.invitee_id = r.user_id AND ci.status = 'pending', FALSE) AS eligible
  FROM r LEFT JOIN channel_invitations ci ON ci.invitation_id = r.invitation_id),
g AS (
  SELECT *, min(CASE WHEN eligible THEN request_id END) OVER (PARTITION BY invitation_id) AS first_ok
  FROM f),
a AS (
  SELECT *, eligible AND request_id = first_ok AS ok FROM g),
m AS (
  SELECT *, min(CASE WHEN ok AND NOT EXISTS (SELECT 1 FROM channel_memberships cm
                                             WHERE cm.channel_id = a.channel_id AND cm.user_id = a.user_id)
                     THEN request_id END) OVER (PARTITION BY channel_id, user_id) AS first_add
  FROM a)
SELECT request_id, CASE WHEN ok THEN 'accepted' ELSE 'no_pending_invitation' END AS outcome,
       CASE WHEN ok THEN channel_id END AS channel_id,
       CASE WHEN ok THEN coalesce(request_id = first_add, FALSE) END AS membership_added
FROM m
"""
