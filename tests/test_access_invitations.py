"""Directory, access and invitation jobs against their expected-result SQL."""

import pytest

from conftest import data_dir
from compare import assert_same
from parley.operators import access_sql as A
from parley.operators import invitations_sql as I
from parley.plans import jobs

NAMES = [
    "resolve_users_by_username", "resolve_users_by_email", "user_profiles", "workspace_admins",
    "workspace_admins_with_profile", "workspace_roster", "workspace_invite_candidates",
    "dm_candidates", "user_workspaces", "workspace_access", "workspace_access_by_email",
    "visible_channels", "channel_members", "channel_members_by_name", "channel_access",
    "find_direct_channels", "direct_conversations", "direct_channel_headers",
]
INVITATION_NAMES = [
    "stale_invite_counts", "stale_pending_invite_counts", "pending_workspace_invitations",
    "actionable_invitations", "has_pending_workspace_invitation", "has_pending_channel_invitation",
    "pending_channel_invitations", "dashboard_view",
]
CASES = [(n, getattr(A, n.upper())) for n in NAMES] + [(n, getattr(I, n.upper())) for n in INVITATION_NAMES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)
