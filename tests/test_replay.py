"""The replay of a mixed log equals applying its requests one at a time."""

import pytest

from conftest import data_dir
from parley.plans import jobs
from parley.plans.replay import replay_write_requests
from parley.sources.tables import Tables
from serial_model import MixedReplay

COLUMNS = {
    "users": ["user_id"], "workspaces": ["workspace_id"], "workspace_memberships": ["workspace_id", "user_id"],
    "workspace_invitations": ["invitation_id", "status"], "channels": ["channel_id", "name"],
    "channel_memberships": ["channel_id", "user_id"], "channel_invitations": ["invitation_id", "status"],
    "messages": ["message_id", "channel_id", "sender_id"],
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_mixed_log_equals_serial_replay(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    after, outcomes = replay_write_requests(t, t.write_requests, jobs.AS_OF, "mixed")
    rows = outcomes.collect()
    model = MixedReplay(root, "mixed")
    assert len(rows) == len(model.outcomes)
    different = [(r["request_id"], r["kind"], r["outcome"], model.outcomes[r["request_id"]]) for r in rows
                 if r["outcome"] != model.outcomes[r["request_id"]]]
    assert not different
    for name, want in model.tables().items():
        got = {tuple(r) for r in after[name].select(*COLUMNS[name]).distinct().collect()}
        assert not (got ^ want), (name, list(got - want)[:3], list(want - got)[:3])
