"""Registration in bulk equals one-by-one replay, for random batches with many collisions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parley.operators import ingest as W
from parley.schema import ALL_TABLES, SCHEMAS
from parley.session import pin
from parley.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1)
T0 = dt.datetime(2026, 1, 1)

# Made-up addresses and usernames, few enough to collide often; None is a missing value.
EMAILS = st.sampled_from(["a@x", "b@x", "c@x", "A@x", None])
NAMES = st.sampled_from(["ann", "bob", "cid", "Ann", None])
REQUESTS = st.lists(st.tuples(EMAILS, NAMES, st.booleans()), min_size=1, max_size=12)


def serial(existing, requests):
    emails = {e for e, _ in existing}
    names = {u for _, u in existing}
    out = {}
    for rid, (email, name, has_hash) in enumerate(requests, start=1):
        if email in emails:
            out[rid] = "email_taken"
        elif name in names:
            out[rid] = "username_taken"
        elif email is None or name is None or not has_hash:
            out[rid] = "null_value"
        else:
            out[rid] = "accepted"
            emails.add(email)
            names.add(name)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(REQUESTS, st.sampled_from([[], [("b@x", "bob")], [("c@x", "ann")]]))
def test_bulk_registration_equals_serial(spark, requests, existing):
    users = [(f"e{i}", e, u, "h", T0, T0) for i, (e, u) in enumerate(existing)]
    t = Tables(spark, None, {n: spark.createDataFrame(users if n == "users" else [], SCHEMAS[n])
                             for n in ALL_TABLES})
    req = spark.createDataFrame(
        [(i, e, u, "h" if h else None, None) for i, (e, u, h) in enumerate(requests, start=1)],
        "request_id bigint, email string, username string, password_hash string, nickname string")
    got = {r["request_id"]: r["outcome"] for r in W.register_users(t, req, AS_OF).report.collect()}
    assert got == serial(existing, requests)


def _registered(spark, requests):
    t = Tables(spark, None, {n: spark.createDataFrame([], SCHEMAS[n]) for n in ALL_TABLES})
    req = spark.createDataFrame([(i, e, u, "h", None) for i, (e, u) in enumerate(requests, start=1)],
                                "request_id bigint, email string, username string, password_hash string, nickname string")
    return {r["request_id"]: r["outcome"] for r in W.register_users(t, req, AS_OF).report.collect()}


def test_a_long_chain_of_conflicts_takes_few_rounds(spark, monkeypatch):
    # Each made-up request shares its address with one neighbour and its name with the other.
    chain = [(f"e{(i + 1) // 2}", f"u{i // 2}") for i in range(10_000)]
    rounds = []
    monkeypatch.setattr(W, "pin", lambda df: rounds.append(1) or pin(df))
    assert _registered(spark, chain) == serial([], [(e, u, True) for e, u in chain])
    assert len(rounds) <= 6


def test_chains_longer_than_one_block_are_settled_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(W, "CLAIMS_IN_ORDER", 40)
    chain = [(f"e{(i + 1) // 2}", f"u{i // 2}") for i in range(150)] + [("e1", "x"), ("y", "u70"), ("y", "x")]
    assert _registered(spark, chain) == serial([], [(e, u, True) for e, u in chain])
