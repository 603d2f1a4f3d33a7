"""Usage figures, breaches, personal data and stored text against their expected-result SQL."""

import pytest

from compare import assert_same
from conftest import data_dir
from parley.operators import stewardship as S
from parley.operators import stewardship_sql as Q
from parley.plans import jobs
from parley.session import stored
from parley.sources.tables import Tables

CASES = [
    ("workspace_activity", Q.WORKSPACE_ACTIVITY),
    ("audit_access_breaches", Q.AUDIT_ACCESS_BREACHES),
    ("export_personal_data", Q.EXPORT_PERSONAL_DATA),
    ("normalise_stored_text", Q.NORMALISE_STORED_TEXT),
    ("member_retention", Q.MEMBER_RETENTION),
    ("export_workspace_archives", Q.EXPORT_WORKSPACE_ARCHIVES),
    ("merge_duplicate_accounts", Q.MERGE_DUPLICATE_ACCOUNTS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_normalising_twice_changes_nothing_more(spark):
    t = Tables(spark, data_dir("odd"))
    changes = S.text_changes(t)
    after = S.with_text_changes(t, changes)
    assert after.messages.count() == t.messages.count()
    assert changes.where("outcome = 'changed'").count() > 0
    assert S.text_changes(after).where("outcome = 'changed'").count() == 0


def test_personal_records_leave_out_password_hashes(spark):
    for rows in S.personal_records(Tables(spark, data_dir("odd"))).values():
        assert "password_hash" not in rows.schema["record"].dataType.fieldNames()


def test_personal_records_are_shuffled_once(spark):
    plan = S.personal_records(Tables(spark, data_dir("odd")))["message"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_text_that_no_rule_alters_is_not_shuffled(spark):
    t = Tables(spark, data_dir("sf0.01"))
    changes = stored(S.text_changes(t), "text-changes")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = S.with_text_changes(t, changes).messages._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled.startswith("Union")  # one branch passes through, the other meets the changes


def test_posts_are_sent_to_their_channels_once_for_both_rules(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = S.audit_access_breaches(Tables(spark, data_dir("odd")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len([line for line in plan.splitlines() if "FileScan" in line and "message_id" in line]) == 1
