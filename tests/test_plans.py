"""Physical plans: no Cartesian products, and Python only where stemming needs it."""

import inspect

import pytest

from conftest import data_dir
from parley.plans import jobs

# Jobs whose plans may evaluate the stemmer (a pandas UDF) before a checkpoint.
STEMMING_JOBS = {"build_term_postings", "search_fulltext", "stream_term_postings"}
JOB_NAMES = sorted(name for name, fn in vars(jobs).items()
                   if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                   and list(inspect.signature(fn).parameters) == ["spark", "root"])


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_product_and_no_stray_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in STEMMING_JOBS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
