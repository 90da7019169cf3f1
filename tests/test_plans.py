"""Physical plans: no Python in the hot path, filters and columns pushed to the scan."""

from __future__ import annotations

from shopflow.plans import models, pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_run_without_python_evaluation(spark, tiny):
    for df in (models.sessions_frame(spark, tiny), pages.build_unique_pages(spark, tiny)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_allow_list_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(models.sessions_frame(spark, tiny))
    assert "PushedFilters: [In(event_name" in plan
    # only the struct fields the sessions use are read
    assert "mobile_brand_name" not in plan and "items" not in plan
