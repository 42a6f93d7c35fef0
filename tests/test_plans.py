"""Plan assertions: no cross products, and Python only where it is meant to run."""

import os

import pytest

from cardmart.plans import jobs

# Jobs whose plans may hold an Arrow-batched Python step, and why.
PYTHON_STEPS = {
    "page_elements": "HTML parsing",
    "participant_name_variants": "Unicode folding",
    "participant_name_resolution": "Unicode folding",
}

JOBS = [
    "stage_raw_results", "report_match_metrics", "report_event_metrics", "dataset_overview", "event_history",
    "duration_histogram", "attendance_landmarks", "duration_landmarks", "top_match_types", "career_stats",
    "match_cards", "attendance_extremes", "duration_extremes", "match_type_debuts", "head_to_head", "win_streaks",
    "title_history", "approx_frequent_participants", "approx_duration_quantiles", "referential_checks",
    "run_warehouse_checks", "match_duration_model", "scrape_change_log", "merge_scrape_batches", "page_elements",
    "participant_name_variants", "orphan_matches", "match_type_key_collisions", "event_card_counts",
]


@pytest.mark.parametrize("job", JOBS)
def test_plan(spark, data_root, job):
    df = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job not in PYTHON_STEPS:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_names_are_cleaned_once(spark):
    from cardmart.operators.dimensions import cleaned_participants

    staged = spark.range(3).selectExpr("'Gala' event_name", "'1990' event_year", "id match_number", "concat('Ann ', id) match_winner",
                                       "'' match_loser", "cast(null as string) draw_participant_1", "'  ' draw_participant_2")
    names = cleaned_participants(staged.repartition(2))
    plan = names._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan.split("Generate")[0]
    assert sorted(r.wrestler_name for r in names.collect()) == ["Ann 0", "Ann 1", "Ann 2"]


def test_event_report_copies_no_table_to_every_machine(spark, data_root):
    df = jobs.report_event_metrics(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
