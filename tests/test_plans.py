"""Physical plans: no Python evaluation in the data path, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from pairlab.plans import eval_jobs, text_jobs, vector_jobs
from pairlab.plans.views import current_question_pairs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text_jobs.nli3_pair_scalars, text_jobs.nli2_pair_scalars, text_jobs.tokenize_questions,
                                 text_jobs.lemmatize_tokens, vector_jobs.tfidf_vectors, eval_jobs.roc_curve,
                                 eval_jobs.class_report])
def test_no_python_workers(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_projection_pruned_at_scan(spark, sf001):
    p = plan(current_question_pairs(spark, sf001, ["is_duplicate"]))
    assert "question1" not in p.split("ReadSchema")[1].split("\n")[0]


def test_model_filter_pushed_to_scan(spark, sf001):
    p = plan(eval_jobs.scored_duplicates(spark, sf001, model="dup_forest"))
    scan = [line for line in p.split("\n") if "pair_scores" in line and "PushedFilters" in line][0]
    assert "EqualTo(model,dup_forest)" in scan and "EqualTo(task,duplicate)" in scan


def test_latest_merge_aggregates_before_shuffle(spark, sf001):
    p = plan(current_question_pairs(spark, sf001, ["is_duplicate"]))
    assert "partial_max_by" in p


def test_curve_windows_are_split_by_range(spark, sf001):
    p = plan(eval_jobs.roc_curve(spark, sf001))
    windows = [line for line in p.split("\n") if "Window [" in line]
    assert windows and all("_range" in line for line in windows if "cum" in line or "_local" in line)
