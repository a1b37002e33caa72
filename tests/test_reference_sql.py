"""Every job with a reference SQL statement returns exactly what DuckDB returns for it."""

from __future__ import annotations

import pytest

from compare import diff
from pairlab.plans import data_jobs, eval_jobs, text_jobs, vector_jobs

MODULES = (text_jobs, eval_jobs, vector_jobs, data_jobs)
SLOW = {"incremental_question_pair_load"}


def _cases():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job) and job not in SLOW:
                    yield pytest.param(mod, job, name, id=job)


@pytest.mark.parametrize("mod,job,sql_name", list(_cases()))
def test_matches_reference_sql(spark, sf001, mod, job, sql_name):
    problem = diff(getattr(mod, job)(spark, sf001), sf001, getattr(mod, sql_name))
    assert problem == "", problem


@pytest.mark.parametrize("job", ["token_overlap", "nli2_pair_scalars", "lemmatize_tokens", "roc_curve",
                                 "class_report", "ingest_binary_tsv_inferred", "pair_table_profile",
                                 "upsert_question_pairs", "score_histogram", "count_vectors", "metrics_summary",
                                 "sampled_roc_curve", "hot_question_quality", "export_duplicate_predictions",
                                 "standardize_scalars", "ingest_unlabelled_tsv", "roc_curve_corners",
                                 "tune_decision_threshold", "calibrate_duplicate_scores", "metrics_summary_nli3", "key_metrics",
                                 "negation_flags_unfiltered"])
def test_matches_reference_sql_on_dirty_tables(spark, odd, job):
    for mod in MODULES:
        if hasattr(mod, job):
            problem = diff(getattr(mod, job)(spark, odd), odd, getattr(mod, job.upper() + "_SQL"))
            assert problem == "", problem
            return
    raise AssertionError(job)
