"""Prediction-log jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from scanflow.plans import scoring_log as sl
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("evaluate_prediction_log", sl.evaluate_prediction_log, sl.EVALUATE_PREDICTION_LOG_SQL,
     ["run_id", "batch_id", "n_rows", "accuracy", "macro_precision", "macro_recall", "macro_f1"],
     ["run_id", "batch_id"]),
    ("confusion_counts", sl.confusion_counts, sl.CONFUSION_COUNTS_SQL,
     ["run_id", "label", "prediction", "n"], ["run_id", "label", "prediction"]),
    ("per_class_scores", sl.per_class_scores, sl.PER_CLASS_SCORES_SQL,
     ["run_id", "class_id", "support", "n_predicted", "tp", "precision", "recall", "f1"],
     ["run_id", "class_id"]),
    ("metrics_by_model", sl.metrics_by_model, sl.METRICS_BY_MODEL_SQL,
     ["model_tag", "n_runs", "n_rows", "accuracy", "macro_precision", "macro_recall", "macro_f1"],
     ["model_tag"]),
    ("daily_accuracy_by_model", sl.daily_accuracy_by_model, sl.DAILY_ACCURACY_BY_MODEL_SQL,
     ["model_tag", "day", "n_rows", "accuracy", "macro_f1"], ["model_tag", "day"]),
    ("replay_batches_report", sl.replay_batches_report, sl.REPLAY_BATCHES_REPORT_SQL,
     ["run_id", "batch_id", "n_logged", "n_records", "extra"], ["run_id", "batch_id"]),
    ("unlabelled_rows_report", sl.unlabelled_rows_report, sl.UNLABELLED_ROWS_REPORT_SQL,
     ["run_id", "n_records", "n_unlabelled", "n_no_image", "n_batches", "first_logged", "last_logged"],
     ["run_id"]),
    ("dedupe_prediction_log", sl.dedupe_prediction_log, sl.DEDUPE_PREDICTION_LOG_SQL,
     ["run_id", "batch_id", "row_no", "image_id", "label", "prediction", "model_tag", "logged_at"],
     ["run_id", "batch_id", "row_no"]),
]


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,columns,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, which, name, job, sql, columns, key):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir)
    want = duck(data_dir, ["prediction_log"]).sql(sql).fetchall()
    assert_same_rows(got, want, columns, key)


def test_constant_predictor_figures(spark):
    """6, 10, 10 and 9 rows of classes 0-3 all predicted 0 give 0.1714/0.0429/0.25/0.0732."""
    from scanflow.functions import metrics

    rows = [(c, 0) for c, k in enumerate([6, 10, 10, 9]) for _ in range(k)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = metrics.single_row_report(df).collect()[0]
    assert r.n_rows == 35
    assert round(r.accuracy, 4) == 0.1714
    assert round(r.macro_precision, 4) == 0.0429
    assert round(r.macro_recall, 4) == 0.25
    assert round(r.macro_f1, 4) == 0.0732


def test_batches_and_pooled(spark):
    """A class only predicted, a class never predicted, and the pooled figures."""
    from scanflow.functions import metrics

    rows = [(0, 0, 0), (0, 0, 2), (0, 1, 1), (0, 1, 1), (1, 0, 0), (1, 1, 0)]
    df = spark.createDataFrame(rows, "batch_id long, label int, prediction int").selectExpr(
        "'r' as run_id", "*"
    )
    out = {r.batch_id: r for r in metrics.evaluate_with_pooled(df, ["run_id"], "batch_id").collect()}
    assert [round(x, 4) for x in (out[0].accuracy, out[0].macro_precision, out[0].macro_recall, out[0].macro_f1)] == [0.75, 0.6667, 0.5, 0.5556]
    assert [round(x, 4) for x in (out[1].accuracy, out[1].macro_precision, out[1].macro_recall, out[1].macro_f1)] == [0.5, 0.25, 0.5, 0.3333]
    assert [round(x, 4) for x in (out[None].accuracy, out[None].macro_precision, out[None].macro_recall, out[None].macro_f1)] == [0.6667, 0.5556, 0.4444, 0.4889]


def test_no_labelled_rows_give_no_row(spark):
    from scanflow.functions import metrics

    df = spark.createDataFrame([(None, 1)], "label int, prediction int")
    assert metrics.single_row_report(df).count() == 0


def test_upsert_is_idempotent(spark, sf01):
    from scanflow.sources import store
    from scanflow.sources.tables import read_table

    table = store.new_run_dir(spark, "upsert_test")
    log = read_table(spark, sf01, "prediction_log")
    first = sl.upsert_records(spark, log, table).count()
    again = sl.upsert_records(spark, log, table).count()
    assert first == again == log.dropDuplicates(sl.RECORD_KEY).count()


def test_evaluate_rerun_replaces(spark, sf01):
    from scanflow.sources import store

    table = store.new_run_dir(spark, "metrics_test")
    a = sl.evaluate_prediction_log(spark, sf01, table).count()
    b = sl.evaluate_prediction_log(spark, sf01, table).count()
    assert a == b == store.read_latest(spark, table).count()
