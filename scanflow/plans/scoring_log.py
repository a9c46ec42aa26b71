"""Jobs over the prediction log that scoring runs write.

A scored record is named by ``(run_id, batch_id, row_no)``. Replayed
micro-batches write identical copies of their rows, so every job first reduces
the log to distinct records. That dedupe shuffles on the full record key, which
spreads even the hottest batch evenly over tasks, and only the narrow columns a
job needs travel through it. The aggregation that follows runs partially in the
same stage, so only small per-group partial results are shuffled again.

Each job also has a reference statement in SQL (the ``*_SQL`` constants), written
for DuckDB over the table registered under its own name, which the tests run as
an independent check of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.functions import metrics
from scanflow.sources import store
from scanflow.sources.tables import PREDICTION_LOG, read_table

RECORD_KEY = ["run_id", "batch_id", "row_no"]


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per scored record; replay copies are identical, so any copy will do."""
    cols = list(dict.fromkeys(RECORD_KEY + (columns or [])))
    return log.select(*cols).dropDuplicates(RECORD_KEY)


def labelled_records(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct records with a label. Copies of a record are identical, so the
    null-label filter runs before the dedupe and unlabelled rows never shuffle."""
    return distinct_records(log.where(F.col("label").isNotNull()), ["label", "prediction", *(extra or [])])


# --------------------------------------------------------------------------
# dedupe: an idempotent upsert into a record table


def upsert_records(spark: SparkSession, rows: DataFrame, table_dir: str) -> DataFrame:
    """Merge log rows into the deduplicated record table at ``table_dir``.

    New records are those whose key the table lacks (a left anti join on the
    key columns only); they are added as one new commit. Merging the same rows
    again adds nothing, and existing rows are never rewritten.
    """
    fresh = rows.dropDuplicates(RECORD_KEY)
    existing = store.read_commits(spark, table_dir)
    if existing is not None:
        fresh = fresh.join(existing.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    store.append_commit(fresh.select(*rows.columns), table_dir)
    return store.read_commits(spark, table_dir, schema=rows.schema)


def dedupe_prediction_log(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the raw prediction log into a table holding each scored record once."""
    table_dir = table_dir or store.new_run_dir(spark, "prediction_records")
    log = read_table(spark, data_dir, PREDICTION_LOG)
    return upsert_records(spark, log, table_dir)


DEDUPE_PREDICTION_LOG_SQL = """
SELECT DISTINCT run_id, batch_id, row_no, image_id, label, prediction, model_tag, logged_at
FROM prediction_log
"""


# --------------------------------------------------------------------------
# metrics per micro-batch and pooled per run


def run_metrics(log: DataFrame) -> DataFrame:
    """Metrics per (run_id, batch_id) plus one pooled row per run (batch_id null)."""
    rec = labelled_records(log)
    out = metrics.evaluate_with_pooled(rec, ["run_id"], "batch_id")
    return out.select("run_id", "batch_id", "n_rows", *metrics.METRIC_COLUMNS)


def evaluate_prediction_log(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Evaluate every scoring run and write the metrics table partitioned by run_id.

    Each run of the job writes a new complete version of the table; readers take
    the latest, so rerunning replaces the rows rather than adding to them.
    """
    table_dir = table_dir or store.new_run_dir(spark, "run_metrics")
    result = run_metrics(read_table(spark, data_dir, PREDICTION_LOG))
    store.write_version(result, table_dir, partition_by=["run_id"])
    written = store.read_latest(spark, table_dir, result.schema)
    return written.select("run_id", "batch_id", "n_rows", *metrics.METRIC_COLUMNS)


# Shared SQL pieces: distinct labelled records, then per-class counts over the
# union of true and predicted classes of each group.
_LABELLED_SQL = """
rec AS (
  SELECT DISTINCT run_id, batch_id, row_no, label, prediction, model_tag, logged_at
  FROM prediction_log WHERE label IS NOT NULL
)"""


def _macro_sql(cells: str, keys: str) -> str:
    """SQL computing macro metrics from a cell relation with columns keys, label, prediction, n."""
    return f"""
cls AS (
  SELECT {keys}, c, sum(s) AS support, sum(p) AS npred, sum(t) AS tp FROM (
    SELECT {keys}, label AS c, n AS s, 0 AS p, CASE WHEN label = prediction THEN n ELSE 0 END AS t FROM {cells}
    UNION ALL
    SELECT {keys}, prediction AS c, 0 AS s, n AS p, 0 AS t FROM {cells}
  ) GROUP BY {keys}, c
),
scores AS (
  SELECT {keys},
    CAST(sum(support) AS BIGINT) AS n_rows,
    sum(tp) / sum(support) AS accuracy,
    avg(CASE WHEN npred = 0 THEN 0 ELSE tp / npred END) AS macro_precision,
    avg(CASE WHEN support = 0 THEN 0 ELSE tp / support END) AS macro_recall,
    avg(CASE WHEN support + npred = 0 THEN 0 ELSE 2 * tp / (support + npred) END) AS macro_f1
  FROM cls GROUP BY {keys}
)"""


EVALUATE_PREDICTION_LOG_SQL = f"""
WITH {_LABELLED_SQL},
cells AS (
  SELECT run_id, batch_id, label, prediction, count(*) AS n FROM rec GROUP BY run_id, batch_id, label, prediction
  UNION ALL
  SELECT run_id, CAST(NULL AS BIGINT), label, prediction, count(*) FROM rec GROUP BY run_id, label, prediction
),
{_macro_sql("cells", "run_id, batch_id")}
SELECT run_id, batch_id, n_rows, accuracy, macro_precision, macro_recall, macro_f1 FROM scores
"""


# --------------------------------------------------------------------------
# confusion counts, per-class scores, per-model and per-day views


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled scored records per run by true and predicted class."""
    rec = labelled_records(read_table(spark, data_dir, PREDICTION_LOG))
    return metrics.confusion_cells(rec, ["run_id"]).select(
        "run_id", "label", "prediction", "n"
    )


CONFUSION_COUNTS_SQL = f"""
WITH {_LABELLED_SQL}
SELECT run_id, label, prediction, count(*) AS n FROM rec GROUP BY run_id, label, prediction
"""


def per_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, true positives, precision, recall and F1 per run and class."""
    rec = labelled_records(read_table(spark, data_dir, PREDICTION_LOG))
    cells = metrics.confusion_cells(rec, ["run_id"])
    return metrics.class_scores(cells, ["run_id"]).select(
        "run_id", "class_id", "support", "n_predicted", "tp", "precision", "recall", "f1"
    )


PER_CLASS_SCORES_SQL = f"""
WITH {_LABELLED_SQL},
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM rec GROUP BY run_id, label, prediction),
cls AS (
  SELECT run_id, c, sum(s) AS support, sum(p) AS npred, sum(t) AS tp FROM (
    SELECT run_id, label AS c, n AS s, 0 AS p, CASE WHEN label = prediction THEN n ELSE 0 END AS t FROM cells
    UNION ALL
    SELECT run_id, prediction AS c, 0 AS s, n AS p, 0 AS t FROM cells
  ) GROUP BY run_id, c
)
SELECT run_id, CAST(c AS INTEGER) AS class_id, CAST(support AS BIGINT) AS support,
  CAST(npred AS BIGINT) AS n_predicted, CAST(tp AS BIGINT) AS tp,
  CASE WHEN npred = 0 THEN 0 ELSE tp / npred END AS precision,
  CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall,
  CASE WHEN support + npred = 0 THEN 0 ELSE 2 * tp / (support + npred) END AS f1
FROM cls
"""


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled accuracy and macro scores per model tag over all runs it scored."""
    rec = labelled_records(read_table(spark, data_dir, PREDICTION_LOG), ["model_tag"])
    scores = metrics.evaluate(rec, ["model_tag"])
    runs = rec.groupBy("model_tag").agg(F.countDistinct("run_id").alias("n_runs"))
    return scores.join(runs, "model_tag").select(
        "model_tag", "n_runs", "n_rows", *metrics.METRIC_COLUMNS
    )


METRICS_BY_MODEL_SQL = f"""
WITH {_LABELLED_SQL},
cells AS (SELECT model_tag, label, prediction, count(*) AS n FROM rec GROUP BY model_tag, label, prediction),
{_macro_sql("cells", "model_tag")},
runs AS (SELECT model_tag, count(DISTINCT run_id) AS n_runs FROM rec GROUP BY model_tag)
SELECT s.model_tag, CAST(r.n_runs AS BIGINT) AS n_runs, n_rows, accuracy, macro_precision, macro_recall, macro_f1
FROM scores s JOIN runs r USING (model_tag)
"""


def daily_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 per model tag and UTC day of scoring."""
    rec = labelled_records(
        read_table(spark, data_dir, PREDICTION_LOG), ["model_tag", "logged_at"]
    ).withColumn(
        # The calendar day in UTC from epoch seconds, whatever the session time zone.
        "day",
        F.date_from_unix_date(
            F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int")
        ),
    )
    scores = metrics.evaluate(rec, ["model_tag", "day"])
    return scores.select("model_tag", "day", "n_rows", "accuracy", "macro_f1")


DAILY_ACCURACY_BY_MODEL_SQL = f"""
WITH {_LABELLED_SQL},
dated AS (SELECT *, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM rec),
cells AS (SELECT model_tag, day, label, prediction, count(*) AS n FROM dated GROUP BY model_tag, day, label, prediction),
{_macro_sql("cells", "model_tag, day")}
SELECT model_tag, day, n_rows, accuracy, macro_f1 FROM scores
"""


# --------------------------------------------------------------------------
# log health reports


def replay_batches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches written more than once, with the rows their replays added.

    Copies are counted per record first (partial aggregation on the full key),
    then rolled up per batch, so a hot batch is never one task's job.
    """
    log = read_table(spark, data_dir, PREDICTION_LOG)
    per_record = log.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_batch = per_record.groupBy("run_id", "batch_id").agg(
        F.sum("copies").alias("n_logged"),
        F.count(F.lit(1)).alias("n_records"),
        F.max("copies").alias("max_copies"),
    )
    return per_batch.where(F.col("max_copies") > 1).select(
        "run_id",
        "batch_id",
        F.col("n_logged").cast("long").alias("n_logged"),
        F.col("n_records").cast("long").alias("n_records"),
        (F.col("n_logged") - F.col("n_records")).cast("long").alias("extra"),
    )


REPLAY_BATCHES_REPORT_SQL = """
WITH per_record AS (
  SELECT run_id, batch_id, row_no, count(*) AS copies FROM prediction_log GROUP BY run_id, batch_id, row_no
)
SELECT run_id, batch_id, CAST(sum(copies) AS BIGINT) AS n_logged, count(*) AS n_records,
  CAST(sum(copies) - count(*) AS BIGINT) AS extra
FROM per_record GROUP BY run_id, batch_id HAVING max(copies) > 1
"""


def unlabelled_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: records, records lacking a label or an image id, batches, time span."""
    rec = distinct_records(
        read_table(spark, data_dir, PREDICTION_LOG), ["label", "image_id", "logged_at"]
    )
    return rec.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("image_id").isNull()).alias("n_no_image"),
        F.countDistinct("batch_id").alias("n_batches"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )


UNLABELLED_ROWS_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT run_id, batch_id, row_no, label, image_id, logged_at FROM prediction_log)
SELECT run_id, count(*) AS n_records, count(*) FILTER (WHERE label IS NULL) AS n_unlabelled,
  count(*) FILTER (WHERE image_id IS NULL) AS n_no_image, count(DISTINCT batch_id) AS n_batches,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM rec GROUP BY run_id
"""
