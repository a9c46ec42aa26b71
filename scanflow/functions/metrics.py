"""Classification metrics as Spark aggregations.

Everything is derived from confusion cells ``(keys..., label, prediction, n)``,
which a ``groupBy`` builds with map-side partial aggregation, so a hot group
(one batch holding a large share of all rows) is combined inside each task and
only ``K x K`` cells per group and task cross the shuffle.

Macro averages run over the union of true and predicted classes of each group;
a ratio whose denominator is zero scores 0. Macro F1 is the mean of per-class
F1, not the harmonic mean of macro precision and recall. Spark ML's
``MulticlassClassificationEvaluator`` has no macro average (its ``f1`` is
support-weighted), so these are computed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["accuracy", "macro_precision", "macro_recall", "macro_f1"]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0 (never an ANSI divide error)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_cells(
    df: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Count rows per ``(keys, label, prediction)``; rows with a null label are left out."""
    return (
        df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_scores(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group and class: support, n_predicted, tp, precision, recall, f1.

    Each cell counts once for its true class and once for its predicted class,
    so the classes of a group are exactly the union of its true and predicted
    labels.
    """
    n = F.col("n")
    both_sides = F.array(
        F.struct(
            F.col("label").alias("class_id"),
            n.alias("support"),
            F.lit(0).cast("long").alias("n_predicted"),
            F.when(F.col("label") == F.col("prediction"), n)
            .otherwise(F.lit(0).cast("long"))
            .alias("tp"),
        ),
        F.struct(
            F.col("prediction").alias("class_id"),
            F.lit(0).cast("long").alias("support"),
            n.alias("n_predicted"),
            F.lit(0).cast("long").alias("tp"),
        ),
    )
    per_class = (
        cells.select(*keys, F.inline(both_sides))
        .groupBy(*keys, "class_id")
        .agg(
            F.sum("support").alias("support"),
            F.sum("n_predicted").alias("n_predicted"),
            F.sum("tp").alias("tp"),
        )
    )
    return per_class.select(
        *keys,
        F.col("class_id").cast("int").alias("class_id"),
        "support",
        "n_predicted",
        "tp",
        _ratio(F.col("tp"), F.col("n_predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("n_predicted")).alias("f1"),
    )


def macro_scores(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per group: n_rows, accuracy and the three macro averages."""
    per_class = class_scores(cells, keys)
    agg = per_class.groupBy(*keys).agg(
        F.sum("support").alias("n_rows"),
        F.sum("tp").alias("n_correct"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    return agg.where(F.col("n_rows").isNotNull()).select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        _ratio(F.col("n_correct"), F.col("n_rows")).alias("accuracy"),
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )


def evaluate(
    df: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Metrics of labelled rows of ``df`` per group of ``keys``."""
    return macro_scores(confusion_cells(df, keys, label, prediction), keys)


def evaluate_with_pooled(
    df: DataFrame,
    outer: Sequence[str],
    inner: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Metrics per ``(outer, inner)`` plus a pooled row per ``outer`` with ``inner`` null.

    The pooled cells are summed from the per-group cells, so the input is read
    and shuffled once; each group keeps its own class set.
    """
    # Both branches share the same cell aggregation; Spark reuses its exchange.
    cells = confusion_cells(df, [*outer, inner], label, prediction)
    pooled = (
        cells.groupBy(*outer, "label", "prediction")
        .agg(F.sum("n").alias("n"))
        .select(*outer, F.lit(None).cast(df.schema[inner].dataType).alias(inner),
                "label", "prediction", "n")
    )
    both = cells.unionByName(pooled)
    return macro_scores(both, [*outer, inner])


def single_row_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Pooled metrics of all labelled rows as one row (no row when there are none)."""
    return evaluate(df, [], label, prediction)
