"""A linear SVM for any number of classes, each against the rest, fitted all at once.

Spark ML's own ``LinearSVC`` knows two classes, so each class needs a fit with passes
of its own. Here one pass over the rows gives the loss and the gradient of every
class: rows are packed into matrices once, and a step multiplies them with the
weights of all classes. The driver only holds weights and gradients, classes times
features each, and turns them into steps by the L-BFGS method (Liu and Nocedal, 1989).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.functions.parts import in_parts
from scanflow.operators.stages import StoresRows

ROUNDING = 0.1  # half the width in which the corner of the hinge is rounded, so that gradients are smooth
MEMORY = 10


def minimise(value_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tolerance: float) -> np.ndarray:
    """The minimum of a smooth convex function, near enough when a step gains less than ``tolerance`` of its value."""
    value, gradient = value_and_gradient(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, scales = -gradient, []
        for s, y in reversed(moves):
            scales.append((s @ direction) / (s @ y))
            direction = direction - scales[-1] * y
        if moves:
            s, y = moves[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y), scale in zip(moves, reversed(scales)):
            direction = direction + (scale - (y @ direction) / (s @ y)) * s
        slope, step = gradient @ direction, 1.0
        while True:
            ahead, ahead_gradient = value_and_gradient(x + step * direction)
            if ahead <= value + 1e-4 * step * slope or step < 1e-8:
                break
            step /= 2
        s, y = step * direction, ahead_gradient - gradient
        gained = value - ahead
        if gained <= 0:
            break
        x, value, gradient = x + s, ahead, ahead_gradient
        if s @ y > 1e-12 * (y @ y):
            moves = [*moves[1 - MEMORY:], (s, y)]
        if gained < tolerance * max(abs(value), 1e-12):
            break
    return x


class LinearSVM(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol, DefaultParamsReadable, DefaultParamsWritable):
    """Minimises ``|w|^2 / 2 + c * sum(hinge)`` for each of the classes 0, 1, ... against the rest.

    The intercept isn't part of ``|w|``. Rows without a label are left out.
    """

    c = Param(Params._dummy(), "c", "weight of the rows on the wrong side", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", c=1.0, maxIter=100, tol=1e-5):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", c=1.0, maxIter=100, tol=1e-5)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LinearSVMModel:
        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 1024):
                    part = batch.iloc[i:i + 1024]
                    yield pd.DataFrame({"x": [np.stack(part["x"]).astype(np.float64).tobytes()], "y": [part["y"].to_numpy(np.int32).tobytes()]})

        rows = dataset.where(F.col(self.getLabelCol()).isNotNull()).select(
            vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("y"))
        blocks = rows.mapInPandas(packed, "x binary, y binary").rdd.map(lambda r: (bytes(r.x), bytes(r.y))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n, classes, width = blocks.map(lambda b: (len(b[1]) // 4, int(np.frombuffer(b[1], np.int32).max()) + 1, len(b[0]) // (2 * len(b[1])))).fold(
                (0, 0, 0), lambda a, b: (a[0] + b[0], max(a[1], b[1]), max(a[2], b[2])))
            weight = 1 / (self.getOrDefault(self.c) * max(n, 1))
            context = dataset.sparkSession.sparkContext

            def value_and_gradient(flat: np.ndarray) -> tuple[float, np.ndarray]:
                sent = context.broadcast(flat.reshape(classes, width + 1))  # one number for each class and feature

                def of_block(block: tuple[bytes, bytes]) -> tuple[float, np.ndarray]:
                    w = sent.value
                    y = np.frombuffer(block[1], np.int32)
                    x = np.frombuffer(block[0]).reshape(len(y), width)
                    side = np.where(y[:, None] == np.arange(classes), 1.0, -1.0)
                    short = 1 - side * (x @ w[:, :-1].T + w[:, -1])
                    bend = np.clip((short + ROUNDING) / (2 * ROUNDING), 0, 1)
                    loss = np.where(bend < 1, ROUNDING * bend ** 2, short).sum()
                    pull = -side * bend
                    return loss, np.hstack([pull.T @ x, pull.sum(axis=0)[:, None]])

                loss, gradient = blocks.map(of_block).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
                sent.unpersist()
                inner = flat.reshape(classes, width + 1).copy()
                inner[:, -1] = 0
                return loss / n + weight * (inner ** 2).sum() / 2, (gradient / n + weight * inner).ravel()

            start = np.zeros(classes * (width + 1))
            found = minimise(value_and_gradient, start, self.getMaxIter(), self.getTol()) if n else start
        finally:
            blocks.unpersist()
        return LinearSVMModel(featuresCol=self.getFeaturesCol(), weights=found.reshape(classes, width + 1))


class LinearSVMModel(Model, HasFeaturesCol, StoresRows):
    """Adds ``prediction_index``: the class whose weights give the largest value."""

    def __init__(self, featuresCol: str = "features", weights: np.ndarray | None = None):
        super().__init__()
        self._set(featuresCol=featuresCol)
        self.weights = np.zeros((0, 1)) if weights is None else weights

    def stored_rows(self) -> tuple[list[tuple], str]:
        return [(i, row.tolist()) for i, row in enumerate(self.weights)], "class int, weights array<double>"

    def restore(self, rows: list) -> None:
        self.weights = np.array([r["weights"] for r in sorted(rows, key=lambda r: r["class"])]).reshape(len(rows), -1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights

        def nearest(x: pd.Series) -> pd.Series:
            known = x.notna().to_numpy()
            out = np.full(len(x), np.nan)
            if known.any():
                out[known] = (np.stack(x[known]) @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1)
            return pd.Series(out).where(known, None)

        @F.pandas_udf("double")
        def _nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return in_parts(nearest, batches)

        return dataset.withColumn("prediction_index", _nearest(vector_to_array(self.getFeaturesCol())))
