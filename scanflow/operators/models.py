"""Spark ML stages and model bundles for image classification.

* :class:`ImageFeaturizer` - a persistable Transformer from a pixel column to a
  feature vector, by extractor name (``hog``, ``lbp``, ``lbp10``, ``glcm``,
  ``gabor``, ``sift``). Saved models keep the name and image size, so a loaded
  model brings its own extractor.
* :class:`FunctionFeaturizer` - the same with a function of the user's own, which
  is stored with the model.
* Random forest - Spark ML's ``RandomForestClassifier`` (Gini, bootstrap, sqrt
  of the feature count per split).
* Kernel SVM - a Nystrom map (:class:`KernelFeatureMap`) turns the chosen kernel
  (linear, RBF, polynomial or sigmoid) into explicit features, on which
  :class:`~scanflow.operators.linear_svm.LinearSVM` parts each class from the rest.
  Labels are compacted to 0..K-1 for the fit (:class:`LabelIndexer`) and mapped
  back after prediction.

A fitted model is written as a *bundle*: the ``PipelineModel``, the class
dictionary and a manifest, in a new folder whose ``_COMPLETE`` marker is
written last, so readers never load a half-written model.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scanflow.functions.parts import in_parts
from scanflow.operators import features as ft
from scanflow.operators.linear_svm import LinearSVM
from scanflow.operators.stages import StoresRows
from scanflow.sources import store

KERNELS = ("linear", "rbf", "poly", "sigmoid")
MAX_LANDMARKS = 512
COMPLETE = "_COMPLETE"


# --------------------------------------------------------------------------
# featurizer


class ImageFeaturizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pixels (HWC RGB ``array<int>``) to a feature vector of the named extractor."""

    extractor = Param(Params._dummy(), "extractor", "feature extractor name", TypeConverters.toString)
    imageHeight = Param(Params._dummy(), "imageHeight", "image height", TypeConverters.toInt)
    imageWidth = Param(Params._dummy(), "imageWidth", "image width", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="pixels", outputCol="features", extractor="hog", imageHeight=32, imageWidth=32):
        super().__init__()
        self._setDefault(inputCol="pixels", outputCol="features", extractor="hog", imageHeight=32, imageWidth=32)
        self._set(**self._input_kwargs)

    def features(self, pixels: Column) -> Column:
        """The feature values as ``array<double>``."""
        name = self.getOrDefault(self.extractor)
        return ft.extract(pixels, name, self.getOrDefault(self.imageHeight), self.getOrDefault(self.imageWidth))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(self.features(F.col(self.getInputCol()))))


def pickled_function(function: Callable) -> bytes:
    """A function as bytes that load without the module it was written in.

    Installed packages that it uses are still imported where it runs.
    """
    module = sys.modules.get(function.__module__ or "")
    place = getattr(module, "__file__", None)
    own = place and "site-packages" not in place and module.__name__.partition(".")[0] not in sys.stdlib_module_names
    known = module is not None and module.__name__ in cloudpickle.list_registry_pickle_by_value()
    if not own or known:
        return cloudpickle.dumps(function)
    cloudpickle.register_pickle_by_value(module)
    try:
        return cloudpickle.dumps(function)
    finally:
        cloudpickle.unregister_pickle_by_value(module)


class FunctionFeaturizer(Transformer, HasInputCol, HasOutputCol, StoresRows):
    """Pixels to the values that a user's function gives for one RGB image (``uint8`` array of height, width, 3).

    It must always give the same number of values. Saving stores the function itself, so loading
    such a model runs code that came with it: load models from trusted folders only.
    """

    imageHeight = Param(Params._dummy(), "imageHeight", "image height", TypeConverters.toInt)
    imageWidth = Param(Params._dummy(), "imageWidth", "image width", TypeConverters.toInt)

    def __init__(self, function: Callable | bytes = b"", imageHeight: int = 32, imageWidth: int = 32):
        super().__init__()
        self._setDefault(inputCol="pixels", outputCol="features", imageHeight=imageHeight, imageWidth=imageWidth)
        self.pickled = function if isinstance(function, bytes) else pickled_function(function)

    def features(self, pixels: Column) -> Column:
        """The feature values as ``array<double>``."""
        pickled, shape = self.pickled, (self.getOrDefault(self.imageHeight), self.getOrDefault(self.imageWidth), 3)

        @F.pandas_udf(ArrayType(DoubleType()))
        def _features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            function = cloudpickle.loads(pickled)
            return in_parts(lambda images: pd.Series(
                [None if x is None else np.asarray(function(np.asarray(x, dtype=np.uint8).reshape(shape)), dtype=np.float64).ravel() for x in images],
                dtype=object), batches)

        return _features(pixels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(self.features(F.col(self.getInputCol()))))

    def stored_rows(self) -> tuple[list[tuple], str]:
        return [(bytearray(self.pickled),)], "function binary"

    def restore(self, rows: list) -> None:
        self.pickled = bytes(rows[0]["function"])


def image_featurizer(extractor: str | Callable) -> ImageFeaturizer | FunctionFeaturizer:
    """The stage for a built-in extractor's name or for a function of one image."""
    return FunctionFeaturizer(extractor) if callable(extractor) else ImageFeaturizer(extractor=extractor)


# --------------------------------------------------------------------------
# label compaction


class LabelIndexer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted distinct labels; the model maps them to 0..K-1 and back."""

    @keyword_only
    def __init__(self, *, inputCol="label", outputCol="label_index"):
        super().__init__()
        self._setDefault(inputCol="label", outputCol="label_index")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LabelIndexerModel":
        # One row per distinct label: bounded by the number of classes.
        labels = sorted(int(r[0]) for r in dataset.select(self.getInputCol()).distinct().collect() if r[0] is not None)
        return LabelIndexerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), labels=labels)


class LabelIndexerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "sorted class labels", TypeConverters.toListInt)
    predictionIndexCol = Param(Params._dummy(), "predictionIndexCol", "dense prediction column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "restored prediction column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="label", outputCol="label_index", labels=None,
                 predictionIndexCol="prediction_index", predictionCol="prediction"):
        super().__init__()
        self._setDefault(inputCol="label", outputCol="label_index", labels=[],
                         predictionIndexCol="prediction_index", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = F.array(*[F.lit(int(c)) for c in self.getOrDefault(self.labels)])
        out = dataset
        if self.getInputCol() in dataset.columns:
            pos = F.array_position(classes, F.col(self.getInputCol()).cast("int"))
            out = out.withColumn(self.getOutputCol(), F.when(pos > 0, (pos - 1).cast("double")))
        pic = self.getOrDefault(self.predictionIndexCol)
        if pic in dataset.columns:
            out = out.withColumn(
                self.getOrDefault(self.predictionCol), F.element_at(classes, F.col(pic).cast("int") + 1).cast("double")
            )
        return out


# --------------------------------------------------------------------------
# kernel feature map


def kernel_matrix(kind: str, x: np.ndarray, y: np.ndarray, gamma: float, degree: int) -> np.ndarray:
    dot = x @ y.T
    if kind == "linear":
        return dot
    if kind == "poly":
        return (gamma * dot) ** degree
    if kind == "sigmoid":
        return np.tanh(gamma * dot)
    sq = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None, :] - 2 * dot
    return np.exp(-gamma * np.maximum(sq, 0.0))


def nystroem_projection(kind: str, landmarks: np.ndarray, gamma: float, degree: int) -> np.ndarray:
    """P such that z(x) = k(x, L) @ P; drops tiny and negative eigenvalues."""
    k = kernel_matrix(kind, landmarks, landmarks, gamma, degree)
    w, u = np.linalg.eigh((k + k.T) / 2)
    keep = w > max(w.max(initial=0.0), 0.0) * 1e-12
    return u[:, keep] / np.sqrt(w[keep])


def scale_gamma(features: DataFrame, col: str = "features") -> tuple[int, float, float, float]:
    """(n_rows, n_features, variance of all entries, gamma 'scale') in two passes."""
    arr = vector_to_array(F.col(col)) if not isinstance(features.schema[col].dataType, ArrayType) else F.col(col)
    t = features.select(arr.alias("_x"))
    first = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("_x")).alias("d"),
        F.sum(F.aggregate("_x", F.lit(0.0), lambda a, v: a + v)).alias("s"),
    ).collect()[0]
    n, d = int(first["n"]), int(first["d"] or 0)
    if n == 0 or d == 0:
        return n, d, 0.0, 1.0
    mean = first["s"] / (n * d)
    ss = t.agg(F.sum(F.aggregate("_x", F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean)))).collect()[0][0]
    var = ss / (n * d)
    gamma = 1.0 / (d * var) if var > 0 else 1.0
    return n, d, var, gamma


class KernelFeatureMap(Estimator, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Nystrom feature map for a kernel; 'linear' passes features through unchanged."""

    kernel = Param(Params._dummy(), "kernel", "linear, rbf, poly or sigmoid", TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "'scale', 'auto' or a number", TypeConverters.toString)
    degree = Param(Params._dummy(), "degree", "polynomial degree", TypeConverters.toInt)
    maxLandmarks = Param(Params._dummy(), "maxLandmarks", "landmark count cap", TypeConverters.toInt)
    idCol = Param(Params._dummy(), "idCol", "column hashed to choose landmarks", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="mapped", kernel="rbf", gamma="scale", degree=3,
                 maxLandmarks=MAX_LANDMARKS, idCol="", seed=42):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="mapped", kernel="rbf", gamma="scale", degree=3,
                         maxLandmarks=MAX_LANDMARKS, idCol="", seed=42)
        self._set(**self._input_kwargs)
        if self.getOrDefault(self.kernel) not in KERNELS:
            raise ValueError(f"kernel must be one of {KERNELS}")

    def _fit(self, dataset: DataFrame) -> "KernelFeatureMapModel":
        kind = self.getOrDefault(self.kernel)
        n, d, var, g_scale = scale_gamma(dataset, self.getInputCol())
        g = self.getOrDefault(self.gamma)
        gamma = g_scale if g == "scale" else (1.0 / d if g == "auto" else float(g))
        model = KernelFeatureMapModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(), kernel=kind, degree=self.getOrDefault(self.degree)
        )
        model.gamma_ = gamma
        model.variance_ = var
        if kind == "linear":
            model.landmarks_ = np.zeros((0, d))
            model.projection_ = np.zeros((0, 0))
            model.landmark_ids_ = []
            return model
        id_col = self.getOrDefault(self.idCol)
        key = F.col(id_col) if id_col else vector_to_array(F.col(self.getInputCol())).cast("string")
        ranked = dataset.select(
            (key.cast("string") if id_col else key).alias("_id"),
            vector_to_array(F.col(self.getInputCol())).alias("_x"),
            F.xxhash64(F.lit(self.getOrDefault(self.seed)), key).alias("_h"),
        )
        # A distributed top-k: each task keeps its best rows, so at most
        # maxLandmarks rows reach the driver.
        chosen = ranked.orderBy("_h", "_id").limit(self.getOrDefault(self.maxLandmarks)).collect()
        landmarks = np.array([r["_x"] for r in chosen], dtype=np.float64).reshape(len(chosen), d)
        model.landmark_ids_ = [r["_id"] for r in chosen]
        model.landmarks_ = landmarks
        model.projection_ = nystroem_projection(kind, landmarks, gamma, self.getOrDefault(self.degree))
        return model


class KernelFeatureMapModel(Model, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    kernel = Param(Params._dummy(), "kernel", "kernel", TypeConverters.toString)
    degree = Param(Params._dummy(), "degree", "polynomial degree", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="mapped", kernel="rbf", degree=3):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="mapped", kernel="rbf", degree=3)
        self._set(**self._input_kwargs)
        self.gamma_ = 1.0
        self.variance_ = 0.0
        self.landmarks_ = np.zeros((0, 0))
        self.projection_ = np.zeros((0, 0))
        self.landmark_ids_: list = []

    def mapped_array(self, col):
        """Column expression: the mapped features as ``array<double>``."""
        kind = self.getOrDefault(self.kernel)
        arr = vector_to_array(col)
        if kind == "linear":
            return arr
        spark = SparkSession.getActiveSession()
        # Bounded by the landmark cap: at most 512 landmarks and a 512-wide projection.
        bc = spark.sparkContext.broadcast((self.landmarks_, self.projection_, self.gamma_, self.getOrDefault(self.degree)))

        def mapped(x: pd.Series) -> pd.Series:
            lm, proj, gamma, degree = bc.value
            out = [None] * len(x)
            idx = [i for i, v in enumerate(x) if v is not None]
            if idx:
                m = np.stack([np.asarray(x.iloc[i], dtype=np.float64) for i in idx])
                for i, z in zip(idx, kernel_matrix(kind, m, lm, gamma, degree) @ proj):
                    out[i] = z
            return pd.Series(out, dtype=object)

        @F.pandas_udf(ArrayType(DoubleType()))
        def _map(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return in_parts(mapped, batches)

        return _map(arr)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(self.mapped_array(F.col(self.getInputCol()))))

    def write(self) -> MLWriter:
        return _KernelMapWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _KernelMapReader(cls)


class _KernelMapWriter(MLWriter):
    def __init__(self, instance: KernelFeatureMapModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        extra = {"gamma": m.gamma_, "variance": m.variance_}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession.sparkContext, extraMetadata=extra)
        lm, proj = m.landmarks_, m.projection_
        rows = [(i, str(m.landmark_ids_[i]), lm[i].tolist(), proj[i].tolist()) for i in range(lm.shape[0])]
        schema = "idx int, id string, landmark array<double>, projection array<double>"
        self.sparkSession.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/data")


class _KernelMapReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> KernelFeatureMapModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        m = KernelFeatureMapModel()
        DefaultParamsReader.getAndSetParams(m, meta)
        m.gamma_ = float(meta["gamma"])
        m.variance_ = float(meta["variance"])
        rows = sorted(self.sparkSession.read.parquet(f"{path}/data").collect(), key=lambda r: r["idx"])
        m.landmark_ids_ = [r["id"] for r in rows]
        m.landmarks_ = np.array([r["landmark"] for r in rows], dtype=np.float64)
        m.projection_ = np.array([r["projection"] for r in rows], dtype=np.float64)
        if not rows:
            m.landmarks_ = np.zeros((0, 0))
            m.projection_ = np.zeros((0, 0))
        return m


# --------------------------------------------------------------------------
# estimators


def forest(num_trees: int = 100, max_depth: int = 30, seed: int = 42, features_col: str = "features") -> RandomForestClassifier:
    """A forest of deep trees.

    Where the session has a checkpoint folder, Spark keeps each row's place in the trees between levels. Without, every
    level sends the trees to all tasks and takes all rows through them from the top. The trees are the same. Only checkpoints
    keep the chain of updated places short, so a session without the folder does without them.
    """
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol="label_d",
        predictionCol="prediction_d",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=SparkSession.active().sparkContext.getCheckpointDir() is not None,
    )


def fit_classifier(
    featurized: DataFrame,
    model: str = "rf",
    *,
    num_trees: int = 100,
    max_depth: int = 30,
    seed: int = 42,
    kernel: str = "rbf",
    degree: int = 3,
    c: float = 1.0,
    max_iter: int = 100,
    id_col: str = "",
) -> list[Transformer]:
    """Fit the classifier stages on a featurized table (``features`` vector, ``label`` int).

    Returns fitted stages that turn ``features`` into an int ``prediction``.
    """
    data = featurized.withColumn("label_d", F.col("label").cast("double"))
    if model == "rf":
        rf = forest(num_trees, max_depth, seed).fit(data)
        return [rf, _PredictionToInt()]
    if model != "svm":
        raise ValueError("model must be 'rf' or 'svm'")
    indexer = LabelIndexer(inputCol="label", outputCol="label_index").fit(data)
    indexed = indexer.transform(data)
    kmap = KernelFeatureMap(inputCol="features", outputCol="mapped", kernel=kernel, degree=degree, idCol=id_col, seed=seed).fit(indexed)
    svm = LinearSVM(featuresCol="mapped", labelCol="label_index", c=c, maxIter=max_iter).fit(kmap.transform(indexed))
    return [indexer, kmap, svm, _IndexToPrediction(labels=indexer.getOrDefault(indexer.labels))]


class _PredictionToInt(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Casts the forest's double prediction to the int class number."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.col("prediction_d").cast("int"))


class _IndexToPrediction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Maps a dense class index back to the class number it stands for."""

    labels = Param(Params._dummy(), "labels", "sorted class labels", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, labels=None):
        super().__init__()
        self._setDefault(labels=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = F.array(*[F.lit(int(c)) for c in self.getOrDefault(self.labels)])
        return dataset.withColumn("prediction", F.element_at(classes, F.col("prediction_index").cast("int") + 1))


# --------------------------------------------------------------------------
# bundles


def save_bundle(
    spark: SparkSession,
    pipeline: PipelineModel,
    models_dir: str,
    classes: DataFrame | None = None,
    manifest: dict | None = None,
) -> str:
    """Write a model bundle into a new folder under ``models_dir``; mark it complete last."""
    path = f"{models_dir.rstrip('/')}/{store._next_name('model')}"
    pipeline.write().save(f"{path}/pipeline")
    if classes is not None:
        classes.coalesce(1).write.parquet(f"{path}/classes")
    info = dict(manifest or {})
    feat = pipeline.stages[0]
    if isinstance(feat, ImageFeaturizer):
        info.setdefault("extractor", feat.getOrDefault(feat.extractor))
        info.setdefault("image_height", feat.getOrDefault(feat.imageHeight))
        info.setdefault("image_width", feat.getOrDefault(feat.imageWidth))
    store.write_marker(spark, f"{path}/manifest.json", json.dumps(info, sort_keys=True))
    store.write_marker(spark, f"{path}/{COMPLETE}", "")
    return path


def latest_bundle(spark: SparkSession, models_dir: str) -> str | None:
    for name in reversed(store.list_children(spark, models_dir)):
        path = f"{models_dir.rstrip('/')}/{name}"
        if name.startswith("model=") and store.path_exists(spark, f"{path}/{COMPLETE}"):
            return path
    return None


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame | None, dict]:
    """Load a complete bundle: the pipeline, its class dictionary and its manifest."""
    if not store.path_exists(spark, f"{path}/{COMPLETE}"):
        raise FileNotFoundError(f"{path} is not a complete model")
    pipe = PipelineModel.load(f"{path}/pipeline")
    classes = spark.read.parquet(f"{path}/classes") if store.path_exists(spark, f"{path}/classes") else None
    manifest = json.loads(store.read_text_file(spark, f"{path}/manifest.json") or "{}")
    return pipe, classes, manifest


def gamma_auto(n_features: int) -> float:
    return 1.0 / n_features if n_features else 1.0
