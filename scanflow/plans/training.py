"""Training, hold-out evaluation and scoring jobs.

Training rows are the train split of the clean image table; test rows are the
test split's samples whose class also exists in the train split, labelled with
the *train* split's number for that class (each split numbers its own folders,
so a missing folder would otherwise shift labels).

Features are computed once per job on the executors and persisted for the fit;
the fitted stages are assembled behind the featurizer into one
``PipelineModel``, so a saved model scores raw pixels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.functions import metrics
from scanflow.operators import features as ft
from scanflow.operators import models as md
from scanflow.plans import corpus
from scanflow.plans.corpus import DEFAULT_CORPUS_ROOT
from scanflow.sources import store

REPORT_COLUMNS = ["n_rows", "n_classes", *metrics.METRIC_COLUMNS]
HOLDOUT_COLUMNS = ["n_train", "n_test", *metrics.METRIC_COLUMNS]

FOREST_DEFAULTS = dict(num_trees=100, max_depth=30, seed=42)
SVM_DEFAULTS = dict(kernel="rbf", degree=3, c=1.0, seed=42)


def folder_features(
    spark: SparkSession, data_dir: str, extractor: str | Callable = "hog", corpus_root: str = DEFAULT_CORPUS_ROOT
) -> DataFrame:
    """path, split, class_name, label and the extractor's ``features array<double>`` per clean image."""
    imgs = corpus.sample_images(spark, data_dir, corpus_root)
    return imgs.select(
        "path", "split", "class_name", "label", md.image_featurizer(extractor).features(F.col("pixels")).alias("features")
    )


def folder_hog_features(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """The HOG vector of every usable image in the labelled folder."""
    return folder_features(spark, data_dir, "hog", corpus_root).select("path", "split", "label", "features")


def folder_lbp_features(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """The LBP, GLCM and Gabor vectors of every usable image in the labelled folder."""
    images = corpus.sample_images(spark, data_dir, corpus_root)
    return images.select("path", "split", "label", *[ft.extract(F.col("pixels"), name).alias(name) for name in ("lbp", "glcm", "gabor")])


def _with_vector(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("features", array_to_vector("features"))


def train_and_test_rows(
    spark: SparkSession, data_dir: str, extractor: str | Callable = "hog", corpus_root: str = DEFAULT_CORPUS_ROOT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Featurized train rows and test rows relabelled with train-split numbers.

    Both are persisted (memory, then disk) because fits read them repeatedly;
    callers unpersist them.
    """
    feats = folder_features(spark, data_dir, extractor, corpus_root).persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("split") == "train")
    train_classes = corpus.class_dictionary(spark, data_dir, corpus_root).where(F.col("split") == "train").select(
        "class_name", F.col("label").alias("train_label")
    )
    test = (
        feats.where(F.col("split") == "test")
        .join(train_classes, "class_name", "inner")
        .select("path", "split", "class_name", F.col("train_label").alias("label"), "features")
    )
    return _with_vector(train), _with_vector(test), feats


def fit_pipeline(
    train: DataFrame, model: str = "rf", extractor: str | Callable = "hog", id_col: str = "path", **params
) -> PipelineModel:
    """Fit the classifier on featurized rows and put the featurizer in front of it."""
    opts = dict(FOREST_DEFAULTS if model == "rf" else SVM_DEFAULTS)
    opts.update(params)
    if model == "svm":
        opts.pop("num_trees", None)
        opts.pop("max_depth", None)
    stages = md.fit_classifier(train, model, id_col=id_col, **opts)
    return PipelineModel([md.image_featurizer(extractor), *stages])


def predict_features(pipeline: PipelineModel, featurized: DataFrame) -> DataFrame:
    """Run the fitted stages (all but the featurizer) on already featurized rows."""
    out = featurized
    for stage in pipeline.stages[1:]:
        out = stage.transform(out)
    return out


def training_report(predictions: DataFrame) -> DataFrame:
    """n_rows, n_classes and the training metrics of a fit on its own rows."""
    scores = metrics.single_row_report(predictions)
    classes = predictions.agg(F.countDistinct("label").cast("int").alias("n_classes"))
    return scores.crossJoin(classes).select(*REPORT_COLUMNS)


def holdout_report(n_train: int, predictions: DataFrame) -> DataFrame:
    scores = metrics.single_row_report(predictions)
    return scores.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n_rows").alias("n_test"), *metrics.METRIC_COLUMNS)


def _class_table(spark: SparkSession, data_dir: str, corpus_root: str) -> DataFrame:
    return corpus.class_dictionary(spark, data_dir, corpus_root).where(F.col("split") == "train").select("class_name", "label")


def train_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "rf",
    extractor: str | Callable = "hog",
    models_dir: str | None = None,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
    **params,
) -> tuple[str, DataFrame]:
    """Fit on the train split, save a bundle and return (bundle path, training report).

    Samples that could not be used go to the ``quarantine`` table beside the models.
    """
    models_dir = models_dir or store.new_run_dir(spark, f"models-{model}")
    train, _, feats = train_and_test_rows(spark, data_dir, extractor, corpus_root)
    try:
        pipe = fit_pipeline(train, model, extractor, **params)
        report = training_report(predict_features(pipe, train)).collect()
        manifest = {"model": model, "extractor": extractor if isinstance(extractor, str) else "function", **{k: v for k, v in params.items()}}
        if model == "svm":
            kmap = pipe.stages[2]
            manifest.update(kernel=kmap.getOrDefault(kmap.kernel), gamma=kmap.gamma_)
        path = md.save_bundle(spark, pipe, models_dir, _class_table(spark, data_dir, corpus_root), manifest)
        rejects = corpus.rejected_samples(spark, data_dir, corpus_root).where(F.col("split") == "train")
        store.write_version(rejects, f"{models_dir}/quarantine")
    finally:
        feats.unpersist()
    return path, spark.createDataFrame(report, training_report_schema())


def training_report_schema() -> str:
    return ("n_rows bigint, n_classes int, accuracy double, macro_precision double, "
            "macro_recall double, macro_f1 double")


def batch_train_forest(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fit the 100-tree forest on train-split HOG features, save it, report training metrics."""
    return train_model(spark, data_dir, "rf", "hog", models_dir)[1]


def batch_train_svm(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, kernel: str = "rbf", degree: int = 3, c: float = 1.0
) -> DataFrame:
    """Fit the kernel SVM (RBF by default) on train-split HOG features, save it, report."""
    return train_model(spark, data_dir, "svm", "hog", models_dir, kernel=kernel, degree=degree, c=c)[1]


def holdout(
    spark: SparkSession,
    data_dir: str,
    model: str = "rf",
    extractor: str = "hog",
    corpus_root: str = DEFAULT_CORPUS_ROOT,
    **params,
) -> DataFrame:
    train, test, feats = train_and_test_rows(spark, data_dir, extractor, corpus_root)
    try:
        pipe = fit_pipeline(train, model, extractor, **params)
        n_train = train.count()
        rows = holdout_report(n_train, predict_features(pipe, test)).collect()
    finally:
        feats.unpersist()
    schema = "n_train bigint, n_test bigint, accuracy double, macro_precision double, macro_recall double, macro_f1 double"
    return spark.createDataFrame(rows, schema)


def holdout_forest_hog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and macro scores of the HOG forest on the test split."""
    return holdout(spark, data_dir, "rf", "hog")


def holdout_svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and macro scores of the RBF-kernel SVM on HOG features."""
    return holdout(spark, data_dir, "svm", "hog", kernel="rbf")


def compare_extractors(
    spark: SparkSession, data_dir: str, extractors: tuple[str, ...] = ("hog", "lbp", "glcm", "gabor", "sift")
) -> DataFrame:
    """Held-out forest metrics for each feature extractor."""
    rows = []
    for name in extractors:
        r = holdout(spark, data_dir, "rf", name).collect()
        if r:
            r = r[0]
            rows.append((name, ft.feature_length(name), r.n_test, r.accuracy, r.macro_precision, r.macro_recall, r.macro_f1))
    schema = ("extractor string, n_features int, n_test bigint, accuracy double, macro_precision double, "
              "macro_recall double, macro_f1 double")
    return spark.createDataFrame(rows, schema)


def compare_svm_kernels(spark: SparkSession, data_dir: str, kernels: tuple[str, ...] = md.KERNELS) -> DataFrame:
    """Held-out SVM metrics on HOG features for each kernel."""
    rows = []
    for k in kernels:
        r = holdout(spark, data_dir, "svm", "hog", kernel=k).collect()
        if r:
            r = r[0]
            rows.append((k, r.n_test, r.accuracy, r.macro_precision, r.macro_recall, r.macro_f1))
    schema = "kernel string, n_test bigint, accuracy double, macro_precision double, macro_recall double, macro_f1 double"
    return spark.createDataFrame(rows, schema)


def gamma_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RBF width 'scale' = 1 / (d * variance of all train HOG entries), and 'auto' = 1 / d."""
    train = folder_hog_features(spark, data_dir).where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, d, var, gamma = md.scale_gamma(train, "features")
    finally:
        train.unpersist()
    d = d or ft.feature_length("hog")
    return spark.createDataFrame(
        [(n, d, float(var), float(gamma), md.gamma_auto(d))],
        "n_rows bigint, n_features int, variance double, gamma_scale double, gamma_auto double",
    )


def kernel_feature_map(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Nystrom-map the train HOG vectors for the RBF kernel; flag the landmarks.

    The fitted map (gamma, landmarks, projection) is saved as a model bundle.
    """
    models_dir = models_dir or store.new_run_dir(spark, "kernel-map")
    train = _with_vector(folder_hog_features(spark, data_dir).where(F.col("split") == "train")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        kmap = md.KernelFeatureMap(inputCol="features", outputCol="mapped", kernel="rbf", idCol="path").fit(train)
        md.save_bundle(
            spark,
            PipelineModel([md.ImageFeaturizer(extractor="hog"), kmap]),
            models_dir,
            manifest={"kernel": "rbf", "gamma": kmap.gamma_, "n_landmarks": len(kmap.landmark_ids_)},
        )
        ids = spark.createDataFrame([(str(i),) for i in kmap.landmark_ids_], "path string")
        mapped = train.select("path", kmap.mapped_array(F.col("features")).alias("mapped"))
        out = mapped.join(ids.withColumn("is_landmark", F.lit(True)), "path", "left")
        result = out.select("path", F.coalesce("is_landmark", F.lit(False)).alias("is_landmark"), "mapped")
        written = store.write_version(result, f"{models_dir}/mapped")
    finally:
        train.unpersist()
    return spark.read.parquet(written)


def model_save_load(spark: SparkSession, data_dir: str, model: str = "rf", models_dir: str | None = None) -> DataFrame:
    """Fit, save, load in a new session and score the test rows with both models."""
    models_dir = models_dir or store.new_run_dir(spark, f"save-load-{model}")
    train, test, feats = train_and_test_rows(spark, data_dir, "hog")
    try:
        pipe = fit_pipeline(train, model, "hog")
        path = md.save_bundle(spark, pipe, models_dir, _class_table(spark, data_dir, DEFAULT_CORPUS_ROOT), {"model": model})
        other = spark.newSession()
        loaded, _, _ = md.load_bundle(other, path)
        imgs = corpus.sample_images(spark, data_dir)
        test_imgs = imgs.join(test.select("path", F.col("label").alias("train_label")), "path").select(
            "path", F.col("train_label").alias("label"), "pixels"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        before = pipe.transform(test_imgs).select("path", "label", "prediction")
        after = loaded.transform(test_imgs).select("path", F.col("prediction").alias("prediction_reloaded"))
        both = before.join(after, "path").select("path", "label", "prediction", "prediction_reloaded")
        written = store.write_version(both, f"{models_dir}/predictions")
        test_imgs.unpersist()
    finally:
        feats.unpersist()
    return spark.read.parquet(written)


def test_images(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """path, label and pixels of the test split, with the train split's class numbers; classes that it lacks are left out."""
    images = corpus.sample_images(spark, data_dir, corpus_root).where("split = 'test'").drop("label")
    return images.join(_class_table(spark, data_dir, corpus_root), "class_name").select("path", "label", "pixels")


def color_summary(image: np.ndarray) -> list[float]:
    """The mean of each channel of an image, then the share of its pixels at 128 or more."""
    return [*image.mean(axis=(0, 1)), *(image >= 128).mean(axis=(0, 1))]


def custom_extractor_forest(
    spark: SparkSession, data_dir: str, extractor: Callable = color_summary, models_dir: str | None = None, **params
) -> DataFrame:
    """Train the forest on a user's own features, save it, and score the test split with the model loaded again.

    ``extractor`` takes one RGB image (``uint8`` array of 32, 32, 3) and gives a list of
    numbers of fixed length. The saved model holds it. Training metrics go to ``training_report`` beside the model.
    """
    models_dir = models_dir or store.new_run_dir(spark, "models-custom")
    path, report = train_model(spark, data_dir, "rf", extractor, models_dir, **params)
    store.write_version(report, f"{models_dir}/training_report")
    loaded, _, _ = md.load_bundle(spark, path)
    scored = loaded.transform(test_images(spark, data_dir))
    return scored.select("path", "label", vector_to_array("features").alias("features"), "prediction")


def batch_score_images(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Score every valid feed record, labelled or not, with the saved forest.

    Uses the latest complete forest under ``models_dir``; when there is none, the
    forest is trained on the folder's train split first and saved there.
    """
    from scanflow.plans import feed

    models_dir = models_dir or store.new_run_dir(spark, "models-rf")
    path = md.latest_bundle(spark, models_dir)
    if path is None:
        path, _ = train_model(spark, data_dir, "rf", "hog", models_dir)
    pipe, _, _ = md.load_bundle(spark, path)
    rec = feed.parse_records(spark, data_dir)
    scored = pipe.transform(rec.select("producer_id", "batch_no", "record_key", "label", "pixels"))
    return scored.select("producer_id", "batch_no", "record_key", "label", F.col("prediction").cast("int").alias("prediction"))


def holdout_images(
    images: DataFrame, model: str = "rf", extractor: str = "hog", id_col: str = "image_id", **params
) -> DataFrame:
    """Train on the ``train`` rows of an image table and score its ``test`` rows.

    ``images`` needs ``split``, ``label``, ``pixels`` (32x32 RGB HWC) and an id
    column. Returns one row: n_train, n_test and the held-out metrics.
    """
    spark = images.sparkSession
    feats = images.select(
        id_col, "split", "label", ft.extract(F.col("pixels"), extractor).alias("features")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = _with_vector(feats.where(F.col("split") == "train"))
        test = _with_vector(feats.where(F.col("split") == "test"))
        pipe = fit_pipeline(train, model, extractor, id_col=id_col, **params)
        rows = holdout_report(train.count(), predict_features(pipe, test)).collect()
    finally:
        feats.unpersist()
    schema = "n_train bigint, n_test bigint, accuracy double, macro_precision double, macro_recall double, macro_f1 double"
    return spark.createDataFrame(rows, schema)
