"""Models are fitted, saved, loaded and used; kernels agree with their formulas."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from scanflow.functions import metrics
from scanflow.operators import models as md
from scanflow.plans import corpus, training
from scanflow.sources import store
from tests.helpers import answer_sizes


@pytest.fixture(scope="module")
def images(spark, sf01):
    return {r.path: r for r in corpus.ingest_image_folder(spark, sf01).collect()}


@pytest.fixture(scope="module")
def test_labels(spark, sf01, images):
    """Test paths with the train split's class numbers, read in plain Python."""
    number = {r.class_name: r.label for r in corpus.class_dictionary(spark, sf01).collect() if r.split == "train"}
    return {p: number[r.class_name] for p, r in images.items() if r.split == "test" and r.class_name in number}


def test_own_extractor_travels_with_the_model(spark, sf01, images, test_labels, tmp_path):
    models = f"file:{tmp_path}/models"
    rows = training.custom_extractor_forest(spark, sf01, models_dir=models, num_trees=20).collect()
    assert {r.path: r.label for r in rows} == test_labels
    for r in rows:
        pixels = np.array(images[r.path].pixels).reshape(-1, 3)
        assert np.allclose(r.features, [*pixels.mean(axis=0), *(pixels >= 128).mean(axis=0)])
    (report,) = store.read_latest(spark, f"{models}/training_report").collect()
    assert report.n_rows == sum(r.split == "train" for r in images.values()) and report.accuracy > 0.5

    # Another process, which can't import the function's module, scores the same.
    (tmp_path / "score.py").write_text(f"""
import sys
from pyspark.sql import SparkSession
sys.path.insert(0, {os.getcwd()!r})
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from scanflow.operators import models as md
model, classes, about = md.load_bundle(spark, md.latest_bundle(spark, {models!r}))
assert about["extractor"] == "function" and classes.count() == 9
row = spark.createDataFrame([({list(images[rows[0].path].pixels)},)], "pixels array<int>")
print("predicted", model.transform(row).first()["prediction"])
""")
    done = subprocess.run([sys.executable, tmp_path / "score.py"], capture_output=True, text=True, cwd=tmp_path, timeout=300)
    assert f"predicted {rows[0].prediction}" in done.stdout, done.stderr[-2000:]


def test_function_of_a_module_that_is_gone(tmp_path, monkeypatch):
    (tmp_path / "short_lived.py").write_text("FACTOR = 3\ndef helper(x): return FACTOR * x\ndef extract(x): return [helper(x.sum())]\n")
    monkeypatch.syspath_prepend(str(tmp_path))
    import short_lived

    data = md.pickled_function(short_lived.extract)
    monkeypatch.delitem(sys.modules, "short_lived")
    monkeypatch.undo()
    assert md.cloudpickle.loads(data)(np.ones(4)) == [12]
    assert md.cloudpickle.loads(md.pickled_function(np.mean)) is np.mean


@pytest.mark.parametrize("model", ["rf", "svm"])
def test_loaded_models_predict_the_same(spark, sf01, test_labels, model):
    rows = training.model_save_load(spark, sf01, model).collect()
    assert {r.path: r.label for r in rows} == test_labels
    assert all(r.prediction == r.prediction_reloaded for r in rows)
    assert np.mean([r.prediction == r.label for r in rows]) > 0.6


def test_training_report_and_batch_scores(spark, sf01, images, tmp_path):
    models = f"file:{tmp_path}/models"
    (report,) = training.batch_train_forest(spark, sf01, models).collect()
    labels = [r.label for r in images.values() if r.split == "train"]
    assert (report.n_rows, report.n_classes) == (len(labels), len(set(labels))) and report.accuracy > 0.9
    records = training.batch_score_images(spark, sf01, models).collect()
    assert any(r.label is None for r in records) and {r.prediction for r in records} <= set(labels)
    assert len(records) == len({r[:3] for r in records})
    assert len(store.list_children(spark, models)) == 2  # one model and the quarantine: nothing was fitted again


def test_gamma_and_kernel_map(spark, sf01):
    train = [np.array(r.features) for r in training.folder_hog_features(spark, sf01).where("split = 'train'").collect()]
    (row,) = training.gamma_scale(spark, sf01).collect()
    assert (row.n_rows, row.n_features) == (len(train), 324)
    assert row.variance == pytest.approx(np.var(train)) and row.gamma_scale == pytest.approx(1 / (324 * np.var(train))) and row.gamma_auto == 1 / 324
    features = {r.path: np.array(r.features) for r in training.folder_hog_features(spark, sf01).where("split = 'train'").collect()}
    mapped = {r.path: r for r in training.kernel_feature_map(spark, sf01).collect()}
    assert mapped.keys() == features.keys()
    marked = [p for p, r in mapped.items() if r.is_landmark]
    for p in marked[:40]:
        for q in marked[:40]:  # between landmarks the map gives the kernel itself
            want = np.exp(-row.gamma_scale * ((features[p] - features[q]) ** 2).sum())
            assert np.dot(mapped[p].mapped, mapped[q].mapped) == pytest.approx(want, abs=1e-6)


def test_only_the_rbf_kernel_parts_rings(spark):
    angles = np.arange(60) * 2 * np.pi / 60
    rows = [(f"{k}-{i}", 5 + 2 * k, [float(r * np.cos(a)), float(r * np.sin(a))]) for k, r in enumerate((1.0, 3.0)) for i, a in enumerate(angles.tolist())]
    rings = spark.createDataFrame(rows, "path string, label int, x array<double>").select("path", "label", array_to_vector("x").alias("features"))

    def accuracy(kernel):
        out = rings
        for stage in md.fit_classifier(rings, "svm", kernel=kernel, id_col="path"):
            out = stage.transform(out)
        return metrics.single_row_report(out).first().accuracy

    assert accuracy("rbf") == 1.0 and accuracy("linear") < 0.8


def test_forest_keeps_places_in_trees_between_levels(spark, monkeypatch):
    values = np.random.default_rng(5).random((400, 4)).round(3)
    rows = spark.createDataFrame([(float(x[0] + x[1] * x[2] > 0.8), x.tolist()) for x in values], "label_d double, x array<double>")
    rows = rows.select("label_d", array_to_vector("x").alias("features"))
    kept = md.forest(num_trees=5)
    assert kept.getCacheNodeIds()
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    plain = md.forest(num_trees=5)
    assert not plain.getCacheNodeIds()
    trees = [[t.toDebugString.partition("\n")[2] for t in f.fit(rows).trees] for f in (kept, plain)]
    assert trees[0] == trees[1] and max(map(len, trees[0])) > 1000


def test_kernel_maps_and_own_features_come_in_small_parts(spark, monkeypatch):
    kernel_map = md.KernelFeatureMapModel()
    kernel_map.landmarks_, kernel_map.projection_ = np.eye(3), np.eye(3)
    monkeypatch.setattr(md, "vector_to_array", lambda column: column)
    assert answer_sizes(monkeypatch, kernel_map.mapped_array, pd.Series([np.ones(3)] * 600)) == [256, 256, 88]
    own = md.FunctionFeaturizer(training.color_summary)
    assert answer_sizes(monkeypatch, own.features, pd.Series([np.zeros(3072, np.int32)] * 600)) == [256, 256, 88]
