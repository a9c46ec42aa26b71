"""Jobs over the labelled image corpus.

The corpus is a folder tree ``<root>/<split>/<class>/<file>``, given as two
tables: ``image_files`` (every file with its bytes) and ``folder_entries`` (the
top-level listing of each split root). A *sample* is a file at least two levels
below its split root whose lower-cased name ends in ``png`` or ``jpg`` (no dot
needed, so ``.jpeg`` is not one). Its class is its immediate parent folder, and
its label is that folder's position, from 0 and in code-point order, among the
folders directly under the same split root; empty folders take a position too,
and every split is numbered on its own.

Samples whose parent is not such a folder (a nested folder, for example) are
quarantined as ``not_a_class``; samples whose bytes do not decode as an image are
quarantined as ``undecodable``.

Path parsing, labelling and counting are Column expressions and joins against
the class dictionary, which has one row per class folder and is broadcast only
when Spark's size check allows. Only decoding runs in Python, in Arrow batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanflow.functions import pixels as px
from scanflow.operators.batching import ordered_positions, spread
from scanflow.sources import images, store
from scanflow.sources.tables import FOLDER_ENTRIES, IMAGE_FILES, read_table

# Where the imaging service keeps its corpus; every path in the tables starts here.
DEFAULT_CORPUS_ROOT = "file:/mnt/imaging/corpus"

NOT_A_CLASS = "not_a_class"
UNDECODABLE = "undecodable"


# --------------------------------------------------------------------------
# path layout


def _relative_parts(path: F.Column, root: str) -> F.Column:
    prefix = root.rstrip("/") + "/"
    rel = F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30))
    return F.split(rel, "/")


def file_layout(files: DataFrame, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Add split, class_name, status, is_image_name and parent_path to a file table.

    status is ``loose`` (directly in a split root), ``skipped`` (the name is not
    an image name), ``nested`` (an image name more than one folder below the split
    root) or ``sample``.
    """
    parts = _relative_parts(F.col("path"), root)
    depth = F.size(parts)
    name = F.element_at(parts, -1)
    lname = F.lower(name)
    is_image_name = lname.endswith("png") | lname.endswith("jpg")
    status = (
        F.when(parts.isNull() | (depth < 2), F.lit("skipped"))
        .when(depth == 2, F.lit("loose"))
        .when(~is_image_name, F.lit("skipped"))
        .when(depth > 3, F.lit("nested"))
        .otherwise(F.lit("sample"))
    )
    return files.select(
        "*",
        F.element_at(parts, 1).alias("split"),
        F.when(depth >= 3, F.element_at(parts, -2)).alias("class_name"),
        status.alias("status"),
        is_image_name.alias("is_image_name"),
        (depth >= 3).alias("below_class"),
        F.regexp_replace(F.col("path"), "/[^/]*$", "").alias("parent_path"),
    )


def class_dictionary_of(entries: DataFrame, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """(split, class_name, label, n_classes, dir_path) for the folders under each split root."""
    parts = _relative_parts(F.col("path"), root)
    dirs = entries.where(F.col("is_dir") & (F.size(parts) == 2)).select(
        F.element_at(parts, 1).alias("split"),
        F.col("name").alias("class_name"),
        F.col("path").alias("dir_path"),
    )
    by_split = Window.partitionBy("split")
    return dirs.select(
        "split",
        "class_name",
        (F.row_number().over(by_split.orderBy("class_name")) - 1).cast("int").alias("label"),
        F.count(F.lit(1)).over(by_split).cast("int").alias("n_classes"),
        "dir_path",
    )


def labelled_samples(files: DataFrame, entries: DataFrame, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """The sample files of a table with ``path``, with split, class_name, label, n_classes and reason added.

    label and n_classes are null, and reason is ``not_a_class``, when the parent
    folder is not a class folder of the split.
    """
    samples = file_layout(files, root).where(F.col("below_class") & F.col("is_image_name"))
    classes = class_dictionary_of(entries, root)
    joined = samples.join(
        classes.select("dir_path", "label", "n_classes"),
        samples["parent_path"] == classes["dir_path"],
        "left",
    )
    return joined.select(
        *files.columns,
        "split",
        "class_name",
        "label",
        "n_classes",
        F.when(F.col("label").isNull(), F.lit(NOT_A_CLASS)).alias("reason"),
    )


def candidate_samples(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_CORPUS_ROOT, with_content: bool = True
) -> DataFrame:
    """Every sample file with its split, class, label and folder-quarantine reason."""
    cols = ["path", "length"] + (["content"] if with_content else [])
    scan = read_table(spark, data_dir, IMAGE_FILES).select(*cols)
    return labelled_samples(spread(scan) if with_content else scan, read_table(spark, data_dir, FOLDER_ENTRIES), root)


def kept_samples_shape(spark: SparkSession, data_dir: str, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Samples that ingest keeps, with their stored shape (decoded, pixels not returned)."""
    cand = candidate_samples(spark, data_dir, root).where(F.col("reason").isNull())
    probed = cand.select(
        "path", "length", "split", "class_name", "label", "n_classes", images.probe(F.col("content")).alias("img")
    )
    return probed.where(F.col("img.ok")).select(
        "path",
        "length",
        "split",
        "class_name",
        "label",
        "n_classes",
        F.col("img.height").alias("src_height"),
        F.col("img.width").alias("src_width"),
        F.col("img.channels").alias("src_channels"),
    )


# --------------------------------------------------------------------------
# listing and dictionaries


def list_image_folder(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Every file with its split, class folder and sample status; bytes are never read."""
    files = read_table(spark, data_dir, IMAGE_FILES).select("path", "length")
    return file_layout(files, corpus_root).select("path", "split", "class_name", "status", "length")


LIST_IMAGE_FOLDER_SQL = """
WITH f AS (
  SELECT path, length, string_split(substr(path, length('file:/mnt/imaging/corpus/') + 1), '/') AS parts
  FROM image_files WHERE starts_with(path, 'file:/mnt/imaging/corpus/')
)
SELECT path, parts[1] AS split,
  CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS class_name,
  CASE WHEN len(parts) = 2 THEN 'loose'
       WHEN NOT (lower(parts[len(parts)]) LIKE '%png' OR lower(parts[len(parts)]) LIKE '%jpg') THEN 'skipped'
       WHEN len(parts) > 3 THEN 'nested'
       ELSE 'sample' END AS status,
  length
FROM f
"""


def class_dictionary(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Number the class folders of each split from 0 in code-point order."""
    entries = read_table(spark, data_dir, FOLDER_ENTRIES)
    return class_dictionary_of(entries, corpus_root).select("split", "class_name", "label")


_DICTIONARY_SQL = """
dict AS (
  SELECT string_split(substr(path, length('file:/mnt/imaging/corpus/') + 1), '/')[1] AS split,
    name AS class_name
  FROM folder_entries
  WHERE is_dir AND len(string_split(substr(path, length('file:/mnt/imaging/corpus/') + 1), '/')) = 2
),
labelled AS (
  SELECT split, class_name,
    CAST(row_number() OVER (PARTITION BY split ORDER BY class_name COLLATE C) - 1 AS INTEGER) AS label,
    CAST(count(*) OVER (PARTITION BY split) AS INTEGER) AS n_classes
  FROM dict
)"""

CLASS_DICTIONARY_SQL = f"""
WITH {_DICTIONARY_SQL}
SELECT split, class_name, label FROM labelled
"""


def train_test_label_drift(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Each class name's number in the train and test splits, flagging differences."""
    d = class_dictionary(spark, data_dir, corpus_root)
    train = d.where(F.col("split") == "train").select("class_name", F.col("label").alias("train_label"))
    test = d.where(F.col("split") == "test").select("class_name", F.col("label").alias("test_label"))
    both = train.join(test, "class_name", "full_outer")
    return both.select(
        "class_name",
        "train_label",
        "test_label",
        F.when(
            F.col("train_label").isNotNull() & F.col("test_label").isNotNull(),
            F.col("train_label") != F.col("test_label"),
        ).alias("shifted"),
    )


TRAIN_TEST_LABEL_DRIFT_SQL = f"""
WITH {_DICTIONARY_SQL},
tr AS (SELECT class_name, label FROM labelled WHERE split = 'train'),
te AS (SELECT class_name, label FROM labelled WHERE split = 'test')
SELECT coalesce(tr.class_name, te.class_name) AS class_name, tr.label AS train_label, te.label AS test_label,
  CASE WHEN tr.label IS NULL OR te.label IS NULL THEN NULL ELSE tr.label <> te.label END AS shifted
FROM tr FULL OUTER JOIN te ON tr.class_name = te.class_name
"""


def encode_labels(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Each sample's class as an integer, a float and a one-hot vector over its split's classes."""
    cand = candidate_samples(spark, data_dir, corpus_root, with_content=False)
    kept = cand.where(F.col("reason").isNull())
    return kept.select(
        "path",
        "label",
        F.col("label").cast("float").alias("label_float"),
        px.one_hot_expr(F.col("label"), F.col("n_classes")).alias("one_hot"),
    )


_SAMPLES_SQL = f"""
{_DICTIONARY_SQL},
dirs AS (
  SELECT f.path AS dir_path, l.label, l.n_classes
  FROM folder_entries f
  JOIN labelled l ON f.name = l.class_name
   AND string_split(substr(f.path, length('file:/mnt/imaging/corpus/') + 1), '/')[1] = l.split
  WHERE f.is_dir
),
files AS (
  SELECT path, length, string_split(substr(path, length('file:/mnt/imaging/corpus/') + 1), '/') AS parts,
    regexp_replace(path, '/[^/]*$', '') AS parent_path
  FROM image_files WHERE starts_with(path, 'file:/mnt/imaging/corpus/')
),
samples AS (
  SELECT files.path, files.length, parts[1] AS split, parts[len(parts) - 1] AS class_name, d.label, d.n_classes
  FROM files LEFT JOIN dirs d ON files.parent_path = d.dir_path
  WHERE len(parts) >= 3 AND (lower(parts[len(parts)]) LIKE '%png' OR lower(parts[len(parts)]) LIKE '%jpg')
)"""

ENCODE_LABELS_SQL = f"""
WITH {_SAMPLES_SQL}
SELECT path, label, CAST(label AS FLOAT) AS label_float,
  list_transform(range(n_classes), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END::FLOAT) AS one_hot
FROM samples WHERE label IS NOT NULL
"""


# --------------------------------------------------------------------------
# decoding and ingest


def decode_images(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Decode every image-named file, wherever it lies, to RGB at its stored size."""
    files = file_layout(spread(read_table(spark, data_dir, IMAGE_FILES).select("path", "content")), corpus_root)
    named = files.where(F.col("is_image_name")).select("path", "content")
    dec = named.select("path", images.decode(F.col("content")).alias("img"))
    return dec.select(
        "path",
        F.col("img.ok").alias("ok"),
        F.col("img.height").alias("height"),
        F.col("img.width").alias("width"),
        F.col("img.pixels").alias("pixels"),
    )


def decoded_samples(
    spark: SparkSession,
    data_dir: str,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
    size: int = 32,
    interpolation: str = "bilinear",
    gray: bool = False,
) -> DataFrame:
    """Folder-valid samples decoded and resized, with ``ok`` false for undecodable bytes."""
    cand = candidate_samples(spark, data_dir, corpus_root).where(F.col("reason").isNull())
    dec = cand.select(
        "path",
        "length",
        "split",
        "class_name",
        "label",
        images.decode_resized(F.col("content"), size, interpolation, gray).alias("img"),
    )
    return dec.select(
        "path",
        "length",
        "split",
        "class_name",
        "label",
        F.col("img.ok").alias("ok"),
        F.col("img.height").alias("src_height"),
        F.col("img.width").alias("src_width"),
        F.col("img.channels").alias("src_channels"),
        F.col("img.pixels").alias("pixels"),
    )


IMAGE_COLUMNS = ["path", "split", "class_name", "label", "src_height", "src_width", "src_channels", "pixels"]


def sample_images(
    spark: SparkSession,
    data_dir: str,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
    size: int = 32,
    interpolation: str = "bilinear",
) -> DataFrame:
    """The clean image table: kept samples as ``size`` x ``size`` RGB, HWC."""
    dec = decoded_samples(spark, data_dir, corpus_root, size, interpolation)
    return dec.where(F.col("ok")).select(*IMAGE_COLUMNS)


def load_gray_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Every usable sample as one 32x32 gray image; unusable ones go to a quarantine table with the reason."""
    out_dir = out_dir or store.new_run_dir(spark, "load_gray_folder")
    store.write_version(folder_quarantine_report(spark, data_dir, corpus_root), f"{out_dir}/quarantine")
    images = decoded_samples(spark, data_dir, corpus_root, gray=True).where("ok")
    return images.select("path", "split", "label", F.col("pixels").alias("gray"))


def ingest_image_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
    size: int = 32,
    interpolation: str = "bilinear",
) -> DataFrame:
    """Turn the folder into a clean image table, a quarantine table and class dictionaries.

    Writes ``images`` (partitioned by split), ``quarantine`` (path, reason,
    length) and ``classes`` under ``out_dir``, each a complete version, and
    returns the image table as written.
    """
    out_dir = out_dir or store.new_run_dir(spark, "ingest_image_folder")
    cand = candidate_samples(spark, data_dir, corpus_root)
    folder_rejects = cand.where(F.col("reason").isNotNull()).select("path", "reason", "length")
    dec = decoded_samples(spark, data_dir, corpus_root, size, interpolation).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        store.write_version(dec.where(F.col("ok")).select(*IMAGE_COLUMNS), f"{out_dir}/images", ["split"])
        undecodable = dec.where(~F.col("ok")).select("path", F.lit(UNDECODABLE).alias("reason"), "length")
        store.write_version(folder_rejects.unionByName(undecodable), f"{out_dir}/quarantine")
    finally:
        dec.unpersist()
    entries = read_table(spark, data_dir, FOLDER_ENTRIES)
    store.write_version(
        class_dictionary_of(entries, corpus_root).select("split", "class_name", "label"), f"{out_dir}/classes"
    )
    return store.read_latest(spark, f"{out_dir}/images").select(*IMAGE_COLUMNS)


def rejected_samples(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """path, split, reason and length of every sample that the ingest rejects."""
    checked = candidate_samples(spark, data_dir, corpus_root).select(
        "path",
        "split",
        "length",
        "reason",
        F.when(F.col("reason").isNull(), images.probe(F.col("content")).getField("ok")).alias("ok"),
    )
    return checked.where(F.col("reason").isNotNull() | ~F.col("ok")).select(
        "path", "split", F.coalesce(F.col("reason"), F.lit(UNDECODABLE)).alias("reason"), "length"
    )


def folder_quarantine_report(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Samples the ingest rejects, with the reason, for curators to fix."""
    return rejected_samples(spark, data_dir, corpus_root).drop("split")


def class_balance_report(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Usable samples per split and class, including classes whose folder is empty."""
    kept = kept_samples_shape(spark, data_dir, corpus_root)
    counts = kept.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    classes = class_dictionary_of(read_table(spark, data_dir, FOLDER_ENTRIES), corpus_root)
    joined = classes.join(counts, ["split", "label"], "left").select(
        "split", "class_name", "label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_samples")
    )
    total = F.sum("n_samples").over(Window.partitionBy("split"))
    return joined.select(
        "split",
        "class_name",
        "label",
        "n_samples",
        F.coalesce(F.try_divide(F.col("n_samples").cast("double"), total.cast("double")), F.lit(0.0)).alias("share"),
    )


def image_shape_profile(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Decodable samples counted by stored height, width and channel count, per split."""
    kept = kept_samples_shape(spark, data_dir, corpus_root)
    return kept.groupBy("split", "src_height", "src_width", "src_channels").agg(
        F.count(F.lit(1)).alias("n_samples")
    )


def resize_nearest(spark: SparkSession, data_dir: str, corpus_root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """The sample image table with nearest-neighbour resizing to 32x32."""
    return sample_images(spark, data_dir, corpus_root, 32, "nearest").select("path", "pixels")


# --------------------------------------------------------------------------
# positions and batches


def sample_positions(
    spark: SparkSession, data_dir: str, split: str = "train", corpus_root: str = DEFAULT_CORPUS_ROOT
) -> DataFrame:
    """Kept samples of one split numbered from 0 in path order."""
    kept = kept_samples_shape(spark, data_dir, corpus_root).where(F.col("split") == split)
    return ordered_positions(kept.select("path", "label"), ["path"])


def sample_lookup(
    spark: SparkSession,
    data_dir: str,
    positions: list[int] | None = None,
    split: str = "train",
    step: int = 500,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
) -> DataFrame:
    """Fetch samples by position in the split's sample list.

    ``positions`` defaults to every multiple of ``step`` below the sample count.
    Requested positions are a table joined to the numbered samples, so a long
    request list needs no driver-side loop.
    """
    numbered = sample_positions(spark, data_dir, split, corpus_root)
    if positions is None:
        if step <= 0:
            raise ValueError("step must be positive")
        n = numbered.count()
        wanted = spark.range(0, n, step).select(F.col("id").alias("position"))
    else:
        wanted = spark.createDataFrame([(int(p),) for p in positions], "position long")
    return numbered.join(wanted, "position", "left_semi").select("position", "path", "label")


def batch_images(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    batch_size: int = 32,
    corpus_root: str = DEFAULT_CORPUS_ROOT,
) -> DataFrame:
    """Cut the path-ordered sample list of a split into consecutive fixed-size batches."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    numbered = sample_positions(spark, data_dir, split, corpus_root)
    return numbered.select(
        "path",
        "position",
        F.floor(F.col("position") / batch_size).cast("long").alias("batch_id"),
        (F.col("position") % batch_size).cast("int").alias("slot"),
    )
