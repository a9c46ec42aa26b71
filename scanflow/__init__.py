"""scanflow: image-classification data jobs on Apache Spark.

The library turns a labelled image corpus and a feed of JSON pixel messages into
DataFrames, extracts hand-crafted image features on the executors, fits and
applies random-forest and kernel-SVM models with Spark ML, and evaluates
predictions with accuracy and macro precision, recall and F1, in batch jobs and
in Structured Streaming queries.

Subpackages:

* ``sources``   - reading the corpus tables, PNG decoding, message parsing and
  the versioned table store used for job outputs.
* ``functions`` - Column-expression helpers: pixel layouts, grayscale, resizing,
  label encodings and the metric aggregations.
* ``operators`` - per-image feature kernels (HOG, LBP, GLCM, Gabor, SIFT) run as
  Arrow-batched UDFs, batching and shuffling, and the model estimators.
* ``plans``     - the jobs themselves, each a function of ``(spark, data_dir)``.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Send this package's code to Python workers inside the pickled UDFs.

    Executors then need no installed copy of the package and no file shipped
    beside it; third-party modules (NumPy, pandas) are still imported there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
