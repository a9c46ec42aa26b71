"""Keeping the image table of a folder tree current: files join it as they arrive.

Spark's file stream remembers which files it has taken, so each run reads only new
ones. Every micro-batch becomes one epoch of the image table
(:func:`scanflow.sources.store.write_epoch`), so a replay after a failure repeats no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanflow.plans import tree
from scanflow.plans.corpus import IMAGE_COLUMNS, labelled_samples
from scanflow.sources import store
from scanflow.sources.tree import list_tree, tree_image_stream
from scanflow.streaming.log import run_until_done

IMAGE_TABLE_SCHEMA = ("path string, split string, class_name string, label int, src_height int, src_width int, "
                      "src_channels int, pixels array<int>")


def stream_image_folder(
    spark: SparkSession, root: str, out_dir: str, size: int = 32, interpolation: str = "bilinear", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add the files that have come to ``root`` since the last call to the image table, and return the whole table.

    Its rows are those of :func:`scanflow.plans.tree.read_image_tree`. ``out_dir`` holds the table
    (``images``, partitioned by split), the stream's checkpoint and, as of the latest call, ``quarantine`` and ``classes``;
    pass the same one each time. Files should be moved into the tree whole, and all class
    folders must exist from the start, as a new one would renumber the others.
    """
    entries = list_tree(spark, root)  # before the stream starts, so that it takes all that is listed
    found = tree_image_stream(spark, root, entries, f"{out_dir}/staged", max_files_per_trigger)

    def add(batch: DataFrame, epoch: int) -> None:
        labelled = labelled_samples(tree.resized_images(batch, size, interpolation), entries, root)
        store.write_epoch(labelled.where("reason IS NULL").select(*IMAGE_COLUMNS), f"{out_dir}/images", epoch, ["split"])

    run_until_done(found.writeStream.foreachBatch(add).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start(), None)
    table = store.read_epochs(spark, f"{out_dir}/images", IMAGE_TABLE_SCHEMA).drop("epoch")
    tree.write_rejected(entries, root, table, out_dir)
    return table
