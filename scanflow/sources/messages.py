"""The batch-message feed: JSON lines of pixel records.

A message is one JSON object mapping record keys (``"0"``, ``"1"``, ... restarting
in every message) to records. A record is an object of ``feature-0`` ..
``feature-3071`` then ``label``: a 32x32 RGB image channel-first
(``ch*1024 + r*32 + c``) followed by its class number.

Parsing is Spark's own JSON reader (``from_json``) into
``map<string, map<string, string>>``: maps keep the values in the order written,
and string-typed values keep each token's JSON text, so validity is decided by
Column expressions without a Python round trip:

* a message that is not one object of objects, or has text around it, is ``malformed``;
* a record without exactly 3,073 values is ``wrong_length``;
* a record with a pixel that is not an integer in 0-255 is ``pixel_out_of_range``;
* a record whose last value is neither an integer nor null is ``bad_label``.

Redelivery: the same ``(producer_id, batch_no)`` may arrive again under a later
offset, and only the first delivery counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import pixels as px

MESSAGE_KEY = ["producer_id", "batch_no"]
RECORD_KEY = ["producer_id", "batch_no", "record_key"]

HEIGHT, WIDTH, CHANNELS = 32, 32, 3
N_PIXELS = HEIGHT * WIDTH * CHANNELS

MALFORMED = "malformed"
WRONG_LENGTH = "wrong_length"
PIXEL_OUT_OF_RANGE = "pixel_out_of_range"
BAD_LABEL = "bad_label"

_INTEGER = r"^-?[0-9]+$"
# One object of flat objects and nothing after it; brackets inside strings don't count.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_CLOSED = r"^\s*+\{(?:[^{}\"]|" + _STRING + r"|\{(?:[^{}\"]|" + _STRING + r")*+\})*+\}\s*+$"
MESSAGE_SCHEMA = "map<string,map<string,string>>"
MESSAGE_COLUMNS = ["offset", "producer_id", "batch_no", "sent_at"]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Keep, for every (producer_id, batch_no), only the row with the lowest offset.

    The ranking runs on the narrow key and offset columns; the later copies it
    finds (a few percent of messages) are then removed by an anti join on
    offset, which adaptive execution broadcasts when that list is small, so the
    large ``value`` strings are never shuffled.
    """
    w = Window.partitionBy(*MESSAGE_KEY)
    later = (
        messages.select(*MESSAGE_KEY, "offset")
        .withColumn("_first", F.min("offset").over(w))
        .where(F.col("offset") != F.col("_first"))
        .select("offset")
    )
    return messages.join(later, "offset", "left_anti")


def _is_int(v: Column) -> Column:
    return v.rlike(_INTEGER)


def checked_records(messages: DataFrame) -> DataFrame:
    """One row per record of each message, and one per malformed message.

    Columns: offset, producer_id, batch_no, sent_at, record_key, reason (null for
    a valid record), label and pixels (HWC; both null unless valid).
    """
    # A quoted scalar gets a letter in front, so that "7" doesn't pass for the number 7.
    value = F.regexp_replace("value", r':\s*"', ':"q')
    parsed = messages.select(
        *MESSAGE_COLUMNS,
        F.when(F.col("value").rlike(_CLOSED), F.from_json(value, MESSAGE_SCHEMA, {"allowSingleQuotes": "false"})).alias("_msg"),
    )
    whole = F.coalesce(~F.exists(F.map_values("_msg"), lambda r: r.isNull()), F.lit(False))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("map<string,string>").alias("value")))
    records = parsed.select(
        *MESSAGE_COLUMNS, F.explode(F.when(whole, F.map_entries("_msg")).otherwise(nothing)).alias("_entry")
    ).select(*MESSAGE_COLUMNS, F.col("_entry.key").alias("record_key"), F.map_values("_entry.value").alias("_vals"))
    vals = F.col("_vals")
    pixels_text = F.slice(vals, 1, N_PIXELS)
    last = F.element_at(vals, -1)
    pixels_ok = F.forall(
        pixels_text,
        lambda v: F.coalesce(_is_int(v) & v.try_cast("int").between(0, 255), F.lit(False)),
    )
    label_ok = last.isNull() | F.coalesce(_is_int(last) & last.try_cast("int").isNotNull(), F.lit(False))
    reason = (
        F.when(F.col("record_key").isNull(), F.lit(MALFORMED))
        .when(F.size(vals) != N_PIXELS + 1, F.lit(WRONG_LENGTH))
        .when(~pixels_ok, F.lit(PIXEL_OUT_OF_RANGE))
        .when(~label_ok, F.lit(BAD_LABEL))
    )
    checked = records.select(
        "offset", "producer_id", "batch_no", "sent_at", "record_key", "_vals", reason.alias("reason")
    )
    valid = F.col("reason").isNull()
    # Index the parsed values directly: each lookup is O(1), whereas indexing a
    # computed array inside a lambda would recompute that array per element.
    return checked.select(
        "offset", "producer_id", "batch_no", "sent_at", "record_key", "reason",
        F.when(valid, last.try_cast("int")).alias("label"),
        F.when(valid, px.chw_to_hwc(vals, HEIGHT, WIDTH, CHANNELS, cast="int")).alias("pixels"),
    )


def valid_records(messages: DataFrame) -> DataFrame:
    """Valid records of first deliveries: producer_id, batch_no, record_key, sent_at, label, pixels."""
    rec = checked_records(first_deliveries(messages))
    return rec.where(F.col("reason").isNull()).select(
        "producer_id", "batch_no", "record_key", "sent_at", "label", "pixels"
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Malformed messages and invalid records of first deliveries, with their reason."""
    rec = checked_records(first_deliveries(messages))
    return rec.where(F.col("reason").isNotNull()).select(
        "offset", "producer_id", "batch_no", "record_key", "reason"
    )


def encode_record(pixels_hwc: Column, label: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """One record as JSON text: ``feature-0`` .. ``feature-N`` in CHW order, then ``label``."""
    hw = height * width
    n = hw * CHANNELS
    # Feature i is CHW position i; read it straight from the HWC array (O(1) per
    # element) rather than from a reordered copy, which the lambda would rebuild.
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.concat(
            F.lit('"feature-'), i.cast("string"), F.lit('": '),
            F.element_at(pixels_hwc, (i % hw) * CHANNELS + F.floor(i / hw).cast("int") + 1).cast("string"),
        ),
    )
    label_text = F.coalesce(label.cast("string"), F.lit("null"))
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit(', "label": '), label_text, F.lit("}"))
