"""Mixing sources to target weights by entropy balancing.

Every source has a target in words. Documents get rates, the expected number
of copies, which stay as close as possible to one copy each (in relative
entropy) while each source's words add up to its target. The solution tilts
the rates exponentially: a document of ``n`` words in a source whose documents
hold ``m`` words on average has the rate ``exp(lambda * n / (n + m))``, at most
``max_copies``. The convex dual has one multiplier ``lambda`` for each source;
Newton's method finds them all at once, one distributed aggregation a step.

Rates depend only on a document's source and length, so the steps run over
counts of documents by source and length, which stay small on any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 256  # pieces in which the documents of one source and length are ranked


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn, over and
    over, and share the total size by weight. Nobody gets more than ``max_copies``
    times its size; what is over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.col("source_size") * float(max_copies)
    # In this order full sources come first. Each row asks how much a unit of weight
    # would get if all before it were full; the true share is the largest answer.
    filling = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighed.withColumn("share", share)
            .withColumn("target", F.least(limit, F.max("share").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a table that has one row for each source, the null source included."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _rate(multiplier: Column, size: Column, mean: Column, max_copies: int) -> Column:
    return F.when(size == 0, 1.0).otherwise(F.least(F.lit(float(max_copies)), F.exp(multiplier * size / (size + mean))))


def solve_multipliers(lengths: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """``targets`` with the multiplier of each source.

    ``lengths`` counts the documents ``n`` by ``source`` and ``size``. A Newton step that
    leaves the interval known to hold the root is replaced by halving it. Steps
    end when each source is within ``tolerance`` of its target.
    """
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)
    state = targets.withColumns({
        "multiplier": F.when(full, float("inf")).otherwise(F.lit(0.0)),
        "low": F.lit(-1e6), "high": F.lit(1e6), "open": ~full,
    }).checkpoint()
    size, n = F.col("size"), F.col("n")
    rate = _rate(F.col("multiplier"), size, F.col("mean"), max_copies)
    keep = ["source_size", "mean", "target", "multiplier", "low", "high", "open"]
    for _ in range(max_steps):
        if state.where("open").isEmpty():
            break
        moved = (_with_source(lengths, state)
                 .groupBy("source").agg(*[F.first(c).alias(c) for c in keep],
                                        F.sum(n * size * rate).alias("words"),
                                        F.sum(F.when(rate < max_copies, n * size * rate * size / (size + F.col("mean"))).otherwise(0.0)).alias("slope")))
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - F.try_divide(gap, "slope")
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        still = F.col("open") & (F.abs(gap) > tolerance * F.col("target"))
        state = moved.select("source", "source_size", "mean", "target",
                             F.when(still, F.when(inside, step).otherwise((low + high) / 2)).otherwise(F.col("multiplier")).alias("multiplier"),
                             low.alias("low"), high.alias("high"), still.alias("open")).checkpoint()
    return state.select("source", "source_size", "mean", "target", "multiplier")


def round_to_copies(lengths: DataFrame, solved: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for all documents of each source and length together.

    Rounding the running sum of the rates, in order of length, keeps the total
    near the target. The small rest is then made up from long to short with
    documents that still fit into it, so it ends below the shortest of them.
    """
    order = Window.partitionBy("source").orderBy("size")
    rated = _with_source(lengths, solved).withColumn(
        "want", F.col("n") * _rate(F.col("multiplier"), F.col("size"), F.col("mean"), max_copies))
    running = F.round(F.sum("want").over(order))
    copies = (rated.withColumn("running", running)
              .withColumn("copies", (F.col("running") - F.coalesce(F.lag("running").over(order), F.lit(0.0))).cast("long")))
    whole = copies.groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sort_array(F.collect_list(F.struct("size", "n", "copies")), asc=False).alias("lengths"))
    rest = "target - aggregate(lengths, 0L, (a, x) -> a + x.size * x.copies)"
    fit = (f"CASE WHEN x.size = 0 THEN 0L WHEN a.rest > 0 THEN least({max_copies} * x.n - x.copies, CAST(floor(a.rest / x.size) AS BIGINT)) "
           "ELSE -least(x.copies, CAST(floor(-a.rest / x.size) AS BIGINT)) END")
    fixes = F.expr(f"""aggregate(lengths,
        named_struct('rest', CAST({rest} AS DOUBLE), 'fixes', CAST(map() AS MAP<BIGINT, BIGINT>)),
        (a, x) -> named_struct('rest', CAST(a.rest - x.size * ({fit}) AS DOUBLE),
            'fixes', IF(({fit}) = 0, a.fixes, map_concat(a.fixes, map(x.size, {fit})))),
        a -> a.fixes)""")
    return (whole.withColumn("fixes", fixes)
            .select("source", "source_size", "target", "fixes", F.inline("lengths"))
            .withColumn("copies", F.col("copies") + F.coalesce(F.element_at("fixes", F.col("size")), F.lit(0)))
            .drop("fixes"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row of ``docs``.

    ``size`` is the number of words (0 for a null text), ``target`` the words that the
    mix should take from the row's source and ``taken`` those it takes from the row,
    repeats counted. Rows without words keep about one copy. Null sources are a
    source of their own. Reruns agree; rows alike in ``doc_id``, source and size may
    swap their copies. Columns of the input named like a new one are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_bucket": F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int"),
    })
    pieces = sized.groupBy("source", "size", "_bucket").agg(F.count("*").alias("m")).checkpoint()
    lengths = pieces.groupBy("source", "size").agg(F.sum("m").alias("n")).checkpoint()
    sizes = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    targets = source_targets(sizes.drop("docs"), weights, max_copies)
    means = sizes.select("source", F.greatest(F.lit(1.0), F.col("source_size") / F.col("docs")).alias("mean"))
    targets = _with_source(targets, means)
    rounded = round_to_copies(lengths, solve_multipliers(lengths, targets, max_copies), max_copies)

    # Spread a length's copies over its pieces, then over the documents of each piece.
    upto = Window.partitionBy("source", "size").orderBy("_bucket")
    spread = (pieces.alias("p").join(rounded.alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")) & (F.col("p.size") == F.col("r.size")))
              .select("p.source", "p.size", "_bucket", "m", "n", "r.copies", "source_size", "target")
              .withColumn("end", F.floor(F.sum("m").over(upto) * F.col("copies") / F.col("n")))
              .withColumn("piece", F.col("end") - F.coalesce(F.lag("end").over(upto), F.lit(0)))
              .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_bucket").alias("_b"), "m", "piece", "source_size", "target"))
    at = Window.partitionBy("source", "size", "_bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    joined = sized.join(spread, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_bucket") == F.col("_b")))
    extra = (F.row_number().over(at) <= F.col("piece") % F.col("m")).cast("long")
    return (joined.withColumn("copies", (F.floor(F.col("piece") / F.col("m")) + extra).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*docs.columns, "size", "source_size", "target", "copies", "taken"))


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: ``columns`` of each row as often as ``copies`` says."""
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*columns))
