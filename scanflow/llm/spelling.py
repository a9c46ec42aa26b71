"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

A word is a point whose coordinates count its letters. One inserted, deleted or
replaced letter moves it by at most two in the sum of absolute differences, so
the words near another lie in a small range around it. K-d trees find them:

* The words of every length are cut into cells, the upper levels of a k-d tree.
  Where to cut is read off a bounded sample of letter counts; a bad cut costs
  balance, never a result.
* Of all pairs of cells whose words differ in length by one at most, those whose
  boxes lie more than two apart are left out. Each other pair is one small task.
* There the cuts go on. Words that ask descend together and drop out where the box
  below is too far, and in the leaves the order of the letters decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of letters: ASCII and U+00C0 to U+00FF, so that each fits into one byte of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REACH = 2  # how far one edit moves a word
LONG = 40  # words of this length or more are searched together
CELL = 1 << 18  # letters in a cell
MAX_CELLS = 4096  # beyond so many cells they grow instead
SAMPLE = 100_000  # words whose letter counts tell where to cut
LEAF = 64
#: The coordinate of each letter: a to z have one each, all others share six.
AXES = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])
N_AXES = 32


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and where each begins and the last ends."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data and data.size else np.zeros(0, np.uint8), at - at[0]


def letter_counts(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each word has each letter; 127 stands for more."""
    n = len(at) - 1
    place = np.repeat(np.arange(n), np.diff(at)) * N_AXES + AXES[letters]
    return np.minimum(np.bincount(place, minlength=n * N_AXES), 127).astype(np.int8).reshape(n, N_AXES)


def _cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The coordinate that varies most and the last value of its lower half, or nothing if all points are equal."""
    spread = counts.var(axis=0)
    axis = int(spread.argmax())
    return (axis, int(np.floor(counts[:, axis].mean()))) if spread[axis] > 0 else None


class Cells:
    """The upper levels of the k-d trees: a cell for each word, and which cells can hold words near each other."""

    def __init__(self, kinds: np.ndarray, counts: np.ndarray, n_cells: dict[int, int]):
        self.cuts: list[tuple[int, int, int, int]] = []  # coordinate, value, next cut below or at the value, next cut above
        self.cells: list[tuple[int, int]] = []  # first cell and number of cells of a leaf
        self.roots: dict[int, int] = {}
        boxes: list[tuple[int, np.ndarray, np.ndarray]] = []
        for kind, wanted in sorted(n_cells.items()):
            everything = np.zeros(N_AXES, np.int16), np.full(N_AXES, 127, np.int16)
            self.roots[kind] = self._grow(counts[kinds == kind], wanted, kind, *everything, boxes)
        self.pairs = self._pairs(boxes)
        sides = [(a, p, 0) for p, (a, b) in enumerate(self.pairs)] + [(b, p, 1) for p, (a, b) in enumerate(self.pairs) if a != b]
        table = np.array(sorted(sides), dtype=np.int64).reshape(-1, 3)
        self.of_cell = np.searchsorted(table[:, 0], np.arange(len(boxes) + 1))
        self.pair, self.side = table[:, 1], table[:, 2]

    def _grow(self, counts, wanted, kind, low, high, boxes) -> int:
        """Number of the cut or, below zero, of the leaf for these points, which should become about ``wanted`` cells."""
        cut = _cut(counts) if wanted > 1 and len(counts) > 1 else None
        if cut is None:  # words that no cut parts are dealt out by hash
            self.cells.append((len(boxes), wanted))
            boxes.extend([(kind, low, high)] * wanted)
            return -len(self.cells)
        axis, value = cut
        below = counts[:, axis] <= value
        here = len(self.cuts)
        self.cuts.append((axis, value, 0, 0))
        share = max(1, round(wanted * below.mean()))
        top, bottom = high.copy(), low.copy()
        top[axis], bottom[axis] = value, value + 1
        left = self._grow(counts[below], share, kind, low, top, boxes)
        right = self._grow(counts[~below], max(1, wanted - share), kind, bottom, high, boxes)
        self.cuts[here] = (axis, value, left, right)
        return here

    @staticmethod
    def _pairs(boxes) -> list[tuple[int, int]]:
        kinds = np.array([b[0] for b in boxes])
        low, high = (np.array([b[i] for b in boxes]).reshape(len(boxes), N_AXES) for i in (1, 2))
        found = []
        for kind in np.unique(kinds):
            for other in (kind, kind + 1):
                a, b = np.flatnonzero(kinds == kind), np.flatnonzero(kinds == other)
                apart = np.zeros((len(a), len(b)), np.int16)
                for axis in range(N_AXES):
                    apart += np.maximum(np.maximum(low[a, axis][:, None] - high[b, axis], low[b, axis] - high[a, axis][:, None]), 0)
                i, j = np.nonzero(apart <= REACH)
                found += [(x, y) for x, y in zip(a[i].tolist(), b[j].tolist()) if kind != other or x <= y]
        return found

    def place(self, kinds: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The cell of each word."""
        at = np.array([self.roots[k] for k in kinds.tolist()], dtype=np.int64)
        cuts = np.array(self.cuts or [(0, 0, 0, 0)])
        while (moving := np.flatnonzero(at >= 0)).size:
            axis, value, left, right = cuts[at[moving]].T
            at[moving] = np.where(counts[moving, axis] <= value, left, right)
        first, parts = np.array(self.cells).T
        return first[-at - 1] + hashes % parts[-at - 1]


def in_range(held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers in ``held`` and ``asked`` of all points at most REACH apart, leaf by leaf of a k-d tree over ``held``."""
    ahead = [(np.arange(len(held)), np.arange(len(asked)))]
    while ahead:
        below, asking = ahead.pop()
        points = held[below]
        low, high = points.min(axis=0), points.max(axis=0)
        at = asked[asking]
        asking = asking[(np.maximum(low - at, 0) + np.maximum(at - high, 0)).sum(axis=1, dtype=np.int16) <= REACH]
        cut = _cut(points) if len(below) > LEAF and len(asking) else None
        if cut:
            lower = points[:, cut[0]] <= cut[1]
            ahead += [(below[lower], asking), (below[~lower], asking)]
            continue
        step = max(1, (1 << 18) // len(below))
        for i in range(0, len(asking), step):
            part = asking[i:i + step]
            far = np.zeros((len(part), len(below)), np.int16)
            for axis in np.flatnonzero((points.any(axis=0)) | asked[part].any(axis=0)):
                far += np.abs(asked[part, axis][:, None] - points[:, axis])
            one, other = np.nonzero(far <= REACH)
            yield below[other], part[one]


def one_edit(letters: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` (numbers) differ by exactly one inserted, deleted or replaced letter."""
    size = np.diff(at)
    out = (a != b) & (np.abs(size[a] - size[b]) <= 1)
    rows = np.flatnonzero(out)
    rows = rows[np.argsort(size[a[rows]], kind="stable")]  # words of like length side by side, so little is padded
    while len(rows):
        width = int(size[a[rows[0]]])
        step = max(1, (1 << 22) // (width + 1))
        part, rows = rows[:step], rows[step:]
        longest = int(size[a[part[-1]]])
        if longest > 2 * width + 16:  # far longer words wait for their own turn
            keep = size[a[part]] <= 2 * width + 16
            rows, part = np.concatenate([part[~keep], rows]), part[keep]
        x, y = a[part], b[part]
        both = np.minimum(size[x], size[y])
        i = np.arange(int(both.max()) + 1)
        inside = i < both[:, None]

        def same(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (inside & (letters[np.where(inside, first, 0)] == letters[np.where(inside, second, 0)])).argmin(axis=1)

        head = same(at[x][:, None] + i, at[y][:, None] + i)
        tail = same(at[x + 1][:, None] - 1 - i, at[y + 1][:, None] - 1 - i)
        out[part] = head + tail >= np.maximum(size[x], size[y]) - 1
    return out


def _near_words(table: pa.Table) -> pa.Table:
    """For the words of two cells: how many of the other cell are near, and the commonest of them."""
    table = table.combine_chunks().sort_by("word")
    words = table["word"].combine_chunks() if table["word"].num_chunks != 1 else table["word"].chunk(0)
    letters, at = _letters(words)
    counts, n = letter_counts(letters, at), table["n"].to_numpy()
    second = table["side"].to_numpy() == 1
    asked = np.flatnonzero(~second)
    held = np.flatnonzero(second) if second.any() or table["apart"][0].as_py() else asked
    found = [np.zeros((2, 0), np.int64)]
    for x, y in in_range(counts[held], counts[asked]) if len(held) and len(asked) else ():
        x, y = held[x], asked[y]
        near = one_edit(letters, at, x, y)
        found.append(np.stack([x[near], y[near]]))
    one, other = np.concatenate(found, axis=1)
    if held is not asked:  # within one cell every pair is found from both ends
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
    order = np.lexsort((other, -n[other], one))  # words are sorted, so the smaller number is the smaller word
    one, other = one[order], other[order]
    who, first, times = np.unique(one, return_index=True, return_counts=True)
    return pa.table({"word": words.take(pa.array(who)), "n_near": pa.array(times, pa.int64()),
                     "less": pa.array(-n[other[first]], pa.int64()), "best": words.take(pa.array(other[first]))},
                    schema=pa.schema([("word", pa.binary()), ("n_near", pa.int64()), ("less", pa.int64()), ("best", pa.binary())]))


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in ``text``, ASCII capitals folded, that are long and common enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).where(F.length("run") >= min_length)
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` of every word that has near ones in ``words`` (``word``, ``n``; distinct).

    ``best`` is the near word of the largest ``n``, on a tie the smallest in code-point order.
    """
    coded = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n", F.least(F.length("word"), F.lit(LONG)).alias("kind"))
    sizes = {r["kind"]: r["letters"] for r in coded.groupBy("kind").agg(F.sum(F.length("word")).alias("letters")).collect()}
    if not sizes:
        return words.sparkSession.createDataFrame([], "word string, n_near long, best string, best_n long")
    cell = max(CELL, sum(sizes.values()) // MAX_CELLS)
    n_cells = {kind: -(-letters // cell) for kind, letters in sizes.items()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = letter_counts(*_letters(batch["word"]))
            yield pa.RecordBatch.from_arrays([batch["kind"], pa.array([r.tobytes() for r in rows], pa.binary())], names=["kind", "counts"])

    crowded = coded.where(F.col("kind").isin([k for k, n in n_cells.items() if n > 1]))
    sample = crowded.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).mapInArrow(counted, "kind int, counts binary").collect()
    kinds = np.array([r["kind"] for r in sample], dtype=np.int64)
    cells = Cells(kinds, np.frombuffer(b"".join(r["counts"] for r in sample), np.int8).reshape(-1, N_AXES), n_cells)
    apart = np.array([a != b for a, b in cells.pairs])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word once for every pair of cells that its own is part of."""
        for batch in batches:
            place = cells.place(batch["kind"].to_numpy(), letter_counts(*_letters(batch["word"])), batch["hash"].to_numpy())
            begin, end = cells.of_cell[place], cells.of_cell[place + 1]
            row = np.repeat(np.arange(len(place)), end - begin)
            entry = np.arange(len(row)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
            pair = cells.pair[entry]
            for i in range(0, len(row), 50_000):
                part = slice(i, i + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[part], pa.int64()), pa.array(cells.side[entry[part]], pa.int64()), pa.array(apart[pair[part]]),
                     batch["word"].take(pa.array(row[part])), batch["n"].take(pa.array(row[part]))],
                    names=["pair", "side", "apart", "word", "n"])

    found = (coded.withColumn("hash", F.pmod(F.xxhash64("word"), F.lit(1 << 30)))
             .mapInArrow(dealt, "pair long, side long, apart boolean, word binary, n long")
             .groupBy("pair").applyInArrow(_near_words, "word binary, n_near long, less long, best binary"))
    best = F.min(F.struct("less", "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near"))
            .select(F.decode("word", "ISO-8859-1").alias("word"), "n_near", F.decode("near.best", "ISO-8859-1").alias("best"), (-F.col("near.less")).alias("best_n")))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word in the column ``text``.

    A word is a run of letters with at least ``min_length`` of them that occurs ``min_count``
    times or more. Its ``form`` is its commonest near word if that is at least ``times`` as
    common, else null; ``root`` is where the forms lead in the end, the word itself
    without a form. Null and empty texts have no words, repeated rows count
    again, and other columns are ignored.
    """
    words = count_words(docs, min_length, min_count).checkpoint()
    near = near_words(words)
    is_form = F.col("best_n") >= times * F.col("n")
    variants = (words.join(near, "word", "left")
                .select("word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                        F.when(is_form, F.col("best_n")).alias("form_n")).checkpoint())
    # Each round doubles the steps taken; forms grow more common by ``times`` with each, so few are needed.
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "next")
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
