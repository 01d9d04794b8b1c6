"""Finding and collapsing stretches of text that repeat themselves word for word.

A run is a stretch in which words one period apart are identical, three periods
long or more. Small periods are found by comparing each word with the one so
many words on. For all others a few positions are selected at scales of 4, 8, 16
... words: a position counts if a fragment of that many words there has the least
hash nearby, so equal surroundings select equal positions (a string
synchronising set). Highly periodic fragments are left out, as smaller scales
have found their runs. Every longer run still holds a selected position and the
same one a period on. So the distance from a selected position to the next in equal
context proposes a period, which is then followed word by word both ways.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 3
# Periods up to this are compared directly; the scale of 4 words covers those from 10 on.
SMALL_PERIODS = 9
FIRST_SCALE = 4
BATCH_WORDS = 1 << 20
NEVER = np.uint64(2**64 - 1)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring fragments from theirs."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all fragments of twice the ``length``."""
    return _join(hashes[:-length], hashes[length:])


def _selected(hashes: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising positions of one scale, from the hashes of its fragments."""
    ranks = hashes.copy()
    for (start, end), period in runs.items():
        if MIN_PERIODS * period <= scale <= end - start:
            ranks[start:end - scale + 1] = NEVER
    least, width = ranks, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NEVER) & ((least == ranks[:-scale]) | (least == ranks[scale:])))


def _proposals(positions: np.ndarray, context: np.ndarray, longest: int) -> list[tuple[int, int]]:
    """Periods with a place each: distances to the next selected position in equal context."""
    positions = positions[positions < len(context)]
    keys = context[positions]
    order = np.argsort(keys, kind="stable")
    positions, keys = positions[order], keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    starts, periods = positions[same], positions[same + 1] - positions[same]
    wanted = (periods > SMALL_PERIODS) & (periods <= longest)
    return sorted(zip(periods[wanted].tolist(), starts[wanted].tolist()))


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``at`` with this period."""
    end, step = at, 64
    while True:
        later = words[end + period:end + period + step]
        differ = np.flatnonzero(words[end:end + len(later)] != later)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(later), 2 * step
    start, step = at, 64
    while start:
        low = max(start - step, 0)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + period


def find_runs(texts: list[np.ndarray], min_length: int = 24) -> list[list[tuple[int, int, int]]]:
    """Runs ``(start, length, period)`` of each text, given as numbers for its words (0 and up).

    All texts are searched as one sequence, the longest first, so that at every
    scale those long enough are its beginning.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # A number of its own after each text ends every run.
    words = np.concatenate([part for place, i in enumerate(order) for part in (texts[i], [-1 - place])]
                           or [[]]).astype(np.int64)
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    ends = np.cumsum(lengths + 1)
    # By start and end; the smallest period comes first and stays.
    runs: dict[tuple[int, int], int] = {}

    for period in range(1, SMALL_PERIODS + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period])])
        for i in np.flatnonzero(np.diff(breaks) > (MIN_PERIODS - 1) * period):
            runs.setdefault((int(breaks[i]) + 1, int(breaks[i + 1]) + period), period)

    hashes, scale = _join(words.view(np.uint64), np.uint64(1)), 1
    while True:
        # Periods of a scale begin at 2.5 times its length.
        size = int(ends[np.searchsorted(-lengths, -7 * scale, side="right") - 1]) if len(
            lengths) and lengths[0] >= 7 * scale else 0
        if not size:
            break
        hashes = hashes[:size - scale + 1]
        twice = _doubled(hashes, scale)
        if scale >= FIRST_SCALE:
            positions = _selected(hashes, scale, runs)
            four = _doubled(twice, 2 * scale)
            six = _join(four[:-2 * scale], twice[4 * scale:])
            for context, longest in ((four, 4 * scale), (six, 6 * scale)):
                last = (0, 0)
                for period, start in _proposals(positions, context, longest):
                    if (period, start) < last:
                        continue
                    begin, end = _extent(words, start, period)
                    last = (period, end - period)
                    if end - begin >= MIN_PERIODS * period:
                        runs.setdefault((begin, end), period)
        hashes, scale = twice, 2 * scale

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    firsts = [0, *ends.tolist()]
    for (start, end), period in runs.items():
        if end - start >= min_length:
            place = bisect_right(firsts, start) - 1
            found[order[place]].append((start - firsts[place], end - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)] if runs else words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = 24) -> DataFrame:
    """Each text's periodic runs, and the text with only the first period of each.

    Rows ``id_col, runs, collapsed``, one per row of ``docs``. ``runs`` holds
    ``start`` (a word's number from 0), ``length`` and smallest ``period`` in words, by start,
    then period, of all stretches with at least three periods and ``min_length``
    words that cannot be extended. ``collapsed`` joins the words that stay by one
    space. Words are parted by ASCII white space. Null, empty and blank texts have
    no runs and collapse to an empty text. Repeated rows and rows without an id
    are treated like any other; other columns are ignored.

    Texts are searched in groups of about a million words; a longer one is searched whole.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, texts, sequences, held, first = defaultdict(count().__next__), [], [], 0, 0
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                texts.append(words)
                sequences.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                held += len(words)
                if held >= BATCH_WORDS or row == len(batch) - 1:
                    runs = find_runs(sequences, min_length)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0)[first:row + 1],
                        pa.array([[dict(zip(("start", "length", "period"), run)) for run in own]
                                  for own in runs], RUNS),
                        pa.array(map(_collapsed, texts, runs), pa.string())], [id_col, "runs", "collapsed"])
                    numbers, texts, sequences, held, first = defaultdict(count().__next__), [], [], 0, row + 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        collapse, f"`{id_col}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: how many periodic runs it has, the one with most periods, and digests of all.

    Digests of the runs and of the collapsed text let two versions of a corpus be
    compared without moving the texts. Without a run, the columns of the one with
    most periods are null.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # Runs come by start, then period, so the first of equals stays.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return (collapse_runs(docs, id_col, text_col)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select(id_col, "n_runs", "most.*",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
