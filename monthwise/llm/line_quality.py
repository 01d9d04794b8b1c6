"""Which documents are mostly content, judged line by line.

A linear-chain conditional random field marks every line as content or
boilerplate from what the line looks like and from its neighbours' marks.
Documents whose words lie mostly in content lines stay, unless a few plain
counts already speak against them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.viterbi import best_labels

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
FEATURES = 10
BATCH_LINES = 1 << 18


@dataclass
class Counts:
    """Plain counts of one text and, per line that holds a word, its features and words."""

    totals: tuple[int, int, int, int, int]
    lines: np.ndarray
    words: list[int]


def repeated_words(words: list[bytes]) -> int:
    """Words within runs of three that occur twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    found, total, until = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if found[run] > 1:
            total += at + 3 - max(at, until)
            until = at + 3
    return total


def line_features(line: str, words: list[str], repeated: bool) -> tuple[float, ...]:
    chars = len(line)
    letters = sum(map(len, words))
    symbols = sum(map(line.count, SYMBOLS))
    capitals = sum(map(str.isupper, words)) / len(words)
    loud = line.count("!") / len(words)
    distinct = len(set(words)) / len(words)
    signs = sum(len(w) == 1 and not w.isalnum() for w in words) / len(words)
    return (1.0, signs, min(len(words), 50) / 50, letters / len(words) / 10, 10 * symbols / chars, capitals,
            min(loud, 1.0), distinct, float(repeated), float(words[-1][-1] in ".!?"))


def count(text: str | None) -> Counts:
    text = text or ""
    lines, sizes, seen, repeats = [], [], set(), 0
    for line in text.split("\n"):
        # Bytes split at the six ASCII white-space characters only, unlike strings.
        words = [w.decode("utf-8", "surrogatepass") for w in line.encode("utf-8", "surrogatepass").split()]
        if words:
            again = line in seen
            seen.add(line)
            repeats += again
            lines.append(line_features(line, words, again))
            sizes.append(len(words))
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    return Counts((sum(sizes), chars, sum(map(text.count, SYMBOLS)), repeats,
                   repeated_words(text.encode("utf-8", "surrogatepass").split())),
                  np.array(lines).reshape(-1, FEATURES), sizes)


@dataclass
class LineModel:
    """Score of a line being content, and of neighbours with equal marks."""

    weights: np.ndarray
    bond: float

    def content(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each line is content; ``lengths`` are lines per text."""
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ self.weights
        full = lengths[lengths > 0]
        moves = np.array([[self.bond, 0.0], [0.0, self.bond]])
        return best_labels(scores, np.cumsum(full) - full, full, moves).astype(bool)


def _fit(features: np.ndarray, content: np.ndarray, penalty: float = 1e-5, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with steps halved until they help."""
    def loss(weights: np.ndarray) -> float:
        scores = features @ weights
        return np.mean(np.logaddexp(0, scores) - content * scores) + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    best = loss(weights)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -500, 500)))
        slope = features.T @ (content - p) / len(features) - penalty * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features / len(features)
        step = np.linalg.solve(bend + penalty * np.eye(len(weights)), slope)
        while (new := loss(weights + step)) > best and np.abs(step).max() > 1e-6:
            step /= 2
        if new > best - 1e-9:
            break
        weights, best = weights + step, new
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_col: str = "doc_id",
          text_col: str = "text", quality_col: str = "quality") -> LineModel:
    """Fit the field on about ``sample`` labelled documents, picked by a hash of the id.

    Only documents are labelled. Their lines first take that label; lines of bad
    documents that still look like content are then marked as content. The
    field is fitted by pseudo-likelihood: each line given its features and its
    neighbours' marks. Without labels of both kinds, every line is content.
    """
    rows = labels.where(F.col(id_col).isNotNull() & F.col(quality_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(quality_col).alias("good"),
        F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    most = (sample << 30) / max(rows.count(), 1)
    some = rows.where(F.col("draw") < most).groupBy("id").agg(F.max("good").alias("good"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(some), "id").select("good", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count(text.as_py()).lines.ravel() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(found, type=pa.list_(pa.float64()))],
                ["good", "lines"])

    got = [(r["good"], np.array(r["lines"]).reshape(-1, FEATURES)) for r in
           texts.mapInArrow(features, "good int, lines array<double>").collect() if r["lines"]]
    if len({good for good, _ in got}) < 2:
        return LineModel(np.eye(FEATURES)[0], 0.0)
    lines = np.concatenate([x for _, x in got])
    good = np.concatenate([np.full(len(x), bool(g)) for g, x in got])
    content = good | (lines @ _fit(lines, good) > 0)
    mark = np.where(content, 1.0, -1.0)
    new = np.zeros(len(lines) + 1, dtype=bool)
    new[np.cumsum([0, *(len(x) for _, x in got)])] = True
    around = np.where(new[:-1], 0, np.roll(mark, 1)) + np.where(new[1:], 0, np.roll(mark, -1))
    # A neighbour of equal mark adds the bond to that mark's side: half of the difference each.
    *weights, bond = _fit(np.column_stack([lines, around]), content)
    return LineModel(np.array(weights), float(bond))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(text: Column, model: LineModel) -> Column:
    """Per text a struct of the five counts, ``content`` (a mark for each line that
    holds a word) and ``content_share`` (of the words; 0 without a word)."""
    kind = pa.struct([*((c, pa.int64()) for c in COUNTS), ("content", pa.list_(pa.bool_())),
                      ("content_share", pa.float64())])

    def marked(found: list[Counts]) -> pa.Array:
        lengths = np.array([len(c.words) for c in found])
        marks = model.content(np.concatenate([c.lines for c in found]), lengths)
        words = np.array([n for c in found for n in c.words])
        text = np.repeat(np.arange(len(found)), lengths)
        share = (np.bincount(text, weights=words * marks, minlength=len(found))
                 / np.maximum(np.bincount(text, weights=words, minlength=len(found)), 1))
        ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
        totals = np.array([c.totals for c in found], dtype=np.int64).T
        return pa.StructArray.from_arrays(
            [*map(pa.array, totals), pa.ListArray.from_arrays(ends, pa.array(marks)), pa.array(share)],
            fields=list(kind))

    @F.arrow_udf("struct<" + "".join(f"{c}:bigint," for c in COUNTS)
                 + "content:array<boolean>,content_share:double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        done, found, lines = [], [], 0
        for text in texts:
            found.append(count(text.as_py()))
            lines += len(found[-1].words)
            if lines >= BATCH_LINES:
                done.append(marked(found))
                found, lines = [], 0
        if found:
            done.append(marked(found))
        return pa.concat_arrays(done) if done else pa.array([], type=kind)

    return of_texts(text)


def rate_documents(docs: DataFrame, model: LineModel, min_share: float = 0.5,
                   min_words: int = 50, max_repeated: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Counts and verdict per row: id, the counts, ``base_failed, content, content_share, kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of
    them in repeated runs of three. ``kept``: not failed, and at least
    ``min_share`` of the words in content lines. A null or empty text has no
    word and fails. Repeated rows are rated alike.
    """
    rows = docs.select(F.col(id_col), judge(F.col(text_col), model).alias("_found")).select(id_col, "_found.*")
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_share") >= min_share))
