"""Log probabilities of texts under a log-bilinear neural model.

The model predicts each token from the token before. Words that occur often
enough have a context and a target vector of their own, so their number grows with the
corpus; all other words share those of the words that end in the same byte, and split
their probability by their counts.

Vectors are trained in numpy by noise-contrastive estimation. The most frequent
words and the shared endings, the anchors, are trained together on the counts of
their pairs. The vectors of a word then follow from how often each anchor stands
before and after it, whatever other words there are, so Spark tasks train them side by
side. Products of all context with all target vectors give the exact normalisers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.common import stored, words

# The token after the last word; no word is empty.
END = b""
ENDINGS = 256
ANCHOR_WORDS = 512
ANCHORS = ANCHOR_WORDS + ENDINGS
# A word with fewer tokens shares its vectors, unless it is an anchor.
OWN_VECTOR = 100
SMOOTHING = 0.1
DIMS = 32
# Pairs drawn by single shares for each real pair.
NOISE = 10.0
# Words and pairs handled at once in a task.
ROWS = 512
PAIRS = 1 << 22


def tokens(text: str | None) -> list[bytes]:
    return [*words(text), END]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each token occurs: rows ``word`` (binary), ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), type=pa.binary()), pa.array(found.values(), type=pa.int64())],
                ["word", "n"])

    return (docs.select(text_col).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """What the tasks know of the training tokens.

    ``place`` numbers the end and the frequent words, the most frequent first;
    ``counts`` has theirs. The first ``own`` have vectors of their own. Per last byte
    of all other words: ``shared`` their tokens, ``unseen`` the probability of a new word.
    """

    place: dict[bytes, int]
    counts: np.ndarray
    own: int
    shared: np.ndarray
    unseen: np.ndarray
    total: int
    distinct: int

    def classes(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per token its number among the frequent words, or -1, and whose vectors it has."""
        number = np.fromiter(map(self.place.get, found, [-1] * len(found)), dtype=np.int64, count=len(found))
        kind = number.copy()
        for at in np.flatnonzero((number < 0) | (number >= self.own)).tolist():
            kind[at] = self.own + found[at][-1]
        return number, kind

    def anchors(self) -> np.ndarray:
        """The anchor of each word with vectors of its own, then of each ending."""
        words = [i if i < ANCHOR_WORDS else ANCHOR_WORDS + word[-1]
                 for word, i in self.place.items() if i < self.own]
        return np.array([*words, *range(ANCHOR_WORDS, ANCHORS)])

    def shares(self) -> np.ndarray:
        """The share of tokens of each word with vectors of its own, then of each ending."""
        numbers = np.append(self.counts[:self.own], self.shared) + 0.01
        return numbers / numbers.sum()

    def base(self) -> float:
        """Denominator of the smoothed share of a token."""
        return self.total + SMOOTHING * (self.distinct + 1)


def _last_byte(word: Column) -> Column:
    return F.conv(F.hex(F.substring(word, -1, 1)), 16, 10).cast("int")


def vocabulary(counts: DataFrame, frequent: int) -> Vocabulary:
    """Gather up to ``frequent`` of the most frequent words and sums over all others."""
    # Words are counted by the size of their count first, so that no more than
    # those to keep ever reach the driver.
    size = F.floor(32 * F.log2("n"))
    sizes = sorted(((r["size"], r["words"]) for r in counts.groupBy(size.alias("size"))
                    .agg(F.count("*").alias("words")).collect()), reverse=True)
    kept, least = 0, float("inf")
    for step, number in sizes:
        if kept + number > frequent:
            break
        kept, least = kept + number, step
    top = counts.where((size >= F.lit(least)) | (F.length("word") == 0)).toArrow()
    top = dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True))
    # The end of a text has no last byte and always needs a class of its own.
    found = [END, *sorted(top.keys() - {END}, key=lambda w: (-top[w], w))]
    numbers = np.array([top.get(w, 0) for w in found], dtype=np.int64)
    sums = counts.groupBy(_last_byte(F.col("word")).alias("last")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words"),
        F.count(F.when(F.col("n") == 1, 1)).alias("once")).collect()
    shared, once = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in sums:
        if row["last"] is not None:
            shared[row["last"]], once[row["last"]] = row["n"], row["once"]
    own = max(min(ANCHOR_WORDS, len(found)), 1 + np.count_nonzero(numbers[1:] >= OWN_VECTOR))
    for word, n in zip(found[:own], numbers, strict=False):
        if word:
            shared[word[-1]] -= n
            once[word[-1]] -= n == 1
    return Vocabulary({w: i for i, w in enumerate(found)}, numbers, int(own), shared,
                      np.where(shared > 0, (once + 0.5) / (shared + 1), 1.0),
                      sum(r["n"] for r in sums), sum(r["words"] for r in sums))


def pair_counts(docs: DataFrame, known: Vocabulary, text_col: str = "text") -> DataFrame:
    """How often the anchors stand beside each word: rows ``row, beside`` (anchor, n).

    With ``size`` words and endings, a ``row`` below ``size`` counts the anchors after a
    word, the next ``size`` rows those before it, and the last ones the anchors after
    each anchor. Texts begin after an end. No row lists more than all anchors.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, known.anchors()))

    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs // ANCHORS), pa.array((pairs % ANCHORS).astype(np.int32)), pa.array(n)],
            ["row", "anchor", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, anchors = shared.value
        size, parts, held = len(anchors), [], 0
        for batch in batches:
            for text in batch.column(0):
                _, kind = found.classes([END, *tokens(text.as_py())])
                anchor = anchors[kind]
                parts += [kind[:-1] * ANCHORS + anchor[1:], (size + kind[1:]) * ANCHORS + anchor[:-1],
                          (2 * size + anchor[:-1]) * ANCHORS + anchor[1:]]
                held += 3 * len(kind)
                if held >= PAIRS:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    # The tasks have summed their pairs, so rows meet in one shuffle by word.
    return stored(docs.select(text_col).mapInArrow(count, "row long, anchor int, n long")
                  .repartition("row").groupBy("row", "anchor").agg(F.sum("n").alias("n"))
                  .groupBy("row").agg(F.collect_list(F.struct("anchor", "n")).alias("beside")), "pair_counts")


def dense(beside: pa.ListArray) -> np.ndarray:
    """Counts per row (first axis) and anchor."""
    found = np.zeros((len(beside), ANCHORS))
    pairs = beside.flatten()
    at = np.repeat(np.arange(len(beside)), beside.value_lengths().to_numpy())
    found[at, pairs.field("anchor").to_numpy()] = pairs.field("n").to_numpy()
    return found


def _belief(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_anchors(pairs: np.ndarray, rounds: int = 300, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Context and target vectors of the anchors, from how often each (column) follows each (row).

    Real pairs are told from ``NOISE`` times as many whose second anchor is drawn
    by its overall share. The expected gradient over all draws is used, so no
    draw is made. The last number of a target vector is its bias, that of a
    context vector is one.
    """
    random = np.random.default_rng(seed)
    share = (pairs.sum(axis=0) + 0.01) / (pairs.sum() + 0.01 * len(pairs))
    real = pairs / max(pairs.sum(), 1.0)
    false = NOISE * real.sum(axis=1, keepdims=True) * share
    weights = [*(random.normal(0, 0.1, (len(pairs), DIMS)) for _ in range(2)), np.zeros(len(pairs))]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1):
        context, target, bias = weights
        belief = _belief(context @ target.T + bias - np.log(NOISE))
        slope = real * (1 - belief) - false * belief
        # Adam's steps, ending small.
        rate = 0.05 * (1 - step / (rounds + 1))
        for i, g in enumerate((slope @ target, slope.T @ context, slope.sum(axis=0))):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            weights[i] = weights[i] + rate * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-9)
    context, target, bias = weights
    return np.column_stack([context, np.ones(len(pairs))]), np.column_stack([target, bias])


def fit_words(counts: np.ndarray, share: np.ndarray, anchors: np.ndarray, fixed: np.ndarray,
              penalty: float = 2.0, rounds: int = 12) -> np.ndarray:
    """A vector for each row of ``counts``, the anchors beside a word.

    The estimation is that of :func:`fit_anchors` with the vectors of the anchors held,
    which leaves one small convex problem per word; Newton's method solves them all
    at once. ``fixed`` is added to the product with each anchor. ``penalty`` draws
    the vectors of rarer words to zero, where only single shares count.
    """
    false = NOISE * counts.sum(axis=1, keepdims=True) * share
    dims = anchors.shape[1]
    # Second derivatives are symmetric, and only steer the steps: half of them will do, in single precision.
    upper, lower = np.triu_indices(dims)
    squares = (anchors[:, upper] * anchors[:, lower]).astype(np.float32)
    found, bend = np.zeros((len(counts), dims)), np.zeros((len(counts), dims, dims))
    for _ in range(rounds):
        belief = _belief(found @ anchors.T + fixed - np.log(NOISE))
        slope = (counts * (1 - belief) - false * belief) @ anchors - penalty * found
        bend[:, upper, lower] = ((counts + false) * belief * (1 - belief)).astype(np.float32) @ squares
        bend[:, lower, upper] = bend[:, upper, lower]
        step = np.linalg.solve(bend + penalty * np.eye(dims), slope[:, :, None])[:, :, 0]
        # Far from the solution a full step can overshoot.
        longest = np.linalg.norm(step, axis=1, keepdims=True)
        found += step / np.maximum(longest, 1.0)
        if longest.max(initial=0.0) < 1e-2:
            break
    return found


@dataclass
class Vectors:
    """Context and target vectors, and what makes each context's probabilities add up to one."""

    context: np.ndarray
    target: np.ndarray
    normaliser: np.ndarray

    def log_probability(self, kind: np.ndarray) -> float:
        """Natural log probability of all tokens of a text but the first."""
        total = 0.0
        for at in range(0, len(kind) - 1, 1 << 16):
            part = kind[at:at + (1 << 16) + 1]
            before, after = part[:-1], part[1:]
            total += (np.einsum("ij,ij->i", self.context[before], self.target[after]).sum(dtype=np.float64)
                      - self.normaliser[before].sum())
        return total


def train(pairs: DataFrame, known: Vocabulary) -> Vectors:
    """Vectors of all words that have their own, and of the endings.

    ``pairs`` comes from :func:`pair_counts`. The driver and each task hold two vectors
    a word: 53 MB for 200,000 words.
    """
    spark = pairs.sparkSession
    share = known.shares()
    size = len(share)
    top = pairs.where(F.col("row") >= 2 * size).toArrow().combine_chunks()
    follow = np.zeros((ANCHORS, ANCHORS))
    if top.num_rows:
        follow[top["row"].to_numpy() - 2 * size] = dense(top["beside"].combine_chunks())
    before, after = fit_anchors(follow)
    shares = [(follow.sum(axis=axis) + 0.01) / (follow.sum() + 0.01 * ANCHORS) for axis in (0, 1)]
    # Per side: shares of the anchors, their vectors, what is added to each product.
    sides = spark.sparkContext.broadcast([(shares[0], after[:, :-1], after[:, -1]), (shares[1], before, 0.0)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                rows = part.column("row").to_numpy()
                for side, given in enumerate(sides.value):
                    own = np.flatnonzero(rows // size == side)
                    found = fit_words(dense(part.column("beside").take(pa.array(own))), *given)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[own]), pa.array([v.astype(np.float32).tobytes() for v in found],
                                                       type=pa.binary())], ["row", "vector"])

    fitted = pairs.where(F.col("row") < 2 * size).mapInArrow(fit, "row long, vector binary").toArrow()
    context, target = (np.zeros((size, DIMS + 1), dtype=np.float32) for _ in range(2))
    context[:, -1] = 1
    for row, vector in zip(fitted["row"].to_pylist(), fitted["vector"].to_pylist(), strict=True):
        if row < size:
            context[row, :-1] = np.frombuffer(vector, dtype=np.float32)
        else:
            target[row - size] = np.frombuffer(vector, dtype=np.float32)
    # A share is part of the bias from here on.
    target[:, -1] += np.log(share)
    both = spark.sparkContext.broadcast((context, target))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, target = both.value
        for batch in batches:
            for start in batch.column(0).to_pylist():
                # Few rows at a time: each has a score for every word.
                for at in range(start, min(start + ROWS, size), 32):
                    scores = context[at:min(at + 32, start + ROWS)] @ target.T
                    most = scores.max(axis=1, keepdims=True)
                    sums = np.exp(scores - most).sum(axis=1, dtype=np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(at, at + len(sums))), pa.array(most[:, 0] + np.log(sums))],
                        ["row", "normaliser"])

    blocks = spark.range(0, size, ROWS, numPartitions=-(-size // ROWS))
    rows = blocks.mapInArrow(normalise, "row long, normaliser double").toArrow()
    normaliser = np.zeros(size)
    normaliser[rows["row"].to_numpy()] = rows["normaliser"].to_numpy()
    return Vectors(context, target, normaliser)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent: int = 200_000) -> DataFrame:
    """Log10 probabilities of all texts: one row per row of ``docs``.

    ``id_col, n_tokens, n_known, train_tokens, base_score, score``. The rows where
    ``training`` holds teach the counts and the model. ``base_score`` takes tokens
    singly by their smoothed share, ``score`` is the model's. Both give a probability to
    meeting a new word, not to its letters. A null or blank text is an end token alone. The tasks hold the ``frequent`` most frequent
    words; the counts of all others are joined, so all counts are exact.
    Without a training row nothing is known, and scores come from smoothing.
    """
    spark = docs.sparkSession
    taught = docs.where(training)
    counts = stored(word_counts(taught, text_col), "word_counts")
    known = vocabulary(counts, frequent)
    vectors = train(pair_counts(taught, known, text_col), known)
    with np.errstate(divide="ignore", invalid="ignore"):
        among = np.log10((1 - known.unseen) / known.shared)
    numbers = np.append(known.counts, 0)
    base = np.log10((numbers + SMOOTHING) / known.base())
    model = spark.sparkContext.broadcast((known, vectors, among, base, np.log10(np.maximum(numbers, 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vectors, among, base, logs = model.value
        for batch in batches:
            rows, rare = [], []
            for text in batch.column(1):
                found = [END, *tokens(text.as_py())]
                number, kind = known.classes(found)
                total = vectors.log_probability(kind) / math.log(10)
                number, kind = number[1:], kind[1:]
                own = number[number >= 0]
                mixed = number >= known.own
                total += (logs[number[mixed]] + among[kind[mixed] - known.own]).sum()
                rows.append((len(number), np.count_nonzero(known.counts[own]), base[own].sum(), total))
                rare.append([found[at + 1] for at in np.flatnonzero(number < 0).tolist()])
            n, had, plain, total = np.array(rows, dtype=np.float64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(had.astype(np.int64)),
                 pa.array(plain), pa.array(total), pa.array(rare, type=pa.list_(pa.binary()))],
                ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(id_col, text_col).mapInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "text_scores")

    endings = spark.createDataFrame(
        [(i, float(a) if np.isfinite(a) else 0.0, float(math.log10(u)))
         for i, (a, u) in enumerate(zip(among, known.unseen, strict=True))],
        "last int, among double, unseen double")
    some = rows.select("row", F.explode("rare").alias("word"))
    n = F.coalesce("n", F.lit(0))
    rare = (some.join(counts, "word", "left").withColumn("last", _last_byte(F.col("word")))
            .join(F.broadcast(endings), "last").groupBy("row").agg(
                F.count("n").alias("more_known"),
                F.sum(F.log10((n + SMOOTHING) / known.base())).alias("more_base"),
                F.sum(F.when(n > 0, F.log10(n) + F.col("among")).otherwise(F.col("unseen"))).alias("more")))

    def both(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", both("n_known", "more_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        both("base_score", "more_base"), both("score", "more"))
