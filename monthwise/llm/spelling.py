"""Grouping spelling variants: words that differ in a single letter.

All words form two tries, one read forward and one read backward. A node's
number follows from its parent's number and its letter, so every task gives
equal nodes equal numbers. A word without its letter ``i`` is the pair of the
node before that letter and the backward node after it; a word as it stands is, at
every position, the pair of nodes that meet there. Two words that share a pair
differ by one replaced letter, or by one inserted. Both words are compared once
more, so that equal numbers of different nodes do no harm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.common import numbered, stored

LETTERS = "a-zÀ-ÿ"
BATCH_ROWS = 1 << 16
HELD_WORDS = 1 << 17
NODE_FACTOR, NODE_MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5) -> DataFrame:
    """Rows ``word, n``: runs of Latin letters, A-Z in lower case, and how often each occurs."""
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [pa.array(found, pa.string()), pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(rows, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # ``bytes.lower`` knows A-Z only.
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
                found.update(pattern.findall(lowered.decode("utf-8", "surrogatepass")))
                # Spark adds up what comes in parts.
                if len(found) >= HELD_WORDS:
                    yield counted()
        yield counted()

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _nodes(letters: list[int]) -> np.ndarray:
    """Numbers of the trie nodes from the root along ``letters``."""
    path = accumulate(letters, lambda node, letter: (node * NODE_FACTOR + letter + 1) & NODE_MASK, initial=1)
    return np.fromiter(path, np.uint64, len(letters) + 1).view(np.int64)


def node_pairs(words: DataFrame) -> DataFrame:
    """Rows ``id, whole, head, tail`` for ``words`` (id, word).

    ``whole`` pairs meet between two letters, the others leave one letter out.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for number, word in zip(batch.column(0).to_pylist(), batch.column(1)):
                letters = list(map(ord, word.as_py()))
                heads, tails = _nodes(letters), _nodes(letters[::-1])[::-1]
                for whole, head, tail in ((True, heads, tails), (False, heads[:-1], tails[1:])):
                    rows.append((np.full(len(head), number), np.full(len(head), whole), head, tail))
                held += 2 * len(letters) + 1
                if held >= BATCH_ROWS:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows)],
                                          ["id", "whole", "head", "tail"])

    return words.select("id", "word").mapInArrow(pair, "id long, whole boolean, head long, tail long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``id, other`` of ``words`` (id, word, n) one letter apart, in both directions, with ``other_n``.

    A pair of nodes is shared by at most one word per letter of the alphabet and
    one without it, so no key of the join has many rows.
    """
    pairs = stored(node_pairs(words), "node_pairs")
    short = pairs.select(F.col("id").alias("other"), "whole", "head", "tail")
    found = (pairs.where("not whole").drop("whole").join(short, ["head", "tail"])
             .where("whole or id < other").select("id", "other").distinct())
    one, two = words.select("id", "word", "n"), words.toDF(*[f"other_{c}" for c in words.columns])
    close = (found.join(one, "id").join(two, F.col("other") == F.col("other_id"))
             .where(F.levenshtein("word", "other_word", 1) == 1))
    ends = F.array(F.struct("id", "other", F.col("other_n").alias("other_n")),
                   F.struct(F.col("other").alias("id"), F.col("id").alias("other"), F.col("n").alias("other_n")))
    return close.select(F.explode(ends).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (id, form) to the end: rows ``id, root``.

    Each round doubles the steps taken. A form is at least twice as frequent as its
    variant, so chains have no loops and are as long as the logarithm of the counts.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(ahead, "root", "left")
                       .select("id", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "forms")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5,
                      min_count: int = 3, ratio: float = 2) -> DataFrame:
    """The words of all texts, each with the more frequent word it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``min_letters`` letters and ``min_count`` occurrences. Rows ``word, form, root,
    n, n_near, form_n``: ``n`` counts occurrences and ``n_near`` the words one
    inserted, deleted or replaced letter away. ``form`` is the most frequent of
    these, at ties the first by code point, if it occurs at least ``ratio`` times
    as often (``ratio`` must exceed 1), else null. ``root`` is where the forms end,
    or the word itself.

    Null and empty texts hold no words, repeated rows count each time, and other
    columns are ignored. No texts give no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    counts = stored(count_words(docs, text_col, min_letters).where(F.col("n") >= min_count), "words")
    # Numbers follow the code points.
    words = stored(numbered(counts, ["word"], "id").select("id", "word", "n"), "numbered_words")
    near = near_words(words).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    rated = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * F.lit(ratio), F.col("best.other")).alias("form_id")), "rated")
    roots = last_forms(rated.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return (rated.join(roots.withColumnRenamed("root", "root_id"), "id", "left")
            .join(forms, "form_id", "left").join(ends, "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
