"""Languages of whole texts and of the spans within them.

A word's script leaves the languages written in it. Each of them scores the
word by its letter triples, and Viterbi decoding with a penalty for switching
labels all words of a text, so single odd words do not break a span.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.viterbi import best_labels

UNKNOWN = "und"
# Unicode ranges of scripts: name, first and last code point.
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF),
    ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)
BUCKETS = 1 << 16
CHUNK_CHARS = 1 << 20
OUT_OF_SCRIPT = -1000.0


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter, 0 if it is none; the number of its script."""
    lower, script = np.zeros(0x110000, dtype=np.uint32), np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    names = list(dict.fromkeys(name for name, _, _ in SCRIPTS))
    for name, first, last in SCRIPTS:
        script[first:last + 1] = names.index(name) + 1
    return lower, script


@dataclass
class Words:
    """The words (runs of letters) of a few texts, one after another."""

    triples: np.ndarray  # per letter, the bucket of it and its neighbours
    first: np.ndarray  # per word, its first letter's place in ``triples``
    begin: np.ndarray  # per word, in the text
    end: np.ndarray
    script: np.ndarray
    text: np.ndarray  # per word, the number of its text


def split_words(texts: list[str]) -> Words:
    lower, script = _letters()
    encoded = [text.encode("utf-32-le", "surrogatepass") for text in texts]
    gap = b"\0\0\0\0"
    points = np.frombuffer(gap + gap.join(encoded) + gap, dtype="<u4")
    starts = np.cumsum([1, *(len(e) // 4 + 1 for e in encoded)])
    low = lower[points]
    at = np.flatnonzero(low)
    mix = low[at - 1] * np.uint32(0x9E3779B1) ^ low[at] * np.uint32(0x85EBCA77) ^ low[at + 1] * np.uint32(
        0xC2B2AE3D)
    first = np.flatnonzero(low[at - 1] == 0)
    begin, end = at[first], at[np.append(first[1:], len(at))[:len(first)] - 1] + 1
    text = np.searchsorted(starts, begin, side="right") - 1
    return Words((mix ^ mix >> np.uint32(15)) >> np.uint32(1) & np.uint32(BUCKETS - 1), first,
                 begin - starts[text], end - starts[text], script[points[begin]], text)


@dataclass
class LanguageModel:
    """``triples[bucket, language]``: log share; ``scripts[script, language]``: whether it is used."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    def labels(self, words: Words) -> np.ndarray:
        """A language number per word."""
        if not len(words.first):
            return np.zeros(0, dtype=np.int16)
        scores = np.add.reduceat(self.triples[words.triples], words.first, axis=0).astype(np.float64)
        allowed = self.scripts[words.script]
        scores[~allowed & allowed.any(axis=1)[:, None]] += OUT_OF_SCRIPT
        starts = np.flatnonzero(np.diff(words.text, prepend=-1))
        lengths = np.diff(np.append(starts, len(scores)))
        # A text keeps one label for certain if no stretch of it gains half a
        # switch by any other label; only the rest need decoding.
        main = np.add.reduceat(scores, starts, axis=0).argmax(axis=1)
        labels = np.repeat(main, lengths).astype(np.int16)
        gain = scores - scores[np.arange(len(scores)), labels][:, None]
        total = np.cumsum(gain, axis=0)
        step = (np.abs(total).max() + 1) * 2
        total -= np.repeat(np.arange(len(starts)), lengths)[:, None] * step
        before = total - gain
        stretch = (total - np.minimum.accumulate(before, axis=0)).max(axis=1)
        open_texts = np.maximum.reduceat(stretch, starts) > self.switch_penalty / 2
        if open_texts.any():
            moves = np.full((len(self.languages),) * 2, -self.switch_penalty)
            np.fill_diagonal(moves, 0.0)
            some = np.repeat(open_texts, lengths)
            own = lengths[open_texts]
            labels[some] = best_labels(scores[some], np.cumsum(own) - own, own, moves)
        return labels


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in turn, so many at a time that memory stays bounded: first place, texts."""
    first, held, chars = 0, [], 0
    for at, text in enumerate(column):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= CHUNK_CHARS:
            yield first, held
            first, held, chars = at + 1, [], 0
    if held:
        yield first, held


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", texts_per_language: int = 5000,
          switch_penalty: float = 15.0) -> LanguageModel:
    """Learn triples and scripts of each language.

    Uses about ``texts_per_language`` whole texts of each, picked by a hash of
    the id. Rows without a text or language teach nothing.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    sizes = rows.groupBy("lang").count().select(
        "lang", (F.lit(float(texts_per_language << 30)) / F.col("count")).alias("most"))
    sample = rows.join(F.broadcast(sizes), "lang").where("draw < most").select("lang", "text")
    n_scripts = len({name for name, _, _ in SCRIPTS}) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, texts in _chunks(batch.column(1)):
                for lang in set(langs[first:first + len(texts)]):
                    own = [t for t, x in zip(texts, langs[first:], strict=False) if x == lang]
                    found = split_words(own)
                    got = np.bincount(found.triples, minlength=BUCKETS + n_scripts)
                    got[BUCKETS:] = np.bincount(found.script, minlength=n_scripts)
                    sums[lang] = sums.get(lang, 0) + got
        for lang, got in sums.items():
            at = np.flatnonzero(got)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(got[at])], ["lang", "at", "n"])

    # At most a row per language and bucket.
    found = (sample.mapInArrow(count, "lang string, at long, n long")
             .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + n_scripts, len(languages)))
    counts[found["at"], [languages.index(x) for x in found["lang"]]] = found["n"]
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         scripts > 0.01 * scripts.sum(axis=0), switch_penalty)


RESULT = ("struct<lang_pred:string,score:double,"
          "spans:array<struct<begin:bigint,end:bigint,lang:string>>>")


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``spans`` per text.

    ``lang_pred`` is the language with the most letters and ``score`` its share
    of them. ``spans`` are code points of the text from the first to after the
    last letter of neighbouring words of one language. A null text or one
    without a letter is ``und`` with score 0 and no span.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.arrow_udf(RESULT)
    def of_texts(texts: pa.Array) -> pa.Array:
        main, share, sizes, parts = [], [], [], []
        for _, own in _chunks(texts):
            found = split_words(own)
            labels = model.labels(found) if model.languages else np.zeros(len(found.first), np.int16)
            letters = np.zeros((len(own), len(languages)))
            np.add.at(letters, (found.text, labels), np.diff(np.append(found.first, len(found.triples))))
            total = letters.sum(axis=1)
            main.append(np.where(total > 0, letters.argmax(axis=1), len(languages) - 1))
            share.append(letters.max(axis=1) / np.maximum(total, 1))
            new = np.flatnonzero((np.diff(found.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            last = np.append(new[1:], len(labels))[:len(new)] - 1
            parts.append((found.begin[new], found.end[last], labels[new]))
            sizes.append(np.bincount(found.text[new], minlength=len(own)))
        if not main:
            return pa.array([], type=pa.struct([
                ("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([
                    ("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))]))
        begin, end, label = map(np.concatenate, zip(*parts, strict=True))
        spans = pa.StructArray.from_arrays(
            [pa.array(begin.astype(np.int64)), pa.array(end.astype(np.int64)),
             pa.array(languages[label], type=pa.string())], ["begin", "end", "lang"])
        ends = np.cumsum(np.append(0, np.concatenate(sizes)), dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(languages[np.concatenate(main)], type=pa.string()),
             pa.array(np.concatenate(share)), pa.ListArray.from_arrays(pa.array(ends), spans)],
            ["lang_pred", "score", "spans"])

    return of_texts(text)


def with_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """``docs`` whose main language is known and holds at least ``min_score`` of the letters."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       identify(F.col(text_col), model).alias("_found"))
    return rows.where((F.col("_found.lang_pred") != UNKNOWN)
                      & (F.col("_found.score") >= min_score)).select("_row.*")
