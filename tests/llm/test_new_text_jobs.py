"""Shards, spelling variants and periodic runs against brute force. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import periodic_runs, queries, sharding, spelling
from monthwise.sources.tables import read_table

DOCS = "doc_id long, text string, id long, word string, shard string"
ODD = [(None, None), (7, ""), (7, ""), (8, " \n\t"), (9, "é" * 5000), (None, "a b"), (10, "\x1c  x")]


def docs(spark, rows):
    """Documents with more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 5, "x", "y") for i, t in rows], DOCS)


# --- shards -----------------------------------------------------------------

@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shards_follow_prefix_sums(spark, shards):
    pick = random.Random(shards)
    rows = [(i, "x" * pick.randrange(400)) for i in range(1000)]
    pick.shuffle(rows)
    frame = docs(spark, rows).repartition(5)
    got = sharding.shard_rows(frame, shards, F.length("text"), ["doc_id"]).collect()
    total, before, want, slots = sum(len(t) for _, t in rows), 0, {}, Counter()
    for i, text in sorted(rows):
        shard = min(int((2 * before + len(text)) * shards // (2 * total)), shards - 1)
        want[i] = (shard, slots[shard], text)
        slots[shard] += 1
        before += len(text)
    assert {r["doc_id"]: (r["shard"], r["slot"], r["text"]) for r in got} == want


def test_shards_of_odd_rows(spark):
    got = sharding.shard_rows(docs(spark, ODD), 3, F.octet_length("text"), ["doc_id"])
    assert got.columns == ["doc_id", "text", "id", "word", "shard", "slot"]
    rows = got.collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(ODD)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    empty = docs(spark, [(1, None), (2, ""), (2, "")])
    assert {r["shard"] for r in sharding.shard_rows(empty, 3, F.octet_length("text"), ["doc_id"]).collect()} == {0}
    assert sharding.shard_rows(empty.limit(0), 3, F.octet_length("text"), ["doc_id"]).count() == 0


def test_written_shards_hold_all_texts_in_equal_parts(spark, tiny_dir, tmp_path):
    table = read_table(spark, tiny_dir, "documents")
    sharding.write_shards(table, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("doc_id", "text").exceptAll(table.select("doc_id", "text")).count() == 0
    sizes = [r[1] for r in back.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect()]
    longest = table.agg(F.max(F.octet_length("text"))).first()[0]
    assert back.count() == table.count() and len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * longest


def test_document_shards_are_even(spark, small_dir):
    rows = queries.sharded_documents(spark, small_dir).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(40))
    assert (abs(sizes - rows["size"].sum() / 40) <= rows["size"].max()).all()
    assert (rows.sort_values("doc_id")["shard"].diff().dropna() >= 0).all()


# --- spelling ---------------------------------------------------------------

def variants(texts, min_count=3):
    """The same rows from all pairs of words."""
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 5)
    n = {w: c for w, c in n.items() if c >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    close = {a: sorted((-n[b], b) for b in n if near(a, b)) for a in n}
    form = {a: next((b for less, b in found[:1] if -less >= 2 * n[a]), None) for a, found in close.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, str(form[w]), root(w), n[w], len(close[w]), n.get(form[w])) for w in n)


def test_variants_match_all_pairs(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("abéÀ") for _ in range(pick.randint(4, 8))) for _ in range(60)]
    words += [w[:i] + pick.choice(["", "b", "xé"]) + w[i + 1:] for w in words for i in (1, 3)]
    words += ["a" * k for k in range(5, 20)] + ["Straße", "STRAßE", "straÿe", "strae", "ÉCOLE", "école"]
    pick.shuffle(words)
    weights = [1.05 ** i for i in range(len(words))]
    texts = [pick.choice([" ", "-", "1", "İ"]).join(pick.choices(words, weights, k=400))
             for _ in range(40)]
    rows = list(enumerate(texts)) + ODD + [(99, "tttttt " * 3 + "r" * 500 + " " + "r" * 501)] * 3
    got = spelling.spelling_variants(docs(spark, rows)).collect()
    want = variants([t for _, t in rows])
    assert sorted((r["word"], str(r["form"]), r["root"], r["n"], r["n_near"], r["form_n"]) for r in got) == want
    assert sum(w[1] != "None" for w in want) > 20


def test_variants_of_no_words(spark):
    assert spelling.spelling_variants(docs(spark, [(1, None), (2, "a b")])).count() == 0
    assert spelling.spelling_variants(docs(spark, ODD).limit(0)).count() == 0


# --- periodic runs ----------------------------------------------------------

def plain_runs(words):
    """All runs by comparing each word with the one a period on, for every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_text(pick):
    parts, letters = [], pick.choice([1, 2, 3, 40])
    for _ in range(pick.randrange(6)):
        unit = [f"w{pick.randrange(letters)}" for _ in range(pick.choice([1, 5, 11, 30, 80]))]
        parts += (unit * 6)[:pick.randrange(6 * len(unit))] + [f"w{pick.randrange(letters)}"]
    return parts


def test_runs_match_all_periods():
    pick = random.Random(2)
    for _ in range(150):
        texts = [repetitive_text(pick) for _ in range(pick.randrange(5))]
        numbers = [np.array([int(w[1:]) for w in t], dtype=np.int64) for t in texts]
        assert [sorted(r) for r in periodic_runs.find_runs(numbers)] == [plain_runs(t) for t in texts]


def test_run_digests(spark, monkeypatch):
    # Small groups, so that texts of one batch are searched in several.
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 500)
    pick = random.Random(6)
    rows = [(i, pick.choice([" ", "\n\x0b "]).join(repetitive_text(pick))) for i in range(80)] + ODD
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((str(i), len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()))
    got = periodic_runs.run_digests(docs(spark, rows)).collect()
    assert sorted(str((str(r[0]), *r[1:])) for r in got) == sorted(map(str, want))
    assert periodic_runs.run_digests(docs(spark, ODD).limit(0)).count() == 0
