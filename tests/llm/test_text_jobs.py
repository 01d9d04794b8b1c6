"""Operators on texts, against brute force and on odd rows. All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from monthwise.llm import (fingerprint_dedup, language_id, language_model, line_dedup, line_quality,
                           packing, queries, source_mix)
from monthwise.llm.common import linked_groups, words
from monthwise.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, _row string, node long"


def docs(spark, rows):
    """Documents with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, "x", 5) for i, t, lang, s in rows], DOCS)


def sentence(seed, n=60):
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(10 ** 6)}" for i in range(n))


ODD = [(7001, None, None, None), (7002, "", "en", "a"), (7003, " \n\t", None, "a"), (None, "one two", "en", None),
       (7004, "same text here", "en", "a"), (7004, "same text here", "en", "a"), (7005, "x" * 200_000, None, "b"),
       (7006, "\x00 <|end|> é", "fr", "b")]


def test_linked_groups_match_union_find(spark):
    pick = random.Random(1)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["root"] for r in
           linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in links)}


def plain_fingerprint(text):
    found = words(text)
    runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_not_gathered_to_be_compared(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("print"))
    links = fingerprint_dedup.close_fingerprints(prints)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_copies_match_all_pairs(spark):
    base = sentence(1, 300).split()
    rows = [(i, " ".join([*base[:i], "other", *base[i + 1:]]), "en", "a") for i in range(40)]
    rows += [(100 + i, sentence(i + 7, 5), "en", "a") for i in range(40)] + ODD
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
             for g in group}
    want = sorted((str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    frame = docs(spark, rows)
    got = fingerprint_dedup.near_duplicates(frame).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in got) == want
    kept = fingerprint_dedup.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    assert ids == sorted({i for i in least.values() if i is not None})


def test_one_row_stays_of_each_group_of_near_copies(spark):
    a, b, c = (sentence(i, 80) for i in (1, 2, 3))
    rows = [(1, a, "en", "a"), (1, b, "en", "a"), (2, a, "en", "a"), (None, b, "en", "a"), (None, c, "en", "a"),
            (None, c, "en", "a")]
    kept = fingerprint_dedup.without_near_duplicates(docs(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted([("1", a), ("1", b), ("None", c)])


def test_anchors_meet_every_close_pair(spark):
    pick = random.Random(3)
    pairs = []
    for _ in range(400):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), pick.randrange(1, 4)):
            b ^= 1 << bit
        pairs.append(tuple(sorted(x - (x >> 63 << 64) for x in (a, b))))
    prints = spark.createDataFrame([(x,) for p in pairs for x in p], "print long").distinct()
    got = {(r["a"], r["b"]) for r in fingerprint_dedup.close_fingerprints(prints).collect()}
    assert got == set(pairs)


def plain_lines(rows, least=50):
    """Cut every line run with enough words that occurred before."""
    seen, out = set(), {}
    for key, text in rows:
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if words(x)]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i] for i in full[a:b + 1])
                if sum(len(words(x)) for x in run) >= least:
                    if run in seen:
                        gone.update(range(a, b + 1))
                    seen.add(run)
        # Blank lines between deleted ones go too.
        cut = {full[i] for i in gone} | {x for i in gone if i + 1 in gone for x in range(full[i], full[i + 1])}
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in cut)
    return out


def test_repeated_line_runs_match_brute_force(spark):
    pick = random.Random(5)
    pool = [sentence(i, pick.choice([3, 12, 30, 55])) for i in range(12)] + ["", "  "]
    rows = [(i, "\n".join(pick.choice(pool) for _ in range(pick.randrange(1, 14))), "en", "a") for i in range(60)]
    rows += [(90, "\n".join(["again and again"] * 80), "en", "a")]
    frame = docs(spark, rows)
    got = line_dedup.without_repeated_runs(frame)
    assert got.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_lines([r[:2] for r in rows])


def test_line_runs_keep_odd_rows(spark):
    got = line_dedup.without_repeated_runs(docs(spark, ODD)).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got) == sorted((str(i), str(t)) for i, t, *_ in ODD)


def test_mix_reaches_targets_within_caps(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randrange(0, 60), "en", pick.choice("aaaaaabbc")) for i in range(900)]
    rows += [(1000 + i, "w w", "en", None) for i in range(3)] + ODD
    taken, _ = source_mix.plan_mix(docs(spark, rows))
    got = taken.collect()
    assert len(got) == len(rows)
    size, mix, target = Counter(), Counter(), {}
    for r in got:
        size[r["source"]] += r["size"]
        mix[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 3
    assert math.isclose(sum(target.values()), sum(size.values()))
    free = [s for s in target if target[s] < 3 * size[s] - 1e-6]
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(target, key=lambda s: (s is None, s or "")))}
    levels = {round(target[s] / weight[s], 6) for s in free}
    assert len(levels) <= 1 and all(target[s] <= weight[s] * max(levels) + 1e-6 for s in target)
    assert all(abs(mix[s] - target[s]) <= 2 for s in target)
    again, _ = source_mix.plan_mix(docs(spark, rows))
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))
    mixed = source_mix.mix_sources(docs(spark, rows))
    assert mixed.columns == docs(spark, []).columns
    assert mixed.count() == sum(r["times"] for r in got)


def test_packing_loses_no_token(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, sentence(i, 3 + i * 7), "en", "a") for i in range(80)] + [r for r in ODD if r[0] not in (None, 7004)]
    rows += [(8000, "a" + " " * 1_000_000 + "b", "en", "a"), (8001, "a <|endoftext|> b<|endoftext|>", "en", "a")]
    got = packing.place_pieces(packing.token_pieces(docs(spark, rows), rank_file, 256), 256).collect()
    texts, packs = {}, {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert len(texts.setdefault(r["doc_id"], [])) == r["start"]
        texts[r["doc_id"]] += r["ids"]
        packs.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
    assert texts == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    for pieces in packs.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(map(len, texts.values())) > 0.9 * 256 * len(packs)


def test_packing_of_no_and_repeated_rows(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.place_pieces(packing.token_pieces(docs(spark, []), rank_file)).count() == 0
    rows = [(None, None, "en", "a"), (None, "", "en", "a"), (4, "one two", "en", "a"), (4, "one two", "en", "a")]
    got = packing.place_pieces(packing.token_pieces(docs(spark, rows), rank_file)).collect()
    assert sorted((str(r["doc_id"]), r["length"], r["offset"]) for r in got) == [
        ("4", 3, 0), ("4", 3, 3), ("None", 1, 6), ("None", 1, 7)]


def test_short_pieces_fill_their_packs():
    patterns = packing.pack_histogram({100: 1001, 3: 50}, 2048)
    assert sum(n for n, _ in patterns) == 51


def test_packed_sequences_hold_their_tokens(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_dir, "documents").collect()}
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for packed in (queries.packed_sequences(spark, small_dir),
                   corpus_pipeline.packed_sequences(spark, read_table(spark, small_dir, "documents"), small_dir)):
        found = {}
        for r in packed.orderBy("doc_id", "start").collect():
            found.setdefault(r["doc_id"], []).extend(r["ids"])
        assert found == {i: [*plain.encode(text, add_special_tokens=False).ids, packing.END_ID] for i, text in texts.items()}


def test_patterns_use_up_the_histogram():
    pick = random.Random(4)
    counts = {pick.randrange(1, 2049): pick.randrange(1, 10 ** 6) for _ in range(500)}
    used = Counter()
    for number, pattern in packing.pack_histogram(counts, 2048):
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += number
    assert used == counts


# Made-up words of two Latin alphabets and one Cyrillic.
SYLLABLES = {"aa": ["ka", "to", "mi", "ne"], "bb": ["sch", "ung", "ber", "ö"], "cc": ["да", "не", "ко"]}


def prose(lang, seed, n):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_texts_and_spans(spark):
    rows = [(i, prose(lang, i, 30), lang, "a") for i in range(60) for lang in SYLLABLES]
    model = language_id.train(docs(spark, rows))
    a, b = prose("aa", 99, 40), prose("bb", 99, 25)
    tests = [(1, a + " " + b, None, ""), (2, None, None, ""), (3, "12 !?", None, ""), (4, prose("cc", 77, 9), None, ""),
             (5, a + " be " + a, None, ""), (6, "", None, "")]
    frame = docs(spark, tests)
    got = {r["doc_id"]: r["f"] for r in
           frame.select("doc_id", language_id.identify(frame["text"], model).alias("f")).collect()}
    assert {i: r["lang_pred"] for i, r in got.items()} == {1: "aa", 2: "und", 3: "und", 4: "cc", 5: "aa", 6: "und"}
    assert [tuple(s) for s in got[1]["spans"]] == [(0, len(a), "aa"), (len(a) + 1, len(a) + 1 + len(b), "bb")]
    assert len(got[5]["spans"]) == 1 and got[2]["spans"] == [] and got[3]["score"] == 0
    kept = language_id.with_language(frame, model)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 5}


def test_best_labels_match_all_paths():
    import itertools

    import numpy as np

    from monthwise.llm.viterbi import best_labels
    random_ = np.random.default_rng(0)
    for _ in range(50):
        lengths = random_.integers(1, 6, 5)
        starts = np.cumsum(lengths) - lengths
        scores, moves = random_.normal(size=(lengths.sum(), 3)), random_.normal(size=(3, 3))
        got = best_labels(scores, starts, lengths, moves)
        for start, n in zip(starts, lengths):
            best = max(itertools.product(range(3), repeat=int(n)), key=lambda p: sum(
                scores[start + i, x] for i, x in enumerate(p)) + sum(moves[x, y] for x, y in itertools.pairwise(p)))
            assert tuple(got[start:start + n]) == best


def test_quality_counts_and_verdict(spark):
    good = [(i, prose("aa", i, 30) + ".\n" + prose("aa", i + 1000, 40) + ".", None, "") for i in range(60)]
    bad = [(100 + i, " *** ".join(prose("aa", i, 60).upper().split()), None, "") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + bad] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = line_quality.train(docs(spark, good + bad), labels)
    repeated = (500, "a b c d\n" * 20, None, "")
    got = {str(r["doc_id"]): r for r in line_quality.rate_documents(
        docs(spark, [*good, *bad, repeated, *ODD]), model).collect()}
    assert all(got[str(i)]["kept"] for i, *_ in good) and not any(got[str(i)]["kept"] for i, *_ in bad)
    r = got["500"]
    assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (80, 80, 19, 80, True)
    assert got["7001"]["n_words"] == 0 and got["7001"]["base_failed"] and got["7005"]["word_chars"] == 200_000
    assert got["7006"]["n_symbols"] == 4
    assert line_quality.rate_documents(docs(spark, []), model).count() == 0


def test_quality_words_end_at_ascii_space_only():
    found = line_quality.count("one two.\n\u00a0\n\u3000 \na\x1cb c")
    assert found.words == [2, 1, 1, 2] and found.totals[0] == 6
    assert found.lines[:, -1].tolist() == [1, 0, 0, 0]


def test_text_scores_match_plain_counts(spark):
    rows = [(i, prose("aa" if i % 2 else "bb", i, 40), None, "") for i in range(200)]
    rows += [r for r in ODD if r[0] not in (None, 7004)]
    frame = docs(spark, rows)
    # So few frequent words that most counts come from the join.
    got = {r["doc_id"]: r for r in language_model.score_texts(frame, frame["doc_id"] % 5 != 0, frequent=20).collect()}
    counts = Counter(t for i, text, *_ in rows if i % 5 for t in language_model.tokens(text))
    total = sum(counts.values())
    model = plain = 0.0
    for i, text, *_ in rows:
        found = language_model.tokens(text)
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        assert got[i]["base_score"] == pytest.approx(want)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(found), sum(t in counts for t in found))
        if i % 5 == 0:
            model, plain = model + got[i]["score"], plain + want
    assert model > plain
    untaught = language_model.score_texts(frame, frame["doc_id"] < 0).collect()
    assert len(untaught) == len(rows) and all(r["n_known"] == 0 and r["score"] < 0 for r in untaught)


def test_anchor_vectors_give_the_shares_of_pairs():
    import numpy as np
    pairs = np.random.default_rng(1).poisson(3, (40, 40)).astype(float)
    before, after = language_model.fit_anchors(pairs)
    follow = np.exp(before @ after.T) * pairs.sum(axis=0) / pairs.sum()
    follow /= follow.sum(axis=1, keepdims=True)
    assert np.abs(follow - pairs / pairs.sum(axis=1, keepdims=True)).mean() < 0.02


def test_word_vectors_give_the_shares_beside_a_word():
    import numpy as np
    random = np.random.default_rng(2)
    anchors, share = random.normal(0, 1, (60, 5)), np.full(60, 1 / 60)
    true = random.normal(0, 0.3, (4, 5))
    odds = np.exp(true @ anchors.T)
    found = language_model.fit_words(1e6 * odds * share, share, anchors, 0.0)
    assert found.shape == true.shape and np.isfinite(found).all()
    # Directions are found whatever the sum of the shares.
    assert all(np.corrcoef(a, b)[0, 1] > 0.9 for a, b in zip(found @ anchors.T, true @ anchors.T, strict=True))
    assert not language_model.fit_words(np.zeros((1, 60)), share, anchors, 0.0).any()


def test_own_vectors_grow_with_the_words_and_probabilities_add_up(spark):
    import numpy as np
    frame = docs(spark, [(i, " ".join(f"w{(i * 7 + j * j) % 900}" for j in range(900)), None, "")
                         for i in range(150)])
    known = language_model.vocabulary(language_model.word_counts(frame), 10_000)
    assert known.own > language_model.ANCHOR_WORDS
    model = language_model.train(language_model.pair_counts(frame, known), known)
    sums = np.exp(model.context @ model.target.T - model.normaliser[:, None]).sum(axis=1)
    assert len(sums) == known.own + language_model.ENDINGS
    assert np.allclose(sums, 1, atol=1e-3)
    kind = np.array([0, 5, 3, 600])
    steps = [model.context[a] @ model.target[b] - model.normaliser[a] for a, b in zip(kind, kind[1:])]
    assert model.log_probability(kind) == pytest.approx(sum(steps), rel=1e-4)


@pytest.mark.parametrize("job", [
    lambda d: fingerprint_dedup.without_near_duplicates(d), lambda d: line_dedup.without_repeated_runs(d),
    lambda d: source_mix.mix_sources(d), lambda d: language_id.with_language(d, language_id.train(d)),
    lambda d: language_model.score_texts(d, d["doc_id"] > 0)], ids=["copies", "lines", "mix", "language", "score"])
def test_empty_table(spark, job):
    assert job(docs(spark, [])).count() == 0


def test_word_pattern_splits_at_ascii_space_only():
    from monthwise.llm.common import WORD_PATTERN
    text = "a b c d\x0be\x1cf\x85"
    assert [w.encode() for w in re.findall(WORD_PATTERN, text)] == words(text)
