"""Operators on vectors, chats and pages. All rows are made up."""

import hashlib
import html
import random
import time

import numpy as np

from monthwise.llm import chat_format, page_text, vector_dedup


def test_vector_links_against_brute_force(spark):
    pick = np.random.default_rng(3)
    rows, unit = [], lambda v: v / np.linalg.norm(v)
    for i in range(500):
        base = unit(pick.normal(size=64))
        for j in range(3):
            other = unit(pick.normal(size=64))
            rows.append((len(rows), unit(base + pick.uniform(0.05, 0.5) * other).tolist(), i % 4, "x"))
    rows += [(9000 + i, rows[0][1], 0, "x") for i in range(30)]
    odd = [(9100, None, 0, "x"), (9101, [0.0] * 64, 0, "x"), (9102, [float("nan")] * 64, 0, "x"),
           (9103, rows[0][1], None, "x"), (9104, [1.0], 0, "x"), (9105, [], 0, "x"), (9106, [None] * 64, 0, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, node string")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(frame).collect()}
    vectors, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    close = (vectors @ vectors.T >= 0.93) & (label[:, None] == label)
    want = close.sum(axis=1) - 1
    found = np.array([got[r[0]]["n_links"] for r in rows])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert all(got[i]["component_id"] == 0 and not got[i]["kept"] for i in range(9000, 9030))
    assert all(got[i[0]]["n_links"] == 0 and got[i[0]]["kept"] for i in odd)
    assert vector_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_vectors_in_many_cells(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(1500, 64)) + 0.5
    # Near copies of half of the vectors, some at the very limit, and one large group of near copies.
    near = base[:750] + pick.uniform(0.05, 0.45, (750, 1)) * pick.normal(size=(750, 64)) * base[:750].std()
    group = base[0] + 0.1 * pick.normal(size=(600, 64))
    vectors = np.concatenate([base, near, group, group[:5], group[:5]])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int").repartition(5)
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(frame, cell_rows=60).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum() and (found == want).mean() >= 0.98
    assert all(got[i]["component_id"] == 0 for i in range(2250, len(vectors)))


def test_near_copies_do_not_become_pairs(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=64) + 0.1 * pick.normal(size=(1000, 64))
    frame = spark.createDataFrame([((i, i), "x", v.tolist()) for i, v in enumerate(vectors)],
                                  "node struct<hi:long,lo:long>, space string, vector array<double>")
    assert 1000 <= vector_dedup.find_links(frame, 0.93).count() <= 2000


def test_vectors_of_one_component(spark):
    rows = [(1, [2.0], 0), (2, [0.5], 0), (3, [-1.0], 0), (4, [7.0], 0), (5, [-3.0], 1), (6, [0.0], 0)]
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True),
                                                 (4, 2, 1, False), (5, 0, 5, True), (6, 0, 6, True)]


def test_chats_read_back_as_written(spark):
    texts = ["hello", "", None, "<|end|>", "<\\|x", "a<", "|b", "</s>[INST] ok [/INST]", "<|turn|>user<|text|>é\n"]
    pick = random.Random(1)
    rows = [(c, t, pick.choice(["user", "assistant", "system", "<|next|>", None]), pick.choice(texts))
            for c in range(40) for t in range(pick.randrange(1, 12))]
    frame = spark.createDataFrame(rows + [(None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(frame)
    got = {r["conv_id"]: r for r in out.withColumn("turns", chat_format.read_turns(out["formatted"])).collect()}
    for c in range(40):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert [tuple(t) for t in got[c]["turns"]] == own
        assert "".join(p["text"] for p in got[c]["pieces"]) == got[c]["formatted"]
        assert sum(p["loss"] for p in got[c]["pieces"]) == sum(r == "assistant" for r, _ in own)
        # Neighbouring turns of one role share a block.
        blocks = sum(i == 0 or own[i - 1][0] != r for i, (r, _) in enumerate(own))
        assert got[c]["formatted"].count(chat_format.TURN) == blocks
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]


def longest(a, b):
    sizes = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            sizes[i + 1][j + 1] = sizes[i][j] + 1 if x == y else max(sizes[i][j + 1], sizes[i + 1][j])
    return sizes[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(6)
    for _ in range(3000):
        a, b = ([pick.randrange(5) for _ in range(pick.randrange(12))] for _ in range(2))
        found = page_text.shared_lines(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found) and len(found) == longest(a, b)


def test_chat_digests(spark):
    pick, roles = random.Random(8), ["user", "assistant"]
    chats = {c: [(pick.choice(roles), pick.choice(["hi", "", "a<|b", "<\\\\|end|>é", "x\ny"]))
                 for _ in range(pick.randrange(1, 9))] for c in range(50)}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(frame).collect()}
    assert set(got) == set(chats)
    for c, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["loss_chars"] == len(learned)
        assert got[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert got[c]["turns_sha256"] == hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert chat_format.conversation_digests(frame.limit(0)).count() == 0


def test_pages_keep_only_the_article(spark):
    frame = "<div>Welcome to us</div>{}<div>Call us today</div>"
    plain = {i: f"Story {i} of the day &amp; more" for i in range(6)}
    rows = [(i, f"http://a.example/news/{i}", frame.format(f"<p>{text}</p>")) for i, text in plain.items()]
    marked = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav>"
              "<div class='ad'>Buy</div><script>var x='</p>';</script><article><header><h1>Title</h1></header>"
              "<p>One  <b>two</b>\nthree<p>four<br>five</article><section id='comments'><p>Me first</p></section>"
              "<form>Name</form><footer>&copy; us</footer>")
    rows += [(10, "http://b.example/x", marked), (11, "http://b.example/y", marked), (12, None, None),
             (13, "no url", ""), (14, "http://c.example", "just text"), (14, "http://c.example", "just text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = page_text.main_text(pages).collect()
    assert len(got) == len(rows)
    texts = {r["page_id"]: r["text"] for r in got}
    assert texts == {**{i: html.unescape(t) for i, t in plain.items()}, 10: "Title One two three four five",
                     11: "Title One two three four five", 12: "", 13: "", 14: "just text"}
    assert page_text.main_text(pages.where("page_id < 0")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    frame = "<div>Welcome to us</div><p>{}</p><p>More of {}</p><div>Call us today</div>"
    urls = {"a": ["a", "a?from=mail", "a?from=feed", "a"], "b": ["b"], "c": ["c", "c?again"]}
    rows = [(f"{story}{i}", f"http://a.example/{url}", frame.format(story, story))
            for story, found in urls.items() for i, url in enumerate(found)]
    rows += [("a-print", "http://a.example/a?print", "<p>a</p><p>More of a</p>"),
             ("x1", "http://b.example/x", "<p>Alone</p>"), ("x2", "http://b.example/x?2", "<p>Alone</p>")]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got == {i: "Alone" if i[0] == "x" else f"{i[0]} More of {i[0]}" for i, *_ in rows}


def test_elements_end_and_names_count_as_in_browsers():
    def text(html_text):
        return " ".join(line for line, _, frame in page_text.page_lines(html_text) if not frame)

    cases = {
        '<article><p class="notice">Note<p>Story text<p>More</article>': "Story text More",
        '<article><h2 id="related-work">Related work</h2><p>One</article>': "Related work One",
        '<h2 id="search-and-rescue">Search</h2><p>Two': "Search Two",
        '<div id="banner-history">All about banners</div>': "All about banners",
        '<div class="site-footer">Us</div><div class="cookie_banner">Yes?</div><div class="big ad-box">Buy</div>x': "x",
        '<ul><li class="ad">Buy<li>Item<ul><li>Inner</ul><li>Last</ul>': "Item Inner Last",
        '<form id="all"><nav>Menu</nav><article><p>Story</p><form>Name</form></article>Send</form>': "Story",
        '<table><tr><td class="menu">Menu<td>Cell<tr><td>Next</table>': "Cell Next",
        '<div class="comments"><article>Me first</article></div><p>End': "End",
        '<p>a<b>b<p>c</b>d': "ab cd",
    }
    assert {page: text(page) for page in cases} == cases


def test_shared_lines_take_linear_time(spark):
    def pages(lines):
        shared = "".join(f"<div>Line {i}</div>" for i in range(lines))
        rows = [(i, f"http://a.example/{i}", f"{shared}<p>Story {i}</p>") for i in range(8)]
        return spark.createDataFrame(rows, "page_id long, url string, html string")

    times = {}
    for lines in (10, 500, 2000):
        start = time.monotonic()
        got = page_text.main_text(pages(lines)).collect()
        times[lines] = time.monotonic() - start
        assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i}" for i in range(8)}
    assert times[2000] < 6 * times[500]
