"""The main text of web pages, found by comparing each page with its neighbour.

Pages of a host that lie next to each other by URL path share their frame:
menus, headers, notices, footers. The lines around the article are aligned
with those of the nearest page of other content by longest common
subsequence, and shared lines go. What differs from page to page and still is no article, such as
adverts or comments, is then told by its element's name or class.
"""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import numbered, row_key, stored

# Elements that never hold text to read.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea"}
# Elements of what surrounds an article.
FRAME = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select"}
# Names of such parts in classes, ids and roles, and words that may stand beside them there. Names
# with any other word, such as the id "related-work" of a heading, say nothing.
FRAME_WORDS = {"nav", "navbar", "navigation", "menu", "header", "footer", "sidebar", "aside", "complementary",
               "notice", "notices", "cookie", "cookies", "consent", "banner", "ad", "ads", "advert", "adverts",
               "advertisement", "advertisements", "promo", "sponsored", "form", "search", "share", "social",
               "comment", "comments", "breadcrumb", "breadcrumbs", "related", "newsletter", "subscribe", "popup"}
BESIDE_WORDS = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container",
                "content", "global", "icons", "inner", "item", "items", "left", "links", "list", "main", "mobile",
                "page", "panel", "post", "posts", "primary", "reader", "readers", "right", "secondary", "section",
                "site", "slot", "sticky", "text", "thread", "top", "unit", "user", "users", "widget", "wrapper"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
# How many pages to either side may serve for comparison.
REACH = 3
# Pages compared in one go.
BLOCK = 1000
# Elements that end an open one without an end tag: those ended, and those that shield them.
PARAGRAPH_ENDS = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset",
                  "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
                  "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS = {**dict.fromkeys(PARAGRAPH_ENDS, ({"p"}, {"button", "caption", "object", "table", "td", "th"})),
        "li": ({"li"}, {"menu", "ol", "ul"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def names_frame(attrs: list[tuple[str, str | None]], article: bool) -> bool:
    """Whether a class, id or role says that an element surrounds the article."""
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for given in (value or "").lower().split():
                words = set(given.replace("_", "-").split("-"))
                # An article's own header holds its title.
                if article:
                    words.discard("header")
                if words & FRAME_WORDS and words <= FRAME_WORDS | BESIDE_WORDS:
                    return True
    return False


class Lines(HTMLParser):
    """Splits a page into its blocks of text.

    ``found`` holds per block its text, whether it lies in the article, and
    whether its elements mark it as frame.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, bool]] = []
        # Element, silent, in article, in frame, in a form only.
        self.open: list[tuple[str, bool, bool, bool, bool]] = []
        self.held: list[str] = []

    def state(self) -> tuple[bool, bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            _, article, frame, form = self.state()
            self.found.append((text, article and not frame and not form, frame or form))
        self.held.clear()

    def end_implied(self, tag: str) -> None:
        """Close what an element ends by starting, as paragraphs and list items may lack an end tag."""
        ended, shields = ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ended:
                del self.open[at:]
                return
            if self.open[at][0] in shields:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.end_implied(tag)
        if tag in VOID:
            return
        silent, article, frame, form = self.state()
        named = tag in FRAME and not (tag == "header" and article)
        marked = tag not in ("html", "body", *ARTICLE) and names_frame(attrs, article)
        if (named or marked) and not frame:
            self.end_block()
        # Some pages are one large form; an article in it is none.
        form = tag == "form" or form and tag not in ARTICLE
        self.open.append((tag, silent or tag in SILENT, article or tag in ARTICLE, frame or named or marked, form))

    def handle_endtag(self, tag: str) -> None:
        places = [at for at, (name, *_) in enumerate(self.open) if name == tag]
        if tag not in INLINE or places and self.open[places[-1]][3]:
            self.end_block()
        # An element left open inside ends with this one, but a stray end tag
        # of an inline element does not end the blocks around it.
        if places and (tag not in INLINE or all(name in INLINE for name, *_ in self.open[places[-1]:])):
            del self.open[places[-1]:]

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.held.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Bits of one number stand for the lines of ``other``, so a line of ``own``
    costs a few operations on whole numbers.
    """
    where: dict[int, int] = {}
    for at, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    row, rows = full, []
    for line in own:
        rows.append(row)
        hit = row & where.get(line, 0)
        row = (row + hit | row & ~hit) & full
    # A cleared bit j of a row: the subsequence grows with line j of ``other``.
    found, until = [], len(other)
    for at in range(len(own) - 1, -1, -1):
        below = (1 << until) - 1
        after, before = ~row & below, ~rows[at] & below
        if after.bit_count() > before.bit_count():
            until = (where[own[at]] & below).bit_length() - 1
            found.append(at)
        row = rows[at]
    return found[::-1]


def pattern(path: str, lines: list[int], content: set[int], sides: list[dict]) -> dict | None:
    """The page among ``sides`` to compare with: the one whose path agrees the longest,
    then the one that shares the most lines.

    A page that holds all of this one's content, or nothing else, may be another
    version of it, such as one to print, and would take the article away. It
    serves only if all pages around hold all of the content, which then is frame.
    """
    def nearness(side: dict) -> tuple:
        return (len(os.path.commonprefix([path, side["path"]])), len(set(lines) & set(side["frame"])), side["path"])

    others = [x for x in sides if not content <= set(x["content"]) and not content >= set(x["content"])]
    if not others and len(sides) > 1 and all(content <= set(x["content"]) for x in sides):
        others = sides
    return max(others, key=nearness, default=None)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col, url_col, text``.

    Blocks of text are joined by one space, in page order. Character references
    are decoded; white space within a block is one space. Lines within an
    ``article`` or ``main`` element stay even if the neighbour has them too, as
    when an article is published twice. A null or empty page has an empty text; a
    null URL is a host of its own. Rows alike in all three columns share one
    result each. A page is compared with the best of the three pages to either side
    by path; pages of equal content count as one there, that with the first path. No pages give no rows.
    """
    line = "array<struct<text:string,article:boolean,frame:boolean>>"
    kind = pa.list_(pa.struct([("text", pa.string()), ("article", pa.bool_()), ("frame", pa.bool_())]))

    @F.arrow_udf(line)
    def split(pages: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("text", "article", "frame"), x, strict=True)) for x in page_lines(p.as_py())]
                         for p in pages], type=kind)

    parsed = stored(pages.select(
        F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"),
        row_key(F.col(id_col), F.col(url_col), F.col(html_col)).alias("key"),
        split(html_col).alias("lines")), "page_lines")

    def hashes(keep) -> Column:
        return F.transform(F.filter("lines", keep), lambda x: F.xxhash64(x["text"]))

    url = F.coalesce("page.url", F.lit(""))
    frames = parsed.select(
        "key.*", F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z]+:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[a-zA-Z]+:)?//[^/?#]*)?([^#]*)", 1).alias("path"),
        hashes(lambda x: ~x["article"]).alias("frame"),
        F.filter(F.transform("lines", lambda x, at: F.when(~x["article"], at)), lambda at: at.isNotNull())
        .alias("places"),
        F.array_sort(F.array_distinct(hashes(lambda x: ~x["frame"]))).alias("content"),
    ).withColumn("copy", F.xxhash64("content"))
    # Copies share one place, so the pages next to it have other content.
    groups = frames.groupBy("host", "copy").agg(
        F.min(F.struct("path", "hi", "lo", "frame", "content")).alias("first")).select("host", "copy", "first.*")
    placed = stored(numbered(groups, ["host", "path", "hi", "lo"], "place"), "page_frames")
    # Neighbours meet in blocks of places; pages near a border are in both blocks.
    blocks = F.array_distinct(F.array(*(F.floor((F.col("place") + step) / BLOCK) for step in (-REACH, REACH))))
    page = F.struct("host", "place", "path", "frame", "content")
    around = Window.partitionBy("block").orderBy("place").rowsBetween(-REACH, REACH)

    @F.arrow_udf("array<long>")
    def nearest(pages: pa.Array, sides: pa.Array) -> pa.Array:
        found = []
        for own, others in zip(pages, sides, strict=True):
            own, others = own.as_py(), others.as_py()
            others = [x for x in others if x["host"] == own["host"] and x["place"] != own["place"]]
            near = pattern(own["path"], own["frame"], set(own["content"]), others)
            found.append(near["frame"] if near else None)
        return pa.array(found, type=pa.list_(pa.int64()))

    patterns = (placed.withColumn("block", F.explode(blocks))
                .select("host", "copy", "place", "block", page.alias("page"), F.collect_list(page).over(around).alias("sides"))
                .where(F.floor(F.col("place") / BLOCK) == F.col("block"))
                .select("host", "copy", nearest("page", "sides").alias("near")).where("near is not null"))
    both = (frames.where(F.size("places") > 0).dropDuplicates(["hi", "lo"])
            .select("hi", "lo", "host", "copy", "frame", "places").join(patterns, ["host", "copy"]))

    @F.arrow_udf("array<int>")
    def shared(frame: pa.Array, places: pa.Array, near: pa.Array) -> pa.Array:
        found = []
        for own, at, other in zip(frame, places, near, strict=True):
            at = at.as_py()
            found.append([at[i] for i in shared_lines(own.as_py(), other.as_py())])
        return pa.array(found, type=pa.list_(pa.int32()))

    cuts = stored(both.select("hi", "lo", shared("frame", "places", "near").alias("shared"))
                  .where(F.size("shared") > 0), "page_cuts")
    rows = parsed.select("page", "key.*", "lines").join(cuts, ["hi", "lo"], "left")
    # Shared lines go first, then those that their elements mark.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "shared")
    rows = rows.withColumn("lines", F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
        F.transform(left, lambda at: F.get("lines", at))))
    kept = F.filter("lines", lambda x: ~x["frame"])
    return rows.select(F.col("page.id").alias(id_col), F.col("page.url").alias(url_col),
                       F.array_join(F.transform(kept, lambda x: x["text"]), " ").alias("text"))
