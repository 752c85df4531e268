"""The main text of web pages, without what a site repeats around it.

What an element's tag, role or class names as menu, advert, form and so on is left out at once.  For
the rest, a wrapper is learnt for each host: the trees of its pages are aligned with the tree most of
them have, by simple tree matching.  Nodes with the same text in nearly all different pages, and nodes
that mostly hold links, are template; those whose text varies are content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import new_run_dir

#: Different pages that a host must have, and the share of them that holds a text, for it to be template.
PAGES, SHARE = 8, 0.9

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']+|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>?|<[!?/][^>]*>?""", re.S)
NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page, whatever tags it holds.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "select", "button", "object", "audio", "video", "canvas"}
#: Elements that stand in lines of their own.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end when another of their kind starts, and the elements up to which that holds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements, roles and words in classes and ids that mark something else than the article.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "search"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Classes that only say what a page has, such as has-sidebar.
STATE = re.compile(r"(?:has|with|no|is|without)[-_]")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_aside(tag: str, names: dict[str, str], level: int) -> bool:
    if tag in ASIDE_TAGS or names.get("role", "").lower() in ASIDE_ROLES or (tag == "header" and not level):
        return True
    if tag in ("html", "body", "main", "article"):
        return tag == "article" and "comment" in names.get("class", "").lower()
    said = " ".join(c for key in ("class", "id") for c in names.get(key, "").split() if not STATE.match(c))
    return any(w.lower() in ASIDE_WORDS for w in WORD.findall(said))


class Node:
    """An element; elements of the same kind below the same parent are one node."""

    __slots__ = ("kids", "label", "number")

    def __init__(self, label: str, number: int):
        self.label, self.number, self.kids = label, number, {}

    def __str__(self) -> str:
        return f"{self.number}:{self.label}({''.join(map(str, self.kids.values()))})"


def parse(page: str) -> tuple[str, list[tuple[int, int, bool, str]]]:
    """A page's tree as text, and its blocks: node, level, whether it is mostly links, and text.

    The level is 2 in an article, 1 in a main element and 0 elsewhere.  Nodes are numbered as they open.
    """
    root = Node("", 0)
    stack = [("", root, 0, False)]  # tag, node, level, left out
    blocks, text, linked, in_link, count, at = [], [], 0, False, 1, 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                _, node, level, _ = stack[-1]
                blocks.append((node.number, level, 2 * linked > len(joined), joined))
            text.clear()
            linked = 0

    while True:
        found = TAG.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not stack[-1][3]:
            piece = page[at:end]
            text.append(html.unescape(piece) if "&" in piece else piece)
            linked += in_link * len(text[-1])
        if not found:
            break
        at = found.end()
        closing, tag, given = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and not given.endswith("/"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                if any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            ended, within = ENDS.get(tag, ((), ()))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] in ended:
                    del stack[depth:]
                    break
                if stack[depth][0] in within or not ended:
                    break
            if tag == "hr":
                continue
            _, above, level, aside = stack[-1]
            names = {k.lower(): a or b or c for k, a, b, c in NAMED.findall(given)} if given else {}
            aside = aside or _is_aside(tag, names, level)
            label = re.sub(r"[()]", "", ".".join([tag, *names.get("class", "").split()]))
            node = above
            if not aside:
                if label not in above.kids:
                    above.kids[label] = Node(label, count)
                    count += 1
                node = above.kids[label]
                if tag == "article" or names.get("itemprop") == "articleBody":
                    level = 2
                elif tag == "main" or names.get("role") == "main":
                    level = max(level, 1)
            stack.append((tag, node, level, aside))
    flush()
    best = max((b[1] for b in blocks), default=0)
    return str(root), [b for b in blocks if b[1] == best]


def read_tree(text: str) -> tuple:
    """The tree that :func:`parse` wrote: number, label and list of children."""
    stack = [(None, "", [])]
    for number, label, _ in re.findall(r"(\d+):([^()]*)\(|(\))", text):
        if number:
            node = (int(number), label, [])
            stack[-1][2].append(node)
            stack.append(node)
        else:
            stack.pop()
    return stack[0][2][0]


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """The largest number of nodes that can be matched from the roots down in order, and their numbers."""
    if a[1] != b[1]:
        return 0, []
    row = [(0, [])] * (len(b[2]) + 1)
    for x in a[2]:
        new = [row[0]]
        for j, y in enumerate(b[2]):
            size, pairs = match_trees(x, y) if x[1] == y[1] else (0, [])
            best = max(row[j + 1], new[j], key=lambda m: m[0])
            new.append((row[j][0] + size, row[j][1] + pairs) if row[j][0] + size > best[0] else best)
        row = new
    return row[-1][0] + 1, [(a[0], b[0]), *row[-1][1]]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct({"node": pa.int32(), "level": pa.int32(), "linked": pa.bool_(), "text": pa.string()})
    for batch in batches:
        pages = [parse(page.as_py()) for page in batch.column("html")]
        blocks = [[dict(zip(("node", "level", "linked", "text"), b)) for b in found] for _, found in pages]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array([t for t, _ in pages], pa.string()), pa.array(blocks, pa.list_(block))],
                              names=["id", "url", "tree", "blocks"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [match_trees(read_tree(t), read_tree(p))[1] for t, p in zip(batch.column("tree").to_pylist(), batch.column("pivot").to_pylist())]
        rows = [(i, *pair) for i, found in enumerate(pairs) for pair in found]
        at, node, same = (pa.array([r[k] for r in rows], pa.int32()) for k in range(3))
        yield pa.record_batch([batch.column("host").take(at), batch.column("tree").take(at), node, same], names=["host", "tree", "node", "same"])


def _templates(pages: DataFrame) -> DataFrame:
    """What to leave out of pages, by ``host`` and ``tree``: nodes, or a text (its hash) of a node."""
    once = pages.select("host", "tree", F.transform("blocks", lambda b: F.struct(b["node"], b["level"], b["linked"], F.xxhash64(b["text"]).alias("text"))).alias("blocks"))
    once = once.dropDuplicates(["host", "blocks"])  # copies of a page say nothing about the template
    trees = once.groupBy("host", "tree").agg(F.count("*").alias("n"))
    pivots = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("pivot"), F.sum("n").alias("pages")).where(F.col("pages") >= PAGES)
    texts = once.select("host", "tree", F.explode(F.array_distinct("blocks")).alias("b")).select("host", "tree", "b.*")
    texts = texts.groupBy("host", "tree", "node", "text").agg(F.count("*").alias("n"), F.count_if(F.expr("linked and level = 0")).alias("linked"))
    # A text that is on one page only is no template, so only its node's counts are needed.
    texts = texts.groupBy("host", "tree", "node", F.when(F.col("n") > 1, F.col("text")).alias("text")).agg(F.sum("n").alias("n"), F.sum("linked").alias("linked"))
    same = trees.join(pivots, "host").mapInArrow(_matched, "host string, tree string, node int, same int")
    known = texts.join(same, ["host", "tree", "node"]).checkpoint()
    menus = known.groupBy("host", "same").agg((2 * F.sum("linked") > F.sum("n")).alias("menu")).where("menu").select("host", "same", F.lit(None).cast("bigint").alias("text"))
    fixed = known.where("text is not null").groupBy("host", "same", "text").agg(F.sum("n").alias("n")).join(pivots, "host")
    fixed = fixed.where(F.col("n") >= SHARE * F.col("pages")).select("host", "same", "text")
    return menus.unionByName(fixed).join(same, ["host", "same"]).groupBy("host", "tree").agg(F.collect_set(F.struct("node", F.coalesce("text", F.lit(0)).alias("text"))).alias("drop"))


def main_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The id column, ``url`` and ``text`` of each page: its blocks in order, with an empty line between.

    ``pages`` has ``url`` and ``html``.  White space inside a block becomes one space, and character
    references are decoded.  Where a page has an article (or else a main element), only what lies in it
    counts.  A null or empty page, or one without such text, has an empty one.  Pages whose url is null
    or has no host are taken as one host.  Every row gives a row; other columns are ignored.

    A host's template is learnt from all its pages, copies counted once, and only if at least eight
    differ.  Pages with a tree of their own are aligned like others, one at a time, so a host may hold
    any share of all pages.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    folder = new_run_dir(spark, "pages")
    shape = f"id {id_type}, url string, tree string, blocks array<struct<node: int, level: int, linked: boolean, text: string>>"
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows.mapInArrow(_parsed, shape).withColumn("host", host).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    # Written, so that its size is known when the join is planned.
    _templates(parsed).write.parquet(f"{folder}/templates")
    templates = spark.read.parquet(f"{folder}/templates")
    template = lambda b: F.exists("drop", lambda d: (d["node"] == b["node"]) & ((d["text"] == 0) & (b["level"] == 0) | (d["text"] == F.xxhash64(b["text"]))))
    kept = F.when(F.col("drop").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b: ~template(b)))
    joined = parsed.join(templates, ["host", "tree"], "left")
    return joined.select(F.col("id").alias(id_col), "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))
