"""The main text of pages: what tags and classes name, what hosts repeat, and odd pages."""

from __future__ import annotations

import random

from shelfsync.llm.pages import main_text, match_trees, parse, read_tree

WORDS = "oak elm ash fir yew box bay fig may sloe pear plum rowan hazel".split()


def texts(spark, rows, schema="page_id bigint, url string, html string"):
    return {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, schema)).collect()}


def test_article_without_what_surrounds_it(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
      <body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
      <div class="ad">Buy</div><main><p>Not the article</p><article class="post"><header><h1>Fish &amp; chips&#8217;</h1></header>
      <p><b>First</b>ly,\n a   line<br>break<p>An <a href="x">open</a> paragraph<ul><li>one<li>two</ul>bare &lt;b&gt; text
      <form><p>Mail</p></form><table><tr><td>a<td>b</table><aside>By the way</aside><div id="comments"><p>Nice!</p></div>
      </article></main><footer>&copy; me</footer></body></html>"""
    got = texts(spark, [(1, "http://a.example/1", page)])
    assert got[1].split("\n\n") == ["Fish & chips’", "Firstly, a line break", "An open paragraph", "one", "two", "bare <b> text", "a", "b"]


def test_hosts_template_is_learnt_where_nothing_names_it(spark):
    """Made-up sites of plain div elements: a menu, a notice, and text that differs."""
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(12):
        body = [" ".join(rng.choices(WORDS, k=9)) for _ in range(rng.randint(1, 4))]
        extra = "<div class=box><p>seldom</p></div>" if i % 3 == 0 else ""
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in rng.sample(WORDS, 4))
        page = f"<body><ul>{menu}</ul>{extra}<div class=txt>{''.join(f'<p>{t}</p>' for t in body)}</div><p>All rights kept</p></body>"
        rows += [(i, f"https://b.example/{i}", page), (100 + i, f"https://c{i}.example/", page)]
        want[i] = "\n\n".join(["seldom"] * (i % 3 == 0) + body)
    rows += [(200 + i, "http://copies.example/", rows[0][2]) for i in range(20)]
    got = texts(spark, rows)
    assert {i: got[i] for i in want} == want
    # One page, or copies of one, can't show what is template.
    assert all("All rights kept" in got[100 + i] for i in range(12)) and all("All rights kept" in got[200 + i] for i in range(20))


def test_odd_pages(spark):
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "no url", "<article>b<p"), (2, "http://x.example", None), (3, "", ""), (4, "http://x.example", "plain > text &am"),
            (5, "http://x.example", "</p></div><script>x"), (6, "http://x.example", '<p title="a>b">c</p><p title="open>d</p>'), (7, None, "<p>" + "long " * 300_000)]
    df = spark.createDataFrame([(*r, "own") for r in rows], "page_id bigint, url string, html string, text string")
    out = main_text(df)
    assert out.columns == ["page_id", "url", "text"]
    got = sorted(((r["page_id"] or 0, r["text"]) for r in out.collect()))
    assert got[:7] == [(0, "b"), (1, "a"), (1, "a"), (2, ""), (3, ""), (4, "plain > text &am"), (5, "")] and got[7][1].startswith("c")
    assert len(got[8][1]) == 5 * 300_000 - 1
    assert main_text(df.limit(0)).count() == 0


def test_tree_matching_finds_the_largest_match():
    def pairs_of(a, b):  # all ways to match the children in order
        if a[1] != b[1]:
            return 0

        def rest(x, y):
            if not x or not y:
                return 0
            return max(rest(x[1:], y), rest(x, y[1:]), pairs_of(x[0], y[0]) + rest(x[1:], y[1:]))

        return 1 + rest(a[2], b[2])

    rng = random.Random(3)

    def tree(depth):
        return (rng.random(), rng.choice("ab"), [tree(depth - 1) for _ in range(rng.randint(0, 3))] if depth else [])

    for _ in range(200):
        a, b = (0.0, "r", [tree(2), tree(2)]), (0.0, "r", [tree(2), tree(2)])
        size, pairs = match_trees(a, b)
        assert size == pairs_of(a, b) == len(pairs)


def test_tree_text_reads_back():
    text, blocks = parse("<body><div class='a (b)'><p>x</p><p>y</p></div><h1>z</h1></body>")
    assert read_tree(text) == (0, "", [(1, "body", [(2, "div.a.b", [(3, "p", [])]), (4, "h1", [])])])
    assert [b[0] for b in blocks] == [3, 3, 4]
