"""Page and vector operators against plain statements of their rules, on small made-up rows."""

import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from deckflow.llm import page_text, url_rules, vector_search
from deckflow.llm.url_rules import Rule


def test_search_finds_what_comparing_all_pairs_finds(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rnd = random.Random(1)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(30)] + [(150, rows[5][1]), (150, rows[5][1])]
    rows += [(300, None), (301, [1.0, None] * 3), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    want = Counter()
    for n, (query, vector) in enumerate(whole):
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for m, (i, v) in enumerate(whole) if m != n)
            want.update((query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5]))
    got = vector_search.nearest(frame, F.col("vec_id") % 50 == 0)
    assert Counter(map(tuple, got.collect())) == want
    assert got.count() == sum(want.values())
    assert vector_search.nearest(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_scores_beyond_floating_point_stay_exact():
    rnd = np.random.default_rng(2)
    rows = np.floor(rnd.normal(0, 1e9, (300, 5)))
    query, row, score = vector_search.threshold_search(rows, rows[:4], np.arange(4), 5)
    whole = [[int(x) for x in r] for r in rows]
    for q in range(4):
        want = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)[:5]
        assert sorted((-int(score[k]), int(row[k])) for k in np.flatnonzero(query == q)) == want


RULES = [Rule("allow", "com", "/"), Rule("block", "b.com", "/x"), Rule("allow", "a.b.com", "/x/y"), Rule("block", "b-c.com", "/"), Rule("block", "", "/bad")]


def test_urls_get_the_longest_fitting_rule(spark):
    rnd = random.Random(3)
    hosts = ["b.com", "B.com", "a.b.com", "z.a.b.com", "ab.com", "b-c.com", "d.b-c.com", "com", "org", "b.com.org", "", "é.com", "b.com:80"]
    urls = ["http" + rnd.choice(["://", "s://", ":/"]) + rnd.choice(hosts) + rnd.choice(["", "/", "/x", "/x/y/z", "/bad", "?a://b.com/x", "#/x"]) for _ in range(400)]
    rows = [(i, u, "mine") for i, u in enumerate([*urls, None, ""])]
    rules = [r for r in RULES if r.host]
    want = {}
    for i, url, _ in rows:
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
            host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        want[i] = (host, path, best.text if best else None, best.verdict if best else "allow")
    got = url_rules.judge(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules)
    assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == want


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="side-bar ad"><p>Buy<div>now</div></div>
<article><header><h1>A &amp; B</h1></header><p><b>One  two<br>three<p>Four&nbsp;<i>fi</i>ve <!-- no --><form>Name <input></form>
<div class="comments"><p>Nice!</p></div><ul><li>six<li class="share">Post it<li>seven</ul></article>
<aside>More</aside><footer>&copy; me</footer>"""


def test_an_article_is_kept_and_all_around_it_goes(spark):
    rows = [(1, "http://a/1", PAGE), (2, "http://a/2", None), (3, "http://a/3", ""), (4, None, "just text &lt;b&gt;"), (4, None, "just text &lt;b&gt;"), (None, "x", "<article>cut off")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.text) for r in got) == Counter(
        [(1, "A & B\nOne two three\nFour five\nsix\nseven"), (2, ""), (3, ""), (4, "just text <b>"), (4, "just text <b>"), (None, "cut off")]
    )


def test_runs_shared_within_a_host_are_cut_from_unmarked_blocks(spark):
    menu = "home news sports weather contact imprint jobs"
    rows = [(i, f"http://{host}/{i}", f"<div>{menu} page {i}</div><p>text of {i}</p>") for i, host in enumerate(["a", "a", "a", "b"])]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "0\ntext of 0", 1: "1\ntext of 1", 2: "2\ntext of 2", 3: f"{menu} page 3\ntext of 3"}


def test_notices_that_a_host_repeats_are_dropped_from_marked_articles(spark):
    notice, title, quote = "sign up now for our weekly letter", "the most read story of this year", "a passage that all of these articles quote"
    page = "<title>{0}</title><nav>{1}</nav><aside>{2}</aside><article><h1>{0}</h1><p>text of {3}<p>{4}<p>{1}</article>"
    rows = [(i, f"http://a/{i}", page.format(title if i < 1 else f"story {i}", notice, title, i, quote)) for i in range(6)]
    rows += [(6, "http://b/6", page.format("story", notice, title, 6, quote))]
    rows += [(7 + i, f"http://c/{i}", f"<nav>nothing but {i} {i} {i} {i} {i}</nav><article>{i}</article>") for i in range(6)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"{title if i < 1 else f'story {i}'}\ntext of {i}\n{quote}" for i in range(6)}
    assert got == want | {6: f"story\ntext of 6\n{quote}\n{notice}"} | {7 + i: str(i) for i in range(6)}


def test_copies_and_common_phrases_stay_in_unmarked_articles(spark):
    menu, phrase = "home news sports weather contact imprint jobs", "at the end of the day"
    story = "a long story that stands on this host under several addresses and has to stay whole"
    texts = [story] * 4 + [f"{phrase} number{i} won" if i < 7 else f"only number{i} here" for i in range(4, 40)]
    rows = [(i, f"http://a/{i}", f"<div>{menu}</div><p>{t}</p>") for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(texts))


def test_hosts_compared_in_blocks_give_the_same_text_as_all_pages_at_once(spark):
    rnd = random.Random(8)
    parts = [" ".join(rnd.choice("abcdefgh") + rnd.choice("xyz") for _ in range(rnd.randint(4, 14))) for _ in range(12)]
    rows = [(i, f"http://{'big' if i % 4 else 'small' + str(i % 3)}/{i}", "".join(f"<p>{rnd.choice(parts[: 5 + i % 8])} {rnd.randint(0, 3)}</p>" for _ in range(rnd.randint(0, 6)))) for i in range(90)]
    rows += [(100 + i, url, html) for i, (_, url, html) in enumerate(rows[:20])] + [(200, "http://big/x", "<article>" + parts[0] + "</article>")]
    streams = {i: page_text.split_page(html) for i, _, html in rows}
    runs = lambda words: {" ".join(words[k : k + page_text.RUN]) for k in range(len(words) - page_text.RUN + 1)}
    want = {}
    for host in {url.split("/")[2] for _, url, _ in rows}:
        own = [i for i, url, _ in rows if url.split("/")[2] == host]
        # Pages with equal text count once.
        distinct = {(tuple(streams[i][0]), tuple(streams[i][2])) for i in own}
        counts = Counter(r for _, words in distinct for r in runs(words))
        shared = {r for r, n in counts.items() if n >= page_text.LEAST and n >= page_text.SHARE * len(distinct)}
        want |= {i: page_text.unique_runs(*streams[i][:2], shared) for i in own}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert any(want[i] != "\n".join(streams[i][0]) for i in want)
    for block, fewest in ((page_text.BLOCK, page_text.FEWEST), (60, 7)):
        assert {r.page_id: r.text for r in page_text.main_text(pages, block, fewest).collect()} == want


def test_class_names_do_not_hide_an_article():
    pages = {
        '<main class="has-sidebar"><p>Text</main>': ["Text"],
        '<div class="content no-sidebar">Top<article>Text</article></div>': ["Text"],
        '<article class="post category-social social">Text</article>': ["Text"],
        '<div class="social"><div>Follow</div><article><p>Text<div class="ad">Buy</div></article>More</div>': ["Text"],
        '<div><p>Text</div><div class="sidebar"><article>Other</article></div>': ["Text", "Other"],
        '<div class="related"><article>Other</article></div><article>Text</article>': ["Text"],
        '<article>Text<div class="comments"><article>Nice</article></div></article>': ["Text"],
        '<main><div class="widget"><article>Text</article></div></main><div class="site-footer">Me</div>': ["Text"],
    }
    assert {html: page_text.split_page(html)[0] for html in pages} == pages


def shown(html):
    return "\n".join(page_text.split_page(html)[0])


def test_broken_pages_are_read_in_time_that_grows_with_their_length():
    for part in ["<a ", "<!--", '<a href="', "<a href='x", "<", "</", "<script>", "<p class=", "&", "<!", "a<b ", "<a =", '<a b="c" ']:
        began = time.perf_counter()
        page_text.split_page("<p>text</p>" + part * (1_000_000 // len(part)))
        assert time.perf_counter() - began < 5, part


def test_broken_markup_keeps_the_text_around_it():
    assert shown("<article><p>one<!-- two --><p>three < four & five <5 <b>six</article>") == "one\nthree < four & five <5 six"
    assert shown("<article>a<a title='x > y' href=z>b</a><script>'</article>'<!-- </script>c<!-- open") == "ab\nc"
    assert shown('<article>a<p title="cut off>b</p></article>') == "a\nb"
    assert shown("<TITLE>No</TITLE><ARTICLE CLASS=x>caf&eacute;<BR/>bar<!DOCTYPE x></ARTICLE>") == "café bar"


def test_adverts_end_where_a_block_begins_and_comments_go_by_any_name():
    assert shown('<article><p class="ad">buy<div>real</div></article>') == "real"
    for name in ["comments-section", "user-comments", "reader_comments", "comment-body", "commentlist"]:
        assert shown(f'<article><p>text</p><div class="{name}"><p>Nice!</p></div></article>') == "text"
    assert shown('<div class="post has-comments"><p>text</p></div>') == "text"
