"""Wrappers of made-up sites, and the articles read through them."""

from __future__ import annotations

import random

from starmart.llm import wrappers


def prose(seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 10 ** 6)}" for _ in range(words))


def plain_site(i: int) -> tuple[str, str]:
    """A page without semantic elements, with optional and repeated parts, and its article."""
    parts = [prose(100 * i + k) for k in range(1 + i % 4)]
    quote = f"<blockquote>{prose(i + 7000)}</blockquote>" if i % 2 else ""
    steps = "".join(f"<h2>T{i}.{k}</h2><pre>{prose(100 * i + 50 + k, 5)}</pre>" for k in range(i % 3))
    html = (f"<html><head><title>t{i}</title></head><body><div id=top><a href=/>Home</a> <a href=/x>News</a></div>"
            f"<div class='box'><div class='text' id='post-{i}'><h1>Title &amp; {i}</h1><div>Published by the editors</div>"
            + "".join(f"<p>{p}</p>" for p in parts) + quote + steps + "<div class=share-box>Share this</div></div>"
            f"<div class='box sidebar'>{prose(i + 8000, 90)}</div></div><ul class='comments'><li>{prose(i + 9000, 200)}</li></ul>"
            "<div>All rights reserved</div></body></html>")
    lines = [f"Title & {i}", *parts, *([prose(i + 7000)] if quote else [])]
    return html, "\n".join(lines + [t for k in range(i % 3) for t in (f"T{i}.{k}", prose(100 * i + 50 + k, 5))])


def test_mismatches_become_optional_groups_repeated_groups_and_slots():
    pages = ["<body><h1>A</h1><p>b</p><p>c</p><div>=</div>", "<body><h1>D</h1><ul><li>e</ul><p>f</p><div>=</div>",
             "<body><h1>G</h1><dl><dt>h<dd>i<dt>j<dd>k</dl><div>=</div>"]
    assert wrappers.infer(pages).expression() == (
        "<html><body><h1>#</h1>(<ul><li>e</li></ul>)?(<p>#</p>)*"
        "(<dl>(<dt>#</dt><dd>#</dd>)+</dl>)?<div>=</div></body></html>")


def test_articles_of_a_site_without_semantic_elements():
    site = [plain_site(i) for i in range(40)]
    wrapper = wrappers.infer([html for html, _ in site[:12]])
    for html, text in site:
        assert wrappers.main_text(html, wrapper) == text


def test_articles_in_every_partition_and_odd_pages(spark):
    """Sites with one page, pages unlike their site, broken markup, nulls and repeats."""
    site = [plain_site(i) for i in range(30)]
    rows = [(i, "http://a.example/x", html, "clash") for i, (html, _) in enumerate(site)]
    expected = {i: text for i, (_, text) in enumerate(site)}
    article = "<nav>menu</nav><article><header>Head</header>one<br>two\n three<p><b>x &lt; y<p>z</article><footer>f"
    odd = [("http://A.example:80/", article, "Head\none two three\nx < y\nz"), ("http://b.example", article, "Head\none two three\nx < y\nz"),
           (None, None, ""), (None, "", ""), ("c", "no markup at all", "no markup at all"), ("http://d.example", "<article></article><nav>x", ""),
           ("http://e.example", "<script>if (a<b) '</p>'</script><p class=\"a>b\">text<!-- c", "text"),
           ("http://f.example", "<div>" * 5000 + "deep" + "</div>" * 5000, "deep"), ("http://g.example", "a < b <", "a < b <")]
    for i, (url, html, text) in enumerate(odd + odd[:2], 100):
        rows.append((i, url, html, "clash"))
        expected[i] = text
    table = spark.createDataFrame(rows, "i long, u string, h string, text string").repartition(5)
    got = wrappers.extract(table, "i", "u", "h").collect()
    assert {r["id"]: r["text"] for r in got} == expected and len(got) == len(rows)
    assert {r["id"]: r["url"] for r in got} == {r[0]: r[1] for r in rows}
    assert wrappers.extract(table.limit(0), "i", "u", "h").count() == 0
