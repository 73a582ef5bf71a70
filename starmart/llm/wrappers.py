"""The main text of web pages, through wrappers inferred from pages of the same site.

A wrapper is a regular expression over a site's tokens (tags and texts) without unions:
what differs between pages becomes an optional group, a repeated group or a text slot. It
starts as one page; further pages are aligned with it, one after the other, and every
mismatch is resolved by generalising the wrapper. The wrapper then tells where the site
keeps its articles and which texts all its pages share, and each page is read through it.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_folder

#: Pages of a site that its wrapper is inferred from, at most.
SAMPLE = 24
#: A text that so many different pages have at the same place belongs to the site, not to the article.
SHARED_PAGES = 4
#: Longest group, in elements, whose repetition is recognised.
WIDEST_GROUP = 3
#: Elements nested deeper than this are not told apart from the one around them.
DEEPEST = 200

# Elements within a line of text; all others begin a new block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q
 rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements without content, and elements whose content is never text of the page.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = "script|style|noscript|template|textarea|title|iframe|svg|select|button|object|canvas|video|audio|datalist"
# Elements that end an open element of the same kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_HOLDS = frozenset("ul ol dl table div article section main body".split())

# Elements and words in class names, ids and roles that mark what surrounds an article.
_AROUND = frozenset("head nav footer aside form menu dialog fieldset".split())
_AROUND_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
 comments consent cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
 notice notification pager pagination popup promo promotion related replies respond share sharing sidebar signup social
 sponsor sponsored subscribe subscription toolbar""".split())

_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)
 |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class Term:
    """A part of a page or wrapper: an element, a text, or a group of several of them.

    ``label`` is the element's tag with its names, ``#`` for a text and ``()`` for a group.
    ``text`` is a text that all pages share, None for a slot; ``blocks`` are the numbers of
    a page's texts that the term stands for, ``chars`` their length outside of links.
    """

    __slots__ = ("label", "parts", "text", "optional", "repeated", "blocks", "chars", "pages", "main")

    def __init__(self, label: str, parts: list[Term] | None = None, text: str | None = None, chars: int = 0):
        self.label, self.parts, self.text, self.chars = label, parts or [], text, chars
        self.optional = self.repeated = self.main = False
        self.blocks: list[int] = []
        self.pages = 1

    @property
    def key(self) -> str:
        return "(" + " ".join(p.key for p in self.parts) + ")" if self.label == "()" else self.label

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def around(self, titled: bool = False) -> bool:
        """Whether the element's own name says that it is no part of an article.

        A header is part of it only within an element that is an article (``titled``).
        """
        tag, *names = self.label.split(".")
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return bool(names) and names[0] in _AROUND_WORDS
        return (tag in _AROUND or not _AROUND_WORDS.isdisjoint(names)
                or not titled and (tag == "header" or "header" in names))

    def expression(self) -> str:
        """The term as a regular expression, with ``#`` for text slots."""
        inner = "".join(p.expression() for p in self.parts)
        if self.label == "#":
            inner = "#" if self.text is None else self.text
        elif self.label != "()":
            inner = f"<{self.label}>{inner}</{self.tag}>"
        mark = ("*" if self.optional else "+") if self.repeated else "?" if self.optional else ""
        return f"({inner}){mark}" if mark else inner


def parse(html: str) -> tuple[Term, list[str]]:
    """A page as a tree of blocks, with repeated groups folded, and its texts in page order."""
    root = Term("html")
    stack, texts, line, linked, link, at, deeper = [root], [], [], 0, False, 0, 0

    def end_text() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(line)).split())
        if text:
            term = Term("#", text=text, chars=max(0, len(text) - linked))
            term.blocks.append(len(texts))
            texts.append(text)
            stack[-1].parts.append(term)
        line.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        line.append(text)
        linked += len(text) if link else 0

    def end_element() -> None:
        element = stack.pop()
        element.parts = fold(element.parts)
        element.chars = sum(p.chars for p in element.parts)

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in _INLINE or not tag:
            if tag == "a":
                link = not m[2]
            elif tag == "br":
                add(" ")
            continue
        end_text()
        if m[2]:
            if deeper:
                deeper -= 1
            elif any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    end_element()
                end_element()
        elif len(stack) > DEEPEST:
            deeper += tag not in _VOID
        elif tag not in _VOID and tag != "html":
            if stack[-1].tag == "p":
                end_element()
            ends = _ENDS.get(tag, ())
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in ends or stack[i].tag in _HOLDS), 0)
            if depth and stack[depth].tag in ends:
                while len(stack) > depth:
                    end_element()
            names = [w for found in _NAMES.findall(m[4]) for w in _WORDS.findall("".join(found).lower())]
            stack.append(Term(".".join([tag, *dict.fromkeys(names)])))
            stack[-2].parts.append(stack[-1])
    if at < len(html):
        add(html[at:])
    end_text()
    while stack:
        end_element()
    return root, texts


def merge(a: Term, b: Term) -> Term:
    """One term for two that have the same key."""
    out = Term(a.label, align(a.parts, b.parts), a.text if a.text == b.text else None, a.chars + b.chars)
    out.optional, out.repeated = a.optional or b.optional, a.repeated or b.repeated
    out.blocks, out.pages = a.blocks + b.blocks, a.pages + b.pages
    return out


def _open_slots(term: Term) -> None:
    """Texts of a repeated group are slots, even if they are equal."""
    term.text, term.pages = None, 1
    for p in term.parts:
        _open_slots(p)


def fold(terms: list[Term]) -> list[Term]:
    """Turn neighbouring repetitions of one element, or of a few, into repeated groups."""
    for width in range(1, WIDEST_GROUP + 1):
        keys, out, at = [t.key for t in terms], [], 0
        while at < len(terms):
            past = at + width
            while past + width <= len(terms) and keys[past:past + width] == keys[at:at + width]:
                past += width
            if past == at + width:
                out.append(terms[at])
                at += 1
                continue
            group = terms[at:at + width]
            for i in range(at + width, past, width):
                group = [merge(a, b) for a, b in zip(group, terms[i:i + width])]
            whole = Term("()", group, chars=sum(t.chars for t in group)) if width > 1 else group[0]
            whole.repeated = True
            _open_slots(whole)
            out.append(whole)
            at = past
        terms = out
    return terms


def matches(a: list[Term], b: list[Term]) -> list[tuple[int, int]]:
    """Places of terms that correspond in two sequences, in order.

    At a mismatch either side may hold something optional: the side on which the other
    one's term comes next after fewer terms is taken to do so.
    """
    left, right = [t.key for t in a], [t.key for t in b]
    if left == right:
        return [(i, i) for i in range(len(a))]
    places: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for keys, at in zip((left, right), places):
        for i, key in enumerate(keys):
            at[key].append(i)

    def distance(at: list[int], i: int) -> float:
        later = bisect_right(at, i)
        return at[later] - i if later < len(at) else float("inf")

    out, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
            continue
        x, y = distance(places[0][right[j]], i), distance(places[1][left[i]], j)
        if x == y == float("inf"):
            i, j = i + 1, j + 1
        elif x <= y:
            i += int(x)
        else:
            j += int(y)
    return out


def align(a: list[Term], b: list[Term]) -> list[Term]:
    """A sequence that stands for both: what only one of them has becomes optional."""
    out, i, j = [], 0, 0
    for x, y in [*matches(a, b), (len(a), len(b))]:
        for t in a[i:x] + b[j:y]:
            t.optional = True
            out.append(t)
        if x < len(a):
            out.append(merge(a[x], b[y]))
        i, j = x + 1, y + 1
    return out if len(out) == len(a) == len(b) else fold(out)


def infer(pages: list[str]) -> Term:
    """The wrapper of a site from some of its pages, with its articles marked as ``main``.

    A page that repeats most of the text of earlier ones says little about what pages of the
    site share, and is passed over.
    """
    wrapper, known = None, set()
    for html in pages:
        page, texts = parse(html)
        if wrapper is None:
            wrapper = page
        elif 2 * sum(len(t) for t in texts if t in known) <= sum(map(len, texts)):
            wrapper = merge(wrapper, page)
        known.update(texts)
    mark_main(wrapper)
    return wrapper


def mark_main(root: Term) -> None:
    """Mark the articles of a page or wrapper: elements that say so, or the one with most of the text.

    Elements that say so must hold a quarter of the text, lest a few odd pages decide for a site.
    """
    def length(term: Term) -> int:
        if term.label == "#":
            return term.chars
        return 0 if term.around() else sum(map(length, term.parts))

    def named(term: Term) -> Iterator[Term]:
        for p in term.parts:
            if not p.around():
                inner = list(named(p))
                if p.tag in ("article", "main") and 2 * sum(t.chars for t in inner) <= p.chars:
                    yield p
                else:
                    yield from inner

    found = list(named(root))
    if found and 4 * sum(t.chars for t in found) >= length(root):
        most = max(t.chars for t in found)
        for t in found:
            t.main = 2 * t.chars >= most
        return
    term = root
    while True:
        inner = [p for p in term.parts if not p.around()]
        largest = max(inner, key=lambda p: p.chars, default=None)
        if (largest is None or largest.label == "#" or largest.repeated or any(p.tag == "h1" for p in inner)
                or 2 * largest.chars <= sum(p.chars for p in inner)):
            break
        term = largest
    term.main = True


def read(page: Term, wrapper: Term) -> list[int] | None:
    """The numbers of a page's texts that lie in its article, or None if the wrapper finds no article."""
    found: list[int] = []
    met = False

    def visit(term: Term, same: Term | None, inside: bool, titled: bool) -> None:
        nonlocal met
        inside, titled = inside or same is not None and same.main, titled or term.tag in ("article", "main")
        met = met or inside
        if term.label == "#":
            if inside and not (same is not None and same.text is not None and same.pages >= SHARED_PAGES):
                found.extend(term.blocks)
            return
        if term.around(titled):
            return
        like = {y: same.parts[x] for x, y in matches(same.parts, term.parts)} if same is not None else {}
        for i, p in enumerate(term.parts):
            visit(p, like.get(i), inside, titled)

    visit(page, wrapper, False, False)
    return sorted(found) if met else None


def main_text(html: str | None, wrapper: Term | None) -> str:
    """A page's article, one line a block. A page that is built unlike its site is read by itself."""
    page, texts = parse(html or "")
    found = read(page, wrapper) if wrapper else None
    if found is None:
        mark_main(page)
        found = read(page, page)
    return "\n".join(texts[i] for i in found or [])


def _dump(term: Term) -> list:
    return [term.label, term.text, term.pages, term.main, [_dump(p) for p in term.parts]]


def _load(data: list) -> Term:
    term = Term(data[0], [_load(p) for p in data[4]], data[1])
    term.pages, term.main = data[2], data[3]
    return term


def host(url: Column) -> Column:
    """The host of an address in small letters, empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_wrappers(pages: DataFrame) -> DataFrame:
    """``site, wrapper`` for every site in ``site, html``, from at most SAMPLE different pages.

    The pages are chosen by a hash of their content: each of SAMPLE classes gives the one with
    the smallest, so that a site with any number of pages is reduced before the shuffle.
    """
    order = F.xxhash64("html")
    picked = pages.groupBy("site", F.pmod(F.xxhash64(order), F.lit(SAMPLE)).alias("class")).agg(F.min(order).alias("order"))
    path = fresh_folder(pages.sparkSession, "sites")
    picked.select("site", "order").write.parquet(os.path.join(path, "sample"))
    # Stored tables have a known size, by which Spark decides whether a join can do without a shuffle.
    sample = pages.withColumn("order", order).join(
        pages.sparkSession.read.parquet(os.path.join(path, "sample")), ["site", "order"]).distinct()

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("order")
        wrapper = infer([h or "" for h in rows.column("html").to_pylist()])
        return pa.table({"site": rows.column("site")[:1], "wrapper": pa.array([json.dumps(_dump(wrapper))])})

    sample.groupBy("site").applyInArrow(run, "site string, wrapper string").write.parquet(os.path.join(path, "wrappers"))
    return pages.sparkSession.read.parquet(os.path.join(path, "wrappers"))


def extract(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``id, url, text`` for every page: its article, one line a block, empty if it has none.

    Null pages are empty. Pages without a host are treated as one site. Rows that repeat are
    separate pages with the same text.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host(F.col(url_col)).alias("site"))
    wrapped = given.join(site_wrappers(given.select("site", "html")), "site", "left").select("id", "url", "html", "wrapper")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Term | None] = {None: None}
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part, texts = b.slice(at, 500), []
                for html, wrapper in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    if wrapper not in known:
                        if len(known) > 1000:
                            known = {None: None}
                        known[wrapper] = _load(json.loads(wrapper))
                    texts.append(main_text(html, known[wrapper]))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    return wrapped.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, url string, text string")
