"""Line-first cleaning of documents.

Every line is judged on its own: menus, symbol noise, shouting, teasers of other
pages and boilerplate notices go; headings, list items and sentences stay. A
document that loses too much of its text this way, or that is too short or too
repetitive as a whole, is rejected. All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Phrases of notices that sites put on every page; a line holding one, and little else, goes.
NOTICES = ("all rights reserved", "accept (?:all )?cookies", "we use cookies", "enable javascript",
           "sign up for our newsletter", "skip to (?:main )?content", "click here to")
#: Names of pages that sites link to everywhere. Sentences about them are text.
LINKS = ("cookie policy", "privacy policy", "terms of use", "terms of service")
#: Most words that a notice has besides such phrases, and most characters in all.
NOTICE_WORDS, NOTICE_CHARS = 6, 200
#: How filler text begins, whatever follows.
FILLER = r"(?i)^\W*lorem ipsum"

#: Short lines with more than one symbol in so many characters are noise, if they have several.
CHARS_A_SYMBOL = 20
NOISE_SYMBOLS = 3
#: Symbols that do their usual work: headings, list items and quotes, emphasis, "R&D", "5%", "$5", "#5".
_IN_TEXT = (r"^\s*(?:#{1,6}|[*>])\s|(\*{1,3})(?=[^\s*])[^*]*(?<=[^\s*])\1(?!\*)"
            r"|(?<!&)&(?!&)|(?<=\p{N})%(?!%)|[$#](?=\p{N})")

#: What stands between the items of a menu. One bar is enough; the others also occur once in text.
_BAR, _SEPARATOR = r"\|(?<!\S.)(?!\S)", r"[|·•»›>/](?<!\S.)(?!\S)"
#: Most words an item of a menu has on average.
ITEM_WORDS = 3
#: Items of menus without separators: three of them, and at least half of the words.
_ITEM = (r"(?=\p{Lu})(?<!\S)(?i:home|about|contact|products?|services?|news|sports?|blog|shop|store|support|help|faqs?"
         r"|log[io]n|logout|register|search|cart|account|careers|jobs|press|sitemap|gallery|downloads?|events"
         r"|startseite|kontakt|produkte|impressum|datenschutz|accueil|produits|actualités|inicio|contacto"
         r"|productos|noticias)(?!\S)")

#: Characters at the end of a line that show how it ends.
END_CHARS = 40
#: How a sentence ends, closing quotes and brackets included.
_SENTENCE_END = r"""[.!?。！？]["'”’»)\]]*\s*$"""
#: How a teaser of another page ends.
_TEASER = r"(?i)(?:\.\.\.|…)\W*(?:read more|continue reading|more|weiterlesen|lire la suite|leer más)\W*$"

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(all_words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more.

    Sorting brings equal windows together. A first sort, of plain numbers, holds
    part of each window's hash and its position; only windows that have a neighbour
    with the same part go into a second one with whole hashes. Each repeated window
    then adds the words up to the next one, at most three.
    """
    place_bits = 30  # a text has fewer than 2^30 words
    places = (1 << place_bits) - 1

    def count(w: Column) -> Column:
        windows = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
                          1, F.size(w) - 2)
        return F.when(F.size(w) < 3, 0).otherwise(_let(windows, repeated))

    def beside(rows: Column, i: Column, same) -> Column:
        return same(F.get(rows, i - 1)) | same(F.get(rows, i + 1))

    def repeated(h: Column) -> Column:
        packed = F.sort_array(F.transform(
            h, lambda x, i: x.bitwiseAND(~places).bitwiseOR(i.cast("long"))))
        close = _let(packed, lambda s: F.filter(s, lambda x, i: beside(
            s, i, lambda y: x.bitwiseXOR(y).between(0, places))))
        return _let(close, lambda c: F.when(F.size(c) == 0, 0).otherwise(_let(F.sort_array(F.transform(
            c, lambda x: F.struct(F.get(h, x.bitwiseAND(places).cast("int")).alias("h"),
                                  x.bitwiseAND(places).cast("int").alias("at")))), covered)))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: beside(s, i, lambda y: x["h"] == y["h"]))
        return _let(F.sort_array(F.transform(again, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, x: total + x))

    return _let(all_words, count)


def _n_symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def _n_words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"[\p{L}\p{N}]\S*"))


def _ends(line: Column, pattern: str) -> Column:
    return F.substring(line, -END_CHARS, END_CHARS).rlike(pattern)


def _is_noise(line: Column) -> Column:
    """Whether symbols that do no work in the text fill the line."""
    def many(n: Column) -> Column:
        return (n >= NOISE_SYMBOLS) & (n * CHARS_A_SYMBOL > F.length(line))

    return many(_n_symbols(line)) & many(_n_symbols(F.regexp_replace(line, _IN_TEXT, "")))


def _is_menu(line: Column) -> Column:
    """Whether the line lists short items, set apart by separators or known as items of menus."""
    separators = F.regexp_count(line, F.lit(_SEPARATOR))
    apart = line.rlike(_SEPARATOR) & ((separators > 1) | line.rlike(_BAR)) & (
        _n_words(line) <= ITEM_WORDS * (separators + 1))
    items = F.regexp_count(line, F.lit(_ITEM))
    return apart | (~_ends(line, _SENTENCE_END) & (items >= 3) & (2 * items >= _n_words(line)))


def _is_notice(line: Column) -> Column:
    """Whether the line holds a site's notice, or links to its rules, and little else."""
    phrases, notices = "(?i)" + "|".join(NOTICES + LINKS), "(?i)" + "|".join(NOTICES)
    return ((F.length(line) <= NOTICE_CHARS) & line.rlike(phrases)
            & (~_ends(line, _SENTENCE_END) | line.rlike(notices))
            & (_n_words(F.regexp_replace(line, phrases, "")) <= NOTICE_WORDS))


def _is_text(line: Column) -> Column:
    """Whether a line is text to keep; blank lines are."""
    shouting = line.contains("!!") & (F.upper(line) == line) & (F.lower(line) != line)
    return ~(_is_noise(line) | shouting | _is_menu(line) | _is_notice(line) | _ends(line, _TEASER)
             | line.rlike(FILLER))


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Judge every document; the columns below are added, replacing any of the same names.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (see
    :func:`repeated_words`), ``base_failed`` (fewer than 50 words, or more than half of
    them repeated), ``clean_text`` (the lines kept) and ``kept``.
    A document is kept if it passes the base rules and its lines lose at most half of
    its characters. A null text has no words, is not kept, and stays null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACE)) != "")
    by_word = _let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                   repeated_words(w).cast("long").alias("n_repeat_words")))
    judged = docs.drop("n_words", "n_repeat_words").withColumns({
        "__by_word": by_word,
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": _n_symbols(text).cast("long"),
        "n_dup_lines": _let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.when(F.col(text_col).isNotNull(), F.array_join(
            F.filter(lines, _is_text), "\n"))})
    judged = judged.select("*", "__by_word.*").drop("__by_word")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.length(F.translate(F.coalesce("clean_text", F.lit("")), SPACE, ""))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (left >= (1 - MAX_LOST) * F.col("word_chars")))
