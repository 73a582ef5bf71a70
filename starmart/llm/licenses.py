"""Recognise licences by the digest of their canonical text.

A text is brought to a canonical form in which copies of one licence agree: lower
case, no copyright lines, no punctuation, one spelling, single spaces. Its digest is
then looked up among those of known licences with a hash join. Whole texts are looked
up, and so is each line, since documents often end with a one-line notice.
"""

from __future__ import annotations

import functools
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names under which one-line notices refer to licences.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
#: Headings of licence texts; each is known with and without "the" before it.
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
                   "Apache License, Version 2.0, January 2004"),
    "GPL-2.0": ("GNU General Public License, Version 2, June 1991",),
    "GPL-3.0": ("GNU General Public License, Version 3, 29 June 2007",),
    "LGPL-2.1": ("GNU Lesser General Public License, Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3, 29 June 2007",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "CC0-1.0": ("Creative Commons Legal Code, CC0 1.0 Universal", "CC0 1.0 Universal"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License",
                     "Attribution-ShareAlike 4.0 International"),
    "MIT": ("MIT License", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
}
#: Addresses that differ between printings of one licence.
PRINTINGS = (
    (),
    (("https://", "http://"), ("licenses/why-not-lgpl", "philosophy/why-not-lgpl")),
    (("http://", "https://"),),
    (("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330"), ("02110-1301", "02111-1307")),
)
#: Where the terms end and advice on how to apply them begins; many copies leave that out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: How such notices begin; each is known with and without "the" before the name.
OPENINGS = ("", "SPDX-License-Identifier:", "Licensed under", "Released under", "Distributed under",
            "Available under", "This work is licensed under", "This software is licensed under",
            "This project is licensed under", "This file is licensed under", "This work is released under")


#: A line that names a holder or a year of copyright. Terms may break a line before
#: "copyright" too; the words that follow it there don't begin a holder's name.
_COPYRIGHT_LINE = (
    r"^[^\n]*?(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[0-9]{4})[^\n]*$"
    r"|^[^\p{L}\p{N}\n]*copyright[ \t:]++(?!(?:also|and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|"
    r"licen[cs]es?|like|line|notices?|on|or|owners?|ownership|patent|permission|statements?|the (?:software|library)|"
    r"those|treaty)\b)[^\s][^\n]*$"
    r"|^[ \t]*all rights reserved\.?[ \t]*$")


def canonical(text: Column) -> Column:
    """The form in which copies of a licence agree; empty if nothing is left.

    Spellings are made equal by rule: British and American forms of a word end up the
    same, whether or not the result is a word.
    """
    text = F.lower(text)
    text = F.regexp_replace(text, "(?m)" + _COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    text = F.regexp_replace(text, r"\blicenc", "licens")
    text = F.regexp_replace(text, r"is(e[ds]?|ing|ations?)\b", "iz$1")
    text = F.regexp_replace(text, r"(ledge?)(ments?)\b|our(s?)\b", "$2$3")
    return F.btrim(text)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null if the text is null or has no words."""
    form = canonical(text)
    return F.transform(F.array(form), lambda x: F.when(x != "", F.sha2(x, 256)))[0]


def _copies(license_id: str, text: str) -> set[str]:
    """The wordings in which a licence's text is handed on."""
    terms, end, _ = text.partition(END_OF_TERMS)
    titles = ["", *(the + t for t in TITLES.get(license_id, ()) for the in ("", "The "))]
    out = set()
    for copy in (f"{title}\n\n{body}" for title in titles for body in {text, terms, terms + end}):
        for printing in PRINTINGS:
            out.add(functools.reduce(lambda x, words: x.replace(*words), printing, copy))
    return out


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, digest`` of the full texts in ``licences/`` and of one-line notices."""
    texts = [(p.stem, copy) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))
             for copy in sorted(_copies(p.stem, p.read_text(encoding="utf-8")))]
    texts += [(i, f"{opening} {the}{name}") for i, names in NAMES.items() for name in (*names, i)
              for opening in OPENINGS for the in ("", "the ")
              if opening or name != "Zlib"]  # the bare word is the library's name
    return (spark.createDataFrame(texts, "license_id string, text string")
            .select("license_id", digest(F.col("text")).alias("digest"))
            .groupBy("digest").agg(F.min("license_id").alias("license_id")))


def scan(docs: DataFrame, id_col: str, text_col: str, known: DataFrame | None = None) -> DataFrame:
    """``id, digest, license_id, notices`` for every document.

    ``license_id`` names the licence that the whole text is, ``notices`` those that a
    line of it is, each once and sorted. ``known`` (``digest, license_id``, each digest
    once) must be small enough for every task to hold. Null texts and texts without
    words match nothing and have a null digest. Rows that repeat an id share their notices.
    """
    known = F.broadcast(known_licenses(docs.sparkSession) if known is None else known)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = (rows.select("id", F.explode(F.split("text", "\n")).alias("line"))
             .select("id", digest(F.col("line")).alias("digest")))
    notices = (lines.join(known, "digest").groupBy(F.col("id").alias("__id"))
               .agg(F.sort_array(F.collect_set("license_id")).alias("notices")))
    whole = rows.select("id", digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    return whole.join(notices, F.col("id").eqNullSafe(F.col("__id")), "left").select(
        "id", "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
