"""Find licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
line and a few spellings.  With those levelled, equal texts have equal digests,
and a hash join finds them however many licences are known.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.session import table_path

# Spellings that mean the same in a licence, after punctuation has become spaces.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "https": "http", "favour": "favor", "organisation": "organization",
    "recognise": "recognize", "authorise": "authorize", "merchantibility": "merchantability",
    "copyright owner": "copyright holder", "per cent": "percent", "while ": "whilst ",
}
# One-line notices by which a text names its licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This file is licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
]
# Forms to fill in, such as "Copyright [yyyy] [name]", are copyright lines too.
_COPYRIGHT = r"^[^\p{L}\p{N}(©]*(copyright\b.*(\d|[<\[{]|\(c\)|©)|\(c\)|©|all rights reserved).*"
# Canonical lines that may stand above a licence, within its first TITLES lines.
_TITLE = (r"^(.{0,30}\blicense( mit| version 2 0)?|version \d.{0,20}|http www apache org licenses|"
          r"creative commons legal code|cc0 1 0 universal)$")
TITLES = 4
# A licence may stand in one paragraph with its title and copyright notice.  So it is also sought from
# its first OPENING words on, if at most so many characters come before them.
OPENING, PREFACE = 5, 200
# Canonical lines at which a licence may end, as what follows only tells how to apply it.
_END = r"^(end of terms and conditions|(appendix |addendum )?how to (apply|use) .*)$"


def known_licences() -> list[tuple[str, str]]:
    """Identifier and text of the licences that come with the library, and the notices above."""
    folder = Path(__file__).parent / "licences"
    return [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(folder.glob("*.txt"))] + NOTICES


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without blank ones and copyright lines.

    A long line that begins with a copyright notice holds more than that, and stays.
    """

    def canonical(line: Column) -> Column:
        out = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        for spelling, same in SPELLINGS.items():
            out = F.replace(out, F.lit(spelling), F.lit(same))
        return out

    lines = F.filter(F.split(F.lower(text), "\n"), lambda x: (F.length(x) > PREFACE) | ~F.rlike(x, F.lit(_COPYRIGHT)))
    return F.filter(F.transform(lines, canonical), lambda x: x != "")


def whole_texts(lines: Column, openings: Iterable[str] = ()) -> Column:
    """A text of canonical lines: all of it, without its titles, and from one of the ``openings`` on."""
    untitled = F.filter(lines, lambda x, at: (at >= TITLES) | ~F.rlike(x, F.lit(_TITLE)))
    opened = F.regexp_extract(F.array_join(lines, " "), rf"^.{{0,{PREFACE}}}?\b((?:{'|'.join(openings) or '$.'})\b.*)$", 1)
    return F.array(F.array_join(lines, " "), F.array_join(untitled, " "), opened)


def digests(texts: Column) -> Column:
    """SHA-256 of each text."""
    return F.transform(texts, lambda x: F.sha2(x.cast("binary"), 256))


def licence_digests(spark: SparkSession, known: Iterable[tuple[str, str]]) -> DataFrame:
    """``(digest, licence, opening)`` of each known text, with and without titles and appendix, one row per digest.

    ``opening`` is null for one-line notices.
    """
    rows = F.from_json(F.lit(json.dumps([{"licence": i, "text": t} for i, t in known])), "array<struct<licence:string,text:string>>")
    table = spark.range(1).select(F.inline(rows)).select("licence", canonical_lines(F.col("text")).alias("lines"))
    ends = F.filter(F.transform("lines", lambda x, at: F.when(F.rlike(x, F.lit(_END)), at)), lambda at: at > 0)
    table = table.select("licence", "lines", F.explode(F.concat(F.array(F.size("lines")), ends)).alias("end"))
    table = table.select("licence", F.explode(whole_texts(F.slice("lines", F.lit(1), F.col("end")))).alias("text"), "lines").where("text != ''")
    opening = F.when(F.size("lines") > 1, F.concat_ws(" ", F.slice(F.split("text", " "), 1, OPENING)))
    return table.groupBy(F.sha2(F.col("text").cast("binary"), 256).alias("digest")).agg(
        F.min("licence").alias("licence"), F.min(opening).alias("opening"))


def find_licences(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Licences of every document: ``key``, ``text_licence`` and ``notices``.

    ``text_licence`` is the licence that the whole text is, else null; ``notices``
    lists in order those that one of its lines is.  A text without either, or
    null, gives null and an empty list.  Rows with the same id are one document.
    """
    table = licence_digests(docs.sparkSession, known_licences() if known is None else known)
    openings = sorted(r.opening for r in table.where("opening is not null").select("opening").distinct().collect())
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    units = rows.where("text is not null").select("id", canonical_lines(F.col("text")).alias("lines"))
    # The first three are the whole text's.
    units = units.select("id", F.posexplode(digests(F.concat(whole_texts(F.col("lines"), openings), "lines"))).alias("at", "digest"))
    found = units.join(table.select("digest", "licence"), "digest").groupBy("id").agg(
        F.min(F.when(F.col("at") < 3, F.col("licence"))).alias("text_licence"),
        F.array_sort(F.collect_set(F.when(F.col("at") >= 3, F.col("licence")))).alias("notices"))
    none = F.array().cast("array<string>")
    return rows.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(key), "text_licence", F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return find_licences(spark.read.parquet(table_path(sf_dir, "documents")))
