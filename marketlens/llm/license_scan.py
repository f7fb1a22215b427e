"""Find the licence of files by their text, or else by the nearest directory that has one.

Every line and paragraph of a file is compared with licence notices by the cosine of their TF-IDF
vectors. Only the notices' words need document frequencies; these are counted over all files,
and any other word weighs as much as one that a single file has. A unit whose known words can't
reach the threshold is passed over without building its vector.

Notices of related licences differ in a word or a number only, so the cosine finds the family and
the text tells the licence: its version, words such as Lesser, Affero or NonCommercial, and for BSD
the clauses that follow. A notice that names no version gives the family's name, such as ``GPL``. A
declared SPDX identifier counts before any notice.

A file named LICENSE, LICENCE, COPYING or NOTICE speaks for its directory and all below it. A file
without a notice takes the licence of the nearest such directory, found by joining each directory's
ancestors to the directories that have one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored
from marketlens.llm.web_pages import address_path, page_addresses

MIN_COSINE = 0.75

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
_GNU_NAMES = ["General Public License", "Lesser General Public License", "Library General Public License", "Affero General Public License"]
_CC_KINDS = ["", "-NonCommercial", "-ShareAlike", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"]
_CC_SHORT = ["", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_FORMS = ["{}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "This project is licensed under the terms of the {}"]


def _named(*names: str) -> list[str]:
    return [form.format(name) for name in names for form in _FORMS]


# Usual notices of common licences, under their SPDX identifiers; families are without a version.
NOTICES = {
    "MIT": [
        *_named("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache": [
        *_named("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL": [
        *_named(*[f"GNU {name}, version 3" for name in _GNU_NAMES], "GPL version 3", "GNU GPLv3", "GNU LGPL", "LGPLv3", "GNU AGPL", "AGPLv3"),
        *[_GNU.format(name) for name in _GNU_NAMES],
        *[f"GNU {name} Version 3, 29 June 2007" for name in _GNU_NAMES],
        "GNU General Public License Version 2, June 1991",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "BSD": [
        *_named("BSD 3-Clause License", "BSD License"),
        _BSD,
        _BSD + _BSD_CLAUSES,
        _BSD + _BSD_CLAUSES + _BSD_NAMES,
    ],
    "CC-BY": [
        *_named(*[f"CC BY{kind} 4.0" for kind in _CC_SHORT]),
        *_named(*[f"Creative Commons Attribution{kind} 4.0 International License" for kind in _CC_KINDS]),
        *[f"https://creativecommons.org/licenses/by{kind.lower()}/4.0/" for kind in _CC_SHORT],
    ],
    "MPL": [
        *_named("Mozilla Public License, version 2.0", "MPL 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "EPL": [
        *_named("Eclipse Public License, version 2.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "ISC": [
        *_named("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0-1.0": _named("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "Unlicense": [*_named("Unlicense"), "This is free and unencumbered software released into the public domain."],
}
_WORD = re.compile(r"[a-z]+")
_TOKEN = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"\b(?:versions?|v|licen[sc]es?|[al]?gplv?|apache|mpl|epl) ([0-9](?:\.[0-9])?)(?![0-9.])")
_CC_VERSION = re.compile(r"(?<![0-9.])[1-4](?:\.[05])?(?![0-9.])")
# What a piece of text near to a notice must say to be one: "License" alone is near to "MIT License".
_SAYS = {
    "MIT": r"\bmit\b|permission is hereby granted free of charge",
    "Apache": r"\bapache\b",
    "GPL": r"general public licen[sc]e|\b[al]?gplv?\b",
    "BSD": r"\bbsd\b|redistribution and use in source and binary forms",
    "CC-BY": r"\bby\b.*[0-9]|\bcc by\b|creative ?commons attribution|licenses by\b",
    "MPL": r"\bmozilla public\b|\bmpl\b",
    "EPL": r"\beclipse public\b",
    "ISC": r"\bisc\b|hereby granted provided that",
    "CC0-1.0": r"\bcc 0\b|\bcommons zero\b",
    "Unlicense": r"\bunlicense\b|\bunencumbered\b",
}
_FAMILIES = r"(?:[AL]?GPL|Apache|MPL|EPL|BSD|CC-BY(?:-NC)?(?:-SA|-ND)?)-[0-9][\w.+-]*"
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
_DECLARED = re.compile(rf"^[^\w\n]*(?:licen[sc]e[^\w\n]+(MIT|ISC|Unlicense|CC0-1\.0|{_FAMILIES})|({_FAMILIES}))[^\w\n]*$", re.I | re.M)
_DIRECTORY_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
# The BSD licences' terms and the clauses that tell them apart, across line breaks and comment signs.
_TERMS, _ADVERTISING, _ENDORSE = (
    re.compile(r"[\W_]+".join(words.split()), re.I)
    for words in ("redistribution and use in source and binary forms", "all advertising materials", "endorse or promote")
)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _tokens(text: str) -> str:
    """Words and numbers with single spaces between them, so that line breaks and comment signs don't matter."""
    return " ".join(_TOKEN.findall(text.lower()))


def declared_licence(text: str) -> str | None:
    """The SPDX identifier or expression that a file declares, without ``-only`` and ``-or-later``,
    which notices in words don't have either."""
    found = _SPDX.search(text) or _DECLARED.search(text)
    return re.sub(r"(-only|-or-later|\+)(?![\w.-])", "", next(filter(None, found.groups())), flags=re.I) if found else None


class Clauses:
    """Where the text of a file has the terms and clauses of BSD licences, looked up once."""

    def __init__(self, text: str) -> None:
        self.terms, self.advertising, self.endorse = ([m.start() for m in p.finditer(text)] for p in (_TERMS, _ADVERTISING, _ENDORSE))

    def licence(self, start: int) -> str:
        """The BSD licence whose notice begins at ``start``, by all of the text from there on."""
        at = bisect_left(self.terms, start)
        if at == len(self.terms):
            return "BSD"
        # The next licence's terms end this one's.
        span = self.terms[at], self.terms[at + 1] if at + 1 < len(self.terms) else math.inf
        has = lambda places: bisect_left(places, span[0]) < bisect_left(places, span[1])
        return "BSD-4-Clause" if has(self.advertising) else "BSD-3-Clause" if has(self.endorse) else "BSD-2-Clause"


def licence_name(family: str, notice: str) -> str | None:
    """The licence of a notice of ``family`` by its own words; ``BSD`` if it names no clauses.

    None if the notice doesn't name the family at all.
    """
    said = _tokens(notice)
    if not re.search(_SAYS[family], said):
        return None
    if family == "BSD":
        clauses = re.search(r"\b([0-4]) clause", said)
        return f"BSD-{clauses[1]}-Clause" if clauses else "BSD"
    if family == "CC-BY":
        kinds = {"-NC": r"\bby nc\b|non ?commercial", "-SA": r"\b(by|nc) sa\b|share ?alike", "-ND": r"\b(by|nc) nd\b|no ?deriv"}
        family += "".join(kind for kind, words in kinds.items() if re.search(words, said))
        version = _CC_VERSION.search(said)
        return f"{family}-{float(version[0])}" if version else family
    if family == "GPL":
        first = re.search(r"(affero|\bagpl)|(lesser|library general|\blgpl)|general public|\bgpl", said)
        family = "AGPL" if first[1] else "LGPL" if first[2] else "GPL"
    elif family not in ("Apache", "MPL", "EPL"):
        return family
    version = _VERSION.search(said)
    return f"{family}-{float(version[1])}" if version else family


class Templates:
    """TF-IDF vectors of the notices, and the licence whose notice is nearest to a piece of text."""

    def __init__(self, notices: dict[str, list[str]], frequencies: dict[str, int], files: int) -> None:
        self.families = notices == NOTICES
        self.rare = math.log(1 + files)
        self.weights = {w: math.log(1 + files / max(frequencies.get(w, 0), 1)) for texts in notices.values() for t in texts for w in _words(t)}
        self.vectors = [(name, self._unit(Counter(_words(t)))) for name, texts in notices.items() for t in texts]

    def _unit(self, counts: Counter) -> dict[str, float]:
        vector = {w: n * self.weights.get(w, self.rare) for w, n in counts.items()}
        length = math.sqrt(sum(v * v for v in vector.values())) or 1.0
        return {w: v / length for w, v in vector.items()}

    def nearest(self, words: list[str]) -> list[tuple[float, str]]:
        """The families with a notice near to ``words`` and its cosine, the nearest first."""
        known = Counter([w for w in words if w in self.weights])
        inside = sum((n * self.weights[w]) ** 2 for w, n in known.items())
        others = (len(words) - known.total()) * self.rare**2  # at least, as repeats weigh more
        if not inside or inside < MIN_COSINE**2 * (inside + others):
            return []
        vector, best = self._unit(Counter(words)), {}
        for name, t in self.vectors:
            best[name] = max(best.get(name, 0.0), sum(v * vector.get(w, 0.0) for w, v in t.items()))
        return sorted(((score, name) for name, score in best.items()), reverse=True)

    def scan(self, text: str | None) -> tuple[str | None, float]:
        """The licence that the text declares or that its line or paragraph nearest to a notice
        names, and the cosine. A version named elsewhere completes a notice without one."""
        text = text or ""
        declared = declared_licence(text)
        if declared:
            return declared, 1.0
        found, highest, paragraph, start, clauses = [], 0.0, [], 0, None
        for line in [*text.split("\n"), ""]:
            words = _words(line)
            if words:
                paragraph.append((start, words))
            start += len(line) + 1
            units = [(start - len(line) - 1, words)] if words else []
            if not words and len(paragraph) > 1:
                units.append((paragraph[0][0], [w for _, part in paragraph for w in part]))
            for at, unit in units:
                near = self.nearest(unit)
                highest = max([highest, *[score for score, _ in near[:1]]])
                end = min(start - 1, len(text))
                for score, name in [x for x in near if x[0] >= MIN_COSINE]:
                    if self.families:
                        name = licence_name(name, text[at:end])
                    if name == "BSD":
                        clauses = clauses or Clauses(text)
                        name = clauses.licence(at)
                    if name:
                        found.append((score, name))
                        break
            if not words:
                paragraph = []
        if not found:
            return None, min(highest, 1.0)
        score, name = max(found, key=lambda x: round(x[0], 9))
        whole = [x for x in found if re.sub(r"-[0-9].*$", "", x[1]) == name != x[1]]
        score, name = max(whole, key=lambda x: round(x[0], 9)) if whole else (score, name)
        return name, min(score, 1.0)


def _frequencies(files: DataFrame, notices: dict[str, list[str]]) -> tuple[dict[str, int], int]:
    """In how many files each word of the notices occurs, and the number of files."""
    vocabulary = sorted({w for texts in notices.values() for t in texts for w in _words(t)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, found, files = set(vocabulary), Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(_words(text or "")))
            files += len(batch)
        yield pd.DataFrame([*found.items(), ("", files)], columns=["word", "n"])

    rows = files.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts, counts.pop("", 0)


def own_licences(files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``files`` without its ``text``, with the ``licence`` that each text itself names or null, and
    ``score``, the cosine of its best piece. Null and empty texts have no notice.

    ``notices`` of your own are matched by their cosine only and give their licence as it is named.
    """
    notices = notices or NOTICES
    templates = files.sparkSession.sparkContext.broadcast((notices, *_frequencies(files, notices)))

    @F.pandas_udf("own string, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = Templates(*templates.value)
        for texts in batches:
            yield pd.DataFrame([vectors.scan(t) for t in texts], columns=["own", "score"])

    others = [c for c in files.columns if c not in ("text", "licence", "score", "_found")]
    scanned = stored(files.select(*others, scan("text").alias("_found")), "licence_notices")
    return scanned.select(*others, F.col("_found.own").alias("licence"), F.col("_found.score").alias("score"))


def pass_down(files: DataFrame) -> DataFrame:
    """``files`` (with ``path``, ``licence`` and ``score``) where those without a licence take that of
    the nearest directory above them that has one.

    Adds ``origin`` (``file``, ``directory`` or null) and ``licence_dir``, the directory that the
    licence was inherited from. A null path has no directory and inherits nothing. If files of one
    directory name several licences, the best match counts, then the first by name.
    """
    others = [c for c in files.columns if c not in ("licence", "origin", "score", "licence_dir", "_dir", "_spread")]
    # Files without a path match nothing; a number of their own keeps them from meeting in one task.
    spread = F.when(F.col("path").isNull(), F.monotonically_increasing_id()).otherwise(F.lit(-1))
    placed = files.select(*others, "licence", "score", F.regexp_replace("path", "/?[^/]*$", "").alias("_dir"), spread.alias("_spread"))
    speaks = F.regexp_extract("path", "[^/]*$", 0).rlike(_DIRECTORY_FILE) & F.col("licence").isNotNull()
    named = placed.where(speaks).groupBy(F.col("_dir").alias("above")).agg(F.min(F.struct(-F.col("score"), "licence")).alias("best"))
    parts = F.split("_dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        placed.select("_dir").where("_dir is not null").distinct()
        .withColumn("above", F.explode(F.array_distinct(ancestors)))
        .join(named, "above")
        .groupBy(F.col("_dir").alias("_in"))
        .agg(F.max_by(F.struct("above", "best.licence"), F.length("above")).alias("nearest"), F.min(F.lit(-1).cast("long")).alias("_none"))
    )
    own, nearest = placed["licence"], F.col("nearest.licence")
    return placed.join(inherited, (F.col("_dir") == F.col("_in")) & (F.col("_spread") == F.col("_none")), "left").select(
        *others,
        F.coalesce(own, nearest).alias("licence"),
        F.when(own.isNotNull(), "file").when(nearest.isNotNull(), "directory").alias("origin"),
        "score",
        F.when(own.isNull(), F.col("nearest.above")).alias("licence_dir"),
    )


def scan_licences(files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``files`` (with ``path`` and ``text``) without its text, with the ``licence`` of each file by its
    own text or else by its directories; see ``own_licences`` and ``pass_down`` for the columns."""
    return pass_down(own_licences(files, notices))


def site_licences(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The licence of each document of a website by its own text, or by the pages above it.

    Pages are the files of a tree: their address is the path, and a document lies where the page that
    shows it does. A page named like a licence file (``/tool/LICENSE``) speaks for all documents below
    its directory; other pages speak for nobody, so only such pages are read. Returns ``doc_id, path,
    licence, origin, score, licence_dir`` for every row of ``docs``.
    """
    name = F.regexp_extract(address_path(), "[^/]*$", 0)
    html = F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", "\n")
    notices = pages.where(name.rlike(_DIRECTORY_FILE)).select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit(False).alias("is_doc"), address_path().alias("page"), html.alias("text"))
    files = docs.select("doc_id", F.lit(True).alias("is_doc"), F.lit(None).cast("string").alias("page"), "text").unionByName(notices)
    # Texts are read and done with before documents meet their addresses.
    found, shown = own_licences(files), page_addresses(pages).select("shown", address_path().alias("at"))
    placed = found.join(shown, found["doc_id"] == shown["shown"], "left").withColumn("path", F.coalesce("page", "at"))
    return pass_down(placed.select("doc_id", "is_doc", "path", "licence", "score")).where("is_doc").drop("is_doc")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document, by its own text or by the licence pages above it."""
    return site_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "pages"))
