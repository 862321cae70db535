"""Licence recognition from sentences.

Texts are cut into sentences, and each normalised sentence that is known maps
to an identifier.  Ordered rules then match runs of identifiers: a licence text
is a sequence of its sentences, a notice a single one.  Comment marks count for
nothing, a copyright line is a sentence of its own, and lines of an unknown sentence
are tried together too.  An SPDX line names its licences itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from walletscope.llm.storage import keyed_schema
from walletscope.session import ship_package

#: Sentences of common licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl2-header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
#: Licences and the sentences that make them up, in order.
RULES = [
    ("MIT", ("mit-grant", "mit-condition", "mit-warranty", "mit-liability")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-2.0-or-later", ("gpl2-header",)),
    ("GPL-3.0-or-later", ("gpl3-header",)),
    ("LGPL-2.1-or-later", ("lgpl2-header",)),
    ("LGPL-3.0-or-later", ("lgpl3-header",)),
    ("AGPL-3.0-or-later", ("agpl3-header",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl2-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl-title",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("MPL-2.0", ("mpl-header",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
]
#: Every known sentence holds one of these, so texts without them need no closer look.
ANCHORS = ("permi", "licen", "warrant", "liable", "redistribut", "endorse", "public domain", "reserved", "copyright notice")
#: Recognised sentences of one licence may have this many others between them, such as list numbers.
GAP = 2

_NOT_WORD = re.compile(r"[^a-z0-9]+")
_COPYRIGHT = r"(?i:copyright[ \t]+(?:\(c\)|©|\d{4}|by\b|the\b))"
_SPDX = r"SPDX-License-Identifier:"
# A colon within a sentence is followed by a small letter.
_END = r"[.!?]\s|:\s(?![^\w]*[a-z])"
_SENTENCE = re.compile(
    rf"{_SPDX}[^\n]*|{_COPYRIGHT}(?:(?!{_END}|\n)[\s\S])*[.!?:]?"
    rf"|\w(?:(?!{_END}|\n[^\w\n]*(?:\n|{_COPYRIGHT}|{_SPDX}))[\s\S])*[.!?:]?"
)
_SPDX_NAME = re.compile(r"(?<!WITH )(?<![\w.+-])(?!(?:AND|OR|WITH)\b)[A-Za-z][\w.+-]*[\w+]")
_HOLDER = re.compile(r"(?<=^neither the name of ).{1,100}?(?= nor the names of its contributors )")


def normalise(sentence: str) -> str:
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


# A known sentence may itself hold a full stop; it ends where the splitting would end it.
_KNOWN = {normalise(_SENTENCE.match(text)[0]): name for name, text in SENTENCES.items()}
_FIRST_WORDS = {sentence.split()[0] for sentence in _KNOWN}
_LONGEST = max(map(len, _KNOWN)) + 100


def _identify(normalised: str) -> str | None:
    """The identifier of a sentence, whoever the named holder of the rights is."""
    return _KNOWN.get(_HOLDER.sub("the copyright holder", normalised))


def _known_lines(sentence: str, start: int) -> Iterator[tuple[str | None, int, int]]:
    """Known sentences among the runs of lines of an unknown one, the longest first, and the other lines."""
    lines = sentence.split("\n")
    words = [normalise(line) for line in lines]
    at = 0
    while at < len(lines):
        name, last, joined = None, at, ""
        if words[at].partition(" ")[0] in _FIRST_WORDS:
            for i in range(at, len(lines)):
                joined = f"{joined} {words[i]}".strip()
                if len(joined) > _LONGEST:
                    break
                if found := _identify(joined):
                    name, last = found, i
        length = sum(map(len, lines[at : last + 1])) + last - at
        yield name, start, start + length
        start += length + 1
        at = last + 1


def known_sentences(text: str) -> list[tuple[str | None, int, int]]:
    """The identifier (None: unknown) and span of each sentence; an unknown one is also tried line by line."""
    found: list[tuple[str | None, int, int]] = []
    for m in _SENTENCE.finditer(text):
        start, end = m.span()
        if m[0].startswith(_SPDX):
            found += [(f"{_SPDX}{name}", start, end) for name in _SPDX_NAME.findall(m[0][len(_SPDX) :])]
        elif (name := _identify(normalise(m[0])) if end - start <= 3 * _LONGEST else None) or "\n" not in m[0]:
            found.append((name, start, end))
        else:
            found += _known_lines(m[0], start)
    return found


def match_rules(sentences: list[tuple[str | None, int, int]], gap: int = GAP) -> list[tuple[str, int, int]]:
    """Licences and their spans, from the left, the rule with the most sentences first."""
    known = [(i, *s) for i, s in enumerate(sentences) if s[0]]
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))
    found, at = [], 0
    while at < len(known):
        if known[at][1].startswith(_SPDX):
            found.append((known[at][1][len(_SPDX) :], *known[at][2:]))
            at += 1
            continue
        for licence, names in rules:
            run = known[at : at + len(names)]
            if tuple(s[1] for s in run) == names and all(b[0] - a[0] <= gap + 1 for a, b in zip(run, run[1:])):
                found.append((licence, run[0][2], run[-1][3]))
                at += len(names)
                break
        else:
            at += 1
    return found


def find_licenses(text: str) -> list[dict]:
    """Licences with their spans in code points, end exclusive."""
    lower = text.lower()
    if not any(anchor in lower for anchor in ANCHORS):
        return []
    return [{"license": licence, "start": start, "end": end} for licence, start, end in match_rules(known_sentences(text))]


_MATCHES = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([find_licenses(text.as_py() or "") for text in batch.column(1)], _MATCHES)
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "matches"])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``matches`` (license, start, end) of every row.

    Null and empty texts have no matches; repeated rows come back as often as
    they occur.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    schema = keyed_schema(docs, id_column, "matches array<struct<license:string,start:int,end:int>>")
    return docs.select(id_column, text_column).mapInArrow(_scan, schema)
