"""Finding license notices in texts, also when words were changed, added or left out.

Text and template are aligned as in patience sorting: words that are unique in
both are anchors, the longest run of anchors in the same order is kept, and the
gaps between them are aligned the same way. The share of the template's words
that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_columns import TextFunction, with_text_columns

#: GNU licenses: the word after GNU, and the versions with the dates in their titles.
GNU = {
    "GPL": ("", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    "LGPL": ("Lesser ", {"2.1": "February 1999", "3.0": "29 June 2007"}),
    "AGPL": ("Affero ", {"3.0": "19 November 2007"}),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licenses that notices call by name.
NAMED = {
    "MIT": "MIT",
    "ISC": "ISC",
    "Zlib": "zlib",
    "BSL-1.0": "Boost Software",
    "BSD": "BSD",
    "BSD-2-Clause": "BSD 2-Clause",
    "BSD-3-Clause": "BSD 3-Clause",
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Notices and license texts by SPDX identifier, which a word for their form may follow.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD-2-Clause text": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "BSD-3-Clause text": f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense text": "This is free and unencumbered software released into the public domain.",
}
TEMPLATES |= {name: f"Released under the {called} License." for name, called in NAMED.items()}
for _name, (_kind, _versions) in GNU.items():
    for _version, _date in _versions.items():
        _called, _number = f"GNU {_kind}General Public License", _version.removesuffix(".0")
        TEMPLATES |= {
            f"{_name}-{_version}": f"This work is licensed under the {_called}, version {_number}.",
            f"{_name}-{_version} title": f"{_called} Version {_number}, {_date}",
            f"{_name}-{_version} header": f"""This program is free software: you can redistribute it and/or modify it
                under the terms of the {_called} as published by the Free Software Foundation, either version {_number}
                of the License, or (at your option) any later version. This program is distributed in the hope that it
                will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
                FITNESS FOR A PARTICULAR PURPOSE.""",
        }
for _name, _called in CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES |= {
            f"CC-{_name}-{_version}": f"Licensed under CC {_name} {_version}.",
            f"CC-{_name}-{_version} notice": f"""licensed under a Creative Commons {_called} {_version}
                International License""",
        }
TEMPLATES |= {f"{n} identifier": f"SPDX-License-Identifier: {n}" for n in list(TEMPLATES) if " " not in n and n != "BSD"}

#: Names that a text must hold if the template does.
NAMES = re.compile(rb"(?<![0-9a-z])(?:apache|mit|isc|zlib|boost|bsd|mozilla|mpl|eclipse|epl|gnu|[al]?gpl|cc|commons)(?![0-9a-z])")
#: Version numbers, which a text must hold in full; a last zero does not matter.
VERSION = re.compile(rb"\d+(?:\.\d+)*")
MORE_VERSION = re.compile(rb"(?:\.\d+)+")
#: For templates with the first word, what tells the members of their family apart: text and template must hold the same.
VARIANTS = [
    (b"gnu", re.compile(rb"gnu\W+(\w+)")),
    (b"cc", re.compile(rb"\b(nc|sa|nd)\b")),
    (b"commons", re.compile(rb"(non-?commercial|share-?alike|no-?deriv)")),
    (b"bsd", re.compile(rb"\b(clause)\b")),
    (b"redistributions", re.compile(rb"\b(endorse|advertising)\b")),
]

#: The share of a template's words that a text must hold in order.
MIN_COVERAGE = 0.8

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lower-cased bytes with everything that is not a word turned into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence of distinct ``values``."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [value], [k]
    chain = []
    k = ends[-1] if ends else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def aligned(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Positions of partner words in ``text`` and ``template``, increasing in both."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and text[i] == template[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and text[i_end - 1] == template[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        here, there = Counter(text[i:i_end]), Counter(template[j:j_end])
        place = {w: k for k, w in enumerate(text[i:i_end], i) if here[w] == 1 == there[w]}
        shared = [(place[w], k) for k, w in enumerate(template[j:j_end], j) if w in place]
        anchors = [shared[k] for k in longest_increasing([a for a, _ in shared])]
        pairs += anchors
        bounds = [(i - 1, j - 1), *anchors, (i_end, j_end)]
        if anchors:
            gaps += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(bounds, bounds[1:], strict=False) if b > a + 1 and d > c + 1]
    return sorted(pairs)


@dataclass(frozen=True)
class Template:
    """A license text as words, the words of which a covered text must hold at least one, and what it must say exactly."""

    name: str
    words: tuple[bytes, ...]
    seeds: dict[bytes, tuple[int, ...]]
    required: frozenset[bytes]
    variants: tuple[tuple[re.Pattern, frozenset[bytes]], ...]

    def named_in(self, data: bytes) -> bool:
        """Whether the lower-cased ``data`` names this license, and not a relative with most words in common."""
        return self.required <= exact_words(data) and all(told(p, data) == words for p, words in self.variants)


def exact_words(data: bytes) -> frozenset[bytes]:
    """License names and version numbers."""
    return frozenset([*NAMES.findall(data), *(v.removesuffix(b".0") for v in VERSION.findall(data))])


def told(pattern: re.Pattern, data: bytes) -> frozenset[bytes]:
    return frozenset(word.replace(b"-", b"") for word in pattern.findall(data))


def prepared(name: str, text: str, min_coverage: float) -> Template:
    """A license's name is the seed, or else the longest words, until a text without any would lack too much."""
    data = text.lower().encode()
    words = tuple(WORD.findall(data))
    required = exact_words(data)
    variants = tuple((pattern, told(pattern, data)) for family, pattern in VARIANTS if family in words)
    seeds: dict[bytes, tuple[int, ...]] = {}
    names = set(NAMES.findall(data))
    for word in sorted(set(words), key=lambda w: (w not in names, -len(w), w)):
        seeds[word] = tuple(k for k, w in enumerate(words) if w == word)
        if names or sum(map(len, seeds.values())) > (1 - min_coverage) * len(words) + 1e-9:
            break
    return Template(name, words, seeds, required, variants)


def notices(
    words: Sequence[bytes], places: Sequence[int], template: Template, min_coverage: float, part: Callable[[int, int], bytes]
) -> Iterator[tuple[int, int, float]]:
    """First word, end and coverage of every place in ``words`` that follows ``template``; none overlap.

    ``places`` are the positions of its seeds, and ``part`` gives the text from one word to another.
    """
    size = len(template.words)
    slack = size // 4 + 2
    done = 0
    for at in places:
        if at < done:
            continue
        best = (0.0, 0, 0)
        for offset in template.seeds[words[at]]:
            start = max(done, at - offset - slack)
            pairs = aligned(words[start : at - offset + size + slack], template.words)
            if pairs:
                best = max(best, (len(pairs) / size, -(start + pairs[0][0]), start + pairs[-1][0] + 1))
        coverage, start, end = best
        if coverage >= min_coverage and template.named_in(part(-start, end)):
            yield -start, end, coverage
            done = end


def characters(data: bytes, end: int) -> int:
    """Code points in the first ``end`` bytes."""
    return len(data[:end].decode("utf-8", "replace"))


class LicenseScanner:
    """Finds the templates in whole texts."""

    def __init__(self, templates: dict[str, str], min_coverage: float):
        self.templates = [prepared(n, t, min_coverage) for n, t in templates.items()]
        self.seeds = frozenset(w for t in self.templates for w in t.seeds)
        self.min_coverage = min_coverage

    def scan(self, text: str | None) -> list[dict]:
        """``license``, ``coverage``, ``start`` and ``end`` (code points) of each notice, by place."""
        data = (text or "").encode("utf-8", "replace").lower()
        words = data.translate(WORD_BYTES).split()
        places: dict[bytes, list[int]] = {}
        if not self.seeds.isdisjoint(words):
            for at, word in enumerate(words):
                if word in self.seeds:
                    places.setdefault(word, []).append(at)
        spans: list[tuple[int, int]] = []

        def part(first: int, end: int) -> bytes:
            """The text of these words, with the whole of a version number at its end."""
            if not spans:
                spans.extend(m.span() for m in WORD.finditer(data))
            last = spans[end - 1][1]
            more = MORE_VERSION.match(data, last) if data[last - 1 : last].isdigit() else None
            return data[spans[first][0] : more.end() if more else last]

        found = []
        for template in self.templates:
            at = sorted(k for seed in template.seeds for k in places.get(seed, ()))
            found += [(s, e, template.name, c) for s, e, c in notices(words, at, template, self.min_coverage, part)]
        return [
            {"license": name, "coverage": c, "start": characters(data, spans[s][0]), "end": characters(data, spans[e - 1][1])}
            for s, e, name, c in sorted(found)
        ]


def scan_licenses(
    df: DataFrame,
    templates: dict[str, str] | None = None,
    min_coverage: float = MIN_COVERAGE,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with ``notices``: the license notices in the whole of each text, and ``license``, the best covered.

    A notice counts from ``min_coverage`` of its template's words on, if it has
    the license's name, version and variant exactly; case, signs and line breaks
    do not matter, and one text may hold several. ``license``
    is null without any, and the first in the text in a tie. A null text has
    none. Repeated rows stay; clashing columns are replaced.
    """
    scanner = LicenseScanner(templates or TEMPLATES, min_coverage)

    def start() -> TextFunction:
        return lambda texts: [list(map(scanner.scan, texts))]

    found = with_text_columns(
        df, text, "notices array<struct<license:string,coverage:double,start:long,end:long>>", start, keep
    )
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"], -n["start"], n["license"].alias("license"))))
    return found.withColumn("license", best["license"])
