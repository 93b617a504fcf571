"""Licence notices in texts, by the Dice coefficient of word bigrams.

Every line and every paragraph of a text is a passage.  Two passages can only
reach a coefficient if their sizes are close, so a passage meets the templates
within those bounds that share a bigram with it, and no others.  Notices within
longer passages and licences of many paragraphs are found as stretches of as
many words as the template has, around places with enough of its rarer bigrams.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import table

_GNU_HEADER = (
    "This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General"
    " Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option)"
    " any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General"
    " Public License for more details.")

# Licence identifiers and the usual wording of their notices.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
)
# Headers of source files.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
     " compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
     " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
     ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for'
     " the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
     " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-3.0", _GNU_HEADER.format(":", "", "3")),
    ("GPL-2.0", _GNU_HEADER.format(";", "", "2")),
    ("LGPL-3.0", _GNU_HEADER.format(":", "Lesser ", "3")),
    ("LGPL-2.1", _GNU_HEADER.format(";", "Lesser ", "2.1")),
    ("AGPL-3.0", _GNU_HEADER.format(":", "Affero ", "3")),
)
# Whole licences, one file each.
TEXTS = tuple((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(
    resources.files("statemint.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name))
TEMPLATES = NOTICES + HEADERS + TEXTS

_WORD = re.compile(r"[^\W_]+")
_LINE = re.compile(r"[^\r\n]+")
_PARAGRAPH = re.compile(r"^[^\r\n]++(?:\r?\n[^\r\n]++)++", re.MULTILINE)


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words in lower case, with the edges of the text."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return Counter(zip(words, words[1:])) if len(words) > 2 else Counter()


class Matcher:
    """Finds the templates that a passage reaches ``least`` with."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = [(name, grams, grams.total()) for name, text in templates if (grams := bigrams(text))]
        self.by_bigram = defaultdict(set)
        for i, (_, grams, _) in enumerate(self.templates):
            for gram in grams:
                self.by_bigram[gram].add(i)
        sizes = [size for *_, size in self.templates] or [0]
        # 2 min(a, b) / (a + b) >= least bounds one size by the other.
        self.ratio = (2 - least) / least
        self.low, self.high = min(sizes) / self.ratio, max(sizes) * self.ratio

    def best(self, passage: str) -> tuple[str, float] | None:
        """Name and coefficient of the closest template; of equals, the first."""
        if passage.count(" ") + passage.count("\n") > 2 * self.high:
            words = sum(1 for _ in _WORD.finditer(passage))
            if words + 1 > self.high:
                return None
        grams = bigrams(passage)
        size = grams.total()
        if not self.low <= size <= self.high:
            return None
        found = None
        for i in sorted({i for gram in grams if gram in self.by_bigram for i in self.by_bigram[gram]}):
            name, own, own_size = self.templates[i]
            if own_size / self.ratio <= size <= own_size * self.ratio:
                dice = 2 * (grams & own).total() / (size + own_size)
                if dice >= self.least and (found is None or dice > found[1]):
                    found = name, dice
        return found


class Stretches:
    """Finds stretches of a text that have a template's number of words and reach ``least`` with it."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = []
        self.by_bigram = defaultdict(list)
        for name, text in templates:
            own = bigrams(text)
            size = own.total()
            absent = size - size * least / (2 - least)  # so many bigrams can be missing from a stretch
            rarer, n = [], 0
            for gram in sorted((g for g in own if all(g)), key=lambda g: (-len(g[0] + g[1]), g)):  # long words are rare
                if n >= 2 * absent:
                    break
                rarer.append(gram)
                n += own[gram]
            if rarer:
                for gram in rarer:
                    self.by_bigram[gram].append(len(self.templates))
                self.templates.append((name, own, size, max(1, math.ceil(n - absent - 1e-9))))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(name, coefficient, start, end)``; of overlapping stretches, the one with most in common with its template."""
        words = [*map(str.lower, _WORD.findall(text))]
        places = defaultdict(list)
        for at, known in enumerate(map(self.by_bigram.get, zip(words, words[1:]))):
            for i in known or ():
                places[i].append(at)
        found = []
        for i, hits in places.items():
            name, own, size, needed = self.templates[i]
            length = min(size - 1, len(words))
            done = 0
            for first, last in zip(hits, hits[needed - 1:]):
                if last - first <= length - 2:
                    begin, end = max(done, last - length + 2), min(first, len(words) - length) + 1
                    if begin < end:
                        found += [(-common, -dice, i, at, at + length)
                                  for common, dice, at in self._slide(words, own, size, length, begin, end)]
                        done = end
        taken = []
        for _, dice, i, first, past in sorted(found):
            if all(past <= a or b <= first for *_, a, b in taken):
                taken.append((self.templates[i][0], -dice, first, past))
        if not taken:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(name, dice, spans[a][0], spans[b - 1][1]) for name, dice, a, b in taken]

    def _slide(self, words: list[str], own: Counter, size: int, length: int, begin: int,
               end: int) -> Iterator[tuple[int, float, int]]:
        held = Counter(zip(words[begin:begin + length], words[begin + 1:begin + length]))
        inner = (held & own).total()
        for at in range(begin, end):
            if at > begin:
                gone, new = (words[at - 1], words[at]), (words[at + length - 2], words[at + length - 1])
                inner -= held[gone] <= own[gone]
                held[gone] -= 1
                inner += held[new] < own[new]
                held[new] += 1
            common = inner + (("", words[at]) in own) + ((words[at + length - 1], "") in own)
            dice = 2 * common / (length + 1 + size)
            if dice >= self.least:
                yield common, dice, at


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, license, similarity, start, end)`` of every notice in every row of ``docs``.

    A paragraph is compared if it has several lines, and its lines only if the
    paragraph itself is no notice.  Of overlapping notices, the longest counts, so
    a licence is one notice and not several.  Null and empty texts have none.  Rows that
    repeat an id each give their notices.  ``templates`` are few and held by every task.
    """

    def notices(matcher: Matcher, stretches: Stretches, text: str) -> list[tuple[str, float, int, int]]:
        taken = []
        for notice in sorted([*passages(matcher, text), *stretches.find(text)], key=lambda n: n[2] - n[3]):
            if all(notice[3] <= start or end <= notice[2] for *_, start, end in taken):
                taken.append(notice)
        return taken

    def passages(matcher: Matcher, text: str) -> Iterator[tuple[str, float, int, int]]:
        done = 0
        for m in _PARAGRAPH.finditer(text):
            if found := matcher.best(m.group()):
                yield from lines(matcher, text, done, m.start())
                yield *found, *m.span()
                done = m.end()
        yield from lines(matcher, text, done, len(text))

    def lines(matcher: Matcher, text: str, start: int, end: int) -> Iterator[tuple[str, float, int, int]]:
        for m in _LINE.finditer(text, start, end):
            if found := matcher.best(m.group()):
                yield *found, *m.span()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, stretches = Matcher(templates, least), Stretches(templates, least)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for notice in notices(matcher, stretches, text or "")]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [id_col, "license", "similarity", "start", "end"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, license string, similarity double, start long, end long")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return scan(table(spark, folder, "documents"))
