"""License notices inside documents: MinHash bands over text windows, then containment.

Templates are grouped by size, and each group has its own windows, as long as its largest
template and starting at every word. With 24 bands of one MinHash value, a window that
holds a whole template shares a band with it with a probability above 0.9999999, and one
that holds four fifths of it above 0.9999. Retrieved windows are confirmed by exact
containment. Words are compared without punctuation, so notices in source comments count too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.sources.tables import read_table

BANDS = 24

# Notices as they appear in files and pages, by SPDX identifier; opening sentences of longer texts.
TEMPLATES: dict[str, str] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                         "file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
}

# Licenses as sentences name them: "licensed under the ..." or "released under the ...".
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License, Version 1.0",
    "EPL-2.0": "Eclipse Public License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Zlib": "zlib License",
}
_GNU = {"AGPL": ("Affero General", ["3"]), "GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"])}
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_AS_IS = ("IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
          "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS "
          "OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
          "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
          "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED. " + _AS_IS)

TEMPLATES |= {
    "Apache-2.0-notice": TEMPLATES["Apache-2.0-header"] + " You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                         "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                         "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                         "language governing permissions and limitations under the License.",
    "BSD-2-Clause-text": f"{TEMPLATES['BSD']} {_BSD}{_BSD_END}",
    "BSD-3-Clause-text": f"{TEMPLATES['BSD']} {_BSD}Neither the name of the copyright holder nor the names of its "
                         "contributors may be used to endorse or promote products derived from this software without "
                         f"specific prior written permission. {_BSD_END}",
    "BSL-1.0-header": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring "
                      "rights to this work.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT-full-text": TEMPLATES["MIT-text"] + " (the \"Software\"), to deal in the Software without restriction, including "
                     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
                     "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                     "subject to the following conditions: The above copyright notice and this permission notice shall be "
                     "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
                     "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
                     "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
                     "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
                     "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
                     "OTHER DEALINGS IN THE SOFTWARE.",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                      "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                 "binary, for any purpose, commercial or non-commercial, and by any means.",
    "Unlicense-opening": "This is free and unencumbered software released into the public domain.",
    "Zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                 "be held liable for any damages arising from the use of this software. Permission is granted to anyone to "
                 "use this software for any purpose, including commercial applications, and to alter it and redistribute "
                 "it freely, subject to the following restrictions:",
}
for _name, (_kind, _versions) in _GNU.items():
    for _v in _versions:
        _start = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  f"{_kind} Public License as published by the Free Software Foundation")
        _id = f"{_name}-{_v if '.' in _v else _v + '.0'}"
        TEMPLATES[f"{_id}-or-later-header"] = f"{_start}, either version {_v} of the License, or (at your option) any later version."
        TEMPLATES[f"{_id}-only-header"] = f"{_start}, version {_v} of the License."
for _id, _title in _CREATIVE.items():
    for _v, _port in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES[f"CC-{_id}-{_v}-license"] = f"licensed under a Creative Commons {_title} {_v} {_port} License."
        TEMPLATES.setdefault(f"CC-{_id}-{_v}", f"Licensed under CC {_id} {_v}.")
for _id, _title in _TITLES.items():
    for _verb in ("Licensed", "Released"):
        if f"{_verb} under the {_title}." not in TEMPLATES.values():
            TEMPLATES[f"{_id}-{_verb.lower()}"] = f"{_verb} under the {_title}."

_VERSION = re.compile(r"v?\d+(\.\d+)*\W*")

_U = np.uint64
_SEEDS = tokens.mix(np.arange(1, 2 * BANDS + 1, dtype=_U))


def _hashed(values: np.ndarray, band: int) -> np.ndarray:
    a, b = (_SEEDS[2 * band:][:2] >> _U(32)).astype(np.uint32)
    return ((values >> _U(32)).astype(np.uint32) ^ b) * (a | np.uint32(1))


class _Group:
    """Templates whose shingle counts lie between one power of two and the next.

    Each has a name, its shingles, and those of them that hold a version number.
    """

    def __init__(self, members: list[tuple[str, np.ndarray, np.ndarray]]):
        self.members = members
        self.width = max(len(s) for _, s, _ in members)
        self.lowest = [[_hashed(s, b).min() for b in range(BANDS)] for _, s, _ in members]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every i, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def _candidates(groups: list[_Group], found: tokens.Runs) -> Iterator[tuple[_Group, int, int]]:
    """Group, template number and first shingle of each window that shares a band with a template.

    Windows start at every shingle. Those that reach into the next text are cut when confirmed.
    """
    seen = set()
    padded = np.concatenate([found.values, np.full(max((g.width for g in groups), default=0), ~_U(0))])
    for band in range(BANDS):
        hashed = _hashed(padded, band)
        for g, group in enumerate(groups):
            lows = _window_minima(hashed, group.width)[:len(found.values)]
            for t, lowest in enumerate(group.lowest):
                seen.update((g, t, int(i)) for i in np.flatnonzero(lows == lowest[band]))
    for g, t, begin in sorted(seen):
        yield groups[g], t, begin


def _shingles(texts: list[str]) -> tokens.Runs:
    return tokens.distinct(tokens.shingles(tokens.bare_words(pa.array(texts, type=pa.string()))[0]))


def _groups(templates: Mapping[str, str]) -> list[_Group]:
    names = list(templates)
    sets = _shingles([templates[n] for n in names])
    by_size: dict[int, list] = {}
    for name, a, b in zip(names, sets.first[:-1], sets.first[1:]):
        if b > a:
            plain = _shingles([" ".join("?0" if _VERSION.fullmatch(w) else w for w in templates[name].split())]).values
            by_size.setdefault(1 << int(b - a).bit_length() - 1, []).append(
                (name, sets.values[a:b], np.setdiff1d(sets.values[a:b], plain)))
    return [_Group(members) for _, members in sorted(by_size.items())]


def _scan(templates: Mapping[str, str], containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(templates)
        for batch in batches:
            for start, stop in tokens.slices(batch.column(1)):
                words, places = tokens.bare_words(batch.column(1).slice(start, stop - start))
                found = tokens.shingles(words)
                passed = []
                for group, t, begin in _candidates(groups, found):
                    name, wanted, versions = group.members[t]
                    doc = int(np.searchsorted(found.first, begin, side="right")) - 1
                    window = found.values[begin:min(begin + group.width, found.first[doc + 1])]
                    inside = np.flatnonzero(np.isin(window, wanted))
                    met, at = np.unique(window[inside], return_index=True)
                    share = len(met) / len(wanted)
                    if share >= containment and (not len(versions) or np.isin(versions, met).any()):
                        first, last = begin + int(inside[0]), begin + int(inside[at.max()])
                        passed.append((-len(met), -share, last - first, first, name, doc))
                # Where several templates pass, the one that explains the most text is the notice.
                taken = np.zeros(len(found.values), dtype=bool)
                best: dict[tuple, float] = {}
                for _, share, length, first, name, doc in sorted(passed):
                    if not taken[first:first + length + 1].any():
                        taken[first:first + length + 1] = True
                        best[doc, name, int(places[words.first[doc] + first - found.first[doc]])] = -share
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([start + r[0] for r in rows], type=pa.int64())),
                     pa.array([r[1] for r in rows], type=pa.string()), pa.array([r[2] for r in rows], type=pa.int64()),
                     pa.array([best[r] for r in rows], type=pa.float64())],
                    ["id", "license", "first_word", "containment"])
    return run


def license_notices(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """One row per license notice found: id, ``license``, ``first_word`` (0-based) and ``containment``.

    A notice is found where a window holds at least ``containment`` of the template's distinct
    five-word shingles, one with its version number among them if it names one; case, punctuation and
    comment markers are ignored. Of templates that match the same words, the one that matches most is reported. Null, empty and blank texts have no notices; rows with
    a null id are reported with it; repeated rows are reported each. Templates without words are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    return (source.mapInArrow(_scan(dict(TEMPLATES if templates is None else templates), containment),
                              f"id {kind}, license string, first_word long, containment double")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, input_dir, "documents"))
