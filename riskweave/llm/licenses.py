"""Finds license notices in documents by conditional compression.

A block of text that says much the same as a license template shrinks when zstandard
may copy from that template.  Every candidate block is compressed with every template,
and the templates are tried in the order of what they save.  One counts if the exact
differences in wording confirm it: the notice keeps every word that tells the license
apart, adds none that turns its meaning, and differs in few others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_2 = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Common notices: license id, text, and the words that tell it from its relatives.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.", "apache 2.0 compliance"),
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", _MIT, "hereby granted charge"),
    ("MIT", f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.", "hereby granted charge sublicense"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License.", "bsd 2-clause"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License.", "bsd 3-clause"),
    ("BSD-2-Clause", _BSD, "redistribution source binary permitted"),
    ("BSD-2-Clause", _BSD_2, "redistribution retain reproduce"),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission.",
     "redistribution retain reproduce neither endorse promote"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
     "permission fee hereby granted appear"),
    ("GPL-2.0", _GNU.format("General Public License", 2), "gnu general 2 redistribute"),
    ("GPL-3.0", _GNU.format("General Public License", 3), "gnu general 3 redistribute"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1), "gnu lesser 2.1 redistribute"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3), "gnu lesser 3 redistribute"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3), "gnu affero 3 redistribute"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu general 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser general 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "gnu affero general 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    ("ISC", "Released under the ISC License.", "isc"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "cc0"),
    ("All-Rights-Reserved", "All rights reserved.", "all rights reserved"),
]
#: Creative Commons licenses: short and long name.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for _short, _long in CREATIVE_COMMONS:
    for _version, _port in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES += [(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.", f"cc {_short} {_version}".lower()),
                      (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_long} {_version} {_port} License.",
                       f"creative commons {_long} {_version}".lower())]
#: Licenses that texts name in many wordings, and the words that tell the name from others.
NAMES = [("Apache-2.0", "the Apache License, Version 2.0", "apache 2.0"), ("MIT", "the MIT License", "mit license"),
         ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2-clause"), ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3-clause"),
         ("GPL-2.0", "the GNU General Public License, version 2", "gnu general 2"),
         ("GPL-3.0", "the GNU General Public License, version 3", "gnu general 3"),
         ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "gnu lesser general 3"),
         ("AGPL-3.0", "the GNU Affero General Public License, version 3", "gnu affero general 3"),
         ("MPL-2.0", "the Mozilla Public License, version 2.0", "mozilla 2.0"), ("ISC", "the ISC License", "isc license")]
TEMPLATES += [(i, f"{how} under {name}.", telling) for how in ("Licensed", "Released", "Distributed", "Available")
              for i, name, telling in NAMES if f"{how} under {name}." not in {text for _, text, _ in TEMPLATES}]
TEMPLATES += [(i, f"SPDX-License-Identifier: {i}{more}", f"spdx-license-identifier {i}{more}".lower())
              for i in dict.fromkeys(i for i, _, _ in TEMPLATES if i != "All-Rights-Reserved")
              for more in (("", "-only", "-or-later") if "GPL" in i else ("",))]
HEADINGS = len(TEMPLATES)  # from here on templates count only where they are the whole block
TEMPLATES += [(i, name.removeprefix("the "), telling) for i, name, telling in NAMES]
FURTHER = len(TEMPLATES)  # from here on templates count only beside another notice of the block
TEMPLATES += [(i, f"{also} {name}", f"{also} {telling}") for also in ("or", "and") for i, name, telling in NAMES]
#: Added words that make another license of a notice, or none.
TURNING = set("not never no nor longer isn't cannot without unless lesser library affero noncommercial plate plates".split())
#: A block without any of these words is no candidate.
CUES = (r"(?i)licen[sc]e|permission\s+is\s+hereby|permission\s+to\s+use|redistribution\s+and\s+use|public\s+domain|creative\s+commons|\bcc\s+(?:by|0)"
        r"|released\s+under|rights\s+reserved")
SCHEMA = "block long, license string, saved double, n_differences long, differences string, notice string"
_PARAGRAPH = re.compile(r"\n[\s*#/;]*\n")
_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=[A-Z])")
#: Where the text of a whole license starts, and the disclaimer that ends its conditions.
_WHOLE = re.compile(r"permission\s+is\s+hereby\s+granted|permission\s+to\s+use,\s+copy|redistribution\s+and\s+use\s+in\s+source", re.I)
_DISCLAIMER = re.compile(r"th(?:e|is)\s+software\s+is\s+provided", re.I)
#: A disclaimer further away than this many sentences belongs to something else.
MOST_SENTENCES = 20


@dataclass(frozen=True)
class Finding:
    license: str
    saved: float
    n_differences: int
    differences: str


def _words(text: str) -> list[str]:
    return [w for word in text.lower().split() if (w := word.strip(".,;:!?()\"'*#/"))]


def _best_fit(template: list[str], words: list[str]) -> tuple[list[str], int, int]:
    """The fewest changes that turn the template into a part of the words, and where that part starts and ends."""
    costs = [[0] * (len(words) + 1)]
    for i, t in enumerate(template, 1):
        above, row = costs[-1], [i]
        for j, w in enumerate(words):
            row.append(above[j] if t == w else min(above[j + 1], row[j]) + 1)
        costs.append(row)
    i, end = len(template), min(range(len(words) + 1), key=costs[-1].__getitem__)
    changes, j = [], end
    while i:
        if j and template[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
        elif j and costs[i][j] == costs[i][j - 1] + 1:
            j -= 1
            changes.append(f"+{words[j]}")
        else:
            i -= 1
            changes.append(f"-{template[i]}")
    return changes[::-1], j, end


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    params = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=False, min_match=3)
    raw = [zstandard.ZstdCompressionDict(f" {text.lower()} ".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
           for _, text, _ in TEMPLATES]
    return (zstandard.ZstdCompressor(compression_params=params),
            [zstandard.ZstdCompressor(compression_params=params, dict_data=d) for d in raw])


@lru_cache(maxsize=20_000)
def scan_notices(block: str, most_differences: float = 0.34) -> tuple[Finding, ...]:
    """The licenses whose templates explain parts of the block, if the wording confirms them; the best first.

    ``saved`` is the share of the block's compressed size that the template saves; of notices that
    overlap, the one that saves most counts.  Differences are the template's words that the notice
    lacks (-) and further words within it (+); they may be up to ``most_differences`` of the template's
    words.  "Not licensed under" is no notice.
    """
    data, words, places = " ".join(block.lower().split()).encode(), _words(block), {}
    for at, word in enumerate(words):
        places.setdefault(word, []).append(at)
    plain, conditional = _compressors()
    alone = len(plain.compress(data))
    ranked = sorted((i >= FURTHER, len(c.compress(data)), i) for i, c in enumerate(conditional))
    kept: list[tuple[int, int, Finding]] = []
    for further, size, i in ranked:
        license_id, text, telling = TEMPLATES[i]
        telling, template = set(telling.split()), _words(text)
        if (size >= alone or not telling <= places.keys() or further and not kept or license_id in {k[2].license for k in kept}
                or HEADINGS <= i < FURTHER and len(words) > len(template) + 1):
            continue
        end = 0
        for at in min((places[t] for t in telling), key=len):  # the notice is around one of these
            if at < end:
                continue
            first, end = max(0, at - 2 * len(template)), at + 2 * len(template)
            changes, a, b = _best_fit(template, words[first:end])
            a, b = first + a, first + b
            added = {c[1:] for c in changes if c[0] == "+"} | set(words[max(0, a - 3):a]) | set(words[b:b + 1]) & {"plate", "plates"}
            if (len(changes) <= most_differences * len(template) and not {f"-{t}" for t in telling} & set(changes)
                    and not added & TURNING and all(b <= k[0] or a >= k[1] for k in kept)):
                kept.append((a, b, Finding(license_id, round((alone - size) / alone, 4), len(changes), " ".join(changes))))
                break
    return tuple(k[2] for k in kept)


def scan_block(block: str, most_differences: float = 0.34) -> Finding | None:
    """The license whose template explains the block best, if there is one."""
    return next(iter(scan_notices(block, most_differences)), None)


def blocks(text: str) -> Iterator[tuple[int, str]]:
    """Numbered candidate blocks: the sentences of each paragraph, whose lines may be wrapped.

    The conditions of a whole license text, up to its disclaimer, are one block.
    """
    sentences = [s for paragraph in _PARAGRAPH.split(text) for s in _SENTENCE.split(paragraph)]
    at = 0
    while at < len(sentences):
        end = at + 1
        if _WHOLE.search(sentences[at]):
            end = next((i for i in range(at + 1, min(len(sentences), at + MOST_SENTENCES)) if _DISCLAIMER.search(sentences[i])), end)
        yield at, "\n".join(sentences[at:end])
        at = end


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found in ``docs``: its block, license, saving and wording differences.

    A document may have several notices, also within one block, or none.  Null and empty texts have no
    notice; rows that repeat an id are scanned each.
    """
    cue = re.compile(CUES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, number, f.license, f.saved, f.n_differences, f.differences, block.strip())
                    for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist())
                    for number, block in blocks(text) if cue.search(block) for f in scan_notices(block)]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = [id_col, *(part.split()[0] for part in SCHEMA.split(", "))]
    types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.string(), pa.string()]
    candidates = docs.select(id_col, text_col).filter(F.col(text_col).rlike(CUES))
    return candidates.mapInArrow(scan, f"`{id_col}` long, {SCHEMA}")
