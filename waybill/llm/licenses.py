"""Licences of files, from their own notices or the nearest directory above.

What a file says about its licence is compared with full licence texts, standard
headers, short notices and SPDX tags by the cosine of their TF-IDF vectors. A
word's rarity is taken from these templates, so a file's result does not depend
on the other files. A file without a notice of its own takes the licence of the
nearest directory above it that holds a licence file. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import materialise

UNKNOWN = "unknown"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program. If not, see https://www.gnu.org/licenses/."""
_GNU = {"AGPL-3.0": ("Affero General Public License", "3"), "GPL-1.0": ("General Public License", "1"),
        "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "LGPL-2.0": ("Library General Public License", "2"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
        "LGPL-3.0": ("Lesser General Public License", "3")}
_CREATIVE_COMMONS = {"CC-BY-4.0": ("BY", "Attribution"), "CC-BY-NC-4.0": ("BY-NC", "Attribution-NonCommercial"),
                     "CC-BY-SA-4.0": ("BY-SA", "Attribution-ShareAlike")}

#: Names, short notices and standard headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0>
        or the MIT license <LICENSE-MIT or http://opensource.org/licenses/MIT>, at your option.""",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""],
    "BSD-2-Clause": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "Licensed under CC0 1.0."],
    "ISC": ["ISC License", "Licensed under the ISC License."],
    "MIT": ["MIT License", "The MIT License (MIT)", "Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "Unlicense": ["The Unlicense", "Released into the public domain under the Unlicense."],
} | {
    licence: [f"GNU {name} version {version}", f"Licensed under the GNU {name}, version {version}.",
              f"This work is licensed under the GNU {name}, version {version}.",
              _GNU_HEADER.format(name=name, version=version)]
    for licence, (name, version) in _GNU.items()
} | {
    licence: [f"Licensed under CC {short} 4.0.", f"Creative Commons {name} 4.0 International Public License",
              f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    for licence, (short, name) in _CREATIVE_COMMONS.items()
}

_TAG = "SPDX-License-Identifier: "
_NOTICE = r"(?i)licen[sc]ed?\b|spdx-|creative commons"
# Words of which every paragraph of a licence or header has at least one.
_LEGAL = r"(?i)licen[sc]|spdx-|creative commons|copyright|permission|permitted|redistribut|warrant|public domain"
_LICENCE_FILE = r"(?i)^((un)?licen[sc]e|copying)[^/]*$"


def licence_templates() -> dict[str, list[str]]:
    """All texts that stand for a licence, by SPDX identifier."""
    texts = {f.stem: f.read_text("utf-8") for f in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}
    return {licence: [*notices, *([texts[licence]] if licence in texts else []),
                      *(_TAG + licence + end for end in (["", "-only", "-or-later"] if licence in _GNU else [""]))]
            for licence, notices in NOTICES.items()}


def _terms(text: Column) -> Column:
    """Lower-case words, numbers and version numbers of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"))


def _notices(text: Column, is_licence_file: Column) -> Column:
    """The parts of a file that may state its licence, from single lines to the whole text.

    Notices stand on one line or run over two, in a sentence, a paragraph, or
    neighbouring paragraphs such as a file's header. Lines of comment signs
    alone count as blank. Each licence of an SPDX expression is a part.
    """
    lines = F.split(text, r"\r?\n")
    pairs = F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.concat_ws(" ", a, b))
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)")
    legal = F.filter(paragraphs, lambda p: p.rlike(_LEGAL))
    sentences = F.flatten(F.transform(legal, lambda p: F.split(
        F.regexp_replace(p, r"\n[^\p{L}\p{N}\n]*", " "), r"(?<=[.!?;])\s+(?=\p{Lu})")))
    # A form feed marks where paragraphs that say nothing legal were.
    runs = F.split(F.array_join(F.transform(paragraphs, lambda p: F.when(
        p.rlike(_LEGAL), F.regexp_replace(p, "\f", " ")).otherwise("\f")), "\n"), "\f")
    tags = F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(r"(?i)spdx-license-identifier:([^\r\n]*)")),
        lambda t: F.transform(F.split(t, r"(?i)\s(?:or|and|with)\s"), lambda one: F.concat(F.lit(_TAG), one))))
    short = F.filter(F.concat(lines, pairs, sentences), lambda part: part.rlike(_NOTICE))
    whole = F.when(is_licence_file, F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(short, tags, legal, F.filter(runs, lambda r: r.rlike(_LEGAL)), whole)
    return F.array_distinct(F.transform(parts, lambda part: F.trim(F.regexp_replace(part, r"\s+", " "))))


def _weighted(texts: DataFrame, key: str, rarity: DataFrame, unknown: Column) -> DataFrame:
    """``key``, ``term``, its weight ``w`` in the text, and whether any template has it."""
    return (texts.select(key, F.explode(_terms(F.col("text"))).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("times"))
            .join(F.broadcast(rarity), "term", "left")
            .select(key, "term", ((F.log("times") + 1) * F.coalesce("rarity", unknown)).alias("w"),
                    F.col("rarity").isNotNull().alias("known")))


def match_notices(notices: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """``key``, ``licence``, ``similarity`` and ``extent`` of every notice close to a template.

    ``notices`` holds texts with a distinct ``key`` each. ``extent`` is the length
    of the template's vector: a full licence text says more than its name.
    """
    rows = [(i, licence, text) for i, (licence, text) in enumerate(
        (licence, text) for licence, texts in templates.items() for text in texts)]
    known = notices.sparkSession.createDataFrame(rows, "template int, licence string, text string")
    # The templates are a fixed short list, small enough for every executor.
    rarity = (known.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term")
              .agg((F.log((len(rows) + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("rarity")))
    unknown = F.log(F.lit(len(rows) + 1.)) + 1
    template = materialise(_weighted(known, "template", rarity, unknown)
                           .select("template", "term", F.col("w").alias("t")), "licence-templates")
    extents = (template.groupBy("template").agg(F.sqrt(F.sum(F.col("t") * F.col("t"))).alias("extent"))
               .join(known.select("template", "licence"), "template"))
    weighted = _weighted(notices, "key", rarity, unknown)
    square = F.col("w") * F.col("w")
    # No template is closer to a notice than the part of it that templates know at all.
    lengths = (weighted.groupBy("key").agg(F.sqrt(F.sum(square)).alias("length"),
                                           F.sqrt(F.sum(F.when(F.col("known"), square))).alias("shared"))
               .where(F.col("shared") >= F.col("length") * (least - 1e-9)).select("key", "length"))
    return (weighted.join(lengths, "key").join(F.broadcast(template), "term")
            .groupBy("key", "length", "template").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
            .join(F.broadcast(extents), "template")
            .withColumn("similarity", F.round(F.col("dot") / (F.col("length") * F.col("extent")), 9))
            .where(F.col("similarity") >= least)
            .groupBy("key").agg(F.max(F.struct("similarity", "licence", "extent")).alias("best"))
            .select("key", "best.licence", "best.similarity", "best.extent"))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = .8) -> DataFrame:
    """The licence of every file and where it comes from.

    ``files`` needs ``path`` (with ``/`` between names) and ``text``; other
    columns are ignored. Returns ``path``, ``licence`` (null if none is found),
    ``similarity`` of the notice, and ``found_in``: the file itself or the
    directory it inherits from. If a file has several notices, the one that
    shares most with its template wins, so a full text goes before a name in it;
    ties go to the later identifier. A licence file with a text that fits no template
    is ``unknown``, and so is what inherits from it. Null or empty texts have no notice of their own,
    a file with a null path returns with nothing found, and repeated rows return
    as often. An empty table gives an empty result.
    """
    name = F.element_at(F.split("path", "/"), -1)
    notices = materialise(files.where(F.col("path").isNotNull() & F.col("text").rlike(_LEGAL))
                          .select("path", F.explode(_notices(F.col("text"), name.rlike(_LICENCE_FILE))).alias("text"))
                          .withColumn("key", F.md5("text")), "licence-notices")
    matched = match_notices(notices.select("key", "text").distinct(), templates or licence_templates(), least)
    own = materialise(notices.select("path", "key").join(matched, "key").groupBy("path")
                      .agg(F.max(F.struct(F.round(F.col("similarity") * F.col("extent"), 6).alias("common"),
                                          "licence", "similarity")).alias("own")), "licence-files")

    # A licence file that no template fits still decides: what lies below is not under
    # the licence from further up.
    unread = (files.where(F.col("path").isNotNull() & name.rlike(_LICENCE_FILE) & F.col("text").rlike(r"\S"))
              .select("path").distinct().join(own, "path", "left_anti"))
    own = own.unionByName(unread.select("path", F.struct(
        F.lit(0.).alias("common"), F.lit(UNKNOWN).alias("licence"), F.lit(0.).alias("similarity")).alias("own")))

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    holders = (own.where(name.rlike(_LICENCE_FILE))
               .groupBy(folder.alias("above")).agg(F.max("own").alias("inherited")))
    # Each directory is resolved once, however many files it holds.
    parts = F.split("folder", "/")
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    inherited = (folders.select("folder", F.explode(F.transform(
                     F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
                 .distinct().join(holders, "above")
                 .groupBy("folder").agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("up")))
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("own.licence", "up.inherited.licence").alias("licence"),
                    F.coalesce("own.similarity", "up.inherited.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("up.above")).alias("found_in")))
