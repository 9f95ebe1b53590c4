"""Licences named or quoted in texts, recognised sentence by sentence.

Sentences are normalised to lower-case words and looked up among known
licence sentences.  What remains of a text is a short sequence of sentence
identifiers, which is matched against rules: a licence is present when its
identifiers follow one another in that sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table

# Names of the GNU licences, and the versions that notices of each state.
GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2", "2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
GNU_TERMS = "you can redistribute it and/or modify it under the terms of the "
PUBLISHED = "as published by the Free Software Foundation"

# Licence sentences by identifier, as their licences state them.  None contains
# a place where texts are cut.
SENTENCES = {
    "spdx-tag": "SPDX-License-Identifier:",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-foundation": "The ASF licenses this file to You under the Apache License, Version 2.0 "
                         "(the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "apache-short": "Licensed under the Apache License 2.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in "
                     "all copies or substantial portions of the Software.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2.",
    **{f"{key.lower()}-terms": f"{GNU_TERMS}{name} {PUBLISHED}" for key, (name, _) in GNU.items()},
    **{f"{key.lower()}-{v}-terms": f"{GNU_TERMS}{name} version {v} {PUBLISHED}."
       for key, (name, versions) in GNU.items() for v in versions},
    **{f"version-{v}-or-later": f"either version {v} of the License, or (at your option) any "
                                "later version." for v in ("2", "2.1", "3")},
    **{f"version-{v}": f"version {v} of the License." for v in ("2", "2.1", "3")},
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                  "v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose "
                   "with or without fee is hereby granted, provided that the above copyright "
                   "notice and this permission notice appear in all copies.",
    "cc0-notice": "Licensed under CC0 1.0.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright "
                      "and related and neighboring rights to this software to the public domain "
                      "worldwide.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without "
                 "modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may "
                 "be used to endorse or promote products derived from this software without "
                 "specific prior written permission.",
}

# Sentence sequences that establish a licence.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-foundation", "apache-use", "apache-copy")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-project",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-short",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-2.0-only", ("gpl2-notice",)),
    *((f"{key}-{v if '.' in v else v + '.0'}-{kind}", rule)
      for key, (_, versions) in GNU.items() for v in versions for kind, rule in (
          ("or-later", (f"{key.lower()}-terms", f"version-{v}-or-later")),
          ("only", (f"{key.lower()}-terms", f"version-{v}")),
          ("only", (f"{key.lower()}-{v}-terms",)))),
    ("MPL-2.0", ("mpl-notice",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
)
# Identifiers that may follow a tag, and the licences they stand for: those above,
# some that are usually only tagged, and the older names of the GNU licences.
IDENTIFIERS = {
    **{name: name for name, _ in RULES},
    **{name: name for name in ("0BSD", "BSL-1.0", "EPL-2.0", "Unlicense", "Zlib")},
    **{f"{key}-{v if '.' in v else v + '.0'}": f"{key}-{v if '.' in v else v + '.0'}-only"
       for key, (_, versions) in GNU.items() for v in versions},
}
# A rule that is part of a fuller one gives way to it.
FULLER = {"BSD-2-Clause": "BSD-3-Clause"}

# Every known sentence contains one of these words; texts without any are not cut up.
ANCHORS = r"(?i)licen[sc]e|copyright|permission|permitted"
# Comment marks and white space before the first word of a line.
MARKS = r"(?m)^[^\p{L}\p{N}\n]*+(?:(?:dnl|rem|REM)\b[^\p{L}\p{N}\n]*+)?"
# A sentence ends at a full stop, colon or semicolon before white space (not at
# "v. 2.0"), at a blank line, and before an address or the version of a licence,
# which notices set off in different ways.
STOPS = (r"(?<=[.:;!?])(?<!\bv\.)\s+|\n\s*\n|\s(?=<?https?://)"
         r"|\s(?=either\s+version\s)")
# A line with the first words of a known sentence begins one, whatever came before.
OPENINGS = "|".join(sorted({re.escape(" ".join(s.split()[:3])) for s in SENTENCES.values()
                            if s[0].isupper()}))
SENTENCE_END = rf"{STOPS}|\n(?={OPENINGS})"
LINE_END = rf"{STOPS}|\n"
# Many notices name their holder where the known sentence says "the copyright holder".
HOLDER = (r"(?is)\b(neither\s+the\s+name)s?(\s+of\s+).{1,1000}?"
          r"(\s+nor\s+the\s+names\s+of\s+its\s+contributors)")
# A tag may hold several identifiers, and "+" for later versions.
TAG = SENTENCES["spdx-tag"]
TAG_JOINT = rf"[ \t](?:OR|AND)[ \t]+(?<={TAG}[^\n]{{1,500}})"
LATER = r"(GPL-[0-9.]+)\+"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    names = {text: name for name, text in SENTENCES.items()} | {
        text: f"id-{name}" for text, name in IDENTIFIERS.items()}
    known = F.transform(F.array(*map(F.lit, names)), normalised)
    # Constant folding leaves one map literal.
    table = F.map_from_arrays(known, F.array(*map(F.lit, names.values())))
    found = F.transform(F.split(text, ends), lambda s: F.element_at(table, normalised(s)))
    return F.filter(found, lambda x: x.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, licenses and sentences for every row of (doc_id, text).

    ``licenses`` lists the licences found, each once; ``sentences`` the
    identifiers of the known sentences in order.  Sentences may run over
    several lines, also in source comments, and a notice may follow a line
    without a full stop.  Of a tag line every identifier known here counts.  Both lists are empty for a null text and for one
    that names no licence.  Repeated rows are scanned like any other, and
    other columns are ignored.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    hopeful = F.coalesce(text.rlike(ANCHORS), F.lit(False))
    single = F.when(text.contains(TAG), F.regexp_replace(
        F.regexp_replace(text, TAG_JOINT, f"\n{TAG} "), LATER, "$1-or-later")).otherwise(text)
    bare = F.regexp_replace(F.regexp_replace(single, MARKS, ""), HOLDER, "$1$2the copyright holder$3")
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.when(hopeful, sentence_ids(bare, SENTENCE_END)).otherwise(none).alias("sentences"),
        F.when(hopeful, sentence_ids(bare, LINE_END)).otherwise(none).alias("lines"))

    def holds(column: str, rule: tuple[str, ...]) -> Column:
        joined = F.concat(F.lit(","), F.array_join(column, ","), F.lit(","))
        return joined.contains(f",{','.join(rule)},")

    tagged = F.regexp_extract_all(F.array_join("lines", ","), F.lit("spdx-tag,id-([^,]+)"))
    named = F.array_distinct(F.concat(F.array_compact(F.array(*[
        F.when(holds("sentences", rule) | holds("lines", rule), name)
        for name, rule in RULES])), tagged))
    full = F.create_map(*[F.lit(x) for pair in FULLER.items() for x in pair])
    return found.withColumn("named", named).select(
        "doc_id",
        F.filter("named", lambda n: ~F.coalesce(
            F.array_contains("named", F.element_at(full, n)), F.lit(False))).alias("licenses"),
        F.when(F.size("sentences") >= F.size("lines"), F.col("sentences"))
        .otherwise(F.col("lines")).alias("sentences"))


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licenses(read_text_table(spark, sf_dir))
