"""Usual licence notices, wrapped over lines and in source comments."""

import re
import textwrap

import pytest

from ordersmith.llm import licenses

GNU = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU "
       "{} as published by the Free Software Foundation{} either version {} of the License, or (at "
       "your option) any later version.\n\n{} is distributed in the hope that it will be useful, "
       "but WITHOUT ANY WARRANTY.")
APACHE = ("you may not use this file except in compliance with the License. You may obtain a copy of "
          "the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by "
          "applicable law or agreed to in writing, software is distributed on an \"AS IS\" BASIS.")
KNOWN = licenses.SENTENCES
NOTICES = [
    ("GPL-3.0-or-later", GNU.format("This program", ":", "General Public License", ",", "3", "It")),
    ("GPL-2.0-or-later", GNU.format("This program", ";", "General Public License", ";", "2", "It")),
    ("LGPL-2.1-or-later",
     GNU.format("This library", ";", "Lesser General Public License", ";", "2.1", "It")),
    ("LGPL-3.0-or-later", GNU.format("Tool", ":", "Lesser General Public License", ",", "3", "It")),
    ("AGPL-3.0-or-later",
     GNU.format("This program", ":", "Affero General Public License", ",", "3", "It")),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under "
                     "the terms of the GNU General Public License version 2 as published by the Free "
                     "Software Foundation."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under "
                     "the terms of the GNU General Public License as published by the Free Software "
                     "Foundation; version 2 of the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."),
    ("ISC", KNOWN["isc-grant"] + "\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"."),
    ("CC0-1.0", KNOWN["cc0-dedication"] + " This software is distributed without any warranty."),
    ("MIT", KNOWN["mit-grant"] + "\n\n" + KNOWN["mit-condition"]),
    ("BSD-3-Clause", KNOWN["bsd-grant"] + "\n\n1. " + KNOWN["bsd-source"] + "\n\n2. "
     + KNOWN["bsd-binary"] + "\n\n3. " + KNOWN["bsd-names"]),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); " + APACHE),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
                   "license agreements. See the NOTICE file distributed with this work for additional "
                   "information regarding copyright ownership. The ASF licenses this file to You "
                   "under the Apache License, Version 2.0 (the \"License\"); " + APACHE),
]


def test_usual_notices_are_found_however_they_are_set(spark):
    rows = []
    for name, notice in NOTICES:
        lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, 70), ""]]
        for before in (["Copyright (c) 2024 A. Writer", ""], ["Copyright (c) 2024 A. Writer"]):
            for mark in ("", " * ", "# ", "// ", "dnl "):
                rows.append((len(rows), "\n".join((mark + x).rstrip() for x in before + lines), name))
        rows.append((len(rows), "no stop\n" + " ".join(notice.split("\n\n")), name))
    table = spark.createDataFrame(rows, "doc_id long, text string, name string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert [(text, got[i]) for i, text, name in rows if got[i] != [name]] == []


@pytest.mark.parametrize("name", licenses.SENTENCES)
def test_no_known_sentence_is_cut(name):
    assert len(re.split(licenses.SENTENCE_END, licenses.SENTENCES[name])) == 1


def test_named_holders_and_readme_sentences(spark):
    grant, source, binary, names = (licenses.SENTENCES[f"bsd-{k}"] for k in (
        "grant", "source", "binary", "names"))
    texts = {
        "BSD-3-Clause": [" ".join([grant, source, binary, names.replace("the copyright holder", who)])
                         for who in ("the University", "Example, Inc. and\n * Sons", "the copyright holder")],
        "BSD-2-Clause": [" ".join([grant, source, binary])],
        "MIT": ["Tools.\nThis project is licensed under the MIT License.\n"],
        "Apache-2.0": ["Licensed under the Apache License 2.0."],
        "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0\nInternational License."],
    }
    rows = [(t, name) for name, some in texts.items() for t in some]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert got == {i: [name] for i, (_, name) in enumerate(rows)}


def test_tag_lines(spark):
    tag = "SPDX-License-Identifier:"
    texts = {
        f"// {tag} MIT": ["MIT"],
        f"/* {tag} GPL-2.0 */\nint x;": ["GPL-2.0-only"],
        f"# {tag} GPL-2.0+\nimport os": ["GPL-2.0-or-later"],
        f"<!-- {tag} BSD-2-Clause -->\n<p>": ["BSD-2-Clause"],
        f"# {tag} (MIT OR Apache-2.0) AND Zlib\n": ["MIT", "Apache-2.0", "Zlib"],
        f"Copyright 2024 A. Writer\n{tag} LGPL-2.1-or-later\n\nMIT": ["LGPL-2.1-or-later"],
        f"{tag} Unheard-Of-1.0": [],
        "Our license list:\nMIT\nISC": [],
        f"{tag}": [],
        "Released under the\nMIT License.": ["MIT"],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert got == dict(enumerate(texts.values()))
