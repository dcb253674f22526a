"""Tests for detecting license notices embedded in text. All copyright holders are fictional."""

from dialscope.llm.corpus import read_table
from dialscope.llm.licenses import scan_licenses
from dialscope.llm.queries import document_licenses
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)

BSD = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote\n"
    " *    products derived from this software without specific prior written permission.\n",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software.\n#\n"
    "# The above copyright notice and this permission notice shall be included in\n# all copies of the Software.\n"
)
GNU = (
    "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the"
    " Free Software Foundation; either version {} of the License, or (at your option) any later version."
)

NOTICES = {
    "Copyright (c) 2020 Acme. All rights reserved.\n"
    + "".join(BSD): (
        "BSD-3-Clause LicenseRef-All-Rights-Reserved",
        "permissive",
    ),
    "".join(BSD[:3]): ("BSD-2-Clause", "permissive"),
    BSD[0] + BSD[2] + BSD[1]: ("", "unknown"),
    MIT: ("MIT", "permissive"),
    GNU.format("", 2): ("GPL-2.0-or-later", "copyleft"),
    GNU.format("Lesser ", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0+": (
        "Apache-2.0 GPL-2.0-or-later",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.": (
        "MIT",
        "permissive",
    ),
    "Distributed under GPLv3": ("GPL-3.0-only", "copyleft"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        "CC-BY-NC-SA-4.0",
        "restricted",
    ),
    "© 2021 Acme. All Rights Reserved.": ("LicenseRef-All-Rights-Reserved", "reserved"),
    "This file is not licensed under the MIT License.": ("", "unknown"),
    "She renewed her driving license near MIT.": ("", "unknown"),
    "Wir gehen mit dem Apache.": ("", "none"),
}


def test_detects_licenses_and_terms_from_notices(spark):
    docs_df = make_documents_df(
        spark, [f"{make_prose(1)}\n{notice}\n{make_prose(2)}" for notice in NOTICES]
    )
    actual = [
        (" ".join(row.licenses), row.terms)
        for row in sorted(scan_licenses(docs_df).collect())
    ]
    assert dict(zip(NOTICES, actual)) == NOTICES


def test_handles_edge_case_rows(spark):
    unpunctuated_text = LONG_TEXT.replace(".", "")
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT + MIT), (9, unpunctuated_text + MIT)]
        )
    )
    expected = [(doc_id, [], "none", []) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (doc_id, ["MIT"], "permissive", ["mit_permission", "mit_condition"])
        for doc_id in (8, 9)
    ]
    assert_same_rows(collect_tuples(scan_licenses(docs_df)), expected)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_substring_search(spark, data_root):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    data_dir = str(data_root / "sf0.01")
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ",".join(name for name in phrases if phrases[name] in text))
        for doc_id, text in docs
    ]
    assert_same_rows(
        collect_tuples(document_licenses(spark, data_dir), "doc_id", "licenses"),
        expected,
    )
