import textwrap

from shelfmart.llm.licences import RULES, SENTENCES, scan_licences
from tests.llm.rows import no_documents, odd_documents


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [list(zip(r.licences, r.rules)) for r in sorted(scan_licences(docs, "doc_id", "text").collect())]


def test_every_rule_is_found_in_its_own_text(spark):
    texts = [". ".join(SENTENCES[name][0] for name in names) + "." for _, _, names in RULES]
    plain = found(spark, texts)
    wrapped = found(spark, ["words without an end\n\n" + "\n".join(" * " + x for x in textwrap.wrap(t, 50)) + "\n\nmore" for t in texts])
    for (licence, rule, _), a, b in zip(RULES, plain, wrapped, strict=True):
        assert a == [(licence, rule)] and b == [(licence, rule)]


def test_named_licences_and_their_like(spark):
    assert found(spark, [
        "Some text without a full stop\nReleased under the MIT License.",
        "Some text. Licensed under CC BY-NC 4.0",
        "Licensed under the Apache License, Version 2.0.\nThis work is licensed under the GNU General Public License, version 3.",
        "He was released under the MIT License office.", "The licence is long.", None, "", "\x01\x01 . \n",
    ]) == [[("MIT", "named")], [("CC-BY-NC-4.0", "named")], [("Apache-2.0", "named"), ("GPL-3.0-only", "named")], [], [], [], [], []]


def test_choices_and_negation(spark):
    both = {"Apache-2.0", "MIT"}
    texts = [
        ("Licensed under the MIT License or the Apache License, Version 2.0, at your option.", both),
        ("Licensed under either of\n\n * Apache License, Version 2.0\n   (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)\n"
         " * MIT license\n   (LICENSE-MIT or http://opensource.org/licenses/MIT)\n\nat your option.\n", both),
        ("This crate is licensed under either the MIT License or the GPL v3.", {"MIT", "GPL-3.0-only"}),
        ("This project is not licensed under the GPL v3.", set()),
        ("It isn't released under the MIT License or the GPL v3.", set()),
        ("The tool is released under the MIT License. He studied at Harvard and MIT.", {"MIT"}),
        ("Under the bridge lie Boston and MIT.", set()),
    ]
    assert [{licence for licence, _ in row} for row in found(spark, [t for t, _ in texts])] == [want for _, want in texts]


def test_order_of_sentences_matters(spark):
    parts = [SENTENCES[name][0] for name in ("bsd-source", "bsd-grant", "bsd-binary")]
    assert found(spark, [". ".join(parts)]) == [[]]


def test_any_table(spark):
    docs = odd_documents(spark)
    assert scan_licences(docs, "doc_id", "text").count() == docs.count()
    assert scan_licences(no_documents(spark), "doc_id", "text").count() == 0


APACHE_HEADER = """#!/bin/sh
# Copyright 2020 Some Author
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
MIT_TEXT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    (1) Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.

    (2) Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the
    distribution.

    (3) Neither the name of Some Company Inc. nor the names of its
    contributors may be used to endorse or promote products derived from
    this software without specific prior written permission.
"""
LGPL_HEADER = """dnl Some Library is free software; you can redistribute it and/or
dnl modify it under the terms of the GNU Lesser General Public
dnl License as published by the Free Software Foundation; either
dnl version 2.1 of the License, or (at your option) any later version.
dnl
dnl This library is distributed in the hope that it will be useful,
"""
KERNEL_HEADER = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
 */
"""


def test_headers_and_texts_as_they_are_used(spark):
    one_line = [" ".join(t.replace("#", " ").split()) for t in (APACHE_HEADER, MIT_TEXT, BSD_TEXT)]
    assert found(spark, [APACHE_HEADER, MIT_TEXT, BSD_TEXT, *one_line, LGPL_HEADER, KERNEL_HEADER]) == [
        [("Apache-2.0", "file header")], [("MIT", "full text")], [("BSD-3-Clause", "full text")]] * 2 + [
        [("LGPL-2.1-or-later", "file header")], [("GPL-2.0-only", "file header")]]


def test_names_and_tags(spark):
    assert found(spark, [
        "Distributed under the MIT License.", "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.",
        "License: BSD-3-Clause", "It is released under the terms of the GNU AGPLv3.", "Licensed under the GPL v2 or later.",
        "// SPDX-License-Identifier: (GPL-2.0+ OR MIT) */\n", "<!-- SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note -->",
    ]) == [[("MIT", "named")], [("MIT", "named")], [("BSD-3-Clause", "named")], [("AGPL-3.0-only", "named")], [("GPL-2.0-or-later", "named")],
           [("GPL-2.0-or-later", "tag"), ("MIT", "tag")], [("GPL-2.0-only", "tag")]]
