"""Find licences by their sentences.

Texts are cut into sentences and normalised.  Known sentences become identifiers,
and rules say which sequences of identifiers make a licence.  A long rule, such as
a licence's full text, comes before the short ones that it contains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
        "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = [("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]


def _named(*names: str) -> list[str]:
    return [f"Licensed under the {name}" for name in names]


def _gnu_sentences(short: str, version: str) -> dict[str, list[str]]:
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_GNU[short]}"
    by = "as published by the Free Software Foundation"
    later = "or (at your option) any later version"
    key = f"{short.lower()}-{version}"
    return {
        f"{key}-later": [f"{free} {by}, either version {version} of the License, {later}", f"{free} {by}; either version {version}, {later}",
                         f"{free}, version {version}, {later}"],
        f"{key}-only": [f"{free} version {version} {by}", f"{free} {by}, version {version} of the License", f"{free} {by}, version {version}"],
        f"{key}-named": _named(f"{short} {version}"),
        f"{key}-later-named": _named(f"{short} {version} or later"),
    }


# Identifiers and their sentences, as they are written in the licences.
SENTENCES = {
    "apache-2-named": ["Licensed under the Apache License, Version 2.0",
                       "Apache License, Version 2.0", *_named("Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0",
                                                              "Apache 2", "Apache v2", "Apache Software License 2.0")],
    "apache-2-comply": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                        'compliance with the License',
                        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use '
                        'this file except in compliance with the License'],
    "apache-2-copy": ["You may obtain a copy of the License at"],
    "apache-2-as-is": ['Unless required by applicable law or agreed to in writing, software distributed under the License is '
                       'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'],
    "mit-named": ["Released under the MIT License", "MIT License", "The MIT License", "The MIT License (MIT)", *_named("MIT")],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                  'documentation files (the "Software"), to deal in the Software without restriction, including without '
                  'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of '
                  'the Software, and to permit persons to whom the Software is furnished to do so, subject to the following '
                  'conditions'],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                   "portions of the Software",
                   "The above copyright notice and this permission notice (including the next paragraph) shall be included in all "
                   "copies or substantial portions of the Software"],
    "mit-as-is": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
                  'LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT'],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission",
                  "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission"],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement"],
    "bsd-3-named": _named("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD-3-Clause") + ["BSD 3-Clause License"],
    "bsd-2-named": _named("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD-2-Clause") + ["BSD 2-Clause License"],
    "apache-2-terms": ['"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
                       'Sections 1 through 9 of this document'],
    "gpl-3-text": ["The GNU General Public License is a free, copyleft license for software and other kinds of works"],
    "gpl-2-text": ["This General Public License applies to most of the Free Software Foundation's software and to any other "
                   "program whose authors commit to using it"],
    "lgpl-3-text": ["This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
                    "the GNU General Public License, supplemented by the additional permissions listed below"],
    "lgpl-2.1-text": ["This license, the Lesser General Public License, applies to some specially designated software "
                      "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it"],
    "agpl-3-text": ["The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                    "specifically designed to ensure cooperation with the community in the case of network server software"],
    **{name: texts for gnu in _GNU_VERSIONS for name, texts in _gnu_sentences(*gnu).items()},
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "isc-named": _named("ISC") + ["ISC License"],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                   "granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "unlicense-named": _named("Unlicense"),
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                   "to alter it and redistribute it freely, subject to the following restrictions"],
    "boost-grant": ['Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software '
                    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
                    'distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to '
                    'permit third-parties to whom the Software is furnished to do so, all subject to the following'],
    "boost-named": ["Distributed under the Boost Software License, Version 1.0"],
    "epl-2-named": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                    "2.0 which is available at", *_named("Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0")],
    "mpl-2-text": ['"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns '
                   'Covered Software'],
    "mpl-2-named": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-4-named": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 "
                      "International License"],
    "cc-by-sa-4-named": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons "
                         "Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4-named": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                         "Attribution-NonCommercial 4.0 International License"],
    "cc0-named": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0"],
    "reserved": ["All rights reserved"],
}


def _spdx(short: str, version: str) -> str:
    return f"{short}-{version if '.' in version else version + '.0'}"


# Licences in the order in which their rules are tried, with the sentences that make them.
RULES = [
    ("MIT", "full text", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("BSD-4-Clause", "full text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", "full text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", "full text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", "full text", ["apache-2-terms"]),
    ("Apache-2.0", "file header", ["apache-2-comply", "apache-2-copy", "apache-2-as-is"]),
    # A GNU licence ends with the header that it suggests, which is no choice of a version.
    *[(f"{_spdx(*gnu)}-only", "full text", names) for gnu in _GNU_VERSIONS for key in [f"{gnu[0].lower()}-{gnu[1]}"]
      for names in ([f"{key}-text", f"{key}-later"], [f"{key}-text"])],
    *[(f"{_spdx(*gnu)}-{end}", rule, [f"{gnu[0].lower()}-{gnu[1]}-{name}"]) for gnu in _GNU_VERSIONS for end, rule, name in (
        ("or-later", "file header", "later"), ("only", "file header", "only"))],
    ("ISC", "full text", ["isc-grant"]),
    ("0BSD", "full text", ["0bsd-grant"]),
    ("Unlicense", "full text", ["unlicense"]),
    ("Zlib", "full text", ["zlib-grant"]),
    ("BSL-1.0", "full text", ["boost-grant"]),
    ("MPL-2.0", "full text", ["mpl-2-text", "mpl-2-named"]),
    ("MPL-2.0", "full text", ["mpl-2-text"]),
    ("MPL-2.0", "file header", ["mpl-2-named"]),
    ("Apache-2.0", "named", ["apache-2-named"]),
    ("MIT", "named", ["mit-named"]),
    *[(f"{_spdx(*gnu)}-{end}", "named", [f"{gnu[0].lower()}-{gnu[1]}-{name}"]) for gnu in _GNU_VERSIONS
      for end, name in (("or-later", "later-named"), ("only", "named"))],
    ("BSD-3-Clause", "named", ["bsd-3-named"]),
    ("BSD-2-Clause", "named", ["bsd-2-named"]),
    ("ISC", "named", ["isc-named"]),
    ("Unlicense", "named", ["unlicense-named"]),
    ("BSL-1.0", "named", ["boost-named"]),
    ("EPL-2.0", "named", ["epl-2-named"]),
    ("CC-BY-4.0", "named", ["cc-by-4-named"]),
    ("CC-BY-SA-4.0", "named", ["cc-by-sa-4-named"]),
    ("CC-BY-NC-4.0", "named", ["cc-by-nc-4-named"]),
    ("CC0-1.0", "named", ["cc0-named"]),
    ("All rights reserved", "named", ["reserved"]),
]

# A sentence ends before white space, except after the "v." of a version and in "Inc. nor",
# at the colon before a list of conditions, and at an address.
# Patterns start with what is rare, as they are tried at every character.
_SENTENCE_END = (r"[.!?]++(?<!\bv[.])[\x22')\]]*\s++(?![^\p{L}\p{N}]*nor\b)"
                 r"|:(?<=(?:conditions|met|following|restrictions|acknowledgement):)\s+"
                 r"|<?https?://[^\s>]+>?")
# Comment marks that are words; all others are neither letters nor digits.
_COMMENT = r"[ \t@]*\b(?:rem|dnl)\b"
_LINE_END = rf"\n(?:{_COMMENT})?"
_BLANK_LINE = rf"\n(?:{_COMMENT})?[^\p{{L}}\p{{N}}\n]*(?=\n)"
_MARK = "\x01"
_OTHER = rf"[^\p{{L}}\p{{N}}{_MARK}]++"
_BETWEEN = rf"{_OTHER}(?:(?:rem|dnl)\b(?<=\n[ \t@]{{0,9}}(?:rem|dnl)){_OTHER})*"

# Licences to choose from: "under A or B", "under either of A or B", and lists after such words.
# Each is read as a sentence of its own, unless the sentence says that it isn't so licensed.
_VERBS = "licensed|released|distributed|available|published|provided|offered"
_NOT = "not|never|no longer|isn.?t|aren.?t"
_NAME = r"(?=\[?(?:apache|mit|(?:[23]-clause |new |modified |simplified )?bsd|gnu|[al]?gpl|isc|mozilla|mpl|boost|unlicense)\b)"
# Up to 250 characters of a sentence, with one version number in it.
_SO_FAR = r"[^.]{0,250}(?:\d[.]\d[^.]{0,80})?"
_FIRST_CHOICE = (r"(?i)\bunder\s+(?:either|both|any|one)(?:\s+of)?\b(?:\s+the\s+following(?:\s+licen[cs]es)?)?"
                 rf"[^\p{{L}}\p{{N}}]*(?:the\s+)?{_NAME}")
_NEXT_CHOICE = (rf"(?i),?\s\(?(?:and/or|or|and)\s+(?:under\s+)?(?:the\s+)?{_NAME}"
                r"(?<=\b(?:licen[cs]e|mit|bsd|isc|gpl|apache|v?\d)[)\x22]?,?\s\(?(?:and/or|or|and)\s{1,9}(?:under\s{1,9})?(?:the\s{1,9})?)"
                rf"(?<=\bunder\b{_SO_FAR})(?<!\b(?:{_NOT})\s(?:\w{{1,12}}\s)?(?:{_VERBS})\sunder\b{_SO_FAR})"
                rf"|\n[^\p{{L}}\p{{N}}\n]*(?:the\s+)?{_NAME}(?<=\bunder\s{{1,9}}(?:either|both|any|one)\b[\s\S]{{0,400}})")

# What differs between texts of one licence, in normal sentences: where a sentence begins,
# the names of projects and holders, and the words around a licence's name.
_SAME = [
    ("licence", "license"),
    (r"^.*?\b(?=permission is (?:hereby )?granted |permission to use copy |redistribution and use in |redistributions (?:of|in) "
     r"|neither the names? of |the names? of the author |unless required by applicable |the above copyright notice and this "
     r"|this is free and unencumbered |you may obtain a copy )", ""),
    (r"^neither the names? of .* (?=may be used to endorse )", "neither name "),
    (r"^.* is free software you can redistribute it and or modify it under (?:the )?terms of (?:the )?", "free software under "),
    (rf"^.*\b(?:{_NOT})(?: \w+)? (?:{_VERBS}) under .*$", ""),
    (rf"^.*\b(?:{_VERBS}) under (?:the )?(?:terms (?:and conditions )?of )?"
     r"(?:the |an |a )?", "under "),
    (r"^license (?=\w)", "under "),
    (r"^(under .*?) (?:please )?see (?:the )?(?:accompanying )?(?:file )?(?:license|copying)\b.*$", r"\1"),
    (r"^(under .*?) license (?:apache|mit|bsd|gpl|lgpl|isc)\b.*$", r"\1"),
    (r"^(under .*?) at your (?:option|choice)$", r"\1"),
    (r"^(under .*) license$", r"\1"),
    (r"(?:gnu )?\b(?:lesser general public license|lgpl)", "lgpl"),
    (r"(?:gnu )?\b(?:affero general public license|agpl)", "agpl"),
    (r"(?:gnu )?\b(?:general public license|gpl)", "gpl"),
    (r"gpl ?(?:version |v ?)?(\d)(?: 0\b)?", r"gpl \1"),
    (r" or (?:at your option )?any later version$", " or later"),
]
# Every known sentence has one of these words; other texts and sentences needn't be compared.
_HINT = "licen[cs]e|permission|redistribut|warrant|reserved|unencumbered|copyright|covered|advertising|under"

# SPDX identifiers after their tag, with what combines them.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_ID})*)"


def _sentences(text: Column, ends: str) -> Column:
    marked = F.regexp_replace(F.lower(text), ends, _MARK)
    return F.split(F.regexp_replace(marked, _BETWEEN, " "), f" ?{_MARK} ?")


def _each_choice(text: Column) -> Column:
    """``text`` with a sentence for each licence that may be chosen."""
    each = F.regexp_replace(F.regexp_replace(text, _NEXT_CHOICE, ". under "), _FIRST_CHOICE, "under ")
    return F.when(text.rlike(r"(?i)\bunder\b"), each).otherwise(text)


def normal_sentence(sentence: str) -> str:
    """Lower-case letters and digits, with one space for what is between."""
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def _same(sentence: str) -> str:
    for pattern, new in _SAME:
        sentence = re.sub(pattern, new, sentence, count=int(pattern.startswith("^")))
    return sentence


def _known_sentences(sentences: Column) -> Column:
    known = {_same(normal_sentence(text)): name for name, texts in SENTENCES.items() for text in texts}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def same(sentence: Column) -> Column:
        sentence = F.trim(sentence)
        for pattern, new in _SAME:
            sentence = F.regexp_replace(sentence, pattern, new.replace("\\", "$"))
        return sentence

    some = F.filter(sentences, lambda s: s.rlike(_HINT))
    return F.transform(F.filter(F.transform(some, same), lambda s: s.isin(*known)), lambda s: F.element_at(names, s))


def _tagged_licences(text: Column) -> Column:
    """The licences in SPDX tags, with the short names of GNU licences written out."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_TAG), F.lit(1)), " OR ")
    names = F.split(F.regexp_replace(tags, r"[()]|\s+WITH\s+[^\s)]+", ""), r"\s+(?:OR|AND)\s+")

    def whole(name: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(name, r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[\d.]+)$", "$1-only")

    return F.array_distinct(F.transform(F.filter(names, lambda n: n != ""), whole))


def scan_licences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Licences that each text contains or names.

    Returns ``id_col``, ``licences`` and ``rules`` (aligned, in the order of ``RULES``) and
    ``sentences``, the identifiers found.  Texts are read twice: line by line, and with
    single line breaks as spaces, for licences that are wrapped.  A rule matches its
    identifiers in a row, whatever unknown text lies between.  Its sentences are then
    used up for the rules after it, and a licence is listed once.  Of licences to choose from, all
    are listed; one that the text says it does not have is not.  Licences that only an SPDX
    tag names come last, with the rule ``tag``.  Null or empty texts have empty lists.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hinted = F.when(F.lower(text).rlike(_HINT), _each_choice(text)).otherwise("")
    read = docs.select(
        F.col(id_col), _known_sentences(_sentences(hinted, f"{_SENTENCE_END}|{_LINE_END}")).alias("by_line"),
        _known_sentences(_sentences(hinted, f"{_SENTENCE_END}|{_BLANK_LINE}")).alias("by_paragraph"),
        _tagged_licences(text).alias("tagged"))
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(rule).alias("rule"),
                               F.lit("".join(f"<{name}>" for name in names)).alias("names"))
                      for licence, rule, names in RULES])

    def match(state: Column, rule: Column) -> Column:
        hit = (F.contains(state["left"], rule["names"])
               & ~F.exists(state["found"], lambda f: f["licence"] == rule["licence"]))
        return F.struct(
            F.replace(state["left"], rule["names"], F.lit("")).alias("left"),
            F.when(hit, F.concat(state["found"], F.array(F.struct(rule["licence"], rule["rule"]))))
             .otherwise(state["found"]).alias("found"))

    def joined(names: str) -> Column:
        return F.array_join(F.transform(names, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "")

    none = F.array().cast("array<struct<licence:string,rule:string>>")
    found = F.aggregate(rules, F.struct(F.concat_ws("|", joined("by_line"), joined("by_paragraph")).alias("left"),
                                        none.alias("found")), match)["found"]
    some = (F.size("by_line") > 0) | (F.size("by_paragraph") > 0)
    listed = read.withColumn("_found", F.when(some, found).otherwise(none))
    tagged = F.transform(F.array_except("tagged", "_found.licence"), lambda name: F.struct(name.alias("licence"), F.lit("tag").alias("rule")))
    return (listed.withColumn("_found", F.concat("_found", tagged))
                .select(id_col, F.col("_found.licence").alias("licences"), F.col("_found.rule").alias("rules"),
                        F.array_union("by_paragraph", "by_line").alias("sentences")))
