"""Licence scans: known licence sentences, then rules over their sequence.

A text is reduced to its words and the places where lines and sentences end, and searched for
the sentences that licences are made of.  What remains of a text is a short sequence of sentence names,
which is matched against the rules.  All of it is row-local SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How short notices name a licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal License"],
}
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
       "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
for _id, (_kind, _version) in GNU.items():
    _names = [f"the GNU {_kind} Public License{_by}{_version}" for _by in (", version ", " v")]
    NAMES[f"{_id}-or-later"] = [n + later for n in _names for later in (" or later", " or any later version", " or (at your option) any later version")]
    NAMES[f"{_id}-only"] = [n + only for n in _names for only in ("", " only")]
for _id, _terms in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _area in (("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_id}-{_version}"] = [f"CC {_id} {_version}", *(
            f"{_the} Creative Commons {_terms} {_version} {_end}" for _the in ("a", "the") for _end in ("License", f"{_area} License"))]
_WORKS = [f"This {what} is " for what in ("work", "project", "software", "program", "library", "code", "file", "document")]
NOTICES = ["License: {name}", *(f"{who}{{name}} licensed" for who in _WORKS), *(
    f"{who}{how} under {terms}{{name}}" for how in ("licensed", "released", "distributed") for terms in ("", "the terms of ")
    for who in ("", *_WORKS))]
# Identifiers as they stand in SPDX lines, old ones of the GNU licences included.
IDS = {name.lower(): name for name in NAMES} | {
    f"{name}{sign}".lower(): f"{name}-{which}" for name in GNU for sign, which in (("", "only"), ("+", "or-later"))}

# Sentences of common licences, by name; those that start with dots may follow other words.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-binary": "... Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "... All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement:",
    "bsd-endorse": "... be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-as-is": '... "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
                 "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "GPL-2.0-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
}
for _id, (_kind, _version) in GNU.items():
    _terms, _by = f"... under the terms of the GNU {_kind} Public License", "as published by the Free Software Foundation"
    SENTENCES[f"{_id}-or-later-grant"] = f"{_terms} {_by}, either version {_version} of the License, or (at your option) any later version."
    SENTENCES[f"{_id}-only-grant"] = f"{_terms} {_by}, version {_version} of the License."
    SENTENCES[f"{_id}-only-version"] = f"{_terms} version {_version} {_by}."

# In order; a rule holds if its sentences follow each other in the text.  Other known ones may stand
# between them, but not where a plus joins two.  A licence counts once.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-4-Clause", ["bsd-binary+bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant+bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-binary+bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-binary+bsd-as-is"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    *((f"{_id}-{_which}", [f"{_id}-{_which}-grant"]) for _id in GNU for _which in ("or-later", "only")),
    *((f"{_id}-only", [f"{_id}-only-version"]) for _id in GNU),
    ("GPL-3.0-only", ["gpl3-short"]),
    # A full text without a notice names no later version.
    *((f"{_id}-only", [f"{_id}-title"]) for _id in GNU),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-4.0", ["cc-by-short"]),
]

# Short notices, each a sentence and a rule of its own; wordings that are listed above keep their names.
SHORT = {f"{_id}-named": [notice.format(id=_id, name=name) for notice in NOTICES for name in _names] for _id, _names in NAMES.items()}
SENTENCES |= SHORT
RULES += [(_name.removesuffix("-named"), [_name]) for _name in SHORT]

# Every sentence above has one of these; other texts need not be cut up.
CUE = "(?i)licen[sc]|permission|permitted|endorse|redistribut|advertis|warrant|unencumbered|(?:released|distributed) under"


def split_words(sentence: str) -> list[str]:
    """Lower-case runs of letters and digits."""
    return re.findall(r"[^\W_]+", sentence.lower())


def words_and_ends(text: Column) -> Column:
    """Lower-case words with a line feed between them where a line or sentence ends, and else a space."""
    text = F.regexp_replace(F.lower(text), r"(?<=[.;:!?])\s|\r", "\n")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"))


def longest_of(sentences: list[list[str]]) -> str:
    """A pattern for the longest of some word sequences that ends where a line or sentence does."""
    after: dict[str, list[list[str]]] = {}
    for first, *rest in sentences:
        after.setdefault(first, []).append(rest)
    choices = []
    for word, rests in after.items():
        more = [r for r in rests if r]
        tails = [rf"[ \n]{longest_of(more)}"] if more else []
        if len(more) < len(rests):
            tails.append(r"(?![^\n])")
        choices.append(word + (tails[0] if len(tails) == 1 else f"(?:{'|'.join(tails)})"))
    return choices[0] if len(choices) == 1 else f"(?:{'|'.join(choices)})"


def known_sentences(text: Column, sentences: dict[str, str | list[str]] = SENTENCES) -> Column:
    """Names of the known sentences of a text in order.

    They start and end where a line or sentence does, and may run over line ends.
    """
    known: dict[str, str] = {}
    whole, tails = [], []
    for name, wordings in sentences.items():
        for s in [wordings] if isinstance(wordings, str) else wordings:
            if (key := " ".join(split_words(s))) and known.setdefault(key, name) == name:
                (tails if s.startswith("...") else whole).append(key.split())
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    pattern = "|".join(start + longest_of(some) for start, some in ((r"(?<![^\n])", whole), (r"(?<![^ \n])", tails)) if some)
    found = F.regexp_extract_all(words_and_ends(text), F.lit(pattern), F.lit(0))
    return F.transform(found, lambda s: F.element_at(names, F.translate(s, "\n", " ")))


def spdx_names(text: Column) -> Column:
    """Names of the notices that the SPDX lines of a text stand for, one per known identifier of an expression."""
    lines = F.regexp_extract_all(text, F.lit(r"(?i)SPDX-License-Identifier:([^\r\n]*)"), F.lit(1))
    ids = F.split(F.lower(F.array_join(lines, " ")), r"[^\w.+-]+")
    known = F.create_map(*[F.lit(x) for key, name in IDS.items() for x in (key, f"{name}-named")])
    return F.array_compact(F.transform(ids, lambda i: F.try_element_at(known, i)))


def scan_licenses(docs: DataFrame, sentences: dict[str, str | list[str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, sentences, licenses) of every document, over whole texts.

    ``licenses`` holds each recognised licence once, in the order of the rules;
    both arrays are empty for a null text or one without a known sentence.  Sentences may
    stand on a line each or run over line ends.  The identifiers in SPDX lines count like notices and come last.
    """
    text = F.col("text").cast("string")
    cue = F.coalesce(text.rlike(CUE), F.lit(False)) if sentences is SENTENCES else text.isNotNull()
    none = F.array().cast("array<string>")
    spdx = F.when(text.contains("SPDX") | text.contains("spdx"), spdx_names(text)).otherwise(none)
    docs = docs.select("doc_id", F.when(cue, F.concat(known_sentences(text, sentences), spdx)).otherwise(none).alias("sentences"))
    line = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    patterns: dict[str, list[str]] = {}
    for name, rule in rules:
        patterns.setdefault(name, []).append(".*".join(rf"\|{re.escape(s)}\|".replace(r"\+", r"\|\|") for s in rule))
    held = F.array_compact(F.array(*[F.when(line.rlike("|".join(some)), F.lit(name)) for name, some in patterns.items()]))
    return docs.withColumn("licenses", F.when(F.size("sentences") > 0, held).otherwise(none))
