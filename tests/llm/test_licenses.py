"""Licence rules on made-up texts."""

from reviewlens.llm.licenses import RULES, SENTENCES, scan_licenses


def test_rules_over_sentence_sequences(spark):
    wrapped = SENTENCES["mit-grant"].replace(" and ", "\n   and ") + "\n\n" + SENTENCES["mit-notice"]
    apache = "Some prose.\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * " \
             "you may not use this file except in compliance with the License.\n"
    texts = {
        1: ("Prose $$$\nLicensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
        2: (apache, ["Apache-2.0"]),
        3: (wrapped, ["MIT"]),
        4: (SENTENCES["mit-notice"] + " " + SENTENCES["mit-grant"], []),  # in the wrong order
        5: ("RELEASED UNDER THE MIT LICENSE!! Then: Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        6: ("A licence to print money.", []),
        7: (None, []),
        8: ("", []),
        9: ("word " * 200_000 + ". Released under the MIT License.", ["MIT"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licenses string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: want for i, (_, want) in texts.items()}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_rule_and_wording_holds_in_its_own_text(spark):
    wordings = {name: [s] if isinstance(s, str) else s for name, s in SENTENCES.items()}
    cases = [(name, " ".join(wordings[s][0] for part in rule for s in part.split("+"))) for name, rule in RULES]
    cases += [(name, text) for name, rule in RULES for text in wordings.get(rule[0], ()) if len(rule) == 1]
    found = scan_licenses(spark.createDataFrame(list(enumerate(t for _, t in cases)), "doc_id long, text string")).collect()
    assert [(cases[r.doc_id], r.licenses) for r in found if r.licenses != [cases[r.doc_id][0]]] == []
    every = [(name, text) for name, texts in wordings.items() for text in texts]
    found = scan_licenses(spark.createDataFrame(every, "doc_id string, text string"))
    assert found.where("size(sentences) != 1").count() == 0


def test_licences_that_share_sentences(spark):
    # Made-up headers in the usual words.
    conditions = [SENTENCES["bsd-grant"], "1. Redistributions of source code must retain the above copyright notice.",
                  "2. " + SENTENCES["bsd-binary"][4:]]
    endorse = "3. Neither the name of Some Company nor the names of its\n contributors may " + SENTENCES["bsd-endorse"][4:]
    advertising = "3. " + SENTENCES["bsd-advertising"][4:] + " This product has parts by Some Company."
    as_is = "THIS SOFTWARE IS PROVIDED BY SOME COMPANY " + SENTENCES["bsd-as-is"][4:]
    gnu = "Frob is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published\n" \
          "# by the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n"
    texts = {1: ("\n".join([*conditions, as_is]), ["BSD-2-Clause"]),
             2: ("\n".join([*conditions, endorse, as_is]), ["BSD-3-Clause"]),
             3: ("\n".join([*conditions, advertising, endorse, as_is]), ["BSD-4-Clause"]),
             4: (gnu.format("General", "2"), ["GPL-2.0-or-later"]),
             5: (gnu.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"]),
             6: (gnu.format("Affero General", "3"), ["AGPL-3.0-or-later"]),
             7: ("/* SPDX-License-Identifier: MPL-2.0 */\nint x;", ["MPL-2.0"]),
             8: ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"])}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: want for i, (_, want) in texts.items()}


def test_notices_of_any_layout(spark):
    # Made-up files with the usual line breaks.
    grant = SENTENCES["mit-grant"].replace("of this software and ", "of this software and\n").replace("including ", "including\n")
    mit = "MIT License\n\nCopyright (c) 2020 Some One\n\n" + grant + "\n\n" + SENTENCES["mit-notice"].replace("in all ", "in all\n")
    apache = " * Licensed under the Apache License,\n * Version 2.0 (the \"License\");\n * you may not use this file except in\n" \
             " * compliance with the License."
    texts = {1: (mit, ["MIT"]), 2: (mit.replace("\n", "\r\n"), ["MIT"]), 3: (mit.replace("\n\n", "\n"), ["MIT"]),
             4: ("# Terms\nReleased under the MIT License\n" + apache, ["Apache-2.0", "MIT"]),
             5: ("Not released under the MIT License. Released under the MIT License of old.", []),
             6: (" \n-" * 200_000 + "licence", [])}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: want for i, (_, want) in texts.items()}


def test_plain_wordings_titles_and_identifiers(spark):
    # Made-up texts in usual words.
    texts = {1: ("This project is MIT licensed.", ["MIT"]), 2: ("License: MIT", ["MIT"]),
             3: ("Licensed under the terms of the MIT license.", ["MIT"]),
             4: ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["Apache-2.0", "MIT"]),
             5: ("SPDX-License-Identifier: GPL-2.0", ["GPL-2.0-only"]),
             6: ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) */", ["GPL-2.0-or-later"]),
             7: ("    Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS", ["Apache-2.0"]),
             8: ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nEveryone is permitted to copy", ["GPL-3.0-only"]),
             9: ("This project is not MIT licensed. It was never licensed under the terms of the MIT license.", []),
             10: ("SPDX-License-Identifier: LicenseRef-Own", [])}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: want for i, (_, want) in texts.items()}
