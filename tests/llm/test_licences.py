"""Licence headers and SPDX lines as they stand in source files. The names of people in them are made up."""

import textwrap

from deskstat.llm.licences import find_licences

FREE_USE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met: ")
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
COMMONS = "This work is licensed under a Creative Commons Attribution{} 4.0 International License.".format
HEADERS = {
    "Apache-2.0": "The Made Up Foundation licenses this file to you under the Apache License, Version 2.0 (the \"License\").",
    "MIT": MIT + "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.",
    "ISC": FREE_USE + ", provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": FREE_USE + ".",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "subject to the following restrictions: 1. The origin of this software must not be misrepresented.",
    "BSD-4-Clause": BSD + "3. All advertising materials mentioning features or use of this software must display this. "
                          "4. The name of Ann Other may not be used to endorse or promote products.",
    "BSL-1.0": "Copyright Ann Other 2004. Distributed under the Boost Software License, Version 1.0.",
    "EPL-1.0": "This program is made available under the terms of the Eclipse Public License v1.0 which accompanies it.",
    "EPL-2.0": "This program is made available under the terms of the Eclipse Public License 2.0 which is available.",
    "CDDL": "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "EUPL": "Licensed under the EUPL, Version 1.2 or subsequent versions.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Artistic-2.0": "You can redistribute it and/or modify it under the terms of the Artistic License 2.0.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\").",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, Ann Other has waived all copyright and related or neighboring rights.",
    "CC-BY": COMMONS(""), "CC-BY-SA": COMMONS("-ShareAlike"), "CC-BY-ND": COMMONS("-NoDerivatives"),
    "CC-BY-NC": COMMONS("-NonCommercial"), "CC-BY-NC-SA": COMMONS("-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": COMMONS("-NonCommercial-NoDerivatives"),
}


def named(spark, texts):
    found = find_licences(spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string"))
    return {row.doc_id: row.licences for row in found.collect()}


def test_headers_however_wrapped_and_commented(spark):
    wanted = {textwrap.fill(header, width, initial_indent=mark, subsequent_indent=mark, break_on_hyphens=False,
                            break_long_words=False): [name]
              for name, header in HEADERS.items() for mark in ("", "# ", " * ", "// ") for width in (30, 55, 79)}
    assert named(spark, wanted) == wanted


def test_spdx_lines(spark):
    wanted = {
        "// SPDX-License-Identifier: MIT\nint a;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */": ["GPL-2.0", "BSD-3-Clause"],
        "<!-- SPDX-License-Identifier: GPL-3.0-or-later AND (ISC OR Zlib)-->": ["GPL-3.0", "ISC", "Zlib"],
        "# SPDX-License-Identifier: AGPL-3.0-only\n# " + MIT: ["AGPL-3.0", "MIT"],
        "# SPDX-License-Identifier: MIT\n# " + MIT: ["MIT"],
        "SPDX-License-Identifier:\nnothing": [],
    }
    assert named(spark, wanted) == wanted


def test_a_rule_leaves_other_licences_between_its_sentences(spark):
    text = MIT + HEADERS["EPL-2.0"] + " THE SOFTWARE IS PROVIDED \"AS IS\"."
    assert named(spark, [text]) == {text: ["MIT", "EPL-2.0"]}
