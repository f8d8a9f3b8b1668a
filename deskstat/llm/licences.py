"""Recognises licences by the sequence of known licence sentences in a text.

Comment marks are taken out and wrapped lines joined, so that a sentence is
found wherever it stands and however it is laid out. Each one found has the
identifier of the licence sentence it is. Ordered rules over the identifiers
then name the licences; a rule takes away the identifiers it explains, so that
general rules only see what special ones have left. An SPDX line is a sentence
that names its licences itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where a sentence or a line that isn't a wrapped one starts, and where one ends.
_START, _END = r"(?<!\S|[^.!?;\n]\x20)", r"(?![^.!;\n])"
_UNDER = r"(?:licensed|free software[:;,]? ?you (?:can|may) redistribute it and ?or modify it) under (?:the terms of )?"


def _gnu(names: str, version: str) -> str:
    """A grant under a GNU licence, with its version before or after the name."""
    name = rf"(?:the )?(?:gnu )?(?:{names})"
    published = r"(?: as published by the free software foundation[,;:.]?(?: either)?)?"
    return (rf"{_UNDER}(?:version {version}(?:\.0)?(?: only)? of {name}"
            rf"|{name},?{published} ?\(?(?:version|v)? ?{version}\b)")


# Normalised licence sentences, as patterns, with the identifier of each. At
# one place the first that fits counts. Special wordings stand before general.
SENTENCES = (
    ("spdx", r"spdx-license-identifier:"),
    ("apache-2", r"licenses this file to you under the apache licen[sc]e, version 2\.0"),
    ("apache-2", r"licensed under (?:the )?apache licen[sc]e,? ?(?:version|v)? ?2(?:\.0)?\b"),
    ("mit", r"(?:licensed|released|distributed) under (?:the )?(?:terms of the )?mit licen[sc]e\b"),
    ("mit-title", _START + r"(?:the )?mit licen[sc]e(?: \(mit\))?" + _END),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("notice-kept", r"the above copyright notice and this permission notice shall be included"),
    ("agpl-3", _gnu("affero general public licen[sc]e|agpl", "3")),
    ("lgpl", _UNDER + r"(?:version [\d.]+(?: only)? of )?(?:the )?(?:gnu )?"
                      r"(?:(?:lesser|library) general public licen[sc]e|lgpl)"),
    ("gpl-3", _gnu("general public licen[sc]e|gpl", "3")),
    ("gpl-2", _gnu("general public licen[sc]e|gpl", "2")),
    ("gpl-free", _UNDER + r"(?:the )?(?:gnu )?(?:general public licen[sc]e|gpl)\b"),
    ("gpl-free", r"this program is free software[:;,]? ?you can redistribute it(?! and ?or modify it under)"),
    ("cc-by-nc", r"licensed under (?:a )?(?:cc|creative commons) (?:by-nc|attribution-noncommercial)\b(?!-)"),
    ("cc-by-nc-sa", r"licensed under (?:a )?(?:cc|creative commons) (?:by-nc-sa|attribution-noncommercial-sharealike)\b"),
    ("cc-by-nc-nd", r"licensed under (?:a )?(?:cc|creative commons) (?:by-nc-nd|attribution-noncommercial-noderiv\w+)\b"),
    ("cc-by-nd", r"licensed under (?:a )?(?:cc|creative commons) (?:by-nd|attribution-noderiv\w+)\b"),
    ("cc-by-sa", r"licensed under (?:a )?(?:cc|creative commons) (?:by-sa|attribution-sharealike)\b(?!-)"),
    ("cc-by", r"licensed under (?:a )?(?:cc|creative commons) (?:by|attribution)\b(?!-)"),
    ("bsd-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-advertise", r"all advertising materials mentioning features or use of this software"),
    ("bsd-endorse", r"may (?:not )?be used to endorse or promote products"),
    ("bsd", r"licensed under (?:the )?(?:2-clause |3-clause |new )?bsd licen[sc]e\b"),
    ("mpl-2", r"subject to the terms of the mozilla public licen[sc]e,? v(?:\.|ersion) ?2"),
    ("mpl-1", r"subject to the mozilla public licen[sc]e,? version 1\.1"),
    ("isc-grant", r"permission to use, copy, modify, and(?: or)? distribute this software for any purpose "
                  r"with or without fee is hereby granted"),
    ("isc-notice", r"provided that the above copyright notice and this permission notice appear in all copies"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose, including commercial"),
    ("zlib-origin", r"the origin of this software must not be misrepresented"),
    ("boost", r"under the boost software licen[sc]e,? version 1\.0"),
    ("boost", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("epl-1", r"under the terms of the eclipse public licen[sc]e,? (?:version |v\.? ?)?1\.0"),
    ("epl-2", r"under the terms of the eclipse public licen[sc]e,? (?:version |v\.? ?)?2\.0"),
    ("cddl", r"subject to the terms of the common development and distribution licen[sc]e"),
    ("eupl", r"licensed under the eupl\b"),
    ("ofl", r"licensed under the sil open font licen[sc]e,? version 1\.1"),
    ("artistic-2", r"under the terms of the artistic licen[sc]e,? (?:version )?\(?2\.0"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("cc0", r"ha(?:s|ve) (?:waived|dedicated) all copyright and related (?:or|and) neighbou?ring rights"),
    ("cc0", r"(?:licensed|released|marked) (?:under|with) (?:the )?(?:creative commons )?cc0\b"),
    ("no-warranty", _START + r"(?:the|this) software is provided \"?as is"),
    ("public-domain", r"(?:released into|dedicated to|is in) the public domain\b"),
    ("reserved", r"\ball rights reserved" + _END),
    ("copyright", _START + r"(?:copyright|\(c\)|©)"),
)

# Licences by the identifiers they show in this order; .* lets others stand
# between, once in a rule. Earlier rules go first.
RULES = (
    ("MIT", "mit-grant .*no-warranty "), ("MIT", "mit-grant "), ("MIT", "mit "), ("MIT", "mit-title "),
    ("BSD-4-Clause", "bsd-grant .*bsd-advertise "),
    ("BSD-3-Clause", "bsd-grant .*bsd-endorse "), ("BSD-2-Clause", "bsd-grant "), ("BSD", "bsd "),
    ("Apache-2.0", "apache-2 "), ("AGPL-3.0", "agpl-3 "), ("LGPL", "lgpl "),
    ("GPL-3.0", "gpl-3 "), ("GPL-2.0", "gpl-2 "), ("GPL", "gpl-free "),
    ("CC-BY-NC", "cc-by-nc "), ("CC-BY-SA", "cc-by-sa "), ("CC-BY", "cc-by "),
    ("CC-BY-NC-SA", "cc-by-nc-sa "), ("CC-BY-NC-ND", "cc-by-nc-nd "), ("CC-BY-ND", "cc-by-nd "), ("CC0-1.0", "cc0 "),
    ("ISC", "isc-grant isc-notice "), ("0BSD", "isc-grant "), ("Zlib", "zlib-grant .*zlib-origin "),
    ("BSL-1.0", "boost "), ("EPL-1.0", "epl-1 "), ("EPL-2.0", "epl-2 "), ("CDDL", "cddl "), ("EUPL", "eupl "),
    ("OFL-1.1", "ofl "), ("Artistic-2.0", "artistic-2 "), ("Unlicense", "unlicense "), ("MPL-1.1", "mpl-1 "),
    ("MPL-2.0", "mpl-2 "), ("public-domain", "public-domain "), ("all-rights-reserved", "reserved "),
)

# A text without any of these words has no licence sentence.
_CUES = (r"(?i)licen[sc]|permission|copyright|©|\(c\)|redistribut|warrant|endorse|cc0"
         r"|provided\W+as\W+is|public\W+domain|rights\W+reserved")
# What an SPDX line declares: licence ids, joined by AND, OR and WITH, and perhaps in brackets.
_SPDX = r"(?i:spdx-license-identifier):[ \t(]*+([\w.+-]++(?:[ )]++(?i:and|or|with)[ (]++[\w.+-]++)*+)"
# White space and comment marks where a line starts, and inside it.
_LINE_START, _GAP = r"\n[\s*#/;%!'~|<>=-]*", r"[\s*#/&&[^\n]]+"


def _normalised(text: Column) -> Column:
    """Lower case and single spaces, without comment marks; a line break only where the next line isn't a wrapped one."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), text), _LINE_START, "\n")
    spaced = F.regexp_replace(lines, _GAP, " ")
    return F.lower(F.regexp_replace(F.regexp_replace(spaced, r" \n", "\n"), r"\n(?=\p{Ll})", " "))


def _any_space(pattern: str) -> str:
    return pattern.replace(" ", r"\s")


def _identifier(sentence: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES):
        found = F.when(sentence.rlike("^(?:" + _any_space(pattern) + ")$"), F.lit(name)).otherwise(found)
    return found


def _declared(text: Column) -> Column:
    """Licence ids of SPDX lines, without exceptions to them and without "only" or "or later"."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " ")
    ids = F.regexp_replace(lines, r"(?i) with +\S+| (?:and|or)(?=[ (])|(?:-only|-or-later|[+.-]+)(?![^ )])", "")
    return F.array_remove(F.split(ids, r"[ ()]+"), "")


def _with_gap(rule: str) -> str:
    """A rule as a pattern whose one group is what stands between its identifiers."""
    return "(?<![^ ])" + (rule.replace(".*", "(.*?)") if ".*" in rule else rule + "()")


def _licences(sequence: Column) -> Column:
    """Names of the rules that fit, each on what the earlier ones have left."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(_with_gap(rule)).alias("rule"))
                      for name, rule in RULES))
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.regexp_like(state["rest"], rule["rule"])
        return F.when(fits, F.struct(
            F.regexp_replace(state["rest"], rule["rule"], F.lit(" $1")).alias("rest"),
            F.array_union(state["names"], F.array(rule["name"])).alias("names"))).otherwise(state)
    return F.aggregate(rules, start, apply, lambda state: state["names"])


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences named in each document that has a licence sentence.

    Returns ``doc_id``, ``licences`` (those of SPDX lines, then those of the
    rules in their order; empty if no rule explains the sentences) and
    ``sentences``, the identifiers in the order of the text. Documents without
    licence sentences, null texts among them, have no row; repeated rows repeat.
    """
    cued = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(_CUES))
    known = "|".join(_any_space(pattern) for _, pattern in SENTENCES)
    sentences = F.regexp_extract_all(_normalised(F.col("text")), F.lit(known), F.lit(0))
    found = (cued.select("doc_id", "text", F.explode(F.array(F.transform(sentences, _identifier))).alias("sentences"))
             .where(F.size("sentences") > 0))
    by_rule = _licences(F.concat(F.array_join("sentences", " "), F.lit(" ")))
    return found.select("doc_id", F.array_union(_declared(F.col("text")), by_rule).alias("licences"), "sentences")
