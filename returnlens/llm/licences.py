"""Licences recognised from their sentences.

A text is normalised and known phrases are named wherever they stand in a
sentence. Phrases that put something under licences ("released under the MIT
License or ...") are named by each licence they list, unless they are negated.
Labels ("License: MIT", SPDX lines) and headings that consist of a licence's name
count as such phrases.
The names in their order form a sequence, in which ordered rules find licences: a
rule for several sentences comes before one for a part of them, and what a rule
has matched is used up. Known sentences that no rule takes are reported, since
they hint at a licence that no rule describes yet.

All steps are SQL functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import load

#: Normalised phrases of licence texts: lower case, words separated by one space.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "the above copyright notice and this permission notice shall be included": "mit-notice",
    "the software is provided as is without warranty of any kind": "mit-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "isc-grant",
    "the software is provided as is and the author disclaims all warranties": "isc-warranty",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "boost-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-grant",
    "redistributions of source code must retain the above copyright notice": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd-binary",
    "neither the name of": "bsd-endorse",
    "this software is provided by the copyright holders and contributors as is": "bsd-warranty",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache-warranty",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-grant",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl-grant",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl-grant",
    "you can redistribute it and or modify it": "gpl-grant",
    "either version 3 of the license or at your option any later version": "gnu-3-later",
    "either version 2 1 of the license or at your option any later version": "gnu-2-1-later",
    "either version 2 of the license or at your option any later version": "gnu-2-later",
    "version 3 as published by the free software foundation": "gnu-3-only",
    "version 2 1 as published by the free software foundation": "gnu-2-1-only",
    "version 2 as published by the free software foundation": "gnu-2-only",
    "is distributed in the hope that it will be useful": "gnu-warranty",
    "has waived all copyright and related or neighboring rights": "cc0-waiver",
    "this work is released into the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
_GNU = r"(?:gnu )?(?:{} ?(?:v ?)?{}|{} general public licen[cs]e(?: {})?(?: version| v)? ?{})"
#: Normalised names of licences, as regular expressions.
NAMES = {
    r"mit(?: licen[cs]e)?": "mit-name",
    r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?": "apache-2-name",
    r"(?:(?:new|revised|modified) bsd|bsd 3 clause|3 clause bsd)": "bsd-3-name",
    r"(?:simplified bsd|bsd 2 clause|2 clause bsd)": "bsd-2-name",
    _GNU.format("agpl", 3, "affero", "agpl", 3): "agpl-3-name",
    _GNU.format("lgpl", 3, "lesser", "lgpl", 3): "lgpl-3-name",
    _GNU.format("lgpl", "2 1", "lesser", "lgpl", "2 1"): "lgpl-2-1-name",
    r"(?:gnu )?(?:gpl ?(?:v ?)?3|general public licen[cs]e(?: gpl)?(?: version| v)? ?3)": "gpl-3-name",
    r"(?:gnu )?(?:gpl ?(?:v ?)?2|general public licen[cs]e(?: gpl)?(?: version| v)? ?2)": "gpl-2-name",
    r"(?:mpl|mozilla public licen[cs]e)(?: mpl)?(?: version| v)? ?2(?: 0)?": "mpl-2-name",
    r"(?:epl|eclipse public licen[cs]e)(?: epl)?(?: version| v)? ?2(?: 0)?": "epl-2-name",
    r"(?:epl|eclipse public licen[cs]e)(?: epl)?(?: version| v)? ?1(?: 0)?": "epl-1-name",
    r"isc(?: licen[cs]e)?": "isc-name",
    r"(?:boost software licen[cs]e|bsl)(?: version| v)? ?1(?: 0)?": "boost-name",
    r"(?:cc0|creative commons zero)(?: v?1(?: 0)?)?": "cc0-name",
    r"(?:cc by nc|creative commons attribution non ?commercial)(?: international)?(?: licen[cs]e)? 4 0": "cc-by-nc-4-name",
    r"(?:cc by sa|creative commons attribution share ?alike)(?: international)?(?: licen[cs]e)? 4 0": "cc-by-sa-4-name",
    r"(?:cc by|creative commons attribution)(?: international)?(?: licen[cs]e)? 4 0": "cc-by-4-name",
}
#: Sequences of sentence names and the licence they make up; earlier rules go first.
RULES = (
    ("mit-grant mit-notice mit-warranty", "MIT"),
    ("bsd-grant bsd-source bsd-binary bsd-endorse bsd-warranty", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary bsd-warranty", "BSD-2-Clause"),
    ("apache-2-name( apache-comply)?( apache-copy)?( apache-warranty)?", "Apache-2.0"),
    ("mpl-2-grant", "MPL-2.0"),
    ("isc-grant( isc-warranty)?", "ISC"),
    ("boost-grant", "BSL-1.0"),
    ("agpl-grant gnu-3-later( gnu-warranty)?", "AGPL-3.0-or-later"),
    ("lgpl-grant gnu-3-later( gnu-warranty)?", "LGPL-3.0-or-later"),
    ("lgpl-grant gnu-2-1-later( gnu-warranty)?", "LGPL-2.1-or-later"),
    ("gpl-grant gnu-3-later( gnu-warranty)?", "GPL-3.0-or-later"),
    ("gpl-grant gnu-2-later( gnu-warranty)?", "GPL-2.0-or-later"),
    ("agpl-grant gnu-3-only( gnu-warranty)?", "AGPL-3.0-only"),
    ("lgpl-grant gnu-3-only( gnu-warranty)?", "LGPL-3.0-only"),
    ("lgpl-grant gnu-2-1-only( gnu-warranty)?", "LGPL-2.1-only"),
    ("gpl-grant gnu-3-only( gnu-warranty)?", "GPL-3.0-only"),
    ("gpl-grant gnu-2-only( gnu-warranty)?", "GPL-2.0-only"),
    ("mit-name", "MIT"),
    ("bsd-3-name", "BSD-3-Clause"),
    ("bsd-2-name", "BSD-2-Clause"),
    ("agpl-3-name", "AGPL-3.0"),
    ("lgpl-3-name", "LGPL-3.0"),
    ("lgpl-2-1-name", "LGPL-2.1"),
    ("gpl-3-name", "GPL-3.0"),
    ("gpl-2-name", "GPL-2.0"),
    ("mpl-2-name", "MPL-2.0"),
    ("epl-2-name", "EPL-2.0"),
    ("epl-1-name", "EPL-1.0"),
    ("isc-name", "ISC"),
    ("boost-name", "BSL-1.0"),
    ("cc0-waiver|cc0-name", "CC0-1.0"),
    ("cc-by-nc-4-name", "CC-BY-NC-4.0"),
    ("cc-by-sa-4-name", "CC-BY-SA-4.0"),
    ("cc-by-4-name", "CC-BY-4.0"),
    ("unlicense", "Unlicense"),
    ("public-domain", "public domain"),
    ("all-rights-reserved", "all rights reserved"),
)
#: Every known phrase holds one of these; texts without them are done after one look.
HINTS = (
    "licen", "permission", "warrant", "redistribut", "neither", "provided", "distributed", "released", "available",
    "published", "public", "copyright", "rights",
)
#: "License:" or "SPDX-License-Identifier:" at the start of a line, or as a quoted key.
LABEL = r"""(?m)(?:^[^\p{L}\n]{0,20}|")(?:spdx-)?licen[cs]e(?:-identifier)?"?[ \t]*:[ \t]*(?=\S)"""
#: A licence's name, with its version and date, alone between an empty line or the start and a line's end.
HEADING = (
    r"(?:^\s{0,80}|\n[^\p{L}\p{N}\n]{0,20}\n)[^\p{L}\p{N}\n]{0,80}((?:the )?(?:mit|isc|apache|boost software|mozilla public|eclipse public"
    r"|gnu (?:lesser |affero )?general public|bsd [23]-clause) licen[cs]e(?:[\s,-]{1,80}v(?:ersion)?[ .]{0,2}[0-9](?:\.[0-9])?)?)"
    r"(?:,? [a-z]{3,9} [0-9]{4})?[^\p{L}\p{N}\n]{0,20}(?=\n|$)"
)
#: A sentence ends after a stop before white space, but not after "v.", and at an empty line.
BREAKS = r"(?<![^\p{L}]v)[.;:!?]+\s+|\n\s*\n|\|"
_NAME = "(?:" + "|".join(NAMES) + ")(?: licen[cs]e)?(?= )"
_LISTED = rf"(?:the |an? )?{_NAME}"
#: What puts something under licences, with all that it lists.
GRANT = (
    r"(?<! not)(?<! never)(?<! not be) (?:licen[cs]ed|released|distributed|available|published|provided) under "
    r"(?:the terms (?:and conditions )?of )?(?:either |both )?(?:of )?"
    rf"{_LISTED}(?: (?:and |or |and or ){_LISTED})*"
)
PHRASE = rf"({GRANT}| (?:{'|'.join(sorted(SENTENCES, key=len, reverse=True))})(?= ))"


def sentence_names(text: Column) -> Column:
    """Names of the known phrases in ``text``, in order."""
    lower = F.lower(text)
    labelled = F.regexp_replace(F.regexp_replace(lower, HEADING, "\n\n licensed under $1\n\n"), LABEL, "\n\n licensed under ")
    words = F.regexp_replace(F.regexp_replace(labelled, BREAKS, " | "), r"[^\p{L}\p{N}|]+", " ")
    phrases = F.regexp_extract_all(F.concat(F.lit(" "), words, F.lit(" ")), F.lit(PHRASE), F.lit(1))
    quoted = F.create_map(*[F.lit(x) for phrase, name in SENTENCES.items() for x in (f" {phrase}", name)])

    def listed(phrase: Column) -> Column:
        """Names of the licences that a granting phrase lists."""
        parts = F.regexp_extract_all(F.concat(phrase, F.lit(" ")), F.lit(f" ({_NAME})"), F.lit(1))
        return F.transform(parts, lambda p: F.coalesce(*[F.when(p.rlike(f"^(?:{known})(?: licen[cs]e)?$"), F.lit(name)) for known, name in NAMES.items()]))

    named = F.flatten(F.transform(phrases, lambda p: F.coalesce(F.when(quoted[p].isNotNull(), F.array(quoted[p])), listed(p))))
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(lower, F.lit(hint))
    return F.when(hinted, named).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``sentences`` (names of known sentences in order), ``licences``
    (each once, by order of the rules) and ``unexplained`` (known sentences outside
    every rule), one row for each input row. NULL and empty texts have none. Other
    columns are ignored.
    """
    named = docs.select("doc_id", sentence_names(F.coalesce("text", F.lit(""))).alias("sentences"))
    steps = named.withColumn("rest", F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")))
    for number, (sequence, _) in enumerate(RULES):
        pattern = f" (?:{sequence})(?= )"
        steps = steps.withColumn(f"r{number}", F.col("rest").rlike(pattern)).withColumn("rest", F.regexp_replace("rest", pattern, " |"))
    hits = F.array(*[F.when(F.col(f"r{n}"), F.lit(licence)) for n, (_, licence) in enumerate(RULES)])
    return steps.select(
        "doc_id",
        "sentences",
        F.array_distinct(F.array_compact(hits)).alias("licences"),
        F.filter(F.split("rest", "[ |]+"), lambda n: n != "").alias("unexplained"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licences(load(spark, tables_dir, "documents"))
