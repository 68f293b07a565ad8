"""Licences stated in texts: known sentences first, then rules on their order.

Texts are searched for known licence sentences, however they are wrapped, indented or punctuated.
A sentence has to start and end where a line or a sentence of the text does. This gives a
sequence of sentence names. Rules then read the sequence: each names a licence
and the sentences, one after another, that state it. Rules are tried in order, longer and more
specific ones first, and use up the sentences they match. All of it is built-in Spark functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence notices, by name.
SENTENCES = {
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-work": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl3-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    "lgpl-free": "This library is free software",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "epl1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "epl2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl2-version": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "Licensed under CC0 1.0",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    # Headings of full licence texts.
    "gpl3-text": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-text": "GNU General Public License Version 2, June 1991",
    "lgpl3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-text": "Apache License Version 2.0, January 2004",
    "mpl2-text": "Mozilla Public License Version 2.0",
    "mpl2-title": "Mozilla Public License, version 2.0",
    "boost-text": "Boost Software License - Version 1.0 - August 17th, 2003",
}

# Words of a sentence that others replace by a name of their own, of so many words at most.
HOLDER, NAME_WORDS = "neither the name of the copyright holder nor", 12

# Licences that an SPDX line may name.
SPDX = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-1.0 EPL-2.0 GPL-2.0-only "
    "GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib"
).split()

# Licences by SPDX name with the sentences that state them, in the order they are tried.
RULES = [
    # The full texts end with a sample notice, which isn't another statement.
    ("GPL-3.0-only", ["gpl3-text", "gpl-free", "gpl3-later"]),
    ("GPL-2.0-only", ["gpl2-text", "gpl-free", "gpl2-later"]),
    ("LGPL-2.1-only", ["lgpl21-text", "lgpl-free", "lgpl21-later"]),
    ("AGPL-3.0-only", ["agpl3-text", "gpl-free", "agpl3-later"]),
    ("GPL-3.0-only", ["gpl3-text"]),
    ("GPL-2.0-only", ["gpl2-text"]),
    ("LGPL-3.0-only", ["lgpl3-text"]),
    ("LGPL-2.1-only", ["lgpl21-text"]),
    ("AGPL-3.0-only", ["agpl3-text"]),
    ("Apache-2.0", ["apache-text"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("BSL-1.0", ["boost-text"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-later"]),
    ("GPL-3.0-only", ["gpl-free", "gpl3-only"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-terms", "apache-use"]),
    ("Apache-2.0", ["apache-terms"]),
    ("Apache-2.0", ["apache-short"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-2.0-only", ["gpl2-work"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant"]),
    *[(licence, [free, later]) for free in ("lgpl-free", "gpl-free") for licence, later in (("LGPL-2.1-or-later", "lgpl21-later"), ("LGPL-3.0-or-later", "lgpl3-later"))],
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-later"]),
    ("EPL-1.0", ["epl1"]),
    ("EPL-2.0", ["epl2"]),
    ("EPL-2.0", ["epl2-version"]),
    ("MPL-2.0", ["mpl2"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    *[(licence, [f"spdx-{licence}"]) for licence in SPDX],
]

# Stands for the end of a sentence in a normalised text; line ends stay.
_STOP = "\x01"
_GAP, _EDGE = f"[ \n{_STOP}]++", f"[\n{_STOP}]"
_OPENING = "this (?:project|software|program|library|package|code|file|repository) is "


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _spdx_names() -> dict[str, str]:
    """Normalised SPDX names; the older ones of the GNU licences lack "only"."""
    return {normalised(form): f"spdx-{name}" for name in SPDX for form in (name, name.removesuffix("-only"))}


def _any_of(sentences: dict[str, str]) -> str:
    # A sentence that begins like a shorter one is tried before it.
    parts = "|".join(s.replace(" ", _GAP) for s in sorted(sentences, key=len, reverse=True))
    before, after = (part.strip().replace(" ", _GAP) for part in HOLDER.split("the copyright holder"))
    return parts.replace(HOLDER.replace(" ", _GAP), f"{before}{_GAP}(?:[a-z0-9]++{_GAP}){{1,{NAME_WORDS}}}?{after}")


def _known(text: Column) -> Column:
    """Names of the known sentences in text order."""
    known = {normalised(sentence): name for name, sentence in SENTENCES.items()}
    spdx = _spdx_names()
    # An SPDX line may join several licences by "or" and "and".
    pattern = (
        f"(?:^|{_EDGE}) ?(?:{_OPENING})?(?:{_any_of(known)})(?= ?(?:{_EDGE}|$)| see | which )"
        f"|(?:(?:^|{_EDGE}) ?spdx license identifier{_GAP}|(?!^)\\G (?:or|and) )(?:{_any_of(spdx)})(?= ?(?:{_EDGE}|$)| or | and | with )"
    )
    names = known | {f"{before} {name}": value for name, value in spdx.items() for before in ("spdx license identifier", "or", "and")}
    table = F.create_map(*[F.lit(part) for item in names.items() for part in item])
    later = F.regexp_replace(F.lower(text), r"(?<=gpl-[23]\.[01])\+", " or later")
    plain = F.regexp_replace(F.regexp_replace(later, r"[.!?;:](?=\s|$)", _STOP), f"[^a-z0-9\n{_STOP}]+", " ")

    def name(found: Column) -> Column:
        words = F.trim(F.regexp_replace(found, _GAP, " "))
        words = F.regexp_replace(words, "^neither the name of .*? nor(?= the names of its)", HOLDER)
        return F.coalesce(table[words], table[F.regexp_replace(words, f"^{_OPENING}", "")])

    return F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), name)


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, sentences, licences``.

    ``sentences`` names the known licence sentences in text order, ``licences`` the stated
    licences without repeats, sorted. Both are empty for null and empty texts and for texts
    that state none.
    """
    sentences = _known(F.coalesce("text", F.lit("")))
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(names)} ").alias("names")) for licence, names in RULES])
    start = F.struct(F.array().cast("array<string>").alias("found"), F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("left"))

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(F.array_append(state["found"], rule["licence"]).alias("found"), F.replace(state["left"], rule["names"], F.lit(" | ")).alias("left"))
        return F.when(F.contains(state["left"], rule["names"]), used).otherwise(state)

    stated = F.aggregate(rules, start, apply, lambda state: F.array_sort(F.array_distinct(state["found"])))
    named = docs.select("doc_id", sentences.alias("sentences"))
    return named.withColumn("licences", F.when(F.size("sentences") > 0, stated).otherwise(F.array().cast("array<string>")))
