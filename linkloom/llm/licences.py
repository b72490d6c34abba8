"""Licences named or quoted in documents, recognised sentence by sentence.

A text is cut into sentences; each is normalised (lower case, only letters and
digits, numbers as ``#``, a named copyright holder masked) and looked up among known
licence sentences. The identifiers found, in order, are matched against rules: a
licence applies where its rule's identifiers follow each other with no other licence
sentence between them. Each identifier counts for one licence, the longest rule first.
Everything is one projection of built-in functions, without a join or a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is-software": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "bsd-name": ["Licensed under the BSD License.", "Released under the BSD License."],
    "apache-name": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");', "Released under the Apache License 2.0."],
    "apache-use": ["you may not use this file except in compliance with the License."],
    "gpl-name": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.", "Released under the GNU General Public License v3."],
    "gpl-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl-name": ["Licensed under the GNU Lesser General Public License, version 3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "lgpl-grant": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl-name": ["Licensed under the GNU Affero General Public License, version 3.", "This work is licensed under the GNU Affero General Public License, version 3."],
    "agpl-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-zero": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has dedicated all copyright to the public domain."],
}

#: Licence and the identifiers that follow each other in it. A ``#`` takes the version that the text names.
RULES = [
    ("MIT", "mit-grant mit-notice as-is-software"),
    ("MIT", "mit-name"),
    ("ISC", "isc-grant"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("BSD", "bsd-name"),
    ("Apache-#", "apache-name"),
    ("GPL-#", "gpl-name"),
    ("GPL-#-or-later", "gpl-grant"),
    ("LGPL-#", "lgpl-name"),
    ("LGPL-#-or-later", "lgpl-grant"),
    ("AGPL-#", "agpl-name"),
    ("AGPL-#-or-later", "agpl-grant"),
    ("MPL-#", "mpl-notice"),
    ("Unlicense", "unlicense-grant"),
    ("CC-BY-#", "cc-by"),
    ("CC-BY-SA-#", "cc-by-sa"),
    ("CC-BY-NC-#", "cc-by-nc"),
    ("CC-BY-ND-#", "cc-by-nd"),
    ("CC-BY-NC-SA-#", "cc-by-nc-sa"),
    ("CC-BY-NC-ND-#", "cc-by-nc-nd"),
    ("CC0-1.0", "cc-zero"),
]

#: Each known sentence holds one of these, so other sentences need no normalising.
HINT = r"(?i)licen[cs]|permi|redistribution|software|copyright|endorse"

#: Sentences end at a stop or an introducing colon before white space, at an empty line, or where a line begins
#: with a capitalised word. They go on within "v. 2.0", after a holder's "Inc.", at the semicolons of the GNU
#: notices, and where a line breaks after a word that can't end a sentence.
SENTENCE_END = (
    r"(?=\s)(?<=[.!?;]|conditions:|are met:)\s++(?!\d|[/*#\s-]*(?:nor|you can|either)\b)|\n\s*\n"
    r"|\n(?<!\b(?:the|of|a|an|by|to|in|and|or|GNU|Lesser|Affero|General|Public)[ \t\r]{0,3}\n)(?=[\s/*#-]*(?:\d+\. *)?\p{Lu}\p{Ll})"
)

#: The holder's name in the clause on endorsement, in normalised form.
HOLDER = r"^neither the names? of .+ nor the names of (its|any|other|the) contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def normalised(sentence: str) -> str:
    """The form in which a sentence is looked up; ``normalise`` does the same to a column."""
    words = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(r"\d+(?: \d+)*+", "#", re.sub(HOLDER, ANY_HOLDER, words))


def normalise(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(sentence, r"^[\s/*#-]*(?:\d+\.|\(\w\))?\s+", "")), "[^a-z0-9]+", " "))
    return F.regexp_replace(F.regexp_replace(words, HOLDER, ANY_HOLDER), r"\d+(?: \d+)*+", "#")


def add_licences(df: DataFrame, text: str = "text", licences: str = "licences", sentences: str = "licence_sentences") -> DataFrame:
    """``df`` with the distinct licences of each text and the identifiers of its licence sentences, both in order.

    Texts without any, empty and null texts get empty arrays. Where rules overlap the
    longer one wins: a three-clause BSD text isn't a two-clause one too, but another
    text in the same document may be.
    """
    known = {normalised(s): name for name, forms in SENTENCES.items() for s in forms}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    candidates = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SENTENCE_END), lambda s: s.rlike(HINT))
    found = F.transform(candidates, lambda s: F.struct(F.try_element_at(names, normalise(s)).alias("name"), F.regexp_extract(s, r"(?:[vV]|ersion|[A-Za-z])\.?[\s/*#]*(\d+(?:\.\d+)*)", 1).alias("version")))
    found = F.filter(found, lambda x: x["name"].isNotNull())
    out = df.withColumn("__found", found).withColumn(sentences, F.transform("__found", lambda x: x["name"]))

    # Every identifier carries its version, so a match of a rule holds the version that it names.
    line = F.array_join(F.transform("__found", lambda x: F.concat(x["name"], F.lit("="), x["version"])), " ")
    longest_first = sorted((rule.split() for _, rule in RULES), key=len, reverse=True)
    any_rule = r"(?<!\S)(?:" + "|".join(" ".join(rf"{name}=\S*" for name in rule) for rule in longest_first) + r")(?!\S)"
    licence_of = F.create_map(*[F.lit(x) for licence, rule in RULES for x in (rule, licence)])

    def named(match: Column) -> Column:
        licence = F.try_element_at(licence_of, F.regexp_replace(match, r"=\S*", ""))
        return F.rtrim(F.replace(licence, F.lit("#"), F.regexp_extract(match, r"=(\S*)", 1)), F.lit("-"))

    return out.withColumn(licences, F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(any_rule), F.lit(0)), named))).drop("__found")
