"""Recognize licences by their sentences.

A text is cut into sentences, each normalized sentence is looked up among
known licence sentences, and the sequence of those found is matched against
ordered rules.  Full licence texts come before the short notices that they may
contain, so a text that matches a longer rule is not reported twice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wording of public licences and of the notices that refer to them, by sentence id.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
}

#: Sentence ids that make up a licence, in the order they are tried; other known sentences may not stand between.
RULES = [
    (["mit-grant", "mit-condition", "mit-warranty"], "MIT"),
    (["mit-grant", "mit-condition"], "MIT"),
    (["isc-grant"], "ISC"),
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["apache-grant", "apache-copy"], "Apache-2.0"),
    (["apache-grant"], "Apache-2.0"),
    (["gpl2-later", "gpl-warranty"], "GPL-2.0-or-later"),
    (["gpl2-later"], "GPL-2.0-or-later"),
    (["gpl3-later", "gpl-warranty"], "GPL-3.0-or-later"),
    (["gpl3-later"], "GPL-3.0-or-later"),
    (["apache-notice"], "Apache-2.0"),
    (["mit-notice"], "MIT"),
    (["mit-notice-2"], "MIT"),
    (["gpl3-notice"], "GPL-3.0-only"),
    (["mpl-notice"], "MPL-2.0"),
    (["cc-by-notice"], "CC-BY-4.0"),
    (["cc-by-sa-notice"], "CC-BY-SA-4.0"),
    (["cc-by-short"], "CC-BY-4.0"),
    (["cc-by-sa-short"], "CC-BY-SA-4.0"),
    (["cc-by-nc-short"], "CC-BY-NC-4.0"),
]

#: Every known sentence holds one of these; a text without any needs no further look.
HINT = r"(?i)licen[sc]e|permission|warranty|redistribut"
#: A copyright line ends a sentence though it has no full stop.
COPYRIGHT_LINE = r"(?im)^(\W*(?:copyright|©).*)$"
SENTENCE_END = r"(?<=[.!?:])\s+|\n\s*\n"
#: The known wording cut as every text is, by piece id: a colon or "v." ends a piece within some sentences.
PIECES = {f"{name}/{i}": piece for name, words in SENTENCES.items() for i, piece in enumerate(re.split(SENTENCE_END, words))}
#: What a sentence must hold to be looked up: a hint, or the words of a piece that has none.
WORTH_A_LOOK = "|".join([HINT, *(r"\W+".join(re.findall(r"\w+", piece)) for piece in PIECES.values() if not re.search(HINT, piece))])


def pieces_of(names: list[str]) -> str:
    """The pieces of some known sentences in order, each in angle brackets."""
    return "".join(f"<{piece}>" for name in names for piece in PIECES if piece.split("/")[0] == name)


def normalized(sentence: Column) -> Column:
    """Lower case with one space for every run of other characters than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _sentence_ids(text: Column) -> Column:
    """Ids of the known pieces of a text in order.

    A sentence may run over several lines.  Where it is not known as a whole,
    its lines are looked up one by one, since a notice often follows a heading
    or another line without a full stop.
    """
    pairs = [x for name, words in PIECES.items() for x in (normalized(F.lit(words)), F.lit(name))]
    known = F.create_map(*pairs)

    def look_up(sentence: Column) -> Column:
        whole = F.transform(F.array(sentence), lambda s: F.try_element_at(known, normalized(s)))
        by_line = F.transform(F.split(sentence, "\n"), lambda line: F.try_element_at(known, normalized(line)))
        return F.when(F.get(whole, 0).isNotNull() | ~sentence.contains("\n"), whole).otherwise(by_line)

    text = F.regexp_replace(text, COPYRIGHT_LINE, "$1\n")
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(WORTH_A_LOOK))
    return F.array_compact(F.flatten(F.transform(sentences, look_up)))


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences stated in every document's whole text.

    Returns ``doc_id``, ``n_sentences`` (known licence sentences, or pieces of them), ``licenses``
    (distinct names, sorted) and ``n_licenses``.  A null or empty text has
    none, repeated rows get equal results, an empty table gives an empty one
    and other columns are ignored.
    """
    names = F.create_map(*[F.lit(x) for ids, name in RULES for x in (pieces_of(ids), name)])
    rules = "|".join(pieces_of(ids) for ids, _ in RULES)
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(text.rlike(HINT), _sentence_ids(text)).otherwise(none).alias("ids"))
    joined = F.array_join(F.transform("ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    matched = F.transform(F.regexp_extract_all(joined, F.lit(rules), F.lit(0)), lambda m: F.element_at(names, m))
    licences = F.array_sort(F.array_distinct(matched))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_sentences"), licences.alias("licenses")).withColumn(
        "n_licenses", F.size("licenses").cast("long")
    )
