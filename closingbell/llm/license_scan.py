"""Recognise texts that are a known software licence from end to end.

Copies of a licence differ in case, punctuation, line breaks, list marks, the
copyright line and a few spellings. All of that is normalised before a digest
is taken, so one hash join with the digests of known licences names them.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.joins import counted
from closingbell.session import checkpoint_root

# Spellings that licences treat as the same, after lower-casing.
EQUIVALENT = {"licence": "license", "sub-license": "sublicense", "https://": "http://", "©": "(c)", "&": "and"}
# What follows "copyright" where a line of a licence's own text happens to start with it; else a holder's name follows.
NO_HOLDER = (r"(?:holders?|owners?|ownership|notices?|and|or|laws?|lines?|disclaimers?|interests?|on|permissions?|resulting|"
             r"licenses?|also|like|those|treaty|are|if|doctrines|patent|statements?|of|the\s+(?:software|library|program))\b")
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:copyright\s*(?:\(c\)|[0-9])|copyright:?[\x20\t]+(?!" + NO_HOLDER + r")[\p{L}<\[]|"
                  r"\(c\)\s*[0-9]|all rights reserved)[^\n]*$")
# Postal addresses that the Free Software Foundation has had, as they read after normalisation. Copies differ in them alone.
FSF_ADDRESS = (r"\b(?:675 mass ave cambridge|59 temple place(?: suite 330)? boston|51 franklin (?:street|st)(?: (?:fifth|5th) floor)? boston)"
               r" ma(?: [0-9]{5}(?: [0-9]{4})?)?(?: usa)?\b")
LIST_MARK = r"(?m)^\s*(?:[0-9]+[.)]|[*•-])\s+"

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
# Short licence texts as published, without title and copyright line. The folder ``licenses`` holds the longer ones.
KNOWN = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _AS_IS,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
""" + _AS_IS,
}
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"],
          "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
          "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
          "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"]}
TERMS_END = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence, and is often left out
# Other usual names for who gives the software in BSD licences: in the third clause, before "AS IS", and as not liable.
BSD_NAMES = ["the copyright holder", "the copyright holders", "the copyright owner", "the author", "the University"]
BSD_PARTIES = [("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT HOLDER OR CONTRIBUTORS"),
               ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS"),
               ("REGENTS AND CONTRIBUTORS", "REGENTS OR CONTRIBUTORS"),
               ("AUTHOR AND CONTRIBUTORS", "AUTHOR OR CONTRIBUTORS"), ("AUTHOR", "AUTHOR")]


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the normalised text; null for null and for a text without letters or digits."""
    text = F.lower(text)
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for pattern in (COPYRIGHT_LINE, LIST_MARK):
        text = F.regexp_replace(text, pattern, " ")
    words = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    words = F.trim(F.regexp_replace(F.regexp_replace(words, FSF_ADDRESS, ""), " +", " "))
    return F.sha2(F.nullif(words, F.lit("")), 256)


def license_texts() -> dict[str, str]:
    """Every known licence as published, by its SPDX name."""
    folder = files("closingbell.llm") / "licenses"
    return KNOWN | {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}


def _wordings(name: str, text: str) -> Iterator[str]:
    """The forms in which a licence is usually copied."""
    if name.startswith("BSD-"):
        for holder in BSD_NAMES if name == "BSD-3-Clause" else BSD_NAMES[:1]:
            for giver, liable in BSD_PARTIES:
                yield (text.replace("name of " + BSD_NAMES[0], "name of " + holder)
                       .replace(BSD_PARTIES[0][0], giver).replace(BSD_PARTIES[0][1], liable))
        return
    # Until 1999, GPL-2.0 named the Lesser GPL by its earlier name.
    for wording in {text, text.replace("Lesser General", "Library General")} if name == "GPL-2.0" else {text}:
        yield wording
        if TERMS_END in wording:
            terms = wording.split(TERMS_END)[0]
            yield from (terms, terms + TERMS_END)


def known_licenses(documents: DataFrame) -> DataFrame:
    """``license`` and ``digest`` of the known licences, with and without their titles."""
    texts = [(name, title + wording) for name, text in license_texts().items() for wording in _wordings(name, text)
             for title in ["", *(t + "\n" for t in TITLES.get(name, []))]]
    table = documents.sparkSession.createDataFrame(texts, "license string, text string")
    return table.select("license", canonical_digest(F.col("text")).alias("digest"))


def identified(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``digest`` and ``license`` of every document; the licence is null where none is the whole text.

    ``known`` has a row for each digest, with columns ``license`` and ``digest``.
    """
    checkpoint_root(documents.sparkSession)
    known = (known_licenses(documents) if known is None else known).groupBy("digest").agg(F.min("license").alias("license"))
    digests = documents.select("doc_id", canonical_digest(F.col("text")).alias("digest"))
    return digests.join(counted(known.checkpoint()), "digest", "left").select("doc_id", "digest", "license")
