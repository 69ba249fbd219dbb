"""Licence texts and notices found in documents by the digest of their canonical form."""

from __future__ import annotations

import csv
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching takes as equal: what is written, and what it counts as.
SPELLINGS = [
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("authorisation", "authorization"),
    ("copyright owner", "copyright holder"), ("favour", "favor"), ("fulfil ", "fulfill "), ("https", "http"),
    ("judgement", "judgment"), ("licence", "license"), ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"), ("organisation", "organization"), ("per cent", "percent"),
    ("sub license", "sublicense"), ("while", "whilst"), ("wilful", "willful"),
]

PERMISSION = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Digests of the long licences' canonical forms, with and without what follows their terms.
LONG = Path(__file__).with_name("license_digests.csv")

#: Lines that differ between copies of one licence: who holds the copyright, and the licence's title.
LINES = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b(?!\s+(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|and|or)\b)|\(c\)|©|all rights reserved)[^\n]*"
    r"|(?:(?:the|new|modified|simplified|revised|zero|two|three|[023])[ -]+)*+(?:clause[ -]+)?(?:mit|expat|isc|0?bsd)(?:[ -]+(?:[023]|two|three|zero)[ -]+clause)?[ -]+licen[cs]e"
    r"(?:[ ,]*[(\[][a-z0-9 -]+[)\]])?[^\p{L}\p{N}\n]*)$"
    r"|(?m)^[ \t]*(?:\(?(?:[0-9]{1,2}|[a-z])[.)]|[*-])[ \t]"
)
#: Where a licence names its holder, in canonical form.
HOLDER = r"\b(neither the name|provided by|in no event shall)s? .{1,200}? (?:may be used|as is|be liable)\b"

#: Licence texts and the notices by which a document names its licence.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. """ + PERMISSION),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted. """ + PERMISSION),
    ("BSD-2-Clause", CONDITIONS + DISCLAIMER),
    ("BSD-3-Clause", CONDITIONS + NAMES + DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")),
]


def same_spelling(text: Column) -> Column:
    """The text with equal spellings made one."""
    return reduce(lambda x, pair: F.replace(x, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, text)


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case without punctuation or list marks; copyright and title lines are empty."""
    text = F.regexp_replace(F.lower(text), LINES, " ")
    return same_spelling(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def whole(lines: Column) -> Column:
    """Digest of canonical lines as one text."""
    return F.sha2(F.regexp_replace(same_spelling(F.trim(F.regexp_replace(lines, r"[ \n]+", " "))), HOLDER, "$1"), 256)


def digests(texts: DataFrame) -> DataFrame:
    """license_id and digest of licences given by license_id and text."""
    return texts.select("license_id", whole(canonical_lines(F.col("text"))).alias("digest"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id and digest of the built-in texts and notices."""
    with LONG.open(newline="") as file:
        long = spark.createDataFrame(list(csv.reader(file)), "license_id string, digest string")
    return digests(spark.createDataFrame(KNOWN, "license_id string, text string")).union(long).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences that a document as a whole, or one of its lines, states.

    Returns doc_id, license_id, whole (whether the entire text is the licence's) and n_lines (how
    many lines state it), a row for each document and licence found. `known` has license_id and
    digest, and is small enough to be sent to every executor; the built-in texts are the default.
    Null and empty texts state nothing. Rows that share a doc_id count as one document, those
    without one together. Other columns than doc_id and text aren't read.
    """
    known = F.broadcast(known_licenses(docs.sparkSession) if known is None else known)
    texts = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    single = F.transform(F.split("lines", "\n"), lambda x: F.struct(F.lit(False).alias("whole"), F.sha2(F.trim(x), 256).alias("digest")))
    parts = texts.select("doc_id", F.inline(F.array_append(single, F.struct(F.lit(True).alias("whole"), whole(F.col("lines")).alias("digest")))))
    found = parts.join(known, "digest")
    return found.groupBy("doc_id", "license_id").agg(F.bool_or("whole").alias("whole"), F.count_if(~F.col("whole")).alias("n_lines"))
