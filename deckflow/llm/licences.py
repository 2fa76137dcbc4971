"""Licence scans by canonical digest lookup.

A text is put into a canonical form: lower case, no punctuation, one blank between words, no
copyright lines, and one spelling where licence texts use several. Its digest is then joined with
the digests of known licences. Whole documents are looked up, without a title line like "MIT License",
and so is each of their lines, since a notice usually stands on a line of its own.

The form is made line by line, so a document's text is normalised once for both. No text is
shuffled; the known licences are a short list.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, and the one that the canonical form keeps.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "per cent": "percent",
    "favour": "favor",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "https": "http",
}

#: Notices by which authors put a text under a licence.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
}

#: Full texts of short licences.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
}

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third}THIS SOFTWARE IS PROVIDED BY THE {givers} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """3. Neither the name of the {owner} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""


def bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences as ``(licence, text)``, by who gives them, with numbers or other signs before the conditions."""
    found = []
    for owner, givers, liable in [
        ("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"),
        ("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT OWNER"),
        ("University", "REGENTS", "REGENTS"),
    ]:
        for name, third in (("BSD-2-Clause", ""), ("BSD-3-Clause", THIRD.format(owner=owner))):
            text = BSD.format(third=third, givers=givers, liable=liable)
            found += [(name, text), (name, re.sub("^[123]. ", "", text, flags=re.MULTILINE))]
    return found


#: Digests of the canonical forms of long licence texts, with and without the advice on how to apply them.
DIGESTS = {
    "Apache-2.0": [
        "3aa88fd36fd7dc55bdb5022559e9c79077648f60c559407ec2d92bde674b0141",
        "622fc03e7533c5f35400f87ba05aef4aa91efa281c18741e99ef504cc8c78ad0",
        "c1c0704caa0bece8e9cf965100efe6a1e373c1d95c51aa5a681849640719d9e7",
        "2e7cecc56c13c99192beab9a7d2362eecbcf9701f14bd12777f7ef56a375f374",
    ],
    "GPL-1.0": [
        "760dc053e5bd91def8db53358c60c5cbc865e6dbda948c02e1a7414da1fd90df",
        "ebd59d15d7ee967576e6cbe0f40cf0458c19ac04b0b993dfbdd464df7056d5c4",
        "4f278a040360eb0d18ace3bf3f62d1e74dee08b19147ca10d1ce2958679f092c",
    ],
    "GPL-2.0": [
        "1be9bb4dba4f61f746d3099185a783028717f1920f19285d146d8b4054e9b222",
        "a581832cd6e7997727ad0c3588b295b69336d601798d58117e622d9717fdf24a",
        "c54789b4463f7f0bf69a5554cc8f54c00f942c42d36090c7e43b7215997e16a2",
    ],
    "GPL-3.0": [
        "c95bf49a4e4683798ad9d1d52ea75fc92388f11df5bf2f481a7246b31f3d0c17",
        "9e743a9fb59b1363d42c242f479e1c4f4fdf9fed1014d5f672843ab60b267fc4",
        "7c1b41019ddc69e1a195e7dd1f06610cc53a9193fd8914b1b5ffeb6b8481ddfb",
        "e8688d750b1bdfc992197285826aae3257aab33b2375adcccf0f259cbfa3aac5",
    ],
    "LGPL-2.0": [
        "5305cb48cff9b5de06b5abdeb3adec92020000fdef34c5b62fbf153c03c57e9c",
        "a146ac9369982fe556b173973d4fee3dbb17e28d63058afbe9afbcc958204d77",
        "b8161f415f198aa11d8103e68eda8d57f867c2cc4d51af1365a85f9e60391232",
    ],
    "LGPL-2.1": [
        "b7511447faeb437abcbd12d231f6f2cf836c8bebe3d97e6345a093f2dfc317c3",
        "ee5b1f4eb71aa2c589398cc29ed32a58721de20eaba5a819bf473d935a0cd3b2",
        "454e27b848972dcc2b01a4332ec948ecfd1bc9e8f8cd291f18ae597a062fd6f0",
    ],
    "LGPL-3.0": [
        "e1c7b25e9116bcad127297bbfb82e6a89822822ba6bfa3af9eae995aad877765",
    ],
    "MPL-1.1": [
        "0660d1922f9d3acf19bf9040a5c9636739265bae8625a5643a955e9e5283dec1",
    ],
    "MPL-2.0": [
        "c0f855aacb6ac1c86bcdd1334db61014d14898798ae14888fea5446cbb9d32e3",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "Artistic-1.0": [
        "ead7247944a731fc52b1a03314359584214026e4758b25be93c05ee58468aadb",
    ],
    "GFDL-1.2": [
        "a6fe0ab930d050cceac93eeed08a0dab5d1ad6ca8ab01c3481c7834f62e10c06",
    ],
    "GFDL-1.3": [
        "085aecf12a07d77308c63b8eeec6a68f18acb783d6b9f092899f9be0d1d7f555",
    ],
}

#: As many known digests are sent to every task; more are joined by shuffling.
FEW = 100_000

#: A line that only names a licence.
TITLE = r"^(?!released |licensed |this )([a-z0-9]+ ){1,7}license( [a-z0-9]+){0,3}$"

#: Lines that begin like this name an owner and a year, not terms.
COPYRIGHT_LINE = r"^(copyright( c)? ([0-9]|c )|c [0-9]|all rights reserved$)"


def canonical_line(line: Column) -> Column:
    """One line in canonical form; '' for a copyright line."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    for other, kept in SPELLINGS.items():
        padded = F.replace(padded, F.lit(f" {other} "), F.lit(f" {kept} "))
    plain = F.trim(padded)
    return F.when(plain.rlike(COPYRIGHT_LINE), "").otherwise(plain)


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def digests(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with ``parts``: the digests of the whole text (line 0) and of each line that is not blank."""
    lines = texts.withColumn("lines", F.transform(F.split(F.col(text), r"\r\n|\r|\n"), canonical_line))
    numbered = F.transform("lines", lambda line, i: F.struct((i + 1).alias("line"), F.when(line != "", digest(line)).alias("digest")))
    filled = F.array_remove("lines", "")
    titled = (F.size(filled) > 1) & F.get(filled, F.lit(0)).rlike(TITLE)
    untitled = F.when(titled, F.slice(filled, 2, F.size(filled))).otherwise(filled)
    # Owners need no year: what stands before the first line of terms and begins with "copyright" names them.
    terms = F.array_position(F.transform(untitled, lambda line: line.startswith("copyright ")), False)
    whole = F.when(terms > 0, F.array_join(F.slice(untitled, F.greatest(terms, F.lit(1)), F.size(untitled)), " ")).otherwise("")
    first = F.array(F.struct(F.lit(0).alias("line"), F.when(whole != "", digest(whole)).alias("digest")))
    return lines.withColumn("parts", F.concat(first, numbered)).drop("lines")


def known_licences(texts: DataFrame) -> DataFrame:
    """``(licence, known)``: digests of a ``(licence, text)`` table, each once."""
    return digests(texts).select(F.col("parts")[0]["digest"].alias("known"), "licence").groupBy("known").agg(F.min("licence").alias("licence"))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, line, licence)``: every document or line that is a known licence or notice.

    Line 0 stands for the whole document; a document of one line gives both. ``known`` is a
    ``(licence, text)`` table, by default all licences and notices of this module. Null and empty texts have no
    licence.
    """
    if known is not None:
        listed = known_licences(known)
    else:
        rows = [*TEXTS.items(), *bsd_texts(), *((name, notice) for name, notices in NOTICES.items() for notice in notices)]
        long = [(d, name) for name, found in DIGESTS.items() for d in found]
        listed = known_licences(docs.sparkSession.createDataFrame(rows, "licence string, text string"))
        listed = listed.union(docs.sparkSession.createDataFrame(long, "known string, licence string"))
    if listed.limit(FEW + 1).count() <= FEW:
        listed = F.broadcast(listed)  # so no line of a document is shuffled
    parts = digests(docs.select("doc_id", "text")).select("doc_id", F.explode_outer("parts").alias("part"))
    return parts.join(listed, F.col("part.digest") == F.col("known")).select("doc_id", "part.line", "licence")
