"""The default catalogue of licence texts and notices used for licence scanning."""

from functools import reduce
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    transform,
)

# Licence categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted")

# Published text of short licences and standard file headers, excluding the title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

# Long licences are identified by the SHA-256 digest of their canonicalised published text.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
    "CC0-1.0": "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c",
    "GPL-2.0": "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    "GPL-3.0": "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    "LGPL-2.1": "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    "LGPL-3.0": "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    "MPL-2.0": "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
}

# Fragments combined to generate one-sentence licence notices.
NOTICE_SUBJECTS = (
    "",
    *(
        f"This {work_type} is"
        for work_type in ("work", "software", "project", "file", "document")
    ),
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
NOTICE_CONNECTORS = ("under", "under the", "under a", "under the terms of the")
ALL_RIGHTS_RESERVED = "All rights reserved."

# GNU licence names and versions, and Creative Commons licence elements.
GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENCES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

_ENTRY_SCHEMA = (
    "struct<licence: string, terms: string, names: array<string>, texts: array<string>>"
)


def _build_licence_entries() -> list[tuple[str, str, list[str], list[str]]]:
    """Return the SPDX id, category, name aliases and longer texts of each licence."""
    bsd_2_clause = f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"
    bsd_3_clause = f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"
    licences = [
        ("MIT", "permissive", ["MIT License", "MIT License (MIT)"], [MIT]),
        ("ISC", "permissive", ["ISC License"], [ISC]),
        ("BSD-2-Clause", "permissive", ["BSD 2-Clause License"], [bsd_2_clause]),
        ("BSD-3-Clause", "permissive", ["BSD 3-Clause License"], [bsd_3_clause]),
        (
            "Apache-2.0",
            "permissive",
            ["Apache License, Version 2.0", "Apache License 2.0"],
            [APACHE_HEADER],
        ),
        (
            "MPL-2.0",
            "copyleft",
            ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
            [MPL_HEADER],
        ),
        ("CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], []),
        (
            "Unlicense",
            "public_domain",
            [],
            ["This is free and unencumbered software released into the public domain."],
        ),
    ]
    for acronym, (name, versions) in GNU_LICENCES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"GNU {acronym} v{short_version}",
                f"{acronym}v{short_version}",
            ]
            headers = [
                GNU_HEADER.format(work=work_type, name=name, version=short_version)
                for work_type in ("program", "library")
            ]
            licences.append((f"{acronym}-{version}", "copyleft", names, headers))
    for (code, terms), version in product(CC_LICENCES.items(), ("3.0", "4.0")):
        name = f"Creative Commons {'-'.join(CC_ELEMENTS[element] for element in code.split('-'))} {version}"
        names = [
            f"CC {code} {version} License",
            name,
            f"{name} License",
            f"{name} International License",
        ]
        licences.append((f"CC-{code}-{version}", terms, names, []))
    return licences


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``licence``, ``terms`` and a ``text`` or ``digest`` for each common licence text, header and notice."""

    def explode_literals(*values: str) -> Column:
        return explode(lit(list(values)))

    entries = (
        struct(*map(lit, entry)).cast(_ENTRY_SCHEMA)
        for entry in _build_licence_entries()
    )
    licences = spark.range(0, 1, numPartitions=1).select(inline(array(*entries)))
    texts = licences.withColumn("body", explode("texts"))
    titles = concat(
        lit([""]), "names", transform("names", lambda name: concat(lit("The "), name))
    )
    titled_texts = texts.withColumn("title", explode(titles)).withColumn(
        "note", explode_literals("", ALL_RIGHTS_RESERVED)
    )
    notices = licences.withColumn(
        "name", explode(array_append("names", col("licence")))
    )
    for column_name, values in {
        "subject": NOTICE_SUBJECTS,
        "verb": NOTICE_VERBS,
        "link": NOTICE_CONNECTORS,
    }.items():
        notices = notices.withColumn(column_name, explode_literals(*values))
    variants = [
        (licences, concat(lit("SPDX-License-Identifier: "), "licence")),
        (titled_texts, concat_ws("\n", "title", "note", "body")),
        # The first paragraph is enough to identify a licence, except for the BSD licences, which share theirs.
        (
            texts.filter(~col("body").startswith(BSD_CONDITIONS)),
            substring_index("body", "\n\n", 1),
        ),
        (notices, concat_ws(" ", "subject", "verb", "link", "name")),
    ]
    rights_reserved = licences.limit(1).select(
        *map(lit, ("All-Rights-Reserved", "restricted", ALL_RIGHTS_RESERVED))
    )
    variant_dfs = (
        df.select("licence", "terms", text.alias("text")) for df, text in variants
    )
    digest = create_map(*map(lit, chain(*LONG_TEXT_DIGESTS.items())))[col("licence")]
    long_texts = licences.select("licence", "terms", digest.alias("digest")).dropna()
    return (
        reduce(DataFrame.union, variant_dfs)
        .union(rights_reserved)
        .unionByName(long_texts, allowMissingColumns=True)
    )
