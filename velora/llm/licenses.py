"""Finds license notices in documents with DataFrame functions only.

Texts and templates are cut into shingles of words, and these into overlapping
windows that begin at every shingle. MinHash bands over the windows retrieve the
templates that a text may hold. A template counts as found if the text then holds
enough of its shingles.

A text with 80 % of a template's shingles has changed or cut it in few places, and
between two of these lies a whole window of the template. Equal windows agree in
every band, so such a template is always retrieved. Templates with fewer shingles
than a window must be there in full; each of their shingles is a window of its own.
A notice shorter than a shingle is one shingle of its own length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
WINDOW_SHINGLES = 4
# One order of the shingles for each band: a window's key in the band is its first shingle in that order.
BAND_SEEDS = (0, 0x5DEECE66D1CE4E5B)
# Short public notices by the name of their license.
NOTICES = {
    "All-Rights-Reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GNU_HEADER = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
# A text with this tag names its licenses in an expression after it.
SPDX_TAG = "SPDX-License-Identifier"
SPDX_EXPRESSION = f"(?i:{SPDX_TAG})" + r":[ \t]*(\(*[\w.+-]+(?:[ ()]+(?:AND|OR|WITH)[ (]+[\w.+-]+)*)"
SPDX_NAMES = ("AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 "
              "Unlicense Zlib").split()
# How sentences such as "This project is licensed under the MIT License" call a license.
README_NAMES = [
    ("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("Unlicense", "Unlicense"), ("BSL-1.0", "Boost Software"),
    ("Apache-2.0", "Apache 2.0"), ("Apache-2.0", "Apache"), ("MPL-2.0", "MPL 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"),
    ("GPL-2.0", "GPL-2.0"), ("GPL-3.0", "GPL-3.0"), ("AGPL-3.0", "AGPL-3.0"), ("LGPL-3.0", "LGPL-3.0"),
]
# Usual file headers, whole short licenses, and for long licenses their title and a passage of their own.
PASSAGES = [
    (SPDX_TAG, SPDX_TAG),
    *((name, f"under the {usual} license") for name, usual in README_NAMES),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative "
                   "Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    # Every BSD license has these conditions; the third clause tells which one it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BSD-3-Clause", "of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where the optimizer copies the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column, sizes: Iterable[int] = (SHINGLE_WORDS,)) -> Column:
    """For each size, hashes of all stretches of so many words, without case and punctuation; null counts as empty."""
    def hashed(own: Column, size: int) -> Column:
        return F.transform(starts(own, size), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(size))))

    return bound(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda own: F.array(*(hashed(own, n) for n in sizes)))


def starts(items: Column, length: int) -> Column:
    """Where stretches of ``length`` items begin."""
    last = F.size(items) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def band_keys(hashes: Column) -> Column:
    """The keys of every window of shingles in every band."""
    def band(seed: int) -> Column:
        return F.transform(starts(hashes, WINDOW_SHINGLES),
                           lambda i: F.least(*(F.get(hashes, i + k).bitwiseXOR(F.lit(seed)) for k in range(WINDOW_SHINGLES))))

    return F.concat(*map(band, BAND_SEEDS))


def tagged_names(text: Column) -> Column:
    """The licenses that SPDX tags name, without exceptions, "-only" and "-or-later"."""
    usual = F.create_map(*(F.lit(x) for name in SPDX_NAMES for x in (name.lower(), name)))
    one_by_one = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_EXPRESSION), F.lit(1)),
                                       lambda x: F.split(F.regexp_replace(x, r"[ ()]+WITH[ (]+[\w.+-]+", ""), r"[ ()]+(?:AND|OR)[ (]+")))
    plain = F.transform(one_by_one, lambda x: F.regexp_replace(x, r"^\(+|(-only|-or-later|\+)?\.*$", ""))
    return F.array_distinct(F.filter(F.transform(plain, lambda x: F.coalesce(F.try_element_at(usual, F.lower(x)), x)), lambda x: x != ""))


def literal(values: Iterable[int]) -> Column:
    return F.array(*map(F.lit, sorted(values))).cast("array<bigint>")


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, text_column: str = "text") -> DataFrame:
    """The rows with licenses: an array of name and contained, the share of a notice's shingles that the text has.

    Without ``notices``, those of ``NOTICES`` and ``PASSAGES`` are looked for, and
    every license that an SPDX tag names is listed. Names are in alphabetical order,
    and only notices with a share of ``LEAST_CONTAINED`` or more are listed. Of
    notices that share half of their shingles or more, only those with the largest
    share are. An existing column ``licenses`` is replaced.
    """
    templates = sorted([*NOTICES.items(), *PASSAGES] if notices is None else notices.items())
    by_size = shingles(F.col("text"), range(SHINGLE_WORDS, 0, -1))
    rows = docs.sparkSession.createDataFrame(templates, "name string, text string").select("name", by_size.alias("by_size")) \
        .withColumn("keys", band_keys(F.col("by_size")[0])).collect()
    if empty := [row.name for row in rows if not row.by_size[-1]]:
        raise ValueError(f"notices without words: {empty}")
    longest = [next(i for i, own in enumerate(row.by_size) if own) for row in rows]
    known = [(row.name, set(row.by_size[i])) for row, i in zip(rows, longest)]
    keys = [set(row["keys"] or own) for row, (_, own) in zip(rows, known)]
    alike = [[k for k, (name, other) in enumerate(known) if name != own_name and 2 * len(own & other) >= len(own)] for own_name, own in known]
    text = F.col(text_column)

    def listed(shares: Column) -> Column:
        def share(i: int) -> Column:
            own, least = F.get(shares, F.lit(i)), F.lit(LEAST_CONTAINED)
            return F.when(own >= F.greatest(least, least, *(F.get(shares, F.lit(k)) for k in alike[i])), own)

        names = sorted({name for name, _ in known})
        best = [F.array_max(F.array(*(share(i) for i, (name, _) in enumerate(known) if name == own))) for own in names]
        return F.filter(F.array(*(F.struct(F.lit(name).alias("name"), x.alias("contained")) for name, x in zip(names, best))), lambda x: x["contained"].isNotNull())

    def with_tagged(found: Column) -> Column:
        def merged(names: Column) -> Column:
            others = F.filter(found, lambda x: (x["name"] != SPDX_TAG) & ~F.array_contains(names, x["name"]))
            return F.array_sort(F.concat(others, F.transform(names, lambda x: F.struct(x.alias("name"), F.lit(1.0).alias("contained")))))

        return F.when(F.exists(found, lambda x: x["name"] == SPDX_TAG), bound(tagged_names(text), merged)).otherwise(found)

    def verify(hashes: Column, hits: Column) -> Column:
        shares = F.array(*(F.when(F.arrays_overlap(hits, literal(retrieving)), F.size(F.array_intersect(hashes, literal(own))) / len(own))
                           for retrieving, (_, own) in zip(keys, known)))
        found = bound(shares, listed)
        return bound(found, with_tagged) if notices is None else found

    def scan(hashes: Column, windows: Column) -> Column:
        every_key = literal(set().union(*keys))
        # Most texts retrieve no template and end here.
        return F.when(F.arrays_overlap(windows, every_key), bound(F.array_intersect(windows, every_key), lambda hits: verify(hashes, hits))) \
            .otherwise(F.array().cast("array<struct<name:string,contained:double>>"))

    sizes = sorted({SHINGLE_WORDS, *(SHINGLE_WORDS - i for i in longest)}, reverse=True)
    licenses = bound(shingles(text, sizes), lambda own: bound(F.flatten(own), lambda hashes: bound(F.concat(hashes, band_keys(own[0])), lambda windows: scan(hashes, windows))))
    return docs.withColumn("licenses", licenses)
