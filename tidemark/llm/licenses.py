"""License notices in texts, found by minwise hashing and confirmed on their shingles.

Every text is cut into overlapping windows sized to a notice, so that each occurrence lies
wholly inside one. A window and a notice meet if any of their minwise bands agree; there are
as many bands as it takes to miss an occurrence with a probability of at most 1e-6, even one
with a fifth of its shingles changed. The share of the notice's shingles that the window
holds then decides exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.repeated_passages import sliding_min
from tidemark.llm.words import mix, split_words, text_chunks
from tidemark.session import read_table

SHINGLE = 5
CONTAINED = 0.8
MISSED = 1e-6

#: Short notices, file headers and license texts. Of a text that shares most of its words with another
#: license, the passage that tells them apart stands for it.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this "
        "permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "under the GNU General Public License, version 2"),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    (
        "GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    (
        "GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June"),
    (
        "LGPL-2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 2.1 of the License",
    ),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    (
        "LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June"),
    (
        "AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 International."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    (
        "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
        "International License.",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    (
        "BSD-2-Clause",
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "
        "AND CONTRIBUTORS",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def _layout(shingles: int) -> tuple[int, int, int]:
    """Shingles of a block, blocks of a window and number of bands for a notice of so many shingles."""
    block = -(-shingles // 4)
    blocks = -(-shingles // block) + (block > 1)
    common = CONTAINED * shingles
    similarity = common / (block * blocks + shingles - common)
    bands = 1 if shingles * (1 - CONTAINED) < 1 and block == 1 else math.ceil(math.log(MISSED) / math.log(1 - similarity))
    return block, blocks, bands


def _block_starts(n: int, block: int, blocks: int) -> np.ndarray:
    """Starts of the blocks of n shingles; too few for a window are one block."""
    at = np.arange(0, n, block)
    return at if len(at) >= blocks else np.arange(min(1, n))


def _words_before(text: str, end: int) -> int:
    """Words of a text, parted by blanks only, that end before the one at a byte position."""
    before = text.encode()[:end]
    return len((before + b"x").split()) - 1


def find_notices(texts: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """`doc_id`, `license`, `at` (first word of the best window) and `contained`, one row for each notice that a text holds.

    `texts` has `doc_id` and `text`. Words are compared with A-Z in lower case and without
    punctuation, so comment marks make no difference. Notices need five words at least. Texts without a match, null and empty ones have no row. Rows that repeat a
    `doc_id` count as one document. Other columns are ignored.
    """
    words = split_words(pa.array([text for _, text in notices], pa.string()), lower=True, plain=True)
    hashes, inside = words.windows(SHINGLE)
    sets = [np.unique(hashes[a:b][inside[a:b]]) for a, b in zip(words.first, words.first[1:], strict=False)]
    if not all(map(len, sets)):
        raise ValueError(f"a notice has fewer than {SHINGLE} words")
    sizes = sorted({len(s) for s in sets})
    of_size = {size: [i for i, s in enumerate(sets) if len(s) == size] for size in sizes}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                words = split_words(batch.column("text").slice(low, high - low), lower=True, plain=True)
                hashes, inside = words.windows(SHINGLE)
                # Shingles across two texts are none: they get the highest value, which no minimum takes.
                edge = ~inside
                found = []
                near: dict[int, set] = {size: set() for size in sizes}
                for band in range(max(_layout(size)[2] for size in sizes) if len(hashes) else 0):
                    values = mix(hashes + np.uint64(band + 1))
                    values[edge] = np.uint64(2**64 - 1)
                    for size in sizes:
                        block, blocks, bands = _layout(size)
                        if band >= bands:
                            continue
                        at = _block_starts(len(hashes), block, blocks)
                        least = np.minimum.reduceat(values, at) if block > 1 or len(at) == 1 else values
                        least = sliding_min(least, min(blocks, len(least)))
                        for i in of_size[size]:
                            same = np.flatnonzero(least == mix(sets[i] + np.uint64(band + 1)).min())
                            near[size].update((i, int(w)) for w in same)
                for size in sizes:
                    block, blocks, _ = _layout(size)
                    at = _block_starts(len(hashes), block, blocks)
                    for i, w in near[size]:
                        start = w * block
                        stop = start + block * blocks if len(at) > 1 else len(hashes)
                        own = np.arange(start, min(stop, len(hashes)))
                        own = own[inside[own] & np.isin(hashes[own], sets[i])]
                        of = np.searchsorted(words.first, own, side="right") - 1
                        for document in np.unique(of):
                            hits = own[of == document]
                            contained = len(np.unique(hashes[hits])) / len(sets[i])
                            if contained >= CONTAINED:
                                first = int(words.start[hits[0]] - words.offsets[document])
                                text = batch.column("text")[low + int(document)].as_py()
                                found.append((low + int(document), i, _words_before(text, first), contained))
                if found:
                    row, which, first, contained = zip(*found, strict=True)
                    yield pa.record_batch(
                        [
                            batch.column("doc_id").take(pa.array(row)),
                            pa.array([notices[i][0] for i in which]),
                            pa.array(first, pa.int64()),
                            pa.array(contained, pa.float64()),
                        ],
                        ["doc_id", "license", "at", "contained"],
                    )

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(find, "doc_id long, license string, at long, contained double")
    best = F.max(F.struct("contained", (-F.col("at")).alias("at"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", (-F.col("best.at")).alias("at"), F.col("best.contained").alias("contained")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_notices(read_table(spark, data_dir, "documents"))
