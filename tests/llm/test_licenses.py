from tidemark.llm.licenses import NOTICES, find_notices

APACHE = '''# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.'''
GPL = ''' * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.'''
BSD = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS” AND ANY EXPRESS OR IMPLIED WARRANTIES"""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def licenses(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [set() for _ in texts]
    for row in find_notices(df).collect():
        found[row.doc_id].add(row.license)
    return found


def test_headers_and_texts_are_found_and_told_apart(spark):
    texts = [APACHE, GPL, GPL.replace("3", "2"), GPL.replace("General", "Lesser General"), BSD.format(""), BSD.format(THIRD)]
    texts += ["All of it is released under the MIT license and more", None, "", "under a license"]
    expected = ["Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT"]
    assert licenses(spark, texts) == [*({name} for name in expected), set(), set(), set()]


def test_every_notice_finds_its_own_license_only(spark):
    assert licenses(spark, [f"some words {text} and others" for _, text in NOTICES]) == [{name} for name, _ in NOTICES]


def test_place_is_counted_in_words_between_blanks(spark):
    df = spark.createDataFrame([(1, 'a - b.c "Released under the MIT License"')], "doc_id long, text string")
    assert [(r.at, r.contained) for r in find_notices(df).collect()] == [(3, 1.0)]
