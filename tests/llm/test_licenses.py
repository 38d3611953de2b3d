import pytest

from lexiscope.llm import licenses


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, license string")


# Invented notices around real licence names.
CASES = [
    ("Some text.\nReleased under the MIT License.\nMore text.", ["MIT"]),
    ("This project is licensed under the Apache License, Version 2.0. Copyright 2020 Some One.", ["Apache-2.0", None]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("licensed under cc by 4.0", ["CC-BY-4.0"]),
    ("You need a license to drive a car or to fish in the lake near the town.", [None]),
    ("Licensed under the Grapefruit Licence, Version 9.", [None]),
    ("Copyright 2021 Example. All rights reserved.", [None, "proprietary"]),
    ("The maps and tables in this report are licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("The source code of the examples in this chapter is released under the MIT License.", ["MIT"]),
    ("We released a book last year, and its examples are available under the terms of the MIT License.", ["MIT"]),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', ["Apache-2.0"]),
    ("The students compared the text of the MIT License with several others that they had found in the library.", [None]),
    ("MIT License", ["MIT"]),
    ("nothing of the kind", []),
    ("word " * 50_000 + "\nReleased under the MIT License.", ["MIT"]),
    ("", []),
    (None, []),
]


def test_notices_are_found_and_told_apart(spark):
    rows = [(i, text, "x") for i, (text, _) in enumerate(CASES)] + [(None, CASES[0][0], "x"), (0, CASES[0][0], "x")]
    found = {}
    for r in licenses.scan_licenses(docs_df(spark, rows)).orderBy("place").collect():
        found.setdefault(r.doc_id, []).append(r.license)
        assert r.doc_id is None or rows[r.doc_id][1][r.place :].startswith(r.block)
    assert found.pop(None) == ["MIT"] and found.pop(0) == ["MIT", "MIT"]
    assert found == {i: names for i, (_, names) in enumerate(CASES) if names and i}
    assert licenses.scan_licenses(docs_df(spark, [])).collect() == []


MIT = """MIT License

Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
"""
GPL = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}
"""


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (MIT, ["MIT", None, "MIT"]),
        (BSD, ["BSD-3-Clause"]),
        (GPL.format("", 3), ["GPL-3.0"]),
        (GPL.format("", 2), ["GPL-2.0"]),
        (GPL.format("Lesser ", 2.1), ["LGPL-2.1"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n", ["GPL-3.0"]),
        ("This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Copyright 2020 Some One\nAll rights reserved", [None, "proprietary"]),
        ("some words, all\n// rights\n// reserved", ["proprietary"]),
    ],
)
def test_wrapped_headers_and_licence_texts(text, names):
    found = licenses.notices(text)
    assert [licence for _, _, licence, *_ in found] == names
    assert all(text[place:].startswith(block) for place, block, *_ in found)


SECOND = "# 2. Redistributions in binary form must reproduce the above\n#    copyright notice.\n"
THIRD = "# 3. The names of its contributors may not be used to endorse or\n#    promote products derived from this software.\n"


def test_bsd_licences_are_told_apart_by_their_conditions():
    def openings(text):
        return [licence for _, block, licence, *_ in licenses.notices(text) if "Redistribution and use" in block]

    assert openings(BSD + SECOND) == ["BSD-2-Clause"]
    assert openings(BSD + SECOND + THIRD) == ["BSD-3-Clause"]
    assert openings(BSD + SECOND + BSD + SECOND + THIRD) == ["BSD-2-Clause", "BSD-3-Clause"]


def test_known_wording_compresses_best():
    for index, (_, wording) in enumerate(licenses.WORDINGS):
        assert -licenses.size_reductions(wording)[0][1] == index


def test_stored_documents(spark, data_dir):
    found = licenses.licensed_documents(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    notices = ("icensed under", "the MIT License", "All rights reserved")
    assert {r.doc_id for r in found if r.license} == {i for i, t in texts.items() if any(n in t for n in notices)}
