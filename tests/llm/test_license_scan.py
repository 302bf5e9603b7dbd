"""Licence texts in their usual disguises."""

from __future__ import annotations

from importlib.resources import files

from meterflow.llm.license_scan import known_licenses, scan_licenses


def test_variants_of_a_license(spark):
    mit = (files("meterflow.llm") / "known_licenses" / "MIT.txt").read_text()
    rows = [
        (1, mit),
        (2, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2019-2021 A. Person. All rights reserved.").replace('"', "”")),
        (3, mit.replace("sublicense", "sublicense ").replace("MIT License", "MIT Licence").replace("\n", "\r\n")),
        (4, mit.replace("free of charge", "for a fee")),
        (5, "released under the MIT licence\nSome text of its own.\n\n" + "All rights reserved"),
        (6, "text\n\nReleased under\n the MIT License\n\nmore text"),
        (7, None), (8, ""), (None, "all rights reserved"), (9, "the same id"), (9, "© 2020 Me\nAll Rights Reserved"),
    ]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licenses string")
    got = {r.doc_id: (r.licenses, r.is_license) for r in scan_licenses(documents).collect()}
    assert got == {
        1: (["MIT"], True), 2: (["MIT"], True), 3: (["MIT"], True), 4: ([], False), 5: (["MIT", "all-rights-reserved"], False), 6: (["MIT"], False),
        7: ([], False), 8: ([], False), 9: (["all-rights-reserved"], True), None: (["all-rights-reserved"], True),
    }
    assert scan_licenses(documents.limit(0)).count() == 0


def test_given_licenses(spark):
    documents = spark.createDataFrame([(1, "Use it; but ask."), (2, "All rights reserved.")], "doc_id long, text string")
    known = known_licenses(spark, [("use it but ask", "ask-first"), ("", "nothing")])
    assert {r.doc_id: r.licenses for r in scan_licenses(documents, known).collect()} == {1: ["ask-first"], 2: []}


def test_full_texts_and_licenses_above_other_text(spark):
    folder = files("meterflow.llm") / "known_licenses"
    text = {name: (folder / f"{name}.txt").read_text() for name in ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause")}
    rows = [(i, t) for i, t in enumerate(text.values())]
    rows += [(10, text["MIT"] + "\n\nThe program\n\nreads meters."), (11, "Notes\n\n" + text["BSD-3-Clause"] + "\nmore")]
    rows += [(12, text["GPL-2.0"].split("How to Apply")[0]), (13, text["GPL-2.0"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place"))]
    got = {r.doc_id: (r.licenses, r.is_license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, name in enumerate(text):
        assert name in got[i][0] and got[i][1]
    assert got[10] == (["MIT"], False) and got[11] == (["BSD-3-Clause"], False)
    assert got[12] == (["GPL-2.0"], True) and "GPL-2.0" in got[13][0]
