"""The license scan against its definition, on made licenses and on the files of the test data."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from deskware.llm import catalogue

LICENSES = [(1, "One", "under the One License, version 1", " ".join(f"one{i}" for i in range(40))),
            (2, "Two", "under the Two License", " ".join(f"one{i}" for i in range(40)) + " but two more words"), (3, "Three", "too short", None)]


def _terms(text: str | None) -> set:
    words = [w.lower() for w in re.findall("[A-Za-z0-9]+", text or "")]
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def _expected(files: list[tuple], licenses: list[tuple]) -> dict:
    known = [(i, name, _terms(body), least) for i, name, notice, text in licenses for body, least in ((notice, 100), (text, 90))]

    def shown(text):
        own = _terms(text)
        found = [(-len(own & t), i, name, len(own & t) / len(t)) for i, name, t, least in known if t and 100 * len(own & t) >= least * len(t)]
        return min(found, default=None)

    own = {i: shown(text) for i, _, text in files}
    folder = {i: (path or "").rpartition("/")[0] for i, path, _ in files}
    deciding: dict = {}
    for i, path, _ in files:
        if re.match("[^.-]*", (path or "").rpartition("/")[2])[0].lower() in ("license", "licence", "copying"):
            deciding.setdefault(folder[i], []).append(own[i])
    out = {}
    for i, _, _ in files:
        at, found, basis = folder[i], own[i], "own"
        if not found:
            while at and at not in deciding:
                at = at.rpartition("/")[0]
            found = min((x for x in deciding.get(at, ()) if x), default=None)
            basis = "none" if at not in deciding else "inherited" if found else "unknown"
        out[i] = (*(found[1:] if found else (None, None, None)), basis, None if basis == "none" else at)
    return out


def _check(spark, files, licenses) -> dict:
    got = catalogue.scanned(spark.createDataFrame(files, "file_id long, path string, text string"),
                            spark.createDataFrame(licenses, "license_id long, name string, notice string, text string")).collect()
    found = {r.file_id: (r.license_id, r.license, r.score, r.basis, r.folder) for r in got}
    assert len(got) == len(files) and found == _expected(files, licenses)
    return found


def test_licenses_follow_the_definition(spark):
    whole = LICENSES[0][3]
    files = [(1, "a/LICENSE", f"Copyright (c) 2020 A. Author. All rights reserved.\n{whole}"), (2, "a/b/x.py", "code"),
             (3, "a/b/y.py", "# Copyright 2020. All rights reserved."), (4, "a/b/c/copying-2.txt", "house terms of our own"), (5, "a/b/c/d/z.py", None),
             (6, "e/z.py", "# Under the TWO\n# license\n" + "code " * 500), (7, None, "code"), (8, "a/b/x.py", "under the one license"),
             (9, "a/c/Licence.md", " ".join(whole.split()[:38])), (10, "a/c/license", " ".join(whole.split()[:30])), (11, "a/c/q.c", ""),
             (12, "f/ＬICENSE", "x"), (13, "a/license.d/x", "code")]
    found = _check(spark, files, LICENSES)
    assert found[3][1:] == ("One", 1.0, "inherited", "a") and found[5][3:] == ("unknown", "a/b/c") and found[6][1] == "Two"
    empty = catalogue.scanned(spark.createDataFrame([], "file_id long, path string, text string"),
                              spark.createDataFrame(LICENSES, "license_id long, name string, notice string, text string"))
    assert empty.count() == 0


def test_licenses_of_the_test_files(spark, small_dir):
    files, licenses = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("files", "license_texts"))
    found = _check(spark, [tuple(r) for r in files.select("file_id", "path", "text").collect()],
                   [tuple(r) for r in licenses.select("license_id", "name", "notice", "text").collect()])
    assert {basis for *_, basis, _ in found.values()} == {"own", "inherited", "unknown", "none"}


def test_words_of_a_long_file_are_found_once(spark):
    # A made-up file; finding its words anew for each of them would take minutes.
    files = spark.createDataFrame([(" ".join(f"w{i}" for i in range(60_000)),)], "text string")
    start = time.monotonic()
    assert files.select(F.size(catalogue.terms("text"))).first()[0] == 59_998
    assert time.monotonic() - start < 30
