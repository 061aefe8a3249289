"""Shards, mixing, licenses, neighbours, archives and similarity against brute force on small made rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import functions as F

from deskware.llm import licenses, mixing, neighbours, sharding, similarity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents(spark, n: int = 300):
    """Made texts with copies, near copies, a NULL, an empty and a long one."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.randint(1, 60)) for _ in range(n // 3)]
    rows = []
    for i in range(n):
        text = list(rng.choice(base[:20]) if i % 3 == 0 else base[i % len(base)])
        if i % 4 == 1:
            text[rng.randrange(len(text))] = "Changed"
        rows.append((i, " ".join(text), f"s{i % 4}" if i % 9 else None))
    rows += [(n, None, "s1"), (n + 1, "", "s1"), (n + 2, " \t\n", None), (n + 3, "long " * 30000, "s2"), (n + 4, "W1 w2", "s2")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_shards_are_even_and_keep_copies_together(spark):
    rows, docs = _documents(spark)
    rows = rows[:-2]  # without the long text, which no shard could match
    got = sharding.sharded(docs.where("doc_id < 303"), 6).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    sizes, slots, shard_of = Counter(), {}, {}
    text = {i: t or "" for i, t, _ in rows}
    for r in got:
        assert r.size == len(text[r.doc_id].encode()) + 8
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert shard_of.setdefault(text[r.doc_id], r.shard) == r.shard
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 0.05 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(docs.limit(0), 6).count() == 0


def test_differencing_beats_dealing_in_turn():
    sizes = np.array([8, 7, 6, 5, 4])
    single = np.zeros((5, 2), dtype=np.int64)
    single[:, 0] = sizes
    shard = sharding.differenced(single)[:, 0]
    assert abs(sizes[shard == 0].sum() - sizes[shard == 1].sum()) == 2


def test_mix_meets_its_targets(spark):
    rows, docs = _documents(spark)
    size = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    total = Counter()
    for i, _, s in rows:
        total[s] += size[i]
    order = sorted((s for s in total if s), key=str) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    # Deal out by weight, cap, and deal the excess out again until nothing is above its limit.
    target, open_sources, left = {}, set(order), 1.5 * sum(size.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > 2 * total[s]}
        if not full:
            target |= {s: unit * weight[s] for s in open_sources}
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(2.0 * total[s] for s in full)
        open_sources -= full
    got = mixing.mixed(docs).collect()
    taken = Counter()
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == total[r.source]
        assert abs(r.target - target[r.source]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size and 0 <= r.copies <= 2
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    again = mixing.mixed(docs.repartition(2)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_licenses_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE.txt",
             "Notes\nLicensed under the Apache License, Version 2.0.\n"), ("a/b/c/d/y.py", None), ("e/z.py", "code"),
             ("a/own.py", "first\nLicensed under the GNU General Public License, version 3.\nlast"), (None, "code"),
             ("e/driver.py", "a driver license is no software license of ours"), ("a/b/x.py", "code")]
    got = licenses.scanned(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(got) == len(files)
    found = {r.path: (r.license, r.basis, r.folder) for r in got}
    assert found == {
        "a/LICENSE": ("MIT", "own", None), "a/b/x.py": ("MIT", "inherited", "a"),
        "a/b/c/LICENSE.txt": ("Apache-2.0", "own", None), "a/b/c/d/y.py": ("Apache-2.0", "inherited", "a/b/c"),
        "e/z.py": (None, "none", None), "a/own.py": ("GPL-3.0", "own", None), None: (None, "none", None),
        "e/driver.py": (None, "none", None)}


def test_whole_license_texts_are_told_apart(spark):
    texts = dict(licenses.whole_texts())
    names = ["GPL-2.0", "GPL-3.0", "EPL-1.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "Apache-2.0", "MIT", "BSD-3-Clause"]
    files = [(f"{n}/COPYING", "Copyright (c) 2020 A. Author. All rights reserved.\n\n" + texts[n]) for n in names]
    files += [(f"{n}/src/x.py", "code") for n in names]
    got = licenses.scanned(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: path.split("/")[0] for path, _ in files}


def test_notices_are_found_across_lines_and_inside_them(spark):
    filler = "These words were put here so that the notice is only a small part of a much longer line of text. "
    texts = {
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of "
                   "the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */",
        "GPL-3.0": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
                   "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
                   "or\n# (at your option) any later version.\nimport os",
        "MIT": filler + "Released under the MIT License. " + filler,
        "Apache-2.0 OR MIT": "// Copyright. All rights reserved.\n// SPDX-License-Identifier: Apache-2.0 OR MIT\nfn main() {}",
        "Zlib": "/* SPDX-License-Identifier: Zlib */",
    }
    files = [*texts.items(), ("MIT/grant", " ".join(dict(licenses.whole_texts())["MIT"].split()) + filler * 20)]
    got = {r.path: r.license for r in licenses.scanned(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in files}


def test_licenses_known_by_their_title(spark):
    texts = dict(licenses.whole_texts())
    # Made up for the test: another license under the title of its relative.
    affero = texts["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1).replace("29 June 2007", "19 November 2007", 1)
    files = [("AGPL-3.0", affero), ("GPL-3.0", texts["GPL-3.0"]), ("CC-BY-SA-4.0", texts["CC-BY-SA-4.0"]),
             ("CC-BY-4.0", texts["CC-BY-SA-4.0"].replace("-ShareAlike", ""))]
    got = licenses.scanned(spark.createDataFrame(files, "path string, text string")).collect()
    assert [r.license for r in got] == [r.path for r in got]


def test_mentions_denials_and_reserved_rights(spark):
    reserved = "# Copyright 2020 A. Author. All rights reserved."
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x/reserved.py", reserved), ("b/reserved.py", reserved),
             ("b/denied.txt", "This is not released under the MIT License."), ("b/never.txt", "Never licensed under the Apache License, Version 2.0."),
             ("b/mention.txt", "We read the GNU General Public License, version 3, in class."), ("c/LICENSE", "Copyright. All rights reserved."),
             ("c/code.py", "code"), ("top.py", "code"), ("b/eclipse.java", "/* This program and the accompanying materials are made available\n"
              " * under the terms of the Eclipse Public License 2.0 which is available at a well-known place. */"),
             ("b/long.txt", "word " * 200_000 + "Licensed under the Apache License, Version 2.0.")]
    frame = spark.createDataFrame(files, "path string, text string")
    found = {r.path: (r.license, r.basis) for r in licenses.scanned(frame).collect()}
    nothing = (None, "none")
    assert found == {
        "a/LICENSE": ("MIT", "own"), "a/x/reserved.py": ("MIT", "inherited"), "b/reserved.py": ("Proprietary", "own"),
        "b/denied.txt": nothing, "b/never.txt": nothing, "b/mention.txt": nothing, "c/LICENSE": ("Proprietary", "own"),
        "c/code.py": ("Proprietary", "inherited"), "top.py": nothing, "b/eclipse.java": ("EPL-2.0", "own"), "b/long.txt": ("Apache-2.0", "own")}
    assert licenses.scanned(frame.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (720, [0.0] * 24), (740, [float("nan")] * 24), (760, [None] * 24), (None, vectors[0].tolist()), (780, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wide = vectors.astype(np.float64)
    assert set(got) == set(range(0, 600, 20))
    same = 0
    for q, found in got.items():
        scores = (wide * wide[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        same += len({i for i, _ in found} & set(best))
        assert all(s == scores[i] for i, s in found)
    assert same >= 0.9 * 20 * len(got)
    assert [i for i, _ in got[100]] == list(range(101, 121))
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_neighbours_in_many_cells_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(neighbours, "MAX_TASKS", 5)
    vectors = np.random.default_rng(5).standard_normal((400, 70)).astype(np.float32)
    vectors[::7] *= np.float32(1e25)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).collect()
    wide = vectors.astype(np.float64)
    best = {(q, i) for q in range(0, 400, 20) for i in [i for i in np.argsort(-(wide @ wide[q])) if i != q][:5]}
    assert len(got) == len(best)
    assert len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.95 * len(best)


def test_archive_round_trip(spark):
    page = "<p>" + "x" * 200 + "é</p>"
    pages = [(3, "http://a/1", page), (1, "http://a/2 b", page), (2, None, "short"), (4, "u\r\nX: y", "short"), (5, "http://a", None),
             (6, "http://b", "<p>\r\n\r\n</p>" * 90000), (7, "http://c", page)]
    bundles = warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1)).cache()
    got = {r.page_id: r for r in warc.read_back(bundles).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[i].payload is None if i in (3, 7) else bytes(got[i].payload) == body
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1, 7: 1}
    # Any reader can unpack a bundle whole, and its frames one by one.
    records = frames = 0
    contents = [bytes(r.content) for r in bundles.collect()]
    for content in contents:
        whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
        starts = warc.frame_starts(content)
        assert b"".join(warc.read_frame(content, starts, i) for i in range(len(starts))) == whole
        records, frames = records + whole.count(b"WARC/1.1\r\n"), frames + len(starts)
    assert records == len(pages) and frames >= len(contents)


def _check_similarity(rows, docs):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    links = Counter()

    def find(i: int) -> int:
        while low[i] != i:
            i = low[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                low[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similarity.joined(docs).collect()}
    assert got == {i: (len(s), find(i), links[i]) for i, s in sets.items()}


def test_similarity_join_matches_brute_force(spark):
    rows, docs = _documents(spark)
    _check_similarity(rows, docs)
    assert similarity.joined(docs.limit(0)).count() == 0


def test_similarity_join_with_common_passages_in_many_parts_and_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PART_TOKENS", 500)
    monkeypatch.setattr(similarity, "GROUP_SETS", 3)
    monkeypatch.setattr(similarity, "COMMON_SETS", 8)
    rows, docs = _documents(spark)
    passage = " ".join(f"common{k}" for k in range(25))
    rows = [(i, f"{text} {passage}" if text and i % 3 else text, source) for i, text, source in rows]
    known = []
    listed = similarity.common_tokens
    monkeypatch.setattr(similarity, "common_tokens", lambda *a: known.append(listed(*a)) or known[-1])
    _check_similarity(rows, spark.createDataFrame(rows, docs.schema).repartition(3))
    assert len(known[0][0]) >= 21


def test_stages_return_document_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns, name
        assert docs.count() > 0, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.where("n_tokens <= 2").count() == 0
    texts = docs.select("doc_id", F.sha2("text", 256).alias("digest")).distinct()
    assert encoded.join(texts, "doc_id").where("decoded_sha256 = digest").count() == encoded.count()


def test_pipeline_stages_keep_one_row_of_repeated_rows_and_other_columns(spark, small_dir):
    import corpus_pipeline

    once = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns(
        {c: F.concat(F.lit(c), "doc_id") for c in ("key", "score", "kept", "measures", "row", "component_id")})
    # Documents loaded twice, and one text whose rows have no id.
    nameless = once.orderBy(F.length("text").desc()).limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    stages = dict(corpus_pipeline.STAGES)

    def kept(docs, name):
        return stages[name](spark, docs, small_dir)

    single = kept(once, "drop near duplicates")
    twice = kept(once.unionByName(once).unionByName(nameless), "drop near duplicates")
    assert twice.count() == single.count() and twice.columns == once.columns
    assert kept(nameless.unionByName(nameless), "drop near duplicates").count() == 1
    for name in ("identify language", "apply quality rules", "mix sources"):
        rows = kept(once, name)
        assert rows.columns == once.columns and rows.count() > 0
        assert rows.where("key != concat('key', doc_id) OR score != concat('score', doc_id) OR kept != concat('kept', doc_id)").count() == 0
