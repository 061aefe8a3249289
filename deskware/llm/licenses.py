"""License scan of a file tree.

Three things tell a file's license, by the cosine of TF-IDF vectors where
texts are compared: the whole text may be that of a license, an SPDX tag may
name one, and lines or passages around words like "license" may be a usual
notice.  A file without a license of its own takes that of the nearest
directory above it that has a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.llm.catalogue import nearest
from deskware.llm.tables import stored

# What each license says of itself, in the words of its usual notice or title.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Proprietary", "Copyright. All rights reserved."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
)
# Licenses that differ from another one in little more than their title: (license, other, title).
TITLED = (
    ("AGPL-3.0", "GPL-3.0", r"GNU\s+Affero\s+General\s+Public\s+License\s+Version\s+3,\s+19\s+November"),
    *((f"CC-{short}-4.0", "CC-BY-SA-4.0", rf"Creative\s+Commons\s+{title}\s+4\.0\s+International\s+Public\s+License") for short, title in (
        ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
)
NOTICE = (r"(?i)licen[cs]e|copyright|all\W+rights\W+reserved|permission\W+is\W+hereby\W+granted"
          r"|redistribution\W+and\W+use|public\W+domain")
# A notice puts its text under a license or reserves rights; other words on licenses only mention them.
GRANT = (r"(?i)\b(licen[cs]ed|released|distributed|available|published|provided)\W+(\w+\W+){0,3}under\b|\b(under|to)\W+the\W+terms\b"
         r"|\bhereby\W+granted|\bredistribution\W+and\W+use|\brights\W+reserved|\bdedicated\W+to\W+the\W+public|\blicen[cs]e\W*[:=]")
# A line of a few words that has a license's name for a title.
TITLE = r"^\W*(\w+\W+){0,4}(?i:licen[cs]e)(\W+\w+)?\W*$"
DENIALS = ("not", "never")
DENIED = r"(?i)(\b(not|never)|n't)\W+(\w+\W+){0,2}(licen[cs]ed|released|distributed|available|published|provided|dedicated|under|subject)\b"
# Words of a notice that passages are aligned by.
ANCHOR = "^(licen[cs]ed?|copyright|reserved|hereby|redistribution|domain)$"
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-.].*)?$"
TOKEN = "[a-z0-9]+"
# Least cosine of a whole text, and of a passage, which holds nothing beside the notice it is compared with.
LEAST_WHOLE, LEAST_PASSAGE = 0.85, 0.8


@lru_cache(1)
def whole_texts() -> tuple[tuple[str, str], ...]:
    """(license, text) of every license known in full."""
    folder = resources.files(__package__).joinpath("license_texts")
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in folder.iterdir() if p.name.endswith(".txt")}
    return tuple(sorted(texts.items()))


def _vectors(templates: tuple) -> tuple[dict[str, tuple[float, list[float]]], float]:
    """Per token its rarity and its weight in each template, scaled to length 1; and the rarity of other tokens."""
    counts = [Counter(re.findall(TOKEN, body.lower())) for _, body in templates]
    held = Counter(token for c in counts for token in c)
    rare = {t: math.log((1 + len(templates)) / (1 + n)) + 1 for t, n in held.items()}
    lengths = [math.sqrt(sum((n * rare[t]) ** 2 for t, n in c.items())) for c in counts]
    return {t: (r, [c[t] * r / size for c, size in zip(counts, lengths)]) for t, r in rare.items()}, math.log(
        1 + len(templates)) + 1


def matched(texts: DataFrame, templates: tuple, least: float) -> DataFrame:
    """``digest``, ``license`` and ``score`` of each distinct text (digest, body) that resembles a template enough."""
    spark: SparkSession = texts.sparkSession
    vectors, unseen = _vectors(templates)
    known = spark.createDataFrame([(t, *v) for t, v in vectors.items()], "token string, rare double, known array<double>")
    token = F.explode(F.regexp_extract_all(F.lower("body"), F.lit(TOKEN), F.lit(0)))
    # Copies of a text multiply all its counts alike, which leaves the cosine as it is.
    terms = texts.select("digest", token.alias("token")).groupBy("digest", "token").agg(F.count("*").alias("n"))
    weight = F.col("n") * F.coalesce("rare", F.lit(unseen))
    sums = (terms.join(F.broadcast(known), "token", "left").select("digest", weight.alias("weight"), "known")
            .groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), *(
                F.sum(F.col("weight") * F.col("known")[i]).alias(f"s{i}") for i in range(len(templates)))))
    # Rounded, so that the order of summing never decides between equal scores.
    best = F.array_max(F.array(*(F.struct(
        F.round(F.coalesce(F.col(f"s{i}") / F.col("length"), F.lit(0.0)), 9).alias("score"), F.lit(-i).alias("order"),
        F.lit(name).alias("license")) for i, (name, _) in enumerate(templates))))
    return (sums.select("digest", best.alias("best")).where(F.col("best.score") >= least)
            .select("digest", "best.license", "best.score"))


def _passages(words: Column, templates: tuple) -> Column:
    """Around each anchor word, the words that would be a template if the anchor stood where it has it."""
    spans = {(i, len(body)) for body in (re.findall(TOKEN, t.lower()) for _, t in templates)
             for i, word in enumerate(body) if re.search(ANCHOR, word)}
    cuts = F.array(*(F.struct(F.lit(i).alias("before"), F.lit(n).alias("n")) for i, n in sorted(spans)))
    anchors = F.array_compact(F.transform(words, lambda w, i: F.when(w.rlike(ANCHOR), i)))

    def cut(at: Column, c: Column, lead: int) -> Column:
        start = F.greatest(at - c["before"] - lead, F.lit(0))
        return F.slice(words, start + 1, c["n"] + lead)

    # No template has a denial, so one in a passage or just before it denies the notice.
    denials = F.array(*map(F.lit, DENIALS))
    passages = F.flatten(F.transform(anchors, lambda at: F.transform(cuts, lambda c: F.when(
        ~F.arrays_overlap(cut(at, c, 2), denials), F.array_join(cut(at, c, 0), " ")))))
    return F.filter(F.array_distinct(passages), lambda x: x.rlike(GRANT))


def _own(files: DataFrame, templates: tuple, least: float) -> DataFrame:
    """``path`` and ``own`` (rank, score, license) of the files that tell their license."""
    texts = files.where(F.col("text").rlike(NOTICE))
    whole = texts.select("path", F.md5("text").alias("digest"), F.col("text").alias("body"))
    titles = F.coalesce(*(F.when(F.col("body").rlike(f"(?i){title}"), F.struct(F.lit(name).alias("name"), F.lit(other).alias("other")))
                          for name, other, title in TITLED))
    as_whole = whole.select("path", "digest", titles.alias("title")).join(matched(whole, whole_texts(), LEAST_WHOLE), "digest").withColumns({
        "license": F.when(F.col("title.other") == F.col("license"), F.col("title.name")).otherwise(F.col("license")), "rank": F.lit(3)})

    tags = F.explode(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)))
    tagged = files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", tags.alias("license"), F.lit(1.0).alias("score"), F.lit(2).alias("rank"))

    lines = F.transform(F.filter(F.split("text", r"[\r\n]+"), lambda x: x.rlike(NOTICE) & (x.rlike(GRANT) | x.rlike(TITLE)) & ~x.rlike(DENIED)),
                        lambda x: F.trim(x))
    words = texts.select("path", lines.alias("lines"),
                         F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), F.lit(0)).alias("words"))

    def limited(bodies: Column, limit: float) -> Column:
        return F.transform(bodies, lambda x: F.struct(x.alias("body"), F.lit(limit).alias("least")))

    notices = (words.select("path", F.inline(F.concat(
        limited(F.array_distinct("lines"), least), limited(_passages(F.col("words"), templates), max(least, LEAST_PASSAGE)))))
        .withColumn("digest", F.md5("body")))
    # Any grant says more than the reservation of rights that stands beside it.
    rank = F.when(F.col("license") == "Proprietary", 0).otherwise(1)
    noticed = (notices.select("path", "digest", "least").join(
        matched(notices.select("digest", "body").distinct(), templates, least), "digest")
        .where("score >= least").withColumn("rank", rank))

    columns = ["path", "rank", "score", "license"]
    return (as_whole.select(columns).unionByName(tagged.select(columns)).unionByName(noticed.select(columns))
            .groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("own")))


def scanned(files: DataFrame, templates: tuple = TEMPLATES, least: float = 0.6) -> DataFrame:
    """``path``, ``license``, ``score``, ``basis`` and ``folder`` for every row of ``files`` (path, text).

    ``basis`` is ``own`` for a license told by the file itself, ``inherited``
    for the license file of the nearest directory above, named in ``folder``,
    and ``none``.  A whole license text counts before an SPDX tag, which is
    given as written, and that before other notices; among equals the best
    score counts, then the name.  "All rights reserved" alone counts only
    where nothing is inherited.  Notices that are denied ("not released under")
    and mere mentions of a license don't count.  A NULL text has no notice, a NULL path
    inherits nothing; rows with equal paths count as one file and all get its
    license.
    """
    own = stored(_own(files, templates, least), "told-licenses")
    judged = files.select("path").alias("f").join(own.alias("o"), F.col("f.path").eqNullSafe(F.col("o.path")), "left")
    is_file = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1)
    rows = judged.select("f.path", "own").withColumn("below", folder)

    granting = own.where(is_file).withColumn("folder", folder).groupBy("folder").agg(
        F.max_by("own", F.struct("own.rank", "own.score", "path")).alias("granted"))
    above = nearest(rows.where("below is not null").select(F.col("below").alias("folder")).distinct(), granting)
    # Rights reserved in a file say nothing against the license that its folder has.
    inherits = F.col("nearest").isNotNull() & (F.col("own").isNull() | ((F.col("own.rank") == 0) & ~is_file))
    told = F.when(inherits, F.col("nearest.granted")).otherwise(F.col("own"))
    return rows.join(above, "below", "left").select(
        "path", told["license"].alias("license"), told["score"].alias("score"),
        F.when(inherits, "inherited").when(F.col("own").isNotNull(), "own").otherwise("none").alias("basis"),
        F.when(inherits, F.col("nearest.folder")).alias("folder"))
