"""Finds the licence of each file, from its own notice or from a directory above it.

Notices may stand anywhere in a file. Every line with a word that all notices share is
compared with known notices, alone and with the lines after it, by the cosine of
their TF-IDF vectors. So is the stretch of words around it that is as long as the notice,
so other words on its lines don't hide one. An SPDX line counts before all notices. A file without a notice has the licence that a licence file
states in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.workspace import materialize

#: Notices by SPDX id: how files usually state each licence, and how its text begins.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright. Licensed under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Unlicense"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
TERM = r"[a-z]+|[0-9]+(?:[.][0-9]+)*"
KEYWORD = r"(?i)licen[sc]e|permission|redistribut|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
#: Words that tell licences apart; a stretch must have those of the notice.
NAMES = frozenset("mit apache gnu lesser affero mozilla bsd cc by nc sa creative noncommercial unlicense".split())
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([(]*\w[\w.+-]*[)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*\w[\w.+-]*[)]*)*)", re.I)
LINES = (1, 2, 4, 8)
SHIFTS = 3
CONTEXT = 600
LIKE = 0.7
MAX_BROADCAST_DIRECTORIES = 100_000


def template_weights() -> tuple[list[tuple[str, float]], list[tuple[int, str, str, float]], float]:
    """The inverse document frequency of each term in the notices, the unit vector of each
    notice (its number, licence, term, weight), and the frequency of any other term."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in NOTICES]
    spread = Counter(t for c in counts for t in c)
    idf = {t: math.log((1 + len(NOTICES)) / (1 + n)) + 1 for t, n in spread.items()}
    vectors = []
    for i, ((licence, _), terms) in enumerate(zip(NOTICES, counts, strict=True)):
        length = math.sqrt(sum((n * idf[t])**2 for t, n in terms.items()))
        vectors += [(i, licence, t, n * idf[t] / length) for t, n in terms.items()]
    return sorted(idf.items()), vectors, math.log(1 + len(NOTICES)) + 1


@cache
def _notices() -> tuple[dict[str, float], float, list[tuple[str, int, int, dict[str, float], set[str]]]]:
    """Term weights, that of any other term, and for each notice its licence, its number of
    terms, how many come before its first keyword, its unit vector and its names."""
    idf, vectors, other = template_weights()
    out = []
    for i, (licence, text) in enumerate(NOTICES):
        terms = re.findall(TERM, text.lower())
        before = len(re.findall(TERM, text[:re.search(KEYWORD, text).start()].lower()))
        out.append((licence, len(terms), before, {t: part for n, _, t, part in vectors if n == i}, NAMES.intersection(terms)))
    return dict(idf), other, out


def clearest_stretch(text: str) -> tuple[bool, float, str]:
    """Whether an SPDX line states the licence, the similarity and the licence. Without such a
    line, the stretch of words around a keyword that is most like a notice of its length."""
    declared = SPDX.search(text)
    if declared:
        return True, 1.0, declared[1].rstrip("-")
    idf, other, notices = _notices()
    best, seen = (False, 0.0, ""), set()
    for m in re.finditer(KEYWORD, text):
        # Words cut off at the ends of the context lie outside all stretches.
        left = re.findall(TERM, text[max(0, m.start() - CONTEXT):m.start()].lower())
        terms = left + re.findall(TERM, text[m.start():m.end() + CONTEXT].lower())
        around = tuple(terms[max(0, len(left) - 40):len(left) + 40])
        if around in seen:
            continue
        seen.add(around)
        present = set(around)
        for licence, size, before, vector, names in notices:
            if not names <= present:
                continue
            for start in range(max(0, len(left) - before - SHIFTS), max(0, len(left) - before + SHIFTS) + 1):
                counts = Counter(terms[start:start + size])
                if names <= counts.keys():
                    length = math.sqrt(sum((n * idf.get(t, other))**2 for t, n in counts.items()))
                    product = sum(n * idf[t] * vector[t] for t, n in counts.items() if t in vector)
                    best = max(best, (False, product / length if length else 0.0, licence))
    return best


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [clearest_stretch(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["path"], pa.array([x[2] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()), pa.array([x[0] for x in found], pa.bool_())],
            names=["path", "licence", "similarity", "declared"])


def stated_licences(files: DataFrame, like: float = LIKE) -> DataFrame:
    """The licence that each file states: ``path``, ``licence`` and ``similarity``.

    Files without a notice at least ``like`` similar to a known one are left out.
    """
    spark = files.sparkSession
    idf, vectors, other = template_weights()
    idf = F.broadcast(spark.createDataFrame(idf, "term string, idf double"))
    vectors = F.broadcast(spark.createDataFrame(vectors, "notice int, licence string, term string, part double"))
    worded = files.where(F.col("path").isNotNull() & F.col("text").rlike(KEYWORD)).select("path", "text")
    stretches = worded.mapInArrow(_stretches, "path string, licence string, similarity double, declared boolean")
    lines = worded.select("path", F.split("text", r"\r?\n").alias("lines"))
    found = lines.select("path", "lines", F.posexplode("lines").alias("line", "head")).where(F.col("head").rlike(KEYWORD))
    units = found.select("path", "line", F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.array_join(F.slice("lines", F.col("line") + 1, n), " ").alias("text"))
                                                            for n in LINES])).alias("unit"))
    key = ["path", "line", "n"]
    terms = units.select("path", "line", "unit.n", F.explode(F.expr(f"regexp_extract_all(lower(unit.text), '{TERM}', 0)")).alias("term"))
    weighted = terms.groupBy(*key, "term").count().join(idf, "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(other)))
    products = weighted.join(vectors, "term", "left").groupBy(*key, "notice", "licence").agg(F.sum(F.col("weight") * F.col("part")).alias("product"))
    lengths = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight")**2)).alias("length"))
    scored = products.join(lengths, key).select("path", "licence", (F.col("product") / F.col("length")).alias("similarity"), F.lit(False).alias("declared"))
    best = F.max(F.struct("declared", "similarity", "licence"))
    return scored.unionByName(stretches).where(F.col("similarity") >= like).groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.similarity")


def file_licences(files: DataFrame, like: float = LIKE) -> DataFrame:
    """The licence of every file: its own, or that of the nearest directory above.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``; other columns are not read.
    Returns a row for each row: ``path``, ``licence`` (null: none found), ``similarity`` to the
    known notice and ``stated_in``, the path of the file that states it. If several licence
    files lie in one directory, the clearest counts, then the first by path. A null or empty
    text states nothing, and a file without a path has no licence.
    """
    stated = materialize(stated_licences(files, like))
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    first = Window.partitionBy("directory").orderBy(F.desc("similarity"), "path")
    given = stated.where(F.col("path").rlike(LICENCE_FILE)).withColumn("directory", directory).withColumn(
        "place", F.row_number().over(first)).where("place = 1").select(
        F.col("directory").alias("above"), F.struct("licence", "similarity", F.col("path").alias("stated_in")).alias("given"))
    folders = files.where("path is not null").select(directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    inherited = folders.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(given, "above").groupBy("directory").agg(
        F.max_by("given", F.length("above")).alias("given"))
    inherited = materialize(inherited)
    side = F.broadcast(inherited) if inherited.count() <= MAX_BROADCAST_DIRECTORIES else inherited
    own = stated.select("path", F.struct("licence", "similarity", F.col("path").alias("stated_in")).alias("own"))
    return files.select("path", directory.alias("directory")).join(own, "path", "left").join(side, "directory", "left").withColumn(
        "found", F.coalesce("own", "given")).select("path", "found.licence", "found.similarity", "found.stated_in")
