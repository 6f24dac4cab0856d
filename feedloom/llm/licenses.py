"""Finding licences in files and handing them down directory trees.

A file is compared with licence notices, standard file headers and titles of licence texts by
the cosine of TF-IDF vectors. As notices wrap over lines and share them with other text, each is
held against all windows of as many words, whatever lines they stand on. Only words of the notices need a document frequency of their own, so the counts
over the whole corpus fit in a small table; any other word counts as the rarest possible,
which keeps ordinary text away from every notice.

A file's own notice decides first. Licence files speak for their directory: a file without a
notice takes the licence of the nearest directory above it that has one, found by joining the
ancestors of each directory with the directories of licence files.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import keyed_join

_GNU_HEADER = ("{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Public notices, file headers and titles by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [_GNU_HEADER.format("This program", "Affero General Public License", 3),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.",
                _GNU_HEADER.format("This program", "General Public License", 2), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _GNU_HEADER.format("This program", "General Public License", 3), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": [*(_GNU_HEADER.format(what, "Lesser General Public License", 2.1) for what in ("This library", "This program")),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [*(_GNU_HEADER.format(what, "Lesser General Public License", 3) for what in ("This library", "This program")),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
} | {f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License."]
     for short, long in _CREATIVE_COMMONS.items()}
SIMILARITY = 0.75
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
WORD = re.compile(r"\w+(?:\.\w+)*")


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _vector(words: list[str], weight: dict[str, float], rarest: float) -> dict[str, float]:
    vector = {w: (1 + math.log(n)) * weight.get(w, rarest) for w, n in Counter(words).items()}
    length = math.sqrt(sum(v * v for v in vector.values())) or 1.0
    return {w: v / length for w, v in vector.items()}


def word_weights(files: DataFrame, notices: dict[str, list[str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every notice word over all files, and that of a word in none."""
    known = frozenset(w for texts in notices.values() for t in texts for w in _words(t))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                # A cheap cut at white space first: words of notices hold no inner punctuation but dots.
                found.update(known.intersection(p.strip(",.;:()\"'") for p in set(text.lower().split())))
                found[""] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    counts = dict(files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect())
    total = counts.pop("", 0)
    return {w: 1 + math.log((total + 1) / (counts.get(w, 0) + 1)) for w in known}, 1 + math.log(total + 1)


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``files`` (path, text): path, license, similarity, found_in.

    found_in is 'file' for a notice of the file's own, the directory for an inherited licence,
    and null, like license, where neither exists. Of several notices the most similar counts,
    then the first identifier in alphabetical order; of several licence files in a directory
    likewise. A null text is empty; a null path has no directory; repeated rows are judged
    alike. Other columns of ``files`` are carried through unless they clash with the result's.
    """
    own_columns = ("license", "similarity", "found_in")
    # Carried columns travel under names of their own, so theirs may be any.
    carried = [c for c in files.columns if c not in (*own_columns, "path", "text")]
    extra = [f"carried_{i}" for i in range(len(carried))]
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text"), *[F.col(f"`{c}`").alias(e) for c, e in zip(carried, extra)])
    weight, rarest = word_weights(files, notices)
    templates = [(name, len(_words(t)), _vector(_words(t), weight, rarest)) for name, texts in sorted(notices.items()) for t in texts]
    # A window's cosine is at most the root of the squares of the notice's words it holds.
    least = similarity**2 - 1e-9

    def best(text: str) -> tuple[str | None, float | None]:
        words, top = _words(text), (None, 0.0)
        there = weight.keys() & set(words)
        for name, length, template in templates:
            if sum(template[w] ** 2 for w in there & template.keys()) < least:
                continue
            places = [i for i, w in enumerate(words) if w in template]
            held = [0.0, *accumulate(template[words[i]] ** 2 for i in places)]
            end = 0
            for k, start in enumerate(places):
                while end < len(places) and places[end] < start + length:
                    end += 1
                if held[end] - held[k] >= least:
                    vector = _vector(words[start:start + length], weight, rarest)
                    cosine = sum(v * vector.get(w, 0.0) for w, v in template.items())
                    if cosine > top[1] + 1e-12:
                        top = (name, cosine)
        return top if top[1] >= similarity else (None, None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(t) for t in batch["text"].to_pylist()]
            kept = [batch[c] for c in ("path", *extra)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["path", *extra, "license", "similarity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.drop("text").schema.fields)
    own = files.mapInArrow(scan, f"{schema}, license string, similarity double")
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    own = own.withColumn("_dir", F.coalesce(folder, F.lit(""))).checkpoint()
    speaks = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE) & F.col("license").isNotNull())
    granted = speaks.groupBy("_dir").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("g")).select(
        F.col("_dir").alias("above"), F.col("g.license").alias("granted"), (-F.col("g.s")).alias("granted_similarity"))
    # Every directory with all directories above it, itself included, nearest last.
    parts = F.split("_dir", "/")
    above = own.select("_dir").distinct().withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts)))).withColumn(
        "above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(granted, "above").groupBy("_dir").agg(
        F.max_by(F.struct("above", "granted", "granted_similarity"), "depth").alias("from"))
    inherits = F.col("license").isNull()
    return keyed_join(own, nearest, "_dir", "left").select(
        "path", *[F.col(e).alias(c) for c, e in zip(carried, extra)], F.coalesce("license", "from.granted").alias("license"),
        F.coalesce("similarity", "from.granted_similarity").alias("similarity"),
        F.when(~inherits, F.lit("file")).otherwise(F.col("from.above")).alias("found_in"))
