"""Vectors, conversations and licences against plain Python on small made-up rows."""

import numpy as np
import pytest

from feedloom.llm import embeddings, licenses, preferences


def test_linked_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 60)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[200:300] = x[:100] + 0.1 * rng.normal(size=(100, 16))
    x[300:340] = x[5] + 0.05 * rng.normal(size=(40, 16))
    x[340:350] = x[7]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate(x.tolist() + odd)]
    got = {r.vec_id: r for r in embeddings.linked_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = close.sum(1) - 1
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum() and len(got) == len(rows)
    assert all(got[i].component_id == i and got[i].n_links == 0 and got[i].kept for i in range(400, len(rows)))
    assert {got[i].component_id for i in range(340, 350)} == {7}


def test_preference_turns(spark):
    # Made-up chats. Pair 1 parts at turn 1, pair 2 never, pair 3 has no rejected side.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (1, 2, "user", "bye"), (2, 0, None, None),
              (3, 0, "assistant", "alone"), (None, 0, "user", "lost"), (4, None, "user", "lost")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "bye"), (2, 0, "user", "")]
    make = lambda r: spark.createDataFrame(r, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part, r.turn, r.trained) for r in preferences.preference_turns(make(chosen), make(rejected)).collect()}
    assert got == {(1, "prompt", 0, False), (1, "chosen", 1, True), (1, "rejected", 1, True), (1, "chosen", 2, False),
                   (1, "rejected", 2, False), (2, "prompt", 0, False), (3, "chosen", 0, True)}


def test_preference_pairs_hold_whole_texts(spark):
    # Made-up chats, written out of order.
    said = lambda *turns: [(i, n, role, text) for i, n, role, text in turns]
    chosen = said((1, 2, "user", "and?"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 3, "assistant", "more"), (2, 0, "user", "x"))
    rejected = said((1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "x"), (3, 0, "assistant", "lone"))
    make = lambda r: spark.createDataFrame([(*t, 0) for t in r], "conv_id long, turn long, role string, text string, prompt int")
    got = {r.conv_id: (r.prompt, [tuple(t) for t in r.chosen], [tuple(t) for t in r.rejected])
           for r in preferences.preference_pairs(make(chosen), make(rejected)).collect()}
    assert got == {
        1: ("<|user|>\nhi<|end|>\n",
            [("<|assistant|>\nyes<|end|>\n", True), ("<|user|>\nand?<|end|>\n", False), ("<|assistant|>\nmore<|end|>\n", True)],
            [("<|assistant|>\nno<|end|>\n", True)]),
        2: ("<|user|>\nx<|end|>\n", [], []),
        3: ("", [], [("<|assistant|>\nlone<|end|>\n", True)])}


def test_licence_scan_carries_any_column(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", 1, "x", 2, 3), ("a/b.txt", "", 4, "y", 5, 6)]
    frame = spark.createDataFrame(rows, "path string, text string, `from` int, _dir string, above int, carried_1 int")
    got = licenses.scan_licenses(frame)
    assert got.columns == ["path", "from", "_dir", "above", "carried_1", "license", "similarity", "found_in"]
    assert sorted(tuple(r)[:6] for r in got.collect()) == [("a/LICENSE", 1, "x", 2, 3, "MIT"), ("a/b.txt", 4, "y", 5, 6, "MIT")]


def test_licences_are_found_and_inherited(spark):
    files = {"a/LICENSE": "Released under the MIT License.", "a/b/c.txt": "nothing here", "a/b/COPYING": "Licensed under the Apache License, Version 2.0",
             "a/d/e.txt": None, "f.txt": "text\nlicensed under CC BY-NC 4.0\nmore text", "g/h.txt": "the license of this text is unclear",
             "a/x.txt": "This work is licensed under the GNU General Public License, version 3."}
    frame = spark.createDataFrame([(k, v, 1) for k, v in files.items()] + [(None, "x", 1)], "path string, text string, license int")
    got = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(frame).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/b/c.txt": ("Apache-2.0", "a/b"), "a/b/COPYING": ("Apache-2.0", "file"), "a/d/e.txt": ("MIT", "a"),
                   "f.txt": ("CC-BY-NC-4.0", "file"), "g/h.txt": (None, None), "a/x.txt": ("GPL-3.0", "file"), None: (None, None)}


def test_licences_of_standard_headers_and_texts(spark):
    """Wrapped notices and such that share their lines with other text, below a folder with another licence."""
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
import os"""
    files = {
        "GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "AGPL-3.0": gnu.format("Affero ", 3), "LGPL-3.0": gnu.format("Lesser ", 3),
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
        "MIT": """Copyright (c) 2024 The authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
        "CC-BY-SA-4.0": "Text and images: this work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License, see below."}
    rows = [(f"a/{name}.txt", text) for name, text in files.items()]
    rows += [("a/LICENSE", "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/"), ("a/plain.txt", "The public may use the work."),
             ("a/line.txt", "Copyright 2024 The authors. Released under the MIT License. See the file for details.")]
    rows += [(f"b/{i}.txt", f"The authors of this work see to it that copy {i} is of use to the public and to any person.") for i in range(200)]
    got = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: v for p, v in got.items() if v[0]} == {f"a/{name}.txt": (name, "file") for name in files} | {
        "a/LICENSE": ("Apache-2.0", "file"), "a/plain.txt": ("Apache-2.0", "a"), "a/line.txt": ("MIT", "file")}


@pytest.mark.parametrize("schema,run", [
    ("vec_id long, embedding array<double>", lambda s, e: embeddings.linked_vectors(s, e)),
    ("conv_id long, turn long, role string, text string", lambda s, e: preferences.preference_turns(e, e)),
    ("path string, text string", lambda s, e: licenses.scan_licenses(e))])
def test_empty_tables(spark, schema, run):
    assert run(spark, spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("many_close", [0, 5, 10_000])
def test_leaf_links_equal_all_pairs(monkeypatch, many_close):
    """Every way to compare a leaf gives the counts of new links and the groups of all pairs."""
    monkeypatch.setattr(embeddings, "MANY_CLOSE", many_close)
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([centres[rng.integers(30, size=150)] + rng.normal(size=(150, 16)) * 0.12, centres[0] + rng.normal(size=(90, 16)) * 0.05])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    copies = rng.integers(1, 4, size=len(x))
    inside = [np.unique(np.r_[7, rng.integers(0, 12, size=2)]) for _ in x]
    linked, group = embeddings.leaf_links(7, x, copies, inside, 0.95)
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    label = np.arange(len(x))
    for _ in x:
        label = np.minimum(label, np.where(close, label, len(x)).min(1))
    assert (group == label).all()
    for i in range(len(x)):
        new = [j for j in np.flatnonzero(close[i]) if not any(m < 7 for m in set(inside[i]) & set(inside[j]))]
        assert linked[i] == copies[new].sum()
