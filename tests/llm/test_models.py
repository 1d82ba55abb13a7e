"""Trained models on held-out rows, license rules, and rates against their targets."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import hidden_markov, language_id, licenses, mixing
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up texts of two languages that use different letters."""
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(5, 80), "abcde" if i % 2 else "mnopq"), "xx" if i % 2 else "yy") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)


def test_language_of_held_out_texts(two_languages, docs, no_docs):
    model = language_id.train(two_languages.where("doc_id < 100"), rows_per_language=30)
    rows = language_id.identify(two_languages.where("doc_id >= 100"), model).collect()
    assert len(rows) == 100 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [odd[i].lang_pred for i in (6, 7, 8, 12)] == ["und"] * 4 and odd[0]["_found"] == 1
    assert language_id.identify(no_docs, model).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(no_docs)).collect()} == {"und"}


def test_forward_recursion_and_passages_against_all_paths():
    rng = np.random.default_rng(4)
    start, move = rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2)
    model = hidden_markov.HiddenMarkov(start, move, rng.random((5, 2)) + 0.1)
    sizes, classes = np.array([3, 1, 4]), rng.integers(0, 5, 8)
    found, at = hidden_markov.log_likelihoods(model, classes, sizes), 0
    for n, value in zip(sizes, found):
        total = 0.0
        for path in np.ndindex(*[2] * n):
            p = start[path[0]] * math.prod(move[a, b] for a, b in zip(path, path[1:]))
            total += p * math.prod(model.ratio[c, s] for c, s in zip(classes[at:at + n], path))
        assert value == pytest.approx(math.log(total), rel=1e-5)
        at += n


def test_expected_counts_against_all_paths():
    rng = np.random.default_rng(5)
    start, move = rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2)
    model = hidden_markov.HiddenMarkov(*(x.astype(np.float32) for x in (start, move, rng.random((5, 2)) + 0.1)))
    sizes, classes, at = np.array([4, 3, 3, 1]), rng.integers(0, 4, 11), 0
    firsts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((hidden_markov.CLASSES, 2))
    for n in sizes:
        part = classes[at:at + n]
        paths = {path: start[path[0]] * math.prod(move[a, b] for a, b in zip(path, path[1:]))
                 * math.prod(model.ratio[c, s] for c, s in zip(part, path)) for path in np.ndindex(*[2] * n)}
        for path, p in paths.items():
            share = p / sum(paths.values())
            firsts[path[0]] += share
            np.add.at(moves, (path[:-1], path[1:]), share)
            np.add.at(emitted, (part, path), share)
        at += n
    for found, right in zip(hidden_markov.expected_counts(model, classes, sizes), (firsts, moves, emitted)):
        assert found == pytest.approx(right, rel=1e-4, abs=1e-6)


def test_every_training_round_reads_all_records(two_languages, monkeypatch):
    records = hidden_markov.tokenize(two_languages.withColumn("learn", F.lit(True)).repartition(24)).localCheckpoint()
    improve, read = hidden_markov._improve, []
    monkeypatch.setattr(hidden_markov, "_improve", lambda model, part, *rest: read.append(part.count()) or improve(model, part, *rest))
    hidden_markov.train(records, hidden_markov.count_words(records), states=2)
    assert records.count() > 12 and set(read) == {records.count()}


def test_scores_beat_word_counts_on_held_out_texts(two_languages, docs, no_docs):
    rows = hidden_markov.score_texts(two_languages.withColumn("learn", F.col("doc_id") % 5 != 1), states=2).collect()
    held = [r for r in rows if r.doc_id % 5 == 1]
    assert len(rows) == 200 and sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = {r.doc_id: r for r in hidden_markov.score_texts(docs.withColumn("learn", F.lit(True))).collect()}
    assert [odd[i].n_tokens for i in (6, 7, 8, 9)] == [1, 1, 1, 2] and all(math.isfinite(r.score) for r in odd.values())
    assert all(math.isfinite(r.score) for r in hidden_markov.score_texts(docs.withColumn("learn", F.lit(None).cast("boolean"))).collect())
    assert hidden_markov.score_texts(no_docs.withColumn("learn", F.lit(True))).count() == 0


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(rng.integers(0, 500, 400), rng.dirichlet([2, 0.5, 0.3], 400)))]
    members = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, shares array<double>")
    targets = np.array([0.5, 0.3, 0.2])
    found = mixing.fit_rates(members, targets, total=90_000.0).toPandas()
    got = (found["rate"] * found["n_words"]).to_numpy() @ np.stack(found["shares"])
    assert found["rate"].min() >= 0 and np.abs(got / 90_000 - targets).max() < 0.01
    assert mixing.fit_rates(members.where("false"), targets).count() == 0


def test_mixing_odd_texts(spark, docs, two_languages):
    labelled = two_languages.withColumn("domain", F.when(F.col("lang") == "xx", "high").otherwise("low"))
    mixed = mixing.mix(docs, labelled, {"high": 0.5, "low": 0.5})
    assert mixed.count() == docs.count() and mixed.where("rate IS NULL OR rate < 0 OR copies < 0").count() == 0
    taken = mixing.take_mix(docs, mixed)
    assert taken.columns == docs.columns and taken.count() == mixed.agg(F.sum("copies")).first()[0]


def test_licenses(spark):
    # Made-up files around well-known notices.
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
           "following conditions are met:\n 1. Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.\n 2. Redistributions in binary form must reproduce the above copyright notice, this "
           "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
    cases = [(f"Hello.\n{bsd}\nEnd", ["BSD-2-Clause"], 0), ("Text. Released under the MIT License.\nMore", ["MIT"], 0),
             ("Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], 0), ("This program is free software: really", [], 1),
             ("We talk about the MIT License here.", [], 0), (None, [], 0), ("", [], 0)]
    table = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "doc_id int, text string, licenses string")
    found = {r.doc_id: (r.licenses, len(r.unmatched)) for r in licenses.scan_licenses(table).collect()}
    assert found == {i: (c[1], c[2]) for i, c in enumerate(cases)}


# Notices as their licenses publish them, line breaks included.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.\n",
}


def test_published_notices_in_any_wrapping(spark):
    wrapped = {"plain": lambda s: s, "comment": lambda s: "/*\n" + "".join(f" * {line}\n" for line in s.splitlines()) + " */\nint x;",
               "hashes": lambda s: "".join(f"# {line}\r\n" for line in s.splitlines()), "narrow": lambda s: "Hello.\n" + "\n".join(s.split())}
    cases = [(name, how, f(notice)) for name, notice in NOTICES.items() for how, f in wrapped.items()]
    # Made-up lines around short notices.
    cases += [("all rights reserved", "break", "(c) Someone. All rights\nreserved."), ("Apache-2.0", "capital", "Licensed under the Apache\nLicense, Version 2.0"),
              ("MIT", "own line", "Some title\nReleased under the MIT License\nMore text")]
    rows = licenses.scan_licenses(spark.createDataFrame(cases, "name string, how string, text string")).collect()
    assert [(r.name, r.how, r.licenses, r.unmatched) for r in rows if r.licenses != [r.name] or r.unmatched] == []


def test_likely_words_cover_all_sentences():
    assert [s for s in licenses.SENTENCES if not re.search(licenses.LIKELY, s)] == []
