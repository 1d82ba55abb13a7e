"""License notices found by their sentences.

A text is searched for known license sentences, each with an identifier, however
its lines are wrapped. The text then is the sequence of identifiers it holds,
and ordered rules name the license that a run of them states. A rule takes the
sentences it matches, so longer and more special notices come first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import spare_name
from panelcraft.sources.tables import table_path

# Known sentences in lower case, with single spaces, without quotes and closing mark.
SENTENCES = {
    "licensed under cc by 4.0": "cc-by-4",
    "licensed under cc by-sa 4.0": "cc-by-sa-4",
    "licensed under cc by-nc 4.0": "cc-by-nc-4",
    "licensed under cc by-nd 4.0": "cc-by-nd-4",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4",
    "this work is licensed under a creative commons attribution-sharealike 4.0 international license": "cc-by-sa-4",
    "this work is licensed under a creative commons attribution-noncommercial 4.0 international license": "cc-by-nc-4",
    "this work is licensed under the gnu general public license, version 3": "gpl-3",
    "this work is licensed under the gnu general public license, version 2": "gpl-2",
    "licensed under the gnu general public license, version 3": "gpl-3",
    "licensed under the gnu general public license, version 2": "gpl-2",
    "licensed under the apache license, version 2.0": "apache-2",
    "licensed under the apache license, version 2.0 (the license)": "apache-2-named",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0": "apache-copy",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the software), to deal in the software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and "
    "to permit persons to whom the software is furnished to do so, subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-notice",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "this program is free software": "gnu-free",
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the "
    "free software foundation": "gnu-terms",
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the "
    "free software foundation, either version 3 of the license, or (at your option) any later version": "gnu-terms-3-later",
    "either version 3 of the license, or (at your option) any later version": "gnu-3-later",
    "either version 2 of the license, or (at your option) any later version": "gnu-2-later",
    "this source code form is subject to the terms of the mozilla public license, v. 2.0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# Which license a run of sentences states, tried in this order.
RULES = [
    (["apache-2-named", "apache-comply", "apache-copy"], "Apache-2.0"),
    (["apache-2-named", "apache-comply"], "Apache-2.0"),
    (["gnu-free", "gnu-terms-3-later"], "GPL-3.0-or-later"),
    (["gnu-free", "gnu-terms", "gnu-3-later"], "GPL-3.0-or-later"),
    (["gnu-free", "gnu-terms", "gnu-2-later"], "GPL-2.0-or-later"),
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["isc-grant"], "ISC"),
    (["apache-2"], "Apache-2.0"),
    (["apache-2-named"], "Apache-2.0"),
    (["gpl-3"], "GPL-3.0-only"),
    (["gpl-2"], "GPL-2.0-only"),
    (["mit"], "MIT"),
    (["cc-by-4"], "CC-BY-4.0"),
    (["cc-by-sa-4"], "CC-BY-SA-4.0"),
    (["cc-by-nc-4"], "CC-BY-NC-4.0"),
    (["cc-by-nd-4"], "CC-BY-ND-4.0"),
    (["mpl-2"], "MPL-2.0"),
    (["unlicense"], "Unlicense"),
    (["reserved"], "all rights reserved"),
]

# Every known sentence holds one of these words, and most texts none.
LIKELY = "(?i)licen[sc]e|permission|redistribut|software|reserved"

# A sentence begins and ends at a closing mark before white space, at an empty line, and
# before a line that begins with a capital or a number. Inside it lines may break anywhere.
SENTENCE = (r"(?:^|[.;:!?][ \n]|\n\n|\n(?=[\p{Lu}0-9]))[*#/\- ]*((?i:"
            + "|".join(r"[ \n]{1,2}".join(map(re.escape, s.split())) for s in SENTENCES)
            + r"))(?=[.;:!?,]*[.;:!?](?:[ \n]|\z)|(?:,+|, and)?(?:[ \n]?\z|\n\n|\n[\p{Lu}0-9]))")


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences in a text, in their order. A missing text has none."""
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    plain = text
    # Quotes, runs of blanks, blanks before a line break, and comment marks at the start of a line.
    for pattern, instead in (("[\"'`“”‘’]+", ""), (r"[^\S\n]+", " "), (r" \n", "\n"), (r"(?m)^[ *#/;\-]+", "")):
        plain = F.regexp_replace(plain, pattern, instead)
    found = F.transform(F.regexp_extract_all(plain, F.lit(SENTENCE), F.lit(1)),
                        lambda s: F.element_at(known, F.regexp_replace(F.lower(s), r"\s+", " ")))
    return F.when(text.rlike(LIKELY), found).otherwise(F.array().cast("array<string>"))


def stated_licenses(ids: Column) -> Column:
    """``licenses``, the names that the rules give to a sequence of sentence
    identifiers, in the rules' order, and ``unmatched``, the identifiers no rule took."""
    rules = F.array(*(F.struct(F.lit("".join(f"<{i}>" for i in run)).alias("run"), F.lit(name).alias("name")) for run, name in RULES))
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        return F.struct(
            F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
            F.when(F.contains(state["left"], rule["run"]), F.array_union(state["names"], F.array(rule["name"])))
            .otherwise(state["names"]).alias("names"))

    return F.aggregate(rules, start, apply, lambda state: F.struct(
        state["names"].alias("licenses"), F.regexp_extract_all(state["left"], F.lit("<([^>]*)>"), F.lit(1)).alias("unmatched")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids``, ``licenses`` and ``unmatched``, all of
    them empty arrays where a text is missing or states no license. Columns of
    these names are replaced, all others stay."""
    found = docs.withColumn("sentence_ids", sentence_ids(F.col(text)))
    # Most texts hold no known sentence, and the rules run for the others only.
    none = F.struct(F.array().cast("array<string>").alias("licenses"), F.array().cast("array<string>").alias("unmatched"))
    stated = F.when(F.size("sentence_ids") > 0, stated_licenses(F.col("sentence_ids"))).otherwise(none)
    both = spare_name(found, "stated")
    return (found.withColumn(both, stated)
            .withColumns({c: F.col(f"{both}.{c}") for c in ("licenses", "unmatched")}).drop(both))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document states, with the sentences that say so."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return scan_licenses(docs).drop("text")
