"""Licence scan: TF-IDF cosine to known statements and licence texts, then inheritance from the nearest directory.

Every line, every paragraph and every stretch of words that lines up with a template is compared with statements of
licences as a sparse vector of words, in which words that few templates use weigh most. The whole file and the comment
it begins with are compared with full licence texts in the same way. A file without a statement of its own takes the
licence of the nearest directory above it that has a licence file.

Only DataFrame expressions run here. A template's telling words are so many of its words that a text without any of them
can't reach the cosine, and few texts have them. In the others, a block's words that no template uses can only make its
vector longer, by at least their number. The cosine with that least length is therefore an upper bound, found from the
row alone; blocks whose bound is too low for every template never reach a shuffle, and no match is lost.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files as package_files
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.llm.shared import stored, whole_text

# Usual statements of well-known licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Licensed under the MIT license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *[
        (name, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version")
        for name, work, kind, version in [
            ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
            ("AGPL-3.0", "program", "Affero General", "3"),
        ]
    ],
    ("Proprietary", "All rights reserved"),
]
# Says nothing against a licence beside it: most licence texts hold this sentence too.
WEAKEST = "Proprietary"
# Words so common, "mit" in German, that they tell little about a text; others are looked for first.
COMMON = frozenset("a all and any are at by for from in is it mit of on or that the this to under use with you".split())
TAG = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9][\w.+-]*(?: (?:AND|OR|WITH) [A-Za-z0-9][\w.+-]*)*)"
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|\"\"\"|$)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense|notice)([._-][^/]*)?$"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _plain_words(text: str) -> list[str]:
    """The same words of a plain value."""
    return re.findall(r"[^\W_]+", text.lower())


def _vectors(blocks: DataFrame, rarity: DataFrame, unknown: float) -> DataFrame:
    """(block, word, weight): term frequency by rarity, scaled to length 1; ``blocks`` has block and words."""
    terms = blocks.select("block", F.explode("words").alias("word")).groupBy("block", "word").count()
    terms = terms.join(rarity, "word", "left").select(
        "block", "word", (F.col("count") * F.coalesce("idf", F.lit(unknown))).alias("raw")
    )
    size = terms.groupBy("block").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("size"))
    return terms.join(size, "block").select("block", "word", (F.col("raw") / F.col("size")).alias("weight"))


def _can_match(words: Column, weights: list[dict[str, float]], rarity: dict[str, float], unknown: float, cosine: float) -> Column:
    """False where no template can reach the cosine, however the words that templates don't use are spread."""

    def lookup(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])

    def term(word: Column, known: Column) -> Column:
        count = F.size(F.filter(known, lambda other: other == word))
        return F.struct(word.alias("word"), (count * F.element_at(lookup(rarity), word)).alias("raw"))

    def reached(terms: Column, known: Column) -> Column:
        others = (F.size(words) - F.size(known)) * F.lit(unknown * unknown)
        least = F.sqrt(F.aggregate(terms, others, lambda total, t: total + t.raw * t.raw))
        return F.exists(F.array(*map(lookup, weights)), lambda theirs: F.aggregate(
            terms, F.lit(0.0), lambda total, t: total + t.raw * F.coalesce(F.element_at(theirs, t.word), F.lit(0.0))
        ) >= least * (cosine - 1e-6))

    # Arrays of one element name a value that the inner expressions use several times.
    known = F.array(F.filter(words, lambda word: word.isin(*rarity)))
    return F.exists(known, lambda k: (F.size(k) > 0) & F.exists(
        F.array(F.transform(F.array_distinct(k), lambda word: term(word, k))), lambda terms: reached(terms, k)
    ))


class Known(NamedTuple):
    """Templates as vectors: rows of (block, word, weight, licence), the words' rarity, and both as plain values."""

    vectors: DataFrame
    rarity: DataFrame
    weights: list[dict[str, float]]
    idf: dict[str, float]
    unknown: float


def _known(spark: SparkSession, templates: list[tuple[str, str]]) -> Known:
    known = spark.createDataFrame([(n, name, text) for n, (name, text) in enumerate(templates)], "block long, licence string, text string")
    known = known.select("block", "licence", _words(F.col("text")).alias("words"))
    used = known.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    rarity = stored(used.select("word", F.log(F.lit(1.0 + len(templates)) / F.col("count")).alias("idf")), "rarity")
    unknown = log(1.0 + len(templates))
    vectors = stored(_vectors(known, rarity, unknown).join(known.select("block", "licence"), "block"), "templates")
    weights: dict[int, dict[str, float]] = {}
    for row in vectors.collect():  # the templates' own words, however many files there are
        weights.setdefault(row.block, {})[row.word] = row.weight
    return Known(vectors, rarity, list(weights.values()), {row.word: row.idf for row in rarity.collect()}, unknown)


def _telling(weights: dict[str, float], cosine: float) -> list[str]:
    """Words of a template of which every text that reaches the cosine has one."""
    found, rest = [], 1.0
    for word in sorted(weights, key=lambda w: (w in COMMON, w.isdigit(), -weights[w] * len(w), w)):
        if rest < cosine * cosine - 1e-6:  # the cosine is at most the length of the template's shared part
            break
        found.append(word)
        rest -= weights[word] ** 2
    return found


def _word_list(words: set[str]) -> Column:
    return F.split(F.lit(" ".join(sorted(words))), " ")


def _shares_enough(words: Column, weights: list[dict[str, float]], cosine: float) -> Column:
    """False where the words shared with each template are too few for the cosine, however often they occur."""
    squares = F.from_json(F.lit(json.dumps([{w: x * x for w, x in theirs.items()} for theirs in weights])), "array<map<string,double>>")
    known = F.array(F.array_intersect(words, _word_list({w for theirs in weights for w in theirs})))
    return F.exists(known, lambda k: F.exists(squares, lambda theirs: F.aggregate(
        k, F.lit(0.0), lambda total, word: total + F.coalesce(F.element_at(theirs, word), F.lit(0.0))
    ) >= cosine * cosine - 1e-6))


def _aligned(words: Column, templates: list[tuple[str, str]], telling: set[str]) -> Column:
    """The stretches of ``words`` as long as a template that have one of its telling words in the template's place."""
    places: dict[str, set[tuple[int, int]]] = {}
    for template in [_plain_words(text) for _, text in templates]:
        for at, word in enumerate(template):
            if word in telling:
                places.setdefault(word, set()).add((at, len(template)))
    known = F.from_json(F.lit(json.dumps({w: sorted(p) for w, p in places.items()})), "map<string,array<array<int>>>")
    here = F.filter(F.sequence(F.lit(0), F.size(words)), lambda at: F.get(words, at).isin(*places))
    starts = F.flatten(F.transform(here, lambda at: F.transform(
        F.element_at(known, F.get(words, at)), lambda p: F.struct((at - p[0]).alias("start"), p[1].alias("length"))
    )))
    whole = F.filter(F.array_distinct(starts), lambda s: (s.start >= 0) & (s.start + s.length <= F.size(words)))
    return F.transform(whole, lambda s: F.slice(words, s.start + 1, s.length))


def _best(blocks: DataFrame, known: Known, cosine: float) -> DataFrame:
    """(key, licence, score) of each block and the template most like it; ``blocks`` has key and words."""
    blocks = stored(blocks.select("key", "words", F.xxhash64("words").alias("block")).distinct(), "licence-blocks")
    own = _vectors(blocks.select("block", "words").distinct(), known.rarity, known.unknown)
    theirs = known.vectors.select("word", "licence", F.col("block").alias("template"), F.col("weight").alias("theirs"))
    scores = own.join(F.broadcast(theirs), "word").groupBy("block", "template", "licence").agg(
        F.round(F.sum(F.col("weight") * F.col("theirs")), 6).alias("score")
    )
    best = scores.where(F.col("score") >= cosine).groupBy("block").agg(F.max(F.struct("score", "licence")).alias("best"))
    return blocks.select("key", "block").join(best, "block").select("key", "best.licence", "best.score")


def full_texts() -> list[tuple[str, str]]:
    """Well-known licences in full, by SPDX identifier."""
    folder = package_files("kpilake.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def licence_statements(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, cosine: float = 0.75) -> DataFrame:
    """(key, licence, score): the licence of each text that states one; ``files`` has key and text.

    An SPDX tag counts before a full licence text, that before a statement, and ``WEAKEST`` only where nothing else is
    found. A tag's licence is named without "-only" and "-or-later", like the others.
    """
    spark = files.sparkSession
    short, full = _known(spark, templates), _known(spark, full_texts())
    telling = {word for weights in short.weights for word in _telling(weights, cosine)}
    of_full = {word for weights in full.weights for word in _telling(weights, cosine)}
    texts = files.select("key", "text", F.explode(F.array(_words(F.col("text")))).alias("words")).select(
        "key", "text", F.arrays_overlap("words", _word_list({"spdx", *telling})).alias("may_state"),
        F.arrays_overlap("words", _word_list(of_full)).alias("may_be_full"),
    )
    texts = stored(texts.where("may_state or may_be_full"), "licence-texts")

    def in_words(parts: Column, chosen: str) -> DataFrame:
        blocks = texts.where(chosen).select("key", F.explode(F.array_distinct(parts)).alias("part"))
        return blocks.select("key", F.explode(F.array(_words(F.col("part")))).alias("words"))

    parts = in_words(F.concat(F.split("text", "\n"), F.split("text", "\n[ \t\r]*\n")), "may_state")
    stretches = in_words(F.array("text"), "may_state")
    stretches = stretches.select("key", F.explode(_aligned(F.col("words"), templates, telling)).alias("words"))
    stated = parts.unionByName(stretches).where(_can_match(F.col("words"), short.weights, short.idf, short.unknown, cosine))

    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT)), True)
    header = F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int")), "\n")
    whole = in_words(F.array(F.col("text"), header), "may_be_full").where(_shares_enough(F.col("words"), full.weights, cosine))

    tag = F.regexp_replace(F.regexp_extract("text", TAG, 1), "-(only|or-later)\\b", "")
    tagged = texts.where("may_state").select("key", tag.alias("licence"), F.lit(1.0).alias("score")).where("licence <> ''")
    found = [tagged, _best(whole, full, cosine), _best(stated, short, cosine)]
    ranked = [
        f.select("key", F.struct((F.col("licence") != WEAKEST).alias("clear"), F.lit(-n).alias("rank"), "score", "licence").alias("best"))
        for n, f in enumerate(found)
    ]
    best = ranked[0].unionByName(ranked[1]).unionByName(ranked[2]).groupBy("key").agg(F.max("best").alias("best"))
    return best.select("key", "best.licence", "best.score")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, cosine: float = 0.75) -> DataFrame:
    """Every file's licence: ``files`` (path, text, others) without text, with licence, score and inherited_from.

    A file with a statement has its licence and score, and null in ``inherited_from``. Another file has the licence
    of the licence file (LICENSE, COPYING and the like) in the nearest directory at or above its own, and that file's
    path; where a directory has several, the clearest one counts. All three are null if there is none, and for a file
    without a path or text nothing but what it inherits is known. Columns of ``files`` with these names are replaced.
    """
    kept = [c for c in files.columns if c.lower() not in ("text", "licence", "score", "inherited_from")]
    rows = files.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("file"), F.xxhash64(whole_text()).alias("key"),
        _directory(F.col("path")).alias("directory"),
    )
    texts = files.select(F.xxhash64(whole_text()).alias("key"), whole_text().alias("text"))
    stated = stored(licence_statements(texts, templates, cosine), "licences")
    rows = stored(rows.join(stated, "key", "left").drop("key"), "scanned-files")

    givers = rows.where(F.col("licence").isNotNull() & F.col("file.path").rlike(LICENCE_FILE))
    best = F.max_by(F.struct("licence", F.col("file.path").alias("path")), F.struct("score", "file.path"))
    givers = givers.groupBy(F.col("directory").alias("above")).agg(best.alias("given"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    levels = rows.where("directory is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = levels.join(givers, "above").groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given"))
    nearest = stored(nearest, "directory-licences")
    return rows.join(nearest, "directory", "left").select(
        "file.*", F.coalesce("licence", "given.licence").alias("licence"), "score",
        F.when(F.col("licence").isNull(), F.col("given.path")).alias("inherited_from"),
    )
