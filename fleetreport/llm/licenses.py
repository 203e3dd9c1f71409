"""Licences of files: notices in their texts, or else the licence file of the nearest folder above.

Texts are compared with templates by the cosine of their TF-IDF vectors: each line, for short notices and the titles of
licence files, and each sentence of a paragraph whose lines are joined and freed of comment marks, for standard headers
and licence texts.  How rare a template's words are is counted over all texts; words in no template count as rare as a
word can be.  Only pieces with an anchor word are compared: anchors are chosen so that a piece without any of them
cannot reach the needed cosine with any template, so nothing is missed.

The first paragraph with a notice decides, since a licence may mention others further down.  An SPDX tag names the
licence itself and goes before all templates.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.words import whole_text
from fleetreport.operators.joins import small_lookup

MIN_COSINE = 0.7
TITLE_COSINE = 0.8  # titles have few words, so that sharing one of them must not be enough
SPDX = r"SPDX-License-Identifier:[\x20\t]*\(?([A-Za-z0-9][A-Za-z0-9.+-]*)"

# Wording of common licence notices, standard headers and the opening sentences of licence texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
# Titles of licence files.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"), ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"),
    ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
]
# The GNU licences share their wording but for name, version and date.
for _id, _name, _versions in [
        ("GPL", "General Public License", {"2": "June 1991", "3": "29 June 2007"}),
        ("LGPL", "Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
        ("AGPL", "Affero General Public License", {"3": "19 November 2007"})]:
    TITLES.append((_id, f"GNU {_name}"))
    for _version, _date in _versions.items():
        _licence = f"{_id}-{_version}" if "." in _version else f"{_id}-{_version}.0"
        TITLES.append((_licence, f"GNU {_name} Version {_version}, {_date}"))
        NOTICES += [
            (_licence, f"This work is licensed under the GNU {_name}, version {_version}"),
            (_licence, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} "
                       f"as published by the Free Software Foundation, either version {_version} of the License, or (at your "
                       "option) any later version.")]
TEMPLATES = [(*notice, MIN_COSINE) for notice in NOTICES] + [(*title, TITLE_COSINE) for title in TITLES]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _template_vectors(docs: DataFrame) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float, list[str]]:
    """Unit vectors ``(template, licence, needed, term, weight)``, rarity of their terms and of any other, and the anchors.

    Only the templates' own terms are counted, so what reaches the driver has their fixed size.
    """
    words = [re.findall(r"[^\W_]+", notice.lower()) for _, notice, _ in TEMPLATES]
    known = sorted({word for notice in words for word in notice})
    common = F.array_intersect(_terms(whole_text(F.col("text"))), F.array(*map(F.lit, known)))
    total = F.array(F.lit(""))  # counts the texts
    seen = {row["term"]: row["count"] for row in
            docs.select(F.explode(F.concat(common, total)).alias("term")).groupBy("term").count().collect()}
    n = seen.get("", 0)
    rarity = {word: math.log((n + 1) / (seen.get(word, 0) + 1)) + 1 for word in known}
    vectors, anchors = [], set()
    for i, ((licence, _, needed), notice) in enumerate(zip(TEMPLATES, words)):
        weights = {word: (1 + math.log(notice.count(word))) * rarity[word] for word in notice}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        vectors += [(i, licence, needed, word, w / norm) for word, w in weights.items()]
        # A cosine is at most the length of the template's part that a piece can share with it.
        left = 1.0
        for word in sorted(weights, key=lambda word: (-weights[word], word)):
            if left < needed ** 2:
                break
            anchors.add(word)
            left -= (weights[word] / norm) ** 2
    return vectors, rarity, math.log(n + 1) + 1, sorted(anchors)


def _pieces(text: Column, anchors: list[str]) -> Column:
    """Lines and sentences with an anchor word, as ``paragraph, piece``."""
    sentences = lambda part: F.split(part, r"\n|(?<=[.!?:])\x20+")
    unwrapped = lambda part: F.regexp_replace(part, r"\s*\n[\s#*/;%!-]*", " ")
    anchored = lambda piece: F.arrays_overlap(_terms(piece), F.array(*map(F.lit, anchors)))
    return F.flatten(F.transform(F.split(text, r"\n[\s#*/;%!-]*\n"), lambda part, i: F.transform(
        F.filter(F.array_distinct(F.concat(sentences(part), sentences(unwrapped(part)))), anchored),
        lambda piece: F.struct(i.alias("paragraph"), piece.alias("piece")))))


def _notices(rows: DataFrame, vectors, rarity, rarest) -> DataFrame:
    """``row_no, licence, score`` of the best notice in each row's first paragraph that has one."""
    spark = rows.sparkSession
    templates = spark.createDataFrame(vectors, "template int, licence string, needed double, term string, share double")
    known = spark.createDataFrame(list(rarity.items()), "term string, rarity double")
    terms = (rows.select("row_no", F.posexplode("pieces").alias("i", "p"))
             .select("row_no", "i", "p.paragraph", F.explode(_terms(F.col("p.piece"))).alias("term"))
             .groupBy("row_no", "i", "paragraph", "term").count().join(F.broadcast(known), "term", "left")
             .withColumn("weight", (1 + F.log("count")) * F.coalesce("rarity", F.lit(rarest))))
    norms = terms.groupBy("row_no", "i").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    scores = (terms.join(F.broadcast(templates), "term").groupBy("row_no", "i", "paragraph", "template", "licence", "needed")
              .agg(F.sum(F.col("weight") * F.col("share")).alias("dot")).join(norms, ["row_no", "i"])
              .withColumn("score", F.col("dot") / F.col("norm")).where("score >= needed"))
    # of equal matches the longer id wins: it tells the version
    order = F.struct("paragraph", (-F.round("score", 9)).alias("s"), (-F.length("licence")).alias("l"), "licence")
    return (scores.groupBy("row_no").agg(F.min(order).alias("best"))
            .select("row_no", "best.licence", (-F.col("best.s")).alias("score")))


def _inherited(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each folder, the licence of the nearest folder above it, itself included, that has one."""
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    return (folders.select("folder", F.explode(above).alias("a")).select("folder", "a.*")
            .join(licensed.withColumnRenamed("folder", "above"), "above")
            .groupBy("folder").agg(F.max(F.struct("depth", "licence", "above")).alias("nearest"))
            .select("folder", F.col("nearest.licence").alias("folder_licence"), F.col("nearest.above").alias("from_folder")))


def file_licences(files: DataFrame) -> DataFrame:
    """One row per row of ``files`` (``doc_id, path, text``): its ``licence``, how it was found, and the cosine.

    ``found`` is ``notice`` for one in the text itself, ``folder`` for an inherited one (``from_folder`` says from
    where), else null.  A null path lies in the top folder; null and empty texts have no notice; where a folder
    has several licence files the best match counts, and of equal ones the first by name.  An SPDX tag scores 1.
    """
    vectors, rarity, rarest, anchors = _template_vectors(files)
    text = whole_text(F.col("text"))
    path = F.coalesce("path", F.lit(""))
    rows = stored(files.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "path",
        F.regexp_replace(path, "/?[^/]*$", "").alias("folder"),
        F.regexp_extract(path, "[^/]*$", 0).alias("name"), F.nullif(F.regexp_extract(text, SPDX, 1), F.lit("")).alias("tag"),
        _pieces(text, anchors).alias("pieces")), "file-pieces")
    notices = stored(_notices(rows, vectors, rarity, rarest), "file-notices")
    own = (rows.select("row_no", "doc_id", "path", "folder", "name", "tag").join(notices, "row_no", "left")
           .withColumns({"licence": F.coalesce("tag", "licence"), "score": F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("score"))}))
    licensed = (own.where(F.col("name").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder")
                .agg(F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("best"))
                .select("folder", "best.licence"))
    folders = _inherited(rows.select("folder").distinct(), licensed)
    return own.join(small_lookup(stored(folders, "folder-licences")), "folder", "left").select(
        "doc_id", "path", F.coalesce("licence", "folder_licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("folder_licence").isNotNull(), "folder").alias("found"),
        F.when(F.col("licence").isNull(), F.col("from_folder")).alias("from_folder"), "score")
