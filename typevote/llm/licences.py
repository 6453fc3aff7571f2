"""Licence notices in documents, found by MinHash over text windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows, with_lists
from typevote.llm.tokens import selected_hashes, word_hashes
from typevote.operators.joins import join_dimension
from typevote.sources.store import stage_table

_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))

_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""

#: Notices by which texts name their licence, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    *[(name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for name, kind, version in _GNU],
    *[(name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation, either version {version} of the License")
      for name, kind, version in _GNU],
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                "published by the Free Software Foundation"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    *[(f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for kind, name in _CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))],
    *[(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
      for kind, _ in _CREATIVE_COMMONS for version in ("3.0", "4.0")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

SHINGLE_WORDS = 5

#: Letters and digits; so punctuation and line ends don't matter.
NOTICE_WORD = r"[\p{L}\p{N}]+"

#: Shingles in a window; windows begin at every second of these. Notices too short to
#: be sure to hold a whole window are looked up by windows of one shingle.
WINDOW, STEP = 8, 4

#: Bands of one hash each: at a similarity of 0.8, one band or more agrees in 99.8% of cases.
BANDS = 4


def _shingled(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``keys`` and the array column ``shingles`` of the column ``text``."""
    words = df.select(*keys, word_hashes(F.lower("text"), NOTICE_WORD).alias("words"))
    names = [c for c in words.columns if c != "words"]
    return words.select(*names, selected_hashes("words", range(SHINGLE_WORDS)).alias("shingles"))


def _band_keys(size: int, step: int) -> Column:
    """``(at, key)`` of every band of all windows of ``size`` shingles at every ``step``-th position."""
    begins = F.sequence(F.lit(0), F.size("shingles") - size, F.lit(step))
    if size == 1:
        return F.transform("shingles", lambda x, i: F.struct(i.alias("at"), F.xxhash64(F.lit(0), x).alias("key")))
    bands = [F.transform(begins, lambda i, band=band: F.struct(i.alias("at"), F.array_min(F.transform(
        F.slice("shingles", i + 1, size), lambda x: F.xxhash64(F.lit(band), x))).alias("key"))) for band in range(1, BANDS + 1)]
    return F.when(F.size("shingles") >= size, F.concat(*bands)).otherwise(
        F.array().cast("array<struct<at:int,key:bigint>>"))


def licence_notices(documents: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Licences that documents name: ``doc_id, licence, containment, at``.

    ``notices`` has the columns ``licence`` and ``text``. Where a window of a document and
    one of a notice agree in a band, the document's shingles around the place are
    compared with the notice's; at least ``containment`` of these must be there. Licences
    share much of their wording, so each shingle counts for the notice that has most
    shingles there, and a notice that is left with none is not reported. For each
    document and licence the best place is told, by its number of words from the
    start. A null or empty text names none, notices of fewer words than a shingle are
    ignored, and repeated document rows give their result once. Documents without an id are
    told apart by their texts. A ``containment`` below 0.8 is refused.
    """
    if containment < 0.8:
        raise ValueError("the bands are sure to find notices only at a containment of 0.8 or more")
    forms = _shingled(notices, F.col("licence"), F.xxhash64("licence", "text").alias("notice")).where(
        F.size("shingles") > 0).dropDuplicates(["notice"])
    short = F.size("shingles") < WINDOW + STEP - 1
    keys = forms.select("notice", F.explode(F.when(short, _band_keys(1, 1)).otherwise(_band_keys(WINDOW, 1))).alias("k")
                        ).select("notice", "k.key").distinct()
    texts = packed_rows(documents.select("doc_id", "text")).select("rank", "digest", "row.doc_id", "row.text")
    windows = _shingled(texts, "rank", "digest").select("rank", "digest", F.explode(F.array(
        _band_keys(1, 1), _band_keys(WINDOW, STEP))).alias("keys")).select("rank", "digest", F.explode("keys").alias("k"))
    hits = join_dimension(windows.select("rank", "digest", "k.*"), keys, ["key"]).select("rank", "digest", "notice", "at")
    hits = stage_table(hits.groupBy("rank", "digest").agg(F.collect_set(F.struct("notice", "at")).alias("hits")), "notice-hits")

    keep = ["rank", "digest", "doc_id"]
    found = _shingled(with_lists(texts, hits), *keep, "hits")
    found = found.select(*keep, "shingles", F.explode("hits").alias("hit")).select(*keep, "shingles", "hit.*")
    found = join_dimension(found, forms.withColumnRenamed("shingles", "form"), ["notice"])
    size = F.size("form")
    begin = F.greatest(F.lit(1), F.col("at") + 1 - size)
    found = found.select(*keep, "licence", "at", "form", begin.alias("begin"), F.slice("shingles", begin, 2 * size + WINDOW).alias("around"))
    found = found.withColumn("equal", F.size(F.array_intersect("form", "around")))
    found = found.withColumn("share", F.col("equal") / F.size(F.array_distinct("form"))).where(F.col("share") >= containment)
    places = F.filter(F.transform("around", lambda x, i: F.when(F.array_contains("form", x), F.col("begin") + i)), F.isnotnull)
    found = found.select(*keep, "licence", "at", "equal", "share", F.explode(places).alias("place"))
    fit = F.max(F.struct("equal", "share", (-F.col("at")).alias("before"), "licence")).alias("fit")
    unnamed = F.when(F.col("doc_id").isNull(), F.col("digest")).alias("unnamed")
    found = found.groupBy(*keep, "place").agg(fit).select("doc_id", unnamed, "fit.licence", "fit.share", (-F.col("fit.before")).alias("at"))
    best = F.max(F.struct("share", (-F.col("at")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "unnamed", "licence").agg(best).select(
        "doc_id", "licence", F.col("best.share").alias("containment"), (-F.col("best.before")).alias("at"))


def standard_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "licence string, text string")
