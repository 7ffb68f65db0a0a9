"""Find licence notices with a trained classifier of short passages.

A sparse logistic regression over word n-grams tells licence families and ordinary text
apart.  It learns from the notices below, cut into fragments, from a bounded sample of
paragraphs of the corpus, and from everyday sentences about licences of other kinds.
Overlapping windows of twelve words cover every line, so a notice is found wherever it
stands.  Licences of no listed family are a class of their own: a window that is surely
no ordinary text, but whose family is not certain enough or which does not resemble a
notice of that family, is reported as ``unknown``.  The certainty that is asked for is
calibrated on paragraphs that the model has not seen.

Everything is built from DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import written
from wardline.session import new_work_dir

#: Usual notices of each licence family.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT"),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
        "Covered by the GNU General Public License (GPL), version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "AGPL": (
        "This server is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
        "SPDX-License-Identifier: EPL-2.0"),
    "BSL": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0"),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
#: Notices of licences without a family above, and terms of use in free words.
OTHER_NOTICES = (
    *(text.format(name=name) for name in ("zlib", "Artistic", "Academic Free", "Python", "company's own")
      for text in ("Licensed under the {name} licence.", "Released under the {name} License.")),
    *(text.format(year=year, holder=holder)
      for year, holder in ((1989, "Ann Brown"), (1998, "Mary Smith"), (2003, "Otto Weber"), (2007, "Example Company"),
                           (2014, "the authors"), (2018, "Example University"), (2021, "Ines Costa"), (2023, "Li Wei"))
      for text in ("Copyright (c) {year} {holder}", "Copyright {year} by {holder}.")),
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "To the extent possible under law, the author has waived all copyright and related rights to this work: CC0",
    "This is free and unencumbered software released into the public domain.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "You may copy, change and share this work for any purpose, provided that you name the author.",
    "Use of this software is governed by the licence agreement that comes with it.",
    "The source code is licensed under a licence of our own.",
    "SPDX-License-Identifier: Zlib",
)
#: Everyday sentences about licences that give no rights to a work, with the kinds they speak of.
EVERYDAY = (
    "{who} {kind} licence expired in May", "they applied for a {kind} license last year",
    "without a valid {kind} licence you must pay a fine", "the council refused to renew the {kind} licence",
    "she lost her {kind} license after the accident", "a licensed {kind} instructor works in the town",
)
KINDS = ("driving", "pub", "fishing", "hunting", "television", "marriage", "pilot", "taxi", "gun", "trading", "banking",
         "medical")
EVERYDAY_MORE = (
    "the number on the license plate was hard to read", "the writer took some poetic licence with the facts",
    "he is licensed to practise medicine in two countries", "the court heard a dispute about copyright law",
    "the new tax would redistribute wealth between regions", "premises licensed to sell alcohol close at eleven",
)
ORDINARY = "ordinary"
UNKNOWN = "unknown"
CLASSES = (ORDINARY, *NOTICES, UNKNOWN)

#: Words that speak of licensing; they keep a paragraph out of the sample of ordinary text.
#: The first letters are looked at first, which passes most places of a text over quickly.
CUES = r"(?i)(?=[lcsrh])(?:licen[sc]e|copyright|creative commons|cc by|cc0|spdx|redistribut|hereby granted)"


@dataclass(frozen=True)
class LicenseModel:
    classifier: LogisticRegressionModel
    certainty: float
    cue_certainty: float


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                                      lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b))))


def _windows(text: str) -> Column:
    """``words`` and word ``pairs`` of the windows that cover ``text``: twelve words from every sixth on.

    Words and pairs are made once for the text, and each window is a slice of them.
    """
    some = F.filter(F.array(_words(F.lower(text))), lambda words: F.size(words) > 0)
    line = F.transform(some, lambda words: F.struct(words.alias("words"), _pairs(words).alias("pairs")))
    return F.flatten(F.transform(line, lambda found: F.transform(
        F.sequence(F.lit(1), F.size(found["words"]), F.lit(6)),
        lambda first: F.struct(F.slice(found["words"], first, F.lit(12)).alias("words"),
                               F.slice(found["pairs"], first, F.lit(11)).alias("pairs")))))


def _features(rows: DataFrame) -> DataFrame:
    """Add the hashed ``features`` of columns ``words`` and ``pairs``."""
    rows = rows.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True).transform(rows).drop("terms")


def paragraphs(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``pos`` and ``paragraph``, besides ``columns``: the lines of each text that hold a word."""
    return (docs.select("doc_id", *columns, F.posexplode(F.split("text", "\n")).alias("pos", "paragraph"))
            .where(F.rlike("paragraph", F.lit("[A-Za-z]"))))


def sample_ordinary(docs: DataFrame, sample_rows: int) -> DataFrame:
    """``paragraph`` and hash ``h`` of at most ``sample_rows`` different paragraphs without a cue.

    Those with the smallest hashes are taken, however many copies each has.
    """
    lines = paragraphs(docs).select("paragraph", F.xxhash64("paragraph").alias("h"))
    # Only hashes are shuffled to tell paragraphs apart, not the corpus, and they also find the chosen ones again.
    chosen = lines.where(~F.rlike("paragraph", F.lit(CUES))).select("h").distinct().orderBy("h").limit(sample_rows)
    return (lines.join(F.broadcast(chosen), "h").groupBy("h")
            .agg(F.min(F.substring("paragraph", 1, 2000)).alias("paragraph")).orderBy("h"))


def _examples(docs: DataFrame) -> DataFrame:
    """Notices and everyday sentences: ``label``, ``notice`` and ``h``, 0 for those held out."""
    everyday = [(0 if i % 4 == 3 else 1, text.format(who=who, kind=kind)) for text in EVERYDAY
                for i, (kind, who) in enumerate(zip(KINDS, ["her", "his", "my"] * 4))]
    notices = [(float(CLASSES.index(family)), text, 1)
               for family, texts in {**NOTICES, UNKNOWN: OTHER_NOTICES, ORDINARY: EVERYDAY_MORE}.items() for text in texts]
    return docs.sparkSession.createDataFrame([*notices, *((0.0, text, h) for h, text in everyday)],
                                             "label double, notice string, h long")


def fit_license_model(docs: DataFrame, sample_rows: int = 4000, false_share: float = 0.0005) -> LicenseModel:
    """Train on the notices and on at most ``sample_rows`` different ordinary paragraphs of ``docs``.

    The sample holds the paragraphs with the smallest hashes, so it is the same in
    every run.  A quarter of it is held out; ``certainty`` is the probability that only
    ``false_share`` of the windows in it reach for being no ordinary text, at least one half.
    ``cue_certainty``, for windows with a word of :data:`CUES`, is twice what held-out everyday
    sentences reach, but 0.2 to 0.5.
    """
    # Written down, so that training does not read the corpus again.
    ordinary = written(sample_ordinary(docs, sample_rows).withColumn("label", F.lit(0.0)),
                       f"{new_work_dir(docs.sparkSession, 'licenses')}/ordinary")
    ordinary = ordinary.select("label", "h", F.inline(_windows("paragraph")))
    notices = _examples(docs)
    # Fragments of at least five words teach the parts of a notice as well as the whole.
    fragments = (notices.withColumn("parts", F.split("notice", " "))
                 .select("label", "h", F.explode(F.expr(
                     "flatten(array(array(notice), transform(sequence(1, greatest(1, size(parts) - 7), 2), "
                     "i -> array_join(slice(parts, i, 12), ' '))))")).alias("paragraph"))
                 .select("label", "h", _words(F.lower("paragraph")).alias("words")))
    # The first words of a notice between ordinary ones, as windows cut them out of long lines.
    around = (ordinary.where(F.pmod("h", F.lit(4)) == 1).groupBy("h").agg(F.min("words").alias("around"))
              .select("around", F.pmod("h", F.lit(128)).alias("bucket")))
    inside = (notices.where("h = 1").withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(125), F.lit(4))))
              .where(F.pmod(F.xxhash64("notice", "bucket"), F.lit(4)) == 0).join(F.broadcast(around), "bucket")
              .select("label", "h", F.concat(F.slice("around", 1, 3), F.slice(_words(F.lower("notice")), 1, 6),
                                             F.slice("around", 4, 3)).alias("words")))
    taught = fragments.unionByName(inside)
    rows = _features(ordinary.unionByName(taught.withColumn("pairs", _pairs(F.col("words")))))
    held_out = (F.col("label") == 0) & (F.pmod("h", F.lit(4)) == 0)
    weighted = rows.where(~held_out).withColumn("weight", F.when(F.col("h") == 1, 10.0).otherwise(1.0))
    classifier = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=50, standardization=False,
                                    weightCol="weight").fit(weighted.coalesce(2))
    # Only probabilities are used, so no other column is worked out for every window.
    classifier.setRawPredictionCol("").setPredictionCol("")
    special = 1 - vector_to_array("probability")[0]
    reached = (classifier.transform(rows.where(held_out))
               .agg(F.percentile(F.when(F.col("h") != 0, special), 1 - false_share).alias("plain"),
                    F.max(F.when(F.col("h") == 0, special)).alias("everyday")).first())
    return LicenseModel(classifier, max(0.5, reached.plain or 0.0), min(0.5, max(0.2, 2 * reached.everyday)))


def _has_cue(words: Column) -> Column:
    return F.rlike(F.array_join(words, " "), F.lit(CUES))


def find_licenses(docs: DataFrame, model: LicenseModel, min_similarity: float = 0.5) -> DataFrame:
    """Licence notices in whole texts: ``doc_id``, ``pos``, ``family``, ``probability``, ``similarity``.

    ``pos`` is the line; a line gives one row for each family found in it, with the
    figures of its most probable window.  ``similarity`` is the largest share of word
    pairs that the window and a notice of its family have in common, of the shorter of
    the two.  Words that are surely no ordinary text but of no certain family have family
    ``unknown``, unless a certain notice overlaps their window.  Null and empty texts
    give no rows; repeated rows give repeated rows; an empty table gives none.
    """
    lines = paragraphs(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "row")
    windows = (lines.select("row", "doc_id", "pos", F.posexplode(_windows("paragraph")).alias("window", "found"))
               .select("row", "doc_id", "pos", "window", "found.*"))
    scored = model.classifier.transform(_features(windows)).withColumn("p", vector_to_array("probability"))
    # Every window is classified; only those that may pass one of the bounds below are compared with notices.
    scored = scored.where(1 - F.col("p")[0] >= min(model.certainty, model.cue_certainty) - 1e-9)
    best = F.array_max(F.slice("p", 2, len(NOTICES)))
    scored = scored.withColumn("best", best).withColumn(
        "predicted", F.element_at(F.array(*map(F.lit, CLASSES[1:])),
                                  F.array_position(F.slice("p", 2, len(NOTICES)), F.col("best")).cast("int")))
    notices = docs.sparkSession.createDataFrame(
        [(family, text) for family, texts in NOTICES.items() for text in texts], "predicted string, notice string")
    notices = (notices.withColumn("words", _words(F.lower("notice"))).withColumn("pairs", _pairs(F.col("words")))
               .groupBy("predicted").agg(F.collect_list("pairs").alias("notices")))
    common = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect("pairs", n)) / F.greatest(
        F.lit(1), F.least(F.size(F.array_distinct("pairs")), F.size(F.array_distinct(n))))))
    certain = (F.col("best") >= model.certainty) & (F.col("similarity") >= min_similarity)
    special = 1 - F.col("p")[0] >= F.when(_has_cue(F.col("words")), model.cue_certainty).otherwise(model.certainty)
    judged = (scored.join(F.broadcast(notices), "predicted").withColumn("similarity", common)
              .withColumn("certain", certain).where(F.col("certain") | special)
              .select("row", "doc_id", "pos", "window", "certain", "best", "similarity",
                      F.when(F.col("certain"), F.col("predicted")).otherwise(UNKNOWN).alias("family")))
    # A notice cut by a window's edge may look like a relative (CC-BY-SA like CC-BY): the surest window decides.
    line = ["row", "doc_id", "pos"]
    relatives, all_families = (Window.partitionBy(*line, *more).orderBy("window").rangeBetween(-1, 1)
                               for more in ([F.regexp_extract("family", "^(?:[LA](?=GPL))?([^-]+)", 1)], []))
    return (judged.withColumn("surest", F.max("best").over(relatives))
            .withColumn("beside", F.max("certain").over(all_families))
            .where(F.when(F.col("certain"), F.col("best") == F.col("surest")).otherwise(~F.col("beside")))
            .groupBy(*line, "family").agg(F.max(F.struct("best", "similarity")).alias("top"))
            .select("doc_id", "pos", "family", F.col("top.best").alias("probability"), "top.similarity"))
