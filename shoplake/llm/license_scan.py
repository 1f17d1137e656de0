"""Licence notices in documents.

A paragraph (a line, joined with those it is wrapped onto) is classified by a
multinomial logistic regression over its words and word pairs: one class per
licence family, one for licences outside these families, and one for
paragraphs that are no notice. It learns from the families' notices and file
headers, whole and in part, from sentences that merely use their words, and
from all paragraphs of the corpus without a legal word. A paragraph counts as a
notice above a probability that held-out ordinary paragraphs do not reach. Its family is
confirmed if it holds most of one of the family's notices; other notices are
reported as ``unknown``.

What counts of a paragraph are the words and word pairs that these texts know.
Paragraphs that are alike in them are learned from as one, by their number, so
that fitting passes over far less than the corpus. All steps are DataFrame
operations on the JVM; every paragraph is taken apart once, and scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
NOTICES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "Licensed under the AGPL-3.0.", "Distributed under the GNU AGPL v3.",
             GNU_HEADER.format("Affero General Public License")],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "Released under the Apache 2.0 license.", "Released under Apache-2.0.",
               "you may not use this file except in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD 3-Clause License.", "Licensed under the BSD license.", "Released under BSD-3-Clause.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "This work is dedicated to the public domain."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL-2.0.",
            "Distributed under the GNU GPL v3.", "Released under GPL-3.0.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            GNU_HEADER.format("General Public License")],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 3.",
             "Licensed under the LGPL-2.1.", "Distributed under the GNU LGPL v3.",
             GNU_HEADER.format("Lesser General Public License")],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies of the Software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
            "Licensed under the MPL-2.0.", "Released under MPL-2.0."],
    "proprietary": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved.",
                    "Copyright 2020 the authors.", "© 2020 Example Inc.", "Copyright (c) 2020 by the company",
                    "No part of this publication may be reproduced without written permission of the publisher."],
}
UNLISTED = """
Available under the EPL-2.0.|Released under the Eclipse Public License.|Published under the ISC terms.|Licensed under the ISC license.
This is free and unencumbered software released into the Unlicense.|Licensed under the Artistic License 2.0.
Distributed under the Boost Software License, Version 1.0.|Licensed under the EUPL, version 1.2.|Released under the zlib license.
Available under the terms of the SIL Open Font License.|Licensed under the Open Database License.|Published under the WTFPL.
This file is provided under the terms of the PostgreSQL License.|You may use this work under the terms of the Example Licence.
""".strip().replace("\n", "|").split("|")
OTHER, UNKNOWN = "none", "unknown"
CLASSES = [OTHER, UNKNOWN, *sorted(NOTICES)]
ORDINARY = """
Everybody has rights, and all of them matter.|She reserved a table and wrote down the address.
He lost his driving license last year.|The license plate was hard to read.|The club was granted a license to sell food.
A lecture on copyright law and the general public.|The court ruled on human rights and public order.
They released a new version of the song.|The apache helicopter landed at the base.|He studies at MIT in the source lab.
The mozilla office is closed to the public.|Permission to enter is hereby refused to any person.
The work is under way and free of charge.|Use the source and modify the forms as you like.
The commons are open to all, with or without a guide.|The library has reserved a copy for you.
""".strip().replace("\n", "|").split("|")
# Names of licences and words of law. Paragraphs of the corpus with one of them don't serve as ordinary text.
LEGAL = (r"(?i)©|\(c\)|licen[sc]|copyright|all rights|redistribut|public domain|permission"
         r"|\b(?:[al]?gpl|gnu|apache|bsd|[me]pl|eupl|isc|zlib|wtfpl|mozilla|cc0|cc[ -]by|creative commons)\b|(?-i:\bMIT\b)")
# A line break inside a sentence, with the comment sign that may start the next line.
WRAP = r"\r?\n(?<=[^.!?:\s][ \t]{0,4}\r?\n)[ \t]*(?:[*#/]+[ \t]+)?(?=[a-z(])"
ORDINARY_WEIGHT = 4000  # what all ordinary paragraphs of a corpus weigh at most, a known text being 1
HELD_NOTICE = 0.7
ORDINARY_BELOW = 0.999  # the share of held-out ordinary paragraphs below the bar


def grams(text: str | Column) -> Column:
    """The words and word pairs of a text; a copyright sign is the word, and all years are one word."""
    text = F.lower(F.col(text) if isinstance(text, str) else text)
    text = F.regexp_replace(F.regexp_replace(text, r"©|\(c\)", " copyright "), r"(?:19|20)(?<!\w..)\d\d\b", "year")
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.flatten(F.transform(F.array(words), lambda w: F.concat(
        w, F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.concat(F.get(w, i), F.lit(" "), x)))))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, paragraph, text)``: lines, a wrapped one with those that it goes on in."""
    lines = F.split(F.regexp_replace(text, WRAP, " "), r"\r?\n")
    return docs.select(F.col(key).alias("key"), F.posexplode(lines).alias("paragraph", "text"))


def forms(notice: str) -> list[str]:
    """A notice as it occurs: whole, among other words and, if enough is left to know it by, without its ends."""
    whole = [notice, notice, f"{notice} The rest of the page follows."]
    return whole + [notice.rsplit(" ", 1)[0], notice.split(" ", 1)[1]] * (notice.count(" ") > 3)


def notices(spark: SparkSession) -> DataFrame:
    """``(family, grams)`` of every known notice."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").select(
        "family", F.array_distinct(grams("text")).alias("notice"))


def known_texts(spark: SparkSession) -> DataFrame:
    """``(label, grams)`` of the notices in all their forms and of sentences that are none."""
    known = [(float(CLASSES.index(f)), form) for f, texts in {**NOTICES, UNKNOWN: UNLISTED}.items()
             for t in texts for form in forms(t)]
    known += [(0.0, t) for t in ORDINARY for _ in range(3)]
    return spark.createDataFrame(known, "label double, text string").select("label", grams("text").alias("grams"))


def vectorizer(known: DataFrame) -> CountVectorizerModel:
    """Marks which words and word pairs of the known texts a text has."""
    terms = sorted(r.term for r in known.select(F.explode("grams").alias("term")).distinct().collect())
    return CountVectorizerModel.from_vocabulary(terms, inputCol="grams", outputCol="features", binary=True)


def notice_chance() -> Column:
    return 1 - vector_to_array("probability")[0]


def train(known: DataFrame, scanned: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability above which a paragraph counts as a notice.

    ``known`` has ``(label, features)`` of the known texts, ``scanned`` has
    ``(features, legal, held_out)`` of every paragraph. All paragraphs without
    legal words are ordinary text. Every fourth different one is held out and
    sets the bar; an empty table lends none and leaves the bar at one half.
    """
    plain = scanned.where(~F.col("legal")).groupBy("held_out", "features").agg(F.count("*").alias("paragraphs")).cache()
    try:
        learned = plain.where(~F.col("held_out"))
        total = learned.agg(F.sum("paragraphs")).first()[0] or 0
        weight = F.col("paragraphs") * min(1.0, ORDINARY_WEIGHT / max(1, total))
        rows = (known.select("label", "features", F.lit(1.0).alias("weight"))
                .unionByName(learned.select(F.lit(0.0).alias("label"), "features", weight.alias("weight"))))
        model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, weightCol="weight").fit(rows)
        # in steps of 1/10000, so that few different values are kept
        chance = F.ceil(notice_chance() * 10_000) / 10_000
        bar = model.transform(plain.where("held_out")).agg(F.percentile(chance, ORDINARY_BELOW, F.col("paragraphs"))).first()[0]
    finally:
        plain.unpersist()
    return model, max(0.5, bar or 0.0)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, paragraph, license, probability, similarity, text)`` of every licence notice.

    ``paragraph`` counts paragraphs from 0, ``probability`` is that of being a
    notice and ``similarity`` the share of its family's closest notice that the
    paragraph holds (null for licences outside the families). Null and empty
    texts have no notice; repeated rows are found alike; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    known = known_texts(spark)
    marks = vectorizer(known)
    scanned = stored(marks.transform(paragraphs(docs, key, text).where(F.length("text") > 0).withColumn("grams", grams("text")))
                     .select("key", "paragraph", "text", "features", F.col("text").rlike(LEGAL).alias("legal"),
                             (F.xxhash64("text") % 4 == 0).alias("held_out")), "paragraphs")
    model, bar = train(marks.transform(known), scanned)
    scores = vector_to_array("probability")
    likeliest = F.array_position(scores, F.array_max(F.slice(scores, 2, len(CLASSES)))).cast("int")
    scored = (model.transform(scanned).withColumn("chance", notice_chance()).where(F.col("chance") > bar)
              .withColumn("grams", grams("text"))
              .withColumn("family", F.element_at(F.array(*map(F.lit, CLASSES)), likeliest)))
    match = F.transform(F.filter("notices", lambda n: n.family == F.col("family")),
                        lambda n: F.size(F.array_intersect(F.col("grams"), n.notice)) / F.size(n.notice))
    all_notices = notices(spark).agg(F.collect_list(F.struct("family", "notice")).alias("notices"))
    return (scored.crossJoin(F.broadcast(all_notices)).withColumn("similarity", F.array_max(match))
            .select(F.col("key").alias(key), "paragraph",
                    F.when(F.col("similarity") >= HELD_NOTICE, F.col("family")).otherwise(UNKNOWN).alias("license"),
                    F.col("chance").alias("probability"), "similarity", "text"))
