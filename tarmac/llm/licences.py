"""Find licence notices in texts by Dice similarity to known notices over pairs of words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 0.8

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met:")
BSD_2 = (BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
         "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
         "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
         "the distribution.")
BSD_3 = (BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
         "or promote products derived from this software without specific prior written permission.")
GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
       "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
       "any later version.")

# The Creative Commons licences: short terms, and their names in versions 4.0 and 3.0.
CREATIVE_COMMONS = [
    ("BY", "Attribution", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    ("BY-NC", "Attribution-NonCommercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
]
# Words that make another licence of a similar notice.
TELLING = "affero lesser sharealike noderivatives noderivs noncommercial sa nd nc".split()

# Public licence notices: identifier and text. A licence may have several.
NOTICES = [
    *((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}.")
      for terms, *_ in CREATIVE_COMMONS for version in ("4.0", "3.0")),
    *((f"CC-{terms}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for terms, name, _ in CREATIVE_COMMONS),
    *((f"CC-{terms}-3.0", f"This work is licensed under a Creative Commons {name} 3.0 Unported License.")
      for terms, _, name in CREATIVE_COMMONS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
    ("BSD", BSD),  # the start that its versions share
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_3),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-1.0", GNU.format("program", "", "1")),
    ("GPL-2.0", GNU.format("program", "", "2")),
    ("GPL-3.0", GNU.format("program", "", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def normalised(text: Column) -> Column:
    """Lower-case words and numbers between single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    others = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, others), F.slice(words, 2, others),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def split_words(text: Column) -> Column:
    """The words of a normalised text."""
    return F.split(F.trim(F.translate(text, "\n", " ")), " +")


def same_licence(found: Column, notice: Column) -> Column:
    """Whether two similar texts, as single-spaced words, agree in the words and numbers that tell licences apart.

    They must have the same TELLING words. A number after a word, such as a version, must be the same where
    the other text has a number after that word too; a last zero does not count.
    """
    telling = lambda text: F.array_sort(F.array_distinct(F.regexp_extract_all(
        text, F.lit(rf"(?<![^ ])({'|'.join(TELLING)})(?![^ ])"), 1)))
    numbers = lambda text: F.regexp_extract_all(text, F.lit(r"(?<![^ ])([^ 0-9]+ [0-9](?: [1-9])?)(?![^ ])"), 1)
    word = lambda number: F.split_part(number, F.lit(" "), F.lit(1))
    other = F.exists(F.array_except(numbers(notice), numbers(found)), lambda known: F.exists(
        numbers(found), lambda number: word(number) == word(known)))
    return (telling(found) == telling(notice)) & ~other


def rare_pairs(known: list[str], least: float) -> list[str]:
    """Pairs of a notice of which every text of that similarity has one: the longest, as long words are rare."""
    # 2 shared / (known + found) >= least and found >= shared bound the pairs that a text can lack.
    shared = math.ceil(len(known) * least / (2 - least) - 1e-9)
    return sorted(known, key=lambda pair: (-len(pair), pair))[: len(known) - shared + 1]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 least: float = LEAST) -> DataFrame:
    """Every licence notice in ``docs``, on lines of its own or within other text.

    ``docs`` has ``doc_id`` and ``text``. Texts are compared without case, punctuation and spacing; a
    notice is found where the Dice coefficient of its word pairs with those of a part of the text is at least
    ``least``. Parts are lines, lines up to an empty one, and as many words as the notice has, placed so that a
    pair of words stands where the notice has it. Only texts with a rare pair of some notice are compared.

    Returns ``doc_id``, ``licence`` and ``similarity``: for each document and licence found the
    best-matching part's coefficient; a part counts only for the licence that shares most pairs with it (of
    several the most similar, then the first by name). A part whose words or version make another licence of
    the notice does not count for it. Null and empty texts have none. Rows that repeat a doc_id
    count as one document.
    """
    spark = docs.sparkSession
    words = split_words(normalised(F.col("notice")))
    known = [r for r in spark.createDataFrame(notices, "licence string, notice string")
             .select("licence", words.alias("words"), word_pairs(words).alias("known")).collect() if r["known"]]
    rare = sorted({pair for r in known for pair in rare_pairs(r["known"], least)})
    longest = max((len(r["words"]) for r in known), default=1)
    # How to compare: parts with so many pairs as a whole, words around a rare pair from where the notice starts.
    ways = []
    for r in known:
        size = len(r["known"])
        low, high = math.ceil(size * least / (2 - least) - 1e-9), math.floor(size * (2 - least) / least + 1e-9)
        notice = " ".join(r["words"])
        ways += [(str(n), 1, None, r["licence"], notice, r["known"]) for n in range(low, high + 1)]
        pairs = [" ".join(pair) for pair in zip(r["words"], r["words"][1:])]
        ways += [(pair, longest - i, len(r["words"]), r["licence"], notice, r["known"])
                 for i, pair in enumerate(pairs) if pair in rare]
    largest = max((int(key) for key, _, length, *_ in ways if length is None), default=0)
    table = spark.createDataFrame(ways, "key string, start int, length int, licence string, notice string, "
                                        "known array<string>")

    has_rare = "(?<![^ \n])(?:" + "|".join(pair.replace(" ", "[ \n]+") for pair in rare) + ")(?![^ \n])"
    text = F.col("normal")
    lines = F.concat(F.split(text, "\n"), F.filter(F.split(text, "\n *\n"), lambda p: F.contains(p, F.lit("\n"))))
    whole = F.transform(F.filter(F.array_distinct(lines), lambda line: line.rlike(has_rare)), split_words)
    whole = F.transform(F.filter(whole, lambda part: F.size(part) <= 2 * largest + 1), lambda part: F.struct(
        F.size(word_pairs(part)).cast("string").alias("key"), part.alias("part")))
    # Empty words before and after the text, so that every pair has as many words around it.
    margin = F.array_repeat(F.lit(""), longest)
    pair_at = lambda i: F.concat_ws(" ", F.get("words", i - 1), F.get("words", i))
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1))), lambda i: pair_at(i).isin(rare))
    around = F.transform(places, lambda i: F.struct(
        pair_at(i).alias("key"), F.slice("padded", i + 1, 2 * longest).alias("part")))
    parts = (docs.select("doc_id", normalised(F.col("text")).alias("normal")).filter(text.rlike(has_rare))
             .withColumn("words", split_words(text)).withColumn("padded", F.concat(margin, "words", margin))
             .select("doc_id", F.inline(F.concat(whole, around))))
    here = F.slice("part", F.col("start"), F.coalesce("length", F.size("part")))
    found = parts.join(F.broadcast(table), "key").withColumn("found", word_pairs(here))
    shared = F.size(F.array_intersect("found", "known"))
    best = (found.withColumn("shared", shared)
            .withColumn("similarity", 2 * F.col("shared") / (F.size("found") + F.size("known")))
            .filter(F.col("similarity") >= least).filter(same_licence(F.concat_ws(" ", here), F.col("notice")))
            .groupBy("doc_id", "key", "part")
            .agg(F.min(F.struct((-F.col("shared")).alias("fewer"), (-F.col("similarity")).alias("less"), "licence"))
                 .alias("best")))
    return best.groupBy("doc_id", F.col("best.licence").alias("licence")).agg(
        F.max(-F.col("best.less")).alias("similarity"))
