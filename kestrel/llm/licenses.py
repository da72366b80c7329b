"""Finds licence notices in texts by comparing passages with known wordings.

A passage is any run of words, wherever it begins and ends in a line, a
comment or a paragraph. It matches a template if the Dice coefficient of their
word pairs is high enough. The best passages begin and end with a pair of the
template, so only the places of such pairs are looked at: where enough of them
lie close together, every run from one to another is scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table

MIN_DICE = 0.8

# Licence notices as projects print them: one-line statements and file headers.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# A passage with these words, or right after them, says that the licence does not hold.
DENIAL = r"(?i)(\bnot|\bnever|n['’]t|\bno longer)\s+(yet\s+|currently\s+|being\s+|be\s+)?(licensed|released|under)\b"


def word_pairs(text: Column) -> Column:
    """The pairs of neighbouring words, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession, templates: dict[str, list[str]], min_dice: float) -> DataFrame:
    """One row per word pair of each template.

    ``template_size`` is the number of its different pairs, ``least`` how many
    of them a match has at least, and ``reach`` how many pairs it has at most.
    """
    rows = [(name, number, text) for name, texts in templates.items() for number, text in enumerate(texts)]
    # Dice is at most 2 * smaller / (smaller + larger), which bounds the ratio of the sizes.
    ratio = min_dice / (2 - min_dice)
    pairs = (spark.createDataFrame(rows, "license string, wording int, template string")
             .select("license", "wording", word_pairs(F.col("template")).alias("all_pairs"))
             .withColumn("pairs", F.array_distinct("all_pairs")).withColumn("template_size", F.size("pairs")))
    return pairs.select("license", "wording", "template_size", F.ceil(ratio * F.col("template_size") - 1e-9).cast("int").alias("least"),
                        F.floor(F.size("all_pairs") / ratio + 1e-9).cast("int").alias("reach"), F.explode("pairs").alias("pair"))


def matching_runs(places: DataFrame, min_dice: float) -> DataFrame:
    """The runs of word pairs that match a template, at most one for each place where one can begin.

    ``places`` has a row for each place ``at`` where a text has a ``pair`` of a template.
    """
    listed = (places.groupBy("text_key", "license", "wording", "template_size", "least", "reach")
              .agg(F.sort_array(F.collect_set(F.struct("at", "pair"))).alias("places")).where("size(places) >= least"))
    # A run that begins at place k holds the ``least`` places from there on, so they lie within its reach.
    begins = listed.withColumn("k", F.explode(F.expr(
        "filter(sequence(1, size(places) - least + 1), k -> places[k + least - 2].at - places[k - 1].at < reach)")))
    near = begins.select("text_key", "license", "template_size",
                         F.expr("filter(slice(places, k, reach), p -> p.at - places[k - 1].at < reach)").alias("near"))
    # Pairs of the template count once, others each time.
    runs = near.withColumn("run", F.explode(F.expr("""transform(near, (p, i) -> named_struct(
        'both', size(array_distinct(slice(near.pair, 1, i + 1))), 'others', p.at - near[0].at - i, 'last', p.at))""")))
    score = 2 * F.col("run.both") / (F.col("template_size") + F.col("run.both") + F.col("run.others"))
    return (runs.select("text_key", "license", F.col("near")[0]["at"].alias("first"), F.col("run.last").alias("last"), score.alias("score"))
            .where(F.col("score") >= min_dice).groupBy("text_key", "license", "first")
            .agg(F.max(F.struct("score", "last")).alias("best")).select("text_key", "license", "first", "best.*"))


def separate_runs(runs: DataFrame) -> DataFrame:
    """The best of ``runs`` that do not overlap: a passage may resemble several licences, and the closest wording names it."""
    in_text = Window.partitionBy("text_key").orderBy("first", "last")
    before = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    islands = (runs.withColumn("opens", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0))))
    ranked = islands.groupBy("text_key", "island").agg(F.sort_array(F.collect_list(F.struct(
        "score", (F.col("last") - F.col("first")).alias("length"), "license", "first", "last")), asc=False).alias("ranked"))
    chosen = F.expr("""aggregate(ranked, slice(ranked, 1, 1), (chosen, r) ->
        if(exists(chosen, c -> c.first <= r.last AND r.first <= c.last), chosen, array_append(chosen, r)))""")
    return ranked.select("text_key", F.inline(chosen))


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """The licences named in each text of ``docs`` (``doc_id``, ``text``).

    Returns one row per document and licence: the best score, the number of
    passages that match, and the wording of the best one. Related licences
    have nearly the same notices; the closest wording names the licence. Notices
    that are denied ("is not licensed under") do not count. Null and empty
    texts, and texts without a notice, give no row. Rows that share a
    ``doc_id`` count as one document. Other columns are ignored.

    The templates are a fixed list, so their word pairs are broadcast. Of the
    texts, only the places of these pairs leave their task; the wording is cut
    out of the texts with a notice at the end.
    """
    known = F.broadcast(template_pairs(docs.sparkSession, templates, min_dice))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("text_key"))
    places = texts.select("text_key", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair")).join(known, "pair")
    found = stored(separate_runs(matching_runs(places, min_dice)).groupBy("text_key")
                   .agg(F.collect_list(F.struct("license", "score", "first", "last")).alias("runs")), "license_runs")
    # Each part is a word with what follows it, so parts and words have the same numbers.
    parts = F.split(F.regexp_replace("text", r"^[^\p{L}\p{N}]+", ""), r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])")
    named = (texts.join(found, "text_key").select("doc_id", parts.alias("parts"), "runs")
             .select("doc_id", F.expr("""inline(transform(runs, r -> named_struct('license', r.license, 'score', r.score,
                 'before', array_join(slice(parts, greatest(r.first - 1, 1), least(r.first, 2)), ''),
                 'passage', trim(array_join(slice(parts, r.first + 1, r.last - r.first + 2), '')))))"""))
             .where(~F.concat("before", "passage").rlike(DENIAL)))
    return (named.groupBy("doc_id", "license")
            .agg(F.max("score").alias("score"), F.count("*").alias("n_passages"),
                 F.max_by("passage", F.struct("score", "passage")).alias("passage")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named in every document."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
