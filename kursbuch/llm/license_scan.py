"""License scans by diagonal voting.

The texts' word k-grams are joined to those of license notices. A match of text
place p and notice place q votes for the diagonal p - q: a quoted notice gives
many votes on one diagonal, and on its neighbours where words were added or
left out. Neighbouring diagonals are merged into spans, and a span counts if it
holds enough of the notice. Notices can share most of their words, so where spans
overlap, only the one that holds most of its notice counts, or several that hold
equal shares. Short phrases count wherever all their words stand in a row.

Null and empty texts have no license. Repeated rows are scanned each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbuch.llm.word_scan import find_sequences, normalised_words
from kursbuch.storage import materialize

GRAM = 3

# Phrases that name a license, with the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening passages of common license notices, with the label of each.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                "in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
             "MPL was not distributed with this file, You can obtain one at",
}

# Creative Commons notices differ by these words and by the version.
COMMONS = {"cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
           "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
           "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
COMMONS_NOTICES = [(label, f"This work is licensed under a Creative Commons {terms} {version} License")
                   for label, terms in COMMONS.items() for version in ("4.0 International", "3.0 Unported")]


def template_grams(notices: DataFrame, phrases: DataFrame, size: int = GRAM) -> DataFrame:
    """The distinct sequences to look for, each with the places (notice, at, grams) it has in notices and phrases.

    Both tables have the columns label and text. A phrase is one sequence with ``grams`` 0. Where a third of a notice or
    more also stands in those of other labels, the rest sets it apart: ``needed`` counts these grams and ``apart`` marks them.
    """
    words = notices.select(F.xxhash64("label", "text").alias("notice"), "label", normalised_words("text").alias("words")).where(
        F.size("words") >= size)
    grams = words.select(
        "notice", "label", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - size + 1),
                                                    lambda i: F.slice("words", i, size))).alias("template_at", "sequence"),
        (F.size("words") - size + 1).alias("grams"))
    labels = grams.groupBy("sequence").agg((F.count_distinct("label") == 1).alias("apart"))
    own = F.count_if("apart").over(Window.partitionBy("notice"))
    grams = (grams.join(labels, "sequence").withColumn("needed", F.when(3 * own <= 2 * F.col("grams"), own).otherwise(0))
             .withColumn("apart", F.col("apart") & (F.col("needed") > 0)))
    whole = phrases.select(F.lit(0).cast("long").alias("notice"), "label", F.lit(0).alias("template_at"),
                           normalised_words("text").alias("sequence"), F.lit(0).alias("grams"), F.lit(0).cast("long").alias("needed"),
                           F.lit(False).alias("apart")).where(F.size("sequence") > 0)
    return grams.select(whole.columns).unionByName(whole)


def labelled_texts(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """A small table with the columns label and text."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def notice_spans(matches: DataFrame, slack: int = 6, min_share: float = 0.6) -> DataFrame:
    """Verified notices: row, label, start, end (words) and the share of the notice's grams in the span.

    A span without one of the grams that set its notice apart quotes another notice, perhaps an unknown one.
    """
    notice = ["row", "notice", "label", "grams", "needed"]
    votes = (matches.where("grams > 0").groupBy(*notice, (F.col("at") - F.col("template_at")).alias("diagonal"))
             .agg(F.collect_set("template_at").alias("found"), F.collect_set(F.when(F.col("apart"), F.col("template_at"))).alias("apart"),
                  F.min("at").alias("start"), F.max("at").alias("end")))
    of_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(of_notice) > slack, F.lit(True))
    distinct = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    return (votes.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(of_notice))
            .groupBy(*notice, "span")
            .agg(distinct("found").alias("found"), distinct("apart").alias("apart"), F.min("start").alias("start"),
                 (F.max("end") + GRAM).alias("end"))
            .withColumn("share", F.col("found") / F.col("grams"))
            .where((F.col("share") >= min_share) & (F.col("apart") >= F.col("needed"))
                   & (F.col("end") - F.col("start") <= 2 * (F.col("grams") + GRAM)))
            .select("row", "label", "start", "end", "share"))


def best_spans(spans: DataFrame) -> DataFrame:
    """Per row, the labels (``more``) and the best share of the spans that no better span overlaps."""
    beaten = lambda s, every: F.exists(every, lambda o: (o["share"] > s["share"]) & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return (spans.groupBy("row").agg(F.collect_list(F.struct("label", "share", "start", "end")).alias("spans"), F.max("share").alias("share"))
            .select("row", F.filter("spans", lambda s: ~beaten(s, F.col("spans")))["label"].alias("more"), "share"))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, phrases: DataFrame | None = None) -> DataFrame:
    """One row per document: places of license phrases, labels found and a score from 0 to 1.

    The score is 1 where a phrase stands, else the best share of a notice.
    """
    spark = docs.sparkSession
    notices = notices or labelled_texts(spark, [*NOTICES.items(), *COMMONS_NOTICES])
    phrases = phrases or labelled_texts(spark, [(label, text) for text, label in PHRASES.items()])
    matches = find_sequences(docs, normalised_words("text"), template_grams(notices, phrases), GRAM)
    phrase = F.col("grams") == 0
    texts = materialize(matches.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("at"))).cast("long").alias("last_word"),
        F.collect_set(F.when(phrase, F.col("label"))).alias("base"),
        F.collect_list(F.when(F.col("grams") > 0, F.struct("notice", "label", "grams", "needed", "apart", "template_at", "at"))).alias("votes")),
        "license_matches")
    voted = texts.where(F.size("votes") > 0).select("row", F.inline("votes"))
    spans = best_spans(notice_spans(voted))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return texts.join(spans, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed("base").alias("base_labels"),
        listed(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
