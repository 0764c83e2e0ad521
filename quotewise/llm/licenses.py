"""Find license phrases and notices in documents by diagonal voting.

Every run of two or three words that a document shares with a template votes
for the diagonal "place in the document minus place in the template". A phrase
or notice stands where all its runs vote on one diagonal. A notice may also have
words added or left out, which moves the rest to a neighbouring diagonal:
incomplete diagonals close to each other are merged, and the notice stands where
they cover enough of it within a span not much longer than itself. Where copies
in a row make the span longer, each diagonal is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.matching import matching_shingles
from quotewise.session import materialise

#: Phrases that name a license, each found word by word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices of common licenses, found even if a few words differ.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in"
    " compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "CC BY-NC": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "All rights reserved": "all-rights-reserved",
}

#: Diagonals this close belong to one notice: so many words added or left out.
MAX_SHIFT = 4


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each run of words of each template and its place there."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for name, label in templates.items():
            hashes = words.split_words([name.encode()]).hashes
            size = min(2 if exact else 3, len(hashes))
            runs = words.signed(words.shingles(hashes, size)).tolist()
            rows += [(name, label, exact, len(hashes), size, len(runs), i, g) for i, g in enumerate(runs)]
    return spark.createDataFrame(
        rows, "template string, label string, exact boolean, length int, size int, n_runs int, place int, gram bigint"
    )


def find_licenses(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_cover: float = 0.6,
) -> DataFrame:
    """Per document: ``key``, n_words and spans, an array of structs.

    A span has template, label, exact (a phrase), first_word, n_words and
    cover, the share of the template's runs found there. Null and empty texts
    have no words and no spans, repeated documents get a row each, and other
    columns are ignored.
    """
    templates = template_runs(docs.sparkSession, phrases, notices)
    scanned = materialise(matching_shingles(docs, key, text, templates), "license-words")
    votes = (
        scanned.select(words.ROW, F.explode(F.arrays_zip("starts", "grams")).alias("o"))
        .select(words.ROW, F.col("o.starts").alias("start"), F.col("o.grams").alias("gram"))
        .join(F.broadcast(templates), "gram")
        .withColumn("diagonal", F.col("start") - F.col("place"))
        .groupBy(words.ROW, "template", "label", "exact", "length", "n_runs", "size", "diagonal")
        .agg(F.collect_set("place").alias("places"), F.min("start").alias("low"), F.max("start").alias("high"))
        .withColumn("whole", F.size("places") == F.col("n_runs"))
    )
    along = Window.partitionBy(words.ROW, "template", "whole").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    by_itself = F.struct(
        F.size("places").alias("found"), F.col("low").alias("first_word"), (F.col("high") + F.col("size") - F.col("low")).alias("n_words")
    )
    merged = F.array(F.struct("found", "first_word", "n_words"))
    spans = (
        votes.where(~F.col("exact") | F.col("whole"))
        .withColumn("notice", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy(words.ROW, "template", "label", "exact", "length", "n_runs", "size", "whole", "notice")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.min("low").alias("first_word"),
            (F.max("high") + F.col("size") - F.min("low")).alias("n_words"),
            F.collect_list(by_itself).alias("diagonals"),
        )
        .withColumn("stand", F.when(F.col("n_words") <= 1.5 * F.col("length") + MAX_SHIFT, merged).otherwise(F.col("diagonals")))
        .select(words.ROW, "template", "label", "exact", "n_runs", F.inline("stand"))
        .withColumn("cover", F.col("found") / F.col("n_runs"))
        .where(F.col("cover") >= min_cover)
        .groupBy(words.ROW)
        .agg(F.collect_list(F.struct("template", "label", "exact", "first_word", "n_words", "cover")).alias("spans"))
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.join(spans, words.ROW, "left").select(
        f"`{key}`", F.col("n_words"), F.coalesce("spans", none).alias("spans")
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names, and where it names them."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    exact = F.filter("spans", lambda s: s["exact"])
    places = F.transform(exact, lambda s: s["first_word"].cast("long"))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
    )
