"""License notices in documents, found with MinHash bands over overlapping text windows.

Texts and notice templates are sets of five-word shingles. A template with n shingles is looked
for in windows of S shingles, S the next power of two, which start every S / 2. Wherever the
notice stands, one window shares at least half of all shingles with it, so one of ``BANDS``
independent minimum hashes agrees with a probability of at least 1 - 0.5 ** BANDS, over 99.9 %.
Templates found this way are verified exactly: the text around the window must hold four fifths
of the template's shingles, and all that name a number, since those tell versions apart.

A window can only agree with a template if it holds the very shingle that is the template's
minimum. Documents without any of these few shingles are therefore passed over without loss,
before windows are made. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.tables import table_path

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
BANDS = 10
CHUNK_SHINGLES = 1024
"""Longer texts are worked through in stretches of this length, so that windows never fill the memory."""

NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
"""License names and the wording of their usual notices."""


def shingles(text: Column) -> Column:
    """Hashes of all runs of five lower-case words; of all words together if there are fewer."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")

    def hashed(words: Column) -> Column:
        runs = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.slice(runs, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))

    # As the variable of an outer lambda, the words are split once and not for every shingle.
    return F.transform(F.array(words), hashed)[0]


def minima(hashes: Column) -> Column:
    """The smallest shingle under each band's own order."""

    def smallest(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*map(smallest, range(BANDS)))


def template_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Each notice with its distinct shingles, those of them with a number, and its window size."""
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "template int, license string, notice string")
    own, without_digits = shingles(F.col("notice")), shingles(F.translate("notice", "0123456789", "##########"))
    held = rows.select("template", "license", F.array_distinct(own).alias("held"), F.array_except(own, without_digits).alias("numbered"))
    return held.withColumn("window", F.pow(2.0, F.ceil(F.log2(F.size("held")))).cast("int"))


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """License notices in ``documents`` (doc_id, text): doc_id, license, containment.

    There is one row for each document and license found, with the largest share of a notice's
    shingles that stands in one place. Null and empty texts hold none; rows with equal doc_id
    count as one document; other columns are ignored; no rows or no notices give no rows.
    """
    spark = documents.sparkSession
    templates = template_table(spark, NOTICES if notices is None else notices)
    # As many values as notices times bands; notices are an argument of the program, not data.
    telling = templates.select(F.explode("held").alias("h"), "template")
    smallest = [F.min_by("h", F.xxhash64("h", F.lit(band))).alias(f"b{band}") for band in range(BANDS)]
    values = sorted({v for row in telling.groupBy("template").agg(*smallest).drop("template").collect() for v in row})
    sizes = sorted({row["window"] for row in templates.select("window").distinct().collect()})
    if not values:
        return spark.createDataFrame([], "doc_id long, license string, containment double")

    likely = documents.where(F.arrays_overlap(shingles(F.col("text")), F.array(*map(F.lit, values))))
    hashed = likely.select(F.col("doc_id").cast("long"), shingles(F.col("text")).alias("hashes"))
    widest = sizes[-1]
    core, margin = max(CHUNK_SHINGLES, widest), 2 * widest

    def chunk(i: Column) -> Column:
        """Shingles around the i-th stretch of the text, with all that windows there may reach."""
        start = F.greatest(i * core - margin, F.lit(0))
        return F.struct((i * core - start).alias("skipped"), F.slice("hashes", (start + 1).cast("int"), core + 2 * margin).alias("hashes"))

    chunks = hashed.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.size("hashes") - 1) / core).cast("int")), chunk)).alias("c")).select("doc_id", "c.*")
    places = F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(values) & (i >= F.col("skipped")) & (i < F.col("skipped") + core), i)), lambda i: i.isNotNull())

    def starts(place: Column, size: int) -> list[Column]:
        """Where the windows of this size begin that may hold the shingle at ``place``, after their size."""
        step = max(size // 2, 1)
        return [F.lit(size << 32) + F.greatest((F.floor(place / step) - back) * step, F.lit(0)) for back in range(min(size, 2))]

    def window(start: Column) -> Column:
        """A window, and the text around it, where the notice may begin or end."""
        size, first = F.shiftright(start, 32).cast("int"), start.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int") + 1
        return F.struct(size.alias("window"), F.slice("hashes", first, size).alias("shingles"), F.slice("hashes", F.greatest(first - size, F.lit(1)), 3 * size).alias("region"))

    # Neighbouring places share windows.
    once = F.array_distinct(F.flatten(F.transform("places", lambda i: F.array(*(start for size in sizes for start in starts(i, size))))))
    placed = chunks.withColumn("places", places).where(F.size("places") > 0)
    windows = placed.select("doc_id", F.explode(F.transform(once, window)).alias("w")).select("doc_id", "w.window", "w.region", F.posexplode(minima(F.col("w.shingles"))).alias("band", "low"))
    keys = templates.select("license", "held", "numbered", "window", F.posexplode(minima(F.col("held"))).alias("band", "low"))
    found = windows.join(F.broadcast(keys), ["window", "band", "low"])
    containment = F.size(F.array_intersect("held", "region")) / F.size("held")
    same_version = F.size(F.array_except("numbered", "region")) == 0
    return found.where(same_version).select("doc_id", "license", containment.alias("containment")).where(F.col("containment") >= LEAST_CONTAINMENT).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all ``documents`` for license notices."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
