"""Licences of files, from their own notices or from the directories above them.

Notices in a file's text, and the texts of licence files, are compared with
licence templates by the cosine of their TF-IDF vectors.  A file without a
notice of its own takes the licence of the nearest directory above it that has
a licence file.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.corpus import stored

# Usual wording of notices and of the openings of licence texts, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 or any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. Creative Commons Attribution 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0. Creative Commons Attribution NonCommercial 4.0."),
)
# A line with one of these is part of a notice.
CUES = r"(?i)licen[sc]e|copyright|redistribut|permission is hereby"
LICENSE_FILES = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
MIN_SIMILARITY = 0.6


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def template_weights(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``term, template, licence, weight, idf``: unit TF-IDF vectors of the templates."""
    rows = spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, licence string, text string")
    counts = rows.select("template", "licence", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "licence", "term").agg(F.count("*").alias("n"))
    idf = F.log((1 + F.lit(len(templates))) / (1 + F.count("*").over(Window.partitionBy("term")))) + 1
    weighed = counts.withColumn("idf", idf).withColumn("w", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("template")))
    return weighed.select("term", "template", "licence", (F.col("w") / norm).alias("weight"), "idf")


def match_notices(notices: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``key, licence, similarity``: the nearest template of each ``key, notice``.

    Only words that some template has take part.  Of equally near templates
    the one named first wins.
    """
    # As many rows as the templates have words.
    weights = F.broadcast(template_weights(notices.sparkSession))
    counts = notices.select("key", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    known = counts.join(weights, "term").withColumn("own", F.col("n") * F.col("idf"))
    lengths = counts.join(F.broadcast(weights.select("term", "idf").distinct()), "term").groupBy("key").agg(F.sqrt(F.sum(F.pow(F.col("n") * F.col("idf"), 2))).alias("length"))
    dots = known.groupBy("key", "template", "licence").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    best = dots.groupBy("key").agg(F.max(F.struct(F.round("dot", 9).alias("dot"), (-F.col("template")).alias("turn"), "licence")).alias("best"))
    return best.join(lengths, "key").select(
        "key", F.col("best.licence").alias("licence"), (F.col("best.dot") / F.col("length")).alias("similarity")
    ).where(F.col("similarity") >= min_similarity)


def scan_licenses(files: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``path, licence, basis, similarity`` for each row of ``files`` (``path, text``).

    ``basis`` is ``notice``, ``licence file`` or ``inherited``; without any the
    licence is NULL.  A directory with several licence files counts as having the
    best match among them.  A file without path or with a NULL text has no
    notice, and without path nothing to inherit; rows that repeat a path and
    text get the same result; an empty table gives no rows.
    """
    name = F.element_at(F.split("path", "/"), -1)
    whole = F.coalesce(name.rlike(LICENSE_FILES), F.lit(False))
    lines = F.array_join(F.filter(F.split("text", "\n"), lambda x: x.rlike(CUES)), "\n")
    # Everything up to the last slash; empty at the top.
    above = F.regexp_replace("path", "/?[^/]*$", "")
    seen = stored(
        files.select(
            "path", F.xxhash64("path", "text").alias("key"), above.alias("directory"), whole.alias("whole"), F.when(whole, F.array("text", lines)).otherwise(F.array(lines)).alias("notices")
        ), "notices",
    )
    # A licence file is matched as a whole and by its notice alone; the better match counts.
    each = seen.select(F.col("key").alias("file"), F.explode("notices").alias("notice")).where("notice != ''").distinct().withColumn("key", F.xxhash64("file", "notice"))
    best = F.max(F.struct("similarity", "licence"))
    found = match_notices(each.select("key", "notice"), min_similarity).join(each.select("key", "file"), "key").groupBy("file").agg(best.alias("best"))
    matched = stored(found.select(F.col("file").alias("key"), "best.licence", "best.similarity"), "licences")
    own = seen.select("path", "key", "directory", "whole").join(matched.withColumnRenamed("key", "k"), F.col("key") == F.col("k"), "left").drop("k")
    granted = own.where("whole and licence is not null and directory is not null").groupBy(F.col("directory").alias("giver")).agg(F.max(F.struct("similarity", "licence")).alias("gift"))
    # Each directory once, with all directories above it, down from the top.
    steps = F.split("directory", "/")
    ancestors = F.array_union(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (
        seen.where("directory is not null").select("directory").distinct().select("directory", F.posexplode(ancestors).alias("depth", "ancestor"))
        .join(granted, F.col("ancestor") == F.col("giver")).groupBy("directory").agg(F.max(F.struct("depth", "gift")).alias("nearest"))
        .select(F.concat("directory", F.lit("")).alias("d"), "nearest.gift")
    )
    basis = F.when(F.col("licence").isNotNull(), F.when(F.col("whole"), "licence file").otherwise("notice")).when(F.col("gift").isNotNull(), "inherited")
    return own.join(nearest, F.col("directory") == F.col("d"), "left").select(
        "path", F.coalesce("licence", "gift.licence").alias("licence"), basis.alias("basis"), F.coalesce("similarity", "gift.similarity").alias("similarity")
    )
