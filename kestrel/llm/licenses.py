"""The licence of every file, from its own notices or the nearest licence file above it.

Passages that mention licensing are compared with templates by the cosine of
their TF-IDF vectors.  A file without a notice of its own inherits the licence
of the nearest directory, upwards from its own, that holds a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

#: GNU licences: identifier, what stands before "General Public License", version and date.
GNU = (
    ("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"), ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
)
#: First lines and other marks of whole licence texts, by SPDX identifier.  They count before notices.
TITLES = (
    *((f"{name}-only", f"GNU {kind}General Public License Version {version}, {date}") for name, kind, version, date in GNU),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Artistic-1.0", "The \"Artistic License\""),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GFDL-1.2-only", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3-only", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    *((f"{name}-only", f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version, _ in GNU),
    *((f"{name}-or-later", f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
                           f"License as published by the Free Software Foundation, either version {version} of the License, or any later version.")
      for name, kind, version, _ in GNU),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under Creative Commons CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Wordings that count only where no other matches.
RESERVED = (("LicenseRef-Proprietary", "All rights reserved."),)
TEMPLATES = tuple((name, text, rank) for rank, texts in enumerate((RESERVED, NOTICES, TITLES)) for name, text in texts)
#: Passages with none of these words aren't compared.
MENTIONS = r"(?i)licen[sc]e|copyright|rights reserved|public domain|redistribut|hereby granted|creative commons|\bCC[ -]?(BY|0)|names of its contributors"
#: Names of files that speak for their whole directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
#: Cosine from which a passage counts as a template's wording.
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def _facts(text: Column) -> Column:
    """What tells versions and relatives of a licence apart: the first version, whether later ones count, and the GNU kind."""
    lowered = F.lower(text)
    return F.struct(
        F.regexp_replace(F.regexp_extract(lowered, r"\b(?:version|v)\.?\s*([0-9]+(?:\.[0-9]+)?)", 1), r"\.0$", "").alias("version"),
        lowered.rlike(r"\blater\b").alias("later"),
        F.regexp_extract(lowered, r"\b(lesser|library|affero)\s+general\b", 1).alias("kind"))


def template_weights(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """``(term, idf, vectors)``: for each term of the templates, its weight in each one, scaled to unit length."""
    rows = spark.range(0, 1, 1, 1).select(F.posexplode(F.array(*[F.struct(F.lit(n).alias("license"), F.lit(t).alias("text"), F.lit(r).alias("rank"), _facts(F.lit(t)).alias("facts")) for n, t, r in templates])).alias("template", "t"))
    terms = rows.select("template", "t.license", "t.rank", "t.facts", F.explode(_terms(F.col("t.text"))).alias("term")).groupBy(
        "template", "license", "rank", "facts", "term").count()
    idf = terms.groupBy("term").agg((F.log(F.lit(len(templates)) / F.count(F.lit(1))) + 1).alias("idf"))
    weighed = terms.join(idf, "term").withColumn("w", F.col("count") * F.col("idf"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighed.join(norms, "template").groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "license", "rank", "facts", (F.col("w") / F.col("norm")).alias("w"))).alias("vectors"))


def own_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(path, license, cosine)`` of the best-matching passage in each file that has one.

    A passage is a line, a paragraph between blank lines or the whole text, if it mentions licensing.
    A template that names a version counts only for passages of the same version and kind.
    """
    weights = F.broadcast(template_weights(files.sparkSession).coalesce(1))  # a few hundred terms
    unseen = F.lit(1.0 + math.log(len(TEMPLATES)))
    passages = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    found = (files.where(F.col(text).rlike(MENTIONS))
             .select(F.col(path).alias("path"), F.explode(F.filter(passages, lambda p: p.rlike(MENTIONS))).alias("passage")))
    # Told apart before its terms are laid out, so that this is done once for each passage.
    told = found.select("path", F.struct(F.xxhash64("passage").alias("hash"), _facts(F.col("passage")).alias("facts")).alias("passage"),
                        _terms(F.col("passage")).alias("terms"))
    terms = (told.select("path", "passage", F.explode("terms").alias("term"))
             .groupBy("path", "passage", "term").count().join(weights, "term", "left")
             .withColumn("w", F.col("count") * F.coalesce("idf", unseen)))
    lengths = terms.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = (terms.select("path", "passage", "w", F.inline("vectors").alias("template", "license", "rank", "facts", "weight"))
            .where((F.col("facts.version") == "") | (F.col("facts") == F.col("passage.facts")))
            .groupBy("path", "passage", "template", "license", "rank").agg(F.sum(F.col("w") * F.col("weight")).alias("dot")))
    scored = dots.join(lengths, ["path", "passage"]).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 6))
    best = scored.where(F.col("cosine") >= LEAST_COSINE).groupBy("path").agg(F.max(F.struct("rank", "cosine", "license")).alias("best"))
    return best.select("path", "best.license", "best.cosine")


def directory_of(path: Column) -> Column:
    """Everything up to the last slash; empty for a file at the top."""
    return F.regexp_replace(path, "[^/]*$", "")


def inherited_licenses(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``(directory, license, license_directory)`` of the nearest licensed directory at or above each one."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.struct(
        k.alias("depth"), F.when(k > 0, F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))).otherwise("").alias("license_directory")))
    steps = directories.select("directory", F.inline(above))
    nearest = steps.join(licensed, "license_directory").groupBy("directory").agg(
        F.max(F.struct("depth", "license", "license_directory")).alias("n"))
    return nearest.select("directory", "n.license", "n.license_directory")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(path, license, cosine, license_directory)`` for each row of ``files``.

    ``cosine`` is set for a licence stated in the file, ``license_directory``
    for an inherited one.  With neither, ``license`` is null, as it is for a
    null path.  Rows with the same path count as one file.  Of equally good
    matches the last identifier in alphabetical order wins.
    """
    checkpoint_root(files.sparkSession)
    own = own_licenses(files.where(F.col(path).isNotNull()), path, text).checkpoint()
    licensed = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
                .groupBy(directory_of(F.col("path")).alias("license_directory"))
                .agg(F.max(F.struct("cosine", "license")).alias("best")).select("license_directory", "best.license"))
    rows = files.select(F.col(path).alias("path"), directory_of(F.col(path)).alias("directory"))
    inherited = inherited_licenses(rows.where("directory is not null").select("directory").distinct(), licensed)
    joined = (rows.join(own.withColumnRenamed("license", "_own"), "path", "left").join(inherited, "directory", "left"))
    return joined.select("path", F.coalesce("_own", "license").alias("license"), "cosine",
                         F.when(F.col("_own").isNull(), F.col("license_directory")).alias("license_directory"))
