"""Licences of files by similarity to licence texts, inherited along folders, in DataFrame operations.

Every line is compared with licence templates by the cosine of sparse TF-IDF vectors. A file that matches
has the licence in its own text. Licence files (LICENSE, LICENCE or COPYING in the name) also set the licence
of their folder, and a file without one of its own takes that of the nearest folder above it that has one.

Term weights come from how many lines of all files hold a template's term; words outside all templates weigh
as much as a term seen once. Null texts match nothing; a null path has no folder. Repeated rows get equal
results; of equally good licences in a folder the first by name counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import row_key, stored

# Licence names and the sentences that grant them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
_GAP = r"[^\p{L}\p{N}.\-]+|[.\-]+(?=\s|$)"


def _terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), _GAP), ""))


def own_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """The best match (file_key, license, cosine) of each of the ``files`` (file_key, text) with a matching line."""
    spark = files.sparkSession
    known = spark.createDataFrame(list(templates.items()), "license string, text string").select("license", F.explode(_terms(F.col("text"))).alias("term"))
    vocabulary = F.array(*[F.lit(r.term) for r in known.select("term").distinct().orderBy("term").collect()])
    lines = files.select("file_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("terms", _terms(F.col("line")))
    lines = lines.select("file_key", "line_no", F.size("terms").alias("n"), F.array_intersect("terms", vocabulary).alias("known"))
    lines = stored(lines.where(F.size("known") > 0), "license_lines")
    total = lines.count()
    held = lines.select(F.explode("known").alias("term")).groupBy("term").agg(F.count("*").alias("lines"))
    weight = F.pow(F.log(F.lit(total + 2) / (F.coalesce("lines", F.lit(0)) + 1)), F.lit(2))
    squares = stored(known.select("term").distinct().join(held, "term", "left").select("term", weight.alias("square")), "license_terms")

    # A line's known words hold at least the squared cosine's part of its length, and none outweighs an unknown word.
    terms = lines.where(F.size("known") >= least**2 * F.col("n")).select("file_key", "line_no", "n", F.explode("known").alias("term")).join(squares, "term")
    unknown = math.log(total + 2) ** 2
    norms = terms.groupBy("file_key", "line_no", "n").agg(F.sum("square").alias("line_square"), F.count("*").alias("k"))
    norms = norms.select("file_key", "line_no", (F.col("line_square") + (F.col("n") - F.col("k")) * unknown).alias("line_square"))
    wanted = known.join(squares, "term").groupBy("license").agg(F.sum("square").alias("license_square"))
    dots = terms.join(known, "term").groupBy("file_key", "line_no", "license").agg(F.sum("square").alias("dot"))
    cosine = F.col("dot") / F.sqrt(F.col("line_square") * F.col("license_square"))
    found = dots.join(norms, ["file_key", "line_no"]).join(wanted, "license").withColumn("cosine", cosine).where(F.col("cosine") >= least)
    best = found.groupBy("file_key").agg(F.max_by(F.struct("license", "cosine"), F.struct(F.round("cosine", 9), "license")).alias("best"))
    return best.select("file_key", "best.license", "best.cosine")


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """The licence of every row of ``files`` (path, text): path, license, cosine and inherited_from.

    ``cosine`` is null where the licence comes from a folder, ``inherited_from`` where it is the file's own.
    """
    keyed = files.select("path", row_key("path", "text").alias("file_key"), "text")
    own = stored(own_licenses(keyed.select("file_key", "text"), templates, least).distinct(), "own_licenses")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    found = keyed.select("path", "file_key").where(F.col("path").rlike(LICENSE_FILE)).join(own, "file_key")
    folders = stored(found.groupBy(folder.alias("folder")).agg(F.min_by("license", "path").alias("folder_license")), "folder_licenses")

    # Only distinct folders walk up their ancestors, however many files they hold.
    parts = F.split("own_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ancestors = keyed.select(folder.alias("own_folder")).where("own_folder is not null").distinct().select("own_folder", F.explode(F.array_distinct(above)).alias("folder"))
    nearest = ancestors.join(folders, "folder").groupBy("own_folder").agg(F.max_by(F.struct("folder", "folder_license"), F.length("folder")).alias("near"))
    out = keyed.select("path", "file_key", folder.alias("own_folder")).join(own, "file_key", "left").join(stored(nearest, "inherited_licenses"), "own_folder", "left")
    inherits = F.col("license").isNull()
    return out.select("path", F.coalesce("license", "near.folder_license").alias("license"), "cosine", F.when(inherits, F.col("near.folder")).alias("inherited_from"))
