"""Licence scan by digests of canonical texts.

Two copies of a licence differ in case, punctuation, line breaks, spelling, the
title and the copyright lines.  All of these are normalised away, so that equal
licences have equal digests, and a join on the digest finds them.  What is looked
up is each document as a whole and each of its lines, for notices of one line.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# One-line notices by SPDX identifier.  Full texts lie in ``license_texts``.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");'),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "Licensed under the Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
}
# Equivalent spellings in lower case: what is written, and what it counts as.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial",
    "non-infringement": "noninfringement", "merchantibility": "merchantability", "copyright owner": "copyright holder", "and/or": "and",
    "https://": "http://", "&": "and", "per cent": "percent", "©": "copyright", "(c)": "copyright",
}
# Canonical lines that differ between copies of a licence: who holds the copyright, and titles.  Sentences of
# licences can have a line break before "copyright" too, but then go on with other words than names.
_PROSE = ("also and are disclaimer doctrines holder holders if in including interest interests is law laws license "
          "licenses like line more notice notices on or owners ownership patent permission resulting statement "
          "statements the then those to treaty").replace(" ", "|")
TITLE = (
    r"(the )?((mit|isc|x11|expat|((new|modified|revised|simplified) )?bsd( [23] clause)?|[23] clause bsd)"
    r"( (new|modified|revised|simplified))?( or)? ?)+license( mit| isc| expat| x11| bsd [23] clause)?")
UNLIKE_LINES = (
    rf"^(portions |parts )?copyright (copyright |the .*(authors|contributors|developers|foundation|project|regents|team)\b"
    rf"|(?!({_PROSE})\b))",
    r"^all rights reserved$",
    rf"^{TITLE}$",
    r"^license$",
)
# How licences begin that come after a title and copyright statements, which can stand on the same line.
OPENINGS = ("permission is hereby granted free of charge", "permission to use copy modify and",
            "redistribution and use in source and binary forms")
BEFORE_OPENING = rf"^({TITLE} )?((portions |parts )?copyright .*?)?(?=({'|'.join(OPENINGS)})\b)"
# Licences can be given without what follows this line.
LAST_LINE = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty lines, titles and copyright lines."""
    t = F.lower(text)
    for written, meant in SPELLINGS.items():
        t = F.replace(t, F.lit(written), F.lit(meant))
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\n\r]+", " ")
    lines = F.transform(F.split(t, r"[\n\r]+"), lambda x: F.regexp_replace(F.trim(x), BEFORE_OPENING, ""))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike("|".join(UNLIKE_LINES)))


def known_digests(spark: SparkSession, texts: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``(digest, size, license)`` of known licences: those given, or all that come with the package."""
    if texts is None:
        files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
        rows = [(k, t) for k, v in NOTICES.items() for t in v] + [(f.stem, f.read_text()) for f in files]
        rows += [(k, t[:t.index(LAST_LINE) + len(LAST_LINE)]) for k, t in rows if LAST_LINE in t]
        # Lists can have other marks than numbers, which leave nothing in canonical form.
        rows += [(k, re.sub(r"(?m)^\d\. ", "", t)) for k, t in rows]
    else:
        rows = [(k, t) for k, v in texts.items() for t in v]
    whole = F.array_join(canonical_lines(F.col("text")), " ")
    return (spark.createDataFrame(rows, "license string, text string")
            .select(F.sha2(whole, 256).alias("digest"), F.length(whole).alias("size"), "license").distinct())


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, license, whole_text, n_lines)``: one row per document and licence found in it.

    ``whole_text`` says that the document is that licence and nothing else, and
    ``n_lines`` counts lines that are its notice.  Documents without a known
    licence, among them null and empty ones, have no row.  Rows that repeat an
    identifier count as one document.  Other columns are not read.
    """
    sizes = [r[0] for r in known.select("size").distinct().collect()]  # at most one per known licence
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("body"))
    units = F.concat(F.array(whole), F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("body"))))
    # A text whose length no known licence has needs no digest.
    likely = F.filter(units, lambda u: F.length(u["body"]).isin(sizes))
    found = (lines.select("id", F.explode(likely).alias("unit"))
             .select("id", "unit.whole", F.sha2("unit.body", 256).alias("digest"))
             .join(known.select("digest", "license"), "digest"))
    return (found.groupBy("id", "license")
            .agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences that documents are or cite in a line of their own."""
    return find_licenses(read_table(spark, data_dir, "documents"), known_digests(spark))
