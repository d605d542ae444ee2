"""Exact duplicates of whole texts by a distributed content sort.

Rows are dealt to tasks by ranges of the normalised text, with borders that
Spark samples from the data.  A border is the beginning of a text and a hash that
orders texts which begin alike, so that the sample stays small however long the
texts are.  Each task sorts its range, spilling to disk as needed, and compares
neighbouring texts in full.  Equal ones stand in order of their identifiers, so the
last of them is the one that stays.

A text may have so many copies that one task could not take them.  The sort key
therefore ends in a salt drawn from the identifier.  The borders then fall
inside such a run, each task reduces its part of it to one row, and a second
sort of these few rows brings the parts together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# Characters of a text that a range border holds.
HEAD = 32
# Parts that the copies of one text can be split into.
SALTS = 256


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is.

    ``lower`` is much faster and does the same to a text without other letters.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _last_of_equals(rows: DataFrame, keys: list[str], smallest: bool) -> DataFrame:
    """Of rows with equal ``keys`` and ``body``, the one to keep, with the sum of ``n`` of all of them.

    Rows are sorted by key, text and identifier.  A row is the last of its run if the
    next text differs; the run began where a text differs from the one before.
    """
    by_id = F.desc_nulls_first("id") if smallest else F.asc_nulls_first("id")
    order = Window.partitionBy(*keys).orderBy("body", by_id)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    body = F.col("body")
    rows = rows.select("*", F.sum("n").over(so_far).alias("total"),
                       F.lag("body").over(order).eqNullSafe(body).alias("more"),
                       F.lead("body").over(order).eqNullSafe(body).alias("goes_on"))
    before = F.max(F.when(~F.col("more"), F.col("total") - F.col("n"))).over(so_far)
    return (rows.withColumn("n", F.col("total") - before).where(~F.col("goes_on"))
            .drop("total", "more", "goes_on"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """``(text_sha256, keep_id, group_size)``: one row per distinct normalised text.

    ``keep`` is ``smallest`` or ``largest``.  A null text counts as empty.  A
    null identifier is kept only if the whole group has none.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(body.alias("body"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS)).alias("salt"),
                       F.col(id_col).alias("id"), F.lit(1).cast("long").alias("n"))
    rows = rows.withColumns({"head": F.substring("body", 1, HEAD), "mark": F.xxhash64("body")})
    # Both sorts find their rows range-partitioned by their keys already, so Spark adds no further shuffle.
    found = rows
    for keys in (["head", "mark", "salt"], ["head", "mark"]):
        found = _last_of_equals(found.repartitionByRange(parts, *keys), keys, keep == "smallest")
    return found.select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), F.col("id").alias("keep_id"),
                        F.col("n").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z.  Rows that
    repeat an identifier are separate members of their group and are all marked
    kept if that identifier is.  An empty table gives an empty result; other
    columns of ``docs`` are not read.
    """
    groups = materialize(duplicate_groups(docs, id_col, text_col, keep))
    body = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col), F.sha2(body.cast("binary"), 256).alias("text_sha256"))
    return (rows.join(groups, "text_sha256")
            .select(id_col, "keep_id", "group_size",
                    F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy that stays: of equal texts the largest ``doc_id``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
