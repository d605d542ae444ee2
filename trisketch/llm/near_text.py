"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Finding the links.  With ``k`` differing bits allowed, a 64-bit fingerprint is
cut into ``k // 2 + 1`` segments, so some segment differs in one bit at most.
Each segment is indexed once per bit position with that bit left out: two
segments that differ in at most one bit share such an entry.  An equality join
on the entries finds all candidates, and a bit count keeps the true ones.

Copies never meet in that join: it runs on distinct fingerprints.  Entries that
only one fingerprint has are dropped first.  Fingerprints that crowd an entry, as
thousands of slightly edited copies do, are linked in another way, whose cost is
linear: two of them are within ``k`` bits exactly if some value is within
``k / 2`` bits of both, and few fingerprints can be that close to one value.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..session import materialize
from ..sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once: bounds the memory of a long text.
VOTE_BLOCK = 1 << 16
# Fingerprints in an index entry with more than this are linked by values between them.
WIDE_ENTRY = 256


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), VOTE_BLOCK):
        block = hashes[at:at + VOTE_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(keys..., fingerprint)``, one row per input row; the bits as a signed long."""
    rows = docs.select(*keys, F.col(text_col).cast("binary").alias("_text"))

    def run(batches):
        for b in batches:
            fp = np.array([simhash(t.as_py(), shingle_words) for t in b.column("_text")], dtype="<u8")
            yield pa.RecordBatch.from_arrays(
                [b.column(k) for k in keys] + [pa.array(fp.view("<i8"))], names=[*keys, "fingerprint"])

    schema = rows.select(*keys).schema.add("fingerprint", "long")
    return rows.mapInArrow(run, schema)


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _segment_entries(fp: Column, max_bits: int) -> Column:
    """Array of index entries: for each segment and bit of it, the segment without that bit."""
    n = max_bits // 2 + 1
    borders = [BITS * i // n for i in range(n + 1)]
    return F.array(*(
        F.xxhash64(F.lit(bit), fp.bitwiseAND(_signed((1 << hi) - (1 << lo) - (1 << bit))))
        for lo, hi in zip(borders, borders[1:]) for bit in range(lo, hi)))


def _values_between(fp: Column, max_bits: int) -> Column:
    """Array of all values within half of ``max_bits``, rounded up, of a fingerprint."""
    flips = range(-(-max_bits // 2) + 1)
    return F.array(*(fp.bitwiseXOR(_signed(sum(1 << b for b in bits)))
                     for n in flips for bits in combinations(range(BITS), n)))


def _pairs(entries: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that share an entry and are within ``max_bits``."""
    a = entries.select("entry", F.col("fingerprint").alias("u"))
    b = entries.select("entry", F.col("fingerprint").alias("v"))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    return a.join(b, "entry").where((F.col("u") < F.col("v")) & near).select("u", "v")


def close_fingerprints(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(u, v)`` with ``u < v``: all pairs of distinct fingerprints within ``max_bits``.

    ``fps`` has one row per distinct ``fingerprint``.  Entries are hashed; a
    chance collision only adds a candidate, which the bit count rejects.
    """
    fp = F.col("fingerprint")
    shared = materialize(fps.select(fp, F.explode(_segment_entries(fp, max_bits)).alias("entry"))
                         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("entry")))
                         .where("n > 1"))
    narrow = shared.where(F.col("n") <= WIDE_ENTRY)
    crowded = shared.where(F.col("n") > WIDE_ENTRY).select(fp).distinct()
    between = crowded.select(fp, F.explode(_values_between(fp, max_bits)).alias("entry"))
    return _pairs(narrow, max_bits).unionByName(_pairs(between, max_bits)).distinct()


def near_duplicates(docs: DataFrame, keys: list[str], text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(keys..., fingerprint, component)`` for each row of ``docs``.

    ``component`` is a struct of the smallest keys among the documents that a
    chain of links reaches, the document itself included.  A null key sorts
    after all others.  Null, empty and blank texts share fingerprint 0, and
    rows with equal texts share a group whatever their keys.  An empty table
    gives an empty result; other columns of ``docs`` are not read.
    """
    fps = materialize(fingerprints(docs, keys, text_col, shingle_words))
    order = F.struct(*(c for k in keys for c in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))))
    distinct = materialize(fps.groupBy("fingerprint").agg(F.min(order).alias("least")))
    groups = connected_components(close_fingerprints(distinct, max_bits), None, "u", "v")
    groups = groups.select(F.col("vertex").alias("fingerprint"), F.col("component").alias("group"))
    labelled = materialize(distinct.join(groups, "fingerprint", "left")
                           .withColumn("group", F.coalesce("group", "fingerprint")))
    least = labelled.groupBy("group").agg(F.min("least").alias("component"))
    component = F.struct(*(F.col(f"component.{k}").alias(k) for k in keys)).alias("component")
    named = materialize(labelled.join(least, "group").select("fingerprint", component))
    return fps.join(named, "fingerprint").select(*keys, "fingerprint", "component")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group.

    Three-word shingles, two differing bits.  ``component_id`` is the smallest
    ``doc_id`` of the group.
    """
    found = near_duplicates(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component.doc_id").alias("component_id"))
