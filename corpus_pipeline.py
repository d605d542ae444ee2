"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, data_dir)``.  ``run`` writes
every stage's result as Parquet and reads it back as the next one's input, so a
lost executor costs a re-read and not the stages before.

1. ``language``: documents without a letter go, since they are in no language.
2. ``exact_dedup``: of equal texts one stays.
3. ``near_dedup``: of each group of near copies one stays.
4. ``mix``: sources are brought to their target weights by leaving documents out
   or repeating them.
5. ``pack``: documents are tokenised and packed into sequences of 4096 tokens.

Identifiers should be unique.  Where rows repeat an identifier with different
texts, they are told apart by a hash of the text; where they repeat both, they
count as one document from the second stage on.  Null identifiers and texts are
allowed.  An empty table gives empty results.  Columns beside ``doc_id``,
``text``, ``lang`` and ``source`` are passed on untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm import exact_text, language, mixing, near_text, packing
from trisketch.session import new_work_dir
from trisketch.sources.tables import read_table

KEYS = ["doc_id", "text_hash"]


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators read: ``KEYS``, the text and the source."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "source")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per identifier and text; a table without repeats passes as it is."""
    repeated = _keyed(docs).groupBy(*KEYS).count().where("count > 1")
    return docs if repeated.isEmpty() else docs.dropDuplicates(["doc_id", "text"])


def _decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs``, repeated by the ``copies`` of their key; those without a decision go.

    ``decisions`` holds ``KEYS`` and ``copies``, each key once.  It has no texts
    and is the side that is hashed, so the documents need no sort.
    """
    d = decisions.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"),
                         F.col("copies").alias("n")).hint("shuffle_hash")
    same = docs["doc_id"].eqNullSafe(d["d"]) & (F.xxhash64(docs["text"]) == d["h"])
    kept = docs.join(d, same)
    return (kept.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                        F.explode(F.sequence(F.lit(1), d["n"])).alias("copy"))
            .select("row.*"))


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which the language network recognises a language.

    It finds one in every text with a letter, so only texts without letters go.
    So they do if no document has a language to learn from.
    """
    net = language.train_on(docs)
    if not net.languages:
        return docs.where(language.has_letter(docs["text"]))
    found = language.language(net, docs["text"])
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of equal texts."""
    docs = _one_row_each(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), *KEYS).alias("key")
    groups = exact_text.duplicate_groups(_keyed(docs).select(key, "text"), "key")
    return _decided(docs, groups.select("keep_id.doc_id", "keep_id.text_hash", F.lit(1).alias("copies")))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near copies."""
    docs = _one_row_each(docs)
    groups = near_text.near_duplicates(_keyed(docs), KEYS).select("component").distinct()
    return _decided(docs, groups.select("component.*", F.lit(1).alias("copies")))


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its target number of words."""
    docs = _one_row_each(docs)
    mixed = mixing.mix(mixing.word_counts(_keyed(docs), KEYS), KEYS)
    return _decided(docs, mixed.where("copies > 0"))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", language_stage),
    ("exact_dedup", exact_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("mix", mix_stage),
    ("pack", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed corpus."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
