"""From raw documents to training tokens: drop toxic documents, copies and near
copies, mix the sources and encode the texts.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result to the shared scratch folder and reads it again, so a lost
machine never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import drop_exact_copies
from tallyhouse.llm.mixing import mix_sources, tempered_weights
from tallyhouse.llm.pieces import encode_texts
from tallyhouse.llm.queries import piece_vocabulary, table
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.toxicity import drop_toxic, train_toxic_words
from tallyhouse.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity, learned from all labels."""
    return drop_toxic(docs, train_toxic_words(docs, table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest
    id, or any one of those that share it or of a group without ids."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    keyed = stored(docs.withColumn("row_key", key), "keyed-documents")  # so that every read sees the same numbers
    copies = simhash_groups(keyed, "row_key").where("row_key.number <> component_id.number").select(F.col("row_key.number").alias("copy"))
    return keyed.join(copies, F.col("row_key.number") == F.col("copy"), "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch holds the sources in
    proportion to the square root of their sizes."""
    return mix_sources(docs, tempered_weights(docs)).orderBy("mix_position").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, lang, position and the tokens of each document.
    ``position`` counts the documents from 0 in the order of the files that
    ``docs`` is read from, as neither reading nor encoding keeps that order."""
    rows = docs.withColumns({"file": F.col("_metadata.file_name"), "row": F.col("_metadata.row_index")})
    part = F.regexp_extract("file", r"^part-(\d+)", 1)  # has more digits from part 100,000 on
    earlier = Window.orderBy(F.length(part), part, F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg((F.max("row") + 1).alias("rows")).select(
        "file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    placed = rows.join(F.broadcast(starts), "file").withColumn("position", F.col("start") + F.col("row"))
    return encode_texts(placed, piece_vocabulary(), keep=("source", "lang", "position"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents in ``sf_dir`` that pass all stages, with
    their positions in the mixed order."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
