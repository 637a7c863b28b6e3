"""Exact de-duplication of documents by their text without white space.

Copies are combined in three steps, so that a text with any number of copies
never gathers in one task: within each task that reads documents, then over
groups of those tasks ("salts"), then over all groups. Rows are grouped by
digest and by the whole text in every step, so texts count as equal only if
they are, whatever their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import stored

#: ASCII white space, which doesn't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest=sha256, salts: int = 32) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id`` (id of the copy that
    stays), ``group_size`` (rows with this text), ``kept`` and ``digest`` (of
    the text without white space).

    Of equal texts the row with the most characters stays, then the one with
    the smallest id. A NULL text counts as empty, and all empty texts are
    equal. A row without an id stays only if no copy has one as long. Of rows
    that repeat an id and a text, exactly one is kept. Other columns are not
    read.
    """
    rows = _with_digest(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), digest)
    rows = rows.withColumn("check", F.xxhash64("content"))  # before the join, so that texts don't move with it
    classes, keys = _classes(rows, digest, salts)
    first = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    # A join alone, without a window over a text's copies, so Spark splits the copies of a frequent text over tasks.
    chosen = stored(rows.join(classes, keys).select("id", "digest", "check", "keep_id", "group_size",
                                                    first.alias("first"), F.monotonically_increasing_id().alias("number")), "copies")
    # Rows that repeat the id that stays: only the one with the smallest number is kept.
    repeated = chosen.where("first").groupBy("digest", "check").agg(F.min("number").alias("kept_number"), F.count("*").alias("n"))
    marked = chosen.join(repeated.where("n > 1"), ["digest", "check"], "left")
    kept = F.col("first") & (F.coalesce("kept_number", "number") == F.col("number"))
    return marked.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      digest=sha256, salts: int = 32) -> DataFrame:
    """``docs`` with one whole row for each different text, chosen as by
    ``exact_copies``. Only rows that stay pass the join, so copies are dropped
    before they meet."""
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = _with_digest(whole, digest)
    classes, keys = _classes(rows.select("id", "content", "chars", "digest"), digest, salts)
    same_id = F.col("id").eqNullSafe(F.col("keep_id"))
    condition = same_id
    for key in keys:
        condition &= rows[key] == classes[key]
    stays = rows.join(classes, condition).select("row", "id", "chars", rows["digest"].alias("digest"))
    repeats = Window.partitionBy("digest", "id").orderBy(F.desc("chars"))
    return (stays.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("row.*"))


def _with_digest(rows: DataFrame, digest) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return (rows.withColumn("content", F.translate(text, WHITE_SPACE, "")).withColumn("chars", F.char_length(text))
            .drop("text").withColumn("digest", digest(F.col("content"))))


def _classes(rows: DataFrame, digest, salts: int) -> tuple[DataFrame, list[str]]:
    """One row for each different text with the id that stays, and the columns
    that name a text: its digest alone, unless different texts share one."""
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("nameless"), "id")).alias("best")
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt").agg(best, F.count("*").alias("size")))
    whole = (salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
             .select("digest", "content", F.col("best.id").alias("keep_id"), (-F.col("best.fewer")).alias("keep_chars"), "group_size"))
    classes = stored(whole.drop("content"), "text-classes")
    if classes.groupBy("digest").count().where("count > 1").isEmpty():
        return classes, ["digest"]
    return whole, ["digest", "content"]
