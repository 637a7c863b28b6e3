"""The corpus operators over a folder of Parquet tables, with the settings used
in production: ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html)."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tallyhouse.llm.chat_repair import CUT_OFF, DELETE, INSERT, RELABEL, batched, repair_conversations
from tallyhouse.llm.exact_dedup import exact_copies
from tallyhouse.llm.language_id import identify_languages, train_languages
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.licenses import license_notices, notice_table
from tallyhouse.llm.line_dedup import drop_site_boilerplate
from tallyhouse.llm.mixing import mix_sources, tempered_weights
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.pieces import Pieces, decode_tokens, encode_texts
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.toxicity import score_toxicity, train_toxic_words
from tallyhouse.llm.whitening import whiten

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The part, from 0 on, that a document falls in when the corpus is split by id."""
    return F.crc32(doc_id.cast("string")) % folds


def piece_vocabulary(folder: str | None = None) -> Pieces:
    """The SentencePiece model in ``folder``, by default that of TOKENIZER_DIR."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, by inner product."""
    vectors = table(spark, folder, "embeddings")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 main components of every vector, whitened."""
    return whiten(table(spark, folder, "embeddings"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    return drop_site_boilerplate(table(spark, folder, "pages"))


def chat_digests(events: DataFrame) -> DataFrame:
    """For every conversation, read back from its training text: number of
    turns and a digest of them, and length and digest of what is learned."""
    rows = chat.render_chats(events).select("conv_id", chat.formatted(F.col("segments")).alias("text"),
                                            chat.learned(F.col("segments")).alias("learned"))
    rows = rows.select("*", chat.read_turns(F.col("text")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("text").cast("long").alias("formatted_chars"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What it takes to repair each of ``conversations`` (conv_id), also those
    of which no turn is left: faults, illegal neighbours, missing turns, the
    edits and their cost, and a digest of the repaired conversation."""
    columns = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
               "cost": "long", "audit": "string", "repaired_sha256": "string"}
    price = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}

    def summed(rows: Iterator[tuple]) -> tuple:
        faults, digest, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), sha256(), bytearray()
        illegal = cost = distinct = said = 0
        first = last = before = None
        for _, turn, sent, role, text, edit, fault in rows:
            audit += edit.encode()
            cost += price[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            if fault:
                faults[fault] += 1
            if edit != "D":
                digest.update(f"{chr(10) if said else ''}{role}:{text}".encode())
                said += 1
            if edit != "I":
                illegal += before is not None and before + sent[:1] not in ("su", "ua", "au")
                before = sent[:1]
            if turn is not None:
                turn = int(turn)
                distinct += turn != last
                first, last = turn if first is None else first, turn
        gaps = 0 if first is None else last - first + 1 - distinct
        return gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in batch.columns)))
        yield from batched(((key, *summed(group)) for key, group in groupby(rows, itemgetter(0))), ["conv_id", *columns])

    repaired = repair_conversations(turns).select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "sent_role", "role",
                                                  "text", "edit", "fault")
    found = repaired.mapInPandas(run, ", ".join(f"{name} {kind}" for name, kind in {"conv_id": "string", **columns}.items()))
    found = found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
    none = {name: "" if kind == "string" else 0 for name, kind in columns.items()} | {"repaired_sha256": sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").na.fill(none)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's score of every document; a fifth of them is not learned from."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs.withColumn("learn", fold(F.col("doc_id"), 5) != 1))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is not learned from."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    machine = train_toxic_words(docs, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is not learned from."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-known license notice in every document."""
    return license_notices(table(spark, folder, "documents"), notice_table(spark))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    copies = exact_copies(table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their places in a mix that favours small sources:
    sources weigh by the square root of their size."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether they give back its text."""
    pieces = piece_vocabulary()
    docs = table(spark, folder, "documents").withColumn("original", F.sha2("text", 256))
    encoded = encode_texts(docs, pieces, keep=("original",))
    same = F.sha2(decode_tokens(F.col("tokens"), pieces), 256) == F.coalesce("original", F.sha2(F.lit(""), 256))
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", same.alias("restored"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
