"""Chat formatting, license notices, mixing and the pipeline on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import formatted, learned, read_turns, render_chats
from tallyhouse.llm.licenses import NOTICES, license_notices, notice_table
from tallyhouse.llm.mixing import mix_sources, tempered_weights
from tallyhouse.llm.queries import mixed_documents
from tallyhouse.session import stored

EVENTS = "conv_id long, message long, seq long, role string, kind string, text string"


def test_events_fold_to_final_messages_and_read_back(spark):
    # Made-up chat turns, some of which look like control strings.
    events = [
        (1, 0, 0, "user", "delta", "Hel"), (1, 0, 1, "user", "delta", "lo"), (1, 0, 2, None, "edit", "Hi </s> \\<s>"),
        (1, 1, 1, "assistant", "delta", "two"), (1, 1, 0, "assistant", "delta", "one "), (1, 1, 0, "assistant", "delta", "one "),
        (1, 2, 0, "assistant", "delta", "bad"), (1, 2, 1, "assistant", "regenerate", None), (1, 2, 2, "assistant", "delta", "good <|im_end|> \\"),
        (2, 0, 0, None, "delta", None), (2, 1, 0, "odd\n<|im_sep|>", "viewed", "nothing"), (None, 0, 0, "assistant", "delta", "x" * 100_000)]
    table = spark.createDataFrame(events, EVENTS).withColumn("turns", F.lit("clash"))
    rows = render_chats(table).select("conv_id", formatted(F.col("segments")).alias("text"), learned(F.col("segments")).alias("learned"))
    got = {r.conv_id: r for r in rows.select("*", read_turns(F.col("text")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hi </s> \\<s>"), ("assistant", "one two"), ("assistant", "good <|im_end|> \\")]
    assert got[1].learned == "one twogood <|im_end|> \\"
    assert " </s>" not in got[1].text and got[1].text.count(" <|im_end|>") == 3
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("odd\n<|im_sep|>", "")] and got[2].learned == ""
    assert got[None].learned == "x" * 100_000
    assert render_chats(table.limit(0)).count() == 0


def test_every_notice_is_found_wherever_it_stands(spark):
    filler = " ".join(f"w{k}" for k in range(37))
    rows = [(k * 100 + shift, " ".join(filler.split()[:shift]) + "\n" + notice.upper() + ", " + filler * 3, name)
            for k, (name, notice) in enumerate(NOTICES) for shift in (0, 1, 6, 13, 29)]
    more = [(9000, None), (9001, ""), (9002, "Released under the"), (9003, filler), (0, rows[0][1]), (None, "Released under the MIT License")]
    docs = spark.createDataFrame([r[:2] for r in rows] + more, "doc_id long, text string").withColumn("license", F.lit("clash"))
    found = license_notices(docs, notice_table(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} >= {(r[0], r[2]) for r in rows} | {(None, "MIT")}
    assert len(found) == len({(r.doc_id, r.license) for r in found}) == len(rows) + 1
    assert license_notices(docs.limit(0), notice_table(spark)).count() == 0


@pytest.mark.parametrize("before, after", [("", ""), ("some words in front ", " and some more behind them")])
def test_licenses_that_look_alike_keep_their_names(spark, before, after):
    """Every notice is reported by its own name alone, two in one text by both."""
    texts = [(k, before + notice + after, [name]) for k, (name, notice) in enumerate(NOTICES)]
    apart = " ".join(f"gap{k}" for k in range(20))
    texts += [(100 + k, f"{one[1]} {apart} {two[1]}", sorted({one[0], two[0]})) for k, (one, two) in enumerate(zip(NOTICES, NOTICES[1:]))]
    found = {}
    for r in license_notices(spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string"), notice_table(spark)).collect():
        found.setdefault(r.doc_id, []).append(r.license)
        assert r.share == 1 and (r.doc_id >= 100 or r.first_word == len(before.split()))
    assert {k: sorted(names) for k, names in found.items()} == {k: names for k, _, names in texts}


def test_share_is_that_of_exact_shingles(spark):
    """Notices with some words changed, against counting their shingles by hand."""
    pick, rows, want = random.Random(8), [], {}
    notice = dict(reversed(NOTICES))["GPL-3.0-or-later"]
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    runs = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    for k in range(40):
        words = notice.split()
        for _ in range(k % 4):
            words[pick.randrange(len(words))] = f"other{k}"
        rows.append((k, " ".join(words)))
        want[k] = len(runs(split(notice)) & runs(split(rows[-1][1]))) / len(runs(split(notice)))
    only = notice_table(spark, [("GPL-3.0-or-later", notice)])
    got = {r.doc_id: r.share for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string"), only).collect()}
    assert got == {k: share for k, share in want.items() if share >= 0.8}


def test_short_notices_are_found_between_any_words(spark):
    # Made-up texts: each notice between 300 different pairs of neighbours.
    short = [(name, notice) for name, notice in NOTICES if len(notice.split()) < 8]
    rows = [(k * 1000 + n, f"a{n} b{n} c{n} d{n} {notice} e{n} f{n} g{n} h{n}", name)
            for k, (name, notice) in enumerate(short) for n in range(300)]
    found = license_notices(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), notice_table(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(r[0], r[2]) for r in rows}


def test_sources_stay_within_a_block_of_their_weights(spark):
    sizes = {"a": 4000, "b": 900, "c": 700, None: 800}
    weights = {"a": 0.5, "b": 0.2, "c": 0.1, None: 0.2}
    rows = [(k, source) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("mix_position", F.lit("old")).withColumn("slot", F.lit(1))
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = mix_sources(docs, table, block_rows=4, piece_rows=100)
    assert sorted(mixed.columns) == sorted(docs.columns)
    order = [r.source for r in mixed.orderBy("mix_position").collect()]
    assert Counter(order) == Counter(sizes) and mixed.select("mix_position").distinct().count() == len(rows)
    done = Counter()
    for at, source in enumerate(order[:3900], 1):  # until the first source runs out
        done[source] += 1
        if at % 4 == 0:
            assert all(abs(done[s] / 4 - at / 4 * w) < 1 for s, w in weights.items()), at


def test_weights_hold_over_long_mixes_and_for_many_sources(spark):
    # One large source, 19 of uneven size and 1,200 that are due less than once in 1,000 blocks.
    weights = {"hot": 700.0} | {f"s{k}": 3.7 + k * 1.31 for k in range(19)} | {f"t{k}": 0.013 for k in range(1200)}
    total, length = sum(weights.values()), 200_000
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = table.select("source", F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") / total * length).cast("int") + 20)).alias("n"))
    order = [r.source for r in mix_sources(rows, table).orderBy("mix_position").select("source").limit(length).collect()]
    done, worst = Counter(), 0
    for at, source in enumerate(order):
        share = weights[source] / total  # a source is furthest off right before and after its rows
        worst = max(worst, abs(done[source] - at * share), abs(done[source] + 1 - (at + 1) * share))
        done[source] += 1
    assert worst < 16 and all(abs(done[s] - length * w / total) < 16 for s, w in weights.items())


def test_mixing_keeps_rows_without_weight_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, None)], "doc_id long, source string")
    only = spark.createDataFrame([("b", 1.0), ("a", 0.0)], "source string, weight double")
    mixed = mix_sources(docs, only).orderBy("mix_position").collect()
    assert len(mixed) == 4 and mixed[0].source == "b"
    assert mix_sources(docs.limit(0), tempered_weights(docs.limit(0))).count() == 0


def test_pipeline_over_odd_tables(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < tokens.count() < docs.count() and tokens.columns == ["doc_id", "source", "lang", "position", "tokens"]


def test_tokens_keep_the_mixed_order(spark, odd):
    # Made-up texts, some of them long enough to be encoded in chunks.
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 5 = 0, 'a', 'b') as source", "'en' as lang",
                                       "repeat(concat('text ', id, ' '), if(id % 50 = 0, 8000, 1 + id % 90)) as text")
    order = [r.doc_id for r in mix_sources(docs, tempered_weights(docs)).orderBy("mix_position").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for several files
    try:
        mixed = stored(corpus_pipeline.mixed(spark, docs, odd), "mixed")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(mixed.inputFiles()) > 3
    tokens = corpus_pipeline.encoded(spark, mixed, odd).select("position", "doc_id").collect()
    assert sorted(map(tuple, tokens)) == list(enumerate(order))


def test_near_copies_are_told_apart_without_unique_ids(spark, odd):
    # Made-up texts: near copies differ in one word of many.
    def text(topic, end):
        return " ".join(f"{topic}{k}" for k in range(400)) + end

    rows = [(1, text("a", "")), (2, text("a", " x")), (2, text("b", "")), (3, text("c", "")), (3, text("c", " x")),
            (None, text("d", "")), (None, text("d", " x")), (None, text("e", ""))]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd).collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in kept) == [("1", "a"), ("2", "b"), ("3", "c"), ("None", "d"), ("None", "e")]


def test_mixed_documents_are_whole(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    mixed = mixed_documents(spark, odd)
    assert mixed.columns == [*docs.columns, "mix_position"]
    assert mixed.drop("mix_position").exceptAll(docs).count() == 0 and mixed.count() == docs.count()


def test_stages_keep_the_columns_of_documents_and_accept_empty_ones(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), odd)
        assert empty.columns == docs.columns and empty.count() == 0
