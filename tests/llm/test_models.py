"""Language model, toxicity, tokens and nearest neighbours: brute force, exact
round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyhouse.llm import language_model, toxicity
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.pieces import decode_tokens, encode_texts
from tallyhouse.llm.queries import PIECE_MODEL, piece_vocabulary
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxic_words

DOCS = "doc_id long, text string"


def test_language_model_counts_and_held_out_gain(spark):
    rng = random.Random(1)
    follow = {w: rng.sample(range(200), 3) for w in range(200)}
    rows = []
    for k in range(400):  # each word is followed by one of three others
        walk = [rng.randrange(200)]
        while len(walk) < 60:
            walk.append(rng.choice(follow[walk[-1]]))
        rows.append((k, " ".join(f"W{w}" for w in walk), k % 5 != 1))
    rows += [(900, None, True), (901, "", False), (902, "never seen word", None), (3, rows[3][1], True), (None, "w1", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("block", F.lit("clash"))
    got = score_texts(docs).collect()
    counts = Counter()
    for _, text, learn in rows:
        if learn:
            counts.update([*(text or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    want = []
    for id_, text, learn in rows:
        tokens = [*((text or "").encode().lower().split()), None]
        tokens = [t.decode() if t else None for t in tokens]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        want.append((str(id_), bool(learn), len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert sorted((str(r.doc_id), r.learn, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    held = [r for r in got if not r.learn and r.doc_id and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)  # both negative
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0)).count() == 0


def test_language_model_score_matches_brute_force(spark, monkeypatch):
    """The mixture worked out by hand for every token, also when few texts are scored at a time."""
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices("a b c d e f g".split() + [f"w{k}"], k=rng.randrange(30))), k % 5 != 1) for k in range(300)]
    weights = np.random.default_rng(1).random((3, 65))
    monkeypatch.setattr(language_model, "learn_weights", lambda cells: weights)
    singles, pairs = Counter(), Counter()
    for _, text, learn in rows:
        if learn:
            tokens = ["<", *text.split(), ">"]
            singles.update(tokens)
            pairs.update(zip(tokens, tokens[1:]))
    total, types = sum(singles.values()) - singles["<"], len(singles) - 1
    want = {}
    for k, text, _ in rows:
        tokens = ["<", *text.split(), ">"]
        want[k] = 0.0
        for last, token in zip(tokens, tokens[1:]):
            equal, single, pair = weights[:, singles[last].bit_length()]
            want[k] += math.log10(equal / (types + 1) + single * singles[token] / total + pair * pairs[last, token] / max(1, singles[last]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    assert {r.doc_id: round(r.score, 9) for r in score_texts(docs).collect()} == {k: round(v, 9) for k, v in want.items()}


def test_scores_do_not_depend_on_how_many_tokens_are_held(monkeypatch):
    group = pd.DataFrame({"id": range(40), "learn": True, "text": [b"a b c " * (k % 7) for k in range(40)]})
    block = language_model._Block(group)
    held = pd.DataFrame({"size": [1, 2], "keys_from": 0, "counts": [language_model._packed(block.own(size)) for size in (1, 2)]})
    corpus, weights = language_model._Corpus(500, 4), np.full((3, 65), 1 / 3)
    whole = corpus.scores(group, held, weights)
    for tokens in (1, 7, 50):
        monkeypatch.setattr(language_model, "TOKENS", tokens)
        assert corpus.scores(group, held, weights).equals(whole)


def test_weights_after_unseen_words_leave_out_pairs():
    cells = pd.DataFrame({"after": [0, 3, 3], "one": [5, 5, 9], "two": [-9999, 20, -9999], "n": [10, 50, 9]})
    weights = language_model.learn_weights(cells)
    assert weights[2, 0] == 0 and np.allclose(weights.sum(0), 1) and (weights[:, 3] > 0).all()


def test_toxicity_finds_insults_with_gaps_in_held_out_texts(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices(["an", "er", "tion", "th", "in", "sh", "o"], k=rng.randint(1, 4))) for _ in range(800)]

    def text(*more):
        words = [*rng.choices(plain, k=30), *more]
        rng.shuffle(words)
        return " ".join(words)

    insults = ["idiot", "moron", "pathetic"]  # made-up abuse for the test
    rows = [(k, text(*([rng.choice(insults)] if k % 4 == 0 else []))) for k in range(600)]
    labels = spark.createDataFrame([*((k, int(k % 4 == 0)) for k in range(400)), (5, None), (None, 1)], "doc_id long, toxic int")
    odd = [(1000, text("id-iot")), (1001, text("m.o.r.o.n")), (1002, text() + " i d i o t"), (1003, "y" * 20_000), (1004, None), (1005, ""), (1006, "idiot " + text() * 200)]
    docs = spark.createDataFrame(rows + odd, DOCS).withColumn("score", F.lit("clash")).withColumn("toxic", F.lit(0))
    machine = train_toxic_words(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, machine).collect()}
    unseen = range(400, 600)
    assert sum(got[k].predicted != (k % 4 == 0) for k in unseen) <= 2
    assert [got[k].predicted for k in range(1000, 1007)] == [1, 1, 1, 0, 0, 0, 1]
    kept = {r.doc_id for r in drop_toxic(docs, machine).collect()}
    assert kept == {k for k, r in got.items() if not r.predicted}


def test_toxicity_without_labels_or_rows(spark):
    docs, none = spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([], "doc_id long, toxic int")
    assert train_toxic_words(docs, none) is None
    assert score_toxicity(docs, None).first().predicted == 0 and drop_toxic(docs, None).count() == 1


@pytest.mark.parametrize("toxic, clean", [("", "fine words here"), ("same words", "same words"), (None, ""), ("?!", "a b")])
def test_toxicity_learns_nothing_where_nothing_tells(spark, toxic, clean):
    docs = spark.createDataFrame([(k, toxic if k % 2 else clean) for k in range(40)], DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    machine = train_toxic_words(docs, labels)
    assert machine is None and score_toxicity(docs, machine).where("predicted = 0").count() == 40


def test_fast_kernel_is_that_of_all_sequences():
    """Likeness against plain enumeration of all common sequences of letters."""
    words = ["idiot", "i-d-i-o-t", "idot", "banana", "xyz", "ab", "toidi"]

    def kernel(one, two):
        return sum(toxicity.DECAY ** (p[-1] - p[0] + q[-1] - q[0]) for p in combinations(range(len(one)), toxicity.ORDER)
                   for q in combinations(range(len(two)), toxicity.ORDER) if all(one[a] == two[b] for a, b in zip(p, q)))

    want = [[kernel(a, b) / math.sqrt(kernel(a, a) * kernel(b, b)) if len(a) >= toxicity.ORDER else 0 for b in words if len(b) > 2] for a in words]
    assert np.allclose(toxicity.likeness(words, [w for w in words if len(w) > 2]), want, atol=1e-5)


@pytest.fixture(scope="module")
def pieces():
    return piece_vocabulary()


def test_tokens_are_those_of_the_model_and_give_back_the_text(spark, pieces):
    rng = random.Random(3)
    parts = ["a", "the ", " ", "   ", "tion", "é", "漢", "字", "🙂", "\n", "http://", "==", "x", "Th", "</s>"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 30, 300, 2_000]))) for _ in range(60)]
    texts += ["nospaces" * 400, " ", "\x00", "a▁b " * 200, "▁", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("tokens", F.lit("clash")).withColumn("n", F.lit(0))
    got = encode_texts(docs, pieces, chunk_chars=150).withColumn("back", decode_tokens(F.col("tokens"), pieces)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.back == text
        if "▁" not in text and "\x00" not in text:
            assert row.tokens == model.encode(text), text[:80]


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = (centres[rng.integers(0, 6, 1500)] + 0.6 * rng.standard_normal((1500, 16))) * rng.uniform(0.5, 2, (1500, 1))
    vectors[1000:1400] = vectors[999]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0]), (None, [1.0] * 16), (2100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cell", F.lit("clash"))
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), cell_rows=200).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == set(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 20 and all(scores[i] == s for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 20 * len(got)
    few = table.where("vec_id in (0, 20, 40)")
    assert nearest_neighbours(few, few.union(few)).count() == 6  # a repeated query asks once
    assert nearest_neighbours(few, few).count() == 6 and nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
