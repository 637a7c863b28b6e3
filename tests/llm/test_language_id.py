from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import language_id as L

TEXT = "doc_id long, text string, lang string"


def test_margins_are_mean_weights_of_all_sequences(monkeypatch):
    """However a text is cut into pieces, and whatever stands next to it."""
    machines = L.LanguageMachines({"A": ["a"], "B": ["b"]}, [("A", "B")], np.random.default_rng(1).standard_normal((L.FEATURES + 1, 1)))
    texts = ["", "é", "One, two; THREE 4 times.", "ж" * 999, "word " * 500 + "ß"]
    plain = [np.append(L.shares(L.letters(text)), 1) @ machines.weights for text in texts]
    for piece in (7, 100, 1 << 20):
        monkeypatch.setattr(L, "PIECE", piece)
        assert np.allclose(machines.margins(texts), plain)


def test_machine_separates_and_weighs_both_sides_alike():
    made = np.random.default_rng(4)
    x = np.vstack([made.random((200, 5)) + [1, 0, 0, 0, 0], made.random((20, 5))])
    first = np.arange(220) < 200
    w = L.separate(x, first)
    right = (x @ w[:-1] + w[-1] > 0) == first
    assert right[first].mean() > 0.9 and right[~first].mean() > 0.9


def test_languages_of_documents_not_learned_from(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = L.identify_languages(docs.where(held_out), L.train_languages(docs.where(~held_out)))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_odd_tables(spark):
    # Made-up texts in two related languages and one of another family.
    rows = [(k, text * (1 + k % 3), lang) for k in range(30) for text, lang in [("the with which ", "en"), ("der und nicht ", "de"), ("qué ñoño está ", "es")]]
    docs = spark.createDataFrame(rows + [(90, None, "fr"), (91, "12 34", "fr"), (92, "the which", None)], TEXT).withColumns(
        {"id": F.lit(1), "pair": F.lit(1), "side": F.lit("x"), "count": F.lit(1)})
    machines = L.train_languages(docs)
    assert machines.languages == {"Germanic": ["de", "en"], "Romance": ["es"]}
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, " 12 ?!", None), (None, "with the", None), (4, "UND NICHT " * 50_000, None),
                                 (4, "ñoño", None), (5, "Ж", None)], TEXT)
    got = [(r.doc_id, r.lang_pred) for r in L.identify_languages(odd, machines).collect()]
    assert got[:6] == [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (4, "de"), (4, "es")] and got[6][1] in ("en", "de", "es")
    assert L.identify_languages(odd.limit(0), machines).count() == 0
    only = L.train_languages(docs.where("lang = 'es'"))
    assert {r.lang_pred for r in L.identify_languages(odd, only).collect()} == {"und", "es"}
    assert L.train_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in L.identify_languages(odd, None).collect()} == {"und"}
