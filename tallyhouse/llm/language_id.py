"""Language identification in two steps: first the family of a text's language,
then the language within the family.

Between any two families, and any two languages of one family, a linear
support vector machine decides by the three-byte sequences of the text; the
side with most votes wins. Closely related languages are thus only told from
each other, by what sets them apart. The machines are trained in parallel, each
by one task from a bounded sample of labelled texts. Scoring adds up a few
weights for each letter, whatever the length of a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of languages by their ISO 639-1 codes. Others are families of their own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl no nb nn sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indo-Aryan": "bn gu hi mr ne pa sd si ur",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Uralic": "et fi hu se",
    "Semitic": "am ar he mt",
    "Celtic": "br cy ga gd",
    "Baltic": "lt lv",
    "Malayic": "id ms",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 1 << 13  # weights of a machine
PIECE = 1 << 20  # bytes of text worked on at a time
EPOCHS, SLACK = 30, 1.0  # passes over the sample, and the cost of a text on the wrong side
UNKNOWN = "und"
#: What isn't a letter in ASCII separates words, like white space.
TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str) -> bytes:
    """The words of a text in lower case, two spaces around them."""
    return b"  " + b" ".join(text.lower().encode("utf-8", "replace").translate(TO_SPACE).split()) + b"  "


def sequences(data: bytes) -> np.ndarray:
    """The feature that each three bytes in a row belong to."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def shares(data: bytes) -> np.ndarray:
    """How much of a text each feature makes up."""
    found = np.bincount(sequences(data), minlength=FEATURES)
    return found / found.sum()


@dataclass
class LanguageMachines:
    """One machine for each pair of families and of languages in a family."""

    languages: dict[str, list[str]]  # by family
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # a column for each pair, its last entry the offset

    def margins(self, texts: list[str]) -> np.ndarray:
        """For each text and pair, how far the text is on the side of the first."""
        sums, counts = np.zeros((len(texts), len(self.pairs))), np.zeros(len(texts))
        pieces: list[bytes] = []
        owners: list[int] = []
        held = 0

        def add() -> None:
            # Pieces are scored in one go; sequences across their borders don't count.
            lengths = np.array([len(piece) for piece in pieces])
            ends = np.cumsum(lengths)
            found = self.weights[sequences(b"".join(pieces))]
            for back in (1, 2):
                found[ends[:-1] - back] = 0
            starts = ends - lengths
            np.add.at(sums, owners, np.add.reduceat(found, starts, axis=0))
            np.add.at(counts, owners, lengths - 2)

        for owner, text in enumerate(texts):
            data = letters(text)
            for start in range(0, len(data) - 2, PIECE):
                pieces.append(data[start:start + PIECE + 2])
                owners.append(owner)
                held += len(pieces[-1])
                if held >= PIECE:
                    add()
                    pieces, owners, held = [], [], 0
        if pieces:
            add()
        return sums / counts[:, None] + self.weights[-1]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, from 0 to 1."""
        margins = self.margins(texts)
        family, sure = self._winners(margins, list(self.languages))
        found = np.empty(len(texts), object)
        for k, members in enumerate(self.languages.values()):
            own = np.flatnonzero(family == k)
            best, certain = self._winners(margins[own], members)
            found[own] = np.array(members, object)[best]
            sure[own] *= certain
        return found.tolist(), sure

    def _winners(self, margins: np.ndarray, sides: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The side that wins most of its pairs, then by the larger margins, and
        its chance against the strongest other side."""
        votes, closest = np.zeros((len(margins), len(sides))), np.full((len(margins), len(sides)), 30.0)
        for one, two in combinations(range(len(sides)), 2):
            margin = np.clip(margins[:, self.pairs.index((sides[one], sides[two]))], -30, 30)
            for side, lead in ((one, margin), (two, -margin)):
                votes[:, side] += (lead > 0) + lead / (100 * len(sides))
                closest[:, side] = np.minimum(closest[:, side], lead)
        best = votes.argmax(axis=1)
        lead = closest[np.arange(len(best)), best]
        return best, np.ones(len(best)) if len(sides) == 1 else 1 / (1 + np.exp(-3 * lead))


def separate(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A linear support vector machine: weights and offset, positive for rows
    marked ``first``. Solved in the dual, one row at a time (Hsieh et al., "A Dual
    Coordinate Descent Method for Large-scale Linear SVM", 2008)."""
    size = np.sqrt((x * x).sum(axis=1).mean())  # makes SLACK mean the same for texts of any kind
    x = np.hstack([x / size, np.ones((len(x), 1))])
    sign, pull, w = np.where(first, 1.0, -1.0), np.zeros(len(x)), np.zeros(x.shape[1])
    norms, order = (x * x).sum(axis=1), np.random.default_rng(0)
    limit = SLACK * len(x) / (2 * np.where(first, first.sum(), (~first).sum()))  # both sides weigh the same
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(x)):
            before = pull[i]
            pull[i] = min(max(before - (sign[i] * (x[i] @ w) - 1) / norms[i], 0), limit[i])
            if pull[i] != before:
                w += (pull[i] - before) * sign[i] * x[i]
                moved = max(moved, abs(pull[i] - before))
        if moved < 1e-3:
            break
    return np.append(w[:-1] / size, w[-1])


def train_languages(docs: DataFrame, sample_docs: int = 500, text_col: str = "text", lang_col: str = "lang") -> LanguageMachines | None:
    """Learn to tell the languages of ``docs`` apart.

    Each machine learns from about ``sample_docs`` texts of each language,
    chosen by their hash, and from a short stretch of each, as short texts are
    the hard ones. Rows whose language is NULL or whose text has no letter are
    not learned from. Languages without such rows are unknown; None is returned
    if there are none at all. Copies of a text count once.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    # One row for each language that the labels name.
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages: dict[str, list[str]] = {}
    for lang in sorted(sizes):
        languages.setdefault(FAMILY_OF.get(lang.lower()[:2], lang), []).append(lang)
    pairs = list(combinations(languages, 2)) + [pair for members in languages.values() for pair in combinations(members, 2)]
    if not pairs:
        return LanguageMachines(languages, [], np.zeros((FEATURES + 1, 0)))
    spark = docs.sparkSession
    chance = spark.createDataFrame([(lang, min(1.0, sample_docs / n)) for lang, n in sizes.items()], "lang string, chance double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(chance), "lang").where(draw < F.col("chance")).select("lang", "text").distinct()
    lessons = [(number, lang, side) for number, pair in enumerate(pairs) for side, name in enumerate(pair)
               for lang in (languages[name] if number < math.comb(len(languages), 2) else [name])]
    lessons = spark.createDataFrame(lessons, "pair int, lang string, side int")

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "lang", "text"])
        read = [letters(text) for text in rows["text"]]
        pick = np.random.default_rng(0)
        short = [b" " + data[(at := int(pick.integers(len(data)))):at + int(pick.integers(20, 100))] + b"  " for data in read]
        x = np.array([shares(data) for data in read + short], np.float32)
        first = np.tile(rows["side"].to_numpy() == 0, 2)
        return pd.DataFrame({"pair": rows["pair"].iloc[:1], "weights": [separate(x, first).tolist()]})

    made = sample.join(F.broadcast(lessons), "lang").groupBy("pair").applyInPandas(train, "pair int, weights array<double>")
    by_pair = {row["pair"]: row["weights"] for row in made.collect()}
    return LanguageMachines(languages, pairs, np.array([by_pair[k] for k in range(len(pairs))]).T.copy())


def identify_languages(docs: DataFrame, machines: LanguageMachines | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    Only the text counts, all of it. Texts that are NULL or have no letter, and
    all texts if no language was learned, are ``und`` with a score of 0.
    Repeated rows give repeated results. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    if machines is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                texts = some.column("text").to_pylist()
                read = [k for k, text in enumerate(texts) if text is not None]
                found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if read:
                    found[read], score[read] = machines.predict([texts[k] for k in read])
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(found, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
