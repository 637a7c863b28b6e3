"""Scoring documents for toxicity by the words they hold, insults written with
gaps or inserted characters included.

Words are compared by a subsequence kernel: two words are alike if they share
many short sequences of letters in the same order, the more the closer the
letters stand, whatever lies between. A support vector machine over it is made
linear by the Nystroem method, which describes a word by its likeness to some
landmark words. Labels belong to documents, so the machine first learns from
words that set toxic documents apart, and then again from the harmless words
that it took for insults. A document's score follows from its worst word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored

ORDER, DECAY = 3, 0.7  # letters in a sequence, and its weight for each place that it spans
WINDOW = 20  # longer words are looked at in overlapping windows
BATCH = 256  # words scored at a time
PAIRS = 4_000_000  # pairs of letters compared at a time
REMEMBERED = 700_000  # words whose scores a worker remembers
TEXTS = 500  # texts whose words a worker holds at a time
SPREAD = 1_000  # words, the most frequent insults first, that landmarks are picked from
EDGES = ".,;:!?\"'()[]{}<>«»“”„’…-*_"
SPELLED = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")  # a word written letter by letter


def text_words(text: str) -> set[str]:
    """The different words of a text in lower case; letters that stand alone in a row also make a word."""
    text = text.lower()
    return {*text.split(), *("".join(found.split()) for found in SPELLED.findall(text))}


def likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised subsequence kernel of each word (up to WINDOW letters) and landmark."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    longest = max(map(len, landmarks))
    marks = _letters(landmarks, longest)
    own = _with_themselves(marks)
    by_length: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_length.setdefault(len(word), []).append(k)
    for length, at in by_length.items():
        together = max(1, PAIRS // max(1, length * longest * len(landmarks)))
        for start in range(0, len(at), together) if length >= ORDER else []:
            some = at[start:start + together]
            letters = _letters([words[k] for k in some], length)
            value = _gapped(letters[:, None, :, None] == marks[None, :, None, :])
            out[some] = value / np.sqrt(_with_themselves(letters)[:, None] * own)
    return out


@cache
def _sequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all sequences of ORDER letters in a word, and what each counts."""
    places = np.array([*combinations(range(length), ORDER)], int).reshape(-1, ORDER).T
    return places, (DECAY ** (places[-1] - places[0])).astype(np.float32)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Character codes by place and word; places after a word's end hold 0."""
    padded = "".join([word.ljust(length, "\0") for word in words]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(padded, np.uint32).reshape(len(words), length).T


def _with_themselves(letters: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself."""
    same = (letters[:, None] == letters) & (letters > 0)
    return np.maximum(_gapped(same[..., None])[:, 0], 1e-9)


def _gapped(same: np.ndarray) -> np.ndarray:
    """Sum over all common sequences of ORDER letters of DECAY to the places
    they span. ``same`` tells for each letter of a word and of a landmark, and
    for each pair of these, whether the letters agree."""
    letters, others = same.shape[:2]
    same = same.astype(np.float32)
    value = same
    for _ in range(ORDER - 1):
        value = np.matmul(_earlier(others), value.reshape(letters, others, -1))
        value = (_earlier(letters) @ value.reshape(letters, -1)).reshape(same.shape)
        value *= same
    return value.sum((0, 1))


def _earlier(places: int) -> np.ndarray:
    """DECAY to the distance of each place to the ones before it."""
    at = np.arange(places)
    return np.tril(DECAY ** np.subtract.outer(at, at).clip(0), -1).astype(np.float32)


class ToxicWords:
    """The support vector machine. What it gives to the likeness to each
    landmark is added up for every sequence of letters, so that scoring a word
    takes its own sequences alone, however many landmarks there are."""

    def __init__(self, landmarks: list[str], words: list[str], toxic: np.ndarray):
        self.slope, self.offset = 1.0, 0.0
        alike = likeness(landmarks, landmarks).astype(float)
        values, vectors = np.linalg.eigh(alike)
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        weights, self.bias = _squared_hinge(likeness(words, landmarks) @ whiten, toxic)
        self.alphabet = np.unique([ord(letter) for mark in landmarks for letter in mark]).astype(np.uint32)
        table = np.zeros((len(self.alphabet) + 1,) * ORDER)
        for mark, weight in zip(landmarks, whiten @ weights, strict=True):
            letters = _letters([mark], len(mark))
            places, decay = _sequences(len(mark))
            np.add.at(table, tuple(self._codes(letters)[places, 0]), decay * weight / np.sqrt(_with_themselves(letters)))
        self.table = table.astype(np.float32)

    def _codes(self, letters: np.ndarray) -> np.ndarray:
        """The place of each letter in the landmarks' alphabet, from 1 on; 0 for others."""
        at = np.searchsorted(self.alphabet, letters).clip(max=len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at + 1, 0)

    def margins(self, words: list[str]) -> np.ndarray:
        """The signed distance of each word; of a long word, that of its worst window."""
        by_length: dict[int, tuple[list[str], list[int]]] = {}
        for k, word in enumerate(words):
            word = word.strip(EDGES)
            # A word with signs inserted is also looked at without them.
            for form in (word,) if word.isalnum() else (word, "".join(filter(str.isalnum, word))):
                for piece in _windows(form):
                    some, owners = by_length.setdefault(len(piece), ([], []))
                    some.append(piece)
                    owners.append(k)
        out = np.full(len(words), float(self.bias))
        side = len(self.alphabet) + 1
        for length, (pieces, owners) in by_length.items():
            places, decay = _sequences(length)
            for start in range(0, len(pieces), BATCH) if length >= ORDER else []:
                letters = _letters(pieces[start:start + BATCH], length)
                first, second, third = self._codes(letters)[places]
                value = decay @ self.table.ravel()[(first * side + second) * side + third]
                np.maximum.at(out, owners[start:start + BATCH], value / np.sqrt(_with_themselves(letters)) + self.bias)
        return out

    def worst(self, texts: list[str]) -> np.ndarray:
        """The largest margin among each text's words; without words, that of an empty one."""
        key = self.table.tobytes()
        if key not in _REMEMBERED:
            _REMEMBERED.clear()  # a worker outlives the machines of earlier jobs
        remembered = _REMEMBERED.setdefault(key, {})
        out = np.empty(len(texts))
        for start in range(0, len(texts), TEXTS):
            if len(remembered) > REMEMBERED:
                remembered.clear()
            remembered[""] = float(self.bias)
            held = [text_words(text) or {""} for text in texts[start:start + TEXTS]]
            new = list(set().union(*held) - remembered.keys())
            remembered.update(zip(new, self.margins(new).tolist(), strict=True))
            out[start:start + TEXTS] = [max(map(remembered.__getitem__, words)) for words in held]
        return out

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))


#: Scores of words by the machine that gave them, kept by a worker from task to task.
_REMEMBERED: dict[bytes, dict[str, float]] = {}


def _squared_hinge(x: np.ndarray, toxic: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine by Newton's method. Both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    y = np.where(toxic, 1.0, -1.0)
    each = cost * np.where(toxic, len(y) / max(1, 2 * toxic.sum()), len(y) / max(1, 2 * (~toxic).sum()))
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], each[inside]
        new = np.linalg.solve(ridge + (a.T * c) @ a, (a.T * c) @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if _ > 15 else new
    return w[:-1], float(w[-1])


def train_toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      toxic_col: str = "toxic", sample_docs: int = 8_000, landmarks: int = 64,
                      harmless: int = 6_000, insults: int = 1_000, telling: int = 20_000) -> ToxicWords | None:
    """Learn from up to ``sample_docs`` labelled documents, chosen by a hash of
    their id; None if there are no toxic or no other ones among them.

    ``labels`` has ``id_col`` and ``toxic_col`` (1 for toxic, 0 for not);
    rows with a NULL in either are left out. ``landmarks`` bounds the words
    that the machine is made of, ``insults`` and ``harmless`` those it learns
    from, and ``telling`` those among which insults are looked for, the most
    telling first. None is also returned if no word tells toxic texts apart.
    """
    chosen = (labels.select(F.col(id_col).alias("of"), (F.col(toxic_col) == 1).alias("toxic")).dropna()
              .orderBy(F.xxhash64("of"), "of").limit(sample_docs))
    sample = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), F.col("id") == F.col("of")).select("toxic", "text"), "toxic-sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["toxic"]].assign(word=batch["text"].map(_spelled)).explode("word").dropna()

    bad, good = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    words = stored(sample.mapInPandas(spell, "toxic boolean, word string").groupBy("word")
                   .agg(bad.alias("bad"), good.alias("good")), "word-counts")
    apart = words.select("word", _evidence(F.col("bad"), F.col("good"), sizes[True], sizes[False]).alias("evidence"))
    apart = apart.where("evidence > 8").orderBy(F.desc("evidence"), "word").limit(telling).collect()
    evidence = {row["word"]: row["evidence"] for row in apart}

    def witness(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The word of each toxic text that tells most. Copies of a text make all its words look telling, but only one counts."""
        for batch in batches:
            best = batch["text"].map(lambda text: max(((evidence.get(word, 0), word) for word in _spelled(text)), default=(0, "")))
            yield pd.DataFrame({"word": pd.Series([word for found, word in best if found], dtype=object)})  # text, also without rows

    witnesses = sample.where("toxic").mapInPandas(witness, "word string").groupBy("word").count()
    abuse = [row["word"] for row in witnesses.where("count > 1").orderBy(F.desc("count"), "word").limit(insults).collect()]
    clean = words.where("good > 0 and bad <= good")
    taught = [r["word"] for r in clean.orderBy(F.xxhash64("word")).limit(harmless).collect()]
    if not abuse or not taught:
        return None
    marks = _spread(abuse, landmarks // 2)
    marks += _spread(taught, landmarks - len(marks))
    machine = _machine(marks, abuse, taught)
    for _ in range(2):  # learn from the harmless words that look most like insults, too
        def suspect(batches: Iterator[pd.DataFrame], machine: ToxicWords = machine) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[["word"]].assign(margin=machine.margins(batch["word"].tolist()))

        hard = clean.mapInPandas(suspect, "word string, margin double").orderBy(F.desc("margin"), "word").limit(harmless // 2)
        taught = list(dict.fromkeys([*taught, *(r["word"] for r in hard.collect())]))
        machine = _machine(marks, abuse, taught)
    scored = _margins(sample, machine, "toxic boolean", "toxic").toPandas()
    machine.slope, machine.offset = _calibrate(scored["margin"].to_numpy(), scored["toxic"].to_numpy(bool))
    return machine


def _spelled(text: str) -> list[str]:
    """The different words of a text as the machine sees them, long ones in windows, without very short ones."""
    return sorted({piece for found in text_words(text) for piece in _windows(found.strip(EDGES)) if len(piece) >= ORDER})


def _windows(word: str) -> list[str]:
    """A word, or overlapping windows that cover all of a long one."""
    return [word[start:start + WINDOW] for start in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]


def _evidence(bad, good, all_bad: int, all_good: int):
    """How surely a word comes more often in toxic documents: the G statistic, 0 if it doesn't."""
    share = all_bad / (all_bad + all_good)
    n = bad + good
    g = 2 * (bad * F.log(bad / (n * share)) + F.when(good > 0, good * F.log(good / (n * (1 - share)))).otherwise(0))
    return F.when(bad > n * share, g).otherwise(0)


def _spread(words: list[str], count: int) -> list[str]:
    """``count`` words that are as unlike each other as can be, the first one included."""
    words = list(dict.fromkeys(words))[:SPREAD]
    alike = likeness(words, words)
    chosen, nearest = [0], alike[0].copy()
    while len(chosen) < min(count, len(words)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, alike[chosen[-1]])
        nearest[chosen] = 2
    return [words[k] for k in chosen]


def _machine(marks: list[str], insults: list[str], taught: list[str]) -> ToxicWords:
    return ToxicWords(marks, insults + taught, np.arange(len(insults) + len(taught)) < len(insults))


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to probabilities. As
    in Platt's method, targets stay a little off 0 and 1."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        w = w - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def _margins(rows: DataFrame, machine: ToxicWords, kind: str, name: str) -> DataFrame:
    """(``name``, margin) of every row of (``name``, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                some = batch.slice(start, TEXTS)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(machine.worst(some.column(1).to_pylist()))], [name, "margin"])

    return rows.select(name, "text").mapInArrow(run, f"{kind}, margin double")


def score_toxicity(docs: DataFrame, machine: ToxicWords | None, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """One row per input row: ``id_col``, ``score`` (probability that the text
    is toxic) and ``predicted`` (1 from ``threshold`` on, else 0).

    Only the text counts, all of it. NULL and empty texts are scored as a text
    without insults. Without a machine, as nothing could be learned, all scores
    are 0. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if machine is None:
        scored = rows.select("id", F.lit(0.0).alias("score"))
    else:
        margin = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), machine.slope * F.col("margin") + machine.offset))
        scored = _margins(rows, machine, f"id {rows.schema['id'].dataType.simpleString()}", "id").select(
            "id", (1 / (1 + F.exp(-margin))).alias("score"))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, machine: ToxicWords | None, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    if machine is None:
        return docs

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.probability(machine.worst(texts.tolist())))

    return docs.where(probability(F.coalesce(text_col, F.lit(""))) < threshold)
