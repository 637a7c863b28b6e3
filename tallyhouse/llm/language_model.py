"""Scoring texts by a bigram model with deleted interpolation.

The probability of a token mixes its share after the word before it, its share
of all tokens and an equal share for every known token. How much each counts
depends on how often the word before was seen. The mixture weights are learned
by expectation-maximisation on blocks of the corpus whose own counts are taken
out first, so they reflect text that the counts have not seen.

Documents are dealt into blocks. A block asks for the corpus counts of its
different n-grams once, however often they occur in it, in the order of their
keys; the answer then needs counts alone. So what moves between machines grows
in line with the corpus, and no table of n-grams has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored

#: Keys of the marks before and after a text. Words are known by their XXH64.
BEGIN, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Ratios of probabilities are binned by this part of an octave to learn the weights.
BINS_AN_OCTAVE = 8
#: Texts whose words are held at a time.
TEXTS = 250
#: Tokens whose probabilities are worked out at a time.
TOKENS = 200_000
#: One block in so many is held out to learn the weights.
HELD_OUT = 10


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn",
                block_bytes: int = 12 << 20) -> DataFrame:
    """One row per input row: ``id_col``, ``learn_col``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows with a true ``learn_col`` are what the model learns from; all rows are
    scored. Tokens are words (runs of characters other than ASCII white space,
    A-Z in lower case) and one end for each text. ``n_known`` counts tokens
    that occur in what was learned from, ``train_tokens`` all tokens there.
    ``score`` is the model's log10 probability of the text and ``base_score``
    that of single tokens with half a count added to each known one and to
    one that stands for all others.

    A NULL text is empty and consists of the end alone. A NULL ``learn_col``
    is false. Repeated rows are scored, and learned from, as often as they
    occur. Other columns are not read. ``block_bytes`` sets how much text a
    task works on.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn_col, F.lit(False)).alias("learn"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(2 * HELD_OUT, -(-size // block_bytes))
    ranges = 1 << (2 * size // block_bytes).bit_length()
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    asked = blocked.groupBy("block").applyInPandas(
        lambda group: _ask(group, ranges), "block long, size int, keys_from long, keys binary, counts binary")
    answers = stored(asked.groupBy("size", "keys_from").applyInPandas(
        _answer, "block long, size int, keys_from long, counts binary, tokens long, types long"), "ngram-counts")
    tokens, types = answers.where("size = 1").agg(F.sum("tokens"), F.sum("types")).first()
    corpus = _Corpus(tokens or 0, types or 0)

    def over(which, run, schema: str) -> DataFrame:
        held = answers.where(which).select("block", "size", "keys_from", "counts")
        return blocked.where(which).groupBy("block").cogroup(held.groupBy("block")).applyInPandas(run, schema)

    cells = over(F.col("block") % HELD_OUT == 0, lambda group, held: corpus.held_out_cells(group, held), "after int, one int, two int, n long")
    cells = cells.groupBy("after", "one", "two").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(cells)
    kind = rows.schema["id"].dataType.simpleString()
    scored = over(F.lit(True), lambda group, held: corpus.scores(group, held, weights),
                  f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), F.col("learn").alias(learn_col), "n_tokens", "n_known",
                         F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")


class _Block:
    """The tokens of a block of texts, each text led by BEGIN and closed by END."""

    def __init__(self, group: pd.DataFrame):
        parts = [_marks(group["text"].iloc[start:start + TEXTS]) for start in range(0, len(group), TEXTS)]
        marks, lengths = (np.concatenate(some) for some in zip(*parts, strict=True))
        del parts
        self.starts = np.cumsum(lengths) - lengths
        self.is_token = np.ones(len(marks), bool)
        self.is_token[self.starts] = False
        pairs = np.zeros_like(marks)
        for start in range(1, len(marks), TOKENS):
            end = min(start + TOKENS, len(marks))
            pairs[start:end] = _mixed(marks[start - 1:end - 1], marks[start:end])
        # Different n-grams in the order of their keys, and which one stands at each place.
        self.keys, self.at = {}, {}
        self.keys[1], self.at[1] = _numbered(marks)
        pairs = pairs[self.is_token]
        del marks
        self.keys[2], self.at[2] = _numbered(pairs)
        self.learn = np.repeat(group["learn"].to_numpy(bool), lengths)

    def stretches(self) -> Iterator[tuple[int, int]]:
        """Ranges of texts with about TOKENS tokens each, so that little is worked out at a time."""
        cuts = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.is_token), TOKENS)))
        yield from zip(cuts, [*cuts[1:], len(self.starts)])

    def own(self, size: int) -> np.ndarray:
        """How often each n-gram occurs in texts of this block that are learned from."""
        learn = self.learn if size == 1 else self.learn[self.is_token]
        return np.bincount(self.at[size][learn], minlength=len(self.keys[size]))


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and which one stands at each place."""
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    at = np.empty(len(keys), np.int32)
    at[order] = np.cumsum(first, dtype=np.int32) - 1
    return keys[first], at


def _marks(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens of some texts, and how many each text has."""
    words: list[bytes] = []
    lengths = []
    for text in texts:
        found = text.lower().split()
        lengths.append(len(found) + 2)
        words += found
    coded = pa.array(words, pa.binary()).dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(word.as_py()) for word in coded.dictionary], np.uint64)
    ends = np.cumsum(lengths)
    marks, inside = np.full(ends[-1], END), np.ones(ends[-1], bool)
    marks[ends - lengths] = BEGIN
    inside[ends - lengths] = inside[ends - 1] = False
    if words:
        marks[inside] = known[coded.indices.to_numpy()]
    return marks, np.array(lengths)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One well-spread key for each pair of keys."""
    key = first * np.uint64(0xBF58476D1CE4E5B9) + second
    key = (key ^ key >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return key ^ key >> np.uint64(29)


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, all lowest bytes first: the many zeros then compress well."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64)


def _ask(group: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """A row for each range of keys: the block's n-grams there and its own counts."""
    pa.default_memory_pool().release_unused()  # what earlier batches took
    block, out = _Block(group), []
    for size, keys in block.keys.items():
        own, part = block.own(size), (keys >> np.uint64(32)).astype(np.int64) * ranges >> 32
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(keys)]))
        out += [(group["block"].iloc[0], size, part[a], keys[a:b].tobytes(), _packed(own[a:b]))
                for a, b in zip(cuts, cuts[1:], strict=False)]
    return pd.DataFrame(out, columns=["block", "size", "keys_from", "keys", "counts"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The corpus counts of what each block asked for in one range of keys."""
    keys = [np.frombuffer(data, np.uint64) for data in asked["keys"]]
    different, at = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([_unpacked(data) for data in asked["counts"]])
    totals = np.zeros(len(different), np.int64)
    np.add.at(totals, at, own)
    counted = totals[different != BEGIN]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out = asked[["block", "size", "keys_from"]].assign(
        counts=[_packed(part) for part in np.split(totals[at], cuts)], tokens=0, types=0)
    out.iloc[0, [4, 5]] = [counted.sum(), np.count_nonzero(counted)]
    return out


@dataclass
class _Corpus:
    """What was learned from: its number of tokens, and of different ones."""

    tokens: int
    types: int

    def _counts(self, group: pd.DataFrame, held: pd.DataFrame) -> tuple[_Block, dict[int, np.ndarray]]:
        block, held = _Block(group), held.sort_values(["size", "keys_from"])
        return block, {size: np.concatenate([_unpacked(data) for data in held["counts"][held["size"] == size]]) for size in (1, 2)}

    def _parts(self, block: _Block, counts: dict[int, np.ndarray], tokens: int, texts: tuple[int, int]):
        """For each token of a range of texts: its count, that of the word
        before, and the two shares that the model mixes, as multiples of the
        equal share. Last, which stretch of the block's tokens this is."""
        first, last = texts
        ends = np.append(block.starts, len(block.is_token))
        inside = block.is_token[ends[first]:ends[last]]
        single = counts[1][block.at[1][ends[first]:ends[last]]]
        here, before = single[inside], single[np.flatnonzero(inside) - 1]
        within = slice(ends[first] - first, ends[last] - last)  # without the BEGINs
        pair = counts[2][block.at[2][within]]
        equal = self.types + 1
        return here, before, here * (equal / max(tokens, 1)), pair * (equal / np.maximum(before, 1)), within

    def held_out_cells(self, group: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """How many tokens have which pair of shares once the block's own counts are out."""
        if not len(group):
            return pd.DataFrame({"after": [], "one": [], "two": [], "n": []})
        block, counts = self._counts(group, held)
        counts = {size: counts[size] - block.own(size) for size in (1, 2)}
        tokens = self.tokens - np.count_nonzero(block.learn & block.is_token)
        learn, out = block.learn[block.is_token], []
        for texts in block.stretches():
            _, before, one, two, within = self._parts(block, counts, tokens, texts)
            cells = pd.DataFrame({"after": context_bucket(before), "one": _bin(one), "two": _bin(two)})[learn[within]]
            out.append(cells.groupby(["after", "one", "two"], as_index=False).size().rename(columns={"size": "n"}))
        return pd.concat(out)

    def scores(self, group: pd.DataFrame, held: pd.DataFrame, weights: np.ndarray) -> pd.DataFrame:
        pa.default_memory_pool().release_unused()  # what earlier batches took
        block, counts = self._counts(group, held)
        begins, out = block.starts - np.arange(len(block.starts)), []  # without the BEGINs
        for texts in block.stretches():
            here, before, one, two, within = self._parts(block, counts, self.tokens, texts)
            zero, first, second = weights[:, context_bucket(before)]
            model = np.log10((zero + first * one + second * two) / (self.types + 1))
            base = np.log10((here + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
            at = begins[slice(*texts)] - within.start
            out.append(pd.DataFrame({
                "n_tokens": np.diff(at, append=len(here)), "n_known": np.add.reduceat((here > 0).astype(np.int64), at),
                "base_score": np.add.reduceat(base, at), "score": np.add.reduceat(model, at)}))
        return pd.concat([group[["id", "learn"]].reset_index(drop=True), pd.concat(out, ignore_index=True)], axis=1)


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else 1 and one more for each doubling."""
    return np.frexp(count.astype(float))[1]


def _bin(ratio: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.round(np.log2(ratio) * BINS_AN_OCTAVE), -9999).astype(np.int32)


def learn_weights(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights of the equal share, the token's share and its share after the
    word before, for each bucket of the latter's count, by
    expectation-maximisation. ``cells`` counts held-out tokens by their binned
    shares. A bucket starts from the weights of all tokens together and counts
    those as ten tokens of its own, so none gets a weight of zero."""
    def share(bins):
        return np.where(bins > -9999, 2.0 ** (bins / BINS_AN_OCTAVE), 0)

    after, n = cells["after"].to_numpy(int), cells["n"].to_numpy(float)
    shares = np.stack([np.ones(len(cells)), share(cells["one"].to_numpy(float)), share(cells["two"].to_numpy(float))])
    common = np.full((3, 1), 1 / 3)
    for _ in range(rounds if len(cells) else 0):
        mixed = common * shares
        common = (mixed / mixed.sum(0) * n).sum(1, keepdims=True) + 1e-3
        common /= common.sum()
    weights = np.repeat(common, 65, axis=1)
    for _ in range(rounds):
        mixed = weights[:, after] * shares
        mixed *= n / mixed.sum(0)
        sums = np.stack([np.bincount(after, row, minlength=65) for row in mixed]) + 10 * common
        weights = sums / sums.sum(0)
    weights[2, 0] = 0  # nothing is known to follow a word never seen
    return weights / weights.sum(0)
