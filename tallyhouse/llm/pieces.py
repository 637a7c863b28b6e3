"""Encoding text to the tokens of a SentencePiece BPE model, and back.

Encoding is a search for a path over a text whose steps are pieces of the
vocabulary. For byte-pair encoding a path is right exactly if each two pieces
next to each other are what the merges make of those two alone. So steps score
0 where that holds and minus infinity elsewhere, and the path with the largest
sum is the encoding.

This makes very long texts a parallel scan. A text is cut into chunks anywhere.
A chunk's state is the piece that lies across its edge, and for each state at
its left and its right edge the chunk gives the best score between them. These
matrices combine by maximum and sum, in any grouping; that settles the piece at
every edge, and each chunk then finds its own pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored

SPACE = "▁"
#: A unit: spaces and the characters up to the next space. No piece joins two.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Different units, and pairs of pieces, that a worker remembers.
REMEMBERED, PAIRS = 250_000, 100_000
#: Characters of a short unit.
SHORT = 64
#: Texts encoded at a time, so that a task holds few tokens.
TEXTS = 1_000


class Pieces:
    """The vocabulary of a BPE model with byte pieces for other characters."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        self.strings = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.strings[i]: i for i in plain}
        self.scores = {self.strings[i]: model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.longest = max(map(len, self.ids))
        content = {i: self.strings[i].replace(SPACE, " ").encode() for i in plain}
        content |= {piece: bytes([i]) for i, piece in enumerate(self.bytes)}
        self.content = [content.get(i, b"") for i in every]
        self.remembered: dict[str, list[int]] = {}
        self.fit = lru_cache(PAIRS)(self._fit)

    def __reduce__(self):
        return _pieces_from, (self.strings, self.ids, self.scores, self.bytes, self.longest, self.content)

    def merge(self, text: str) -> list[str]:
        """What the merges make of a short text: the best-scored pair first, then the leftmost."""
        score, none = self.scores.get, -np.inf
        parts = list(text)
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], none)
        return parts

    def _fit(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def path(self, text: str) -> tuple[list[str], list[str]]:
        """For each length of a beginning of ``text``, the first and the last
        piece of its encoding. A character outside the vocabulary is a piece
        of its own."""
        first, last = [""] * (len(text) + 1), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if (piece in self.ids or start == end - 1) and (last[start] or not start) and self.fit(last[start], piece):
                    first[end], last[end] = first[start] or piece, piece
                    break
        return first, last

    def unit(self, text: str) -> list[int]:
        """The tokens of one unit: by the merges themselves if it is short, as
        their time grows with the square of its length, else by its path."""
        if len(text) <= SHORT:
            parts = self.merge(text)
        else:
            last, end, parts = self.path(text)[1], len(text), []
            while end:
                parts.append(last[end])
                end -= len(last[end])
            parts.reverse()
        out: list[int] = []
        for piece in parts:
            out += [self.ids[piece]] if piece in self.ids else [self.bytes[byte] for byte in piece.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        """The tokens of a marked text, in which spaces are written as the model has them."""
        out: list[int] = []
        remembered = self.remembered
        for unit in UNIT.findall(text):
            tokens = remembered.get(unit)
            if tokens is None:
                tokens = self.unit(unit)
                if len(unit) <= 32:
                    if len(remembered) >= REMEMBERED:
                        remembered.clear()
                    remembered[unit] = tokens
            out += tokens
        return out

    def encode_text(self, text: str) -> list[int]:
        """The tokens of a text."""
        out: list[int] = []
        for k, section in enumerate(marked_sections(text)):
            out += self.sign() if k else []
            out += self.encode(section)
        return out

    def sign(self) -> list[int]:
        """The model's sign for a space where a text itself holds it, in bytes."""
        return [self.bytes[byte] for byte in SPACE.encode()]

    def decode(self, tokens) -> str:
        """The text that ``encode_text`` was given."""
        return b"".join([self.content[token] for token in tokens])[1:].decode(errors="replace")


_SHARED: dict[tuple, Pieces] = {}


def _pieces_from(*parts) -> Pieces:
    """A worker keeps one object for each vocabulary, with what it remembers, from task to task."""
    key = (len(parts[0]), hash(tuple(parts[0])))
    if key not in _SHARED:
        pieces = Pieces.__new__(Pieces)
        pieces.strings, pieces.ids, pieces.scores, pieces.bytes, pieces.longest, pieces.content = parts
        pieces.remembered, pieces.fit = {}, lru_cache(PAIRS)(pieces._fit)
        _SHARED[key] = pieces
    return _SHARED[key]


def marked_sections(text: str) -> list[str]:
    """A text as the model has it, with a space in front and its own sign for
    spaces, cut where the text itself holds that sign."""
    first, *rest = text.split(SPACE)
    return [section.replace(" ", SPACE) for section in (" " + first if text else "", *rest)]


def encode_texts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 50_000, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: ``id_col``, the columns ``keep`` and ``tokens``
    (array of int).

    Tokens are those of the model without marks for begin and end. A NULL or
    empty text has none. Only the sign that the model uses for a space is
    written differently where it stands in a text itself, in bytes, so that
    ``decode_tokens`` gives back every text exactly. Texts over
    ``chunk_chars`` characters (100 at least) are worked on in chunks. Repeated rows give
    repeated results.
    """
    rows = docs.select(F.struct(id_col, *keep).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    long = F.char_length("text") > chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                some = batch.slice(start, TEXTS)
                tokens = [np.array(pieces.encode_text(text.as_py()), np.int32) for text in some.column(1)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(tokens, pa.list_(pa.int32()))], ["row", "tokens"])

    kind = rows.schema["row"].dataType.simpleString()
    short = rows.where(~long).mapInArrow(whole, f"row {kind}, tokens array<int>")
    return short.unionByName(_encode_long(rows.where(long), pieces, chunk_chars)).select("row.*", "tokens")


def decode_tokens(tokens: Column, pieces: Pieces) -> Column:
    """The text of each array of tokens that ``encode_texts`` made."""
    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda tokens: pieces.decode(tokens.tolist()), na_action="ignore")

    return decode(tokens)


def _encode_long(rows: DataFrame, pieces: Pieces, size: int) -> DataFrame:
    """Encode long texts chunk by chunk, spread over tasks."""
    reach, place = pieces.longest, "n long, section int, chunk int"

    def cut(batches):
        for batch in batches:
            for n, text in zip(batch["n"], batch["text"], strict=True):
                for k, section in enumerate(marked_sections(text)):
                    for chunk, (at, end) in enumerate(chunk_bounds(len(section), size)):
                        begin = max(0, at - reach)
                        yield pd.DataFrame({"n": [n], "section": [k], "chunk": [chunk], "at": [at - begin], "size": [end - at],
                                            "part": [section[begin:end + reach]]})

    def transfer(batches):
        for batch in batches:
            scores = [chunk_scores(pieces, *row) for row in zip(batch["part"], batch["at"], batch["size"], strict=True)]
            left, right, score = zip(*scores, strict=True) if scores else ([], [], [])
            yield batch[["n", "section", "chunk"]].assign(left=left, right=right, scores=score)

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        return settle_edges(group.sort_values("chunk"))

    def trace(batches):
        for batch in batches:
            tokens = [(pieces.sign() if r.section and not r.chunk else []) + trace_chunk(pieces, r.part, r.at, r.size, r.enter, r.leave)
                      for r in batch.itertuples()]
            yield batch[["n", "section", "chunk"]].assign(tokens=tokens)

    numbered = stored(rows.withColumn("n", F.monotonically_increasing_id()), "long-texts")
    chunks = numbered.select("n", "text").mapInPandas(cut, f"{place}, at int, size int, part string")
    chunks = stored(chunks.repartition("n", "section", "chunk"), "text-chunks")
    edges = chunks.where("size > 0").mapInPandas(transfer, f"{place}, left array<int>, right array<int>, scores array<float>")
    edges = edges.groupBy("n", "section").applyInPandas(settle, f"{place}, enter int, leave int")
    traced = (chunks.join(edges, ["n", "section", "chunk"], "left").fillna(0, ["enter", "leave"])
              .mapInPandas(trace, f"{place}, tokens array<int>"))
    tokens = traced.groupBy("n").agg(F.sort_array(F.collect_list(F.struct("section", "chunk", "tokens"))).alias("chunks"))
    return (numbered.select("n", "row").join(tokens, "n")
            .select("row", F.flatten(F.transform("chunks", lambda c: c["tokens"])).alias("tokens")))


def chunk_bounds(length: int, size: int) -> list[tuple[int, int]]:
    """Begin and end of each chunk. The last takes the rest, so no piece is longer than a chunk."""
    cuts = [*range(0, max(1, length - size + 1), size), length]
    return list(zip(cuts, cuts[1:], strict=False))


#: A state at an edge: 64 times the characters of the piece before the edge, plus those after it.
#: 0 stands for the begin of a text, where no piece ends.
STATE = 64


def edge_states(pieces: Pieces, part: str, edge: int) -> list[int]:
    """All states that the edge at this place can have."""
    if not edge:
        return [0]
    return [(edge - a) * STATE + b - edge for a in range(max(0, edge - pieces.longest), edge)
            for b in range(edge, min(len(part), a + pieces.longest) + 1) if part[a:b] in pieces.ids or b - a == 1]


def chunk_scores(pieces: Pieces, part: str, at: int, size: int) -> tuple[list[int], list[int], list[float]]:
    """The states of both edges and, row by row, the best score between them.
    ``part`` holds the chunk from ``at`` on and what pieces may reach around it."""
    end = at + size
    lefts, rights = edge_states(pieces, part, at), edge_states(pieces, part, end)
    stops = sorted({end - right // STATE for right in rights})
    between = {begin: _between(pieces, part, begin, stops) for begin in {at + left % STATE for left in lefts}}
    scores = []
    for left in lefts:
        begin = at + left % STATE
        before = part[at - left // STATE:begin]
        for right in rights:
            stop = end - right // STATE
            after = part[stop:end + right % STATE]
            first, last = between[begin].get(stop, (None, None))
            fits = first is not None and pieces.fit(before, first or after) and (not last or pieces.fit(last, after))
            scores.append(0.0 if fits else -np.inf)
    return lefts, rights, scores


def _between(pieces: Pieces, part: str, begin: int, stops: list[int]) -> dict[int, tuple[str, str]]:
    """First and last piece of the encoding from ``begin`` to each of
    ``stops``, empty where nothing lies between."""
    later = [stop for stop in stops if stop > begin]
    out = {begin: ("", "")} if begin in stops else {}
    if later:
        # No piece passes the begin of a unit, so only the units at both ends matter.
        def opens(k):
            return part[k] == SPACE != part[k - 1]

        head = next((k for k in range(begin + 1, later[0]) if opens(k)), None)
        tail = next(k for k in range(later[0] - 1, begin - 1, -1) if k == begin or opens(k))
        firsts, lasts = pieces.path(part[tail:later[-1]])
        lead = pieces.path(part[begin:head])[0][-1] if head else None
        out |= {stop: (lead or firsts[stop - tail], lasts[stop - tail]) for stop in later}
    return out


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The best scores over two neighbouring chunks: a matrix product of maximum and sum."""
    return (left[:, :, None] + right[None]).max(1)


def settle_edges(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state at both edges of each chunk of a text, by scans over the chunks' matrices from both ends."""
    matrices = [np.array(r.scores).reshape(len(r.left), len(r.right)) for r in chunks.itertuples()]
    before = list(accumulate(matrices, combine))
    after = list(accumulate(reversed(matrices), lambda done, one: combine(one, done)))[::-1]
    states = [0]
    for k, right in enumerate(chunks["right"]):
        best = before[k].max(0) + (after[k + 1].max(1) if k + 1 < len(after) else 0)
        states.append(int(right[int(np.argmax(best))]))
    return chunks[["n", "section", "chunk"]].assign(enter=states[:-1], leave=states[1:])


def trace_chunk(pieces: Pieces, part: str, at: int, size: int, enter: int, leave: int) -> list[int]:
    """The tokens that begin in a chunk, given the pieces across its edges."""
    end = at + size
    begin, stop = at + int(enter) % STATE, end - int(leave) // STATE
    return pieces.encode(part[begin:stop]) + pieces.unit(part[stop:end + int(leave) % STATE])
