"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

A merge-type model joins the best-ranked adjacent pair again and again. Its result is the only sequence of pieces
in which every two neighbours are *compatible*: merging their joined text again gives back the same two pieces.
So a text can be encoded from left to right: take the longest piece at each position (found with an Aho-Corasick
automaton), keep it if it is compatible with the piece before, else try its next shorter prefix, and step back when
none is left. Positions from which no encoding exists are marked in a bitfield and never tried twice.

No piece of the supported models joins a word to the space after it, so words are encoded one by one, and each
Python worker keeps the ids of recent words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.llm.fingerprints import chunks

SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
WORD_CACHE = 200_000
WORD_LENGTH = 64  # longer words are not kept
PAIR_CACHE = 500_000
DECODE_IDS = 1 << 20


@dataclass
class Vocabulary:
    """Pieces of a model: ``ranks`` of the mergeable ones (lower merges first), their ids and the byte pieces."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    _words: dict[str, bytes] = field(default_factory=dict)
    _pairs: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"ids": self.ids, "ranks": self.ranks, "byte_ids": self.byte_ids, "surfaces": self.surfaces,
                "_words": {}, "_pairs": {}}

    @cached_property
    def parts(self) -> dict[str, tuple[str, str]]:
        """The two pieces whose merge makes each piece. Pieces that merging never reaches are left out."""
        parts: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.ranks, key=self.ranks.get):
            if len(piece) > 1 and (last := self._last_merge(piece)):
                parts[piece] = last
        return parts

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        symbols = list(piece)
        while len(symbols) > 2:
            ranked = [(self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
            rank, at = min(ranked)
            if rank == 1 << 60:
                return None
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols[0], symbols[1]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.parts:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def shorter(self) -> dict[str, str]:
        """The longest proper prefix of each piece that is itself a piece, or its first character."""
        return {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.parts), p[0]) for p in self.parts}

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two pieces again.

        Undoes the merges of both sides from the last to the first. Had the pieces that then touch merged with each
        other before the merge just undone, the boundary would not have survived. Equal ranks merge leftmost first.
        """
        known = self._pairs.get((left, right))
        if known is not None:
            return known
        a, b, limit, result = left, right, float("inf"), None
        while result is None:
            if self.ranks.get(a + b, limit) < limit and a + b in self.parts:
                result = False
                break
            rank_a = self.ranks[a] if a in self.parts else -1
            rank_b = self.ranks[b] if b in self.parts else -1
            if rank_a == rank_b == -1:
                result = True
            elif rank_a > rank_b:
                limit, a = rank_a, self.parts[a][1]
            else:
                limit, b = rank_b + 0.5, self.parts[b][0]
        if len(self._pairs) >= PAIR_CACHE:
            self._pairs.clear()
        self._pairs[left, right] = result
        return result

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text, in order. A character without a piece stands alone."""
        longest = list(text)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece
        pieces: list[str] = []
        failed = bytearray(len(text) // 8 + 1)
        at, piece = 0, longest[0] if text else ""
        while at < len(text):
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not pieces or self.compatible(pieces[-1], piece)):
                pieces.append(piece)
                at = end
                piece = longest[at] if at < len(text) else ""
            elif len(piece) > 1:
                piece = self.shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
        return pieces

    def word_ids(self, word: str) -> bytes:
        """Little-endian 32-bit ids of a word and the spaces before it, without the first of these."""
        found = self._words.get(word)
        if found is None:
            ids = array("i")
            for piece in self.split(SPACE + word.replace(" ", SPACE)):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
            found = ids.tobytes()
            if len(word) <= WORD_LENGTH:  # a text without spaces is one word
                if len(self._words) >= WORD_CACHE:
                    self._words.clear()
                self._words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.word_ids, words))


def load(model_file: str) -> Vocabulary:
    """Read a merge-type model with identity normalisation, a leading space and byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
        raise ValueError("The model must use identity normalisation, add a leading space and keep all spaces")
    every = range(len(model))
    pieces = [model.id_to_piece(i) for i in every]
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
        raise ValueError("The model has pieces that reach over the end of a word")
    surfaces = [b""] * len(pieces)
    byte_ids = [0] * 256
    for i in every:
        if model.is_byte(i):
            byte = int(pieces[i][3:5], 16)
            byte_ids[byte], surfaces[i] = i, bytes([byte])
        elif model.is_unknown(i):
            surfaces[i] = UNKNOWN_SURFACE.encode()
    for i in plain:
        surfaces[i] = pieces[i].replace(SPACE, " ").encode()
    order = sorted((i for i in plain if len(pieces[i]) > 1), key=model.get_score, reverse=True)
    return Vocabulary({pieces[i]: i for i in plain}, {pieces[i]: n for n, i in enumerate(order)}, byte_ids, surfaces)


def _schema(df: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != column] + [T.StructField(column, kind)])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as array<int> column ``ids``, replacing a column of that name.

    Equals the library's own encoding without begin, end or sampling. NULL and empty texts give an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.drop(ids) if ids != text else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, text):
            encoded = [model.encode(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            values = pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32))
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            kept = [(n, batch.column(n)) for n in batch.schema.names if n != ids]
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + [found], [n for n, _ in kept] + [ids])

    return source.mapInArrow(run, _schema(source, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids as column ``text``, replacing a column of that name.

    Bytes that form no character become U+FFFD one by one. NULL ids give an empty text; a NULL id within an array is
    skipped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.surfaces)
    source = docs.drop(text).withColumn(ids, F.coalesce(F.array_compact(ids), F.array().cast("array<int>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(s) for s in shared.value])
        starts = np.concatenate([[0], np.cumsum(lengths)])
        surfaces = np.frombuffer(b"".join(shared.value), dtype=np.uint8)
        for whole in batches:
            ends = whole.column(ids).offsets.to_numpy()[1:] if whole.num_rows else np.zeros(0, np.int64)
            start = 0
            while start < whole.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + DECODE_IDS, side="right")))
                batch = whole.slice(start, stop - start)
                start = stop
                column = batch.column(ids)
                values = column.flatten().to_numpy(zero_copy_only=False)
                size = lengths[values]
                sums = np.concatenate([[0], np.cumsum(size)])
                data = surfaces[np.repeat(starts[values] - sums[:-1], size) + np.arange(sums[-1])].tobytes()
                bounds = sums[column.offsets.to_numpy() - column.offsets[0].as_py()]
                texts = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                texts = [(t[1:] if t[:1] == b" " else t).decode("utf-8", "surrogateescape") for t in texts]
                texts = [t if t.isascii() else re.sub("[\udc80-\udcff]", "�", t) for t in texts]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return source.mapInArrow(run, _schema(source, text, T.StringType()))
