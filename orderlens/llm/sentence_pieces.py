"""SentencePiece BPE encoding and decoding by a table of last tokens.

Every prefix of a word has one last token under BPE. An automaton finds the
pieces that end at a place; the right one is the piece that can stand next to
the last token of what comes before it. The table is filled in one pass, and
the ids are read from it backwards, so a word takes time in proportion to its
length however often one character repeats.

Two tokens can stand next to each other if undoing their merges, latest first,
never shows two facing parts that would have merged with each other before.

The ids equal those of the sentencepiece library for BPE models with byte
fallback, a leading space and no other normalization; other models are refused.
A null or empty text has no tokens. Texts are never cut. Only texts pass through
Python, so ids of documents, repeated rows and other columns stay as they are.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the pieces
NORMAL, BYTE = 1, 6  # types of pieces in a model file

# Encoded words are remembered up to this many, then forgotten and encoded anew when met again.
REMEMBERED_WORDS = 400_000


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """The pieces of a sentencepiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix):
        raise ValueError(f"{path} is not a BPE model with byte fallback and plain normalization")
    return PieceModel([(p.piece, p.score, p.type) for p in model.pieces])


class PieceModel:
    """Ids, merge order and last merges of a vocabulary's pieces."""

    def __init__(self, pieces: list[tuple[str, float, int]]) -> None:
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        byte_ids = {int(piece[1:-1], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.surface = [bytes([int(piece[1:-1], 16)]) if kind == BYTE else
                        piece.replace(SPACE, " ").encode() if kind == NORMAL else b"" for piece, _, kind in pieces]
        # Higher scores merge first. Equal scores share a rank; of those the leftmost pair merges first.
        scores = sorted({score for piece, score, kind in pieces if kind == NORMAL and len(piece) > 1}, reverse=True)
        rank = {score: i for i, score in enumerate(scores)}
        self.rank = {piece: rank[score] for piece, score, kind in pieces if kind == NORMAL and len(piece) > 1}
        self.parts = {piece: parts for piece in self.rank if (parts := self._last_merge(piece))}
        # Spaces start words if no piece has one after another character; line breaks stand alone if in no piece.
        free = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids)
        self.word = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if free else "(?s:.+)"

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merge into ``piece``, or None if its characters end up as other tokens."""
        parts = list(piece)
        while len(parts) > 1:
            found = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not found:
                return None
            at = min(found)[1]
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return None

    def compatible(self, left: str, right: str) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side."""
        rank, parts = self.rank, self.parts
        if left + right in rank:
            return False
        while True:
            left_rank, right_rank = rank.get(left, -1), rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            # Of two merges of equal rank, the one on the right came later.
            if left_rank > right_rank:
                left = parts[left][1]
                if rank.get(left + right, left_rank) < left_rank:
                    return False
            else:
                right = parts[right][0]
                if rank.get(left + right, right_rank + 1) <= right_rank:
                    return False


class Encoder:
    """Encodes texts in one task, remembering words and pairs of tokens."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.matches = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) == 1 or piece in model.parts:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.split = re.compile(model.word).findall
        self.known: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def last_tokens(self, word: str) -> list[str]:
        """The last token of every prefix of ``word``; a character without a piece is its own."""
        last: list[str] = []
        fits, done = self.fits, 0
        for end, piece in self.matches.iter(word):
            if end < done:
                continue
            if end > done:  # characters without a piece
                last.extend(word[done:end])
                done = end
            start = end - len(piece)
            if start >= 0:
                pair = last[start], piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.model.compatible(*pair)
                if not fit:
                    continue
            last.append(piece)
            done += 1
        last.extend(word[done:])
        return last

    def encode_word(self, word: str) -> bytes:
        """The packed ids of one word, read backwards from the table of last tokens."""
        last, pieces, at = self.last_tokens(word), [], len(word) - 1
        while at >= 0:
            piece = last[at]
            at -= len(piece)
            pieces.append(piece)
        pieces.reverse()
        ids = list(map(self.model.ids.get, pieces))
        if None in ids:
            ids = [i for piece, found in zip(pieces, ids)
                   for i in ([found] if found is not None else map(self.model.byte_ids.__getitem__, piece.encode()))]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text."""
        if not text:
            return b""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.fits) > REMEMBERED_WORDS:
            self.fits.clear()
        words = self.split(SPACE + text.replace(" ", SPACE))
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
        return b"".join(map(known.__getitem__, words))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: doc_id and ``ids``, its token ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the corpus

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            packed = [encoder.encode(text.as_py()) for text in batch]
            stops = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(stops, pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    return docs.select("doc_id", run("text").alias("ids"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.surface)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surface = shared.value.__getitem__
        for batch in batches:
            ids, stops = batch.values.to_numpy(), batch.offsets.to_pylist()
            texts = (b"".join(map(surface, ids[a:b].tolist())) for a, b in zip(stops, stops[1:]))
            # Encoding puts one space before each text.
            yield pa.array([text.removeprefix(b" ").decode("utf-8", "replace") for text in texts], pa.string())

    return encoded.withColumn("decoded", run("ids"))
