"""Byte-level BPE encoding and decoding by replaying merges over a corpus block.

Instead of merging each word on its own, the new words of a block of texts are
laid out as one sequence of symbols. An inverted index leads from each pair
that the vocabulary can merge to its positions, and merges are applied in rank
order to all words at once, touching only the neighbours of merged pairs. A
text is then encoded by looking its words up.

The ids equal those of per-word encoding: within a word the pair with the
lowest rank always merges first, the leftmost one on a tie. Null texts count
as empty and have no tokens. The texts are never cut. Only texts pass through
Python, so ids of documents, nulls among them and repeated rows stay as they are.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words are remembered up to this many, then forgotten and encoded anew when met again.
REMEMBERED_WORDS = 200_000
# Texts are encoded in blocks of about this many characters, which bounds the memory of their words.
BLOCK_CHARS = 1_000_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and ranks; its size is the vocabulary's, not the corpus's."""
    lines = spark.read.text(path).filter("value != ''").collect()
    pairs = (row["value"].split() for row in lines)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Token ranks, and every pair of tokens that merges into a third, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.base = max(ranks.values()) + 1
        pairs = {ranks[token[:i]] * self.base + ranks[token[i:]]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int32)
        # Tokens that are part of one of lower rank, which merges as soon as they are made.
        parts = np.concatenate((self.pairs // self.base, self.pairs % self.base))
        self.hasty = np.zeros(self.base, dtype=bool)
        self.hasty[parts[np.tile(self.merged, 2) < parts]] = True
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1. A negative symbol on the right never merges."""
        keys = left * np.int64(self.base) + right
        keys[right < 0] = -1
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        merged = self.merged[at]
        merged[self.pairs[at] != keys] = -1
        return merged


def differs(values: np.ndarray) -> np.ndarray:
    """Where a value is not the one before it."""
    found = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=found[1:])
    return found


def replay_merges(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The packed token ids of each distinct word.

    All words lie in one array of symbols, linked to their neighbours. Each
    step takes the lowest rank in the index and merges its pairs in all words.
    Where pairs overlap, as in a run of one character, every other one merges. If a
    pair of even lower rank would come of it, only the word's leftmost pair merges.
    """
    words = [w for w in words if w]
    data = [w.encode("utf-8", "surrogatepass") for w in words]
    sizes = np.array([len(d) for d in data], dtype=np.int64)
    n = int(sizes.sum())
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    # Position n stands for "outside the word".
    symbol = np.append(vocabulary.bytes[np.frombuffer(b"".join(data), dtype=np.uint8)], np.int32(-1))
    ends = np.cumsum(sizes)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    after[ends - 1], before[ends - sizes] = n, n
    pair = np.append(vocabulary.merge(symbol[:n], symbol[after[:n]]), np.int32(-1))

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(places: np.ndarray) -> None:
        """Enter places into the index by the token that the pair there merges into."""
        places = places[pair[places] >= 0]
        places = places[np.argsort(pair[places], kind="stable")]
        found = pair[places]
        starts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
        for start, stop in zip(starts, starts[1:] if len(found) else []):
            token = int(found[start])
            if token not in index:
                index[token] = []
                heapq.heappush(waiting, token)
            index[token].append(places[start:stop])

    def hasty_words(places: np.ndarray, token: int) -> np.ndarray:
        """The words in which merging all these places would make a pair of lower rank on the way."""
        # Merging goes from left to right, so the left neighbour may be merged already.
        merged = np.append(False, after[after[places[:-1]]] == places[1:])
        new = np.full(len(places), token, dtype=np.int32)
        left, right = np.where(merged, new, symbol[before[places]]), symbol[after[after[places]]]
        made = vocabulary.merge(np.concatenate((left, new)), np.concatenate((new, right)))
        return word[np.concatenate((places, places))[(made >= 0) & (made < token)]]

    note(np.arange(n, dtype=np.int32))
    while waiting:
        token = waiting[0]
        places = np.concatenate(index[token])
        places = np.sort(places[pair[places] == token])
        places = places[differs(places)]
        first, later = differs(word[places]), places[:0]
        if not first.all():
            # Places in a row overlap: count from the start of each row and take the even ones.
            at = np.arange(len(places))
            starts = np.append(True, after[places[:-1]] != places[1:])
            chosen = (at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0
            if vocabulary.hasty[token]:
                apart = np.isin(word[places], hasty_words(places[chosen], token))
                chosen, later = np.where(apart, first, chosen), places[apart & ~first]
            places = places[chosen]
        index[token] = [later]
        if not len(later):
            heapq.heappop(waiting)
            del index[token]
        gone = after[places]
        following = after[gone]
        symbol[places], symbol[gone], pair[gone] = token, -1, -1
        after[places], before[following] = following, places
        touched = np.concatenate((places, before[places]))
        touched = touched[touched < n]
        pair[touched] = vocabulary.merge(symbol[touched], symbol[after[touched]])
        note(touched)
    left = symbol[:n] >= 0
    ids = symbol[:n][left].astype("<u4").tobytes()
    stops = 4 * np.cumsum(np.bincount(word[left], minlength=len(words)))
    return {w: ids[a:b] for w, a, b in zip(words, [0, *stops[:-1].tolist()], stops.tolist())}


@lru_cache(maxsize=1)
def _newer_characters() -> tuple[str, str]:
    """Letters and digits that this module's regular expressions know but the
    tokenizer library's older Unicode tables do not, as character classes."""
    import tiktoken

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    classes = []
    for kind in (r"\p{L}", r"\p{N}"):
        old = tiktoken.Encoding("classes", pat_str=f"{kind}+", mergeable_ranks=single, special_tokens={})
        known = set(bytes(old.encode_ordinary(every)).decode())
        new = [ord(c) for c in regex.findall(kind, every) if c not in known]
        runs = []
        for code in new:
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
        classes.append("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs))
    return classes[0], classes[1]


# The same pattern for texts of Latin letters and common punctuation, spelled
# out for the standard library's engine, which is twice as fast.
_LETTER, _DIGIT, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_LATIN = re.compile(f" ?[{_LETTER}]+| ?[{_DIGIT}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
_NOT_LATIN = re.compile("[^\0-\u02c1\u2010-\u2027\u20ac]").search


@lru_cache(maxsize=1)
def _any_script():
    """The split pattern with the newer characters taken for other signs."""
    letters, digits = _newer_characters()
    newer = letters + digits
    other = rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])+" if newer else r"[^\s\p{L}\p{N}]+"
    return regex.compile(
        SPLIT.replace(r"[^\s\p{L}\p{N}]+", "OTHER")
        .replace(r"\p{L}", rf"[\p{{L}}--[{letters}]]" if letters else r"\p{L}")
        .replace(r"\p{N}", rf"[\p{{N}}--[{digits}]]" if digits else r"\p{N}")
        .replace("OTHER", other), regex.V1).findall


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, with the tokenizer library's Unicode tables."""
    return _any_script()(text) if _NOT_LATIN(text) else _LATIN(text)


def encode_block(texts: list[str], vocabulary: Vocabulary, known: dict[str, bytes]) -> Iterator[bytes]:
    """Each text's packed ids; ``known`` holds encoded words and takes up new ones.

    Each distinct word gets a number, so that the block is split only once and
    kept as numbers while its new words are merged.
    """
    number = defaultdict(count().__next__)
    numbered = [array("I", map(number.__getitem__, split_words(text))) for text in texts]
    known.update(replay_merges(number.keys() - known.keys(), vocabulary))
    ids = [known[word] for word in number]
    for words in numbered:
        yield b"".join(map(ids.__getitem__, words))


def _blocks(batch: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of a batch, with about ``BLOCK_CHARS`` characters each time."""
    block, size = [], 0
    for text in batch:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id and ``ids``, its token ids as packed
    little-endian unsigned 32-bit integers."""
    # As large as the vocabulary file, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        for batch in batches:
            ids: list[bytes] = []
            for block in _blocks(batch):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                ids.extend(encode_block(block, shared.value, known))
            yield pa.array(ids, pa.binary())

    return docs.select("doc_id", run("text").alias("ids"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(token, np.frombuffer(ids.as_py(), dtype="<u4").tolist()))
                            for ids in batch], pa.binary())

    return encoded.withColumn("decoded", run("ids"))
