"""Byte-level BPE encoding and decoding with a published vocabulary file."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stretches that are encoded one by one; no merge crosses their borders. Plain words come first as most are.
_STRETCHES = r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words in one generation of those whose ids a worker remembers.
REMEMBERED = 200_000
#: Characters of text whose words are looked up together; longer texts are cut between words.
AT_ONCE = 1_000_000
#: Stretches of at most so many bytes are merged side by side, each class of lengths on its own.
SHORT = (8, 12, 16, 24, 40)
#: Rank of a pair that does not merge.
_NEVER = np.int32(2**31 - 1)
#: A space that may belong to a longer run of white space.
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
#: A space that opens a stretch whatever stands around it.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in plain)
    table = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [table[b] for b in range(256)]


class Codec:
    """Encodes and decodes texts with the merges and strings of one vocabulary."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        vocab, symbols = parts["model"]["vocab"], byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        strings = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in parts["added_tokens"])]))
        for string, i in vocab.items():
            strings[i] = bytes(byte_of[c] for c in string)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        for string, i in self.special.items():
            strings[i] = string.encode()
        self.size = np.array([len(x) for x in strings])
        self.start = np.cumsum(self.size) - self.size
        self.strings = np.frombuffer(b"".join(strings), np.uint8)
        self.first = [vocab[c] for c in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        # Both ids of a pair, packed into one number -> rank.
        self.rank = {a << 20 | b: rank for rank, (a, b, _) in enumerate(pairs)}
        self.merged = [new for _, _, new in pairs]
        by_pair = sorted(self.rank.items())
        self.pairs = np.array([pair for pair, _ in by_pair] + [2**62])
        self.ranks = np.array([rank for _, rank in by_pair] + [_NEVER], np.int32)
        self.stretches = regex.compile(_STRETCHES)
        special = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, stretch: bytes) -> list[int]:
        """Ids of one stretch.

        Symbols form a doubly linked list. A queue holds every adjacent pair
        that can merge, by rank and then place. An entry is stale, and
        skipped, if its place no longer holds the pair of that rank.
        """
        first, rank_of, merged = self.first, self.rank.get, self.merged
        ids = [first[b] for b in stretch]
        n, i, left, queue = len(ids), 0, ids[0] << 20, []
        for right in ids[1:]:
            if (rank := rank_of(left | right)) is not None:
                queue.append(rank * n + i)
            i += 1
            left = right << 20
        if not queue:
            return ids
        heapify(queue)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        ids.append(-1)
        while queue:
            entry = heappop(queue)
            i = entry % n
            j = following[i]
            if ids[i] < 0 or ids[j] < 0 or rank_of(ids[i] << 20 | ids[j]) != entry // n:
                continue
            ids[i] = new = merged[entry // n]
            ids[j] = -1
            following[i] = after = following[j]
            if after < n:
                previous[after] = i
                if (rank := rank_of(new << 20 | ids[after])) is not None:
                    heappush(queue, rank * n + i)
            before = previous[i]
            if before >= 0 and (rank := rank_of(ids[before] << 20 | new)) is not None:
                heappush(queue, rank * n + before)
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 20 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.ranks[place], _NEVER)

    def merge_short(self, stretches: list[bytes], width: int) -> list[bytes]:
        """Packed ids of many stretches of at most ``width`` bytes, by the steps of :meth:`merge` side by side.

        Each row is one stretch with its linked list and its queue, in which
        the entry of a pair stands at the pair's place. Every step takes the
        first entry of lowest rank from each queue. An entry is stale, and
        skipped, if the symbol at its place has been merged into another. The
        last column is no symbol and ends the lists on both sides.
        """
        raw = np.array(stretches, f"S{width}").view(np.uint8).reshape(-1, width)
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        ids = np.full((len(raw), width + 1), -1, np.int32)
        ids[:, :width] = np.where(np.arange(width) < size[:, None], np.array(self.first, np.int32)[raw], -1)
        following = np.tile(np.arange(1, width + 2, dtype=np.int8), (len(raw), 1))
        previous = following - np.int8(2)
        queue = np.full(ids.shape, _NEVER)
        queue[:, :width] = self._ranks(ids[:, :-1], ids[:, 1:])
        merged, row = np.array(self.merged, np.int32), np.arange(len(raw))
        while len(row):
            i = queue[row].argmin(1)
            rank = queue[row, i]
            queue[row, i] = _NEVER
            row, i, rank = (x[rank < _NEVER] for x in (row, i, rank))
            fresh = ids[row, i] >= 0
            at, i, new = row[fresh], i[fresh], merged[rank[fresh]]
            j = following[at, i]
            after, before = following[at, j], previous[at, i]
            ids[at, i], ids[at, j] = new, -1
            following[at, i], previous[at, after] = after, i
            queue[at, i] = self._ranks(new, ids[at, after])
            queue[at, before] = self._ranks(ids[at, before], new)
        left = ids >= 0
        flat, ends = ids[left].astype("<u4").tobytes(), np.cumsum(left.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_all(self, stretches: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each stretch."""
        found, classes = {}, {width: ([], []) for width in SHORT}
        for stretch in stretches:
            raw = stretch.encode("utf-8", "replace")
            if len(raw) > SHORT[-1]:
                found[stretch] = array("I", self.merge(raw)).tobytes()
            else:
                names, short = classes[SHORT[bisect_left(SHORT, len(raw))]]
                names.append(stretch)
                short.append(raw)
        for width, (names, short) in classes.items():
            if names:
                found.update(zip(names, self.merge_short(short, width), strict=True))
        return found

    def _words(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one.

        A single space always opens a stretch, so where no space stands in a
        longer run of white space the text is cut at spaces alone.
        """
        if "\0" in text or _WIDE_SPACE.search(text):
            return self.stretches.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, words: set[str]) -> None:
        """Add the packed ids of all the words to those remembered.

        Remembered words form two generations. When the younger is full the
        older is dropped, so frequent ones stay and memory is bounded.
        """
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        known, older, new = self.known, self.older, []
        for word in words:
            if word not in known:
                if (packed := older.get(word)) is None:
                    new.append(word)
                else:
                    known[word] = packed
        whole = {w for w in new if w[w[:1] == " " :].isalpha()}
        parts = {w: tuple(self.stretches.findall(w)) for w in new if w not in whole}
        packed = self._merge_all(whole.union(*parts.values()))
        known.update((w, packed[w]) for w in whole)
        known.update((w, b"".join([packed[s] for s in own])) for w, own in parts.items())

    def _settle(self, texts: list[list[str | bytes]]) -> None:
        """Replace the pieces of texts by their packed ids."""
        split = [[self._words(p) if isinstance(p, str) else p for p in pieces] for pieces in texts]
        words = set().union(*(p for pieces in split for p in pieces if isinstance(p, list)))
        self._learn(words)
        for pieces, own in zip(texts, split, strict=True):
            pieces[:] = [b"".join(map(self.known.__getitem__, p)) if isinstance(p, list) else p for p in own]
        for word in words:
            if len(word) > 64:
                del self.known[word]

    def _pieces(self, text: str) -> Iterator[str | bytes]:
        """Pieces of bounded length, cut between words, and the packed ids of special tokens between them."""
        at = 0
        for m in [*(self.cut.finditer(text) if self.cut else ()), None]:
            end = m.start() if m else len(text)
            while end - at > AT_ONCE and (space := _LONE_SPACE.search(text, at + AT_ONCE, end)):
                yield text[at : space.start()]
                at = space.start()
            yield text[at:end]
            if m:
                yield self.special[m[0]].to_bytes(4, "little")
                at = m.end()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; special tokens written out in it are taken as such."""
        waiting, size = [], 0
        for text in texts:
            waiting.append([])
            for piece in self._pieces(text or ""):
                waiting[-1].append(piece)
                size += len(piece)
                if size >= AT_ONCE:
                    self._settle(waiting)
                    size = 0
            if not size:
                self._settle(waiting)
                yield from (np.frombuffer(b"".join(pieces), "<u4") for pieces in waiting)
                waiting = []
        self._settle(waiting)
        yield from (np.frombuffer(b"".join(pieces), "<u4") for pieces in waiting)

    def forget(self) -> None:
        """Drop the remembered words, so that a worker does not hold them while it does other work."""
        self.known, self.older = {}, {}

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, joined."""
        size = self.size[ids]
        place = np.repeat(self.start[ids] - (np.cumsum(size) - size), size)
        return self.strings[place + np.arange(len(place))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    with open(path, encoding="utf-8") as file:
        return Codec(file.read())


def share_vocabulary(df: DataFrame, vocabulary: str | None) -> str:
    """Send the vocabulary file to every executor; returns the name it has there."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text; null and empty texts have none."""
    name = share_vocabulary(docs, vocabulary)

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(SparkFiles.get(name))
        for texts in batches:
            found = codec.encode_all(t.as_py() for t in texts)
            yield pa.array([part.astype(np.int32) for part in found], pa.list_(pa.int32()))
        codec.forget()

    return docs.withColumn(ids_col, F.arrow_udf(ids, "array<int>")(text_col))


def encode_checked(
    docs: DataFrame, text_col: str = "text", ids_col: str = "ids", exact_col: str = "exact", vocabulary: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each text and whether they decode to it; null texts are empty.

    Both come from one pass, so a task needs one Python worker and texts are not sent back and forth.
    """
    name = share_vocabulary(docs, vocabulary)

    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(SparkFiles.get(name))
        for texts in batches:
            found, exact = [], []
            for ids, text in zip(codec.encode_all(t.as_py() for t in texts), texts, strict=True):
                found.append(ids.view(np.int32))
                exact.append(codec.decode(ids) == (text.as_py() or ""))
            yield pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["ids", "exact"])
        codec.forget()

    found = docs.select("*", F.arrow_udf(check, "struct<ids:array<int>,exact:boolean>")(text_col).alias("_checked"))
    return found.withColumns({ids_col: F.col("_checked.ids"), exact_col: F.col("_checked.exact")}).drop("_checked")


def decode_ids(docs: DataFrame, ids_col: str = "ids", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the text of each list of token ids; null lists give an empty text."""
    name = share_vocabulary(docs, vocabulary)

    def texts(ids: pa.Array) -> pa.Array:
        codec = load_codec(SparkFiles.get(name))
        flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        return pa.array([codec.decode(part) for part in np.split(flat, ends)[:-1]], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(texts, "string")(ids_col))


def round_trip(text: Column, name: str) -> Column:
    """Struct column that encodes and decodes a text: token count and digests of the ids and of the decoded text."""

    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(SparkFiles.get(name))
        for texts in batches:
            count, encoded, decoded = [], [], []
            for ids in codec.encode_all(t.as_py() for t in texts):
                count.append(len(ids))
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            columns = [pa.array(count, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])
        codec.forget()

    return F.arrow_udf(check, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")(text)


def token_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests that show its ids and its decoded text.

    One row per input row. Ids are hashed as little-endian 32-bit integers,
    texts as UTF-8; null texts are empty. Other columns are ignored.
    """
    name = share_vocabulary(docs, vocabulary)
    return docs.select(F.col(id_col), round_trip(F.col(text_col), name).alias("r")).select(id_col, "r.*")
