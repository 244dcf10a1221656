"""Pack tokenised documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.bpe import byte_symbols, load_codec, share_vocabulary
from orderlens.session import materialize

#: Stretches of text that the published vocabulary was made for; no token crosses their borders.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens cut into pieces at once, so that a batch of long texts does not fill a worker.
BATCH_TOKENS = 1 << 22


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level vocabulary file, whose tokens must be numbered in the order of their merges."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    vocab = {string: i for string, i in parts["model"]["vocab"].items() if string not in special}
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: tokens are not numbered in the order of their merges")
    ranks = {bytes(byte_of[symbol] for symbol in string): i for string, i in vocab.items()}
    return tiktoken.Encoding("vocabulary", pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a text. Runs of white space too long for the fast encoder's pattern go to the other codec."""
    try:
        return load_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return load_codec(path).encode(text)


class Placement(NamedTuple):
    """Pieces ``first`` onwards of one length: ``each`` of them side by side from ``offset`` in each of ``bins`` sequences from ``start``."""

    length: int
    first: int
    bins: int
    each: int
    start: int
    offset: int


class Packer:
    """Packs pieces that are known only by how many there are of each length.

    Equal pieces are interchangeable, so a packing is a list of placements
    whose number depends on the capacity and not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.left)
        self.used: dict[int, int] = defaultdict(int)
        self.bins = 0
        self.placements: list[Placement] = []

    def _take(self, length: int, bins: int, each: int, start: int, offset: int) -> None:
        self.placements.append(Placement(length, self.used[length], bins, each, start, offset))
        self.used[length] += bins * each
        self.left[length] -= bins * each
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def _fix(self, pieces: list[int]) -> None:
        """Close as many sequences of exactly these pieces as there are pieces for."""
        bins = min(self.left[length] // pieces.count(length) for length in set(pieces))
        offset = 0
        for length in pieces:
            self._take(length, bins, 1, self.bins, offset)
            offset += length
        self.bins += bins

    def _largest(self, room: int, taken: list[int]) -> int:
        """Longest piece that fits in ``room`` once those taken are gone; 0 if none."""
        at = bisect_left(self.lengths, room + 1) - 1
        while at >= 0 and self.left[self.lengths[at]] <= taken.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def _fits(self, number: int, room: int, taken: list[int]) -> bool:
        """Whether any ``number`` pieces besides those taken fit in ``room`` together."""
        for length in self.lengths:
            some = min(number, self.left[length] - taken.count(length))
            number, room = number - some, room - some * length
            if room < 0 or not number:
                break
        return not number and room >= 0

    def _dominant(self, length: int) -> list[int] | None:
        """A sequence with this piece that is at least as good as any other with it, or None if none is certain.

        One set dominates another if its pieces can make room for all pieces of
        the other. Alone is best if nothing else fits, and the longest piece that
        fits is best if it fills the sequence or no two others fit. If three
        others never fit, that piece and the longest beside it are best unless
        two pieces fit that are both longer than the latter and together longer
        than the former.
        """
        room = self.capacity - length
        second = self._largest(room, [length])
        if not second:
            return [length]
        if second == room or not self._fits(2, room, [length]):
            return [length, second]
        if self._fits(3, room, [length]):
            return None
        third = self._largest(room - second, [length, second])
        for low in self.lengths[bisect_left(self.lengths, third + 1) :]:
            if 2 * low > room:
                break
            high = self._largest(room - low, [length, low])
            if high >= low and high + low > second:
                return None
        return [length, second, third] if third else [length, second]

    def reduce(self) -> None:
        """Fix all sequences that are provably best, longest piece first, until none is found."""
        changed = True
        while changed:
            changed = False
            for length in self.lengths[::-1]:
                while length in self.left and (best := self._dominant(length)):
                    self._fix(best)
                    changed = True

    def best_fit(self) -> None:
        """Put the remaining pieces, longest first, into the fullest sequence that has room."""
        rooms: list[int] = []
        runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def add(room: int, start: int, bins: int) -> None:
            if room and bins:
                if not runs[room]:
                    insort(rooms, room)
                runs[room].append((start, bins))

        for length in self.lengths[::-1]:
            while length in self.left:
                n, at = self.left[length], bisect_left(rooms, length)
                room = rooms[at] if at < len(rooms) else self.capacity
                each = min(n, room // length)
                if at < len(rooms):
                    start, free = runs[room].pop()
                    if not runs[room]:
                        rooms.pop(at)
                else:
                    start, free = self.bins, n // each
                    self.bins += free
                bins = min(free, n // each)
                self._take(length, bins, each, start, self.capacity - room)
                add(room - each * length, start, bins)
                add(room, start + bins, free - bins)

    def pack(self) -> list[Placement]:
        self.reduce()
        self.best_fit()
        return self.placements


def cut_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None
) -> DataFrame:
    """Token ids of each text and a closing ``end_id``, in pieces of at most ``capacity`` tokens.

    One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids`` (packed little-endian 32-bit
    integers). Only longer documents are cut, and only their first piece may
    be shorter than ``capacity``. Null texts are empty, which leaves one token.
    ``task`` and ``place`` number the pieces of each length within a task.
    """
    name = share_vocabulary(docs, vocabulary)
    fields = [docs.select(F.col(id_col)).schema.fields[0].simpleString(), "piece:int", "start:long", "length:long", "ids:binary", "task:int", "place:long"]
    schema = f"struct<{','.join(fields)}>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, seen, end = SparkFiles.get(name), np.zeros(capacity + 1, np.int64), np.uint32(end_id).tobytes()

        def rows(batch: pa.RecordBatch, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
            row = np.array([r for r, _ in held])
            total = np.array([len(ids) // 4 for _, ids in held])
            pieces = -(-total // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = np.repeat(total - (pieces - 1) * capacity, pieces)
            start = np.where(piece > 0, head + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head)
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            place = np.empty(len(length), np.int64)
            place[order] = seen[length[order]] + np.arange(len(length)) - first
            seen[:] += np.bincount(length, minlength=capacity + 1)
            own = np.repeat(np.arange(len(held)), pieces)
            ids = [held[i][1][4 * a : 4 * (a + n)] for i, a, n in zip(own.tolist(), start.tolist(), length.tolist(), strict=True)]
            task = np.full(len(length), batch.column("task")[0].as_py(), np.int32)
            columns = [batch.column(id_col).take(pa.array(row[own])), *map(pa.array, (piece.astype(np.int32), start, length, ids, task, place))]
            return pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids", "task", "place"])

        for batch in batches:
            held, size = [], 0
            for row, text in enumerate(batch.column("text")):
                ids = encode(path, text.as_py() or "")
                held.append((row, ids.tobytes() + end))
                size += len(ids)
                if size > BATCH_TOKENS:
                    yield rows(batch, held)
                    held, size = [], 0
            if held:
                yield rows(batch, held)

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.spark_partition_id().alias("task"))
    return texts.mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, for a written table of :func:`cut_pieces`.

    Only the number of pieces of each length reaches the driver, at most
    ``capacity`` rows, and the placements sent back depend on those lengths
    alone. Each piece finds its own by its number among those of its length.
    """
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = np.array(sorted(Packer(counts, capacity).pack()), np.int64).reshape(-1, len(Placement._fields))
    first = table[:, 0] << 44 | table[:, 1]

    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        own = table[np.searchsorted(first, length << 44 | number, "right") - 1]
        bins, beside = np.divmod(number - own[:, 1], own[:, 3])
        return pa.StructArray.from_arrays([pa.array(own[:, 4] + bins), pa.array(own[:, 5] + beside * length)], ["sequence_id", "offset"])

    found = F.arrow_udf(find, "struct<sequence_id:long,offset:long>")("length", F.col("before") + F.col("place"))
    placed = pieces.join(before, ["length", "task"]).withColumn("_at", found)
    return placed.select(*[c for c in pieces.columns if c not in ("task", "place")], "_at.*")


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None
) -> DataFrame:
    """Every document's tokens, cut and packed into as few sequences of at most ``capacity`` tokens as can be found.

    Columns are those of :func:`cut_pieces` with ``sequence_id`` and
    ``offset``; pieces of a sequence follow each other from offset 0 without
    gaps. Null and empty texts are a single ``end_id``; repeated ids are
    packed as separate documents. :func:`join_sequences` gives the tokens.
    """
    return place_pieces(materialize(cut_pieces(docs, id_col, text_col, capacity, end_id, vocabulary), "pieces"), capacity)


def join_sequences(placed: DataFrame) -> DataFrame:
    """Token ids of each sequence, packed as in its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda held, part: F.concat(held, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its tokens in place of the tokens."""
    pieces = cut_pieces(docs, id_col, text_col, vocabulary=vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(materialize(pieces, "pieces"))
