"""Sampled SentencePiece segmentation, and lossless decoding.

A text has many segmentations into the pieces of a vocabulary.  Training on
sampled ones (subword regularisation) needs a draw from the distribution in
which a segmentation's probability is proportional to the product of its
pieces' weights.  Forward filtering sums, for every position, the weight of
all paths that reach it; backward sampling then walks from the end and draws
each piece in proportion to the paths behind it.  The draws come from a hash of
the row's key and the position, so a row is always segmented alike, however
the data are partitioned and however often a task is repeated.

Words that repeat within a slice of text share one lattice.  Characters without a piece
become byte pieces, which keeps decoding lossless for any text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.token_counts import SPACE, check_splittable, default_model
from concord.sources.tables import read_table

WORD = re.compile(r" *[^ \n]+|\n| +")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SLICE_CHARS = 600_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint32(0x9E3779B9)


def uniform(counter: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from 32-bit counters, by two rounds of mixing."""
    x = counter ^ (counter >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return (x >> np.uint32(8)).astype(np.float32) * np.float32(2.0 ** -24)


class PieceVocabulary:
    """The text pieces of a SentencePiece model with a weight each.

    A merge-based vocabulary scores a piece by its rank alone; ranks become
    weights by Zipf's law, so weight = 1 / (rank + 1) ** ``sharpness``.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        check_splittable(processor)
        self.size = processor.get_piece_size()
        self.bytes_of: list[bytes] = [b""] * self.size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        texts: dict[str, tuple[int, float]] = {}
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(BYTE_PIECE.fullmatch(piece)[1], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                plain = piece.replace(SPACE, " ")
                self.bytes_of[i] = plain.encode()
                rank = min(-processor.get_score(i), self.size)
                texts[plain] = i, (rank + 1.0) ** -sharpness
        self.longest = max(map(len, texts))
        self.rare = min(weight for _, weight in texts.values()) / 100
        self.ids = np.array([i for i, _ in texts.values()], dtype=np.int32)
        self.weights = np.array([w for _, w in texts.values()], dtype=np.float32)
        self.keys, self.prefixes = self.hash_pieces(list(texts))
        # Two tables from parts of the hash to the piece; a piece whose place
        # in the first is taken is in the second.
        self.slots = np.full((2, 1 << 20), -1, dtype=np.int32)
        for i, (near, far) in enumerate(zip(*self.places(self.keys))):
            table, place = (0, near) if self.slots[0, near] < 0 else (1, far)
            if self.slots[table, place] >= 0:
                raise ValueError("the vocabulary doesn't fit its hash tables")
            self.slots[table, place] = i

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> np.uint64(44), (hashes >> np.uint64(20)) & np.uint64((1 << 20) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and which ones."""
        near = self.slots[0][hashes >> np.uint64(44)]
        maybe = np.flatnonzero(near >= 0)
        piece, wanted = near[maybe], hashes[maybe]
        other = np.flatnonzero(self.keys[piece] != wanted)
        piece[other] = self.slots[1][self.places(wanted[other])[1]]
        exact = (piece >= 0) & (self.keys[piece] == wanted)
        return maybe[exact], piece[exact]

    @staticmethod
    def step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Extend rolling hashes by one character each."""
        x = (hashes ^ codes) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def hash_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every piece, and marks for the hashes with which pieces
        begin: a string without a mark begins no piece."""
        sizes = np.array(list(map(len, texts)))
        codes = np.array([list(map(ord, text.ljust(self.longest, "\0"))) for text in texts], dtype=np.uint64)
        hashes, marks = np.full(len(texts), GOLDEN), np.zeros(1 << 22, dtype=bool)
        for k in range(self.longest):
            on = np.flatnonzero(sizes > k)
            hashes[on] = self.step(hashes[on], codes[on, k])
            marks[hashes[on] >> np.uint64(42)] = True
        return hashes, marks

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def vocabulary_of(model_file: str, sharpness: float = 1.0) -> PieceVocabulary:
    """The vocabulary of a file, read once per Python worker."""
    return PieceVocabulary(model_file, sharpness)


class Lattice:
    """The piece lattices of distinct words, filtered forward.

    A word of n characters has n + 1 nodes in a row.  The pieces that end at a
    node lie together from ``offset[node]`` on, shorter ones first: ``ids`` names
    a piece, ``length`` its characters, and ``reach`` is the probability that the
    last piece before the node is this one or one ahead of it.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: list[str]):
        sizes = np.fromiter(map(len, words), dtype=np.int32, count=len(words))
        self.first = np.concatenate(([0], np.cumsum(sizes + 1)[:-1])).astype(np.int32)
        self.last = self.first + sizes
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        n = len(codes)
        at = np.arange(n, dtype=np.int32) - np.repeat(self.first, sizes + 1)
        ends, pieces = self.find_pieces(vocabulary, codes.astype(np.uint64), np.repeat(self.last, sizes + 1))
        weights = [vocabulary.weights[piece] for piece in pieces]
        ids = [vocabulary.ids[piece] for piece in pieces]
        alone = at > 0
        alone[ends[0]] = False  # characters without a piece of their own
        lone = np.flatnonzero(alone).astype(np.int32)
        ends[0] = np.concatenate((ends[0], lone))
        weights[0] = np.concatenate((weights[0], np.full(len(lone), vocabulary.rare, dtype=np.float32)))
        ids[0] = np.concatenate((ids[0], vocabulary.size + codes[lone - 1].astype(np.int32)))

        shares = self.filter_forward(at, ends, weights)
        count = np.zeros(n, dtype=np.int32)
        for end in ends:
            count[end] += 1
        self.offset = (np.cumsum(count) - count).astype(np.int32)
        self.reach = np.empty(int(count.sum()), dtype=np.float32)
        self.ids = np.empty(len(self.reach), dtype=np.int32)
        self.length = np.empty(len(self.reach), dtype=np.int32)
        place, reached = self.offset.copy(), np.zeros(n, dtype=np.float32)
        for k, end in enumerate(ends):
            reached[end] += shares[k]
            self.reach[place[end]], self.ids[place[end]], self.length[place[end]] = reached[end], ids[k], k + 1
            place[end] += 1
        self.reach[place[at > 0] - 1] = 2.0  # the last piece takes what rounding leaves

    @staticmethod
    def find_pieces(vocabulary: PieceVocabulary, codes: np.ndarray, last: np.ndarray) -> tuple[list, list]:
        """For every length, the nodes at which pieces end and the pieces."""
        starts = np.flatnonzero(last > np.arange(len(last))).astype(np.int32)
        room = last[starts] - starts
        hashes, ends, pieces = np.full(len(starts), GOLDEN), [], []
        for k in range(vocabulary.longest):
            if k:
                inside = np.flatnonzero(room > k)
                starts, hashes, room = starts[inside], hashes[inside], room[inside]
            hashes = vocabulary.step(hashes, codes[starts + k])
            begun = np.flatnonzero(vocabulary.prefixes[hashes >> np.uint64(42)])
            starts, hashes, room = starts[begun], hashes[begun], room[begun]
            which, found = vocabulary.find(hashes)
            ends.append(starts[which] + np.int32(k + 1))
            pieces.append(found)
        return ends, pieces

    @staticmethod
    def filter_forward(at: np.ndarray, ends: list, weights: list) -> list[np.ndarray]:
        """For every piece, its share in the weight of all paths to its end."""
        total = np.zeros(len(at))
        total[at == 0] = 1.0
        shares = [np.empty(len(end), dtype=np.float32) for end in ends]
        orders, borders = [], []
        for end in ends:
            step = at[end]
            narrow = step.astype(np.int16) if not len(step) or step.max() < 1 << 15 else step
            orders.append(np.argsort(narrow, kind="stable"))
            borders.append(np.concatenate(([0], np.cumsum(np.bincount(step, minlength=2)))))
        for step in range(1, int(at.max(initial=0)) + 1):
            here = []
            for k in range(min(step, len(ends))):
                if step + 1 < len(borders[k]) and borders[k][step] < borders[k][step + 1]:
                    which = orders[k][borders[k][step]:borders[k][step + 1]]
                    end = ends[k][which]
                    paths = total[end - (k + 1)] * weights[k][which]
                    total[end] += paths
                    here.append((k, which, end, paths))
            for k, which, end, paths in here:
                shares[k][which] = paths / total[end]
            if step % 8 == 0:  # only ratios between close nodes matter
                end = np.concatenate([h[2] for h in here if h[0] == 0] or [np.zeros(0, np.int32)])
                scale = 1 / total[end]
                for back in range(min(step, len(ends))):
                    total[end - back] *= scale
        return shares


def sample_pieces(vocabulary: PieceVocabulary, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """One sampled segmentation per text, drawn by its 64-bit key."""
    seen: defaultdict[str, int] = defaultdict()
    seen.default_factory = seen.__len__
    words = [list(map(seen.__getitem__, WORD.findall(" " + text))) for text in texts]
    lattice = Lattice(vocabulary, list(seen))
    word = np.fromiter(chain.from_iterable(words), dtype=np.int32, count=sum(map(len, words)))
    end = np.cumsum((lattice.last - lattice.first)[word], dtype=np.int32)
    row_start = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts])))
    drawn = np.full(row_start[-1], -1, dtype=np.int32)
    seeds = (keys ^ (keys >> np.uint64(32))).astype(np.uint32)
    base = np.repeat(seeds - row_start[:-1].astype(np.uint32) * STEP, [len(row) for row in words])
    node, first = lattice.last[word], lattice.first[word]
    while len(node):
        u = uniform(base + end.view(np.uint32) * STEP)
        piece = lattice.offset[node]
        later = np.flatnonzero(lattice.reach[piece] <= u)
        while len(later):
            piece[later] += 1
            later = later[lattice.reach[piece[later]] <= u[later]]
        back = lattice.length[piece]
        node, end = node - back, end - back
        drawn[end] = lattice.ids[piece]
        on = np.flatnonzero(node > first)
        node, end, first, base = node[on], end[on], first[on], base[on]
    places = np.flatnonzero(drawn >= 0)
    ids = drawn[places]
    rows = np.split(ids, np.searchsorted(places, row_start[1:-1]))
    return [as_bytes(vocabulary, row) for row in rows] if ids.max(initial=0) >= vocabulary.size else rows


def as_bytes(vocabulary: PieceVocabulary, ids: np.ndarray) -> np.ndarray:
    """Replace characters without a piece by their byte pieces."""
    lone = np.flatnonzero(ids >= vocabulary.size)
    if not len(lone):
        return ids
    parts, at = [], 0
    for i in lone.tolist():
        raw = chr(ids[i] - vocabulary.size).encode("utf-8", "replace")
        parts += [ids[at:i], vocabulary.byte_ids[np.frombuffer(raw, dtype=np.uint8)]]
        at = i + 1
    return np.concatenate([*parts, ids[at:]])


def slices(texts: list[str], max_chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_chars`` characters; a longer text is alone."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > max_chars:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_batch(vocabulary: PieceVocabulary, texts: pa.Array, keys: pa.Array) -> pa.ListArray:
    """Sampled ids of a batch; NULL for a NULL text, none for an empty one."""
    known = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0))
    present, hashes = texts.take(pa.array(known)).to_pylist(), keys.to_numpy(zero_copy_only=False).astype(np.uint64)[known]
    found = [ids for a, b in slices(present) for ids in sample_pieces(vocabulary, present[a:b], hashes[a:b])]
    sizes = np.zeros(len(texts), dtype=np.int64)
    sizes[known] = [len(ids) for ids in found]
    borders = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    flat = np.concatenate([np.zeros(0, dtype=np.int32), *found])
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(flat), mask=texts.is_null())


def decode_batch(vocabulary: PieceVocabulary, pieces: pa.ListArray) -> pa.StringArray:
    """The text that each row's ids stand for; NULL stays NULL."""
    flat, borders = pieces.values.to_numpy(zero_copy_only=False), pieces.offsets.to_numpy()
    return pa.array([vocabulary.decode(flat[a:b]) if valid else None for a, b, valid in
                     zip(borders[:-1], borders[1:], pieces.is_valid().to_pylist())], type=pa.string())


def row_key(key_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(key_col).cast("string"), F.lit(seed))


def encode_pieces(documents: DataFrame, model_file: str, key_col: str, text_col: str = "text",
                  out: str = "pieces", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Add ``out``: the piece ids of one sampled segmentation of each text.

    Equal keys, texts and seeds give equal ids.  A NULL text has NULL ids, an
    empty text none; a NULL key counts as a key of its own.  ``out`` replaces
    a column of that name; other columns and all rows stay.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            yield encode_batch(vocabulary_of(model_file, sharpness), texts, keys)

    return in_small_batches(documents).withColumn(out, encode(F.col(text_col), row_key(key_col, seed)))


def decode_pieces(encoded: DataFrame, model_file: str, pieces_col: str = "pieces",
                  out: str = "text") -> DataFrame:
    """Add ``out``: the text that each row's piece ids stand for."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pieces in batches:
            yield decode_batch(vocabulary_of(model_file), pieces)

    return encoded.withColumn(out, decode(F.col(pieces_col)))


def round_trip(vocabulary: PieceVocabulary, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Encode ``(doc_id, text, key)`` rows and compare what they decode to,
    a slice of about ``SLICE_CHARS`` characters at a time."""
    sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_CHARS
    borders = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
    for start, end in zip(borders[:-1], borders[1:]):
        part = batch.slice(start, end - start)
        pieces = encode_batch(vocabulary, part["text"], part["key"])
        equal = pc.fill_null(pc.equal(decode_batch(vocabulary, pieces), part["text"]), True)
        yield pa.RecordBatch.from_arrays([part["doc_id"], pc.list_value_length(pieces), pieces, equal],
                                         ["doc_id", "n_pieces", "pieces", "lossless"])


def encode_and_verify(documents: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """Sampled piece ids of every document, their number, and whether they
    decode to its text; NULL texts have NULL ids and count as lossless."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from round_trip(vocabulary_of(model_file), batch)
        pa.default_memory_pool().release_unused()

    rows = in_small_batches(documents).select("doc_id", "text", row_key("doc_id", seed).alias("key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(code, f"doc_id {id_type}, n_pieces int, pieces array<int>, lossless boolean")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, checked by decoding it."""
    return encode_and_verify(read_table(spark, tables_dir, "documents"), model_file or default_model())
