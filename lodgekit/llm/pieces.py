"""Encode texts into SentencePiece ids and back, for whole batches at a time.

Texts are cut into words, at spaces and at characters that no longer piece
contains, and every distinct word is encoded once. Words of one length advance
together, letter by letter: at each letter, the hashes of all substrings that
end there are looked up among the sorted hashes of the pieces, and the piece
that fits is stored as a pointer back.

In a merge-based (BPE) vocabulary, a piece fits if merging in order of score
would leave it and the piece before it apart. Just one piece does at every
letter, so following the pointers back gives the very ids that merging gives.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgekit.llm.strings import BASE, SpanHasher, code_points, mix, row_blocks, text_bytes
from lodgekit.session import ship_package

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581  # stands for a blank inside pieces
NEVER = np.int64(1) << 40
LONG_WORD = 256
BLOCK = 1 << 21
SLOTS, SLOT_WIDTH = 1 << 19, 12


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indices of the ranges [start, start + count), one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Pieces:
    """The vocabulary of one model file, as arrays, with encoding and decoding."""

    def __init__(self, model: bytes):
        self.processor = p = SentencePieceProcessor(model_proto=model)
        names = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        special = np.array([p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in range(len(names))])
        blanks = np.array([len(n) > 1 and not n.strip(chr(SPACE)) for n in names])
        points = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
        self.length = np.array([len(n) for n in names])
        ends = np.cumsum(self.length)
        self.sums = SpanHasher(points).sums(ends - self.length, ends)
        self.powers = np.array([pow(int(BASE), k, 1 << 64) for k in range(self.length.max() + 1)], np.uint64)
        self.blank = names.index(chr(SPACE))
        self.byte_ids = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        words = np.flatnonzero(~special & ~blanks)
        hashes = mix(self.sums[words] + self.length[words].astype(np.uint64))
        order = np.argsort(hashes)
        self.keys, self.ids = np.append(hashes[order], np.uint64(0)), np.append(words[order], -1)
        self.key_ranges = np.searchsorted(self.keys[:-1], np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
        self.longest_range = int(np.diff(np.append(self.key_ranges, len(order))).max())
        scores = np.array([p.get_score(i) for i in range(len(names))])
        self.rank = np.where(self.length > 1, -scores, -1).astype(np.int64)  # when merging makes the piece
        joining = np.isin(np.arange(len(names)), words[self.length[words] > 1])
        self.joins = np.zeros(0x110000, bool)
        self.joins[points[np.repeat(joining, self.length)]] = True
        self.left = self.right = np.full(len(names), -1)
        self.left, self.right = self.left.copy(), self.right.copy()
        for length in range(2, self.length.max() + 1):  # the two parts each piece is merged from
            some = words[self.length[words] == length]
            if len(some):
                rows = points[(ends[some] - length)[:, None] + np.arange(length)]
                last, size = self._advance(rows, self.rank[some])
                self.right[some] = last[length]
                self.left[some] = last[length - size[length], np.arange(len(some))]
                whole = size[length] + size[length - size[length], np.arange(len(some))] == length
                self.rank[some[~whole]] = NEVER  # merging never makes it

        # What is already known: ids of short words, and which pieces stay apart.
        self.pair_keys, self.pair_fits = np.zeros(SLOTS * 2, np.int64), np.zeros(SLOTS * 2, bool)
        self.slot_keys = np.zeros(SLOTS, np.uint64)
        self.slot_counts = np.zeros(SLOTS, np.int8)
        self.slot_ids = np.zeros((SLOTS, SLOT_WIDTH), np.int32)

        texts = [b"" if s else n.replace(chr(SPACE), " ").encode() for n, s in zip(names, special)]
        for value, i in enumerate(self.byte_ids):
            texts[i] = bytes([value])
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_data = np.frombuffer(b"".join(texts), np.uint8)

    def _find(self, sums: np.ndarray, lengths) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 where there is none."""
        keys = mix(sums + np.asarray(lengths).astype(np.uint64))
        at = self.key_ranges[keys >> np.uint64(48)]  # sorted keys with the same first 16 bits lie side by side
        found = np.full(len(keys), -1)
        for step in range(self.longest_range):
            near = np.minimum(at + step, len(self.keys) - 1)
            found = np.where(self.keys[near] == keys, self.ids[near], found)
        return found

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`_apart` without a limit, remembering the answers for pairs met before."""
        pairs = (left + 1) * len(self.rank) + right + 1
        slots = (mix(pairs.astype(np.uint64)) & np.uint64(len(self.pair_keys) - 1)).astype(np.int64)
        fit = self.pair_fits[slots]
        new = np.flatnonzero((self.pair_keys[slots] != pairs) & (left >= 0))
        if len(new):
            _, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            some = new[first]
            answers = self._apart(left[some], right[some], np.full(len(some), NEVER))
            fit[new] = answers[which]
            kept = some[np.unique(slots[some], return_index=True)[1]]
            self.pair_keys[slots[kept]], self.pair_fits[slots[kept]] = pairs[kept], fit[kept]
        return fit | (left < 0)

    def _apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Would merging, up to the rank `limit`, keep these neighbours apart?

        Undo the merges inside both pieces, latest first. At no point may the
        parts that touch form a piece that would have been merged sooner.
        """
        apart = np.ones(len(left), bool)
        rows = np.flatnonzero(left >= 0)
        x, y, x_until, y_until = left[rows], right[rows], limit[rows], limit[rows]
        while len(rows):
            joined = self._find(self.sums[x] + self.powers[self.length[x]] * self.sums[y], self.length[x] + self.length[y])
            rank = np.where(joined >= 0, self.rank[joined], NEVER)
            crossed = (rank < x_until) & (rank <= y_until)
            apart[rows[crossed]] = False
            x_later = self.rank[x] > self.rank[y]
            on = ~crossed & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            x_until, y_until = np.where(x_later, self.rank[x], x_until)[on], np.where(x_later, y_until, self.rank[y])[on]
            x, y = np.where(x_later, self.right[x], x)[on], np.where(x_later, y, self.left[y])[on]
            rows = rows[on]
        return apart

    def _advance(self, words: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For equally long words, (piece that ends at each letter, its length), using pieces below the rank `limit`.

        A character that is no piece gets -2 less its code point.
        """
        count, length = words.shape
        hasher, begin = SpanHasher(words.ravel()), np.arange(count) * length
        last, size = np.full((length + 1, count), -1), np.ones((length + 1, count), np.int64)
        for end in range(1, length + 1):
            last[end] = -2 - words[:, end - 1].astype(np.int64)
            waiting = np.arange(count)
            for step in range(1, min(end, len(self.powers) - 1) + 1):
                found = self._find(hasher.sums(begin[waiting] + end - step, begin[waiting] + end), step)
                fits = np.flatnonzero((found >= 0) & (self.rank[found] < limit[waiting]))
                before = last[end - step, waiting[fits]]
                fits = fits[self._fit(before, found[fits]) if limit[0] == NEVER else self._apart(before, found[fits], limit[waiting[fits]])]
                last[end, waiting[fits]], size[end, waiting[fits]] = found[fits], step
                waiting = np.delete(waiting, fits)
                if not len(waiting):
                    break
        return last, size

    def _encode_words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids one after the other, ids per word) of the given words."""
        lengths, counts, begins = ends - starts, np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        parts, total = [np.zeros(0, np.int64)], 0
        for length in np.unique(lengths):
            some = np.flatnonzero(lengths == length)
            if length > LONG_WORD:  # too few of a length to gain from a batch
                texts = ["\n" + points[starts[i] : ends[i]].astype("<u4").tobytes().decode("utf-32-le").replace(chr(SPACE), " ") for i in some]
                rows = [self.processor.encode(text)[2:] for text in texts]  # without the line break and what leads it in
                counts[some], ids = [len(r) for r in rows], np.concatenate(rows).astype(np.int64)
            else:
                last, size = self._advance(points[starts[some][:, None] + np.arange(length)], np.full(len(some), NEVER))
                at, steps = np.full(len(some), length), []
                while at.any():
                    steps.append(np.where(at > 0, last[at, np.arange(len(some))], -1))
                    at = at - np.where(at > 0, size[at, np.arange(len(some))], 0)
                table = np.array(steps[::-1]).T
                counts[some], ids = (table != -1).sum(axis=1), table[table != -1]
            begins[some] = total + np.cumsum(counts[some]) - counts[some]
            parts.append(ids)
            total += len(ids)
        return np.concatenate(parts)[_ranges(begins, counts)], counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, row offsets) of UTF-8 texts."""
        points, rows = code_points(data, offsets)
        filled = np.diff(rows) > 0
        points = np.insert(np.where(points == 32, SPACE, points), rows[:-1][filled], SPACE)  # every text begins with a blank
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        alone = ~self.joins[points]
        cut = (points == SPACE) | alone
        cut[1:] |= alone[:-1]
        cut[rows[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(points))[: len(starts)]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)

        hashes, first, which = np.unique(SpanHasher(points)(starts, ends), return_index=True, return_inverse=True)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.slot_keys[slots] == hashes
        old, new = np.flatnonzero(known), np.flatnonzero(~known)
        old_counts = self.slot_counts[slots[old]].astype(np.int64)
        old_ids = self.slot_ids[slots[old]][np.arange(SLOT_WIDTH) < old_counts[:, None]]
        new_ids, new_counts = self._encode_words(points, starts[first[new]], ends[first[new]])
        counts, begins = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        counts[old], counts[new] = old_counts, new_counts
        begins[old], begins[new] = np.cumsum(old_counts) - old_counts, len(old_ids) + np.cumsum(new_counts) - new_counts
        ids = np.concatenate([old_ids, new_ids])
        short = new[new_counts <= SLOT_WIDTH]
        short = short[np.unique(slots[short], return_index=True)[1]]
        self.slot_keys[slots[short]], self.slot_counts[slots[short]] = hashes[short], counts[short]
        padded = np.append(ids, np.zeros(SLOT_WIDTH, np.int64))
        self.slot_ids[slots[short]] = padded[begins[short][:, None] + np.arange(SLOT_WIDTH)]

        ids = ids[_ranges(begins[which], counts[which])]
        before = np.concatenate([[0], np.cumsum(counts[which])])
        return self._finish(ids, before[np.searchsorted(starts, rows)])

    def _finish(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of blanks, and spell unknown characters in bytes."""
        blank = np.concatenate([[False], ids == self.blank, [False]])
        border = np.zeros(len(ids) + 1, bool)
        border[rows] = True
        begin = np.flatnonzero(blank[1:] & (~blank[:-1] | border))
        end = np.flatnonzero(blank[:-1] & (~blank[1:] | border))
        sizes = np.ones(len(ids), np.int64)
        runs = end - begin
        for length in np.unique(runs[runs > 1]):
            merged = self.processor.encode(" " * (int(length) - 1))
            for at in begin[runs == length]:
                ids[at : at + len(merged)] = merged
                sizes[at + len(merged) : at + length] = 0
        unknown = np.flatnonzero(ids < -1)
        characters = -2 - ids[unknown]
        spelled = {int(c): self.byte_ids[list(chr(c).encode())] for c in np.unique(characters)}
        sizes[unknown] = [len(spelled[c]) for c in characters.tolist()]
        at = np.cumsum(sizes) - sizes
        out = np.repeat(ids, sizes)
        for character, spelling in spelled.items():
            out[at[unknown[characters == character]][:, None] + np.arange(len(spelling))] = spelling
        return out, np.append(at, len(out))[rows]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(UTF-8 bytes, row offsets) of rows of ids; ids outside the vocabulary give nothing."""
        inside = (ids >= 0) & (ids < len(self.text_sizes))
        ids = np.where(inside, ids, 0)
        sizes = np.where(inside, self.text_sizes[ids], 0)
        starts = self.text_starts[ids]
        first = offsets[:-1][np.diff(offsets) > 0]
        led = first[(sizes[first] > 0) & (self.text_data[np.minimum(starts[first], len(self.text_data) - 1)] == 32)]
        starts[led], sizes[led] = starts[led] + 1, sizes[led] - 1  # the blank that every text begins with
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.text_data[_ranges(starts, sizes)], before[offsets]


@cache
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _shared_model(spark: SparkSession, path: str | None):
    """The model file's bytes for every executor; the driver reads the file."""
    ship_package(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(column: pa.Array, pieces: Pieces):
    """(bytes, row offsets, ids, row offsets of the ids) of each block of texts, about BLOCK bytes each."""
    data, offsets = text_bytes(column)
    for low, high in row_blocks(offsets, BLOCK):
        texts, rows = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        yield texts, rows, *pieces.encode(texts, rows)


def _id_lists(column: pa.Array, parts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], *sizes]).cumsum()
    missing = column.is_null() if column.null_count else None
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])), mask=missing)


def ids_of(spark: SparkSession, text: str | Column, model_path: str | None = None) -> Column:
    """array<int>: the ids of a text, as the model's own encoder gives them. Null gives null, an empty text no ids."""
    model = _shared_model(spark, model_path)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        parts, sizes = [], []
        for _, _, ids, ends in _encoded(column, load_pieces(model.value)):
            parts.append(ids.astype(np.int32))
            sizes.append(np.diff(ends))
        return _id_lists(column, parts, sizes)

    return encode(text)


def text_of(spark: SparkSession, ids: str | Column, model_path: str | None = None) -> Column:
    """The text that ids stand for. Null gives null; null ids inside an array give nothing."""
    model = _shared_model(spark, model_path)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = load_pieces(model.value)
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        parts = []
        for low, high in row_blocks(offsets):
            data, rows = pieces.decode(values[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            raw = data.tobytes()
            parts += [raw[a:b].decode("utf-8", "replace") for a, b in zip(rows[:-1], rows[1:])]
        return pa.array([None if m else t for t, m in zip(parts, column.is_null().to_pylist())], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text", model_path: str | None = None) -> DataFrame:
    """(row_id, ids, n_ids, exact) for every row; `exact` tells whether decoding gives the text back.

    It does for every text without the character U+2581, which pieces use for a
    blank. Null gives null ids and counts as exact. Each block of texts is encoded
    and decoded at once, so a worker holds one block besides the ids.
    """
    model = _shared_model(docs.sparkSession, model_path)

    @F.arrow_udf("ids array<int>, exact boolean")
    def encode(column: pa.Array) -> pa.Array:
        pieces, parts, sizes, exact = load_pieces(model.value), [], [], []
        for texts, rows, ids, ends in _encoded(column, pieces):
            parts.append(ids.astype(np.int32))
            sizes.append(np.diff(ends))
            decoded, starts = pieces.decode(ids, ends)
            before, after = memoryview(texts), memoryview(decoded)
            exact += [before[a:b] == after[c:d] for a, b, c, d in zip(rows[:-1], rows[1:], starts[:-1], starts[1:])]
        return pa.StructArray.from_arrays([_id_lists(column, parts, sizes), pa.array(exact, pa.bool_())], ["ids", "exact"])

    encoded = docs.select(row_id, encode.asNondeterministic()(text).alias("found"))  # else every use of a field would run it again
    return encoded.select(row_id, "found.ids", F.size("found.ids").alias("n_ids"), "found.exact")


def run_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    return encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
