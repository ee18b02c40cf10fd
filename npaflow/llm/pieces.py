"""Reproducible sampled segmentation of texts into the pieces of a SentencePiece model.

All ways to cut a text into pieces form a lattice, with a probability for each.
A forward pass sums the probability of reaching every position; a backward pass
then draws one cut after the other, so that each segmentation comes out as often
as its probability says. The draws are seeded by the row's key: a document is cut
the same way in every run, on any executor.

Pieces never reach over the start of a word, so the lattice falls apart into
words, and equal words of a block share their forward pass. Characters without
a piece become byte pieces, and decoding gives back the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import mix64, read_table, run_hashes, text_blocks

SPACE = 0x2581  # the character that stands for a space in pieces
LITERAL_SPACE = 0x110001  # that character itself, where a text has it; no piece holds it
RESCALED = 32  # sums of long words are scaled anew after so many characters
GROWTH = 10.0  # keeps products of piece probabilities within range
BYTE_WEIGHT = 1e-3


class PieceVocabulary:
    """Pieces with their probabilities, by Zipf's law from the order of their scores."""

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        found = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.bytes_of[i] = bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                found[piece] = i
                self.bytes_of[i] = piece.replace(chr(SPACE), " ").encode()
        ranked = sorted(found, key=lambda p: (-processor.get_score(found[p]), found[p]))
        weights = (10.0 + np.arange(len(ranked))) ** -sharpness
        weights /= weights.sum()
        self.longest = max(map(len, ranked))
        keys = np.array([_piece_key(p) for p in ranked], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([found[p] for p in ranked], np.int32)[order]
        # The entry at -1, behind the pieces, is that of a character spelled in bytes.
        self.weights = np.append((weights * GROWTH ** np.array([len(p) for p in ranked]))[order], BYTE_WEIGHT)
        # Hash tables of piece indexes; a piece whose slot is taken goes to the next table.
        self.tables, left = [], np.arange(len(self.keys), dtype=np.int32)
        while len(left):
            slots = self._slots(self.keys[left], len(self.tables))
            table = np.full(1 << 18, -1, np.int32)
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key's piece, or -1."""
        out = np.full(len(keys), -1, np.int32)
        for k, table in enumerate(self.tables):
            at = table[self._slots(keys, k)]
            known = np.flatnonzero(at >= 0)
            known = known[self.keys[at[known]] == keys[known]]
            out[known] = at[known]
        return out

    @staticmethod
    def _slots(keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys >> np.uint64(46 - 15 * table)) & np.uint64((1 << 18) - 1)).astype(np.int64)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    keys = (keys ^ (codes + np.uint64(1))) * _STEP  # so that character 0 changes the key too
    return keys ^ (keys >> np.uint64(29))


def _piece_key(piece: str) -> int:
    key = np.zeros(1, np.uint64)
    for c in piece:
        key = _extend(key, np.array([ord(c)], np.uint64))
    return int(key[0])


class _Lattice:
    """All pieces that fit into words laid end to end, and the forward pass over them.

    Characters are numbered by their place in their word, so that one step of the
    pass takes the characters that stand at the same place of all words. The
    pieces that end with character ``r`` are ``first[r]`` to ``first[r + 1]``:
    ``piece`` (-1: byte pieces), ``length``, the character ``before`` (-1: none)
    and ``weight``, the probability to come this way. ``reached`` sums them up. Along a
    long word these sums would leave the range of numbers, so they are scaled from time to
    time; a character's own weights and sum stay in proportion.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: PieceVocabulary) -> None:
        n = len(codes)
        offset = np.arange(n) - np.repeat(starts, ends - starts)
        offset = offset.astype(np.min_scalar_type(int(offset.max(initial=0))))
        order = np.argsort(offset, kind="stable")
        self.number = np.empty(n, np.int64)
        self.number[order] = np.arange(n)
        last, keys, found, count = np.arange(n), np.zeros(n, np.uint64), [], np.zeros(n, np.int64)
        for length in range(1, min(vocabulary.longest, int(offset.max(initial=0)) + 1) + 1):
            # ``keys`` belong to the windows of this length; each grows by one character at its end.
            inside = offset[last] >= length - 1
            last = last[inside]
            keys = _extend(keys[inside], codes[last])
            at = vocabulary.find(keys)
            known = slice(None) if length == 1 else np.flatnonzero(at >= 0)
            found.append((length, last[known], at[known]))
            count[self.number[last[known]]] += 1
            last = last + 1
            if len(last) and last[-1] == n:
                last, keys = last[:-1], keys[:-1]
        self.first = np.concatenate([[0], np.cumsum(count)])
        free, size = self.first[:-1].copy(), int(self.first[-1])
        self.piece, self.length, self.before = np.empty(size, np.int32), np.empty(size, np.int64), np.empty(size, np.int64)
        for length, last, at in found:
            number = self.number[last]
            slot = free[number]
            free[number] += 1
            self.piece[slot], self.length[slot] = at, length
            self.before[slot] = np.where(offset[last] >= length, self.number[last - length], -1)
        self.weight = vocabulary.weights[self.piece]
        self.reached = np.ones(n)
        scaled = np.ones(n + 1)  # the last one stands for the start of a word
        limits = np.concatenate([[0], np.cumsum(np.bincount(offset))])
        for place, (low, high) in enumerate(zip(limits[:-1], limits[1:]), 1):
            ways = slice(self.first[low], self.first[high])
            self.weight[ways] *= scaled[self.before[ways]]
            scaled[low:high] = self.reached[low:high] = np.add.reduceat(self.weight[ways], self.first[low:high] - self.first[low])
            if place % RESCALED == 0:
                factor = 1 / self.reached[low:high]
                for back in range(min(vocabulary.longest, place)):
                    scaled[self.number[order[low:high] - back]] *= factor

    def draw(self, number: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each character, one of the pieces that end with it, as ``chance`` (0 to 1) says."""
        way, final = self.first[number], self.first[number + 1] - 1
        rest = chance * self.reached[number] - self.weight[way]
        going = np.flatnonzero((rest >= 0) & (way < final))
        while len(going):
            way[going] += 1
            rest[going] -= self.weight[way[going]]
            going = going[(rest[going] >= 0) & (way[going] < final[going])]
        return way


def encode(texts: list[str], seeds: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts in a row, and each text's number of ids.

    As usual for such models, a space is put before each text.
    """
    codes = np.frombuffer((" " + " ".join(texts)).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[codes == SPACE] = LITERAL_SPACE
    codes[codes == ord(" ")] = SPACE
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    text_starts = np.concatenate([[0], text_ends[:-1]])

    space = codes == SPACE
    begins = space & ~np.concatenate([[False], space[:-1]])
    begins[text_starts] = True
    words = np.flatnonzero(begins)
    starts, ends = words, np.append(words[1:], len(codes))
    _, example, which = np.unique(run_hashes(mix64(codes + np.uint64(1)), starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[example]
    low = np.cumsum(sizes) - sizes
    laid = codes[np.arange(int(sizes.sum())) + np.repeat(starts[example] - low, sizes)]
    lattice = _Lattice(laid, low, low + sizes, vocabulary)

    # Backward: every word of every text steps from its end to its start.
    text = np.searchsorted(text_ends, starts, side="right")
    draw = mix64(seeds.astype(np.uint64)[text] + (starts - text_starts[text]).astype(np.uint64) * _STEP)
    found = np.full(len(codes), -2, np.int32)
    number, last = lattice.number[(low + sizes - 1)[which]], ends - 1
    while len(number):
        draw = mix64(draw + np.uint64(1))
        way = lattice.draw(number, (draw >> np.uint64(11)) * 2.0**-53)
        last = last - lattice.length[way]
        found[last + 1] = lattice.piece[way]
        number = lattice.before[way]
        going = np.flatnonzero(number >= 0)
        number, last, draw = number[going], last[going], draw[going]
    found[text_starts[text_ends - text_starts == 1]] = -2  # nothing for an empty text

    place = np.flatnonzero(found > -2)
    found = found[place]
    ids = vocabulary.ids[found]
    times = np.ones(len(place), np.int64)
    spelled = np.flatnonzero(found == -1)
    if len(spelled):
        odd = codes[place[spelled]]
        odd = np.where(odd == SPACE, ord(" "), np.where(odd == LITERAL_SPACE, SPACE, odd)).astype("<u4")
        times[spelled] = 1 + (odd > 0x7F) + (odd > 0x7FF) + (odd > 0xFFFF).astype(np.int64)
        ids = np.repeat(ids, times)
        ids[np.repeat(found == -1, times)] = vocabulary.byte_ids[np.frombuffer(odd.tobytes().decode("utf-32-le").encode(), np.uint8)]
    edges = np.concatenate([[0], np.cumsum(times)])
    return ids, np.diff(edges[np.searchsorted(place, text_ends)], prepend=0)


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: PieceVocabulary) -> list[str]:
    """The texts that :func:`encode` was given."""
    parts = [vocabulary.bytes_of[i] for i in ids.tolist()]
    ends = np.cumsum(counts).tolist()
    return [b"".join(parts[end - n : end])[1:].decode() for end, n in zip(ends, counts.tolist())]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sampled segmentation of every text: (id, pieces, n_pieces, lossless).

    ``lossless`` tells whether decoding the pieces gave back the text. An empty
    text has no pieces, a null text null. Rows with the same id and text are cut
    alike; every row gets a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for block in text_blocks(batches, 1):
            texts = block.column(1).to_pylist()
            filled = [t or "" for t in texts]
            ids, counts = encode(filled, block.column(2).to_numpy().view(np.uint64), vocabulary)
            same = [a == b for a, b in zip(decode(ids, counts, vocabulary), filled)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            pieces = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pieces, pa.array(counts, pa.int64()), pa.array(same, pa.bool_())],
                names=[id_col, "pieces", "n_pieces", "lossless"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col), F.xxhash64(id_col).alias("seed_of_row"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, pieces array<int>, n_pieces long, lossless boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents of a folder."""
    return encode_documents(read_table(spark, folder, "documents"), read_model())
