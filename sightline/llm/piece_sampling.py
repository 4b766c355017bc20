"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

All ways to cut a text into vocabulary pieces form a lattice. Forward filtering sums the probability of
every way to reach each position; backward sampling then draws pieces from the end, each in proportion to
the ways that lead to it. Random numbers are hashes of the row's key and the place in the text, so a row's
segmentation is the same on every run and partitioning. ``temperature`` flattens or sharpens the draw.

No piece reaches over the end of a word, so words are separate lattices and equal words share one. The
vocabulary gives no probabilities for merge-based models; piece n of the file then weighs 1 / (n + 2).
Every byte has a piece of its own, so any text can be encoded, and decoding gives back its exact bytes.

A null text gives null pieces, an empty text gives none.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.words import mix
from sightline.session import ship_package
from sightline.sources.tables import load

MODEL_FILE = "piece_bpe_32k.model"
BYTE_LOG = -16.0
_SEGMENT = re.compile(rb"\n| *[^ \n]+| +")
_FACTOR = np.uint64(0x100000001B3)
_SLICE_BYTES = 1 << 21


class Vocabulary:
    """Pieces as bytes, with spaces as they stand in the text, and a prefix table per piece length."""

    def __init__(self, model: bytes, temperature: float = 1.0):
        file = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: list[bytes] = [b""] * file.get_piece_size()
        rank, known = 0, []
        for i in range(len(self.pieces)):
            if file.is_byte(i):
                self.pieces[i] = bytes([int(file.id_to_piece(i)[3:5], 16)])
                known.append((self.pieces[i], i, BYTE_LOG))
            elif not file.is_control(i) and not file.is_unknown(i):
                self.pieces[i] = file.id_to_piece(i).replace("▁", " ").encode()
                known.append((self.pieces[i], i, -np.log(rank + 2)))
                rank += 1
        best: dict[bytes, tuple[int, float]] = {}
        for text, i, log in known:
            if text not in best or log > best[text][1]:
                best[text] = (i, log)
        prefixes: dict[int, dict[int, int]] = {}
        for text, (i, _) in best.items():
            h = 0
            for n, byte in enumerate(text, 1):
                h = (h * int(_FACTOR) + byte + 1) % 2**64
                found = prefixes.setdefault(n, {})
                if n == len(text) or h not in found:
                    found[h] = i if n == len(text) else -1
        self.tables = [(np.array(sorted(t), np.uint64), np.array([t[h] for h in sorted(t)], np.int32)) for _, t in sorted(prefixes.items())]
        self.log = np.zeros(len(self.pieces))
        for i, log in best.values():
            self.log[i] = log / temperature

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def _edges(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces (start, end, id) in ``data`` that stay within their segment; ``ends``: where each byte's ends."""
    at, hashed, found = np.arange(len(data)), np.zeros(len(data), np.uint64), []
    for length, (hashes, ids) in enumerate(vocabulary.tables, 1):
        inside = at + length <= ends[at]
        at, hashed = at[inside], hashed[inside]
        hashed = hashed * _FACTOR + data[at + length - 1] + np.uint64(1)
        place = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
        alive = hashes[place] == hashed
        at, hashed, piece = at[alive], hashed[alive], ids[place[alive]]
        whole = piece >= 0
        found.append((at[whole], at[whole] + length, piece[whole]))
        if not len(at):
            break
    return tuple(np.concatenate(x) for x in zip(*found))


class Lattices:
    """The filtered lattices of a set of distinct segments."""

    def __init__(self, segments: list[bytes], vocabulary: Vocabulary):
        lengths = np.array([len(s) for s in segments])
        self.last = np.cumsum(lengths)
        self.first = self.last - lengths
        owner = np.repeat(np.arange(len(segments)), lengths)
        start, end, piece = _edges(np.frombuffer(b"".join(segments), np.uint8).astype(np.uint64), np.repeat(self.last, lengths), vocabulary)
        depth = end - self.first[owner[start]]
        # One more slot than bytes per segment, so that a segment's end differs from the next one's start.
        start, end = start + owner[start], end + owner[start]
        self.first, self.last = self.first + np.arange(len(segments)), self.last + np.arange(len(segments))
        order = np.argsort(depth * (self.last[-1] + 1) + end, kind="stable")
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        log, reached = vocabulary.log[piece], np.zeros(self.last[-1] + 1)
        share = np.empty(len(start))
        cuts = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            ways = reached[start[low:high]] + log[low:high]
            groups = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            size = np.diff(groups, append=high - low)
            top = np.maximum.reduceat(ways, groups)
            weight = np.exp(ways - np.repeat(top, size))
            total = np.add.reduceat(weight, groups)
            reached[end[low:high][groups]] = top + np.log(total)
            share[low:high] = weight / np.repeat(total, size)
        order = np.argsort(end, kind="stable")
        self.start, self.piece = start[order], piece[order]
        self.sum = np.concatenate([[0.0], np.cumsum(share[order])])
        self.entry = np.searchsorted(end[order], np.arange(self.last[-1] + 2))

    def sample(self, segment: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each occurrence of a segment, in order and joined, and how many each has."""
        active, at, steps = np.arange(len(segment)), self.last[segment], []
        while len(active):
            draw = (mix(keys[active] + np.uint64(len(steps) + 1)) >> np.uint64(11)).astype(np.float64) / 2**53
            low, high = self.entry[at], self.entry[at + 1]
            edge = np.searchsorted(self.sum, self.sum[low] + draw * (self.sum[high] - self.sum[low]), side="right") - 1
            edge = np.clip(edge, low, high - 1)
            steps.append((active, self.piece[edge]))
            at = self.start[edge]
            more = at > self.first[segment[active]]
            active, at = active[more], at[more]
        counts = np.zeros(len(segment), np.int64)
        for rows, _ in steps:
            counts[rows] += 1
        ends, out = np.cumsum(counts), np.empty(int(counts.sum()), np.int32)
        for step, (rows, pieces) in enumerate(steps):
            out[ends[rows] - 1 - step] = pieces
        return out, counts


def sample_texts(texts: list[bytes], keys: list[int], vocabulary: Vocabulary, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, joined, and the number of each text's pieces."""
    numbers: dict[bytes, int] = {}
    found, row_keys = [], []
    for text, key in zip(texts, keys):
        segments = _SEGMENT.findall(text)
        found.append(np.fromiter((numbers.setdefault(s, len(numbers)) for s in segments), np.int64, len(segments)))
        base = mix(np.array([(key + 0x9E3779B97F4A7C15 * (seed + 1)) % 2**64], np.uint64))
        row_keys.append(mix(base + np.arange(len(segments), dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)))
    if not numbers:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    pieces, counts = Lattices(list(numbers), vocabulary).sample(np.concatenate(found), np.concatenate(row_keys))
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pieces, np.diff(ends[np.concatenate([[0], np.cumsum([len(f) for f in found])])])


def _encode_batches(shared, temperature: float, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value, temperature)
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")]) // _SLICE_BYTES
            cuts = [*np.flatnonzero(np.diff(sizes, prepend=-1)), batch.num_rows]
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(low, high - low)
                texts = [None if t is None else t.encode() for t in part.column("text").to_pylist()]
                keys = [k or 0 for k in part.column("doc_id").to_pylist()]
                pieces, counts = sample_texts([t or b"" for t in texts], keys, vocabulary, seed)
                ends = np.concatenate([[0], np.cumsum(counts)])
                same = [t is None or vocabulary.decode(pieces[a:b].tolist()) == t for t, a, b in zip(texts, ends, ends[1:])]
                offsets = pa.array(ends.astype(np.int32), mask=np.array([t is None for t in texts] + [False]))
                ids = pa.ListArray.from_arrays(offsets, pa.array(pieces))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(same)], ["doc_id", "pieces", "lossless"])

    return run


def sample_pieces(docs: DataFrame, model: bytes, temperature: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every text of ``docs`` (doc_id, text): doc_id, pieces and lossless, which
    says that decoding the pieces gave the text back. ``model`` is the content of a SentencePiece model file."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_encode_batches(shared, temperature, seed), "doc_id long, pieces array<int>, lossless boolean")


def read_model(folder: str | None = None) -> bytes:
    """Content of the piece model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def sampled_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled piece ids of every document's whole text."""
    return sample_pieces(load(spark, data_dir, "documents"), read_model())
