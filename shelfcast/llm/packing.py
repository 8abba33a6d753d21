"""Packing of tokenized documents into training sequences of one length.

Each document is its token ids and an end id. Runs that fill a whole sequence become one;
what remains of each document is placed online by the sum-of-squares rule: of all fill
levels at which an open sequence has room (or a new sequence), it takes the one that makes the
sum of squared numbers of open sequences by level smallest. That keeps levels diverse, so
that later pieces find their complement. The state is one array of counts by level,
whatever the number of documents. Every task packs its own documents; at its end,
the few sequences still open are filled up by cutting pieces.

Most words repeat, so each batch is cut before its spaces and only distinct pieces go
through the tokenizer; a byte-level tokenizer never joins text across such a cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import IS_WORD, slices, span_hashes, text_buffer
from shelfcast.sources.tables import table_path

BATCH_BYTES = 1 << 19
#: New words that go through the tokenizer together; it takes over a hundred bytes for each byte of them.
WORDS_AT_ONCE = 4096
#: Distinct words whose ids a worker keeps between batches; beyond them it starts anew.
KNOWN_WORDS = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# first bytes of white space beyond ASCII, before which a text is not cut
_CUT_BEFORE = IS_WORD & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class WordTokenizer:
    """Token ids of whole texts by a byte-level tokenizer file, each distinct word tokenized once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)  # each character stands for one byte
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.length, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Add words that aren't known yet, in the order of their keys."""
        spaced = (data[start] == 32) & _CUT_BEFORE[data[np.minimum(start + 1, len(data) - 1)]] & (end > start + 1)
        lengths, found = np.zeros(len(keys), dtype=np.int64), []
        inside = np.flatnonzero(spaced)
        for i in range(0, len(inside), WORDS_AT_ONCE):
            some = inside[i : i + WORDS_AT_ONCE]
            text = b"".join(data[a:b].tobytes() for a, b in zip(start[some], end[some]))
            ids = np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)
            upto = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(end[some] - start[some])) + 1
            lengths[some] = np.diff(upto, prepend=0)
            found.append(ids)
        alone = np.flatnonzero(~spaced)
        for i, e in zip(alone, self.tokenizer.encode_batch([data[start[i] : end[i]].tobytes().decode() for i in alone], add_special_tokens=False)):
            lengths[i] = len(e.ids)
            found.append(np.array(e.ids, dtype=np.uint32))
        order = np.concatenate([inside, alone]).astype(np.int64)
        begin = np.empty(len(keys), dtype=np.int64)
        begin[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.length = np.insert(self.keys, at, keys), np.insert(self.begin, at, begin), np.insert(self.length, at, lengths)
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each followed by ``end_id``, and where each text's begin."""
        data, offsets = text_buffer(texts)
        begins = np.zeros(len(data), dtype=bool)
        begins[:-1] = (data[:-1] == 32) & _CUT_BEFORE[data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[: len(start)]
        hashes = span_hashes(data, start, end)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        new = np.append(self.keys, 0)[np.searchsorted(self.keys, keys)] != keys
        self._learn(data, keys[new], start[first[new]], end[first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        doc = np.searchsorted(offsets, start, side="right") - 1
        length = self.length[at]
        sizes = np.bincount(doc, weights=length, minlength=len(texts)).astype(np.int64) + 1
        begins = np.concatenate([[0], np.cumsum(sizes)])
        # each word's ids, moved to the word's place; an end id is left between documents
        place = np.cumsum(length) - length + doc
        out = np.full(begins[-1], end_id, dtype=np.uint32)
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(place, length) + step] = self.ids[np.repeat(self.begin[at], length) + step]
        return out, begins


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One for each worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


class SumOfSquares:
    """Open sequences by fill level; ``place`` picks the level for a piece."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.started = 0

    def new(self) -> int:
        self.started += 1
        return self.started - 1

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` ids."""
        room = self.length - size
        # moving a sequence from a level to a fuller one changes the sum of squares by this; full ones don't count
        after = 2 * self.counts[size:] + 1
        after[-1] = 0
        change = after - 2 * self.counts[: room + 1] + 1
        change[self.counts[: room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = after[0]  # a new sequence
        level = room - int(np.argmin(change[::-1]))  # of equal ones the fullest
        sequence = self.open[level].pop() if level else self.new()
        self.counts[level] -= level > 0
        if level + size < self.length:
            self.open[level + size].append(sequence)
            self.counts[level + size] += 1
        return sequence, level


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence, and ``ids`` has its ids as little-endian 32-bit numbers. Each id lies in exactly one piece. A null or empty text is its end id alone.
    Rows that share an id are packed separately. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, levels = _tokenizer(tokenizer), SumOfSquares(length)
        first = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = {}  # pieces of open sequences

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, size, total, sequence, offset, ids = zip(*pieces) if pieces else [()] * 7
            numbers = [pa.array(c, pa.int64()) for c in (doc, start, size, total, [first + s for s in sequence], offset)]
            return pa.RecordBatch.from_arrays([*numbers, pa.array(ids, pa.binary())], names=names)

        for batch in slices(batches, "text", BATCH_BYTES):
            ids, begins = words.encode(batch["text"], end_id)
            done = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), begins.tolist(), begins[1:].tolist()):
                for start in range(0, b - a, length):
                    piece = ids[a + start : min(b, a + start + length)].tobytes()
                    size = len(piece) // 4
                    sequence, offset = (levels.new(), 0) if size == length else levels.place(size)
                    made = (doc, start, size, b - a, sequence, offset, piece)
                    if size == length:
                        done.append(made)
                        continue
                    waiting.setdefault(sequence, []).append(made)
                    if offset + size == length:
                        done += waiting.pop(sequence)
            yield rows(done)
        yield rows(_close(list(waiting.values()), length))

    names = [part.split()[0] for part in PIECES.split(", ")]
    return docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text").mapInArrow(pack, PIECES)


def _close(sequences: list[list[tuple]], length: int) -> list[tuple]:
    """Fill the fullest open sequences with the pieces of the emptiest, cut to fit."""
    filled = lambda pieces: pieces[-1][5] + pieces[-1][2]
    sequences = sorted(sequences, key=filled)
    out: list[tuple] = []
    spare: list[tuple] = []  # pieces of a sequence that is being taken apart; the last one left keeps its number
    while sequences or spare:
        target = sequences.pop() if sequences else []
        level = filled(target) if target else 0
        number = target[0][4] if target else spare[0][4]
        while level < length and (spare or sequences):
            if not spare:
                spare = sequences.pop(0)
            doc, start, size, total, own, _, ids = spare.pop()
            take = min(size, length - level)
            target.append((doc, start, take, total, number, level, ids[: 4 * take]))
            level += take
            if take < size:
                spare.append((doc, start + take, size - take, total, own, None, ids[4 * take :]))
        out += target
    return out


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's ids lie in sequences of 1,024, with a digest of each piece."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
