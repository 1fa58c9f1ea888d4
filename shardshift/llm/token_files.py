"""Write tokenised documents as compact binary files of token ids, and read them back.

A file holds the ids of a run of documents in ascending id order.  It ranks the
ids it holds by how often they occur in it, most frequent first, and stores
ranks: a rank takes one to four bytes, and the lengths stand apart from them,
four in each control byte.  A reader therefore finds all positions with two
table lookups on the control bytes, without looking at the data byte by byte.

Layout, little-endian throughout::

    8 bytes   magic "TOKFILE1"
    4 x u64   numbers of documents, of ids, of distinct ids, of data bytes
    u32[]     the distinct ids by rank
    u8[]      1 where the document's id is not NULL
    i64[]     document ids
    u32[]     ids per document
    u8[]      control bytes
    u8[]      data bytes
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, record_batch, row_key, shared_folder, spread, stored
from shardshift.session import new_folder

MAGIC = b"TOKFILE1"

#: Lengths of the four ranks that a control byte describes, two bits each from the lowest, and their sum.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.int64)
TOTALS = LENGTHS.sum(axis=1)

FILE_COLUMNS = "file string, first_id long, last_id long, documents long, tokens long"


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of ``ranks``; a last group of fewer than four is filled up with zeros."""
    full = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    full[:len(ranks)] = ranks
    extra = (full > 0xFF).astype(np.uint8) + (full > 0xFFFF) + (full > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control, full.view(np.uint8).reshape(-1, 4)[used]


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` packed."""
    lengths = LENGTHS[control].ravel()[:n]
    groups = np.cumsum(TOTALS[control]) - TOTALS[control]
    starts = (groups[:, None] + np.cumsum(LENGTHS[control], axis=1) - LENGTHS[control]).ravel()[:n]
    ranks = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def encode_file(doc_ids: list[int | None], counts: list[int], tokens: np.ndarray) -> bytes:
    often = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    by_rank = np.argsort(-often, kind="stable")[:np.count_nonzero(often)]
    rank_of = np.zeros(len(often), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    control, data = pack_ranks(rank_of[tokens] if len(tokens) else np.zeros(0, np.uint32))
    parts = [np.array([len(counts), len(tokens), len(by_rank), len(data)], "<u8"), by_rank.astype("<u4"),
             np.array([i is not None for i in doc_ids], np.uint8), np.array([i or 0 for i in doc_ids], "<i8"),
             np.array(counts, "<u4"), control, data]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def decode_file(raw: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """``(document ids, ids per document, all token ids)`` of a file."""
    if raw[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 8

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(raw, kind, n, at)
        at += out.nbytes
        return out

    docs, n, distinct, size = (int(x) for x in take("<u8", 4))
    by_rank, known, ids, counts = take("<u4", distinct), take("u1", docs), take("<i8", docs), take("<u4", docs)
    control = take("u1", -(-n // 4))
    tokens = by_rank[unpack_ranks(control, take("u1", size), n)] if n else np.zeros(0, np.uint32)
    return [i if k else None for i, k in zip(ids.tolist(), known)], counts, tokens


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Pieces(dict):
    """The ids of pieces of text; a piece that is asked for the first time is encoded and kept.

    Most new pieces are a word with the punctuation after it, or several of them on
    lines of their own.  The tokenizer always cuts those between letters, punctuation and
    line feed, so their parts go straight to its merges, which takes half the time.
    """

    #: A word of Latin letters and the punctuation after it.
    WORD = re.compile(r"( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F]+)([!-/:-@\[-`{-~]*)")

    #: A line feed between two characters that are not white space.
    LINE = re.compile(r"(?<=\S)\n(?=\S)")

    #: The characters that stand for bytes in the vocabulary of a byte-level tokenizer, where they are not the bytes' own.
    SHOWN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, tokenizer: object):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder().values()
        #: No added token can lie in a word with its punctuation, or reach over a line feed.
        self.cuts = not any(t.lstrip or t.rstrip or "\n" in t.content or self.WORD.fullmatch(t.content) or self.WORD.fullmatch(f"a{t.content}") for t in added)

    def __missing__(self, piece: str) -> bytes:
        if self.cuts and (word := self.WORD.fullmatch(piece)):
            ids = self[word[1]] + self.merged(word[2]) if word[2] else self.merged(piece)
        elif self.cuts and self.LINE.search(piece):
            ids = self["\n"].join(map(self.__getitem__, self.LINE.split(piece)))
        else:
            (found,) = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)
            ids = packed(found.ids)
        self[piece] = ids
        return ids

    def merged(self, part: str) -> bytes:
        """The ids of a part that the tokenizer does not cut, straight from its vocabulary and merges."""
        shown = part.replace(" ", "\u0120") if part.isascii() else part.encode().decode("latin-1").translate(self.SHOWN)
        return packed([t.id for t in self.merge(shown)])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, looking repeated words up.

    Such a tokenizer never joins a word with the blank before the next one, so
    the ids of a text are those of its pieces, cut before each blank that a
    non-blank follows.  Pieces seen before come from a table that is emptied
    when it holds ``max_pieces``.  Other tokenizer files encode whole texts.
    """

    #: A blank that white space follows, or that ends the text, belongs to a longer run and is no place to cut.
    RUN = re.compile(r" (?=\s|$)")

    def __init__(self, path: str, max_pieces: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        self.pieces = Pieces(self.tokenizer)
        kind = str(self.tokenizer.pre_tokenizer)
        self.by_piece = self.tokenizer.normalizer is None and kind.startswith("ByteLevel(") and "use_regex=True" in kind and "add_prefix_space=False" in kind

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.by_piece:
            return self.whole(texts)
        if len(self.pieces) > self.max_pieces:
            self.pieces.clear()
        cut = [None if self.RUN.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else None for t in texts]
        rest = iter(self.whole([t for t, pieces in zip(texts, cut) if pieces is None]))
        look_up = self.pieces.__getitem__
        return [next(rest) if pieces is None else b"".join(map(look_up, pieces)) for pieces in cut]


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder a worker process, so tasks that follow each other share its table."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = 1 << 22,
                 partitions: int | None = None) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` into files in ``folder``; returns the stored list of files (``FILE_COLUMNS``).

    Files follow each other in ascending ``doc_id`` order, NULL ids first, rows
    of one id by a hash of their text.  ``end_id`` closes each document, so an
    empty or NULL text has one id.  A file is closed once it has ``file_tokens``
    ids and a document is never split.  Special tokens are recognised in texts,
    but none are added.  A file of a lost attempt is in no list and never read.
    """
    rows = docs.select("doc_id", "text", row_key().alias("key"))
    ordered = rows.repartitionByRange(*([partitions] if partitions else []), "doc_id").sortWithinPartitions("doc_id", "key")
    types = arrow_schema(docs, FILE_COLUMNS)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_folder(folder)
        store.create_dir(root, recursive=True)
        encode = encoder(tokenizer).encode
        ids: list[int | None] = []
        counts: list[int] = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tok"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(encode_file(ids, counts, np.frombuffer(b"".join(parts), "<u4")))
            row = {"file": [name], "first_id": [ids[0]], "last_id": [ids[-1]], "documents": [len(ids)], "tokens": [sum(counts)]}
            for kept in (ids, counts, parts):
                kept.clear()
            return record_batch(row, types)

        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                for doc_id, tokens in zip(some.column("doc_id").to_pylist(), encode([t or "" for t in some.column("text").to_pylist()])):
                    ids.append(doc_id)
                    parts.append(tokens + end)
                    counts.append(len(parts[-1]) // 4)
                if sum(counts) >= file_tokens:
                    yield close()
        if ids:
            yield close()

    return stored(ordered.select("doc_id", "text").mapInArrow(write, FILE_COLUMNS), "token-files")


def read_tokens(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of ``files`` in file order: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    CRC-32 of the document's ids as little-endian 32-bit integers; ``ids`` is
    NULL without ``with_ids``.  Only the list of files is ordered in one task,
    one short row for millions of ids.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("last_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    types = arrow_schema(files, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    doc_ids, counts, tokens = decode_file(file.read())
                ends = np.cumsum(counts, dtype=np.int64)
                begins = ends - counts
                raw = memoryview(tokens.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                ids = [tokens[a:b].astype(np.int32) for a, b in zip(begins, ends)] if with_ids else [None] * len(counts)
                yield record_batch({"doc_id": doc_ids, "start": start + begins, "n_tokens": counts.astype(np.int64), "ids_crc32": sums, "ids": ids}, types)

    return spread(placed, 4).mapInArrow(read, schema)


def tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files below the shared checkpoint folder and list the documents they hold."""
    folder = new_folder(docs.sparkSession, "tokens")
    return read_tokens(write_tokens(docs, folder, tokenizer, end_id), folder, with_ids=False).drop("ids")
