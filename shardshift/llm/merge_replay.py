"""Encode texts with a byte-level BPE vocabulary by replaying its merges over many words at once, and decode them.

The pieces that a split pattern cuts texts into repeat all the time.  A task
therefore lays the different pieces of a block of texts end to end and keeps an
inverted index from each pair of neighbouring tokens to all the places where it
stands.  Merges are applied in rank order: all places of a pair at once, after
which only the pairs with the two neighbours of each place are looked at anew.
The work is a map over the documents: nothing is shuffled, and a lost task
encodes its own texts again.
"""

from __future__ import annotations

import base64
import itertools
import re
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, map_arrow, record_batch, text_bytes

#: The pattern that public byte-level vocabularies of about 50,000 tokens split texts with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that are cut into pieces at a time, and pieces that a worker remembers, of some 250 bytes each.
BLOCK_BYTES, TABLE_PIECES = 1 << 21, 1_000_000


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int], first_pairs: np.ndarray) -> list[bytes]:
    """The token ids of each piece, as little-endian 32-bit integers.

    In every piece the pair whose joined bytes have the lowest rank merges
    first, the leftmost of equals before the others, until no pair has a rank.
    ``first_pairs`` holds the ranks of all pairs of bytes, -1 for none.
    """
    text = b"".join(pieces)
    borders = np.cumsum([0, *map(len, pieces)])
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    ranked = np.append(first_pairs[codes[:-1] * 256 + codes[1:]], -1)
    ranked[borders[1:] - 1] = -1
    order = np.argsort(ranked, kind="stable")
    order = order[np.searchsorted(ranked, 0, sorter=order):]
    starts = np.flatnonzero(np.diff(ranked[order], prepend=-1))
    index = {int(ranked[places[0]]): places.tolist() for places in np.split(order, starts[1:]) if len(places)}
    waiting = sorted(index)

    pair = ranked.tolist()  # rank of the token that starts here joined with the next one
    end = list(range(1, len(text) + 1))  # where the token that starts here ends
    before = list(range(-1, len(text)))  # where the token before the one that starts here starts
    borders = borders.tolist()
    is_border = bytearray(len(text) + 1)
    for at in borders:
        is_border[at] = 1
    while waiting:
        rank = heappop(waiting)
        places = sorted(index.pop(rank))
        for done, at in enumerate(places, 1):
            if pair[at] != rank:  # one of the two has merged with another neighbour
                continue
            middle = end[at]
            pair[middle] = pair[at] = -1
            end[at] = after = end[middle]
            touched = []
            if not is_border[after]:
                before[after] = at
                touched.append((at, end[after]))
            if not is_border[at]:
                touched.append((before[at], after))
            lower = False
            for start, stop in touched:
                pair[start] = new = ranks.get(text[start:stop], -1)
                if new in index:
                    index[new].append(start)
                elif new >= 0:
                    index[new] = [start]
                    heappush(waiting, new)
                    lower |= new < rank
            if lower:  # that pair comes first, before the places that are left
                if done < len(places):
                    index[rank] = places[done:]
                    heappush(waiting, rank)
                break

    out = []
    for at, stop in itertools.pairwise(borders):
        ids = []
        while at < stop:
            ids.append(ranks[text[at:end[at]]])
            at = end[at]
        out.append(np.array(ids, "<u4").tobytes())
    return out


def characters(kind: str) -> str:
    """The characters of a class such as ``\\p{L}`` as the tokenizer library knows them, as ranges for a set."""
    single = {bytes([b]): b for b in range(256)}
    library = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={})
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    codes = np.array([*map(ord, library.decode(library.encode_ordinary(every)))])
    first = np.flatnonzero(np.diff(codes, prepend=-2) > 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[first], codes[np.append(first[1:], len(codes)) - 1]))


def splitter(pattern: str) -> re.Pattern[str]:
    """The split pattern with its classes spelled out, as Unicode versions differ in what is a letter."""
    kinds = {kind: characters(kind) for kind in (r"\s", r"\p{L}", r"\p{N}")}

    def spell(found: re.Match[str]) -> str:
        part = found[0]
        if part == r"\S":
            return "[^" + kinds[r"\s"] + "]"
        for kind, ranges in kinds.items():
            part = part.replace(kind, ranges)
        return part if found[0].startswith("[") else f"[{part}]"

    return re.compile(re.sub(r"\[[^]]*\]|\\p\{\w\}|\\[sS]", spell, pattern))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class ReplayEncoder:
    """Encodes blocks of texts and remembers about ``TABLE_PIECES`` of the pieces it has seen."""

    def __init__(self, path: str, pattern: str):
        self.ranks = read_ranks(path)
        self.first_pairs = np.array([self.ranks.get(bytes(pair), -1) for pair in itertools.product(range(256), repeat=2)])
        self.cut = splitter(pattern).findall
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.table) > TABLE_PIECES:
            self.table.clear()
        cut = [self.cut(t) for t in texts]
        new = list(set().union(*cut).difference(self.table))
        raw = [p.encode() for p in new]
        whole = {p: self.ranks[r] for p, r in zip(new, raw) if r in self.ranks}
        self.table.update((p, rank.to_bytes(4, "little")) for p, rank in whole.items())
        rest = [(p, r) for p, r in zip(new, raw) if p not in whole]
        self.table.update(zip([p for p, _ in rest], merge_pieces([r for _, r in rest], self.ranks, self.first_pairs)))
        return [b"".join(map(self.table.__getitem__, pieces)) for pieces in cut]


@cache
def encoder(path: str, pattern: str) -> ReplayEncoder:
    """One encoder a worker process, so tasks that follow each other share its table."""
    return ReplayEncoder(path, pattern)


@cache
def tokens_by_id(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def blocks(texts: list[bytes]) -> Iterator[list[str]]:
    """The texts in order, about ``BLOCK_BYTES`` at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text.decode(errors="replace"))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def encode_documents(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs (doc_id, text)``.

    ``ids`` packs the token ids as little-endian 32-bit integers.  ``ranks`` is
    the path of the vocabulary, one base64 token and its rank a line.  Special
    tokens in a text are ordinary text.  NULL and empty texts have no ids, bytes
    that are no UTF-8 count as U+FFFD, and repeated rows each give a row.  Other
    columns are ignored.
    """
    schema = "doc_id long, ids binary"
    types = arrow_schema(docs, schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks, pattern)
        for batch in batches:
            at = 0
            for block in blocks(text_bytes(batch)):
                yield record_batch({"doc_id": batch.column("doc_id").slice(at, len(block)), "ids": own.encode(block)}, types)
                at += len(block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with the bytes that the ids stand for as ``decoded``."""

    def decode(batch: pa.RecordBatch) -> dict[str, object]:
        look_up = tokens_by_id(ranks).__getitem__
        texts = [b"".join(map(look_up, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("ids").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": texts}

    return map_arrow(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")
