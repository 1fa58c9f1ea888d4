"""Find the hashes that several items of a corpus share.

Reading tasks collect the hashes of many items in a block and send them, in
packed arrays, to the tasks that own the ranges of hash values.  Those count
them and answer each block with the places of the ones found twice, and the
answers to a block are put together by item.  Items go by their number in the
block, and the block's keys travel once.  A packed hash takes about ten
bytes on its way, a fraction of a row's.

A hash found twice by the task that reads it is settled there and sent once, so
one that a third of all items share loads no single task.  Hashes have 64 bits,
with their range, or fewer where the answer is compared exactly afterwards.  Of ten
thousand million different ones (some 60 GB of text) about five are taken for
shared by mistake, and the number grows with the square of theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardshift.llm.frames import arrow_schema, record_batch, text_bytes

#: Hashes that one range holds on average: what a task counts at a time.
RANGE_HASHES = 500_000

#: Hashes that a reading task collects before it packs them.
BLOCK_HASHES = 500_000

#: Bytes of a hash that travel: where the answer counts, and where it only names candidates.
HASH_BYTES, NAME_BYTES = 7, 5

PACKED = "range int, block long, settled boolean, hashes binary, places binary, keys binary, lengths binary"
ANSWER = "block long, keys binary, places binary, every_key binary"
FOUND = "key long, places binary"
NAMED = "key long, name long"


def planes(values: np.ndarray, width: int | None = None) -> bytes:
    """The bytes of ``values`` with all lowest bytes first, then the next ones, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T).tobytes()


def from_planes(raw: bytes, kind: str, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    width = width or size
    out = np.zeros((len(raw) // width, size), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(kind)


def by_item(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and run lengths of a sorted list of item numbers."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return keys[owner[first]], np.diff(first, append=len(owner)).astype(np.uint32)


def names_of(hashes: np.ndarray, at: np.ndarray | int) -> np.ndarray:
    """A hash by its range ``at`` and lowest bytes."""
    return (hashes & np.uint64((1 << 8 * NAME_BYTES) - 1)) | np.asarray(at).astype(np.uint64) << np.uint64(8 * NAME_BYTES)


def pack_block(keys: np.ndarray, hashes: list[np.ndarray], ranges: int, turn: int, named: bool) -> Iterator[dict[str, object]]:
    """Rows of ``PACKED`` for some items' hashes: those shared among them as settled, and each value once to be counted.

    With ``named`` they hold no places, and what is settled has its names for hashes.
    Otherwise items are numbers, and the settled row has the keys of all items for hashes.
    """
    lengths = [len(h) for h in hashes]
    every = np.concatenate(hashes)
    owner = np.repeat(np.arange(len(keys), dtype=np.int32), lengths)
    places = (np.arange(len(every)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    order = np.argsort(every)
    equal = every[order][1:] == every[order][:-1]
    settled = np.zeros(len(every), bool)
    settled[order[1:][equal]] = settled[order[:-1][equal]] = True
    once = np.ones(len(every), bool)
    once[order[1:][equal]] = False

    def row(at: int, mine: np.ndarray, is_settled: bool) -> dict[str, object]:
        items, runs = by_item(owner[mine], keys if named else np.arange(len(keys)))
        if is_settled:
            packed = names_of(every[mine], range_of(every[mine], ranges)).tobytes() if named else keys.tobytes()
        else:
            packed = planes(every[mine], NAME_BYTES if named else HASH_BYTES)
        return {"range": [at], "block": [int(keys[0]) ^ turn], "settled": [is_settled], "hashes": [packed],
                "places": [b"" if named else planes(places[mine])], "keys": [planes(items)], "lengths": [planes(runs)]}

    if settled.any() or not named:
        yield row(turn % ranges, np.flatnonzero(settled), True)
    sent = np.flatnonzero(once)
    at = range_of(every[sent], ranges)
    sent, at = sent[by := np.argsort(at, kind="stable")], at[by]
    ends = np.flatnonzero(np.diff(at, append=-1)) + 1
    for begin, end in zip(np.append(0, ends[:-1]), ends):
        yield row(int(at[begin]), sent[begin:end], False)


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def sender(hashes_of: Callable[[int, bytes], tuple[int, np.ndarray]], ranges: int, named: bool, packed: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step that turns rows ``key, text`` into rows of ``PACKED``, a block of items at a time."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        hashes: list[np.ndarray] = []
        waiting, turn = 0, 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), text_bytes(batch)):
                key, own = hashes_of(key, text)
                if len(own):
                    keys.append(key)
                    hashes.append(own)
                    waiting += len(own)
                if waiting >= BLOCK_HASHES:
                    for row in pack_block(np.array(keys), hashes, ranges, turn, named):
                        yield record_batch(row, packed)
                    keys, hashes, waiting, turn = [], [], 0, turn + 1
        if waiting:
            for row in pack_block(np.array(keys), hashes, ranges, turn, named):
                yield record_batch(row, packed)

    return send


def keys_of(row: dict[str, object]) -> np.ndarray:
    """The key of each hash in a row of ``PACKED``."""
    return np.repeat(from_planes(row["keys"], "<i8"), from_planes(row["lengths"], "<u4"))


def shared_hashes(items: DataFrame, hashes_of: Callable[[int, bytes], tuple[int, np.ndarray]], about: int) -> DataFrame:
    """``key, places``: where each item has hashes that also occur elsewhere, in it or in another.

    ``hashes_of`` turns a row of ``items (key, text)`` into the item's key and
    hashes.  ``places`` holds packed 32-bit indexes into those hashes.  An item
    comes in several rows, and a place may come twice.
    ``about`` is the expected number of hashes; it only sets how they are spread.
    """
    packed, answer, found = (arrow_schema(items, s) for s in (PACKED, ANSWER, FOUND))

    def count(rows: pa.Table) -> pa.Table:
        blocks = rows.to_pylist()
        hashes = [np.zeros(0, np.uint64), *(from_planes(b"" if row["settled"] else row["hashes"], "<u8", HASH_BYTES) for row in blocks)]
        twice = found_twice(np.concatenate(hashes))
        out: dict[str, list] = {f.name: [] for f in answer}
        at = 0
        for own, row in zip(hashes[1:], blocks):
            keys, places = keys_of(row), from_planes(row["places"], "<i4")
            if not row["settled"]:
                hit = twice[at:at + len(own)]
                keys, places = keys[hit], places[hit]
                at += len(own)
            if len(keys) or row["settled"]:
                for name, value in zip(out, (row["block"], keys.tobytes(), places.tobytes(), row["hashes"] if row["settled"] else None)):
                    out[name].append(value)
        return pa.table([pa.array(out[f.name], f.type) for f in answer], schema=answer)

    def put_together(rows: pa.Table) -> pa.Table:
        keys, places = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("keys", np.int64), ("places", np.int32)))
        every_key = np.frombuffer(b"".join(filter(None, rows.column("every_key").to_pylist())), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        stretches = zip(begins.tolist(), [*begins[1:].tolist(), len(keys)])
        return pa.table([pa.array(every_key[keys[begins]]), pa.array([places[a:b].tobytes() for a, b in stretches], pa.binary())], schema=found)

    answers = items.mapInArrow(sender(hashes_of, 1 + about // RANGE_HASHES, False, packed), PACKED).groupBy("range").applyInArrow(count, ANSWER)
    return answers.groupBy("block").applyInArrow(put_together, FOUND)


def named_hashes(items: DataFrame, hashes_of: Callable[[int, bytes], tuple[int, np.ndarray]], about: int) -> DataFrame:
    """``key, name``: an item's key and the name of one of its hashes that also occurs elsewhere.

    Takes what ``shared_hashes`` takes, but elsewhere means under another key.
    Equal hashes have equal names, and now and then two others have: what
    shares a name is a candidate.
    """
    packed, answer = arrow_schema(items, PACKED), arrow_schema(items, NAMED)

    def count(rows: pa.Table) -> pa.Table:
        blocks = rows.select(["range", "settled", "hashes", "keys", "lengths"]).to_pylist()
        out = [(keys_of(row), np.frombuffer(row["hashes"], np.int64)) for row in blocks if row["settled"]]
        counted = [row for row in blocks if not row["settled"]]
        if counted:
            hashes = np.concatenate([from_planes(row["hashes"], "<u8", NAME_BYTES) for row in counted])
            keys = np.concatenate([keys_of(row) for row in counted])
            order = np.lexsort((keys, hashes))
            hashes, keys = hashes[order], keys[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))
            hashes, keys = hashes[new], keys[new]
            shared = found_twice(hashes)
            out.append((keys[shared], names_of(hashes[shared], counted[0]["range"]).view(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], schema=answer)

    return items.mapInArrow(sender(hashes_of, 1 + about // RANGE_HASHES, True, packed), PACKED).groupBy("range").applyInArrow(count, NAMED)


def found_twice(values: np.ndarray) -> np.ndarray:
    """Marks each value that occurs at least twice."""
    order = np.argsort(values)
    equal = values[order][1:] == values[order][:-1]
    twice = np.zeros(len(values), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    return twice
