"""Remove passages that occur more than once in a corpus, wherever they start.

Every run of ``window`` words is hashed and the hashes are counted over the
whole corpus (see ``shared_hashes``).  The places of those found twice merge
into intervals, and the words in them are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, record_batch, row_key, text_bytes
from shardshift.llm.hashing import run_hashes, word_hashes
from shardshift.llm.shared_hashes import shared_hashes

def repeated_starts(docs: DataFrame, window: int) -> DataFrame:
    """``key, starts``: where repeated runs of ``window`` words start in each text that has some.

    ``key`` is ``row_key()`` of ``docs (doc_id, text)``; ``starts`` is a list of
    packed 32-bit positions, no longer in total than the text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def runs(key: int, text: bytes) -> tuple[int, np.ndarray]:
        return key, run_hashes(word_hashes(text), window)

    # a word takes about six bytes
    found = shared_hashes(docs.select(row_key().alias("key"), "text"), runs, size // 6)
    return found.groupBy("key").agg(F.collect_list("places").alias("starts"))


def removal_intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The maximal intervals ``[begin, end)`` that runs of ``window`` words from ``starts`` cover together."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + window).tolist()))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs (doc_id, text)``.

    Words lie between blanks.  A run of ``window`` words counts as repeated if
    its words also start anywhere else, in the same text too; each word that a
    repeated run covers is removed, so no copy of the passage stays.  ``kept``
    joins the others by one blank.  NULL and empty texts have no words; texts
    under ``window`` words keep all.
    """
    schema = "doc_id long, n_words long, n_removed long, kept string"
    types = arrow_schema(docs, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {f.name: [] for f in types}
            for doc_id, text, packed in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), batch.column("starts").to_pylist()):
                words = text.split()
                kept, at = [], 0
                for begin, end in removal_intervals(np.frombuffer(b"".join(packed or []), "<i4"), window):
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                for name, value in zip(out, (doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode())):
                    out[name].append(value)
            yield record_batch(out, types)

    starts = repeated_starts(docs, window)
    rows = docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("key"))
    return rows.join(starts, "key", "left").select("doc_id", "text", "starts").mapInArrow(cut, schema)
