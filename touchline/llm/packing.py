"""Packing of tokenized documents into sequences of near-equal length.

Documents are tokenized and packed in one pass without a shuffle. Each full
window of a long document is a sequence of its own. The remaining pieces are
gathered in groups and dealt to windows by multiway differencing: the two
partial partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other. If a window then exceeds
the capacity, the group is dealt anew to one window more.

Defined results: a null text counts as empty and gives the end id alone. Rows
that repeat an id are packed separately. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.word_tokens import word_encoder

GROUP_WINDOWS = 256
LONGEST_PIECE = 512
PIECES_PER_BATCH = 4096
# Bytes of text that are tokenized at once, unless one text is longer.
TEXT_BYTES_AT_ONCE = 1 << 22
PIECES_SCHEMA = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def difference(lengths: list[int], windows: int) -> np.ndarray:
    """The window of each item after Karmarkar-Karp multiway differencing."""
    heap, merges = [], []
    for item, length in enumerate(lengths):
        sums = np.zeros(windows, np.int64)
        sums[0] = length
        heap.append((-length, item, sums))
    heapq.heapify(heap)
    for made in range(len(lengths), 2 * len(lengths) - 1):
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((left, right, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), made, sums))
    # From the last merge back to the items: which window each slot became.
    slots = {2 * len(lengths) - 2: np.arange(windows)}
    for made in range(2 * len(lengths) - 2, len(lengths) - 1, -1):
        left, right, order = merges[made - len(lengths)]
        became = np.empty(windows, np.int64)
        became[order] = slots.pop(made)
        slots[left], slots[right] = became, became[::-1]
    return np.array([slots[item][0] for item in range(len(lengths))], np.int64)


def deal(lengths: list[int], capacity: int) -> np.ndarray:
    """Windows of at most ``capacity`` for items that each fit one."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        window = difference(lengths, windows)
        if np.bincount(window, lengths).max() <= capacity:
            return window
        windows += 1


def _packed(batches: Iterator[pa.RecordBatch], encoder: Callable, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder()
    next_sequence = TaskContext.get().partitionId() << 32
    waiting, waiting_tokens, ready = [], 0, []

    def batch_of(pieces):
        ids, starts, parts, totals, sequences, offsets = zip(*pieces)
        ends = np.cumsum([0, *map(len, parts)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
        numbers = [pa.array(x, pa.int64()) for x in (ids, starts, totals, sequences, offsets)]
        return pa.RecordBatch.from_arrays([*numbers[:2], lists, *numbers[2:]], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def dealt():
        nonlocal next_sequence
        window = deal([len(piece[2]) for piece in waiting], capacity)
        filled = {}
        for piece, w in zip(waiting, window.tolist()):
            offset = filled.get(w, 0)
            filled[w] = offset + len(piece[2])
            ready.append((*piece, next_sequence + w, offset))
        next_sequence += int(window.max()) + 1
        waiting.clear()

    def encoded() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES_AT_ONCE)) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                yield from zip(part.column("doc_id").to_pylist(), encode(part.column("text")))

    for doc_id, text_ids in encoded():
        ids = np.append(text_ids, np.int32(end_id))
        full = len(ids) // capacity * capacity
        for start in range(0, full, capacity):
            ready.append((doc_id, start, ids[start : start + capacity], len(ids), next_sequence, 0))
            next_sequence += 1
        for start in range(full, len(ids), LONGEST_PIECE):
            piece = ids[start : start + LONGEST_PIECE]
            waiting.append((doc_id, start, piece, len(ids)))
            waiting_tokens += len(piece)
        if waiting_tokens >= GROUP_WINDOWS * capacity:
            dealt()
            waiting_tokens = 0
        if len(ready) >= PIECES_PER_BATCH:
            yield batch_of(ready)
            ready.clear()
    if waiting:
        dealt()
    if ready:
        yield batch_of(ready)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    Returns ``doc_id, start, ids, doc_tokens, sequence_id, offset``: a piece
    holds the token ids of its document from ``start`` on and lies at ``offset``
    in its sequence. The document's ids end with ``end_id``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _packed(batches, lambda: word_encoder(tokenizer_file), end_id, capacity), PIECES_SCHEMA)
