"""Near-duplicate documents by SimHash fingerprints, compared in tiles.

The fingerprint of a text has 64 bits; a bit is set if more than half of the
hashes of its word shingles have it. Two fingerprints within ``radius`` bits
also differ by at most ``radius`` in the summed bit counts of their segments
(16-bit quarters on small corpora, shorter segments on larger ones). So
fingerprints are gathered in tiles of equal segment counts, and a pair of tiles
is compared, bit by bit and exactly, only if its counts are that close.

Defined results: a null text counts as empty and has fingerprint zero, which
links like any other. In ``near_duplicates``, which names groups by id, a row
without an id gets a fingerprint but joins no group; ``keep_one_of_each`` judges
each row by its own text, whether its id is missing or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.row_keys import keyed_rows
from touchline.llm.sides import small_side

SEED = 42
TILE_ROWS = 2048
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a UTF-8 text, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        prints = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
        keys = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(prints)], [*keys, "print"])


def segments_for(rows: int) -> int:
    """Segments per fingerprint: more of them compare fewer pairs, but copy each
    tile to more places."""
    return 4 if rows <= 2_000_000 else 8 if rows <= 100_000_000 else 16


def _cell(segments: int, radius: int) -> Column:
    """Bit counts of the segments as the digits of one number, with room for
    counts ``radius`` below and above."""
    width = 64 // segments
    base = width + 2 * radius + 1
    cell = F.lit(0).cast("long")
    for i in range(segments):
        part = F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        cell = cell + (F.bit_count(part) + radius) * F.lit(base**i).cast("long")
    return cell


def _steps(segments: int, radius: int) -> list[int]:
    """Differences between the numbers of cells whose segment counts differ by at
    most ``radius`` in sum, one of each pair of opposite ones."""
    base = 64 // segments + 2 * radius + 1
    reached = {0: 0}
    for i in range(segments):
        reached = {
            step + d * base**i: used + abs(d)
            for step, used in reached.items()
            for d in range(used - radius, radius - used + 1)
        }
    return sorted(step for step in reached if step >= 0)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell to one row per cell and at most ``TILE_ROWS`` rows."""
    names = ["cell", "first", "prints", "nodes"]

    def packed(cells, prints, nodes):
        cuts = np.flatnonzero(np.diff(cells)) + 1
        bounds = np.concatenate(([0], cuts, [len(cells)]))
        bounds = np.unique(np.concatenate([np.arange(a, b, TILE_ROWS) for a, b in zip(bounds[:-1], bounds[1:])] + [bounds]))
        offsets = pa.array(bounds, pa.int32())
        first = bounds[:-1]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (prints, nodes)]
        return pa.RecordBatch.from_arrays([pa.array(cells[first]), pa.array(prints[first]), *lists], names)

    for batch in batches:
        if batch.num_rows:
            yield packed(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "print", "node")))


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest reachable index for each of ``size`` points linked by (a, b)."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within pairs of tiles; a tile pair gives fewer links than it has
    fingerprints, which connect what the full set of links connects."""
    for batch in batches:
        lists = {}
        for name in ("prints", "nodes", "other_prints", "other_nodes"):
            column = batch.column(name)
            lists[name] = (column.offsets.to_numpy(), column.values.to_numpy())
        found = []
        for row in range(batch.num_rows):
            left, nodes, right, other_nodes = (values[offsets[row] : offsets[row + 1]] for offsets, values in lists.values())
            apart = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :])
            a, b = np.nonzero(apart <= radius)
            if len(a):
                points = np.concatenate((nodes, other_nodes))
                # A tile against itself names each of its points twice.
                points, place = np.unique(points, return_inverse=True)
                label = forest(place[a], place[b + len(left)], len(points))
                linked = np.flatnonzero(label != np.arange(len(points)))
                found.append(np.stack((points[linked], points[label[linked]])))
        ends = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])


def near_links(prints: DataFrame, radius: int, segments: int) -> DataFrame:
    """Links ``a, b`` that connect all nodes of ``prints(print, node)`` whose
    fingerprints differ by at most ``radius`` bits. Fingerprints are distinct."""
    tiles = (
        prints.select(_cell(segments, radius).alias("cell"), "print", "node")
        .repartitionByRange("cell", "print")
        .sortWithinPartitions("cell", "print")
        .mapInArrow(_tiles, "cell long, first long, prints array<long>, nodes array<long>")
        .checkpoint()
    )
    steps = F.array(*[F.lit(s).cast("long") for s in _steps(segments, radius)])
    others = tiles.select(
        F.col("cell").alias("other_cell"),
        F.col("first").alias("other_first"),
        F.col("prints").alias("other_prints"),
        F.col("nodes").alias("other_nodes"),
    )
    near = tiles.withColumn("step", F.explode(steps)).withColumn("near_cell", F.col("cell") + F.col("step"))
    return (
        near.join(others, F.col("near_cell") == F.col("other_cell"))
        .where("step > 0 or first <= other_first")
        .select("prints", "nodes", "other_prints", "other_nodes")
        .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")
    )


def _grouped(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct(print, node, ...)`` with the smallest node reachable over links
    as ``component_id``."""
    links = near_links(distinct.select("print", "node"), radius, segments_for(distinct.count()))
    joined = distinct.join(connected_components(links), "node", "left")
    return joined.withColumn("component_id", F.coalesce("component", "node"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs``.

    ``print`` is the fingerprint as a signed number. Documents are linked if
    their fingerprints differ by at most ``radius`` bits, and ``component_id``
    is the smallest id reachable over links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marked = texts.mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, print long").checkpoint()
    distinct = marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    named = _grouped(distinct, radius).select("print", "component_id")
    return marked.join(named.checkpoint(), "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with only the row of smallest id of each group of near duplicates,
    all columns kept. A row without an id stays if no row of its group has one."""
    rows = keyed_rows(docs)
    texts = rows.select("row_key", F.col("row")[id_col].cast("long").alias("doc_id"), F.col("row")[text_col].alias("text"))
    marked = texts.mapInArrow(lambda batches: _fingerprints(batches, shingle), "row_key long, doc_id long, print long").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    distinct = marked.groupBy("print").agg(first).withColumn("node", F.col("first.row_key")).checkpoint()
    kept = _grouped(distinct, radius).groupBy("component_id").agg(F.min("first").alias("first")).select("first.row_key")
    dropped = small_side(marked.select("row_key").join(kept, "row_key", "left_anti").checkpoint())
    return rows.join(dropped, "row_key", "left_anti").select("row.*")
