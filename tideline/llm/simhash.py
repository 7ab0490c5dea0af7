"""Near-duplicate texts by SimHash fingerprints of 64 bits.

A fingerprint bit is set if it is set in over half the hashes of a text's word shingles, so
texts with most shingles in common differ in few bits. Fingerprints are compared exactly,
tile by tile, with exclusive-or and bit counts. Two things keep most tiles apart without
losing a link: fingerprints that differ in r bits agree in full in 2 of r + 2 parts, so
tiles only hold fingerprints with two equal parts; and the population counts of two linked
fingerprints differ by r at most, so pairs of tiles further apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrow import map_batches, pieces, utf8
from tideline.operators.graph import connected_components
from tideline.workspace import workspace_root

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Fingerprints compared with each other in one go. Larger sets are cut into such tiles.
TILE = 4096


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text in lower case (A-Z only); 0 for one without words."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(bits)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str, keys: list[Column], shingle: int = SHINGLE) -> DataFrame:
    """One row (keys, fingerprint) for each row; a null text counts as empty."""
    rows = df.select(*keys, F.col(f"`{text}`").alias("text to hash"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text to hash"):
            found = [simhash(t, shingle) for t in utf8(batch.column("text to hash"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=schema.names)

    return map_batches(rows, hashed, schema)


def masks(radius: int) -> list[int]:
    """Bits that stay when all but two of radius + 2 equal parts are cleared, for any two."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(parts, 2)]


def tiles(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(set, key, low, high, ones, fingerprint): rows to be compared where the first four agree.

    Fingerprints with two equal parts meet in a set. One of more than `tile` rows is cut by
    population count, and each count's rows into slots; every pair of tiles whose counts are
    within the radius becomes a group of its own.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    rows = (distinct.withColumn("ones", F.bit_count("fingerprint")).withColumn("k", F.explode(keys))
            .select("k.set", "k.key", "ones", "fingerprint"))
    counts = rows.groupBy("set", "key", "ones").agg(F.count("*").alias("n"))
    slots = F.map_from_entries(F.collect_list(F.struct("ones", F.ceil(F.col("n") / tile).cast("long"))))
    large = (counts.groupBy("set", "key").agg(F.sum("n").alias("n"), slots.alias("slots"))
             .where(F.col("n") > tile).drop("n"))
    mine = F.struct(F.col("ones").alias("ones"),
                    F.pmod(F.xxhash64("fingerprint"), F.col("slots")[F.col("ones")]).alias("slot"))
    near = F.filter(F.map_entries("slots"), lambda e: F.abs(e["key"] - F.col("ones")) <= radius)
    others = F.flatten(F.transform(near, lambda e: F.transform(
        F.sequence(F.lit(0).cast("long"), e["value"] - 1), lambda s: F.struct(e["key"].alias("ones"), s.alias("slot")))))
    pairs = F.transform(others, lambda o: F.struct(F.least(mine, o).alias("low"), F.greatest(mine, o).alias("high")))
    return (rows.join(large, ["set", "key"], "left")
            .withColumn("pair", F.explode_outer(F.when(F.col("slots").isNotNull(), pairs)))
            .select("set", "key", F.xxhash64("pair.low").alias("low"), F.xxhash64("pair.high").alias("high"),
                    "ones", "fingerprint"))


def compare(prints: np.ndarray, ones: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group that it is linked to, directly or by others.

    Rows are ordered by group and population count. The whole tile is compared with itself
    shifted by one row, by two, and so on; rows whose partner lies in another group or has
    too many more bits set drop out, as all their later partners would.
    """
    label = np.arange(len(prints))
    rows, shift, links = label[:-1], 1, []
    while len(rows):
        rows = rows[rows + shift < len(prints)]
        other = rows + shift
        rows = rows[(group[rows] == group[other]) & (ones[other] - ones[rows] <= radius)]
        close = np.bitwise_count(prints[rows] ^ prints[rows + shift]) <= radius
        links.append(np.stack([rows[close], rows[close] + shift]))
        shift += 1
    a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
    while len(a):
        least = np.minimum(label[a], label[b])
        if (least == label[a]).all() and (least == label[b]).all():
            break
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return label


def links(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Edges (a, b) that connect the fingerprints within `radius` bits of each other.

    A group of n linked fingerprints gives n - 1 edges, not all its pairs.
    """
    where = ["set", "key", "low", "high"]
    rows = tiles(distinct, radius, tile).repartition(*where).sortWithinPartitions(*where, "ones")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last group may go on in the next batch
        for batch in (*batches, None):
            if batch is not None:
                if not batch.num_rows:
                    continue
                held.append(np.stack([c.fill_null(0).cast(pa.int64()).to_numpy() for c in batch.columns]))
                if (held[0][:4, -1] == held[-1][:4, -1]).all() and (held[0][:4, 0] == held[-1][:4, -1]).all():
                    continue
            elif not held:
                return
            data = np.concatenate(held, axis=1)
            new = np.concatenate([[True], (data[:4, 1:] != data[:4, :-1]).any(axis=0)])
            stop = data.shape[1] if batch is None else int(np.flatnonzero(new)[-1])
            held = [data[:, stop:]]
            if stop:
                label = compare(data[5, :stop].view(np.uint64), data[4, :stop], np.cumsum(new[:stop]), radius)
                tied = np.flatnonzero(label != np.arange(stop))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(data[5, tied]), pa.array(data[5, label[tied]])], names=["a", "b"])

    return map_batches(rows, compared, "a long, b long")


def near_duplicates(prints: DataFrame, key: str, radius: int = RADIUS) -> DataFrame:
    """`prints` with `component_id`: the smallest key among all rows reachable over links.

    `root` tells the groups apart where no row of a group has a key. Equal fingerprints are linked, those of texts without words included. Rows with a null
    key belong to groups but never name one that has another key. The rows are written to
    the shared checkpoint folder first, so that no text is hashed twice.
    """
    workspace_root(prints.sparkSession)
    prints = prints.checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(links(firsts.select("fingerprint"), radius))
    named = (firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    ids = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(ids, "root"), "fingerprint").drop("first")


def keep_one(df: DataFrame, text: str, key: str, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """`df` with one row left of each group of near-duplicates: the one with the smallest key.

    Rows without a key stay only where their group has no other. Of rows that are equal in
    key and text, any one stays.
    """
    tag = F.xxhash64(f"`{key}`", f"`{text}`")
    found = near_duplicates(fingerprints(df, text, [F.col(f"`{key}`").alias("key"), tag.alias("tag")], shingle),
                            "key", radius)
    kept = found.groupBy("root").agg(F.min(F.struct(F.isnull("key").alias("none"), "key", "tag")).alias("least"))
    rows = df.select(tag.alias("tag"), F.struct("*").alias("row")).join(kept.select("least.tag"), "tag", "left_semi")
    same = Window.partitionBy("tag").orderBy(F.lit(0))
    return rows.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
