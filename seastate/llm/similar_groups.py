"""Groups of alike texts, found in the lists of texts that share a key.

A text comes with a signature of COORDINATES values, laid out in places of one
or more coordinates each, and is posted under some of its places and what they
hold.

1. Within each list, signatures are compared in blocks of a matrix, so that a
   pair costs a few nanoseconds and no row.  A pair that shares several lists
   counts in the one of its first common place only.
2. Texts that met a partner get their contents, and pairs are confirmed on
   these.  Pairs that confirmed links connect already are passed over.
3. Connected components of the links are the groups.

A list of more than TILE texts is cut into parts, and every two parts meet in a
task of their own: no pair is left out, and no task holds more than two parts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.llm.components import connected_components

COORDINATES = 64
TILE = 1024
SHORT_LIST = 16  # lists up to this length are compared together
BLOCK = 64  # texts of a longer list that are compared with all others at a time
PARTNERS = 128  # partners of a text whose contents are compared at a time


def in_tiles(posts: DataFrame, signed: DataFrame) -> DataFrame:
    """The texts of all lists that have several, with the tile in which they
    meet others, and their side: 0 and 1 meet each other, 2 meets all."""
    lists = posts.withColumn("n", F.count("*").over(Window.partitionBy("place", "value"))).where("n > 1").join(signed, "set_id")
    parts = F.ceil(F.col("n") / TILE).cast("int")
    lists = lists.withColumn("part", F.pmod(F.xxhash64("set_id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    side = F.when(F.col("part") == F.col("other"), 2).otherwise((F.col("part") > F.col("other")).cast("int"))
    tile = F.xxhash64("place", "value", F.least("part", "other"), F.greatest("part", "other"))
    return lists.select(tile.alias("tile"), "place", side.alias("side"), "posted", "set_id", "signature")


def by_tile(lists: DataFrame) -> DataFrame:
    return lists.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches):
    """The same rows in batches that cut no tile in two."""
    rest = []
    for b in batches:
        tile = b.column("tile").to_numpy()
        cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
        if rest and len(tile) and rest[-1].column("tile")[-1].as_py() != tile[0]:
            cuts = np.append(0, cuts)
        if len(cuts):
            yield from joined([*rest, b.slice(0, cuts[-1])])
            rest = []
        rest.append(b.slice(cuts[-1] if len(cuts) else 0))
    yield from joined(rest)


def joined(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The batches as one, or none if they have no rows."""
    return pa.Table.from_batches(batches).combine_chunks().to_batches() if sum(map(len, batches)) else []


def meeting(b: pa.RecordBatch, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers u, v of the pairs in a batch of whole tiles whose signatures
    agree in `matches` coordinates or more, in order of u."""
    tile, place, side, posted = (b.column(c).to_numpy() for c in ("tile", "place", "side", "posted"))
    held = b.column("signature").flatten().to_numpy().reshape(len(b), -1)
    # A byte of each coordinate is compared; by chance one in 256 agrees besides.
    low = np.ascontiguousarray(held.view(np.uint8).reshape(len(b), COORDINATES, -1)[:, :, 0])
    starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
    sizes = np.diff(starts, append=len(b))
    places = np.arange(held.shape[1])

    def counted_here(u, v):
        apart = (side[u] == 2) | (side[u] != side[v])
        u, v = u[apart], v[apart]
        common = (held[u] == held[v]) & ((posted[u] & posted[v])[:, None] >> places & 1).astype(bool)
        here = common.any(axis=1) & (common.argmax(axis=1) == place[u])
        return u[here], v[here]

    found = [(np.empty(0, np.int64),) * 2]
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    for d in range(1, SHORT_LIST):
        u = np.flatnonzero(short[:-d] & (tile[d:] == tile[:-d]))
        if not len(u):
            break
        u = u[np.count_nonzero(low[u] == low[u + d], axis=1) >= matches]
        found.append(counted_here(u, u + d))
    columns = np.ascontiguousarray(low.T)
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        for at in range(start, start + size, BLOCK):
            one, all_after = columns[:, at : min(at + BLOCK, start + size)], columns[:, at : start + size]
            same = np.zeros((one.shape[1], all_after.shape[1]), np.uint8)
            for x, y in zip(one, all_after):
                same += x[:, None] == y
            u, v = np.nonzero(np.triu(same >= matches, 1))
            found.append(counted_here(u + at, v + at))
    u, v = map(np.concatenate, zip(*found))
    order = np.argsort(u, kind="stable")
    return u[order], v[order]


def confirmed(u: np.ndarray, v: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[list, list]:
    """Those of the pairs (in order of u) whose sets, sorted and without
    repeats, have at least that Jaccard similarity, but for pairs that others
    connect already."""
    group, sizes = np.arange(len(sets)), np.fromiter(map(len, sets), np.int64, len(sets))
    one, two = [], []
    firsts = np.flatnonzero(np.diff(u, prepend=-1))
    for first, end in zip(firsts, np.append(firsts[1:], len(u))):
        x, own = sets[u[first]], u[first]
        for at in range(first, end, PARTNERS):
            others = v[at : min(at + PARTNERS, end)]
            others = others[group[others] != group[own]]
            others = others[np.minimum(sizes[others], len(x)) >= similarity * np.maximum(sizes[others], len(x))]
            if not len(others):
                continue
            values = np.concatenate([sets[k] for k in others])
            hit = x[np.minimum(np.searchsorted(x, values), len(x) - 1)] == values
            common = np.add.reduceat(hit, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            for k in others[common >= similarity * (len(x) + sizes[others] - common)]:
                one.append(own)
                two.append(k)
                group[group == group[k]] = group[own]
    return one, two


def meeting_texts(posts: DataFrame, signed: DataFrame, matches: int) -> DataFrame:
    """The texts that meet a partner, with the tiles where they do.

    posts has set_id, place and value.  signed has set_id, signature (an array
    of int for its places) and posted, whose bit k says whether place k is
    posted.
    """
    lists = in_tiles(posts, signed)

    def meet(batches):
        for b in whole_tiles(batches):
            yield b.take(pa.array(np.unique(np.concatenate(meeting(b, matches)))))

    return by_tile(lists).mapInArrow(meet, lists.schema)


def similar_groups(met: DataFrame, contents: DataFrame, read, matches: int, similarity: float) -> DataFrame:
    """(node, root) of every text that links join to others, as
    connected_components gives them.

    met comes from meeting_texts, contents has set_id and content; read turns a
    column of contents into sorted sets of numbers.
    """
    kind = met.schema["set_id"].dataType.simpleString()

    def link(batches):
        for b in whole_tiles(batches):
            u, v = meeting(b, matches)
            pairs = confirmed(u, v, read(b.column("content")), similarity)
            yield pa.RecordBatch.from_arrays([b.column("set_id").take(pa.array(k, pa.int64())) for k in pairs], ["a", "b"])

    return connected_components(by_tile(met.join(contents, "set_id")).mapInArrow(link, f"a {kind}, b {kind}"))
