"""Packing documents into training sequences with few gaps.

The plan is made on the histogram of piece lengths alone (at most `size`
numbers, whatever the corpus holds) by linear grouping:

1. Lengths over size / SMALL are put in order and cut into groups of equal
   cardinality; each counts as the largest length of its group.
2. With those few sizes, configurations of one sequence are chosen one after
   the other: the largest size still open, and the fill that leaves the
   least room.  Each is used as often as the open pieces allow.
3. Actual lengths take the places, which leaves a little more room.
4. Small pieces go, largest first, where they fit best, then to new
   sequences.

Pieces then find their place by their length and their rank among the pieces
of that length; ranks come from counts per task, so no task sees all pieces.
"""

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.tokens import PieceCache, lower_ascii, tokenizer_json, word_pieces
from seastate.session import work_dir, write_and_read

SMALL = 8  # pieces of at most size / SMALL tokens are small
GROUPS = 2048  # groups of equal cardinality among the larger ones


def group_lengths(lengths: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Equal-cardinality groups: largest length -> [[length, count], ...]."""
    total = sum(lengths.values())
    out, rest = {}, sorted(lengths.items(), reverse=True)
    share, k = -(-total // groups) if total else 0, 0
    while k < len(rest):
        room, members, top = share, [], rest[k][0]
        while k < len(rest) and room:
            length, n = rest[k]
            take = min(n, room)
            members.append([length, take])
            room -= take
            rest[k] = (length, n - take)
            k += take == n
        out.setdefault(top, []).extend(members)
    return out


def best_fill(sizes: list[tuple[int, int]], room: int) -> list[int]:
    """Sizes (each used at most its number of times) whose sum is the largest
    that fits into room; larger sizes first among equal sums."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for size, n in sizes:
        for _ in range(min(n, room // size)):
            grown = (reach | reach << size) & mask
            if grown == reach:
                break
            steps.append((size, reach))
            reach = grown
        if reach >> room & 1:
            break
    at, used = reach.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> at & 1:
            used.append(size)
            at -= size
    return used


def plan_sequences(lengths: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """[(lengths in one sequence, number of such sequences), ...] that hold
    every piece of the histogram exactly once."""
    small = {n: c for n, c in lengths.items() if n <= size // SMALL}
    groups = group_lengths({n: c for n, c in lengths.items() if n > size // SMALL}, GROUPS)
    open_ = {top: sum(c for _, c in members) for top, members in groups.items()}
    runs: list[tuple[list[int], int]] = []
    while open_:
        first = max(open_)
        left = [(s, c - (s == first)) for s, c in sorted(open_.items(), reverse=True)]
        configuration = Counter([first, *best_fill([x for x in left if x[1]], size - first)])
        times = min(open_[s] // m for s, m in configuration.items())
        for s, m in configuration.items():
            open_[s] -= m * times
            if not open_[s]:
                del open_[s]
        places = [s for s, m in configuration.items() for _ in range(m)]
        while times:  # actual pieces: a run ends where one of the lengths does
            taken, n = [], times
            wanted = Counter(places)
            for s, m in wanted.items():
                at, need = 0, m
                while need:  # m pieces for each sequence, from the group's front
                    length, have = groups[s][at]
                    use = min(need, have)
                    taken.append((s, at, length, use))
                    n = min(n, have // use)
                    need -= use
                    at += 1
            for s, at, _, use in taken:
                groups[s][at][1] -= use * n
            for s in wanted:
                groups[s] = [x for x in groups[s] if x[1]]
            runs.append(([length for _, _, length, use in taken for _ in range(use)], n))
            times -= n
    return _fit_small(runs, small, size)


def _fit_small(runs, small, size):
    """Best fit of the small lengths into the room that the runs leave."""
    by_room = defaultdict(list)
    for held, n in runs:
        by_room[size - sum(held)].append((held, n))
    for length in sorted(small, reverse=True):
        count = small[length]
        for room in sorted(r for r in by_room if r >= length):
            fits, todo = room // length, by_room.pop(room)
            while todo and count:
                held, n = todo.pop()
                full = min(n, count // fits)
                if full:
                    by_room[room - fits * length].append((held + [length] * fits, full))
                    count -= full * fits
                if n > full and count:  # fewer than fits are left for the next one
                    by_room[room - count * length].append((held + [length] * count, 1))
                    count, full = 0, full + 1
                if n > full:
                    todo.append((held, n - full))
            if todo:
                by_room[room] += todo
            if not count:
                break
        fits = size // length
        if count >= fits:
            by_room[size - fits * length].append(([length] * fits, count // fits))
        if count % fits:
            by_room[size - count % fits * length].append(([length] * (count % fits), 1))
    return [run for room in sorted(by_room) for run in by_room[room]]


def places(plan: list[tuple[list[int], int]]) -> dict[int, list[tuple[int, int, int, int, int]]]:
    """Per length, where the pieces of each rank go, as (first rank, pieces a
    sequence, first sequence, offset of the first piece, length) in order."""
    out, rank, sequence = defaultdict(list), Counter(), 0
    for held, n in plan:
        offset = 0
        for length, m in Counter(held).items():
            out[length].append((rank[length], m, sequence, offset, length))
            rank[length] += m * n
            offset += m * length
        sequence += n
    return dict(out)


def tokenized_pieces(docs: DataFrame, spec: str, size: int, end_id: int, keep_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document, with the task that cut them and their
    rank among that task's pieces of the same length."""

    def cut(batches):
        cache, task, seen = PieceCache(spec, lambda ids: ids.astype("<u4").tobytes()), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for b in batches:
            rows = []
            texts = b.column(1).to_pylist()
            for lo in range(0, len(texts), 256):
                ids = cache.of([word_pieces(lower_ascii(t)) for t in texts[lo : lo + 256]])
                for k, parts in enumerate(ids, lo):
                    all_ids = b"".join(parts) + end
                    for piece, at in enumerate(range(0, len(all_ids), 4 * size)):
                        own = all_ids[at : at + 4 * size]
                        n = len(own) // 4
                        rows.append((k, piece, at // 4, n, zlib.crc32(own), task, seen[n], own if keep_ids else None))
                        seen[n] += 1
            k, *columns = zip(*rows) if rows else [()] * 8
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(k, pa.int64())), *map(pa.array, columns, kinds)],
                ["id", "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids"],
            )

    given = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, task_rank long, ids binary")


def pack_documents(docs: DataFrame, spec: str, size: int = 2048, end_id: int = 0, keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, placed in sequences of at most size tokens.

    A document is its tokens and end_id; one longer than size is cut into
    full pieces and a rest.  Returns a row per piece: id_col, piece, start,
    length, ids_crc32, sequence_id, offset, and with keep_ids the token ids
    as little-endian 32-bit numbers.  A null or empty text is its end_id
    alone; repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    cut = tokenized_pieces(docs, spec, size, end_id, keep_ids, id_col, text_col)
    cut = write_and_read(cut if keep_ids else cut.drop("ids"), work_dir(spark, "pieces"))
    counts = write_and_read(cut.groupBy("task", "length").count(), work_dir(spark, "piece-counts"))
    # At most `size` rows come here, however large the corpus is.
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    found = places(plan_sequences(lengths, size))
    starts = {length: [p[0] for p in ps] for length, ps in found.items()}

    def place(batches):
        for b in batches:
            sequence, offset = [], []
            for length, rank in zip(b.column("length").to_pylist(), b.column("rank").to_pylist()):
                first, m, seq, at, _ = found[length][bisect_right(starts[length], rank) - 1]
                n, k = divmod(rank - first, m)
                sequence.append(seq + n)
                offset.append(at + k * length)
            kept = b.select([n for n in b.schema.names if n != "rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = cut.join(first, ["task", "length"]).withColumn("rank", F.col("first") + F.col("task_rank"))
    ids = ["ids"] if keep_ids else []
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", *ids, "rank")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    out = ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    spec = tokenizer_json("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), spec, keep_ids=False)
