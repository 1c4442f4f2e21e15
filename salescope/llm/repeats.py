"""Repeated passages: removes every byte of a string of ``length`` bytes that also occurs earlier.

Sorting the suffixes of a whole corpus would move every byte many times, so
the work narrows step by step; each step is exact.

1. *Anchors.* In every window of ``length`` bytes the k-gram with the smallest
   hash is its anchor. Equal windows have equal anchors, so windows can only
   match where anchors do. Neighbouring windows with one anchor form a run.
2. *Whole runs.* Of runs with equal content only the earliest is kept; the
   others are covered. A run whose anchor occurs in no other run is done.
3. *Suffix sort.* The runs that share an anchor but differ are sorted by the text
   after the anchor, and by the text before it read backwards. A merge sort
   compares two suffixes by their longest common extension, which a binary
   search over prefix hashes finds. An anchor's neighbours in both orders bound
   how far a match can reach; the windows within reach are compared by hash and
   verified byte by byte.

Copies are merged in every Arrow batch before the data is shuffled, and crowded
anchors are split into single windows, so no group grows with its popularity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.hashing import BASES, PrefixHashes, mixed
from salescope.llm.tables import saved

PIECE = 1 << 18  # window starts handled at a time
POSITION_BITS = 24
CROWD = 20_000  # runs of one anchor that are compared in one task
BLOCK = 10_000  # runs sorted together

# What is known of a run: undecided, undecided with rivals, covered, to be compared.
OPEN, RIVALS, COVERED, COMPARE = range(4)


def _runs(pieces: list[bytes], length: int, k: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: piece, first window, anchor place in it, windows, anchor hash, content hash."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum(sizes)
    hashes = PrefixHashes(data)
    grams = np.arange(len(data) - k + 1)
    anchor = mixed(hashes.of(grams, grams + k))
    low = np.uint64((1 << POSITION_BITS) - 1)
    least, width = anchor & ~low | grams.astype(np.uint64), 1  # of equal hashes the first one counts
    while width < length - k + 1:
        step = min(width, length - k + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    windows = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), windows)
    starts = np.arange(len(piece)) + np.repeat(ends - sizes - np.cumsum(windows) + windows, windows)
    at = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (piece[1:] != piece[:-1])]) if len(at) else np.empty(0, int)
    count = np.diff(np.r_[first, len(at)])
    start, at, piece = starts[first], at[first], piece[first]
    content = mixed(PrefixHashes(data, BASES[1]).of(start, start + count + length - 1)) + count.astype(np.uint64)
    return piece, start - (ends - sizes)[piece], at - start, count, anchor[at], content


def _pack(start, at, count):
    return (start << 20) | (at << 10) | (count - 1)


def _unpack(place):
    return place >> 20, (place >> 10) & 1023, (place & 1023) + 1


def _batch_runs(ids: np.ndarray, texts: list[bytes], length: int, k: int) -> tuple[np.ndarray, ...]:
    """All runs of a batch: anchor hash, content hash, document, packed place."""
    found, pieces, owner, offset, size = [], [], [], [], 0

    def flush():
        if pieces:
            piece, start, at, count, anchor, content = _runs(pieces, length, k)
            found.append((anchor.view(np.int64), content.view(np.int64), ids[np.array(owner)[piece]],
                          _pack(start + np.array(offset)[piece], at, count)))
        pieces.clear(), owner.clear(), offset.clear()

    for row, text in enumerate(texts):
        for begin in range(0, len(text) - length + 1, PIECE):
            pieces.append(text[begin:begin + PIECE + length - 1])
            owner.append(row), offset.append(begin)
            size += len(pieces[-1])
            if size >= PIECE:
                flush()
                size = 0
    flush()
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty(0, np.int64) for _ in range(4))


def _decided(anchor, content, doc, place, rivals) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor and content with the earliest first, and what that says of each run in this order.

    A run that is there twice, from a repeated row, is listed once.
    """
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    first = new_anchor | np.r_[True, content[1:] != content[:-1]]
    group = np.cumsum(new_anchor) - 1
    contested = (np.bincount(group, first) > 1) | (np.bincount(group, rivals[order]) > 0)
    state = np.where(~first, COVERED, np.where(contested[group], RIVALS, OPEN))
    once = first | np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])]
    return order[once], state[once]


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _classified(docs: DataFrame, length: int, k: int) -> DataFrame:
    """Runs that are covered (``anchor`` null) or must be compared: ``id``, ``place``, ``anchor``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, doc, place = _batch_runs(batch[0].to_numpy(), batch[1].to_pylist(), length, k)
            if not len(anchor):
                continue
            order, state = _decided(anchor, content, doc, place, np.zeros(len(anchor)))
            anchor = anchor[order]
            known = np.r_[False, (anchor[1:] == anchor[:-1])] & (state == RIVALS)  # one run speaks for its anchor
            state[known] = COMPARE
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                state.astype(np.int8), anchor, content[order], doc[order], place[order])], schema=schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            state, anchor, content, doc, place = _arrays(batch)
            done = state >= COVERED
            yield result(doc[done], place[done], anchor[done], state[done] == COMPARE)
            rows = [x[~done] for x in (state, anchor, content, doc, place)]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if len(held[0]):
                cut = np.searchsorted(held[1], held[1][-1])  # the last anchor may go on in the next batch
                yield judged(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None:
            yield judged(*held)

    def judged(state, anchor, content, doc, place) -> pa.RecordBatch:
        if not len(state):
            return result(doc, place, anchor, state > 0)
        order, now = _decided(anchor, content, doc, place, state == RIVALS)
        kept = now != OPEN
        return result(doc[order][kept], place[order][kept], anchor[order][kept], now[kept] == RIVALS)

    def result(doc, place, anchor, compare) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(anchor, mask=~compare)],
                                          names=["id", "place", "anchor"])

    schema = pa.schema([("state", pa.int8()), ("anchor", pa.int64()), ("content", pa.int64()), ("id", pa.int64()),
                        ("place", pa.int64())])
    runs = docs.mapInArrow(find, "state byte, anchor long, content long, id long, place long")
    # decided runs only pass through; their documents spread them
    spread = F.when(F.col("state") >= COVERED, F.col("place")).otherwise(F.col("anchor"))
    return (runs.repartition(spread).sortWithinPartitions("anchor").mapInArrow(settle, "id long, place long, anchor long"))


def common_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and ``b``, at most ``most``, by binary search."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sorted_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray,
                    group: np.ndarray) -> np.ndarray:
    """Order of the suffixes ``starts`` to ``ends`` within each ``group``, by merge sort with hashed comparisons."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.searchsorted(group, group)
    rank, size = np.arange(len(order)) - first, np.searchsorted(group, group, "right") - first
    width = 1
    while (active := np.flatnonzero(size > width)).size:
        base = first[active] + rank[active] // (2 * width) * (2 * width)
        left = active - base < width
        stop = first[active] + size[active]
        low = np.where(left, np.minimum(base + width, stop), base)
        high = np.where(left, np.minimum(base + 2 * width, stop), base + width)
        other = low.copy()
        mine = order[active]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            a, b = order[middle], mine[open_]
            room = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
            same = common_length(hashes, starts[a], starts[b], room)
            inside = same < room
            x = np.where(inside, data[np.minimum(starts[a] + same, len(data) - 1)].astype(np.int64), ends[a] - starts[a])
            y = np.where(inside, data[np.minimum(starts[b] + same, len(data) - 1)].astype(np.int64), ends[b] - starts[b])
            before = (x < y) | ((x == y) & ~left[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[active + np.where(left, 0, -width) + low - other] = mine
        order, width = merged, 2 * width
    return order


def _reach(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each suffix the longest beginning it shares with another one of its group."""
    hashes = PrefixHashes(data)
    order = sorted_suffixes(data, hashes, starts, ends, group)
    a, b = order[:-1], order[1:]
    same = common_length(hashes, starts[a], starts[b], np.minimum(ends[a] - starts[a], ends[b] - starts[b]))
    same[group[a] != group[b]] = 0
    reach = np.zeros(len(starts), np.int64)
    np.maximum.at(reach, a, same)
    np.maximum.at(reach, b, same)
    return reach


def _earlier(data: np.ndarray, windows: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Which ``windows`` of ``data`` also occur at an earlier document and start among them."""
    hashed = PrefixHashes(data).of(windows, windows + length)
    eights = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))  # the eight bytes from every place on
    again = np.zeros(len(windows), bool)
    todo = np.arange(len(windows))
    while todo.size:  # once more only for windows whose hash met another content
        order = todo[np.lexsort((start[todo], doc[todo], hashed[todo]))]
        first = np.maximum.accumulate(np.where(np.r_[True, hashed[order][1:] != hashed[order][:-1]], np.arange(len(order)), 0))
        lead = order[first]
        equal = np.ones(len(order), bool)
        for i in (*range(0, length - 8, 8), length - 8):
            equal &= eights[windows[order] + i] == eights[windows[lead] + i]
        again[order] = equal & ((doc[order] != doc[lead]) | (start[order] != start[lead]))
        todo = order[~equal]
    return again


def _compared(anchor: np.ndarray, doc: np.ndarray, place: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Covered ranges (document, start, end) of runs that share anchors; ``texts`` are their contents."""
    start, at, count = _unpack(place)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = count + length - 1
    end = np.cumsum(sizes)
    begin = end - sizes
    pivot = begin + at
    after = _reach(data, pivot, end, anchor)
    before = _reach(data[::-1].copy(), len(data) - pivot, len(data) - begin, anchor)
    low, high = np.maximum(length - after, at - count + 1), np.minimum(before, at)  # bytes of a window before its anchor
    n = np.maximum(high - low + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    shift = (at - high)[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    again = _earlier(data, begin[row] + shift, doc[row], start[row] + shift, length)
    row, shift = row[again], shift[again]
    new = np.r_[True, (row[1:] != row[:-1]) | (shift[1:] != shift[:-1] + 1)] if len(row) else np.empty(0, bool)
    last = np.r_[new[1:], True] if len(row) else new
    return doc[row[new]], start[row[new]] + shift[new], start[row[last]] + shift[last] + length


def _ranges(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Covered ranges (``id``, ``start``, ``end``) among the runs that must be compared."""
    crowded = runs.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    wanted = (runs.join(crowded, "anchor", "left").groupBy("id")
              .agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, single = [], {}
            for doc, text, runs_ in zip(*(c.to_pylist() for c in batch.columns)):
                for run in runs_ or ():
                    start, at, count = _unpack(run["place"])
                    content = text[start:start + count + length - 1]
                    if len(content) < count + length - 1:  # found in another text of the same id
                        continue
                    if not run["crowded"]:
                        rows.append((run["anchor"], doc, run["place"], content, False))
                        continue
                    for i in range(count):
                        window = text[start + i:start + i + length]
                        here = (doc, _pack(start + i, at - i, 1))
                        known = single.get(window)
                        if here == known:  # the same row again
                            continue
                        if known is None or here < known:
                            single[window], here = here, known
                        if here:  # an earlier copy is in this batch
                            rows.append((here[1], *here, b"", True))
            rows += [(xxhash.xxh64_intdigest(w) - (1 << 63), *here, w, False) for w, here in single.items()]
            for i in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 20_000]), schema.types)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                done = int(np.searchsorted(anchor, anchor[-1]))
                yield covered(table.slice(0, done))
                held, size = table.slice(done).to_batches(), len(table) - done
        if held:
            yield covered(pa.Table.from_batches(held))

    def covered(table: pa.Table) -> pa.RecordBatch:
        known = table["covered"].to_numpy()
        doc, place = table["id"].to_numpy(), table["place"].to_numpy()
        start, _, _ = _unpack(place[known])
        parts = [(doc[known], start, start + length)]
        if not known.all():
            texts_ = [t for t in table["text"].to_pylist() if t]
            parts.append(_compared(table["anchor"].to_numpy()[~known], doc[~known], place[~known], texts_, length))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], names=["id", "start", "end"])

    schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("place", pa.int64()), ("text", pa.binary()),
                        ("covered", pa.bool_())])
    return (texts.join(wanted, "id", "left").select("id", "text", "runs")
            .mapInArrow(cut, "anchor long, id long, place long, text binary, covered boolean")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, start long, end long"))


def _merged(ranges: list[dict]) -> list[list[int]]:
    """Ranges joined where they touch or overlap."""
    out: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   k: int = 32) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same
    document; overlapping copies count, and strings are judged on the input.
    Returns per row the id, ``n_bytes``, ``spans`` (maximal removed ranges in
    UTF-8 bytes) and ``kept`` (the remaining bytes). Ids are whole numbers that
    name one text each: a repeated row is the same document again, not a copy, and
    a row without an id is returned whole. Null texts count as empty, other columns
    are ignored.
    """
    if not 0 < k <= length or not 8 <= length <= 1000:
        raise ValueError("length must be 8 to 1000, and k 1 to length")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    runs = saved(_classified(texts.filter("id is not null"), length, k), "runs")
    texts = texts.repartition("id")  # shuffled once, read by both joins below
    start = F.shiftright("place", 20)
    whole = runs.filter("anchor is null").select(
        "id", start.alias("start"), (start + F.col("place").bitwiseAND(1023) + length).alias("end"))
    ranges = (whole.unionByName(_ranges(texts, runs.filter("anchor is not null"), length)).groupBy("id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            spans = [_merged(r or []) for r in batch[2].to_pylist()]
            texts_ = batch[1].to_pylist()
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)])) for t, s in zip(texts_, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(map(len, texts_), pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span_type), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (texts.join(ranges, "id", "left").select("id", "text", "ranges")
            .mapInArrow(strip, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``; of a character that is cut in part nothing stays.

    Documents of which nothing but white space is left are dropped. Ids must be
    unique; a repeated row is returned once. Documents without an id stay as they are.
    """
    @F.pandas_udf("string")
    def text(kept):
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    left = remove_repeats(docs, id_col, text_col, length).select(F.col(id_col), text("kept").alias(text_col))
    columns = docs.drop(text_col).dropDuplicates([id_col])
    return (columns.join(left.dropDuplicates([id_col]).filter(F.col(text_col).rlike(r"\S")), id_col).select(*docs.columns)
            .unionByName(docs.filter(F.col(id_col).isNull())))
