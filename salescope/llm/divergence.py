"""How the vocabulary of each source differs from that of its language and of the other sources.

Term frequencies are counted by indexing the texts once. Each task gathers counts
in memory until a block is full and then writes them out as a run sorted by term.
The runs of each shard of terms meet in one task, which merges them with a heap,
so neither a common term nor a large vocabulary has to fit in memory. Comparing
two sources starts from the value that they would have if no term occurred in
both; only terms that do are visited to correct it.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import broadcast_if_small
from salescope.llm.tables import saved

UNIT = 1_000_000_000  # a share of one
PIECE = 1 << 22  # bytes of a text that are cut into terms at a time
CHUNK = 4096  # terms of a run that travel together
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_RUN = "lang string, shard int, first binary, terms array<binary>, docs array<bigint>, ends array<int>, names array<string>, sources array<int>, counts array<bigint>"
_COUNTS = "lang string, term string, source string, count bigint, total bigint"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    start = 0
    while len(text) - start > PIECE:
        cut = max(re.search(rb"[A-Za-z\x80-\xff]*\Z", text[start:start + PIECE]).start() + start, start)
        if cut == start:  # one very long term
            cut = _TERM.match(text, start).end()
        yield _TERM.findall(text, start, cut)
        start = cut
    yield _TERM.findall(text, start)


def _run(counts: dict, docs: dict, shards: int) -> Iterator[pa.RecordBatch]:
    """One block as rows of at most CHUNK terms each, sorted by language, shard and term."""
    for lang in sorted({lang for lang, _ in counts}):
        names = sorted(source for known, source in counts if known == lang)
        found: dict[bytes, list[int]] = {}  # per term: its documents, then number of the source and count in turn
        for k, source in enumerate(names):
            having = docs[lang, source]
            for term, n in counts[lang, source].items():
                if term in found:
                    found[term][0] += having[term]
                    found[term] += k, n
                else:
                    found[term] = [having[term], k, n]
        by_shard: dict[int, list[bytes]] = {}
        for term in found:
            by_shard.setdefault(zlib.crc32(term) % shards, []).append(term)
        rows = []
        for shard, terms in sorted(by_shard.items()):
            terms.sort()
            for i in range(0, len(terms), CHUNK):
                part = terms[i:i + CHUNK]
                places = [found[t] for t in part]
                flat = np.array([v for p in places for v in p[1:]], np.int64)
                ends = np.cumsum([len(p) // 2 for p in places])
                rows.append((lang, shard, part[0], part, [p[0] for p in places], ends, names, flat[::2], flat[1::2]))
        yield from _batch(rows, _RUN_SCHEMA)


_RUN_SCHEMA = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("first", pa.binary()), ("terms", pa.list_(pa.binary())),
                         ("docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("names", pa.list_(pa.string())),
                         ("sources", pa.list_(pa.int32())),
                         ("counts", pa.list_(pa.int64()))])
_COUNTS_SCHEMA = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("source", pa.string()), ("count", pa.int64()), ("total", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of runs; the counts stay packed, since most terms are too rare to be looked at."""
    for batch in batches:
        lang, shard = batch.column("lang").to_pylist(), batch.column("shard").to_pylist()
        lists = [batch.column(c) for c in ("terms", "docs", "ends", "names", "sources", "counts")]
        for i in range(batch.num_rows):
            terms, docs, ends, names, sources, counts = (c[i].values for c in lists)
            yield (lang[i], shard[i], terms.to_pylist(), docs.to_pylist(), ends.to_numpy(), names.to_pylist(),
                   sources.to_numpy(), counts.to_numpy())


def _merged(chunks: Iterator[tuple]) -> Iterator[tuple[bytes, list[tuple]]]:
    """Every term with its places ``(chunk, position)`` in all runs.

    Chunks come in the order of their first terms, so one is opened only when the
    merge has reached it.
    """
    heap: list[tuple] = []
    opened, coming = 0, next(chunks, None)
    while heap or coming:
        while coming and (not heap or coming[0][0] <= heap[0][0]):
            heapq.heappush(heap, (coming[0][0], opened, 0, coming))
            opened, coming = opened + 1, next(chunks, None)
        term, places = heap[0][0], []
        while heap and heap[0][0] == term:
            _, number, i, chunk = heap[0]
            places.append((chunk, i))
            if i + 1 < len(chunk[0]):
                heapq.heapreplace(heap, (chunk[0][i + 1], number, i + 1, chunk))
            else:
                heapq.heappop(heap)
        yield term, places


def frequencies(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                min_docs: int = 10, block: int = 500_000, shards: int | None = None) -> DataFrame:
    """Occurrences of terms: ``lang``, ``term``, ``source``, ``count`` there and ``total`` in the language.

    A term is a run of letters and signs beyond ASCII, with A-Z lower-cased. A
    language keeps the terms that at least ``min_docs`` of its documents have.
    Nulls count as empty strings. A task holds about ``block`` counts in memory.
    """
    shards = shards or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = {}
        having: dict[tuple, Counter] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (lang, source) not in counts:
                    counts[lang, source], having[lang, source] = Counter(), Counter()
                counted, once = counts[lang, source], set()
                size -= len(counted)
                for terms in _pieces(text.lower()):
                    counted.update(terms)
                    once.update(terms)
                having[lang, source].update(once)
                size += len(counted)
                if size >= block:
                    yield from _run(counts, having, shards)
                    counts, having, size = {}, {}, 0
        yield from _run(counts, having, shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for (lang, _), chunks in groupby(_chunks(batches), key=lambda row: row[:2]):
            for term, places in _merged(row[2:] for row in chunks):
                if sum(chunk[1][i] for chunk, i in places) < min_docs:
                    continue
                found: Counter = Counter()
                for (_, _, ends, names, sources, numbers), i in places:
                    for k in range(ends[i - 1] if i else 0, ends[i]):
                        found[names[sources[k]]] += int(numbers[k])
                total = sum(found.values())
                done.extend((lang, term, source, n, total) for source, n in sorted(found.items()))
                if len(done) >= CHUNK:
                    yield from _batch(done, _COUNTS_SCHEMA)
                    done = []
        yield from _batch(done, _COUNTS_SCHEMA)

    texts = docs.select(_named(lang_col).alias("lang"), _named(source_col).alias("source"), _named(text_col).cast("binary").alias("text"))
    runs = texts.mapInArrow(index, _RUN).repartition("lang", "shard").sortWithinPartitions("lang", "shard", "first")
    return runs.mapInArrow(merge, _COUNTS.replace("term string", "term binary")).withColumn("term", F.col("term").cast("string"))


def _named(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _share(count: Column | str, size: Column | str) -> Column:
    """Smoothed share of a term in parts of ``UNIT``, at least 1; exact for any counts."""
    return F.call_function("div", (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)") * UNIT + 2 * UNIT,
                           (F.col(size) if isinstance(size, str) else size).cast("decimal(20,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, what the terms found in both change, summed over a batch of terms."""
    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        found = batch.column("found")
        lengths = np.diff(found.offsets.to_numpy())
        flat = found.flatten()
        source = flat.field("source").dictionary_encode()
        names, source = source.dictionary, source.indices.to_numpy().astype(np.int64)
        p, unseen = flat.field("share").to_numpy(), flat.field("unseen").to_numpy()
        term = np.repeat(np.arange(len(lengths)), lengths)
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)[term]
        sums: dict[int, int] = {}
        for step in range(1, int(lengths.max(initial=0))):  # places `step` apart that belong to the same term
            a = np.flatnonzero(term[step:] == term[:-step])
            b = a + step
            change = gap(p[a], p[b]) - gap(p[a], unseen[b]) - gap(unseen[a], p[b]) + gap(unseen[a], unseen[b])
            key = (lang[a] * len(names) + source[a]) * len(names) + source[b]
            order = np.argsort(key, kind="stable")
            keys, starts = np.unique(key[order], return_index=True)
            for k, v in zip(keys.tolist(), np.add.reduceat(change[order], starts).tolist() if len(keys) else ()):
                sums[k] = sums.get(k, 0) + v
        keys = np.array(list(sums), np.int64)
        n = max(len(names), 1)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys // n // n)), names.take(pa.array(keys // n % n)),
                                          names.take(pa.array(keys % n)), pa.array(list(sums.values()), pa.int64())],
                                         names=["lang", "source", "item", "value"])


def audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          min_docs: int = 10, top: int = 10) -> DataFrame:
    """Ranked differences of every source of every language.

    A source's share ``p`` of a term is smoothed by two more occurrences of every
    kept term and compared with another share ``q`` by ``(p - q)^2 / (p + q)``, in
    whole numbers. Rows with ``part`` ``pair`` give the sum over all kept terms
    against each other source of the language (``item``); rows with ``part``
    ``term`` the ``top`` terms that are most over-represented against the whole
    language. Sources without any kept term take part; nulls count as empty
    strings; a language without kept terms has pairs of value 0 and no terms.
    """
    counts = saved(frequencies(docs, text_col, lang_col, source_col, min_docs), "term-counts")
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("kept"), F.sum("count").alias("all"))
    groups = saved(
        docs.select(_named(lang_col).alias("lang"), _named(source_col).alias("source")).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left").join(kept, "lang", "left")
        .select("lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
                (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("kept", F.lit(0))).alias("size"), (F.col("all") + 2 * F.col("kept")).alias("lang_size"))
        .withColumn("unseen", F.when(F.col("kept") > 0, _share(F.lit(0), F.greatest("size", F.lit(1))))), "sources")
    shares = (counts.join(broadcast_if_small(groups), ["lang", "source"])
              .withColumn("share", _share("count", "size")).withColumn("lang_share", _share("total", "lang_size")))

    terms = (shares.filter("share > lang_share")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("share"), F.col("lang_share")).alias("value")))

    other = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("other_unseen"))
    ways = groups.join(other, "lang").filter("source != item")
    start = ways.select("lang", "source", "item", F.coalesce(F.col("kept") * _gap(F.col("unseen"), F.col("other_unseen")), F.lit(0)).alias("value"))
    # a source has few different counts, so terms with equal counts are taken together
    alone = (shares.groupBy("lang", "source", "share", "unseen").agg(F.count("*").alias("terms")).join(other, "lang").filter("source != item")
             .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (
                 _gap(F.col("share"), F.col("other_unseen")) - _gap(F.col("unseen"), F.col("other_unseen")))).alias("value")))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "unseen")).alias("found"))
            .select("lang", "found").mapInArrow(_corrections, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def turned(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    pairs = (start.union(alone).union(turned(alone)).union(both).union(turned(both))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)))
