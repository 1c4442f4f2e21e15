"""Document quality by co-training on two views of a page.

One classifier reads the text content (hashed character n-grams), the other the
page metadata: source, language, length and layout. In each round both label the
documents without a label that they are surest about, and each adds the other's
choices to its own training rows. All documents without a label take part: Spark
scores them anew in every round, and only the chosen ones reach the driver. At the
end both are calibrated on labelled rows that took no part in training, and their
calibrated outputs are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salescope.llm.tables import saved

CONTENT = 1024  # buckets of the content n-grams
SOURCES, LANGUAGES = 32, 8  # buckets of the metadata values
SLICE = 1 << 20
PART = 250  # texts looked at together
ROUNDS = 4
CONFIDENT = 0.95


def content_view(text: str) -> np.ndarray:
    """How often each bucket of byte 3-grams occurs, as a vector of length 1."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(CONTENT)
    for start in range(0, max(len(data) - 2, 0), SLICE):
        part = np.frombuffer(data, np.uint8)[start:start + SLICE + 2].astype(np.uint32)
        grams = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        counts += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=CONTENT)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Length, layout, source and language of a page."""
    kinds = np.bincount(_KINDS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)], minlength=6)
    words, size = text.split(), max(len(text), 1)
    distinct = len(set(words)) / max(len(words), 1)
    out = np.zeros(12 + SOURCES + LANGUAGES, np.float32)
    out[:12] = [np.log1p(len(text)), np.log1p(len(words)), np.log1p(kinds[4]), np.log1p(size / (kinds[4] + 1)), *(kinds[:4] / size),
                distinct, distinct * np.log1p(len(words)), len("".join(words)) / max(len(words), 1) / 10, float(not words)]
    out[12 + zlib.crc32((source or "").encode()) % SOURCES] = 1
    out[12 + SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1
    return out


# Capitals, digits, signs, blanks, line ends, and the rest.
_KINDS = np.array([0 if chr(b).isupper() and b < 128 else 1 if 48 <= b < 58 else 4 if b == 10 else 3 if b <= 32 else 2 if b < 128 and not
                   chr(b).isalpha() else 5 for b in range(256)])


@dataclass
class Classifier:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 150, decay: float = 1e-4) -> Classifier:
        """Accelerated gradient steps. ``x`` is standardised within the products, so that it is never copied."""
        parts = [x[i:i + PART] for i in range(0, len(x), PART)]
        mean = sum(part.sum(0, dtype=float) for part in parts) / len(x)
        scale = np.sqrt(sum(((part - mean) ** 2).sum(0) for part in parts) / len(x)) + 1e-3
        each = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))  # both classes weigh the same
        sizes = np.concatenate([(((part - mean) / scale) ** 2).sum(1) + 1 for part in parts])
        rate = 4 / max(float(each @ sizes), 1e-9)
        weights = before = np.zeros(x.shape[1] + 1)
        for step in range(steps):
            ahead = weights + step / (step + 3) * (weights - before)
            wrong = each * (_sigmoid(cls(mean, scale, ahead).logit(x)) - y)
            slope = np.r_[((wrong.astype(x.dtype) @ x) - wrong.sum() * mean) / scale, wrong.sum()]
            before, weights = weights, ahead - rate * (slope + decay * ahead)
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        slope = self.weights[:-1] / self.scale
        return x @ slope.astype(x.dtype) + (self.weights[-1] - self.mean @ slope)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """``prior``: the answer when labels of both classes were missing."""

    views: list[Classifier]
    joint: Classifier | None
    prior: float = 1.0

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        if self.joint is None:
            return np.full(len(views[0]), self.prior)
        return _sigmoid(self.joint.logit(np.stack([c.logit(x) for c, x in zip(self.views, views)], 1)))


def _unpacked(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Both views of saved rows; there must be at least one."""
    return [np.frombuffer(b"".join(rows[c].to_pylist()), np.float16).astype(np.float32).reshape(rows.num_rows, -1) for c in ("content", "page")]


def _surest(rows: DataFrame, fitted: list[Classifier], used: np.ndarray, each: int) -> pa.Table:
    """What each view is surest about among the rows without a label.

    Every such row is scored. Per view, answer and group of sources the ``each``
    surest different documents are taken, so that copies count once and neither
    a very common source nor a rare one is left to chance.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fresh = ~np.isin(batch["key"].to_numpy(), used)
                for view, (classifier, x) in enumerate(zip(fitted, _unpacked(batch))):
                    logit = classifier.logit(x)
                    sure = np.flatnonzero(fresh & (_sigmoid(np.abs(logit)) >= CONFIDENT))
                    part = batch.select(["key", "origin"]).take(pa.array(sure))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(sure), view, np.int32)), pa.array((logit[sure] > 0).astype(np.int32)),
                                                      pa.array(np.abs(logit[sure]).astype(float))], names=["key", "origin", "view", "answer", "surety"])

    found = rows.filter("label is null").select("key", "origin", "content", "page").mapInArrow(
        judged, "key long, origin int, view int, answer int, surety double").dropDuplicates(["key", "view"])
    found = found.withColumn("share", F.pmod("key", F.lit(64)))
    for group in (["share"], []):  # first within shares of a group, since one source may hold most documents
        order = Window.partitionBy("view", "answer", "origin", *group).orderBy(F.desc("surety"), "key")
        found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= each)
    return found.select("key", "view", "answer").toArrow().sort_by([("view", "ascending"), ("key", "ascending")])


def co_train(rows: DataFrame, each: int = 40) -> Model:
    """Fit both views on a table of ``key``, ``label`` (1, 0 or null), ``origin`` and the packed views ``content`` and ``page``.

    The rows with a label must fit the driver. Every fourth of them calibrates.
    A round adds at most ``each`` documents per view, answer and group of sources.
    """
    known = rows.filter("label is not null").toArrow().sort_by("key")
    labels = known["label"].to_numpy()
    held = np.arange(len(labels)) % 4 == 0
    if min((labels[part] == c).sum() for part in (held, ~held) for c in (0, 1)) == 0:
        return Model([], None, float(labels.mean()) if len(labels) else 1.0)
    views = _unpacked(known)
    inputs, answers = [x[~held] for x in views], [labels[~held]] * 2
    used = np.array([], np.int64)
    for turn in range(ROUNDS + 1):
        fitted = [Classifier.fit(x, y) for x, y in zip(inputs, answers)]
        chosen = _surest(rows, fitted, used, each) if turn < ROUNDS else None
        if not chosen:
            break
        keys = rows.sparkSession.createDataFrame(chosen.select(["key"])).distinct()  # bounded by ``each``
        added = rows.filter("label is null").join(F.broadcast(keys), "key", "left_semi").dropDuplicates(["key"]).toArrow().sort_by("key")
        place, more = added["key"].to_numpy(), _unpacked(added)
        for view in (0, 1):
            mine = chosen.filter(pc.equal(chosen["view"], view))
            at = np.searchsorted(place, mine["key"].to_numpy())
            inputs[1 - view] = np.r_[inputs[1 - view], more[1 - view][at]]
            answers[1 - view] = np.r_[answers[1 - view], mine["answer"].to_numpy()]
        used = np.r_[used, place]
    outputs = np.stack([c.logit(x[held]) for c, x in zip(fitted, views)], 1)
    return Model(fitted, Classifier.fit(outputs, labels[held]))


def _views(texts: list, sources: list, langs: list) -> list[np.ndarray]:
    rows = [(t or "", s, g) for t, s, g in zip(texts, sources, langs)]
    return [np.array([content_view(t) for t, _, _ in rows], np.float32).reshape(-1, CONTENT),
            np.array([page_view(*r) for r in rows], np.float32).reshape(-1, 12 + SOURCES + LANGUAGES)]


def _parts(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small parts of the batches with their views, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART):
            part = batch.slice(start, PART)
            yield part, _views(*(part[c].cast(pa.string()).to_pylist() if c in part.schema.names else [None] * len(part) for c in columns))


def _column(docs: DataFrame, name: str) -> Column:
    return F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", lang_col: str = "lang", max_labelled: int = 8000) -> Model:
    """Train on about ``max_labelled`` of the labelled documents and on all others, whose labels are not looked at."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.filter(draw < max_labelled / max(known.count(), 1)).limit(2 * max_labelled).dropDuplicates(["id"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _column(docs, source_col).alias("source"),
                       _column(docs, lang_col).alias("lang")).join(F.broadcast(chosen), "id", "left")  # at most 2 * max_labelled small rows

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, views in _parts(batches, "text", "source", "lang"):
            yield pa.RecordBatch.from_arrays([part["key"], part["label"], part["origin"], *(
                pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary()) for x in views)], names=names)

    names = ["key", "label", "origin", "content", "page"]
    rows = rows.select(F.xxhash64("text", "source", "lang").alias("key"), "label",
                       (F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % SOURCES).cast("int").alias("origin"), "text", "source", "lang")
    return co_train(saved(rows.mapInArrow(packed, "key long, label int, origin int, content binary, page binary"), "quality-views"))


def scored(docs: DataFrame, model: Model, text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
           score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of good quality as ``score_col``.

    Texts that are null or have no visible character get 0. Missing metadata
    columns count as null.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, views in _parts(batches, text_col, source_col, lang_col):
            full = [bool(t and t.strip()) for t in part[text_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.where(full, model.score(views), 0.0))], names=names)

    names = [*docs.columns, score_col]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
