"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a linear classifier over hashed
character n-grams tells the languages with that bit from those without it. A
text is given the language whose codeword fits the classifier outputs with the
least loss, each bit weighted by how well its classifier does on the training
texts, so single wrong bits are corrected. When two codewords fit about equally
well the result is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
CHUNK = 1 << 19  # bytes whose n-grams are looked up at a time
UNKNOWN = "und"
AMBIGUOUS = 0.75  # a best fit below this share is ambiguous

# ASCII signs and digits say nothing about the language and count as blanks.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # per language and bit, -1 or 1
    table: np.ndarray  # per n-gram bucket and bit, the log odds
    scale: np.ndarray  # per bit, output that counts as one unit
    trust: np.ndarray  # per bit, weight of its loss


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language; all different splits for few languages, well separated random ones for more."""
    if n <= 5:
        return np.array([[1 if i == 0 or (c >> (i - 1)) & 1 else -1 for c in range(2 ** (n - 1) - 1)] for i in range(n)]
                        ).reshape(n, -1)
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice((-1, 1), (n, bits)) for _ in range(200)]
    return max(tries, key=lambda c: bits - np.max(c @ c.T - 2 * bits * np.eye(n)))


def _grams(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Hash buckets of the 2- and 3-grams of each text, in parts: (row, buckets)."""
    for row, text in enumerate(texts):
        for start in range(0, len(text), CHUNK):
            data = _LETTERS[np.frombuffer(b" " + text[start:start + CHUNK + 1] + b" ", np.uint8)]
            pairs = data[:-1] | data[1:] << np.uint32(8)
            triples = pairs[:-1] | data[2:] << np.uint32(16)
            hashed = np.concatenate([pairs | np.uint32(1 << 24), triples]) * np.uint32(0x9E3779B1)
            yield row, hashed >> np.uint32(32 - 15)


def _outputs(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Mean log odds of every text per bit."""
    total, seen = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for row, grams in _grams(texts):
        if len(grams) > BUCKETS:
            total[row] += np.bincount(grams, minlength=BUCKETS) @ table
        else:
            total[row] += table[grams].sum(0)
        seen[row] += len(grams)
    return total / np.maximum(seen, 1)[:, None]


def _lowered(docs: DataFrame, text_col: str, *others) -> DataFrame:
    return docs.select(F.lower(F.coalesce(text_col, F.lit(""))).cast("binary").alias("text"), *others)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000) -> Model:
    """Train on the rows with a language.

    At most about ``max_rows`` whole texts are used, as many of each language as
    it has or as its equal share allows.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_rows / len(languages) / counts[lang]))])
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < share[F.col(lang_col)] * (1 << 30)
    sample = _lowered(known.filter(drawn), text_col, F.col(lang_col).alias("lang")).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch[1].to_pylist()
            for row, grams in _grams(batch[0].to_pylist()):
                counted = found.setdefault(langs[row], np.zeros(BUCKETS, np.int64))
                counted += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([c.tobytes() for c in found.values()], pa.binary())],
                                         names=["lang", "counts"])

    seen = np.zeros((len(languages), BUCKETS))
    for lang, packed in sample.mapInArrow(count, "lang string, counts binary").collect():
        seen[languages.index(lang)] += np.frombuffer(packed, np.int64)
    rates = (seen + 0.5) / (seen + 0.5).sum(1, keepdims=True)  # every language counts the same, however many texts it has
    codes = codewords(len(languages))
    table = np.stack([np.log(rates[code == 1].mean(0) / rates[code == -1].mean(0)) for code in codes.T], 1
                     ) if codes.size else np.zeros((BUCKETS, 0))
    table = table.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = _outputs(batch[0].to_pylist(), table)
            yield pa.RecordBatch.from_arrays([batch[1], pa.array(list(outputs), pa.list_(pa.float64()))], names=["lang", "outputs"])

    rows = sample.mapInArrow(score, "lang string, outputs array<double>").collect()
    signed = np.array([r.outputs for r in rows]).reshape(len(rows), -1) * codes[[languages.index(r.lang) for r in rows]]
    right = (signed > 0).mean(0) if len(rows) else np.zeros(codes.shape[1])
    return Model(languages, codes, table, np.abs(signed).mean(0) / 4 + 1e-9 if len(rows) else np.ones(codes.shape[1]),
                 np.maximum(2 * right - 1, 0.01))


def decode(outputs: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Per row of classifier outputs: the share of every language in the fit, and the order from best to worst."""
    fit_ = (outputs / model.scale)[:, None, :] * model.codes
    loss = (np.logaddexp(0, -fit_) * model.trust).sum(2)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    return share / share.sum(1, keepdims=True), np.argsort(loss, 1, kind="stable")


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    Whole texts are read. Null texts and texts without a letter get ``und`` and
    score 0, as does every text when the model knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, order = decode(_outputs(batch[0].to_pylist(), model.table), model)
            every, names = np.arange(len(share)), np.array([*model.languages, None], object)
            known = batch[2].to_numpy(zero_copy_only=False)
            best = np.where(known, share[every, order[:, 0]], 0.0)
            second = names[order[:, 1]] if len(model.languages) > 1 else np.full(len(share), None)
            yield pa.RecordBatch.from_arrays(
                [batch[1], pa.array(np.where(known, names[order[:, 0]], UNKNOWN), pa.string()), pa.array(best),
                 pa.array(np.where(known, second, None), pa.string()), pa.array(best < AMBIGUOUS)],
                names=["id", "lang_pred", "score", "runner_up", "ambiguous"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = _lowered(docs, text_col, F.col(id_col).alias("id"), lettered.alias("lettered"))
    if not model.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("string").alias("runner_up"), F.lit(True).alias("ambiguous"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, runner_up string, ambiguous boolean"
                           ).withColumnRenamed("id", id_col)
