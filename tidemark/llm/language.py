"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum kernel of two texts is the cosine of the sets of byte n-grams (two to four
bytes) that they hold.  Landmark texts give a Nyström approximation of it, and one ridge
regression per language is fitted on a labelled sample.  The kernel is linear in a text's n-gram
set, so landmarks and coefficients fold into one matrix: texts are scored in batches by one
matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, slices

BITS = 15  # n-grams are hashed into 2**BITS places
SIZES = (2, 3, 4)
BATCH = 256


@dataclass
class LanguageModel:
    """Learned languages and the matrix that scores n-gram sets for each of them."""

    languages: list[str]
    weights: np.ndarray


def spectra(column: pa.Array) -> Iterator[np.ndarray]:
    """The n-gram sets of a text column, as 0/1 rows, some texts at a time."""
    for part in slices(column):
        data = LOWER[part.data].astype(np.uint32)
        grams = []
        for size in SIZES:
            n = max(0, len(data) - size + 1)
            value = np.full(n, size, np.uint32)
            for i in range(size):
                value = value * np.uint32(0x01000193) ^ data[i:i + n]
            grams.append((value * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64))
        for at in range(0, len(part.rows), BATCH):
            rows = range(at, min(at + BATCH, len(part.rows)))
            held = np.zeros((len(rows), 1 << BITS), np.uint8)
            for row, i in enumerate(rows):
                for size, gram in zip(SIZES, grams, strict=True):
                    held[row][gram[part.start[i]:max(part.start[i], part.start[i + 1] - size + 1)]] = 1
            yield held


def unit_rows(held: np.ndarray) -> np.ndarray:
    """Scale each n-gram set to length one; an empty set stays zero."""
    size = held.sum(1, dtype=np.int64)
    return held.astype(np.float32) / np.sqrt(np.maximum(size, 1))[:, None].astype(np.float32)


def fit(packed: np.ndarray, labels: list[str], landmarks: int = 300, ridge: float = 1e-2) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on n-gram sets, given as packed bits."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    chosen = np.random.default_rng(0).permutation(len(packed))[:landmarks]
    unpacked = lambda rows: unit_rows(np.unpackbits(rows, axis=1))
    base = unpacked(packed[chosen])
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    # Some texts at a time, so that the whole sample is never held as numbers.
    mapped = np.concatenate([unpacked(packed[i:i + BATCH]) @ base.T for i in range(0, len(packed), BATCH)]).astype(np.float64) @ root
    target = np.array([[x == language for language in languages] for x in labels], np.float64)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(packed) / len(languages) * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, (base.T @ (root @ solved)).astype(np.float32))


def train(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn from about `sample` labelled rows, spread evenly over the languages.

    Takes doc_id, text and lang; rows without text or lang are left out.  The sample is chosen
    by a hash of the row, so it is the same in every run.  Only n-gram sets of sampled rows
    reach the driver, four kilobytes each.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, (1 << BITS) // 8), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.packbits(row).tobytes() for some in spectra(batch.column(0)) for row in some]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.binary())], ["lang", "held"])

    found = chosen.select("text", "lang").mapInArrow(extract, "lang string, held binary").toArrow().sort_by([("lang", "ascending"), ("held", "ascending")])
    packed = np.array([np.frombuffer(x, np.uint8) for x in found["held"].to_pylist()], np.uint8).reshape(-1, (1 << BITS) // 8)
    return fit(packed, found["lang"].to_pylist())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text and its score between 0 and 1.

    Takes doc_id and text only.  A text that is null or has no letter is `und` with score 0, and
    so is every text if nothing was learned.  Each input row gives one row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = np.array([*sent.value.languages, "und"], object), sent.value.weights
        for batch in batches:
            scores = np.concatenate([unit_rows(held) @ weights for held in spectra(batch.column(1))] or [np.zeros((0, weights.shape[1]))])
            lettered = np.array([any(map(str.isalpha, t or "")) for t in batch.column(1).to_pylist()], bool)
            best, top = np.full(len(lettered), len(names) - 1), np.zeros(len(lettered))
            if weights.shape[1]:
                best = np.where(lettered, scores.argmax(1), best)
                top = np.where(lettered, np.clip(scores.max(1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(top.astype(np.float64))],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def is_held_out() -> Column:
    """A fixed quarter of the documents, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from a model that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
