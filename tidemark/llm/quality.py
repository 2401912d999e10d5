"""Find documents unfit for training with two classifiers that teach each other.

One view sees the text's own words and marks; the other sees what a crawl knows of a page
without reading it: source, language, length and line layout.  Each is a logistic regression on
hashed features.  In every round each view labels the documents it is surest of and hands them
to the other view's training set.  Finally both are calibrated together on labelled rows that
neither was fitted on, and every document gets one combined score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import ALPHANUMERIC, SPACED, Slice, mix, slices, words
from tidemark.plans.warehouse import Warehouse

BITS = 18
SLICE_BYTES = 1 << 19  # of text whose features are made together; small enough for a processor's cache
FIT_ROWS = 256  # whose features are weighed together in training
MARKS = SPACED & ~ALPHANUMERIC
MARKS[65:91] = False
INPUTS = ["text", "lang", "source"]
VIEWS = ["text_view", "page_view"]
SCORES = ["text_score", "page_score", "unfit_score"]


@dataclass
class Features:
    """Hashed features of several rows: the places of row i are places[first[i]:first[i + 1]]."""

    places: np.ndarray
    first: np.ndarray

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds: the sum of a row's weights plus the constant, which is the last weight."""
        total = np.concatenate([[0], np.cumsum(weights[self.places])])
        return total[self.first[1:]] - total[self.first[:-1]] + weights[-1]


def _level(value: np.ndarray, name: int) -> np.ndarray:
    return mix((value.astype(np.int64) + (name << 32)).astype(np.uint64))


def _collect(doc: list[np.ndarray], value: list[np.ndarray], rows: int) -> Features:
    """Distinct features per document, hashed into 2**BITS places."""
    pair = np.unique(np.concatenate(doc).astype(np.int64) << BITS | (np.concatenate(value) >> np.uint64(64 - BITS)).astype(np.int64))
    return Features(pair & (1 << BITS) - 1, np.searchsorted(pair >> BITS, np.arange(rows + 1)))


def text_features(part: Slice) -> Features:
    """Words, runs of punctuation, and how far the text repeats itself, shouts or is made of marks."""
    rows = len(part.rows)
    w, m = words(part, ALPHANUMERIC, lower=True), words(part, MARKS)
    each = np.arange(rows)
    count = np.maximum(np.diff(w.first), 1)
    size = np.maximum(np.diff(part.start), 1)
    distinct = np.unique(w.doc() << 32 | (w.hash >> np.uint64(32)).astype(np.int64)) >> 32
    share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.start]) / size
    levels = [np.bincount(distinct, minlength=rows) / count, share((part.data >= 65) & (part.data < 91)), share(MARKS[part.data])]
    return _collect([w.doc(), m.doc(), each, each, each],
                    [w.hash, ~m.hash, *[_level(np.floor(np.sqrt(x) * 12), i) for i, x in enumerate(levels)]], rows)


def page_features(part: Slice, lang: list, source: list) -> Features:
    """Source, language, length and line lengths of a page; a null is a value of its own."""
    rows = len(part.rows)
    each, size = np.arange(rows), np.diff(part.start)
    lines = np.diff(np.concatenate([[0], np.cumsum(part.data == 10)])[part.start]) + 1
    names = {x: i for i, x in enumerate(sorted({repr(x) for x in [*lang, *source]}))}
    known = np.array([int.from_bytes(sha256(x.encode()).digest()[:8], "little", signed=True) for x in names] or [0])
    of = lambda column: known[[names[repr(x)] for x in column]] if rows else known[:0]
    values = [(of(lang), 11), (of(source), 12), *[(np.floor(np.log2(x)), n) for x, n in ((1 + size, 13), (lines, 14), (1 + size / lines, 15))]]
    return _collect([each] * 5, [mix(_level(v, n)) for v, n in values], rows)


def fit_logistic(data: Features, target: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4,
                 least: int = 3) -> np.ndarray:
    """Logistic regression on hashed features (Adam, whole batch, both classes weighing the same).

    Features of fewer than `least` rows are ignored: they would only let it learn rows by heart.
    """
    weights = np.zeros((1 << BITS) + 1)
    if not len(target):
        return weights
    held = np.bincount(data.places, minlength=1 << BITS)
    common = held >= max(1, min(least, len(target)))
    used, number = np.flatnonzero(common), (np.cumsum(common) - 1).astype(np.int32)
    kept = common[data.places]
    place = number[data.places[kept]]
    edge = np.concatenate([[0], np.cumsum(kept)])[data.first]
    del data, kept
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)) / len(target)
    own, first, second = np.zeros(len(used) + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        # A few rows at a time: only their features are ever widened to weights and errors.
        error, slope, total = np.zeros(len(target)), np.zeros(len(own)), np.zeros(1)
        for at in range(0, len(target), FIT_ROWS):
            rows, bound = slice(at, at + FIT_ROWS), edge[at:at + FIT_ROWS + 1]
            near = place[bound[0]:bound[-1]]
            total = np.cumsum(np.concatenate([total[-1:], own[near]]))
            score = total[bound[1:] - bound[0]] - total[bound[:-1] - bound[0]] + own[-1]
            error[rows] = importance[rows] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target[rows])
            np.add.at(slope, near, np.repeat(error[rows], np.diff(bound)))
        slope[-1] = error.sum()
        slope += decay * own
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        own = own - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[used], weights[-1] = own[:-1], own[-1]
    return weights


def calibrate(scores: np.ndarray, target: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients that turn the views' log-odds into one calibrated log-odds (Newton's method)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0, 0.0])
    found = prior.copy()
    for _ in range(steps if len(set(target.tolist())) == 2 else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = x.T * (p * (1 - p)) @ x + np.diag([0.1, 0.1, 0.01])
        move = np.linalg.solve(curve, x.T @ (p - target) + np.array([0.1, 0.1, 0.01]) * (found - prior))
        found = found - np.clip(move, -1, 1)
    return found


@dataclass
class QualityModel:
    """Weights of the text view and the page view, and how to combine their scores."""

    text: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))
    page: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))
    combine: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))

    def score(self, text: Features, page: Features) -> list[np.ndarray]:
        """Log-odds of either view, and the combined score from 0 to 1."""
        a, b = text.score(self.text), page.score(self.page)
        return [a, b, 1 / (1 + np.exp(-np.clip(np.column_stack([a, b, np.ones(len(a))]) @ self.combine, -30, 30)))]


def _view(stored: pa.Array) -> Features:
    """Stored features of several rows, read where they lie."""
    stored = stored.cast(pa.large_binary())
    _, offsets, data = stored.buffers()
    if not len(stored) or data is None:
        return Features(np.zeros(0, np.int32), np.zeros(len(stored) + 1, np.int64))
    edge = np.frombuffer(offsets, np.int64)[stored.offset:stored.offset + len(stored) + 1]
    return Features(np.frombuffer(data, np.uint8)[edge[0]:edge[-1]].view(np.int32), (edge - edge[0]) // 4)


def _features(rows: list[dict]) -> tuple[Features, Features]:
    text, page = (_view(pa.array([r[v] for r in rows], pa.binary())) for v in VIEWS)
    return text, page


def extract_features(docs: DataFrame, keep: tuple[str, ...] | None = None, tables: Warehouse | None = None) -> DataFrame:
    """Write the features of both views beside the kept columns (all by default), for training and scoring.

    Takes text, lang and source, any of which may be null; text_view and page_view are replaced if present.
    """
    docs = docs.drop(*VIEWS)
    kept = [c for c in docs.columns if keep is None or c in keep]
    made = docs.select(*(F.col(c).alias(f"in_{i}") for i, c in enumerate(INPUTS)), *kept)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                own = batch.slice(part.rows.start, len(part.rows))
                views = text_features(part), page_features(part, own.column(1).to_pylist(), own.column(2).to_pylist())
                lists = [pa.array([v.places[a:b].astype(np.int32).tobytes() for a, b in zip(v.first[:-1], v.first[1:], strict=True)], pa.binary()) for v in views]
                yield pa.RecordBatch.from_arrays([*own.columns[3:], *lists], [*kept, *VIEWS])

    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(v, T.BinaryType()) for v in VIEWS])
    return (tables or Warehouse.for_run(docs.sparkSession)).write(made.mapInArrow(extract, schema), "quality", "features")


def train(features: DataFrame, labels: DataFrame, sample: int = 16_000, rounds: int = 3, exchanged: int = 1_000) -> QualityModel:
    """Co-train both views on about `sample` labelled rows and on all other documents.

    Takes the features of docs with their doc_id, and labels (doc_id, quality, toxic); a document is
    unfit if quality is 0 or toxic is 1, and a label without either value is left out.  The
    sample is chosen by a hash of the id.  Each round scores all documents outside the sample,
    and each view passes on the `exchanged` rows of either class that it is surest of.  Every
    fifth row of the sample is kept for calibration.  Without labels everything counts as fit.
    """
    chosen = (labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("unfit")))
    total = chosen.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    # The sample has a fixed size, so joins can send it to every task.
    chosen = F.broadcast(chosen.where(place < int(min(1.0, sample / max(total, 1)) * (1 << 30))))
    features = features.select(F.col("doc_id").cast("long").alias("doc_id"), *VIEWS).where("doc_id is not null")
    others = features.join(chosen, "doc_id", "left_anti")
    known = [r.asDict() for r in features.join(chosen, "doc_id").collect()]
    known.sort(key=lambda r: (r["doc_id"], r["text_view"]))
    if not known:
        return QualityModel()
    fifth = np.array([mix(np.array([r["doc_id"]]).astype(np.uint64))[0] % np.uint64(5) == 0 for r in known])
    fitted = [r for r, held in zip(known, fifth, strict=True) if not held]
    checked = [r for r, held in zip(known, fifth, strict=True) if held]
    target = lambda rows: np.array([r["unfit"] for r in rows], np.float64)
    given: list[dict[tuple, dict]] = [{}, {}]
    weights: list[np.ndarray] = []
    for turn in range(rounds + 1):
        weights = []
        for view in (0, 1):
            rows = fitted + list(given[view].values())
            weights.append(fit_logistic(_features(rows)[view], target(rows)))
        if turn < rounds:
            for view, found in enumerate(surest(others, weights, exchanged)):
                for r in found:
                    given[1 - view].setdefault((r["doc_id"], r["text_view"]), r)
    views = _features(checked)
    scores = np.column_stack([v.score(w) for v, w in zip(views, weights, strict=True)])
    return QualityModel(*weights, calibrate(scores, target(checked)))


def train_on_texts(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on documents themselves; their features are stored only for that time."""
    tables = Warehouse.for_run(docs.sparkSession)
    model = train(extract_features(docs, ("doc_id",), tables), labels)
    tables.discard("quality", "features")
    return model


def surest(features: DataFrame, weights: list[np.ndarray], count: int, sure: float = 2.0) -> list[list[dict]]:
    """For each view, the documents that it places farthest on either side, labelled by it: at most `count` each."""
    sent = features.sparkSession.sparkContext.broadcast([w.astype(np.float32) for w in weights])
    features = features.select("doc_id", *VIEWS)

    def scores(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [_view(batch.column(i + 1)).score(w.astype(np.float64)) for i, w in enumerate(sent.value)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(s) for s in scores(batch)], VIEWS)

    scored = features.mapInArrow(score, "text_view double, page_view double")
    cuts = scored.agg(*(F.percentile_approx(v, [0.02, 0.98], 1000) for v in VIEWS)).first()
    if cuts[0] is None:
        return [[] for _ in VIEWS]
    limits = [(min(low, -sure), max(high, sure)) for low, high in cuts]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, (found, (low, high)) in enumerate(zip(scores(batch), limits, strict=True)):
                for unfit, side in enumerate((found <= low, found >= high)):
                    rows = batch.take(pa.array(np.flatnonzero(side)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(np.full(len(rows), x, np.int32)) for x in (view, unfit))],
                                                     ["doc_id", *VIEWS, "view", "unfit"])

    # Equal scores are thinned by a hash, so that one group of copies does not fill the set.
    place = F.row_number().over(Window.partitionBy("view", "unfit").orderBy(F.xxhash64("doc_id")))
    picked = features.mapInArrow(pick, "doc_id long, text_view binary, page_view binary, view int, unfit int")
    top = [r.asDict() for r in picked.withColumn("place", place).where(F.col("place") <= count).collect()]
    top.sort(key=lambda r: (r["unfit"], r["place"]))
    return [[r for r in top if r["view"] == view] for view in range(len(VIEWS))]


def score_documents(features: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the features of every row by text_score, page_score (log-odds of the views) and unfit_score (0 to 1).

    All other columns stay; those three are replaced if present.
    """
    sent = features.sparkSession.sparkContext.broadcast(model)
    kept = features.drop(*SCORES, *VIEWS)
    columns = [*kept.columns, *SCORES]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.score(_view(batch.column(0)), _view(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *map(pa.array, found)], columns)

    return features.select(*VIEWS, *kept.columns).mapInArrow(score, T.StructType(kept.schema.fields + [T.StructField(n, T.DoubleType()) for n in SCORES]))


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns of `score_documents` to documents themselves, making their features anew.

    For wide tables: only text, lang and source are sent to Python, and nothing has to be stored beside features.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in SCORES]))
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0))]
        for part in slices(text, SLICE_BYTES):
            own = slice(part.rows.start, part.rows.stop)
            found.append(np.array(sent.value.score(text_features(part), page_features(part, lang[own].to_pylist(), source[own].to_pylist()))))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), SCORES)

    kept = docs.drop(*SCORES)
    return kept.select("*", score(*INPUTS).alias("scores")).select(*kept.columns, "scores.*")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the co-trained classifiers and say which ones to keep."""
    features = extract_features(spark.read.parquet(f"{data_dir}/documents.parquet"), ("doc_id",))
    model = train(features, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(features, model).withColumn("keep", F.col("unfit_score") < 0.5)
