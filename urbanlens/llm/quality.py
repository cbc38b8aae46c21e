"""Quality scores by co-training two classifiers.

One classifier reads the text: how its words repeat and how varied they are,
its lines, and its shares of capitals, digits and symbols.  The other knows
only what is recorded about the page: language, source and stated size.  Each
learns from labelled documents and then from the other: in every round, all
unlabelled documents are scored, and those of which one classifier is
confident become training rows of the other.  Their calibrated scores are then
combined into one probability that a document is good.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import free_worker_state, record_slices, stored
from urbanlens.llm.logistic import Logistic, fit_logistic

SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
VOWELS = re.compile(r"[aeiouyà-æè-ïò-öù-ýœ]", re.IGNORECASE)
# One-hot places for languages and sources, found by hash.
SLOTS = 16


def text_view(text: str) -> list[float]:
    """Features of the text: wording, lines and kinds of characters."""
    words = text.split()
    n = len(words) or 1
    lower = text.lower().split()
    distinct = len(set(lower))
    repeated = sum(map(str.__eq__, lower, lower[1:]))
    plain = sum(map(str.isalpha, words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    size = len(text) or 1
    lines = text.count("\n") + 1
    symbols, capitals = len(SYMBOLS.findall(text)) / size, sum(map(str.isupper, text)) / size
    return [np.log1p(len(words)), distinct / n, np.log1p(distinct) / np.log1p(n), repeated / n, np.sqrt(repeated / n),
            (repeated > 0.02 * n) * 1.0, (repeated > 3) * 1.0,
            plain / n, (plain < 0.6 * n) * 1.0, lengths.mean(), lengths.std(), len(VOWELS.findall(text)) / size,
            np.log1p(len(text)), np.log1p(lines), np.log1p(size / lines), symbols, (symbols > 0.01) * 1.0, np.sqrt(symbols),
            capitals, (capitals > 0.08) * 1.0, np.sqrt(capitals), sum(map(str.isdigit, text)) / size]


def page_view(lang: str | None, source: str | None, stated_size: float) -> list[float]:
    """Features of what is recorded about the page; a missing size is NaN."""
    hot = [0.0] * (2 * SLOTS)
    for part, value in enumerate((lang, source)):
        if value is not None:
            hot[part * SLOTS + sum(value.encode()) % SLOTS] = 1.0
    known = stated_size == stated_size
    size = np.log1p(max(stated_size, 0.0)) if known else 0.0
    return [known * 1.0, size, (size < 4) * 1.0, (size > 9) * 1.0, *hot]


def with_views(documents: DataFrame) -> DataFrame:
    """doc_id with the features of both views; needs the columns doc_id, text, lang, source and n_chars."""
    pages = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"),
                             F.col("source").cast("string").alias("source"), F.col("n_chars").cast("double").alias("size"))

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_state()
        for batch in record_slices(batches):
            size = batch["size"].to_numpy(zero_copy_only=False)
            views = {"wording": [text_view(text) for text in batch["text"].to_pylist()],
                     "page": [page_view(*row) for row in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), size)]}
            columns = [pa.array(rows, pa.list_(pa.float64())) for rows in views.values()]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *views])

    return pages.mapInArrow(view, f"doc_id {dict(pages.dtypes)['doc_id']}, wording array<double>, page array<double>")


@dataclass(frozen=True)
class QualityModel:
    """The two views' classifiers and the model that combines their calibrated scores."""

    wording: Logistic
    page: Logistic
    combined: Logistic

    def __call__(self, wording: np.ndarray, page: np.ndarray) -> np.ndarray:
        return self.combined(_scores(self.wording, self.page, wording, page))


def _scores(wording_model: Logistic, page_model: Logistic, wording: np.ndarray, page: np.ndarray) -> np.ndarray:
    p = np.clip(np.column_stack([wording_model(wording), page_model(page)]), 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _calibrated(model: Logistic, view: np.ndarray, held: np.ndarray, truth: np.ndarray) -> Logistic:
    """The classifier's probability of good, refitted on labelled rows that it has not seen."""
    return fit_logistic(model(held)[:, None] * 2 - 1, truth, penalty=0.1)


Rows = tuple[np.ndarray, np.ndarray]


def co_train(wording: np.ndarray, page: np.ndarray, labels: np.ndarray,
             confident_rows: Callable[[list[Callable[[np.ndarray], np.ndarray]]], list[Rows]], rounds: int = 3) -> QualityModel:
    """Fit both views on labelled rows and on the pseudo-labels that they give each other.

    A third of the labelled rows is held back to calibrate each view and to
    combine them.  In each round, ``confident_rows`` gets both views' present
    calibrated classifiers and returns for each view the training rows that
    the other one is sure of: features and guessed labels.
    """
    held = np.arange(len(labels)) % 3 == 2
    views = wording, page
    given: list[Rows] = [(view[:0], labels[:0]) for view in views]
    for turn in range(rounds + 1):
        models = [fit_logistic(np.vstack([view[~held], more]), np.concatenate([labels[~held], guess]))
                  for view, (more, guess) in zip(views, given)]
        if turn < rounds:
            given = confident_rows([Calibrated(model, _calibrated(model, view, view[held], labels[held]))
                                    for model, view in zip(models, views)])
    combined = fit_logistic(_scores(*models, wording[held], page[held]), labels[held], penalty=0.1)
    return QualityModel(*models, combined)


@dataclass(frozen=True)
class Calibrated:
    """A classifier whose scores are turned into probabilities."""

    model: Logistic
    scale: Logistic

    def __call__(self, view: np.ndarray) -> np.ndarray:
        return self.scale(self.model(view)[:, None] * 2 - 1)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of numbers."""
    return np.array(column.to_pylist(), float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def sure_rows(free: DataFrame, models: list[Calibrated], confident: float, most: int) -> list[Rows]:
    """Per view, rows among all unlabelled ones of which the other view is sure: features and guesses.

    Of more than ``most`` such rows, those with the smallest hash of their id
    are taken, which is a random sample of them.
    """
    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chances = [model(matrix(batch[view])) for model, view in zip(models, ("wording", "page"))]
                sure = [pa.array(p > 0.5, mask=np.maximum(p, 1 - p) < confident) for p in chances]
                yield pa.record_batch([*batch.columns, *sure], [*batch.schema.names, "by_wording", "by_page"])

    guessed = free.mapInArrow(guess, "_order long, wording array<double>, page array<double>, by_wording boolean, by_page boolean")
    found = []
    for view, teacher in (("wording", "by_page"), ("page", "by_wording")):
        rows = (guessed.where(F.col(teacher).isNotNull()).orderBy("_order").limit(most)
                .select(view, F.col(teacher).cast("double").alias("guess")).toArrow())
        found.append((matrix(rows[view]), rows["guess"].to_numpy()))
    return found


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000,
                  most_taught: int = 10_000, confident: float = 0.98) -> DataFrame:
    """One row per document: doc_id and quality, the probability of being good.

    ``labels`` has doc_id and quality (1 good, 0 bad; null rows are left out).
    The classifiers are fitted on up to ``most_labelled`` labelled documents,
    chosen by hash.  In every round all unlabelled documents are scored, and
    up to ``most_taught`` of those that one view is at least ``confident`` of
    join the other's next fit.  All documents are scored in the end.  Without
    labels every document scores 0.5.  Null texts count as empty; null
    languages, sources and sizes are values of their own.  Columns besides
    doc_id, text, lang, source and n_chars are not read.
    """
    viewed = stored(spark, with_views(documents), "quality-views")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.join(viewed.select("doc_id"), "doc_id", "left_semi").orderBy(order, "doc_id").limit(most_labelled)
    rows = viewed.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id").select("wording", "page", "label").toArrow()
    free = viewed.join(known, "doc_id", "left_anti").select(order.alias("_order"), "wording", "page")

    model = None
    if rows.num_rows:
        wording, page = matrix(rows["wording"]), matrix(rows["page"])
        model = co_train(wording, page, rows["label"].to_numpy(),
                         lambda models: [(more if len(more) else view[:0], guess) for view, (more, guess) in zip(
                             (wording, page), sure_rows(free, models, confident, most_taught))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                quality = model(matrix(batch["wording"]), matrix(batch["page"])) if model else np.full(batch.num_rows, 0.5)
                yield pa.record_batch([batch["doc_id"], pa.array(quality)], ["doc_id", "quality"])

    return viewed.mapInArrow(run, f"doc_id {dict(viewed.dtypes)['doc_id']}, quality double")
