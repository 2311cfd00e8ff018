"""Score documents for quality with a kernel model over statistics of their text.

Every whole text is reduced to a few statistics: length, word shape, shares of
kinds of characters, and repetition of words and lines.  Random Fourier
features of the standardized statistics approximate a Gaussian kernel.  Ridge
regression on those features is fitted from normal equations that each
partition sums over its labelled rows.  An isotonic step then turns raw scores
into probabilities of label 1.

Null and empty texts have statistics of zero and get a score like any other.
Rows that repeat a doc_id are scored one by one.  Labels that are null or
belong to no document are ignored.  Without labels of both kinds there is
nothing to learn and every score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

#: Patterns counted per text; each count is divided by the number of characters.
CHARACTER_CLASSES = {
    "letters": r"\pL",
    "upper": r"\p{Lu}",
    "digits": r"\pN",
    "stops": r"[.,;:'\"()-]",
    "symbols": r"[^\pL\pN\s.,;:'\"()-]",
}
STATISTICS = [
    "log_chars",
    "log_words",
    "word_length",
    "distinct_words",
    "distinct_lines",
    "log_line_length",
    "marked_words",
    *CHARACTER_CLASSES,
]
#: Number of random features, their kernel width in standard deviations, and the ridge term per row.
FEATURES, WIDTH, RIDGE = 200, 3.0, 1e-4
#: Steps of the grid on which raw scores are calibrated, between -1 and 2.
STEPS = 3_000


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    chars = pc.utf8_length(texts).to_numpy().astype(float)
    classes = [
        _ratio(pc.count_substring_regex(texts, pattern).to_numpy(), chars)
        for pattern in CHARACTER_CLASSES.values()
    ]
    words = [text.split() for text in texts.to_pylist()]
    lines = [text.split("\n") for text in texts.to_pylist()]
    count = lambda rows: np.fromiter(map(len, rows), float, len(rows))
    n_words, n_lines = count(words), count(lines)
    marked = pc.count_substring_regex(texts, r"[\pL\pN][^\pL\pN\s.,'-]+").to_numpy()
    return np.column_stack(
        [
            np.log1p(chars),
            np.log1p(n_words),
            _ratio(chars, n_words).clip(0, 100),
            _ratio(count([set(row) for row in words]), np.sqrt(n_words)),
            _ratio(count([set(row) for row in lines]), n_lines),
            np.log1p(_ratio(chars, n_lines)),
            _ratio(marked, n_words),
            *classes,
        ]
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and an array of ``STATISTICS`` for every row of ``docs`` (doc_id, text)."""

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text"):
            values = _statistics(batch.column("text"))
            ends = np.arange(len(values) + 1) * len(STATISTICS)
            stats = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats], names=["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


class QualityModel:
    """A fitted scorer: standardization, random features, weights and calibration."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = draw.normal(scale=1 / WIDTH, size=(len(mean), FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.levels = np.full(STEPS, 0.5)

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = ((stats - self.mean) / self.deviation).clip(-8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(stats))])

    def step(self, stats: np.ndarray) -> np.ndarray:
        """The calibration step that each row's raw score falls into."""
        raw = self.features(stats) @ self.weights
        return ((raw + 1) / 3 * STEPS).clip(0, STEPS - 1).astype(np.int64)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.levels[self.step(stats)]


def _summed(labelled: DataFrame, terms) -> dict[int, float]:
    """Sum ``terms(stats, label)``, a fixed number of values, over all partitions."""

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in rows:
            if batch.num_rows:
                label = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
                total = total + terms(_matrix(batch.column("stats")), label)
        cells = np.flatnonzero(total)
        if len(cells):
            values = [pa.array(cells, pa.int32()), pa.array(np.asarray(total)[cells])]
            yield pa.RecordBatch.from_arrays(values, names=["cell", "value"])

    partial = labelled.mapInArrow(add, "cell int, value double")
    return {r.cell: r.value for r in partial.groupBy("cell").agg(F.sum("value").alias("value")).collect()}


def _rising(positive: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Isotonic fit of the shares of label 1 over the steps, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    filled = np.flatnonzero(count)
    for step in filled:
        blocks.append([positive[step], count[step], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    shares = np.concatenate([np.full(int(n), p / c) for p, c, n in blocks])
    return np.interp(np.arange(len(count)), filled, shares)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit a model on rows of ``stats`` and ``label`` (0 or 1).

    Three passes sum the moments of the statistics, the normal equations and
    the calibration counts; the driver receives only sums of fixed size.
    """
    n = len(STATISTICS)
    sums = _summed(
        labelled,
        lambda x, y: np.concatenate([x.sum(0), (x * x).sum(0), [len(y), y.sum()]]),
    )
    moments = np.array([sums.get(cell, 0.0) for cell in range(2 * n + 2)])
    rows, positive = moments[-2:]
    mean = moments[:n] / max(rows, 1)
    model = QualityModel(mean, np.sqrt(np.maximum(moments[n : 2 * n] / max(rows, 1) - mean**2, 0)))
    if not 0 < positive < rows:
        model.levels[:] = positive / rows if rows else 0.5
        return model

    width, upper = FEATURES + 1, np.triu_indices(FEATURES + 1)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z)[upper], z.T @ y])

    sums = _summed(labelled, equations)
    values = np.array([sums.get(cell, 0.0) for cell in range(len(upper[0]) + width)])
    gram = np.zeros((width, width))
    gram[upper] = values[:-width]
    gram = gram + np.triu(gram, 1).T + RIDGE * rows * np.eye(width)
    model.weights = np.linalg.solve(gram, values[-width:])

    def counts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = model.step(x)
        return np.concatenate([np.bincount(step, y, STEPS), np.bincount(step, minlength=STEPS)])

    sums = _summed(labelled, counts)
    cells = np.array([sums.get(cell, 0.0) for cell in range(2 * STEPS)])
    model.levels = _rising(cells[:STEPS], cells[STEPS:])
    return model


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the model's probability of label 1, to rows with ``stats``."""

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scores = pa.array(model.score(_matrix(batch.column("stats"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in stats.schema]
    return stats.mapInArrow(score, ", ".join([*fields, "score double"]))


def score_documents(docs: DataFrame, labels: DataFrame, learn: str = "true") -> DataFrame:
    """doc_id and score of every document, learnt from ``labels`` (doc_id, quality).

    ``learn`` is a condition on doc_id that rows to learn from must meet.
    """
    stats = batches.saved(text_statistics(docs), "statistics")
    known = labels.filter(F.col("quality").isin(0, 1) & F.expr(learn))
    labelled = batches.saved(
        stats.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id")
        .select("stats", "label"),
        "labelled",
    )
    return score_statistics(stats, fit_quality(labelled)).drop("stats")
