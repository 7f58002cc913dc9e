"""Quality scores from a small convolutional network over the bytes of a text.

Every byte gets a learned vector; bytes that repeat the text just before them have vectors of
their own, so endless repeats look different from prose. Learned filters run over overlapping
chunks that cover the whole text. The strongest answer of each filter is kept and combined
into one probability. Training and scoring are plain numpy; Spark spreads the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.tables import sample
from catalogmend.session import ship_package

#: Bytes under one filter, bytes between two filter places, and bytes of text in a chunk.
WIDTH, STEP, CHUNK = 8, 2, 1 << 16

#: Distances at which a repeat is looked for, and the equal bytes that make one.
REPEAT_DISTANCES, REPEAT_LENGTH = range(3, 25), 8


def symbols(data: np.ndarray) -> np.ndarray:
    """Bytes as symbols 0-255, or 256-511 where the last bytes equal those shortly before."""
    repeats = np.zeros(len(data), dtype=bool)
    for distance in REPEAT_DISTANCES:
        same, reach = data[distance:] == data[:-distance], 1
        while reach < REPEAT_LENGTH:
            same = same[reach:] & same[:-reach]
            reach *= 2
        repeats[len(data) - len(same) :] |= same
    return data.astype(np.int16) + np.int16(256) * repeats


@dataclass
class QualityNetwork:
    """Weights: symbol vectors, filters with offsets, and the weights that combine the filters."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))

    @classmethod
    def fresh(cls, size: int, filters: int, rng: np.random.Generator) -> QualityNetwork:
        normal = lambda *shape: rng.normal(size=shape).astype(np.float32)
        return cls(normal(512, size) * 0.5, normal(WIDTH * size, filters) * (WIDTH * size) ** -0.5, np.zeros(filters, np.float32), normal(filters) * 0.1)

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Per filter its highest answer over the text, and the symbols that gave it."""
        top = np.full(len(self.weights), -np.inf, dtype=np.float32)
        under = np.zeros((len(self.weights), WIDTH), dtype=np.int16)
        # Filters stand at every second byte; a space at the end lets the last one reach the last byte.
        text = text.ljust(WIDTH)
        text += b" " * ((len(text) - WIDTH) % STEP)
        for start in range(0, max(1, len(text) - WIDTH + 1), CHUNK):
            # Each chunk reaches into the next one, so filters also see what lies across the cut.
            seen = symbols(np.frombuffer(text[max(0, start - 32) : start + CHUNK + WIDTH], dtype=np.uint8))[min(start, 32) :]
            vectors = self.vectors[seen]
            places = np.lib.stride_tricks.sliding_window_view(vectors.reshape(-1), WIDTH * vectors.shape[1])[:: STEP * vectors.shape[1]]
            answers = places @ self.filters
            at = answers.argmax(axis=0)
            found = answers[at, np.arange(len(at))]
            better = found > top
            top[better] = found[better]
            under[better] = seen[at[better][:, None] * STEP + np.arange(WIDTH)]
        return top, under

    def score(self, text: bytes) -> float:
        """Probability of label 1."""
        answers = np.maximum(self.strongest(text)[0] + self.offsets, 0)
        return float(1 / (1 + np.exp(-np.clip(answers @ self.weights + self.bias[0], -30, 30))))

    def _gradients(self, text: bytes, label: int) -> list[np.ndarray]:
        top, under = self.strongest(text)
        active = np.maximum(top + self.offsets, 0)
        error = np.float32(1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias[0], -30, 30))) - label)
        back = error * self.weights * (active > 0)
        inputs = self.vectors[under].reshape(len(back), -1)
        to_vectors = np.zeros_like(self.vectors)
        np.add.at(to_vectors, under, (self.filters.T * back[:, None]).reshape(*under.shape, -1))
        return [to_vectors, inputs.T * back, back, error * active, np.array([error])]

    def train(self, texts: list[bytes], labels: list[int], steps: int, rng: np.random.Generator, batch: int = 16, rate: float = 0.01) -> None:
        """Adam over shuffled batches, with a falling rate."""
        weights = [self.vectors, self.filters, self.offsets, self.weights, self.bias]
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        while step < steps and texts:
            order = rng.permutation(len(texts)).tolist()
            for at in range(0, min(len(order), (steps - step) * batch), batch):
                step += 1
                each = [self._gradients(texts[n], labels[n]) for n in order[at : at + batch]]
                for w, m, s, gradients in zip(weights, mean, spread, zip(*each)):
                    gradient = sum(gradients) / len(each)
                    m += 0.1 * (gradient - m)
                    s += 0.01 * (gradient**2 - s)
                    w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label_col="quality", max_rows: int = 4000, steps: int = 800, seed: int = 5
) -> QualityNetwork:
    """Learn from about ``max_rows`` labels 0 and 1 and the texts with their ids.

    See ``tables.sample`` for the choice of labels; they are few enough to be sent to the
    documents, so no text is shuffled. A NULL text counts as empty; without labels every text
    gets a score near a half.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    few = F.broadcast(sample(usable, max_rows, by="label"))
    texts = documents.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = sorted((r["text"], r["label"]) for r in texts.join(few, id_col).select("text", "label").limit(4 * max_rows).collect())
    rng = np.random.default_rng(seed)
    network = QualityNetwork.fresh(size=8, filters=24, rng=rng)
    network.train([text.encode() for text, _ in rows], [label for _, label in rows], steps, rng)
    return network


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: QualityNetwork = shared.value
        for batch in batches:
            scores = [network.score(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, network: QualityNetwork, id_col="doc_id", text_col="text") -> DataFrame:
    """``doc_id, score``: the probability of good quality for every row; a NULL text is empty."""
    spark = documents.sparkSession
    ship_package(spark)
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        _scores(spark.sparkContext.broadcast(network)), "doc_id long, score double"
    )
