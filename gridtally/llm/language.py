"""Language identification with a small convolutional network over bytes.

The network looks up learned filters of several widths over fixed-length windows of a text's
UTF-8 bytes, keeps each filter's strongest response, and turns the responses into language
probabilities.  It is trained in numpy on labelled text; applied, it covers every window of
every text and averages their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.sources.landed import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


def windows_of(text: bytes, size: int = WINDOW) -> np.ndarray:
    """The text as rows of ``size`` bytes; spaces fill the last."""
    count = max(1, -(-len(text) // size))
    return np.frombuffer(text.ljust(count * size), np.uint8).reshape(count, size)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


@dataclass
class ByteConvNet:
    """``filters[i]`` has shape (width, 256, filters): a one-hot convolution as table rows."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, windows: np.ndarray, labels: np.ndarray, languages: list[str], filters: int = 12, steps: int = 1200, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Adam on the cross entropy; through a maximum only the winning position learns.

        Every window is used once at least, and at most ``epochs`` times while ``steps`` last.
        """
        rng = np.random.default_rng(seed)
        net = cls(
            languages,
            [rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32) for width in WIDTHS],
            rng.normal(0, 0.1, (len(WIDTHS) * filters, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )
        weights = [*net.filters, net.dense, net.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(max(1, min(epochs, steps * batch // len(windows)))):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                chosen = order[at : at + batch]
                for weight, slope, mean, square in zip(weights, net._slopes(windows[chosen], labels[chosen]), means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return net

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(x))
        peaks, places = [], []
        for table in self.filters:
            span = x.shape[1] - len(table) + 1
            response = sum(table[k][x[:, k : k + span]] for k in range(len(table)))
            places.append(response.argmax(1))
            peaks.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        features = np.maximum(np.concatenate(peaks, 1), 0)
        error = _softmax(features @ self.dense + self.bias)
        error[rows, y] -= 1
        error /= len(x)
        back = (error @ self.dense.T) * (features > 0)
        slopes, width = [], self.filters[0].shape[2]
        for i, (table, place) in enumerate(zip(self.filters, places, strict=True)):
            slope = np.zeros_like(table)
            for k in range(len(table)):
                np.add.at(slope[k], (x[rows[:, None], place + k], np.arange(width)[None]), back[:, i * width : (i + 1) * width])
            slopes.append(slope)
        return [*slopes, features.T @ error, error.sum(0)]

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Filters summed over pairs of neighbouring bytes: half the lookups when applied."""
        joined = []
        for table in self.filters:
            pairs = [(table[k][:, None] + table[k + 1][None]).reshape(65536, -1) for k in range(0, len(table) - 1, 2)]
            joined.append(pairs + ([table[-1]] if len(table) % 2 else []))
        return joined

    def probabilities(self, x: np.ndarray, tables: list[list[np.ndarray]], chunk: int = 256) -> np.ndarray:
        parts = []
        for at in range(0, len(x), chunk):
            part = x[at : at + chunk]
            pairs = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            peaks = []
            for width, lookups in zip(WIDTHS, tables, strict=True):
                span = part.shape[1] - width + 1
                response = lookups[0].take(pairs[:, :span], 0)
                for k, table in enumerate(lookups[1:], 1):
                    response += table.take((pairs if len(table) > 256 else part)[:, 2 * k : 2 * k + span], 0)
                peaks.append(response.max(1))
            parts.append(_softmax(np.maximum(np.concatenate(peaks, 1), 0) @ self.dense + self.bias))
        return np.concatenate(parts)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score of each text; ``und`` without a score if it has no letter."""
        tables = self.pair_tables()
        rows: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        held: list[tuple[int, np.ndarray]] = []

        def decide() -> None:
            scores = self.probabilities(np.concatenate([x for _, x in held]), tables)
            starts = np.cumsum([0, *(len(x) for _, x in held[:-1])])
            for (i, x), total in zip(held, np.add.reduceat(scores, starts), strict=True):
                mean = total / len(x)
                rows[i] = (self.languages[int(mean.argmax())], float(min(1.0, mean.max())))
            held.clear()

        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                held.append((i, windows_of(text.encode())))
                if sum(len(x) for _, x in held[-64:]) > 4096 or len(held) >= 1024:
                    decide()
        if held:
            decide()
        return pd.DataFrame(rows, columns=["lang_pred", "score"])


def train_on(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 500) -> ByteConvNet | None:
    """A network fitted on the whole texts of at most ``per_language`` rows of each language.

    Rows are drawn by a hash of their id and text; the driver gets their texts.  Null languages and
    texts without words are left out; without any labelled text there is no network.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\S")).select(F.col(lang).alias("lang"), F.xxhash64(F.col(id), F.col(text)).alias("draw"), F.col(text).alias("text"))
    # A language's share of the draws that holds several times the rows needed, so that ranking sees few.
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    near = rows.join(F.broadcast(counts), "lang").where(F.col("draw") / 2.0**64 + 0.5 < 4.0 * per_language / F.col("n")).dropDuplicates(["lang", "draw"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = near.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("lang", "rank").select("lang", "text").toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    windows = [windows_of(text.encode()) for text in sample["text"]]
    labels = np.repeat(sample["lang"].map(languages.index).to_numpy(), [len(w) for w in windows])
    return ByteConvNet.train(np.concatenate(windows), labels, languages)


def identify_language(docs: DataFrame, labelled: DataFrame, text: str = "text", into: str = "language", **training) -> DataFrame:
    """``docs`` with the struct column ``into`` of ``lang_pred`` and ``score``.

    ``labelled`` has the columns that ``train_on`` reads.  The prediction looks at the text
    alone.  Null texts and texts without a letter get ``und`` with score 0, as does every text
    if nothing was labelled.  A column already named ``into`` is replaced.
    """
    net = train_on(labelled, **training)
    if net is None:
        return docs.withColumn(into, F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield net.predict(texts)

    return docs.withColumn(into, predict(F.col(text)))


def is_held_out(id: Column) -> Column:
    """One document in four, by its id, is kept from training to measure accuracy."""
    return F.crc32(id.cast("string").cast("binary")) % 4 == 2


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).withColumn("held_out", is_held_out(F.col("doc_id")))
    found = identify_language(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")
