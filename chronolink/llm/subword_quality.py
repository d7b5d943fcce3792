"""Text quality from learned vectors of hashed words, word pairs and character n-grams.

Every n-gram of a text falls into one of ``BUCKETS`` buckets with a learned vector; the
mean of the vectors goes through a softmax layer.  Both are trained by stochastic
gradient descent.  Two equal words in a row share one bucket, whatever the word, so
that repetition shows in any language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import whole_text
from chronolink.llm.labelled import labelled_sample
from chronolink.llm.text_arrays import Block, blocks, mixed

BUCKETS, WIDTH = 1 << 16, 8
#: Bytes in a character n-gram.
GRAMS = (2, 4)
#: Whole texts of each class that the vectors are trained on.
MOST_EXAMPLES = 1500
EPOCHS, BATCH, RATE = 12, 16, 4.0


class Model(NamedTuple):
    """Bucket vectors and output layer (one column for each class)."""

    vectors: np.ndarray
    output: np.ndarray

    def slopes(self) -> np.ndarray:
        """What one n-gram of each bucket adds to the log odds; the mean of vectors is linear."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def _buckets(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the buckets in text order, and where each text's begin and end."""
    sums = block.running_hash()
    starts, ends = block.words()
    words = block.span_hashes(sums, starts, ends)
    bounds = block.bounds(starts)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    yield words >> shift, np.stack([bounds[:-1], bounds[1:]])
    yield mixed(words[1:] ^ words[:-1]) >> shift, np.stack([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 1)])
    for n in GRAMS:
        at = np.arange(max(0, len(block.data) - n + 1))
        yield block.span_hashes(sums, at, at + n) >> shift, np.stack(
            [np.minimum(block.offsets[:-1], len(at)), np.clip(block.offsets[1:] - n + 1, np.minimum(block.offsets[:-1], len(at)), len(at))])


def train(examples: Iterable[tuple[str, int]], seed: int = 7) -> Model:
    """Vectors and output layer that tell the classes apart; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    texts, labels = map(list, zip(*examples)) if examples else ([], [])
    bags = []
    for text in texts:
        block = next(blocks(pa.array([text])))
        found, counts = np.unique(np.concatenate([x for x, _ in _buckets(block)]), return_counts=True)
        bags.append((found.astype(np.int64), (counts / max(1, counts.sum())).astype(np.float32)))
    labels = np.array(labels, np.int64)
    weight = 0.5 * len(labels) / np.maximum(1, np.bincount(labels, minlength=2)) if len(labels) else None
    steps, step = EPOCHS * -(-len(bags) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for rows in np.split(order, range(BATCH, len(order), BATCH)) if len(order) else []:
            ids = np.concatenate([bags[i][0] for i in rows])
            shares = np.concatenate([bags[i][1] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            parts = vectors[ids] * shares[:, None]
            means = np.stack([np.bincount(owner, parts[:, k], len(rows)) for k in range(WIDTH)], axis=1)
            scores = means @ output
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            error = (chances - np.eye(2)[labels[rows]]) * weight[labels[rows], None]
            rate = RATE * (1 - step / steps)
            back = (error @ output.T).astype(np.float32)
            output -= (rate / len(rows) * means.T @ error).astype(np.float32)
            np.subtract.at(vectors, ids, rate * shares[:, None] * back[owner])
            step += 1
    return Model(vectors, output)


def score_texts(texts: pa.Array, slopes: np.ndarray) -> np.ndarray:
    """Chance of class 1 for each text; a text without any n-gram gets one half."""
    out = np.zeros(len(texts))
    for block in blocks(texts):
        total, count = np.zeros(block.last - block.first), np.zeros(block.last - block.first)
        for buckets, (first, last) in _buckets(block):
            sums = np.concatenate([[0.0], np.cumsum(slopes[buckets], dtype=np.float64)])
            total += sums[last] - sums[first]
            count += last - first
        out[block.first:block.last] = 1 / (1 + np.exp(-total / np.maximum(1, count)))
    return out


def learn_from(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
               text_col: str = "text") -> Model:
    """A model trained on a sample of at most ``MOST_EXAMPLES`` labelled texts of each class."""
    return train(labelled_sample(docs, labels, label, MOST_EXAMPLES, id_col, text_col))


def score_quality(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, the chance from 0 to 1 that the text is a good one.

    The whole text counts.  Null and empty texts get one half.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model.slopes())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(pa.Array.from_pandas(texts, type=pa.large_string()), sent.value))

    return docs.withColumn("quality_score", score(whole_text(text_col)))
