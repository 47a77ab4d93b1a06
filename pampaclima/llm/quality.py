"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is the weighted profile of its byte pairs, which tells prose from
markup, shouting, symbol noise and repetition in any language.  A truncated
singular value decomposition of labelled profiles gives the latent space;
every document is compared with every labelled vector by exact cosine, in
blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pampaclima.llm import words

TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 16
# Labelled documents the model is fitted on at most; they are the broadcast data.
SAMPLE = 4096


def profiles(texts: pa.Array) -> np.ndarray:
    """Hashed byte-pair counts per thousand on a log scale; (n, TERMS)."""
    raw, at = words.text_bytes(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        for c in range(a, b - 1, words.PIECE):
            part = raw[c : min(b, c + words.PIECE + 1)].astype(np.uint32)
            codes = ((part[:-1] << np.uint32(8)) + part[1:]) * np.uint32(2654435761) >> np.uint32(22)
            out[i] += np.bincount(codes, minlength=TERMS)
    return np.log1p(out / np.maximum(out.sum(1, keepdims=True), 1) * 1000)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Labelled latent vectors and the projection that leads to them."""

    weights: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray

    def embed(self, profile: np.ndarray) -> np.ndarray:
        return _unit(_unit(profile * self.weights - self.mean) @ self.axes)

    def score(self, profile: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes for label 1; 0.5 without votes."""
        near = self.embed(profile) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        if not k:
            return np.full(len(profile), 0.5)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, 1).astype(float), 0) ** SHARPNESS * self.votes[best]
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1), 0.5)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """Fit on the ``docs`` (key, text) that ``labels`` (key, label 0 or 1) marks.

    At most ``sample`` labels are used, those with the smallest hash of the
    key; rows with another label or a null key are left out.  Votes of the
    rarer label count more, by the square root of the imbalance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in profiles(batch.column(1))], pa.binary())],
                names=["label", "profile"],
            )

    chosen = labels.where(f"label in (0, 1) and {key} is not null").orderBy(F.xxhash64(key), key, "label").limit(sample)
    found = (
        docs.join(F.broadcast(chosen), key)
        .select(F.col("label").cast("double"), "text")
        .mapInArrow(run, "label double, profile binary")
        .collect()
    )
    chosen = sorted(found, key=lambda r: (bytes(r["profile"]), r["label"]))
    rows = np.array([np.frombuffer(r["profile"], np.float32) for r in chosen], np.float32).reshape(-1, TERMS)
    labels = np.array([r["label"] for r in chosen], float)
    weights = (np.log((len(rows) + 1) / ((rows > 0).sum(0) + 1)) + 1).astype(np.float32)
    weighted = rows * weights
    mean = weighted.mean(0) if len(rows) else np.zeros(TERMS, np.float32)
    centred = _unit(weighted - mean)
    _, vectors = np.linalg.eigh(centred.T @ centred)
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], dtype=np.float32)
    share = np.array([max((labels == k).mean(), 1e-9) if len(rows) else 1.0 for k in (0, 1)])
    return QualityModel(weights, mean, axes, _unit(centred @ axes), labels, share[labels.astype(int)] ** -0.5)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` between 0 and 1 from the whole ``text``; higher
    means label 1 is likelier.

    Null texts count as empty, and all empty texts share one score.  Without
    labelled rows every score is 0.5.  A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            scores = np.concatenate([
                shared.value.score(profiles(batch.column(at).slice(i, 1024))) for i in range(0, batch.num_rows, 1024)
            ])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"]
            )

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))
