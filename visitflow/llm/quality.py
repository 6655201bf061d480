"""Document quality by the votes of the nearest labelled documents.

A text becomes a vector of weighted terms: hashed character trigrams, and hashed
pairs of neighbouring words. A pair's term follows from the difference of the
two words' hashes, so all pairs of equal words share one term, whatever the word.
A singular value decomposition of the labelled sample gives the latent
directions. Every document is compared with all labelled vectors by exact
cosines, in blocks, and the nearest ones vote with their similarity as weight.

The labelled vectors are at most about ``2 * SAMPLE`` rows of ``DIMENSIONS``
numbers, about 1 MB, and go to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from visitflow.llm.common import labelled_sample, score_texts
from visitflow.llm.shingles import mix, word_hashes

SAMPLE, DIMENSIONS, NEIGHBOURS = 2_500, 64, 15
_TRIGRAMS, _PAIRS = 2_048, 64


def terms(text: str) -> np.ndarray:
    """Weights of the text's terms, before they are weighted by rarity."""
    out = np.zeros(_TRIGRAMS + _PAIRS, np.float32)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8).astype(np.uint32)
    if len(data) > 2:
        codes = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        out[:_TRIGRAMS] = np.sqrt(np.bincount(codes, minlength=_TRIGRAMS) / len(codes))
    words = word_hashes(text)
    if len(words) > 1:
        pairs = (mix(words[1:] - words[:-1]) % np.uint64(_PAIRS)).astype(np.int64)
        out[_TRIGRAMS:] = np.sqrt(np.bincount(pairs, minlength=_PAIRS) / len(pairs))
    return out


class QualityModel:
    """Latent-semantic vectors of labelled texts and the projection to them."""

    def __init__(self, texts: list[str], labels: list[int]):
        self.labels = np.array(labels, np.float32)
        self.share = float(self.labels.mean()) if labels else 0.5
        if not labels:
            return
        rows = np.empty((len(texts), _TRIGRAMS + _PAIRS), np.float32)
        for row, text in zip(rows, texts, strict=True):
            row[:] = terms(text)
        self.rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + 1
        rows *= self.rarity
        # Orthogonal iteration finds the leading singular directions without the full decomposition.
        directions = np.random.default_rng(3).normal(size=(rows.shape[1], DIMENSIONS)).astype(np.float32)
        for _ in range(8):
            directions = np.linalg.qr(rows.T @ (rows @ directions))[0]
        self.directions = directions
        self.vectors = self._unit(rows @ self.directions)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> list[list]:
        """The weighted share of good neighbours; the share of good labels for a text without terms."""
        if not len(self.labels):
            return [[self.share] * len(texts)]
        rows = np.stack([terms(t) for t in texts])
        cosines = self._unit((rows * self.rarity) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** 8 + 1e-6
        votes = (weights * self.labels[near]).sum(1) / weights.sum(1)
        votes[~rows.any(1)] = self.share
        return [np.clip(votes, 0, 1).astype(float).tolist()]


def fit_quality(labelled: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from the texts of (doc_id, text) and (doc_id, quality), without the held-out fold."""
    return QualityModel(*labelled_sample(labelled, labels, "quality", SAMPLE))


def score_quality(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without text, with ``score``: how likely the quality label 1 is, from 0 to 1.

    Learns from the texts of ``labelled`` (doc_id, text) and their
    ``labels`` (doc_id, quality), without the held-out fold. Null and empty
    texts, and all texts if there are no labels, get the share of label 1.
    """
    model = fit_quality(labelled, labels)
    return score_texts(documents, "text", "score double", lambda: model.score)
