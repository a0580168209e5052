"""The language of a text by its nearest centroid.

A text is a vector of its letter trigrams, weighted by TF-IDF and of length one. Each language has
several centroids, found by clustering labelled texts, since one language's texts differ in kind. The
nearest centroid by cosine names the language; a text far from all centroids is rejected. Short texts
are never close to a centroid, so what counts as far depends on how many different trigrams a text has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.words import HASHED_BYTES, chunks, in_small_batches, utf8

BUCKETS = 4096
CENTROIDS = 4
ROWS_PER_LANGUAGE = 600
UNDETERMINED = "und"

# Text lengths, in different trigrams, for which a language's usual similarity is measured, and the texts that takes.
_LENGTHS = 2 ** np.arange(2, 11)
_ENOUGH = 20
# The share of the usual similarity below which a text is far, and the same where too few texts tell what is usual.
_FAR = 0.7
_FAR_FROM_FEW = 0.2
_SPACE = 0x20
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: its counts of byte trigrams within words, by hash bucket."""
    data, bounds = utf8(texts)
    letters = np.r_[_LETTERS[data], np.uint8(_SPACE), np.uint8(_SPACE)].astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    hashed = ((first * np.uint32(65599) + middle) * np.uint32(65599) + last) * np.uint32(2654435761) >> np.uint32(20)
    inside = middle != _SPACE
    inside[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.bincount(text[inside] * BUCKETS + hashed[inside], minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, the language of each, the similarity below which each rejects by text length, and trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's nearest centroid, its cosine, and whether that is too low for a text of this length."""
        near, lengths = [np.zeros((0, len(self.languages)), np.float32)], [np.zeros(0, np.int64)]
        for _, some in chunks(texts, HASHED_BYTES):
            counts = trigram_counts(some)
            near.append(_weighted(counts, self.idf) @ self.centroids.T)
            lengths.append((counts > 0).sum(1))
        cosines = np.concatenate(near)
        best = cosines.argmax(1)
        cosine = cosines[np.arange(len(best)), best].clip(0, 1)
        length = np.searchsorted(_LENGTHS[1:], np.concatenate(lengths), "right")
        return best, cosine, cosine < self.least[best, length]


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from spread-out starting points."""
    centers = vectors.mean(0, keepdims=True)
    while len(centers) < min(k, len(vectors)):
        centers = np.r_[centers, vectors[[(vectors @ centers.T).max(1).argmin()]]]
    for _ in range(10):
        own = (vectors @ centers.T).argmax(1)
        centers = np.array([vectors[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centers)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers


def _least_similar(counts: np.ndarray, idf: np.ndarray, centroids: int) -> list[float]:
    """The similarity below which a language rejects a text, for each of ``_LENGTHS``.

    Half of the language's texts, thinned to that length, are compared with centroids of the other half.
    """
    found = _clusters(_weighted(counts[::2], idf), centroids)
    usual = lambda some: float(np.quantile((_weighted(some, idf) @ found.T).max(1), 0.01))
    least = [_FAR_FROM_FEW * usual(counts)]
    others = counts[1::2]
    trigrams = (others > 0).sum(1, keepdims=True)
    draw = np.random.default_rng(1)
    for length in _LENGTHS:
        long = trigrams[:, 0] >= length
        least.append(_FAR * usual(others[long] * (draw.random(others[long].shape) < length / trigrams[long])) if long.sum() >= _ENOUGH else least[-1])
    return least[1:]


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``), about ``rows_per_language`` texts of each language.

    The texts are chosen by a hash of ``doc_id``. Rows without a language or text are left out. A
    centroid rejects texts much less similar to it than all but the oddest texts of its language and
    of their length. Without labelled rows the model knows no language.
    """
    labelled = in_small_batches(labelled).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, len(_LENGTHS)), np.float32), np.ones(BUCKETS, np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= F.element_at(share, F.col("lang")) * 1_000_000)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([c.astype(np.uint16).tobytes() for _, some in chunks(texts, HASHED_BYTES)
                         for c in np.minimum(trigram_counts(some), 65535)], pa.binary())

    rows = chosen.select("lang", counted("text").alias("counts")).toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
    langs = np.array(rows["lang"].to_pylist())
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = _weighted(counts, idf)
    names, centers, least = [], [], []
    for lang in sorted(set(langs)):
        found = _clusters(vectors[langs == lang], centroids)
        names += [str(lang)] * len(found)
        centers.append(found)
        least += [_least_similar(counts[langs == lang], idf, centroids)] * len(found)
    return LanguageModel(names, np.concatenate(centers).astype(np.float32), np.array(least, np.float32), idf)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: ``lang``, ``score`` (0 to 1, the cosine) and ``rejected``.

    Null texts and texts without a letter are :data:`UNDETERMINED`, score 0 and rejected. Rejected
    texts otherwise keep the nearest language as a guess. A model without languages rejects no text
    that has a letter, and names none.
    """
    unknown = lambda rejected: F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(rejected).alias("rejected"))
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return F.when(has_letter, unknown(False)).otherwise(unknown(True))

    @F.arrow_udf("struct<lang string, score double, rejected boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, cosine, far = model.nearest(texts)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(cosine.astype(np.float64)), pa.array(far)],
            ["lang", "score", "rejected"])
    return F.when(has_letter, nearest(text)).otherwise(unknown(True))
