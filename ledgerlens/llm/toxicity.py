"""Predict categories of toxicity one after another.

Labels often say only whether a document is toxic, not how. The kinds are then found
in the labelled documents: toxic ones that share telling terms form a kind.

Each category has a linear model over the terms of a text and over the
probabilities of the categories before it, so a later category can build on an
earlier one. While training, those earlier probabilities come from models that
did not see the document, as they will for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import (SliceHash, lower_ascii, read_table, row_blocks, saved, term_spans,
                                   text_buffer)

# Labelled documents to learn from, picked by a hash of their id.
SAMPLE_DOCUMENTS = 6000
MAX_TERMS = 700
FOLDS = 3
THRESHOLD = 0.5
# Kinds of toxicity to look for where the labels don't name any.
KINDS = 2
# Words of one stem also share a feature: their first bytes.
STEM_BYTES = 6


def term_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes per term, for the term and for its stem, and the hashes before each row."""
    starts, stops, rows = term_spans(data, offsets)
    hashed = SliceHash(lower_ascii(data))
    stems = hashed(starts, np.minimum(stops, starts + STEM_BYTES)) * np.uint64(3)
    both = np.stack([hashed(starts, stops), stems], axis=1).ravel()
    return both.view(np.int64), 2 * rows


def terms_of(docs: DataFrame) -> DataFrame:
    """(doc_id, terms): the different hashed terms of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            terms = []
            for a, b in row_blocks(offsets):
                codes, rows = term_codes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                terms += [np.unique(codes[i:j]) for i, j in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(terms, pa.list_(pa.int64()))], names=["doc_id", "terms"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, terms array<long>")


def telling_terms(labelled: DataFrame, toxic: str, most: int = MAX_TERMS) -> np.ndarray:
    """The terms whose documents differ most from the rest in their share of toxic ones."""
    share = labelled.agg(F.avg(toxic)).first()[0] or 0.0
    found, bad = F.count("*"), F.sum(toxic)
    gain = (bad - found * share) ** 2 / (found * share * (1 - share) + 1)
    best = (labelled.select(F.explode("terms").alias("term"), toxic).groupBy("term")
            .agg(gain.alias("gain"), found.alias("n")).where("n >= 3 and gain > 0")
            .orderBy(F.desc("gain"), "term").limit(most))
    return np.sort(np.array([r["term"] for r in best.select("term").collect()], np.int64))


def toxic_kinds(x: np.ndarray, toxic: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """A 0/1 column per kind: groups of toxic documents with like telling terms (k-means).

    Terms count by how much more often toxic documents have them than others.
    """
    bad = np.flatnonzero(toxic > 0)
    found = np.zeros((len(x), kinds), np.float32)
    if not len(bad) or not kinds or not x.shape[1]:
        return found
    excess = np.maximum(x[bad].mean(axis=0) - x[toxic == 0].mean(axis=0), 0) if len(bad) < len(x) else 1.0
    points = x[bad] * excess
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    # start with equal parts along the direction in which they differ most
    spread = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][0]
    group = np.argsort(np.argsort(points @ spread, kind="stable")) * kinds // len(points)
    centers = np.stack([points[group == k].mean(axis=0) if (group == k).any() else points[0] for k in range(kinds)])
    for _ in range(50):
        group = np.argmax(points @ centers.T / np.maximum(np.linalg.norm(centers, axis=1), 1e-9), axis=1)
        new = np.stack([points[group == k].mean(axis=0) if (group == k).any() else centers[k] for k in range(kinds)])
        if np.allclose(new, centers):
            break
        centers = new
    found[bad, group] = 1
    return found


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 3e-4) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rate = 4.0 / max(float(np.einsum("ij,ij->", x, x)) / len(x), 1.0)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (_chance(x @ ahead) - y) / len(x) + decay * ahead
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class ToxicityChain:
    """Linear models of the categories, in order."""

    def __init__(self, telling: np.ndarray, terms: Sequence[np.ndarray], labels: np.ndarray,
                 kinds: int = 0, folds: int = FOLDS):
        """``telling`` are the terms to go by. ``kinds`` found kinds come before the labels' categories."""
        n, self.terms = len(terms), telling
        rows = np.repeat(np.arange(n), [len(t) for t in terms])
        x = self.matrix(rows, np.concatenate([np.asarray(t, np.int64) for t in terms]), n)
        labels = np.hstack([toxic_kinds(x, labels[:, -1], kinds), labels])
        fold = np.arange(n) % folds
        self.weights = []
        for category in labels.T:
            outside = np.zeros(n, np.float32)
            for k in range(folds):
                outside[fold == k] = self._predict(fit_linear(x[fold != k], category[fold != k]), x[fold == k])
            self.weights.append(fit_linear(x, category))
            x = np.hstack([x, 4 * outside[:, None]])

    def matrix(self, rows: np.ndarray, flat: np.ndarray, n: int) -> np.ndarray:
        """One row per document with 1 for each telling term that it has."""
        x = np.zeros((n, len(self.terms)), np.float32)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, flat), len(self.terms) - 1)
            hit = self.terms[at] == flat
            x[rows[hit], at[hit]] = 1
        return x

    @staticmethod
    def _predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        return _chance(x @ weights[:-1] + weights[-1])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of every category for each row of a term matrix."""
        found = []
        for weights in self.weights:
            found.append(self._predict(weights, x))
            x = np.hstack([x, 4 * found[-1][:, None]])
        return np.stack(found, axis=1)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], kinds: int = 0,
          sample: int = SAMPLE_DOCUMENTS) -> ToxicityChain | None:
    """Fit the chain on at most ``sample`` labelled documents; None without any.

    ``labels`` has doc_id and a 0/1 column per category; rows with a null are
    left out. ``kinds`` are found among the documents of the last category.
    """
    picked = (labels.dropna(subset=["doc_id", *categories])
              .select(F.col("doc_id").alias("_labelled"), *[F.col(c).cast("int").alias(c) for c in categories])
              .dropDuplicates(["_labelled"]).orderBy(F.xxhash64("_labelled"), "_labelled").limit(sample))
    ids = F.broadcast(picked)  # at most ``sample`` rows
    texts = docs.select("doc_id", "text").join(ids.select("_labelled"), F.col("doc_id") == F.col("_labelled"))
    labelled = saved(terms_of(texts).join(ids, F.col("doc_id") == F.col("_labelled")))
    telling = telling_terms(labelled.withColumn("_any", F.greatest(*categories, F.lit(0))), "_any")
    known = F.array_intersect("terms", F.array(*map(F.lit, telling.tolist())).cast("array<long>"))
    rows = labelled.select("doc_id", known.alias("terms"), *categories) \
        .toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    if not len(rows):
        return None
    return ToxicityChain(telling, rows["terms"].tolist(), rows[list(categories)].to_numpy(np.float32), kinds)


def score_documents(docs: DataFrame, chain: ToxicityChain | None, categories: Sequence[str],
                    threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, a probability per category and ``toxic``, for every whole text.

    ``toxic`` is whether the last category reaches the threshold. Empty and
    null texts have no terms and get the models' constants. Without a chain all
    probabilities are 0.
    """
    if chain is None:
        return docs.select("doc_id", *[F.lit(0.0).alias(f"p_{c}") for c in categories],
                           F.lit(False).alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for a, b in row_blocks(offsets):
                codes, before = term_codes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                x = known.matrix(np.repeat(np.arange(b - a), np.diff(before)), codes, b - a)
                found = known.predict(x).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), *map(pa.array, found.T),
                     pa.array(found[:, -1] >= threshold)], names=["doc_id", *names, "toxic"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {', '.join(f'{n} double' for n in names)}, toxic boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of each kind found, and a verdict, for all ``documents``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = train(docs, labels, ["toxic"], kinds=KINDS)
    return score_documents(docs, chain, [*(f"kind_{i + 1}" for i in range(KINDS)), "toxic"])
