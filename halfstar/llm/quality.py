"""Classify document quality using k-nearest neighbours in a latent semantic (LSA) space."""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.frames import batched_udf, per_text_udf, utf8
from halfstar.llm.hashing import word_hashes
from halfstar.sources.scratch import drop_materialized, materialize

# Number of feature-hashing slots for words, word shapes and punctuation sequences.
# The last two features count consecutive word repeats and word repeats anywhere in the text.
WORD_SLOTS = 1024
SHAPE_SLOTS = 512
MARK_SLOTS = 254
N_TERMS = WORD_SLOTS + SHAPE_SLOTS + MARK_SLOTS + 2

NEIGHBOURS = 7

# Number of documents per matrix multiplication against all training examples.
BLOCK_ROWS = 64

# Number of training examples per task when fitting the latent space.
EXAMPLES_PER_TASK = 1024

_LOWER = string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100))
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWER + _UPPER + _DIGITS, b"a" * len(_LOWER) + b"A" * 26 + b"0" * 10
)
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, and the labelled unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
    ) -> "QualityModel":
        """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality` of 0 or 1).

        IDF weights are computed over all documents. The latent space and training vectors come
        from a deterministic sample of at most `max_examples` labelled documents, which limits the
        broadcast model to about `(max_examples + N_TERMS) * dimensions` values. The examples'
        much larger term vectors stay on the executors.

        Labels are ignored if they are null, have no matching document or belong to a text with no
        words. Multiple labels for the same id are averaged, and duplicate rows count once.
        """
        weights = _compute_idf(docs)
        examples = _sample_training_examples(docs, labels, max_examples)
        axes = _truncated_svd(examples, weights, dimensions)
        projected = examples.mapInArrow(
            partial(_project_examples, weights, axes),
            "lot long, quality double, vector binary",
        )
        train_table = projected.toArrow().sort_by("lot")
        drop_materialized(examples)
        vectors = np.frombuffer(b"".join(train_table["vector"].to_pylist())).reshape(
            -1, axes.shape[1]
        )
        return cls(weights[:, None] * axes, vectors, train_table["quality"].to_numpy())

    def score(self, docs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
        """Add `score`, the cosine-weighted mean label of the `neighbours` nearest examples.

        Reads only `text`, in full, and requires no shuffle. Examples tied with the k-th neighbour
        are included. A text with no similar examples, such as a null or empty one, gets the mean
        of all labels, or 0.5 if there are none. Duplicate rows are kept and get the same score.
        """
        return docs.withColumn("score", self.scorer(docs.sparkSession, neighbours))

    def scorer(self, spark: SparkSession, neighbours: int = NEIGHBOURS) -> Column:
        """Return a column expression that scores `text`, for example for use in a filter."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_batch(texts: list[bytes]) -> np.ndarray:
            return QualityModel(*broadcast_model.value).votes(texts, neighbours)

        return batched_udf(score_batch, "double")(utf8())

    def votes(self, texts: Sequence[bytes], neighbours: int) -> np.ndarray:
        """Score a batch of texts using exact cosine similarity to every training example."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        k = min(neighbours, len(self.labels))
        for start in range(0, len(texts), BLOCK_ROWS):
            terms = np.stack(
                [term_weights(text) for text in texts[start : start + BLOCK_ROWS]]
            )
            cosines = _normalize_rows(terms @ self.projection) @ self.vectors.T
            thresholds = np.maximum(
                np.partition(cosines, -k, axis=1)[:, -k] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbour_idx = np.divmod(
                np.flatnonzero(cosines >= thresholds[:, None]), len(self.labels)
            )
            weights = cosines[rows, neighbour_idx]
            total_weight = np.bincount(rows, weights, len(terms))
            weighted_sum = np.bincount(
                rows, weights * self.labels[neighbour_idx], len(terms)
            )
            np.divide(
                weighted_sum,
                total_weight,
                out=scores[start : start + len(terms)],
                where=total_weight > 0,
            )
        # Round off floating-point noise, which depends on the other rows in the matrix product.
        return scores.round(9)


def is_held_out(column: str = "doc_id") -> Column:
    """Return whether an id is in the 25% holdout set used for evaluation. False for null ids."""
    return (F.crc32(F.col(column).cast("string")) % 4).eqNullSafe(2)


def term_weights(text: bytes) -> np.ndarray:
    """Return the square root of each term count, keeping proportions stable across text lengths."""
    words = word_hashes(text.split())
    shapes = text.translate(_WORD_SHAPE_TABLE, _UTF8_CONTINUATION_BYTES)
    feature_groups = (
        (words, WORD_SLOTS),
        (word_hashes(shapes.split()), SHAPE_SLOTS),
        (word_hashes(shapes.translate(None, b"aA0").split()), MARK_SLOTS),
    )
    counts = [
        np.bincount((hashes % n).view(np.int64), minlength=n)
        for hashes, n in feature_groups
    ]
    repeat_counts = [
        np.count_nonzero(seq[1:] == seq[:-1]) for seq in (words, np.sort(words))
    ]
    return np.sqrt(np.concatenate([*counts, repeat_counts], dtype=np.float32))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    partial_counts = docs.select(utf8()).mapInArrow(
        _count_document_frequencies, "term long, n long"
    )
    counts = np.zeros(N_TERMS + 1)
    for term, n in partial_counts.groupBy("term").sum("n").collect():
        counts[term] = n
    return 1 + np.log((1 + counts[N_TERMS]) / (1 + counts[:N_TERMS]))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-term document frequencies, followed by its total document count."""
    counts = np.zeros(N_TERMS + 1, np.int64)
    for batch in batches:
        counts[N_TERMS] += batch.num_rows
        for text in batch[0]:
            counts[:N_TERMS] += term_weights(text.as_py()) > 0
    yield pa.record_batch({"term": np.arange(len(counts)), "n": counts})


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Materialize `terms` and `quality` for up to `limit` labelled documents.

    Sampling is deterministic, using the hash in `lot` as the sort key.
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    terms = per_text_udf(term_weights, "array<float>")("text").alias("terms")
    examples = (
        texts.select("doc_id", "quality", terms)
        .filter("array_max(terms) > 0")
        .distinct()
    )
    # One id can map to multiple texts, so apply the limit again.
    keyed_examples = examples.select(
        F.xxhash64("doc_id", "terms").alias("lot"), "quality", "terms"
    )
    n_partitions = max(1, math.ceil(limit / EXAMPLES_PER_TASK))
    return materialize(
        keyed_examples.orderBy("lot").limit(limit).repartition(n_partitions)
    )


def _truncated_svd(
    examples: DataFrame, weights: np.ndarray, dimensions: int, n_iter: int = 12
) -> np.ndarray:
    """Compute a basis for the term matrix's top right singular vectors by subspace iteration."""
    axes = np.random.default_rng(0).standard_normal((N_TERMS, dimensions))
    for _ in range(n_iter):
        partials = examples.mapInArrow(
            partial(_gram_product, weights, axes), "product binary"
        )
        product = sum(
            (np.frombuffer(buf) for (buf,) in partials.collect()), np.zeros(axes.size)
        )
        axes = np.linalg.qr(product.reshape(axes.shape)).Q
    return axes


def _gram_product(
    weights: np.ndarray, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply a partition's Gram matrix by `axes` without forming the Gram matrix explicitly."""
    product = sum(
        tfidf.T @ (tfidf @ axes) for _, tfidf in _tfidf_blocks(batches, weights)
    )
    if np.any(product):
        yield pa.record_batch({"product": [product.tobytes()]})


def _project_examples(
    weights: np.ndarray, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each example's terms with its unit `vector` in the latent space."""
    for block, tfidf in _tfidf_blocks(batches, weights):
        vectors = [vector.tobytes() for vector in _normalize_rows(tfidf @ axes)]
        yield pa.record_batch(
            {"lot": block["lot"], "quality": block["quality"], "vector": vectors}
        )


def _tfidf_blocks(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of up to `BLOCK_ROWS` examples with their L2-normalized TF-IDF rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            terms = block["terms"].flatten().to_numpy().reshape(-1, N_TERMS)
            yield block, _normalize_rows(terms * weights)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
