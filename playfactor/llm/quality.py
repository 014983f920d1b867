"""A quality classifier that pools random-indexing word vectors per document and scores them with a small network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from playfactor.kernels.arrow import from_matrix, to_ragged
from playfactor.llm.batches import iter_text_slices
from playfactor.llm.frames import bounded_sample, select_texts_with_id, text_or_empty
from playfactor.llm.network import Network, fit_network
from playfactor.llm.random_indexing import (
    POOLED_DIMENSIONS,
    fit_context_vectors,
    pool_word_vectors,
)

ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A picklable quality classifier of about 8 MB, regardless of corpus size. Scores depend only on the text."""

    contexts: np.ndarray
    network: Network

    def probability(self) -> Column:
        """Return the calibrated probability that ``text`` is high quality. Null and empty texts get the same score."""

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                yield pa.array(
                    self.network.probabilities(pool_word_vectors(texts, self.contexts))
                )

        return predict_quality(text_or_empty())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` columns; ``predicted`` is 1 when the score is at least 0.5."""
        scored = docs.withColumn("score", self.probability())
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be high quality, with their columns unchanged."""
        return docs.filter(self.probability() >= ACCEPTANCE_THRESHOLD)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on at most ``max_examples`` labelled documents.

    Examples are sampled by a hash of ``doc_id``. Labels other than 0 and 1, and labels with no matching
    document, are ignored. If an id has multiple labels, the minimum is used. Duplicate documents count as
    separate examples. With no examples, every text scores 0.5 and is accepted.
    """
    context_vectors = fit_context_vectors(docs)

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield from_matrix(pool_word_vectors(texts, context_vectors))

    texts = select_texts_with_id(docs)
    valid_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    examples = (
        texts.join(broadcast(bounded_sample(valid_labels, max_examples)), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .orderBy("doc_id", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        to_ragged(examples["features"])[1].to_numpy().reshape(-1, POOLED_DIMENSIONS)
    )
    return QualityModel(
        context_vectors, fit_network(features, examples["label"].to_numpy(), seed)
    )
