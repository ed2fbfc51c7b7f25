"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, so it can detect that an insult and the name
of a group are harmless separately but toxic together. Spark hashes and counts the terms in a bounded sample of
labelled documents, the model is fitted to that sample, and scoring is a single pass over the corpus with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from tallyforge.llm.factorization import (
    NUM_FACTORS,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tallyforge.llm.texts import (
    TokenizedTexts,
    chunked_udf,
    distinct_pairs,
    lengths_to_offsets,
    sanitize_text,
)
from tallyforge.runtime import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
# Word prefixes also count as terms, so that the model generalizes across different forms of a word.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Critical value of the G statistic at p = 0.01.
CHI_SQUARE_THRESHOLD = 6.63
# Terms with at least this document frequency are kept even if not predictive alone, as their interactions may be.
COMMON_TERM_FRACTION = 0.05

_LOG_RATIO_PER_UNIT = 3.0
# Standard errors subtracted from a term's log ratio, because many rare terms correlate with toxicity by chance.
_DOUBT = 2.5
# Cap the combined weight of a text's common terms at this many terms, so that padding has little effect.
_CONTEXT_TERMS = 10


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct 32-bit hashes of each text's lowercased words and their stems."""
    tokenized = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    forms = [
        tokenized.vocabulary,
        *(
            pc.utf8_slice_codeunits(tokenized.vocabulary, 0, length)
            for length in STEM_LENGTHS
        ),
    ]
    word_doc_indices, word_ids = distinct_pairs(tokenized.owners(), tokenized.codes)
    hashes = [
        np.fromiter(
            map(xxhash.xxh32_intdigest, form.to_numpy(zero_copy_only=False)), np.int64
        )[word_ids]
        for form in forms
    ]
    doc_indices, terms = distinct_pairs(
        np.tile(word_doc_indices, len(forms)), np.concatenate(hashes)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
        terms.astype(np.int32),
    )


@dataclass(frozen=True)
class TermFeatures:
    """The terms selected as features: their sorted `hashes` and each term's toxicity weight (`evidence`)."""

    hashes: np.ndarray
    evidence: np.ndarray

    def columns_of(self, terms: pa.ListArray) -> pa.ListArray:
        """Map each document's term hashes to feature indices, dropping unknown terms."""
        feature_indices = pc.index_in(terms.flatten(), pa.array(self.hashes))
        doc_indices = (
            terms.value_parent_indices().filter(feature_indices.is_valid()).to_numpy()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(terms))),
            feature_indices.drop_null(),
        )

    def rows_of(self, feature_indices: pa.ListArray) -> SparseRows:
        """Build sparse feature rows. Each term gets the larger of its evidence and a length-normalized context weight."""
        lengths = feature_indices.value_lengths().to_numpy()
        flat_indices = feature_indices.flatten().to_numpy()
        context_weights = (_CONTEXT_TERMS / np.maximum(lengths, _CONTEXT_TERMS)).astype(
            np.float32
        )
        return SparseRows(
            lengths_to_offsets(lengths),
            flat_indices,
            np.maximum(
                self.evidence[flat_indices], np.repeat(context_weights, lengths)
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its term features. Scores depend only on the document text."""

    inputs: TermFeatures
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            rows = self.inputs.rows_of(self.inputs.columns_of(_hash_terms(texts)))
            return self.machine.predict(rows)

        return chunked_udf(predict_probabilities, "double")(text)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize a deduplicated, hash-based sample of at most `max_rows` rows with columns `toxic` and `terms`."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    hashed = deduplicated.select(
        "toxic", chunked_udf(_hash_terms, "array<int>")("text").alias("terms")
    )
    return materialize(hashed.distinct())


def _select_features(sample: DataFrame) -> TermFeatures:
    """Select the terms that are significantly more frequent in toxic documents, plus all common terms."""
    num_docs, num_toxic = sample.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    num_clean = num_docs - num_toxic
    toxic = col("toxic")
    clean = col("clean")
    term_counts = (
        sample.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean"))
    )

    def entropy(*counts: Column) -> Column:
        return sum(
            when(count > 0, -count * log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    total_entropy = entropy(lit(num_toxic), lit(num_clean))
    g_statistic = 2 * (
        total_entropy
        - entropy(toxic, clean)
        - entropy(num_toxic - toxic, num_clean - clean)
    )
    log_ratio = log((toxic + 0.5) / (num_toxic + 0.5)) - log(
        (clean + 0.5) / (num_clean + 0.5)
    )
    log_ratio_lower_bound = log_ratio - _DOUBT / sqrt(toxic + 0.5)
    is_significant = (g_statistic >= CHI_SQUARE_THRESHOLD) & (log_ratio_lower_bound > 0)
    evidence = (
        when(is_significant, (log_ratio_lower_bound / _LOG_RATIO_PER_UNIT) ** 2)
        .otherwise(0.0)
        .cast("float")
    )
    selected_terms = term_counts.where(
        is_significant | (toxic + clean >= max(2, COMMON_TERM_FRACTION * num_docs))
    ).select("term", evidence)
    return TermFeatures(
        *(
            column.to_numpy()
            for column in selected_terms.toArrow().sort_by("term").columns
        )
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_rows` labelled documents. `labels` has `doc_id` and `toxic`.

    Labels with a null id or value are ignored. An id with conflicting labels counts as toxic, and an id with several
    texts contributes only one. With no labelled documents, the model classifies nothing as toxic.
    """
    sample = _sample_training_data(documents, labels, max_rows)
    features = _select_features(sample)

    @arrow_udf("array<int>")
    def encode_terms(terms: pa.Array) -> pa.Array:
        return features.columns_of(terms)

    encoded = sample.select(
        xxhash64("terms", "toxic").alias("order"),
        "toxic",
        encode_terms("terms").alias("columns"),
    )
    table = encoded.toArrow().sort_by("order")
    rows = features.rows_of(table["columns"].combine_chunks())
    return ToxicityModel(
        features,
        fit_factorization_machine(
            rows, table["toxic"].to_numpy(), len(features.hashes), factors
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1. Null or empty text scores the same as text with no known terms."""
    return documents.withColumn("score", model.score(sanitize_text()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.where(model.score(sanitize_text()) < threshold)
