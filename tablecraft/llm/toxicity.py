"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Training minimises the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled
learning with non-negative risk estimator" (2017). The loss on clean text cannot be observed, so it
is estimated as the loss on unlabelled text minus the prior-weighted loss on toxic text.

The model is linear in term density. A term is a lowercased word or a word prefix (stem). Prefixes
let the model generalise to word forms that do not appear in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    min_by,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.batches import (
    SLICE_BYTES,
    map_in_slices,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    flatten_list_array,
)
from tablecraft.llm.simhash import FINGERPRINT_BITS, SimHash
from tablecraft.scratch import checkpoint

THRESHOLD = 0.5
STEM_LENGTHS = range(3, 8)

# Density is the count per 200 words, smoothed by adding 100 words to the text length. A single
# toxic word therefore has a large effect on a short text and almost none on a long one.
_DENSITY_WORDS, _ADDED_WORDS = 200, 100

# Candidate terms must exceed this lift in toxic text and pass a G-test at p < 0.001.
_LEAST_LIFT, _LEAST_G = 2.5, 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over terms. Terms ending in a space are whole words; all others are stems."""

    weights: dict[str, float]
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Score the full text from 0 to 1; null, empty and out-of-vocabulary texts score lowest."""
        return map_in_slices(text, lambda: self._scores, "double")

    def drop_toxic(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return rows scoring below the threshold, unchanged. Rows are scored independently."""
        return docs.filter(self.score(text_column) < threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_indices, term_ids, values = _term_densities(texts, list(self.weights))
        contributions = np.array(list(self.weights.values()))[term_ids] * values
        return pa.array(
            _sigmoid(self.bias + np.bincount(row_indices, contributions, len(texts)))
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a toxicity model on a bounded sample selected by id hash.

    Uses at most ``max_positives`` toxic and ``max_unlabelled`` unlabelled documents. Only their
    densities for at most ``max_terms`` terms are collected to the driver.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_terms: int = 1_000
    sparsity: float = 5e-5
    steps: int = 400
    learning_rate: float = 0.3

    def fit(
        self,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityModel:
        """Fit a model from confirmed toxic ids; ``prior`` is the toxic fraction of the corpus.

        All of ``docs`` is treated as unlabelled. Rows with a null id are not sampled, and duplicate
        ids keep the lowest text. With no toxic examples or a prior of 0, every score is 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"the prior {prior} is no share between 0 and 1")
        corpus = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        sample = checkpoint(
            self._sample(corpus, toxic_ids.select(col(id_column).alias("id")))
        )
        if prior == 0 or sample.filter("positive").isEmpty():
            return ToxicityModel({}, -np.inf)

        terms = self._candidate_terms(sample, prior)
        features = map_in_slices(
            "text",
            lambda: lambda texts: _to_sparse_vectors(
                len(texts), *_term_densities(texts, terms)
            ),
            "struct<terms: array<short>, values: array<float>>",
        )
        examples = sample.withColumn("features", features).select(
            "id", "positive", "features.*"
        )
        sorted_examples = examples.toArrow().sort_by(
            [("positive", "ascending"), ("id", "ascending")]
        )
        *weights, bias = self._minimise_risk(
            sorted_examples, len(terms), prior
        ).tolist()
        return ToxicityModel(
            {t: w for t, w in zip(terms, weights, strict=True) if w > 0}, bias
        )

    def _sample(self, corpus: DataFrame, toxic_ids: DataFrame) -> DataFrame:
        def sample_ids(ids: DataFrame, count: int, positive: bool) -> DataFrame:
            selected = (
                ids.dropna().distinct().orderBy(xxhash64("id"), "id").limit(count)
            )
            return selected.withColumn("positive", lit(positive))

        ids = corpus.select("id")
        positive_ids = sample_ids(
            toxic_ids.join(ids, "id", "left_semi"), self.max_positives, True
        )
        training_ids = positive_ids.union(sample_ids(ids, self.max_unlabelled, False))
        # The broadcast is bounded by max_positives + max_unlabelled rows.
        sampled = corpus.join(broadcast(training_ids), "id")
        return sampled.groupBy("id", "positive").agg(F.min("text").alias("text"))

    def _candidate_terms(self, sample: DataFrame, prior: float) -> list[str]:
        """Select the terms most significantly overrepresented in toxic documents.

        Near duplicates, identified by SimHash prefix, are counted once. Otherwise the benign
        words of one heavily duplicated toxic text would dominate the selection.
        """
        suffix_bits = (
            FINGERPRINT_BITS - (self.max_positives + self.max_unlabelled).bit_length()
        )
        simhash_prefix = shiftright(SimHash().fingerprint("text"), suffix_bits).alias(
            "family"
        )
        grouped = sample.select("*", simhash_prefix).groupBy("positive", "family")
        deduplicated = grouped.agg(min_by("text", "id").alias("text")).select(
            "positive", "text"
        )
        counts = checkpoint(
            deduplicated.mapInArrow(
                _count_document_frequencies, "term string, toxic long, others long"
            )
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
            .filter(col("toxic") > 0)
        )
        _, n_toxic, n_others = counts.filter(col("term") == "").first()

        toxic, others = col("toxic"), col("others")
        pooled_rate = (toxic + others) / (n_toxic + n_others)
        cells = [
            (toxic, n_toxic * pooled_rate),
            (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        ]
        cells += [
            (others, n_others * pooled_rate),
            (n_others - others, n_others * (1 - pooled_rate)),
        ]
        g_stat = 2 * sum(
            zeroifnull(observed * log(try_divide(observed, expected)))
            for observed, expected in cells
        )
        # Lift cannot exceed 1 / prior, so lower the threshold when the prior is high.
        has_min_lift = (
            toxic / n_toxic > min(_LEAST_LIFT, 0.5 / prior) * others / n_others
        )
        top_terms = (
            counts.filter(has_min_lift & (g_stat > _LEAST_G))
            .orderBy(g_stat.desc(), "term")
            .limit(self.max_terms)
        )
        return [row.term for row in top_terms.collect()]

    def _minimise_risk(
        self, examples: pa.Table, n_terms: int, prior: float
    ) -> np.ndarray:
        """Minimise sigmoid loss with Adam; return the non-negative weights followed by the bias."""
        positive = examples["positive"].to_numpy()
        (term_ids, offsets), (values, _) = flatten_list_array(
            examples["terms"]
        ), flatten_list_array(examples["values"])
        row_indices = np.repeat(
            np.arange(len(positive), dtype=np.int32), np.diff(offsets)
        )
        pos_risk_coefs = prior * positive / positive.sum()
        neg_risk_coefs = ~positive / (~positive).sum() - pos_risk_coefs

        weights = np.append(np.zeros(n_terms), np.log(prior / max(1 - prior, 1e-6)))
        first_moment, second_moment = np.zeros((2, n_terms + 1))
        for step in range(1, self.steps + 1):
            weighted_sums = np.bincount(
                row_indices, weights[term_ids] * values, len(positive)
            )
            scores = _sigmoid(weights[-1] + weighted_sums)
            # The true risk is never negative. A negative estimate means the model has overfitted
            # the toxic examples, so take a gradient ascent step on that estimate instead.
            risk_coefs = (
                neg_risk_coefs - pos_risk_coefs
                if neg_risk_coefs @ scores >= 0
                else -neg_risk_coefs
            )
            logit_grads = risk_coefs * scores * (1 - scores)
            term_grads = (
                np.bincount(term_ids, logit_grads[row_indices] * values, n_terms)
                + self.sparsity
            )
            gradient = np.append(term_grads, logit_grads.sum())

            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weights -= self.learning_rate * (1 - step / (self.steps + 1)) * direction
            weights[:-1] = np.maximum(weights[:-1], 0)
        return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _term_counts(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple:
    """Return the vocabulary, word count per text, and sparse (row index, term id, count) arrays.

    If no vocabulary is given, it is built from the texts. Each distinct token is split only once.
    """
    tokens = pc.utf8_split_whitespace(texts.fill_null(""))
    dict_array = tokens.flatten().dictionary_encode()
    words = pc.split_pattern_regex(
        pc.utf8_lower(dict_array.dictionary), r"[^\pL\pM\pN]+"
    )
    token_indices, words = (
        words.value_parent_indices().to_numpy(),
        words.flatten().cast(pa.string()),
    )
    lengths = pc.utf8_length(words).to_numpy()

    terms = [pc.binary_join_element_wise(words.filter(lengths > 0), "", " ")]
    terms += [
        pc.utf8_slice_codeunits(words.filter(lengths >= n), 0, n) for n in STEM_LENGTHS
    ]
    token_indices = np.concatenate(
        [token_indices[lengths >= n] for n in (1, *STEM_LENGTHS)]
    )
    terms = pa.concat_arrays(terms)
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_indices, term_ids = token_indices[term_ids >= 0], term_ids[term_ids >= 0]

    n_terms_per_token = np.bincount(token_indices, minlength=len(dict_array.dictionary))
    term_ids_by_token = build_list_array(
        term_ids[token_indices.argsort()], lengths_to_offsets(n_terms_per_token)
    )
    matched_term_ids, offsets = flatten_list_array(
        term_ids_by_token.take(dict_array.indices)
    )
    n_words = tokens.value_lengths().to_numpy()
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(offsets[lengths_to_offsets(n_words)])
    )
    packed_keys, counts = np.unique(
        row_indices << 32 | matched_term_ids, return_counts=True
    )
    return vocabulary, n_words, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _term_densities(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features of the texts as (row index, term id, value) arrays."""
    _, n_words, row_indices, term_ids, counts = _term_counts(
        texts, pa.array(terms, pa.string())
    )
    return (
        row_indices,
        term_ids,
        np.log1p(counts * _DENSITY_WORDS / (n_words[row_indices] + _ADDED_WORDS)),
    )


def _to_sparse_vectors(
    n_rows: int, row_indices: np.ndarray, term_ids: np.ndarray, values: np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    arrays = [
        build_list_array(pa.array(term_ids, pa.int16()), offsets),
        build_list_array(values.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(arrays, ["terms", "values"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count toxic and unlabelled documents per term; the empty term holds the document totals."""
    for batch in batches:
        for positive in (True, False):
            class_texts = batch["text"].filter(pc.equal(batch["positive"], positive))
            for texts in iter_slices(class_texts, SLICE_BYTES):
                vocabulary, _, _, term_ids, _ = _term_counts(texts)
                terms = pa.concat_arrays([vocabulary, pa.array([""])])
                counts = np.append(np.bincount(term_ids), len(texts))
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": counts * positive,
                        "others": counts * (not positive),
                    }
                )
