"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

A text is represented as a set of terms: its lowercased words and their stems, each hashed to 64
bits. A word or stem that recurs frequently in a text produces an additional term, which
distinguishes sustained abuse from an incidental occurrence in a long text.

The logit is a bias, plus a weight per term, plus the dot product of the factor vectors of every
pair of terms. These pairwise interactions capture effects a linear model cannot, such as an insult
that is toxic only alongside a group mention. Regularization drives most weights and factors to
exactly zero, so a long text neither dilutes its few toxic terms nor accumulates noise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from tierflow.llm.batches import (
    iter_block_slices,
    hash_strings,
    list_array,
    split_words,
    whole_text,
)
from tierflow.session import materialize

STEM_LENGTHS = range(3, 8)
# A recurring term occurs at least twice and makes up at least this fraction of a text's words.
RECURRING_TERM_FRACTION = 0.005
# Critical value of the G-test for independence of term and label at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Factors updated only by regularization are truncated to zero below this magnitude.
_EPSILON = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    ``max_per_class`` caps the number of documents sampled from each class, selected by ID hash.
    The vocabulary consists of the ``telling_terms`` terms most strongly associated with a label and
    the ``common_terms`` terms most frequent in toxic texts, which may matter only in interactions.
    """

    max_per_class: int = 20_000
    telling_terms: int = 4096
    common_terms: int = 256
    rank: int = 8
    steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.1
    factor_learning_rate: float = 0.03
    weight_penalty: float = 0.12
    factor_penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine: sorted term hashes, each with a weight and factor vector."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.predict(texts[rows]) for rows in iter_block_slices(texts)]
                )
            )

        return toxicity(whole_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory: one row per term, with the bias as a null term."""
        term_rows = zip(
            self.terms.tolist(), self.weights.tolist(), self.factors.tolist()
        )
        rows = [(None, float(self.bias), []), *term_rows]
        model_df = spark.createDataFrame(
            rows, "term long, weight double, factors array<double>"
        )
        model_df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        bias_row, *rows = spark.read.parquet(path).orderBy("term").collect()
        terms = np.array([row.term for row in rows], np.int64)
        factors = np.array([row.factors for row in rows]) if rows else np.empty((0, 0))
        return cls(
            terms, bias_row.weight, np.array([row.weight for row in rows]), factors
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Score an in-memory array of texts, which must not contain nulls."""
        text_ids, term_ids = _lookup_terms(texts, self.terms)

        def sum_per_text(term_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, term_values[term_ids], len(texts))

        # The sum of pairwise products equals (square of the sum - sum of the squares) / 2.
        linear_weights = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        interactions = 0.5 * sum(sum_per_text(factor) ** 2 for factor in self.factors.T)
        return _sigmoid(self.bias + sum_per_text(linear_weights) + interactions)


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labeled toxic (1) or clean (0) in ``labels_df``.

    Null IDs and labels are ignored. Duplicate IDs are resolved by taking the maximum text and
    label. If either class has no examples, the model has no terms and scores every text with the
    smoothed fraction of toxic examples, which is below 0.5 when there are no examples at all.
    """
    texts_df = docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    targets_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    targets_df = (
        targets_df.dropna().groupBy("id").agg((F.max("label") > 0).alias("toxic"))
    )
    targets_df = materialize(targets_df.join(texts_df, "id", "left_semi"))
    class_counts = targets_df.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    num_toxic, num_clean = (min(count, config.max_per_class) for count in class_counts)
    if not num_toxic or not num_clean:
        prior_odds = (class_counts[0] + 0.5) / (class_counts[1] + 1)
        return ToxicityModel(
            np.empty(0, np.int64), np.log(prior_odds), np.empty(0), np.empty((0, 0))
        )

    def sample_class(class_filter: Column, class_size: int) -> DataFrame:
        """Take the rows with the smallest ID hashes, prefiltering to sort only about twice as many."""
        estimated_rank = (xxhash64("id") / 2.0**64 + 0.5) * class_size
        candidates_df = targets_df.filter(
            class_filter & (estimated_rank <= 2 * config.max_per_class + 100)
        )
        return candidates_df.orderBy(xxhash64("id")).limit(config.max_per_class)

    sampled_df = sample_class(col("toxic"), class_counts[0]).union(
        sample_class(~col("toxic"), class_counts[1])
    )
    examples_df = texts_df.join(broadcast(sampled_df), "id").groupBy("id", "toxic")
    examples_df = materialize(examples_df.agg(whole_text(F.max("text")).alias("text")))
    terms = _select_terms(examples_df, num_toxic, num_clean, config)
    bias, weights, factors = _descend(
        _encode_examples(examples_df, terms), len(terms), config
    )
    # Sampling the classes at different rates shifts the log odds by a constant, so correct for it.
    bias += np.log(class_counts[0] / num_toxic) - np.log(class_counts[1] / num_clean)
    is_nonzero = (weights != 0) | factors.any(axis=1)
    return ToxicityModel(
        terms[is_nonzero], float(bias), weights[is_nonzero], factors[is_nonzero]
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Preserves all columns and needs no shuffle."""
    return docs_df.filter(model.score(text_col) < threshold)


def _hash_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct hashes and distinct (text index, hash index) pairs for each term type.

    A recurring term's hash is the bitwise complement of the base term's hash. If ``vocabulary`` is
    given, terms that appear in it in neither form are skipped.
    """
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    min_recurrences = np.maximum(
        2, RECURRING_TERM_FRACTION * np.bincount(words.texts, minlength=len(texts))
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    for stem_length in (0, *STEM_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(words.distinct, 0, stem_length)
            if stem_length
            else words.distinct
        )
        terms = terms.dictionary_encode()
        hashes = hash_strings(terms.dictionary, seed=stem_length).view(np.int64)
        word_to_term = terms.indices.to_numpy()
        word_mask = word_lengths >= stem_length
        if vocabulary is not None:
            in_vocabulary = pc.is_in(hashes, pa.array(np.r_[vocabulary, ~vocabulary]))
            word_mask &= in_vocabulary.to_numpy(zero_copy_only=False)[word_to_term]
        positions = np.flatnonzero(word_mask[words.codes])
        text_ids, hash_ids, counts = _count_per_text(
            words.texts[positions], word_to_term[words.codes[positions]]
        )
        is_recurring = counts >= min_recurrences[text_ids]
        yield hashes, text_ids, hash_ids
        yield ~hashes, text_ids[is_recurring], hash_ids[is_recurring]


def _count_per_text(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs and their occurrence counts."""
    pairs, counts = np.unique(
        text_ids.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _lookup_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find ``terms`` in ``texts`` and return the sorted, distinct (text index, term index) pairs."""
    matched_text_ids, matched_term_ids = [], []
    for hashes, text_ids, hash_ids in _hash_terms(texts, terms):
        term_ids = (
            pc.index_in(hashes[hash_ids], pa.array(terms)).fill_null(-1).to_numpy()
        )
        matched_text_ids.append(text_ids[term_ids >= 0])
        matched_term_ids.append(term_ids[term_ids >= 0])
    return _count_per_text(
        np.concatenate(matched_text_ids), np.concatenate(matched_term_ids)
    )[:2]


def _select_terms(
    examples_df: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> np.ndarray:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"]):
                is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)
                for hashes, text_ids, hash_ids in _hash_terms(batch["text"][rows]):
                    doc_freq = np.bincount(hash_ids, minlength=len(hashes))
                    toxic_doc_freq = np.bincount(
                        hash_ids[is_toxic[text_ids]], minlength=len(hashes)
                    )
                    columns = {
                        "term": hashes,
                        "toxic": toxic_doc_freq,
                        "clean": doc_freq - toxic_doc_freq,
                    }
                    yield pa.record_batch(columns).filter(doc_freq > 0)

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        parts = (
            when(n > 0, n * log(n / (positives + negatives))).otherwise(0)
            for n in (positives, negatives)
        )
        return sum(parts)

    counts_df = examples_df.select("toxic", "text").mapInArrow(
        count_terms, "term long, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean"))
    )
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(num_toxic - toxic_freq, num_clean - clean_freq)
        - log_likelihood(lit(num_toxic), lit(num_clean))
    )
    counts_df = materialize(
        counts_df.filter(toxic_freq + clean_freq > 1).withColumn("g", g_statistic)
    )
    significant_df = counts_df.filter(col("g") > _CHI_SQUARE_THRESHOLD).orderBy(
        desc("g"), "term"
    )
    common_df = counts_df.orderBy(desc("toxic"), "term")
    selected_df = significant_df.limit(config.telling_terms).union(
        common_df.limit(config.common_terms)
    )
    return np.unique(selected_df.select("term").toArrow()["term"].to_numpy())


def _encode_examples(examples_df: DataFrame, terms: np.ndarray) -> pa.Table:
    """Collect the examples as lists of term indices, at most ``len(terms)`` per document."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch[rows] for rows in iter_block_slices(batch["text"])):
                text_ids, term_ids = _lookup_terms(block["text"], terms)
                offsets = np.searchsorted(text_ids, np.arange(len(block) + 1))
                term_lists = list_array(offsets, term_ids.astype(np.int32))
                yield block.drop_columns("text").append_column("terms", term_lists)

    keyed_df = examples_df.select(xxhash64("id").alias("key"), "toxic", "text")
    encoded_df = keyed_df.mapInArrow(
        encode_batches, "key long, toxic boolean, terms array<int>"
    )
    return encoded_df.toArrow().sort_by("key")


def _descend(
    examples: pa.Table, num_terms: int, config: TrainingConfig
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize logistic loss with proximal Adam, using L1 on weights and L2 on factors."""
    rng = np.random.default_rng(config.seed)
    labels = examples["toxic"].to_numpy()
    term_lists = examples["terms"].combine_chunks()
    bias = np.full((1, 1), np.log(labels.mean() / (1 - labels.mean())), np.float32)
    weights = np.zeros((num_terms, 1), np.float32)
    factors = rng.normal(0, 0.01, (num_terms, config.rank)).astype(np.float32)
    # Scale penalties by the gradient expected from noise alone, so they suit any sample size.
    doc_freq = np.bincount(term_lists.flatten().to_numpy(), minlength=num_terms)[
        :, None
    ]
    noise_scale = labels.std() / len(labels)
    l1_penalty = config.weight_penalty * noise_scale * np.sqrt(doc_freq)
    l2_penalty = config.factor_penalty * noise_scale * np.sqrt(doc_freq.sum())
    param_groups = [
        (bias, config.learning_rate, 0, 0),
        (weights, config.learning_rate, l1_penalty, 0),
        (factors, config.factor_learning_rate, _EPSILON * l2_penalty, l2_penalty),
    ]
    moments = [
        (np.zeros_like(params), np.zeros_like(params)) for params, *_ in param_groups
    ]
    for step in range(config.steps):
        batch_indices = rng.integers(len(labels), size=config.batch_size)
        grads = _compute_gradients(
            term_lists.take(batch_indices),
            labels[batch_indices],
            bias,
            weights,
            factors,
        )
        for (params, lr, l1, l2), (first_moment, second_moment), grad in zip(
            param_groups, moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += max(0.01, 1 / (step + 1)) * (grad**2 - second_moment)
            step_size = lr * (1 - step / config.steps) / (np.sqrt(second_moment) + 1e-4)
            params -= step_size * first_moment
            params[:] = (
                np.sign(params)
                * np.maximum(0, abs(params) - step_size * l1)
                / (1 + step_size * l2)
            )
    return bias.item(), weights[:, 0].astype(float), factors.astype(float)


def _compute_gradients(
    batch: pa.Array,
    labels: np.ndarray,
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the mean batch loss with respect to the bias, weights and factors."""
    features = np.zeros((len(batch), len(weights)), np.float32)
    features[pc.list_parent_indices(batch).to_numpy(), batch.flatten().to_numpy()] = 1
    factor_sums = features @ factors
    linear_weights = weights - 0.5 * (factors**2).sum(axis=1, keepdims=True)
    logits = (
        bias
        + features @ linear_weights
        + 0.5 * (factor_sums**2).sum(axis=1, keepdims=True)
    )
    errors = (_sigmoid(logits.clip(-20, 20)) - labels[:, None]) / len(batch)
    weight_grads = features.T @ errors
    return (
        errors.sum(keepdims=True),
        weight_grads,
        features.T @ (errors * factor_sums) - weight_grads * factors,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
