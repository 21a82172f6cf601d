"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token::

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | class, slot)

The most frequent words each have a dedicated slot. Other words are hashed into shared slots by
their last two bytes and weighted by their count plus a pseudocount of 0.5. Each shared slot also
reserves one pseudocount for unseen words. Both softmaxes use these counts as priors and add one
hashed weight row per context feature: bigram, trigram and skip-gram (the word two positions back).

Training runs for one epoch, split into steps. In each step, every task runs AdaGrad on its own
partition from the same initial weights, and the updates are averaged through a shuffle. Counts for
the full vocabulary stay in a DataFrame; the most frequent words are broadcast and the rest joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tierflow.llm.batches import (
    TokenizedTexts,
    iter_block_slices,
    hash_strings,
    list_array,
    get_bytes_and_offsets,
    split_words,
    whole_text,
)
from tierflow.llm.skew import with_row_id
from tierflow.session import materialize

# Words never contain whitespace, so the end-of-text token cannot collide with one.
END_TOKEN = "\n"
# WIDTH is both the class count and the slots per class. Each dedicated slot holds a single word.
WIDTH = 32
DEDICATED_SLOTS = 24 * WIDTH
PSEUDO_COUNT = 0.5
_BATCH_TOKENS = 2048
# Caps a row's total update per batch at about this many full steps, however often it is used.
_FULL_STEPS = 4
_TOKENS_PER_TASK = 8_000_000
_ROWS_PER_CHUNK = 256
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The weights have ``2 ** hash_bits`` rows of 128 bytes. ``broadcast_words`` does not affect
    scores.
    """

    hash_bits: int = 17
    steps: int = 3
    learning_rate: float = 0.7
    damping: float = 16.0
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class SoftmaxLayout:
    """The words with dedicated slots and the smoothed slot counts, with one row per class."""

    own_words: pa.Array
    masses: np.ndarray

    def run(
        self,
        tokens: TokenizedTexts,
        weights: np.ndarray,
        grad_sq_sum: np.ndarray | None = None,
        learning_rate: float = 0.0,
    ) -> np.ndarray:
        """Return ``log10(slot probability / smoothed slot count)`` for each token.

        If ``grad_sq_sum``, the per-row AdaGrad accumulator, is given, also train the weights in
        place.
        """
        slots = _assign_slots(tokens.distinct, self.own_words)[tokens.codes]
        contexts = _hash_contexts(tokens)
        masses = np.maximum(self.masses, 1e-20)
        class_prior = np.log(masses.sum(axis=1) / masses.sum()).astype(np.float32)
        slot_prior = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        shift = np.uint64(65 - len(weights).bit_length())
        scores = -np.log10(masses).ravel()[slots]
        scratch = np.empty(len(weights), np.int16)
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, class_slots = np.divmod(slots[batch], WIDTH)
            features = contexts[:, batch]
            for hashes, prior, targets in (
                (features, class_prior, classes),
                (
                    _mix_hash(features + classes.astype(np.uint64)),
                    slot_prior.take(classes, 0),
                    class_slots,
                ),
            ):
                rows = (hashes >> shift).view(np.int64)
                row_weights = weights.take(rows, axis=0, mode="clip")
                odds = _compute_odds(row_weights, prior)
                normalizers = odds @ np.ones(WIDTH, np.float32)
                target_idx = np.arange(0, odds.size, WIDTH) + targets
                scores[batch] += np.log10(odds.take(target_idx) / normalizers)
                if grad_sq_sum is not None:
                    grads = np.einsum("ij,i->ij", odds, 1 / normalizers)
                    grads.ravel()[target_idx] -= 1
                    updates = _compute_adagrad_updates(
                        grad_sq_sum, rows, grads, learning_rate
                    )
                    _scatter_add(weights, rows, row_weights, updates, scratch)
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    ``counts`` holds the ``word`` and ``count`` of each distinct training token, and ``frequent``
    holds the most frequent of those rows.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: pa.Table
    softmax: SoftmaxLayout
    weights: np.ndarray

    def save(self, path: str) -> None:
        """Write the counts and weights as Parquet under a new directory."""
        self.counts.write.parquet(f"{path}/counts")
        rows = list_array(
            np.arange(0, self.weights.size + 1, WIDTH), self.weights.ravel()
        )
        table = pa.table({"row": np.arange(len(rows)), "weights": rows})
        self.counts.sparkSession.createDataFrame(table).write.parquet(f"{path}/weights")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LanguageModel":
        rows = spark.read.parquet(f"{path}/weights").toArrow().sort_by("row")["weights"]
        weights = pc.list_flatten(rows).to_numpy().reshape(-1, WIDTH)
        return _build_model_from_counts(
            spark.read.parquet(f"{path}/counts"),
            weights,
            TrainingConfig.broadcast_words,
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each document under the model.

        Returns its id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
        Scores are log10 probabilities: ``score`` uses the full model and ``base_score`` uses only
        the smoothed unigram counts. A null or empty text is scored as a single end token. Known
        tokens are those seen in training.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.weights)
        )
        softmax = self.softmax

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent = model_bc.value[0]
            weights = _align_to_cache_lines(model_bc.value[1])
            for batch in batches:
                for rows in iter_block_slices(batch["text"]):
                    columns = _score_block(
                        batch["text"][rows], softmax, frequent, weights
                    )
                    yield pa.record_batch({"id": batch["id"][rows], **columns})

        texts = docs.select(col(id_col).alias("id"), whole_text(text_col).alias("text"))
        schema = f"""id {texts.dtypes[0][1]}, n_tokens long, log_counts double, log_slots double,
            rare array<string>"""
        partial_scores = with_row_id(texts.mapInArrow(score_batches, schema))
        rare_stats = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("found"),
                F.sum(log10(col("count") + PSEUDO_COUNT)).alias("log_found"),
            )
        )
        num_oov = col("rare") - coalesce("found", lit(0))
        rare_log_counts = coalesce("log_found", lit(0.0))
        log_counts = (
            col("log_counts")
            + rare_log_counts
            + num_oov * float(np.log10(PSEUDO_COUNT))
        )
        log_mass = float(
            np.log10(self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1))
        )
        score = log_counts + col("log_slots")
        partial_scores = partial_scores.withColumn("rare", size("rare"))
        return partial_scores.join(rare_stats, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            (col("n_tokens") - num_oov).alias("n_known"),
            (log_counts - col("n_tokens") * log_mass).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text_col: str = "text"
) -> LanguageModel:
    """Train a language model on all texts, including duplicates.

    With empty input, every token is out of vocabulary and equally likely. The weights depend
    slightly on how the texts are partitioned; the counts do not.
    """
    texts = docs.select(whole_text(text_col).alias("text"))
    counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    weights = np.zeros((1 << config.hash_bits, WIDTH), np.float32)
    model = _build_model_from_counts(counts, weights, config.broadcast_words)

    grad_sq_sum = np.full(len(weights), config.damping, np.float32)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, model.tokens // (config.steps * _TOKENS_PER_TASK))
    for step in range(config.steps):
        step_texts = texts.filter(pmod(xxhash64("text"), lit(config.steps)) == step)
        weights, grad_sq_sum = _run_training_step(
            step_texts.coalesce(num_tasks), model.softmax, weights, grad_sq_sum, config
        )
    return replace(model, weights=weights)


def _build_model_from_counts(
    counts: DataFrame, weights: np.ndarray, broadcast_words: int
) -> LanguageModel:
    num_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    top_k = max(broadcast_words, DEDICATED_SLOTS)
    # At most a few million words can meet this frequency threshold, which bounds the sort.
    candidates = counts.filter(col("count") >= num_tokens // (16 * max(top_k, 1 << 18)))
    candidates = candidates.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent = (
        candidates.orderBy(desc("count"), "word")
        .limit(top_k)
        .toArrow()
        .combine_chunks()
    )
    softmax = _fit_slots(
        counts, pa.array(frequent["word"][:DEDICATED_SLOTS].to_pylist(), pa.string())
    )
    return LanguageModel(counts, num_tokens, vocab_size, frequent, softmax, weights)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    text_idx = np.arange(len(texts))
    end_offsets = np.searchsorted(words.texts, text_idx, side="right")
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, end_offsets, len(words.distinct)),
        np.insert(words.texts, end_offsets, text_idx),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = (
            _tokenize(batch["text"][rows]) for rows in iter_block_slices(batch["text"])
        )
        tables = [
            pa.table({"word": x.distinct, "n": np.bincount(x.codes)}) for x in blocks
        ]
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        yield from by_word.aggregate([("n", "sum")]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _assign_slots(words: pa.Array, dedicated_words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    suffix_hash = _mix_hash(
        last_byte.astype(np.uint64) << np.uint64(8) | prev_byte
    ) >> np.uint64(32)
    shared_slots = DEDICATED_SLOTS + suffix_hash.astype(np.int64) % (
        WIDTH * WIDTH - DEDICATED_SLOTS
    )
    dedicated_slots = (
        pc.index_in(words.cast(pa.string()), dedicated_words).fill_null(-1).to_numpy()
    )
    return np.where(dedicated_slots >= 0, dedicated_slots, shared_slots)


def _fit_slots(counts: DataFrame, dedicated_words: pa.Array) -> SoftmaxLayout:
    @arrow_udf("long")
    def get_slot(words: pa.Array) -> pa.Array:
        return pa.array(_assign_slots(words, dedicated_words))

    per_slot = (
        counts.groupBy(get_slot("word"))
        .agg(F.sum(col("count") + PSEUDO_COUNT))
        .toArrow()
    )
    masses = np.where(np.arange(WIDTH * WIDTH) < DEDICATED_SLOTS, 0, PSEUDO_COUNT)
    masses[per_slot.column(0).to_numpy()] += per_slot.column(1).to_numpy()
    return SoftmaxLayout(dedicated_words, masses.reshape(WIDTH, WIDTH))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that the high bits depend on every input bit."""
    return (values ^ values >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def _hash_contexts(tokens: TokenizedTexts) -> np.ndarray:
    """Hash each token's bigram, trigram and skip-gram contexts, zero-padding the start of texts."""
    has_prev = np.diff(tokens.texts, prepend=-1) == 0
    prev_hash = np.roll(hash_strings(tokens.distinct)[tokens.codes], 1) * has_prev
    skip_hash = _mix_hash(np.roll(prev_hash, 1) * has_prev + np.uint64(2))
    return np.stack(
        [
            _mix_hash(prev_hash + np.uint64(1)),
            _mix_hash(skip_hash + prev_hash),
            skip_hash,
        ]
    )


def _align_to_cache_lines(weights: np.ndarray) -> np.ndarray:
    """Return an aligned copy in which each row spans two cache lines instead of three."""
    buffer = np.empty(weights.size + WIDTH, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % WIDTH
    aligned = buffer[start : start + weights.size].reshape(weights.shape)
    aligned[:] = weights
    return aligned


def _compute_odds(row_weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    logits = row_weights[0] + prior
    for feature_weights in row_weights[1:]:
        logits += feature_weights
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)


def _compute_adagrad_updates(
    grad_sq_sum: np.ndarray, rows: np.ndarray, grads: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Return the AdaGrad update for each feature and token, updating ``grad_sq_sum`` in place.

    All updates in a batch start from the same weights, so frequently used rows get smaller steps.
    """
    old_sum = grad_sq_sum.take(rows)
    np.add.at(
        grad_sq_sum,
        rows.ravel(),
        np.tile(np.einsum("ij,ij->i", grads, grads), len(rows)),
    )
    new_sum = grad_sq_sum.take(rows)
    steps = -learning_rate / np.sqrt(new_sum + ((new_sum - old_sum) / _FULL_STEPS) ** 2)
    return np.einsum("fi,ij->fij", steps, grads)


def _scatter_add(
    weights: np.ndarray,
    rows: np.ndarray,
    row_weights: np.ndarray,
    updates: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Add ``updates`` to the given ``rows`` of ``weights`` in place.

    Whole rows are written in bulk; only duplicate row indices need element-wise accumulation.
    ``scratch`` is a work buffer with one entry per weight row.
    """
    rows, update_idx = rows.ravel(), np.arange(rows.size, dtype=scratch.dtype)
    row_weights += updates
    row_dtype = f"V{weights.strides[0]}"
    weights.view(row_dtype).put(rows, row_weights.view(row_dtype))
    scratch.put(rows, update_idx)
    duplicate_idx = np.flatnonzero(scratch.take(rows) != update_idx)
    # View float pairs as complex numbers to halve the number of scatter operations.
    pairs = updates.reshape(-1, WIDTH).take(duplicate_idx, axis=0).view(np.complex64)
    flat_idx = rows[duplicate_idx, None] * pairs.shape[1] + np.arange(pairs.shape[1])
    np.add.at(weights.view(np.complex64).ravel(), flat_idx.ravel(), pairs.ravel())


def _run_training_step(
    texts: DataFrame,
    softmax: SoftmaxLayout,
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train on each partition and average the deltas per row, weighted by squared gradients."""
    state_bc = texts.sparkSession.sparkContext.broadcast((weights, grad_sq_sum))
    schema = "start long, change binary, gain binary"

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta, grad_sq = (
            _align_to_cache_lines(state_bc.value[0]),
            state_bc.value[1].copy(),
        )
        for batch in batches:
            for rows in iter_block_slices(batch["text"]):
                softmax.run(
                    _tokenize(batch["text"][rows]), delta, grad_sq, config.learning_rate
                )
        delta -= state_bc.value[0]
        grad_sq -= state_bc.value[1]
        chunks = (
            slice(i, i + _ROWS_PER_CHUNK)
            for i in range(0, len(grad_sq), _ROWS_PER_CHUNK)
        )
        yield from (
            _serialize_chunk(chunk.start, delta[chunk], grad_sq[chunk])
            for chunk in chunks
            if grad_sq[chunk].any()
        )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, tuple] = {}
        for start, delta, grad_sq in _deserialize_chunks(batches):
            weighted_sum, total, max_grad_sq = acc.get(start, (0, 0, 0))
            acc[start] = (
                weighted_sum + delta * grad_sq[:, None],
                total + grad_sq,
                np.maximum(max_grad_sq, grad_sq),
            )
        for start, (weighted_sum, total, max_grad_sq) in acc.items():
            yield _serialize_chunk(
                start, weighted_sum / np.maximum(total, 1e-20)[:, None], max_grad_sq
            )

    merged = (
        texts.mapInArrow(train_partition, schema)
        .repartition("start")
        .mapInArrow(average_deltas, schema)
    )
    weights = weights.copy()
    grad_sq_sum = grad_sq_sum.copy()
    for start, delta, grad_sq in _deserialize_chunks(merged.toArrow().to_batches()):
        weights[start : start + len(grad_sq)] += delta
        grad_sq_sum[start : start + len(grad_sq)] += grad_sq
    state_bc.destroy()
    return weights, grad_sq_sum


def _serialize_chunk(
    start: int, delta: np.ndarray, grad_sq: np.ndarray
) -> pa.RecordBatch:
    delta = delta.astype(np.float16).tobytes()
    grad_sq = grad_sq.astype(np.float32).tobytes()
    return pa.record_batch({"start": [start], "change": [delta], "gain": [grad_sq]})


def _deserialize_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        delta = np.frombuffer(row["change"], np.float16).reshape(-1, WIDTH)
        yield row["start"], delta, np.frombuffer(row["gain"], np.float32)


def _score_block(
    texts: pa.Array, softmax: SoftmaxLayout, frequent: pa.Table, weights: np.ndarray
) -> dict:
    """Return task-local partial scores and the ``rare`` words whose counts still need a join."""
    tokens = _tokenize(texts)
    # Build the hash table on the block's words, since there are fewer of them than frequent words.
    word_idx = pc.index_in(frequent["word"], tokens.distinct).fill_null(-1).to_numpy()
    counts = np.zeros(len(tokens.distinct), np.int64)
    counts[word_idx[word_idx >= 0]] = frequent["count"].to_numpy()[word_idx >= 0]
    log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)[tokens.codes]
    is_rare = (counts == 0)[tokens.codes]
    rare_offsets = np.searchsorted(tokens.texts[is_rare], np.arange(len(texts) + 1))
    return {
        "n_tokens": np.bincount(tokens.texts),
        "log_counts": np.bincount(tokens.texts, log_counts),
        "log_slots": np.bincount(tokens.texts, softmax.run(tokens, weights)),
        "rare": list_array(rare_offsets, tokens.distinct.take(tokens.codes[is_rare])),
    }
