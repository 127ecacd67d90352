"""Toxicity scoring using a bidirectional GRU with attention (`gru`) over word and character embeddings.

A word's input vector is its embedding concatenated with the sum of its prefix and suffix character n-gram embeddings,
which lets the model recognize unseen variants of an insult. Each text is covered in full by overlapping sliding
windows and gets the score of its most toxic window. Labels are per document, so training alternates between finding
each text's most toxic window and training on those windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.arrays import lists_to_matrix, matrix_to_lists
from flatworth.llm import gru
from flatworth.llm.labels import sample_labelled_docs
from flatworth.llm.scratch import materialize
from flatworth.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    releases_memory,
    run_bounds,
    expand_lengths,
    text_chunks,
    make_text_udf,
)
from flatworth.llm.words import PREFIX_BYTE_MASKS, Words, sliding_uint64_view, mix64
from flatworth.runtime import create_local_table

# The lengths of a word's character n-grams, in UTF-8 bytes.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)
WINDOWS_PER_PASS = 512
EXAMPLES_SCHEMA = "key bigint, label int, is_worst boolean, logit float, length bigint, features array<int>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity model.

    `max_training_rows` caps the sample of labelled documents; up to two windows per document are collected.

    Every word and n-gram has an embedding. Up to `telling_features` of those most associated with the label get a
    dedicated row, as do the `common_words` most frequent words. The rest are hashed into `hashed_rows` shared buckets.
    """

    max_training_rows: int = 8_000
    window: int = 32
    stride: int = 24
    embedding_size: int = 6
    units: int = 8
    telling_features: int = 4_000
    min_significance: float = 4.5
    common_words: int = 100
    hashed_rows: int = 2**18
    rounds: int = 3
    steps_per_round: int = 100
    windows_per_step: int = 128
    learning_rate: float = 0.02
    embedding_rate: float = 2.0
    word_dropout: float = 0.1
    shortened_share: float = 0.15
    seed: int = 42


@dataclass(frozen=True)
class Windows:
    """Sliding windows over texts. Window i spans `lengths[i]` words from `starts[i]` and belongs to text `owners[i]`.

    `words` maps each word to a row of `features`, which holds the embedding indices of the word and then its n-grams.
    """

    features: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def cut(
        self, window_indices: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' word indices with shape (steps, windows), padded with -1, and a validity mask."""
        steps = np.arange(window_size)[:, None]
        mask = steps < self.lengths[window_indices]
        return (
            np.where(
                mask,
                self.words.take(self.starts[window_indices] + steps, mode="clip"),
                -1,
            ),
            mask,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU toxicity classifier.

    Row 0 of `embeddings` is padding, row i + 1 belongs to entry i of `vocabulary`, and the hash buckets follow.
    """

    settings: ToxicitySettings
    vocabulary: pd.Index
    embeddings: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text without words."""
        windows = self.windows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.owners, self.logits(windows).astype(float))
        return gru.sigmoid(max_logits)

    def windows(self, texts: pa.Array) -> Windows:
        """Split the texts into sliding windows, aligning each text's last window with its last word."""
        words = Words.terms(texts)
        window_size = self.settings.window
        stride = self.settings.stride
        codes, keys = _feature_keys(words)
        vocab_indices = self.vocabulary.get_indexer(keys.ravel()).reshape(keys.shape)
        feature_ids = np.where(
            vocab_indices >= 0,
            vocab_indices,
            len(self.vocabulary) + keys % self.settings.hashed_rows,
        )
        features = ((feature_ids + 1) * (keys != 0)).astype(np.int32)
        max_offsets = np.maximum(words.counts - window_size, 0)
        n_windows = -(-max_offsets // stride) + (words.counts > 0)
        text_indices, positions = expand_lengths(n_windows)
        starts = words.bounds[text_indices] + np.minimum(
            positions * stride, max_offsets[text_indices]
        )
        lengths = np.minimum(words.counts, window_size)[text_indices]
        return Windows(
            np.pad(features, ((0, 1), (0, 0))), codes, starts, lengths, text_indices
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Concatenate the word embedding and the summed n-gram embeddings for each row of features."""
        word, *n_grams = (
            self.embeddings.take(column, axis=0)
            for column in np.moveaxis(features, -1, 0)
        )
        return np.concatenate([word, sum(n_grams)], axis=-1)

    def logits(self, windows: Windows) -> np.ndarray:
        """Compute each window's logit. Batches are padded to a fixed shape so that rounding is the same in all."""
        vectors = self.inputs(windows.features)
        n_windows = len(windows.starts)
        logits = np.empty(n_windows, np.float32)
        for start in range(0, n_windows, WINDOWS_PER_PASS):
            batch_indices = np.minimum(
                start + np.arange(WINDOWS_PER_PASS), n_windows - 1
            )
            words, mask = windows.cut(batch_indices, self.settings.window)
            logits[batch_indices] = gru.ForwardPass(
                self.weights, vectors.take(words, axis=0), mask
            ).logits
        return logits


@releases_memory
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on a sample of the documents that `labels` marks as `toxic` or not, deduplicated by text.

    If the texts that contain words do not cover both classes, the model scores every text about 0.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", settings.max_training_rows)
    sample = materialize(
        sample.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", F.xxhash64("text"))
    )
    vocab_keys, feature_scores = _select_vocabulary(sample, settings)

    random = np.random.default_rng(settings.seed)
    embeddings = np.zeros(
        (len(feature_scores) + 1, settings.embedding_size), np.float32
    )
    embeddings[1:, 0] = feature_scores
    weights = gru.init_weights(2 * settings.embedding_size, settings.units, random)
    model = ToxicityModel(settings, pd.Index(vocab_keys), embeddings, weights)

    for rounds_done in range(settings.rounds + 1):
        if not _train_or_calibrate(sample, model, rounds_done, random):
            weights["bias"][:] = -20
            break
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each whole text, without a shuffle. A text with no words scores 0."""
    return docs.withColumn(name, _toxicity_score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.where(_toxicity_score(docs.sparkSession, model) < threshold)


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )("text")


def _feature_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index among the distinct words, and the word and n-gram hashes of each distinct word.

    An n-gram's hash is 0 if the word is too short for it.
    """
    codes, hashes = pd.factorize(words.hashes())
    representatives = np.empty(len(hashes), np.int64)
    representatives[codes] = np.arange(len(codes))
    view = sliding_uint64_view(words.data)
    starts = words.starts[representatives]
    lengths = words.lengths[representatives]
    prefixes = view[starts]
    n_grams = [(n, prefixes) for n in PREFIX_LENGTHS] + [
        (n, view[starts + np.maximum(lengths - n, 0)]) for n in SUFFIX_LENGTHS
    ]
    keys = [
        (mix64(data & PREFIX_BYTE_MASKS[n]) + np.uint64(slot)) * (lengths >= n)
        for slot, (n, data) in enumerate(n_grams)
    ]
    return codes, np.stack([hashes, *keys], axis=1).view(np.int64)


def _count_features(batches: Batches) -> Batches:
    """Yield partial document frequencies for each feature, both overall and among toxic texts."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in text_chunks(batch["text"], BATCH_BYTES // 2)
    ):
        words = Words.terms(rows["text"])
        codes, keys = _feature_keys(words)
        feature_codes, unique_keys = pd.factorize(keys.ravel())
        codes, text_indices = np.divmod(
            pd.unique(codes * len(rows) + words.owners), len(rows)
        )
        pairs = np.sort(
            feature_codes.reshape(keys.shape)[codes] * len(rows)
            + text_indices[:, None],
            axis=None,
        )
        features, text_indices = np.divmod(pairs[run_bounds(pairs)[:-1]], len(rows))
        n_toxic = np.bincount(
            features[rows["label"].to_numpy()[text_indices] == 1],
            minlength=len(unique_keys),
        )
        is_word = (
            np.bincount(feature_codes[:: keys.shape[1]], minlength=len(unique_keys)) > 0
        )
        yield pa.record_batch(
            {
                "key": unique_keys,
                "is_word": is_word,
                "n": np.bincount(features),
                "toxic": n_toxic,
            }
        )


@releases_memory
def _select_vocabulary(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary keys, and smoothed toxicity scores from 0 to 1 for those keys and then the hash buckets."""
    n = F.col("n")
    toxic = F.col("toxic")
    toxic_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    partial_counts = map_batches(
        sample, _count_features, "key bigint, is_word boolean, n bigint, toxic bigint"
    )
    sums = F.sum(n).alias("n"), F.sum(toxic).alias("toxic")
    all_counts = materialize(
        partial_counts.where("key != 0").groupBy("key", "is_word").agg(*sums)
    )
    counts = all_counts.where("n > 2")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, n * expected_rate)), F.lit(0)
        )

    # The signed square root of the G statistic behaves like a z-score, even for rare features.
    excess = toxic - n * toxic_rate
    significance = F.signum(excess) * F.sqrt(
        2
        * F.abs(g_test_term(toxic, toxic_rate) + g_test_term(n - toxic, 1 - toxic_rate))
    )
    significant = counts.where(significance >= settings.min_significance).orderBy(
        significance.desc(), "key"
    )
    strength = (excess / (n * (1 - toxic_rate) + 5)) ** 2
    top_features = significant.limit(settings.telling_features).select("key", strength)
    common_words = (
        counts.where("is_word")
        .orderBy(n.desc(), "key")
        .limit(settings.common_words)
        .select("key", F.lit(0.0))
    )
    vocab_scores = dict(common_words.collect()) | dict(top_features.collect())

    oov_counts = all_counts.join(
        create_local_table(sample.sparkSession, zip(vocab_scores), "key bigint"),
        "key",
        "anti",
    )
    bucket_counts = oov_counts.groupBy(
        F.pmod("key", F.lit(settings.hashed_rows)).alias("row")
    ).agg(*sums)
    toxic_buckets = (
        bucket_counts.where(excess > 0)
        .select("row", strength.alias("strength"))
        .toArrow()
    )
    bucket_scores = np.zeros(settings.hashed_rows)
    bucket_scores[toxic_buckets["row"].to_numpy()] = toxic_buckets[
        "strength"
    ].to_numpy()
    return np.fromiter(vocab_scores, np.int64), np.append(
        np.fromiter(vocab_scores.values(), float), bucket_scores
    )


@releases_memory
def _train_or_calibrate(
    sample: DataFrame,
    model: ToxicityModel,
    rounds_done: int,
    random: np.random.Generator,
) -> bool:
    """Run one training round, or calibrate after the last round. Return False if the examples lack either class.

    Window features make up nearly all of the collected data, so they stay in their original Arrow batches. Only the
    other columns are sorted into a deterministic order that is independent of partitioning.
    """
    is_trained = rounds_done == model.settings.rounds
    examples_df = _mine_examples(sample, model, rounds_done)
    collected = (examples_df.drop("features") if is_trained else examples_df).toArrow()
    if len(collected["label"].unique()) < 2:
        return False
    order = np.lexsort((collected["is_worst"].to_numpy(), collected["key"].to_numpy()))
    examples = collected.select(["label", "is_worst", "logit", "length"]).take(order)
    if is_trained:
        model.weights["bias"] += _fit_calibration_shift(
            examples.filter(examples["is_worst"])
        )
    else:
        features = [
            row
            for batch in filter(len, collected["features"].chunks)
            for row in lists_to_matrix(batch)
        ]
        _train_round(model, examples, [features[index] for index in order], random)
    return True


def _mine_examples(
    sample: DataFrame, model: ToxicityModel, rounds_done: int
) -> DataFrame:
    """Select each text's most toxic window, plus a random window from each non-toxic text.

    Before the first round, windows are ranked by their highest initial feature score.
    """
    window_size = model.settings.window

    def select_windows(batches: Batches) -> Batches:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            windows = model.windows(rows["text"])
            if rounds_done:
                logits = model.logits(windows)
            else:
                word_scores = model.embeddings[windows.features, 0].max(axis=1)
                logits = word_scores[
                    windows.cut(np.arange(len(windows.owners)), window_size)[0]
                ].max(axis=0)
            bounds = run_bounds(windows.owners)
            starts = bounds[:-1]
            texts = rows.take(windows.owners[bounds[:-1]])
            sampled = starts + (texts["key"].to_numpy() >> rounds_done) % np.diff(
                bounds
            )
            selected = np.append(
                np.lexsort((-logits, windows.owners))[starts],
                sampled[texts["label"].to_numpy() == 0],
            )
            features = windows.features[windows.cut(selected, window_size)[0].T]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(windows.owners[selected]),
                    "label": rows["label"].take(windows.owners[selected]),
                    "is_worst": np.arange(len(selected)) < len(starts),
                    "logit": logits[selected],
                    "length": windows.lengths[selected],
                    "features": matrix_to_lists(
                        features.reshape(len(selected), window_size * features.shape[2])
                    ),
                }
            )

    return map_batches(sample, select_windows, EXAMPLES_SCHEMA)


def _train_round(
    model: ToxicityModel,
    examples: pa.Table,
    features: list[np.ndarray],
    random: np.random.Generator,
) -> None:
    """Run one round of minibatch gradient descent, sampling so that a quarter of the windows are toxic.

    Some non-toxic windows are truncated; otherwise the few very short texts would determine how all short texts score.
    Embeddings use plain SGD. An adaptive optimizer would update a word that co-occurs with an insult by chance as fast
    as the insult itself.
    """
    settings = model.settings
    optimizer = gru.Adam()
    is_toxic = examples["label"].to_numpy() == 1
    lengths = examples["length"].to_numpy()
    positions = np.arange(settings.window)[:, None]
    sampling_probs = np.where(is_toxic, 0.25 / is_toxic.sum(), 0.75 / (~is_toxic).sum())
    minibatches = random.choice(
        len(is_toxic),
        (settings.steps_per_round, settings.windows_per_step),
        p=sampling_probs,
    )
    for step, batch_indices in enumerate(minibatches):
        is_truncated = ~is_toxic[batch_indices] & (
            random.random(len(batch_indices)) < settings.shortened_share
        )
        mask = (
            positions
            < lengths[batch_indices]
            ** np.where(is_truncated, random.random(len(batch_indices)), 1)
            // 1
        )
        feature_ids = np.array([features[index] for index in batch_indices]).reshape(
            len(batch_indices), settings.window, -1
        )
        feature_ids = feature_ids.swapaxes(0, 1) * mask[:, :, None]
        feature_ids = feature_ids * (
            random.random(feature_ids.shape, np.float32) >= settings.word_dropout
        )
        forward = gru.ForwardPass(
            model.weights, model.inputs(feature_ids), mask, for_training=True
        )
        gradients, d_inputs = forward.gradients(
            (gru.sigmoid(forward.logits) - is_toxic[batch_indices]) / len(batch_indices)
        )

        lr_decay = 1 - step / settings.steps_per_round
        optimizer.step(model.weights, gradients, settings.learning_rate * lr_decay)
        timesteps, windows, slots = np.nonzero(feature_ids)
        d_embeddings = d_inputs.reshape(*feature_ids.shape[:2], 2, -1)[
            timesteps, windows, np.minimum(slots, 1)
        ]
        np.subtract.at(
            model.embeddings,
            feature_ids[timesteps, windows, slots],
            settings.embedding_rate * lr_decay * d_embeddings,
        )


def _fit_calibration_shift(top_windows: pa.Table) -> float:
    """Find the bias shift that minimizes log loss on each text's most toxic window, as training oversamples toxic ones."""
    shifts = np.linspace(-6, 6, 121)
    signs = 1 - 2 * top_windows["label"].to_numpy()
    return shifts[
        np.logaddexp(0, signs * (top_windows["logit"].to_numpy() + shifts[:, None]))
        .sum(axis=1)
        .argmin()
    ]
