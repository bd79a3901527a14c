"""Language identification using logistic regression on TF-IDF character n-grams of the full text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_batches, map_task
from scenelake.llm.dataflow import sample_labelled_docs
from scenelake.llm.sparse_logistic import Ftrl, fit_temperature, softmax
from scenelake.llm.words import balanced_slices
from scenelake.scaling import stage_as_parquet

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits. The remaining bits of a 32-bit key hold the text's index in its slice.
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# Caps the size of the broadcast model at 256 MB.
MAX_LANGUAGES = 256
# Every Nth sampled text of each language is held out from training for calibration.
CALIBRATION_STRIDE = 5

# Small enough for a slice to be sorted within the CPU cache.
_SLICE_BYTES = 128 << 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights[slots[feature]]`` holds one weight per language; all unused features share slot 0.
    """

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = np.zeros((len(texts), len(self.languages)))
        for row, (features, values) in enumerate(_compute_tf_idf(texts, self.idf)):
            logits[row] = values @ self.weights.take(self.slots.take(features), axis=0)
        return softmax(logits / self.temperature)


def train_language_model(
    docs: DataFrame,
    max_rows: int = 6_000,
    learner: Ftrl = Ftrl(),
    max_nonzeros: int = 10_000_000,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The classifier is fitted and calibrated on a sample
    of at most ``max_rows`` rows and ``max_nonzeros`` non-zero feature values in total. The sample deduplicates
    texts and excludes rows with a null id. If there is no training data, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label")).where(
        "label IS NOT NULL"
    )
    idf = _compute_idf(labelled.where(F.col("text").rlike(LETTER_PATTERN)))
    examples = _build_training_examples(
        sample_labelled_docs(labelled, labelled, max_rows), idf, max_rows, max_nonzeros
    )
    languages, classes = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    if not len(languages):
        return LanguageModel(
            [], idf, np.zeros(N_FEATURES, np.int32), np.zeros((1, 0), np.float32), 1.0
        )

    rows = [
        (idx.values.to_numpy(), vals.values.to_numpy())
        for idx, vals in zip(examples["at"], examples["values"])
    ]
    rank_in_class = np.cumsum(np.eye(len(languages), dtype=int)[classes], axis=0)[
        np.arange(len(rows)), classes
    ]
    is_holdout = rank_in_class % CALIBRATION_STRIDE == 0
    shape = (N_FEATURES, len(languages))
    weights = learner.fit(
        [rows[i] for i in np.flatnonzero(~is_holdout)], classes[~is_holdout], shape
    )
    logits = np.array(
        [rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(is_holdout)], float
    )

    is_active = weights.any(axis=1)
    slots = (np.cumsum(is_active) * is_active).astype(np.int32)
    compact_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_active]])
    return LanguageModel(
        languages.tolist(),
        idf,
        slots,
        compact_weights,
        fit_temperature(logits, classes[is_holdout]),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its calibrated probability ``score``.

    Returns one row per input row without a shuffle, including duplicates and regardless of id. Texts that are
    null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Other columns are ignored. Texts are never truncated, and empty input
    returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if languages := broadcast_model.value.languages:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
            )
            probs = broadcast_model.value.probabilities(texts.take(valid_indices))
            labels[valid_indices], scores[valid_indices] = np.take(
                languages, probs.argmax(axis=1)
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    return docs.select("doc_id", predict("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram counts for each slice of ``texts`` in CSR form: row offsets, feature indices, counts."""
    for rows in balanced_slices(texts, _SLICE_BYTES):
        padded = [f" {text.lower()} " for text in texts[rows].to_pylist()]
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
        )
        key_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
        text_ids = np.repeat(key_prefixes[:-1], list(map(len, padded)))
        keys, hashes = [], np.zeros_like(code_points)
        for offset in range(MAX_NGRAM_LENGTH):
            last_chars = code_points[offset:]
            hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
            ngram_keys = text_ids[offset:] | hashes >> (32 - FEATURE_BITS)
            keys.append(ngram_keys[text_ids[offset:] == text_ids[: len(last_chars)]])
        keys = np.sort(np.concatenate(keys))
        run_bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        distinct = keys[run_bounds[:-1]]
        yield np.searchsorted(distinct, key_prefixes), (distinct % N_FEATURES).astype(
            np.int32
        ), np.diff(run_bounds)


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and L2-normalised TF-IDF values of each text."""
    for offsets, features, counts in count_ngrams(texts):
        values = np.sqrt(counts, dtype=np.float32) * idf.take(features)
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield features[start:end], values[start:end]


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature. The document count is accumulated at index ``N_FEATURES``."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        frequencies = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            frequencies[N_FEATURES] += len(batch)
            for _, features, _ in count_ngrams(batch["text"]):
                np.add.at(frequencies, features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}
        )

    partial_counts = map_task(
        docs.select("text"), count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.ones(N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] += totals["n"].to_numpy()
    return (np.log(frequencies[N_FEATURES] / frequencies[:N_FEATURES]) + 1).astype(
        np.float32
    )


def _build_training_examples(
    sample: DataFrame, idf: np.ndarray, max_rows: int, max_nonzeros: int
) -> pa.Table:
    """Collect each text's ``label`` and sparse vector (``at``, ``values``) in deterministic order, up to the limits."""

    def vectorise(batch: pa.RecordBatch) -> Batches:
        features, values = zip(*_compute_tf_idf(batch["text"], idf))
        labelled = batch.select(["digest", "label"])
        yield labelled.append_column("at", pa.array(features)).append_column(
            "values", pa.array(values)
        )

    sample = sample.where(F.col("text").rlike(LETTER_PATTERN)).withColumn(
        "digest", F.xxhash64("text", "label")
    )
    vectors = stage_as_parquet(
        map_batches(
            sample,
            vectorise,
            "digest bigint, label string, at array<int>, values array<float>",
        )
    )
    sizes = (
        vectors.select("digest", F.size("at").alias("n"))
        .orderBy("digest")
        .limit(max_rows)
        .toArrow()
    )
    selected_digests = sizes["digest"].filter(
        pc.less_equal(pc.cumulative_sum(sizes["n"].cast("int64")), max_nonzeros)
    )
    return (
        vectors.where(F.col("digest") <= pc.max(selected_digests).as_py())
        .toArrow()
        .sort_by("digest")
    )
