"""Toxicity scoring with a weighted lexicon, matched using an Aho-Corasick automaton.

A text's score is ``1 - exp(-evidence)``, where the evidence is the weighted match count per hundred
words. Each term thus contributes independently to the toxicity probability (a noisy-OR model). Terms and
weights are seeded from a small English list and learned from labelled documents in any language.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.batches import map_batches
from scenelake.llm.dataflow import sample_labelled_docs
from scenelake.llm.folding import normalize_words
from scenelake.llm.words import balanced_slices

THRESHOLD = 0.3
# Smoothing added to the word count, so that a single match does not inflate the score of a short text.
PRIOR_WORDS = 50

# Common English insults with initial weights; a trailing * matches any suffix.
INSULTS = {
    "asshole*": 2.0,
    "bastard*": 1.0,
    "bitch*": 2.0,
    "cretin*": 1.0,
    "dumb": 0.5,
    "fuck*": 2.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 4.0,
    "loser": 0.5,
    "moron*": 1.0,
    "scum": 1.0,
    "shit*": 1.0,
    "shut up": 0.5,
    "stupid": 0.5,
}
# Allowlist of harmless phrases; matches inside them are ignored.
EXCEPTIONS = (
    "bastard file",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "no stupid questions",
    "pond scum",
    "shitake",
    "soap scum",
    "trash bag*",
    "trash can",
)

# Prefixes of these lengths are candidate terms alongside whole words, to generalise to unseen suffixes.
_STEM_LENGTHS = (4, 5, 6)
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 4
_FITTING_STEPS = 200
# Shrinks each weight towards its prior by adding a pseudo-observation of the term at this rate.
_SHRINKAGE = 0.3
_MAX_LEARNED_WEIGHT = 1.5


class Lexicon:
    """Weighted terms and exception phrases. Each is one or more words; a trailing ``*`` matches any suffix."""

    def __init__(
        self,
        weights: Mapping[str, float] = INSULTS,
        exceptions: Sequence[str] = EXCEPTIONS,
    ):
        if any(not weight >= 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative")
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions)

    def rates(self, text: str | None) -> dict[str, float]:
        """Return each matched term's frequency per hundred words, ignoring matches in exception phrases."""
        words = normalize_words(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        excluded = {
            pos
            for end, (length, term) in matches
            if term is None
            for pos in range(end - length + 2, end + 1)
        }
        counts = Counter(
            term
            for end, (length, term) in matches
            if term is not None
            and not excluded.issuperset(range(end - length + 2, end))
        )
        return {
            term: 100 * count / (len(words) + PRIOR_WORDS)
            for term, count in counts.items()
        }

    def score(self, rates: Mapping[str, float]) -> float:
        return (
            float(
                -np.expm1(
                    -sum(self.weights[term] * rate for term, rate in rates.items())
                )
            )
            + 0.0
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in self.weights] + [
            (phrase, None) for phrase in self.exceptions
        ]
        for phrase, term in entries:
            if words := normalize_words(phrase):
                key = f" {' '.join(words)}" + ("" if phrase.endswith("*") else " ")
                automaton.add_word(key, (len(key), term))
                # The digit 1 is normalised to i, but it can also stand for l.
                if (variant := key.replace("l", "i")) not in automaton:
                    automaton.add_word(variant, (len(key), term))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic`` (``score >= threshold``) and the matched ``terms``.

    Produces one row per input row without a shuffle; ids are neither validated nor deduplicated.
    Null and empty texts score 0. Other columns are ignored. Texts are never truncated, and an
    empty input gives an empty result.
    """
    scored = docs.select(
        "doc_id", _build_toxicity_column(docs.sparkSession, lexicon).alias("judged")
    )
    is_toxic = F.col("judged.score") >= threshold
    return scored.select(
        "doc_id", "judged.score", is_toxic.alias("toxic"), "judged.terms"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving all columns unchanged."""
    return docs.where(
        _build_toxicity_column(docs.sparkSession, lexicon)["score"] < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = Lexicon(),
    max_rows: int = 20_000,
    max_terms: int = 3_000,
) -> Lexicon:
    """Extend and reweight the seed lexicon ``start`` to fit ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Uses at most ``max_rows`` labelled documents and ``max_terms`` new candidate terms.
    Null labels and texts are ignored, and texts are deduplicated. Returns ``start`` unchanged if
    either class has no examples.
    """
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", (F.col("toxic") == 1).alias("label")), max_rows
    )
    n_toxic, n_clean = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not n_toxic or not n_clean:
        return start
    priors = (
        dict.fromkeys(
            _select_discriminative_terms(sample, n_toxic, n_clean, max_terms), 0.0
        )
        | start.weights
    )
    weights = _fit_weights(sample, Lexicon(priors, start.exceptions), max_rows)
    return Lexicon(
        {term: weight for term, weight in zip(priors, weights.tolist()) if weight > 0},
        start.exceptions,
    )


def _build_toxicity_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("struct<score: double, terms: array<string>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        rates = [broadcast_lexicon.value.rates(text.as_py()) for text in texts]
        scores = pa.array(map(broadcast_lexicon.value.score, rates), pa.float64())
        terms = pa.array(map(sorted, rates), pa.list_(pa.string()))
        return pa.StructArray.from_arrays([scores, terms], ["score", "terms"])

    return score_texts("text")


def _select_discriminative_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return the words and stems most overrepresented in toxic texts, ranked by log-likelihood ratio.

    A stem must occur in toxic texts beyond those of its most frequent continuation. Otherwise "path"
    would inherit the weight of "pathetic".
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in balanced_slices(batch["text"]):
            counts_by_label = {True: Counter(), False: Counter()}
            for row in batch[row_slice].to_pylist():
                words = set(normalize_words(row["text"]))
                stems = {
                    word[:length]
                    for length in _STEM_LENGTHS
                    for word in words
                    if len(word) >= length
                }
                counts_by_label[row["label"]].update(
                    [*words, *(f"{stem}*" for stem in stems)]
                )
            for label, term_counts in counts_by_label.items():
                if term_counts:
                    columns = [
                        list(term_counts),
                        [label] * len(term_counts),
                        list(term_counts.values()),
                    ]
                    yield pa.record_batch(columns, ["term", "label", "n"])

    toxic, clean = F.col("toxic"), F.col("clean")
    doc_rate = (toxic + clean) / (n_toxic + n_clean)
    llr = toxic * F.log(toxic / n_toxic / doc_rate) + F.zeroifnull(
        clean * F.log(clean / n_clean / doc_rate)
    )
    doc_frequencies = (
        map_batches(
            sample, count_doc_frequencies, "term string, label boolean, n bigint"
        )
        .groupBy("term")
        .agg(
            F.expr("sum(if(label, n, 0)) AS toxic"),
            F.expr("sum(if(label, 0, n)) AS clean"),
        )
    )
    ranked = (
        _with_continuation_counts(doc_frequencies.where(toxic > 0))
        .where(toxic - F.col("continued") >= _MIN_TOXIC_TEXTS)
        .where(toxic / n_toxic >= _MIN_LIFT * (clean + 0.5) / n_clean)
        .orderBy(F.desc(llr), "term")
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _with_continuation_counts(doc_frequencies: DataFrame) -> DataFrame:
    """Add ``continued``: the highest ``toxic`` count of any word or longer stem that a term matches."""
    base_term = F.substring_index("term", "*", 1)
    stems = F.array(
        *(
            F.concat(F.substring(base_term, 1, length), F.lit("*"))
            for length in _STEM_LENGTHS
        )
    )
    return (
        doc_frequencies.withColumn(
            "covering", F.explode(F.array_union(F.array("term"), stems))
        )
        .selectExpr("covering AS term", "covering = term AS own", "toxic", "clean")
        .groupBy("term")
        .agg(
            F.expr("max(if(own, toxic, 0)) AS toxic"),
            F.expr("max(if(own, clean, 0)) AS clean"),
            F.expr("max(if(own, 0, toxic)) AS continued"),
        )
    )


def _fit_weights(sample: DataFrame, priors: Lexicon, max_rows: int) -> np.ndarray:
    """Fit the noisy-OR weights by expectation maximisation.

    Each toxic text is attributed to its terms in proportion to their evidence. The weights of words
    that merely co-occur with toxic terms decay to zero.
    """
    term_to_id = {term: term_id for term_id, term in enumerate(priors.weights)}

    def match_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rates = [priors.rates(text.as_py()) for text in batch["text"]]
        term_ids = pa.array(
            [[term_to_id[term] for term in row] for row in rates], pa.list_(pa.int32())
        )
        values = pa.array([list(row.values()) for row in rates], pa.list_(pa.float64()))
        yield batch.select(["digest", "label"]).append_column(
            "terms", term_ids
        ).append_column("rates", values)

    schema = "digest bigint, label boolean, terms array<int>, rates array<double>"
    matched = map_batches(
        sample.withColumn("digest", F.xxhash64("text", "label")), match_terms, schema
    )
    table = matched.orderBy("digest").limit(max_rows).toArrow()
    is_toxic = table["label"].to_numpy()
    term_lists = table["terms"].combine_chunks()
    doc_indices = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    rates = table["rates"].combine_chunks().flatten().to_numpy()

    prior = np.array(list(priors.weights.values()))
    exposure = np.bincount(term_ids, rates, len(prior)) + _SHRINKAGE
    weights, background = np.ones(len(prior)), 0.01
    for _ in range(_FITTING_STEPS):
        evidence = background + np.bincount(
            doc_indices, weights[term_ids] * rates, len(is_toxic)
        )
        inverse_probs = is_toxic / -np.expm1(-evidence)
        expected_counts = weights * np.bincount(
            term_ids, inverse_probs[doc_indices] * rates, len(prior)
        )
        weights = np.minimum(
            (expected_counts + _SHRINKAGE * prior) / exposure,
            np.maximum(prior, _MAX_LEARNED_WEIGHT),
        )
        background = (background * inverse_probs.sum() + 0.1) / len(is_toxic)
    return weights.round(2)
