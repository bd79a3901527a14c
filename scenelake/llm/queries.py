"""Predefined queries that run each text operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.decontamination import find_contamination
from scenelake.llm.expressions import tokenize_words
from scenelake.llm.html_extraction import extract_main_text
from scenelake.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from scenelake.llm.language_id import identify_language, train_language_model
from scenelake.llm.mixing import Level, MixtureConfig, mix_sources
from scenelake.llm.quality import evaluate_quality
from scenelake.llm.secret_scan import ENTROPY, scan_secrets
from scenelake.llm.substring_dedup import remove_repeated_passages
from scenelake.llm.tables import load
from scenelake.llm.token_counts import Vocabulary, count_tokens
from scenelake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

# Documents have no domain column, so the training mixture maps sources to domains. Unlisted sources are "web".
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "forums": ["src8", "src9"],
}
DOMAIN_WEIGHTS = {"web": 45, "books": 30, "news": 20, "forums": 5}
LANGUAGE_WEIGHTS = {"en": 10, "de": 4, "fr": 3, "es": 3}


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split excluded from all model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the holdout split."""
    return learn_lexicon(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").where(~held_out()),
    )


def training_mixture_config() -> MixtureConfig:
    """Configure a corpus-sized word budget, allocated by domain, then language, then equally by source."""
    domain = F.coalesce(
        *(
            F.when(F.col("source").isin(sources), name)
            for name, sources in DOMAIN_SOURCES.items()
        ),
        F.lit("web"),
    )
    return MixtureConfig(
        [
            Level(domain, DOMAIN_WEIGHTS),
            Level("lang", LANGUAGE_WEIGHTS),
            Level("source"),
        ],
        max_epochs=3,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contribute to it."""
    scored = score_toxicity(
        load(spark, data_dir, "documents"), train_corpus_lexicon(spark, data_dir)
    )
    return scored.withColumn("held_out", held_out()).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(toxic) AS predicted",
        "array_join(terms, ',') AS terms",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(width=4, threshold=0.85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(load(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item IDs."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout split."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_language(docs, train_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document and a digest of the rest."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", tokenize_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents according to :func:`training_mixture_config`, with one row for each epoch that uses them."""
    return mix_sources(load(spark, data_dir, "documents"), training_mixture_config())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets by kind and position, with a digest of the pattern-matched spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(ENTROPY),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        load(spark, data_dir, "documents"), Vocabulary.from_file(tokenizer)
    )
