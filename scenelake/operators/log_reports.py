"""Reports on the ingestion log. Exact duplicate rows are counted once unless noted otherwise."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.operators.downloads import filter_successful
from scenelake.schemas import FAILED_PERMANENT, FAILED_RETRYABLE, SUCCESS

MONTHLY_QUOTA_BYTES = 10**13

# Maps error message prefixes to failure causes.
FAILURE_CAUSES = {
    "Product not found": "not_found",
    "Unable to extract": "no_tile",
    "Size mismatch": "size",
    "Checksum mismatch": "checksum",
    "OData query": "lookup",
    "Download": "download",
    "unexpected:": "unexpected",
}

_SUCCEEDED = f"status = '{SUCCESS}'"
_BYTES_DOWNLOADED = (
    f"coalesce(sum(IF({_SUCCEEDED}, file_size_bytes, 0)), 0) AS bytes_downloaded"
)


def ingested_products(log: DataFrame) -> DataFrame:
    """Return each ingested product's download count and the bytes wasted on repeat downloads."""
    size_bytes = "coalesce(file_size_bytes, 0)"
    return (
        filter_successful(log)
        .distinct()
        .groupBy("product_name")
        .agg(
            F.count("*").alias("n_downloads"),
            F.min("ingestion_completed_at").alias("first_ingested_at"),
            F.max("ingestion_completed_at").alias("last_ingested_at"),
            F.expr(f"sum({size_bytes}) - max({size_bytes}) AS wasted_bytes"),
        )
    )


def log_row_count(log: DataFrame) -> DataFrame:
    """Return the log's row count, including duplicates, as a single-row DataFrame."""
    return log.agg(F.count("*").alias("log_rows"))


def logged_aois(log: DataFrame) -> DataFrame:
    """Count rows (including duplicates) and distinct products per AOI, with the total log row count."""
    return (
        log.groupBy("aoi_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("product_name").alias("n_products"),
        )
        .withColumn("log_rows", log_row_count(log).scalar())
    )


def status_summary(log: DataFrame) -> DataFrame:
    """Count rows (including duplicates) per AOI and status. Reflects history, not current state."""
    return (
        log.groupBy("aoi_id", "status")
        .agg(F.count("*").alias("n"))
        .orderBy("aoi_id", "status")
    )


def failure_causes(log: DataFrame) -> DataFrame:
    """Count failures, affected products and products that later succeeded, per status and cause."""
    when_clauses = " ".join(
        f"WHEN startswith(error_message, '{prefix}') THEN '{cause}'"
        for prefix, cause in FAILURE_CAUSES.items()
    )
    failures = (
        log.where(f"NOT {_SUCCEEDED}")
        .distinct()
        .groupBy(
            "status",
            F.expr(f"CASE {when_clauses} ELSE 'other' END AS cause"),
            "product_name",
        )
        .agg(
            F.count("*").alias("n_failures"),
            F.max("ingestion_completed_at").alias("last_failure"),
        )
    )
    latest_successes = (
        filter_successful(log)
        .groupBy("product_name")
        .agg(F.max("ingestion_completed_at").alias("last_success"))
    )
    return (
        failures.join(latest_successes, "product_name", "left")
        .groupBy("status", "cause")
        .agg(
            F.sum("n_failures").alias("n_failures"),
            F.count("*").alias("n_products"),
            F.expr("count_if(last_success > last_failure) AS n_recovered"),
        )
    )


def quota_usage(log: DataFrame, quota_bytes: int = MONTHLY_QUOTA_BYTES) -> DataFrame:
    """Return daily download volume and month-to-date usage against the provider's quota."""
    month_to_date_window = Window.partitionBy(
        F.trunc("download_date", "month")
    ).orderBy("download_date")
    used_bytes = F.col("month_to_date_bytes")
    return (
        filter_successful(log)
        .distinct()
        .groupBy(F.to_date("ingestion_completed_at").alias("download_date"))
        .agg(F.count("*").alias("n_downloads"), F.expr(_BYTES_DOWNLOADED))
        .withColumn(
            "month_to_date_bytes", F.sum("bytes_downloaded").over(month_to_date_window)
        )
        .withColumns(
            {
                "quota_share": used_bytes / quota_bytes,
                "over_quota": used_bytes > quota_bytes,
            }
        )
    )


def sessionize_runs(
    log: DataFrame, session_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Aggregate the log to one row per run, AOI and session.

    Manual runs share an id, so a gap longer than ``session_gap`` starts a new session. Such a gap
    cannot occur within a time bucket of width ``session_gap``. Rows are therefore pre-aggregated
    per bucket and only the buckets are sorted, however many rows a run has.
    """
    gap_micros = session_gap // timedelta(microseconds=1)
    run_key = ["run_id", "aoi_id"]
    failure_expr = f"IF({_SUCCEEDED}, NULL, struct(ingestion_started_at, product_name))"
    time_buckets = (
        log.distinct()
        .groupBy(
            *run_key,
            F.expr(f"floor(unix_micros(ingestion_started_at) / {gap_micros}) AS slot"),
        )
        .agg(
            F.min("ingestion_started_at").alias("first_start"),
            F.max("ingestion_started_at").alias("last_start"),
            F.max("ingestion_completed_at").alias("ended_at"),
            F.count("*").alias("n_scenes"),
            F.expr(f"count_if(NOT {_SUCCEEDED}) AS n_failed"),
            F.expr(_BYTES_DOWNLOADED),
            F.expr(f"min({failure_expr}) AS first_failure"),
        )
    )
    run_window = Window.partitionBy(run_key).orderBy("slot")
    elapsed_micros = F.unix_micros("first_start") - F.unix_micros(
        F.lag("last_start").over(run_window)
    )
    return (
        time_buckets.withColumn("resumed", elapsed_micros > gap_micros)
        .withColumn("sitting", F.count_if("resumed").over(run_window))
        .groupBy(*run_key, "sitting")
        .agg(
            F.min("first_start").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("n_scenes", "n_failed", "bytes_downloaded")
            ),
            F.expr("min(first_failure).product_name AS first_failure"),
        )
        .drop("sitting")
    )


def product_states(log: DataFrame) -> DataFrame:
    """Return each product's current state; any success overrides later failures. Supports streaming."""
    outcomes = log.select("product_name", "ingestion_completed_at", "status").distinct()
    # Prefer successes, then the latest outcome, and break ties by status in ascending order.
    top_outcome = (
        f"min(struct(NOT {_SUCCEEDED}, -unix_micros(ingestion_completed_at), status))"
    )
    return outcomes.groupBy("product_name").agg(
        F.expr(f"{top_outcome}.status AS current_status"),
        F.count("*").alias("n_outcomes"),
        F.expr(f"count_if(NOT {_SUCCEEDED}) AS n_failures"),
        F.max("ingestion_completed_at").alias("last_completed_at"),
        F.expr(
            f"min(IF({_SUCCEEDED}, ingestion_completed_at, NULL)) AS first_success_at"
        ),
    )


def daily_health(log: DataFrame) -> DataFrame:
    """Return status counts, volume and maximum duration per AOI and completion day. Supports streaming."""
    duration_micros = (
        "unix_micros(ingestion_completed_at) - unix_micros(ingestion_started_at)"
    )
    return (
        log.distinct()
        .groupBy(
            "aoi_id",
            F.date_trunc("day", "ingestion_completed_at").alias("window_start"),
        )
        .agg(
            F.expr(f"count_if({_SUCCEEDED}) AS n_success"),
            F.expr(f"count_if(status = '{FAILED_RETRYABLE}') AS n_retryable"),
            F.expr(f"count_if(status = '{FAILED_PERMANENT}') AS n_permanent"),
            F.expr(_BYTES_DOWNLOADED),
            F.expr(f"max({duration_micros}) / 1e6 AS max_seconds"),
        )
    )
