"""Harvest: paginate a STAC search API for all AOIs in parallel and land the raw responses."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.aois import usable_aois
from scenelake.operators.cells import BOX
from scenelake.scaling import prevent_broadcast, stage_as_parquet
from scenelake.schemas import FAILED_PERMANENT, FAILED_RETRYABLE, SUCCESS
from scenelake.settings import DEFAULT_COLLECTION, RetryPolicy
from scenelake.sources.control_files import ControlFileStore
from scenelake.sources.http import RequestFailed
from scenelake.sources.pages import land_pages, read_pages
from scenelake.sources.per_row import flat_map_rows

SEARCH_KEY = ["aoi_id", "start_date", "end_date"]
# Placeholder link in recorded responses for a search's first request, which has no link to follow.
FIRST_LINK = "start"

_RESPONSE_SCHEMA = """
    aoi_id string, start_date date, end_date date, fetched_at timestamp, body string, n_items int,
    n_requests int, failure string, error_message string"""
_OK, _TOO_MANY_REQUESTS = 200, 429

# Takes a search, a link (None for the first page) and an attempt number; returns the body or raises RequestFailed.
PageFetcher = Callable[[dict, dict | None, int], str | None]


@dataclass(frozen=True)
class CatalogService:
    """A STAC API endpoint and its request settings.

    ``fetch(url, params, body)`` runs on the executors and returns the response text or raises
    ``RequestFailed``; ``HttpTransport().text`` is the HTTP implementation. ``page_size`` is the number of
    items per response and does not limit the total number of results.
    """

    url: str
    fetch: Callable[[str, dict | None, dict | None], str]
    collection: str = DEFAULT_COLLECTION
    page_size: int = 100
    connections: int = 8
    retry: RetryPolicy = RetryPolicy()

    def ask(self, search: dict, link: dict | None, attempt: int) -> str:
        if link:
            return self.fetch(link["href"], None, link.get("body"))
        params = {
            "collections": self.collection,
            "bbox": ",".join(repr(search[bound]) for bound in BOX),
            "datetime": f"{search['start_date']}T00:00:00Z/{search['end_date']}T23:59:59.999999Z",
            "limit": self.page_size,
        }
        return self.fetch(f"{self.url}/search", params, None)


def build_monthly_searches(aois: DataFrame) -> DataFrame:
    """Split each valid AOI's date range into calendar months to limit pagination depth."""
    months = "sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)"
    return (
        usable_aois(aois)
        .selectExpr("*", f"explode({months}) AS month")
        .selectExpr(
            "aoi_id",
            "greatest(start_date, month) AS start_date",
            "least(end_date, last_day(month)) AS end_date",
            *BOX,
        )
    )


def harvest_catalog(
    aois: DataFrame, service: CatalogService, landing_dir: str
) -> DataFrame:
    """Write all result pages for every AOI to ``landing_dir`` and return one row per search.

    A search fails if it exhausts its retries, or if a ``next`` link has no URL or forms a cycle. Its earlier
    pages are kept and other searches are unaffected. New pages get higher IDs than existing ones, so
    their revisions of an item take precedence.
    """
    return _run_searches(
        build_monthly_searches(aois).repartition(service.connections),
        service.ask,
        service.retry,
        landing_dir,
    )


def harvest_recorded_responses(
    aois: DataFrame,
    recorded_responses: DataFrame,
    landing_dir: str,
    max_attempts: int = RetryPolicy.max_attempts,
) -> DataFrame:
    """Like :func:`harvest_catalog`, but replay a table of recorded responses, such as a proxy's archive.

    A request with no recorded response is treated as a network error.
    """
    join_key = ["aoi_id", "year_month"]
    responses = recorded_responses.groupBy(join_key).agg(
        F.expr("collect_set(struct(link, attempt, http_status, body)) AS replies")
    )
    searches = build_monthly_searches(aois).withColumn(
        "year_month", F.date_format("start_date", "yyyy-MM")
    )
    searches_with_responses = searches.join(
        prevent_broadcast(responses), join_key, "left"
    )
    return _run_searches(
        searches_with_responses,
        _get_recorded_response,
        RetryPolicy(max_attempts, base_wait_seconds=0),
        landing_dir,
    )


def _get_recorded_response(search: dict, link: dict | None, attempt: int) -> str | None:
    request_key = (link["href"] if link else FIRST_LINK, attempt)
    response = next(
        (
            row
            for row in search["replies"] or ()
            if (row["link"], row["attempt"]) == request_key
        ),
        {},
    )
    if (status := response.get("http_status")) != _OK:
        raise RequestFailed(status, f"status {status}" if status else "no reply")
    return response["body"]


def _run_searches(
    searches: DataFrame, fetch_page: PageFetcher, retry: RetryPolicy, landing_dir: str
) -> DataFrame:
    spark = searches.sparkSession
    responses = stage_as_parquet(
        flat_map_rows(
            searches,
            lambda search: _paginate_search(search, fetch_page, retry),
            _RESPONSE_SCHEMA,
            rows_at_once=50,
        )
    )

    max_page_id = 0
    if ControlFileStore(spark, landing_dir).names():
        (max_page_id,) = (
            read_pages(spark, landing_dir).selectExpr("nvl(max(page_id), 0)").first()
        )
    page_id = F.monotonically_increasing_id() + (max_page_id + 1)
    land_pages(
        responses.where("n_items > 0").withColumn("page_id", page_id), landing_dir
    )

    return responses.groupBy(SEARCH_KEY).agg(
        F.expr(f"coalesce(max(failure), '{SUCCESS}') AS status"),
        F.expr("count_if(n_items > 0) AS n_pages"),
        F.sum("n_items").alias("n_items"),
        F.sum("n_requests").alias("n_requests"),
        F.max("error_message").alias("error_message"),
    )


def _paginate_search(
    search: dict, fetch_page: PageFetcher, retry: RetryPolicy
) -> Iterator[dict]:
    """Yield one row per page, following ``next`` links until the last page or a failure."""
    link, seen_requests = None, set()
    while True:
        response, link = _request_page(search, link, fetch_page, retry)
        request_key = link and repr((link.get("href"), link.get("body")))
        if link and not (isinstance(link.get("href"), str) and link["href"]):
            response |= {
                "failure": FAILED_PERMANENT,
                "error_message": "The next link has no address",
            }
        elif request_key in seen_requests:
            response |= {
                "failure": FAILED_PERMANENT,
                "error_message": "The next link leads back",
            }
        yield search | response
        if not link or "failure" in response:
            return
        seen_requests.add(request_key)


def _request_page(
    search: dict, link: dict | None, fetch_page: PageFetcher, retry: RetryPolicy
) -> tuple[dict, dict | None]:
    """Fetch one page and its next link, retrying on server errors, throttling and malformed responses."""
    for attempt in range(1, retry.max_attempts + 1):
        if attempt > 1:
            time.sleep(retry.wait_after(attempt - 1))
        response = {
            "fetched_at": datetime.now(UTC),
            "n_items": 0,
            "n_requests": attempt,
        }
        try:
            body = fetch_page(search, link, attempt)
            n_items, next_link = _parse_page(body)
            return response | {"body": body, "n_items": n_items}, next_link
        except ValueError as error:
            response |= {
                "failure": FAILED_RETRYABLE,
                "error_message": f"Unreadable reply: {error}",
            }
        except RequestFailed as error:
            status = error.http_status or 500
            is_permanent = status < 500 and status != _TOO_MANY_REQUESTS
            response |= {
                "failure": FAILED_PERMANENT if is_permanent else FAILED_RETRYABLE,
                "error_message": error.message,
            }
            if is_permanent:
                break
    return response, None


def _parse_page(body: str | None) -> tuple[int, dict | None]:
    page = json.loads(body or "")
    if not isinstance(page, dict) or not isinstance(page.get("features"), list):
        raise ValueError("no list of features")
    links = page["links"] if isinstance(page.get("links"), list) else []
    next_links = (
        link for link in links if isinstance(link, dict) and link.get("rel") == "next"
    )
    return len(page["features"]), next(next_links, None)
