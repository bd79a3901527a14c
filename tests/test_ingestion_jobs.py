import hashlib
import io
import json
import sys
import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow as pa
import requests
from pyspark import cloudpickle

from scenelake.jobs.ingestion import fetch_in_batches, ingest_pending
from scenelake.operators.downloads import classify_faults, reconcile_storage
from scenelake.scaling import checkpointed
from scenelake.settings import IngestSettings, RetryPolicy
from scenelake.sources import http, per_row, transfer
from scenelake.sources.lake import CATALOG_PARTITIONS, INGESTION_LOG, SCENE_CATALOG
from scenelake.sources.providers import MirrorProvider, ODataProvider
from scenelake.sources.sidecars import list_stored_files
from tests.compare import assert_rows, physical_plan
from tests.rows import indexed, make_product_record, table

CONTENT = b"made-up archive bytes"
MD5 = hashlib.md5(CONTENT).hexdigest()
SETTINGS = IngestSettings(retry=RetryPolicy(base_wait_seconds=0), batches=1)

# Pickle this module by value to ship the fake HTTP service with the job; executors cannot import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def index(lake, *rows):
    lake.append(
        SCENE_CATALOG, table(lake.spark, SCENE_CATALOG, rows), CATALOG_PARTITIONS
    )


def make_mirror_provider(spark, records, fault_rows=(), served=True):
    archives = [
        {"product_id": row["product_id"], "content": CONTENT}
        for row in records
        if served
    ]
    return MirrorProvider(
        table(spark, "odata_products", records),
        table(spark, "scene_archives", archives),
        table(spark, "provider_faults", fault_rows),
        url="https://provider.example",
    )


def faults(name, *failures, message="oops"):
    return [
        {
            "product_name": name,
            "attempt": attempt,
            "stage": stage,
            "http_status": status,
            "message": message,
        }
        for attempt, (stage, status) in enumerate(failures, 1)
    ]


def local_path(uri, *parts):
    return Path(uri.removeprefix("file:"), *parts)


def list_stored_names(lake):
    return sorted(
        path.name
        for path in local_path(lake.archives.root).rglob("*")
        if path.is_file()
    )


class FakeHttpService(requests.adapters.BaseAdapter):
    """Requests adapter that returns canned responses without network access. Expects a dummy token."""

    def send(self, request, **options):
        url = unquote_plus(request.url)
        response = requests.Response()
        response.status_code, response.url, response.request, body = (
            200,
            url,
            request,
            b"",
        )
        if request.headers.get("Authorization") != "Bearer made-up-token":
            response.status_code = 401
        elif (
            "Name eq 'it''s_T32TPT.SAFE'" in url or "Name eq 'away_T32TPT.SAFE'" in url
        ):
            checksum = [
                {"Algorithm": "BLAKE3", "Value": "0"},
                {"Algorithm": "md5", "Value": MD5.upper()},
            ]
            product = {
                "Id": "files" if "it''s" in url else "elsewhere",
                "Checksum": checksum,
            }
            body = json.dumps({"value": [product, {"Id": "second"}]}).encode()
        elif "$filter" in url:
            body = b'{"value":[]}'
        elif "$value" in url:
            response.status_code = 307
            response.headers["Location"] = (
                f"https://{url.split('(')[1].split(')')[0]}.example/zip"
            )
        else:
            body = CONTENT
        response.raw = io.BytesIO(body)
        return response


def stand_in_session():
    session = requests.Session()
    session.mount("https://", FakeHttpService())
    return session


def test_logs_one_outcome_per_pending_product_and_keeps_only_verified_files(
    spark, lake
):
    cases = "ok late refused busy short forged blank unchecked unknown timeless".split()
    names = {key: f"{key}_T32TPT" for key in cases} | {
        "tileless": "x",
        "sly": "../../a_T32TPT",
    }
    rows = [indexed(name) for name in names.values() if name != names["timeless"]]
    rows += [
        indexed(names["timeless"], acquisition_time=None),
        indexed(names["ok"] + ".SAFE", "another"),
    ]
    rows += [
        indexed("cloudy_T32TPT", cloud_cover=90.1),
        indexed("unrated_T32TPT", cloud_cover=None),
    ]
    index(lake, *rows)
    overrides = {
        "short": {
            "content_length": 5,
            "checksum": [{"algorithm": "MD5", "value": "0"}],
        },
        "forged": {"checksum": [{"algorithm": "md5", "value": "ABC"}]},
        "blank": {"checksum": [{"algorithm": "MD5", "value": ""}]},
        "unchecked": {
            "content_length": None,
            "checksum": [{"algorithm": "MD5", "value": None}],
        },
    }
    records = [
        make_product_record(names[key], CONTENT, **overrides.get(key, {}))
        for key in names
        if key != "unknown"
    ]
    fault_rows = faults(names["late"], ("lookup", None), ("download", 503))
    fault_rows += faults(names["refused"], ("lookup", 500), ("lookup", 404))
    fault_rows += faults(
        names["busy"], ("download", 404), ("download", 500), ("lookup", 502)
    )

    result = ingest_pending(
        lake,
        make_mirror_provider(spark, records, fault_rows * 2),
        replace(SETTINGS, batches=3),
    )
    day, failed = "2022_03_15", "failed_permanent"
    traversal_path = f"T32TPT/{day}/{names['sly']}/{names['sly']}.zip"
    assert_rows(
        result.select(
            "product_name", "status", "tile_id", "acquisition_date", "error_message"
        ),
        [
            *(
                (names[key], "success", "T32TPT", day, None)
                for key in ("ok", "late", "unchecked")
            ),
            (names["refused"], failed, None, None, "unexpected: oops"),
            (
                names["busy"],
                "failed_retryable",
                "T32TPT",
                day,
                "OData query returned 502",
            ),
            (
                names["short"],
                failed,
                "T32TPT",
                day,
                "Size mismatch: expected 5 bytes, got 21",
            ),
            (
                names["forged"],
                failed,
                "T32TPT",
                day,
                f"Checksum mismatch: expected MD5 abc, got {MD5}",
            ),
            (
                names["blank"],
                failed,
                "T32TPT",
                day,
                f"Checksum mismatch: expected MD5 , got {MD5}",
            ),
            (
                names["unknown"],
                failed,
                None,
                None,
                "Product not found in OData: unknown_T32TPT.SAFE",
            ),
            (
                names["timeless"],
                failed,
                "T32TPT",
                None,
                "Unable to extract acquisition date of: timeless_T32TPT",
            ),
            ("x", failed, None, None, "Unable to extract tile_id from: x"),
            (
                names["sly"],
                failed,
                "T32TPT",
                day,
                f"unexpected: Path leaves the store: {traversal_path}",
            ),
        ],
    )
    assert result.dtypes == table(spark, INGESTION_LOG, []).dtypes
    zip_names = [f"{names[key]}.zip" for key in ("ok", "late", "unchecked")]
    assert list_stored_names(lake) == sorted(zip_names + ["metadata.json"] * 3)

    success_row = result.where("product_name = 'ok_T32TPT'").first()
    sidecar = json.loads(
        local_path(success_row.storage_path, "metadata.json").read_text()
    )
    assert local_path(success_row.storage_path, "ok_T32TPT.zip").read_bytes() == CONTENT
    assert (success_row.aoi_id, json.loads(success_row.checksum)) == (
        "another",
        [{"Algorithm": "MD5", "Value": MD5}],
    )
    assert (
        len(sidecar) == 14
        and sidecar["acquisition_time"] == "2022-03-15T12:00:00.000000Z"
    )
    findings = reconcile_storage(result, list_stored_files(spark, lake.archives))
    assert_rows(findings.select("finding"), [("ok",)] * 3)


def test_rerun_retries_only_failures_and_applies_filters(spark, lake):
    index(
        lake,
        indexed("a_T32TPT.SAFE"),
        indexed("b_T32TPT"),
        indexed("c_T32TPT", "hill", cloud_cover=95.0),
    )
    provider = make_mirror_provider(
        spark,
        [
            make_product_record("a_T32TPT", CONTENT),
            make_product_record("c_T32TPT", CONTENT),
        ],
    )
    ingest_pending(lake, provider, SETTINGS)
    assert_rows(
        ingest_pending(lake, provider, SETTINGS).select("product_name"), [("b_T32TPT",)]
    )
    aoi_settings = IngestSettings(max_cloud_cover=95, aoi_id="hill")
    assert_rows(
        ingest_pending(lake, provider, aoi_settings).select("product_name"),
        [("c_T32TPT",)],
    )


def test_resumed_run_reuses_only_verified_archives(spark, lake):
    index(lake, indexed("whole_T32TPT"), indexed("damaged_T32TPT"))
    records = [
        make_product_record("whole_T32TPT", CONTENT),
        make_product_record("damaged_T32TPT", CONTENT),
    ]
    next(fetch_in_batches(lake, make_mirror_provider(spark, records), SETTINGS, "run"))
    lake.archives.write_bytes(
        "T32TPT/2022_03_15/damaged_T32TPT/damaged_T32TPT.zip", CONTENT.upper()
    )

    resumed = ingest_pending(
        lake, make_mirror_provider(spark, records, served=False), SETTINGS, "run"
    )
    expected = [("whole_T32TPT", "success"), ("damaged_T32TPT", "failed_retryable")]
    assert_rows(resumed.select("product_name", "status"), expected)
    assert (
        ingest_pending(
            lake, make_mirror_provider(spark, records), SETTINGS, "run"
        ).count()
        == 2
    )


def test_token_is_sent_only_to_trusted_hosts(lake):
    index(lake, indexed("it's_T32TPT"), indexed("away_T32TPT"), indexed("none_T32TPT"))
    trusted_hosts = ["provider.example", "files.example"]
    transport = http.HttpTransport(
        lambda: "made-up-token", trusted_hosts, stand_in_session
    )
    result = ingest_pending(
        lake, ODataProvider("https://provider.example/v1", transport), SETTINGS
    )
    assert_rows(
        result.select("product_name", "status", "file_size_bytes"),
        [
            ("it's_T32TPT", "success", len(CONTENT)),
            ("away_T32TPT", "failed_retryable", None),
            ("none_T32TPT", "failed_permanent", None),
        ],
    )


def test_token_is_cached_until_near_expiry(monkeypatch):
    issue_times = []

    def get_token():
        issue_times.append(http.time.time())
        return "made-up-token"

    transport = http.HttpTransport(get_token, ["files.example"], stand_in_session)
    for now in (1000, 1500, 1600):
        monkeypatch.setattr(http.time, "time", lambda now=now: now)
        assert transport.text("https://files.example/zip") == CONTENT.decode()
    assert issue_times == [1000, 1600]


def test_archives_are_copied_in_bounded_chunks():
    assert [len(chunk) for chunk in transfer.iter_chunks(bytes(2**24 + 1))] == [
        2**23,
        2**23,
        1,
    ]


def test_messages_are_truncated_by_character_and_backoff_is_exponential(spark):
    long_message = "雲" * 600
    fault_rows = faults("a", ("lookup", 403), message=long_message) + faults(
        "b", *[("download", 404)] * 4, message=long_message
    )
    fault_rows += faults("c", *[("lookup", None)] * 3, message=None)
    assert_rows(
        classify_faults(
            table(spark, "provider_faults", fault_rows), RetryPolicy(max_attempts=4)
        ),
        [
            ("a", "failed_permanent", 1, 0, "unexpected: " + long_message[:480]),
            (
                "b",
                "failed_retryable",
                4,
                35,
                f"Download network error: {long_message}"[:500],
            ),
            ("c", "success", 4, 35, None),
        ],
    )


def test_ingestion_task_uses_single_python_worker(spark, lake, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(
        "scenelake.jobs.ingestion.checkpointed", record_plan_and_checkpoint
    )
    index(lake, indexed("a_T32TPT"))
    result = ingest_pending(
        lake,
        make_mirror_provider(spark, [make_product_record("a_T32TPT", CONTENT)]),
        SETTINGS,
    )
    assert_rows(result.select("status"), [("success",)])
    assert list_stored_names(lake) == ["a_T32TPT.zip", "metadata.json"]
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_archive_batch_is_not_fully_materialized_in_python(spark, monkeypatch):
    batch = pa.record_batch({"number": range(2000), "content": [bytes(8000)] * 2000})
    monkeypatch.setattr(
        per_row, "map_task", lambda df, func, schema: func(iter([batch]))
    )
    empty_df = spark.createDataFrame([], "number bigint, content binary")
    results = per_row.with_io_result(
        empty_df, lambda row: {"size": len(row["content"])}, "size int", ["content"]
    )
    tracemalloc.start()
    try:
        result_table, (_, peak_bytes) = (
            pa.Table.from_batches(list(results)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert result_table.to_pydict() == {
        "number": list(range(2000)),
        "size": [8000] * 2000,
    }
    assert peak_bytes < batch.nbytes / 8
