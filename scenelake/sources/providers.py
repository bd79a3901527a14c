"""Archive providers backed by a live OData service or by tables that mirror one."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.names import SAFE_SUFFIX
from scenelake.functions.outcomes import DOWNLOAD, LOOKUP
from scenelake.operators.downloads import provider_records
from scenelake.scaling import broadcast_if_small
from scenelake.sources.http import HttpTransport, RequestFailed
from scenelake.sources.transfer import CHUNK_BYTES, ProviderClient, iter_chunks


class Provider(ABC):
    """A source of product records and archives.

    Tasks call its :attr:`client` once per product and attempt. Any table data the client needs
    is joined to the products beforehand by :meth:`describe` and :meth:`supply`.
    """

    url: str

    @property
    @abstractmethod
    def client(self) -> ProviderClient:
        """The picklable client that runs on executors."""

    def describe(self, products: DataFrame, max_attempts: int) -> DataFrame:
        """Enrich all products in a run with the lightweight metadata the client needs."""
        return products

    @abstractmethod
    def supply(self, products: DataFrame) -> DataFrame:
        """Distribute one batch of enriched products across download tasks."""


@dataclass
class ODataProvider(Provider):
    """A live OData service with a ``Products`` entity set, limited to ``connections`` concurrent requests."""

    url: str
    transport: HttpTransport
    connections: int = 4

    @property
    def client(self) -> ProviderClient:
        return self

    def supply(self, products: DataFrame) -> DataFrame:
        return products.repartition(self.connections)

    def lookup(self, product: dict, attempt: int) -> dict | None:
        escaped_name = product["product_name"].replace("'", "''") + SAFE_SUFFIX
        response = self.transport.text(
            f"{self.url}/Products", {"$filter": f"Name eq '{escaped_name}'"}
        )
        return next(
            map(_parse_product_record, json.loads(response).get("value") or []), None
        )

    def download(self, product: dict, record: dict, attempt: int) -> Iterator[bytes]:
        return self.transport.chunks(
            f"{self.url}/Products({record['product_id']})/$value", CHUNK_BYTES
        )


@dataclass
class MirrorProvider(Provider):
    """A provider that serves records, archives and error responses from tables.

    ``faults`` numbers each product's attempts across runs; ``earlier_tries`` is the number of
    attempts that precede this run.
    """

    odata_products: DataFrame
    archives: DataFrame
    faults: DataFrame
    url: str
    earlier_tries: int = 0

    @property
    def client(self) -> ProviderClient:
        return _MirrorClient()

    def describe(self, products: DataFrame, max_attempts: int) -> DataFrame:
        faults = (
            self.faults.withColumn("attempt", F.col("attempt") - self.earlier_tries)
            .where(f"attempt BETWEEN 1 AND {max_attempts}")
            .groupBy("product_name")
            .agg(
                F.expr(
                    "collect_set(struct(attempt, stage, http_status, message)) AS faults"
                )
            )
        )
        records = provider_records(self.odata_products).drop("n_hits")
        return products.join(records, "product_name", "left").join(
            faults, "product_name", "left"
        )

    def supply(self, products: DataFrame) -> DataFrame:
        """Join products to their archives, broadcasting small batches to avoid shuffling archive bytes."""
        products = products.withColumn("product_id", F.col("record.product_id"))
        matched = self.archives.join(
            broadcast_if_small(products, max_rows=100_000), "product_id"
        )
        unmatched = products.join(
            self.archives.select("product_id"), "product_id", "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)


class _MirrorClient:
    def lookup(self, product: dict, attempt: int) -> dict | None:
        self._raise_fault(product, attempt, LOOKUP)
        return product["record"]

    def download(self, product: dict, record: dict, attempt: int) -> Iterator[bytes]:
        self._raise_fault(product, attempt, DOWNLOAD)
        if product["content"] is None:
            raise RequestFailed(
                404, f"404 no archive for product {record['product_id']}"
            )
        return iter_chunks(product["content"])

    @staticmethod
    def _raise_fault(product: dict, attempt: int, stage: str) -> None:
        for fault in product["faults"] or ():
            if (fault["attempt"], fault["stage"]) == (attempt, stage):
                raise RequestFailed(fault["http_status"], fault["message"])


def _parse_product_record(hit: dict) -> dict:
    raw_checksums = hit.get("Checksum")
    checksums = [
        {"algorithm": e.get("Algorithm"), "value": e.get("Value", "")}
        for e in raw_checksums or ()
    ]
    md5 = next(
        (e["value"] for e in checksums if (e["algorithm"] or "").upper() == "MD5"), None
    )
    return {
        "product_id": hit["Id"],
        "content_length": hit.get("ContentLength"),
        "checksum": None if raw_checksums is None else checksums,
        "expected_md5": md5 and md5.lower(),
    }
