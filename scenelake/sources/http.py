"""HTTP requests made from tasks, with bearer tokens that are renewed before they expire."""

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urljoin, urlsplit

TIMEOUT_SECONDS = 60
TOKEN_LIFETIME_SECONDS = 540
MAX_REDIRECTS = 10


class RequestFailed(Exception):
    """The service answered with an error status, or, if ``http_status`` is None, not at all."""

    def __init__(self, http_status: int | None, message: str | None):
        super().__init__(message)
        self.http_status = http_status
        self.message = message


def _new_session():
    import requests

    return requests.Session()


@dataclass
class HttpTransport:
    """Sends requests on one connection pool per task. Needs the ``requests`` package.

    ``get_token`` is called on the executors. Its token goes only to ``trusted_hosts``, so a
    redirect or a link in a reply cannot carry it elsewhere.
    """

    get_token: Callable[[], str] | None = None
    trusted_hosts: Collection[str] = ()
    new_session: Callable = _new_session
    _token: str | None = field(default=None, init=False, repr=False)
    _token_time: float = field(default=0.0, init=False, repr=False)

    def send(self, url: str, params: dict | None = None, body: dict | None = None):
        """Return the streaming response to a GET, or to a POST if there is a JSON ``body``."""
        for _ in range(MAX_REDIRECTS):
            try:
                response = self._session.request(
                    "GET" if body is None else "POST",
                    url,
                    params=params,
                    json=body,
                    headers=self._headers(url),
                    timeout=TIMEOUT_SECONDS,
                    stream=True,
                    allow_redirects=False,
                )
            except OSError as error:
                raise RequestFailed(None, str(error)) from error
            if response.ok and not response.is_redirect:
                return response
            response.close()
            if not response.is_redirect:
                raise RequestFailed(
                    response.status_code, f"{response.status_code} {response.reason}"
                )
            url = urljoin(url, response.headers["Location"])
            params = None
        raise RequestFailed(None, "too many redirects")

    def chunks(
        self, url: str, size: int, params: dict | None = None, body: dict | None = None
    ):
        """Yield a reply in pieces of at most ``size`` bytes."""
        with self.send(url, params, body) as response:
            try:
                yield from response.iter_content(size)
            except OSError as error:
                raise RequestFailed(None, str(error)) from error

    def text(
        self, url: str, params: dict | None = None, body: dict | None = None
    ) -> str:
        """Return a whole reply as text."""
        return b"".join(self.chunks(url, 2**16, params, body)).decode(errors="replace")

    @cached_property
    def _session(self):
        return self.new_session()

    def _headers(self, url: str) -> dict[str, str]:
        if self.get_token is None or urlsplit(url).hostname not in self.trusted_hosts:
            return {}
        if (
            self._token is None
            or time.time() - self._token_time > TOKEN_LIFETIME_SECONDS
        ):
            self._token, self._token_time = self.get_token(), time.time()
        return {"Authorization": f"Bearer {self._token}"}
