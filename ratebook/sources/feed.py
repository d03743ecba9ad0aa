"""HTTP client for the paginated price service. Runs on the executors."""

import json
import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlencode

import requests

API_VERSION = "2023-01-01-preview"
REQUESTS_PER_FETCH = 5
TIMEOUT_SECONDS = 120


class FetchResult(NamedTuple):
    """The result of fetching one URL. `body` is None if every request failed."""

    page_url: str
    requests: int
    body: str | None = None
    item_count: int | None = None
    next_page_link: str | None = None


@dataclass(frozen=True)
class PriceService:
    """Price catalog client with endpoint, timeout and retry settings.

    Pages in a pagination chain must be fetched sequentially. `slices` are filter expressions that
    together cover the catalog; each produces a separate chain per currency.

    A `file://` URL points to a mirror of the service in a directory mounted on all executors.
    Its files are named after the URLs, including the query string, and link to one another.
    """

    base_url: str
    api_version: str = API_VERSION
    slices: Sequence[str] = ()
    timeout_seconds: float = TIMEOUT_SECONDS
    requests_per_fetch: int = REQUESTS_PER_FETCH
    backoff_seconds: float = 2
    max_backoff_seconds: float = 60

    def start_urls(self, currency: str) -> list[str]:
        """Return the first page URL of each chain for a currency."""
        params = {"api-version": self.api_version, "currencyCode": currency}
        params_by_slice = [{**params, "$filter": expr} for expr in self.slices] or [
            params
        ]
        return [f"{self.base_url}?{urlencode(params)}" for params in params_by_slice]

    def walk(self, url: str | None) -> Iterator[FetchResult]:
        """Paginate from `url`, yielding results until a fetch fails or the links end or cycle."""
        visited = set()
        with requests.Session() as session:
            while url and url not in visited:
                visited.add(url)
                yield (result := self.fetch(session, url))
                url = result.next_page_link

    def fetch(self, session: requests.Session, url: str) -> FetchResult:
        """Fetch one page, making at most `requests_per_fetch` requests.

        HTTP errors, timeouts, connections dropped at any point and invalid page bodies all count
        as failures. Retries use exponential backoff and honour `Retry-After`.
        """
        for request_no in range(1, self.requests_per_fetch + 1):
            try:
                body = self._request(session, url).decode("utf-8-sig")
                return FetchResult(
                    url, request_no, body, *_parse_count_and_next_link(body)
                )
            except (OSError, ValueError) as error:
                logging.getLogger(__name__).warning(
                    "A request for %s failed: %s", url, error
                )
                delay = max(
                    self.backoff_seconds * 2 ** (request_no - 1),
                    _parse_retry_after(error),
                )
            if request_no < self.requests_per_fetch:
                time.sleep(min(delay, self.max_backoff_seconds))
        return FetchResult(url, self.requests_per_fetch)

    def _request(self, session: requests.Session, url: str) -> bytes:
        # Only allow file:// links for mirrors, so a remote response can never open a local file.
        if self.base_url.startswith("file://") and url.startswith("file://"):
            return Path(url.removeprefix("file://")).read_bytes()
        response = session.get(url, timeout=self.timeout_seconds)
        response.raise_for_status()
        return response.content


def _parse_retry_after(error: Exception) -> int:
    is_http_error = isinstance(error, requests.HTTPError)
    retry_after = error.response.headers.get("Retry-After", "") if is_http_error else ""
    return int(retry_after) if retry_after.isdecimal() else 0


def _parse_count_and_next_link(body: str) -> tuple[int, str | None]:
    """Return a page's item count and next link. Raise ValueError if the body is invalid."""
    # NaN and Infinity are not valid JSON; parsing them with `int` rejects them.
    page = json.loads(body, parse_constant=int)
    if not isinstance(page, dict) or not isinstance(
        items := page.get("Items", []), list
    ):
        raise ValueError("the answer is not a page of items")
    link = page.get("NextPageLink")
    return len(items), link if link and isinstance(link, str) else None
