"""A made-up search service that answers in the calling task, so that no test needs a network."""

import json
import sys
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

from jobstrata.sources.search_api import HttpResponse

# Both are made up for the tests.
URL = "https://search.example/jobs"
TOKEN = "not-a-real-token"


def transport(url: str, headers: dict[str, str], timeout: float) -> HttpResponse:
    """Answers by country: two pages, an endless cursor, a wrong shape, or an outage. Jobs echo their request."""
    if headers != {"Authorization": f"Bearer {TOKEN}"}:
        return HttpResponse(401)
    query = dict(parse_qsl(urlsplit(url).query))
    cursor = query.get("next_page", "")
    job = {
        "id": f"{query['location']}-{len(cursor)}",
        "title": query["title"],
        "query": query,
        "timeout": timeout,
    }
    pages = {
        "ZA": {"data": [job], "pagination": {"next_page": None if cursor else "+"}},
        "US": {"data": [job], "pagination": {"next_page": cursor + "+"}},
        "FR": {"data": job},
    }
    return (
        HttpResponse(200, json.dumps(pages[query["location"]]))
        if query["location"] in pages
        else HttpResponse(429, None, 0)
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
