"""Rate-limited fetching of web pages on the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Serialize these helpers with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGES_PER_BATCH = 256


def download(
    url: str, timeout: float = 30, attempts: int = 3, backoff: float = 1
) -> str | None:
    """Return the response text of a URL, or None on failure. Transient errors are retried with exponential backoff."""
    for attempt in range(attempts):
        time.sleep(backoff * (2**attempt - 1))
        try:
            with urlopen(url, timeout=timeout) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8"), errors="replace"
                )
        except HTTPError as error:
            if error.code < 500 and error.code != 429:
                return None
        except (ValueError, LookupError):
            return None
        except (OSError, HTTPException):
            continue
    return None


def fetch_pages(
    requests: DataFrame,
    get: Callable[[str], str | None] = download,
    connections: int = 8,
    pause: float = 0.5,
) -> DataFrame:
    """Fetch each row's `url`, adding the columns `fetched_at` (UTC) and `html` (null if the fetch failed).

    At most `connections` tasks fetch concurrently, and each waits `pause` seconds after a request. Every
    action on the result repeats the requests, so write it once and read it back.
    """
    response_schema = pa.schema(
        [("fetched_at", pa.timestamp("us")), ("html", pa.string())]
    )

    def fetch_page(url: str) -> dict[str, object]:
        page = {
            "html": get(url),
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        }
        if pause:
            time.sleep(pause)
        return page

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                pages = pa.RecordBatch.from_pylist(
                    [fetch_page(url) for url in chunk["url"].to_pylist()],
                    response_schema,
                )
                yield pa.record_batch(
                    chunk.columns + pages.columns,
                    chunk.column_names + pages.column_names,
                )

    # Partition by a hash: on the URL itself, Spark could reuse an earlier shuffle with a different partition count.
    repartitioned_df = requests.repartition(connections, xxhash64("url"))
    return repartitioned_df.mapInArrow(
        fetch_partition,
        f"{requests.schema.toDDL()}, fetched_at timestamp_ntz, html string",
    )
