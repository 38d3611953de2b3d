"""Live downloads of result links, in parallel on the executors.

Links are spread over ``partitions`` tasks and each task downloads its links
with a small thread pool through a *transport*: a function from a pandas
batch of links to a batch of responses. The default transport uses the
standard library with a fixed user agent, a timeout and an http/https
allow-list; tests and offline runs inject another one. Downloads
are side effects, so callers store the result once before splitting it into
pages and rejects (``plans.collect.download_job`` does).
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

USER_AGENT = "Mozilla/5.0"
TIMEOUT_SECONDS = 20.0
ALLOWED_SCHEMES = ("http", "https")
THREADS_PER_TASK = 8
# Links downloaded before their bodies leave the Python worker.
LINKS_AT_ONCE = 32

RESPONSE_DDL = "link STRING, status INT, content_type STRING, error STRING, body_lines ARRAY<STRING>"
LINE_END = re.compile(r"\r\n|\r|\n")

Transport = Callable[[pd.DataFrame], pd.DataFrame]


def split_lines(text: str) -> list[str]:
    """Response text to lines without terminators (a final newline adds no line)."""
    lines = LINE_END.split(text)
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def _charset(content_type: str | None) -> str:
    match = re.search(r"charset=([\w.:-]+)", content_type or "", re.I)
    return match.group(1) if match else "utf-8"


def download(
    link: str,
    user_agent: str = USER_AGENT,
    timeout: float = TIMEOUT_SECONDS,
    schemes: tuple[str, ...] = ALLOWED_SCHEMES,
) -> dict:
    """One GET with the standard library; never raises, reports an error instead."""
    import urllib.error
    import urllib.parse
    import urllib.request

    out = {"link": link, "status": None, "content_type": None, "error": None, "body_lines": None}
    if link is None or urllib.parse.urlsplit(link).scheme.lower() not in schemes:
        out["error"] = "scheme not allowed"
        return out
    request = urllib.request.Request(link, headers={"User-Agent": user_agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            out["status"] = response.status
            out["content_type"] = response.headers.get("Content-Type")
            text = response.read().decode(_charset(out["content_type"]), errors="replace")
            out["body_lines"] = split_lines(text)
    except urllib.error.HTTPError as e:
        out["status"] = e.code
        out["error"] = f"HTTP {e.code}"
    except Exception as e:
        out["error"] = f"{type(e).__name__}: {e}"
    return out


def http_transport(
    user_agent: str = USER_AGENT,
    timeout: float = TIMEOUT_SECONDS,
    threads: int = THREADS_PER_TASK,
) -> Transport:
    """The live transport: each batch's links downloaded by a small thread pool."""

    def fetch(batch: pd.DataFrame) -> pd.DataFrame:
        links = list(batch["link"])
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(links) or 1))) as pool:
            results = list(pool.map(lambda l: download(l, user_agent, timeout), links))
        return pd.DataFrame(results, columns=["link", "status", "content_type", "error", "body_lines"])

    return fetch


def fetch_pages(links: DataFrame, transport: Transport | None = None, partitions: int | None = None) -> DataFrame:
    """link, status, content_type, error, body_lines for every input row.

    ``links`` needs a ``link`` column; other columns are ignored by the
    default transport and available to injected ones. Repeated links are
    downloaded once per row, as the collector does.
    """
    transport = transport or http_transport()
    parallelism = partitions or links.sparkSession.sparkContext.defaultParallelism
    spread = links.repartition(parallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), LINKS_AT_ONCE):
                yield transport(batch.iloc[start : start + LINKS_AT_ONCE])[["link", "status", "content_type", "error", "body_lines"]]

    return spread.mapInPandas(run, RESPONSE_DDL)
