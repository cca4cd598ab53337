"""Download requests for the report archive and the retrying fetcher."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside tasks; ship them with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BASE_URL = "https://archive.example/asos.py?"
FULL_START = "2023-08-01"
FULL_END = "2024-09-01"
ATTEMPTS = 6
TIMEOUT_SECONDS = 300
PAUSE_SECONDS = 5.0


def _ymd(prefix: str, day: str) -> str:
    y, m, d = day.split("-")
    return f"year{prefix}={y}&month{prefix}={m}&day{prefix}={d}&"


def file_name_for(station: Column, start: str, end: str) -> Column:
    """``{station}_{start:yyyyMMddHHmm}_{end:yyyyMMddHHmm}.csv``."""
    s = start.replace("-", "") + "0000"
    e = end.replace("-", "") + "0000"
    return F.concat(station, F.lit(f"_{s}_{e}.csv"))


def request_manifest(
    stations: DataFrame, start: str = FULL_START, end: str = FULL_END, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """One download request per station: the archive URI and the landing file name."""
    query = (
        "data=all&tz=Etc/UTC&format=comma&latlon=yes&" + _ymd("1", start) + _ymd("2", end) + "&station="
    )
    return stations.select(
        "station_id",
        F.concat(F.lit(base_url + query), F.col("station_id")).alias("uri"),
        file_name_for(F.col("station_id"), start, end).alias("file_name"),
    )


def url_opener(uri: str, timeout: float) -> str:
    """Fetch a URI as UTF-8 text (``http(s)://`` or ``file://``)."""
    from urllib.request import urlopen

    with urlopen(uri, timeout=timeout) as response:
        return response.read().decode("utf-8")


def fetch_one(
    uri: str,
    opener: Callable[[str, float], str] = url_opener,
    attempts: int = ATTEMPTS,
    timeout: float = TIMEOUT_SECONDS,
    pause: float = PAUSE_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, int, str]:
    """(status, attempts used, body). Retries after a pause when the opener raises,
    and at once when the body starts with ``ERROR``; gives an empty body and status
    ``failed`` when attempts run out."""
    for attempt in range(1, attempts + 1):
        try:
            body = opener(uri, timeout)
        except Exception:
            sleep(pause)
            continue
        if body.startswith("ERROR"):
            continue
        return "ok", attempt, body
    return "failed", attempts, ""


FETCHED = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch_reports(
    manifest: DataFrame,
    concurrency: int,
    opener: Callable[[str, float], str] = url_opener,
    attempts: int = ATTEMPTS,
    timeout: float = TIMEOUT_SECONDS,
    pause: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch every manifest URI on the executors, at most ``concurrency`` at a time
    (one task per slot), with retries; adds status, attempts and body."""

    def fetch(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                status, used, body = fetch_one(r.uri, opener, attempts, timeout, pause)
                rows.append((r.station_id, r.uri, r.file_name, status, used, body))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])

    return manifest.select("station_id", "uri", "file_name").repartition(concurrency).mapInPandas(fetch, FETCHED)
