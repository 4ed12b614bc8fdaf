"""Landing of ZIP archives into the raw zone's line table.

Archives are listed with the ``binaryFile`` source (one archive per row) and
opened on executors with ``mapInPandas``; each ``.csv`` member is routed by
the first keyword found in its lower-cased name and streamed out as numbered
lines in bounded batches.  Other members are skipped and reported.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_SCHEMA = "archive STRING, member STRING, route STRING, file_path STRING, line_no INT, line STRING"
BATCH_LINES = 10_000


def ingest_archives(
    archives: DataFrame, routes: Sequence[tuple[str, str]], day: str, prefix: str = "raw/local/csv", encoding: str = "utf-8"
) -> DataFrame:
    """(archive, member, route, file_path, line_no, line) for every routed
    CSV member; ``file_path`` is ``<prefix>/<route>/<yyyy>/<mm>/<dd>/<name>``.
    Members that are not CSV or match no route give one row with a NULL route
    and no lines, so a manifest can list them."""
    y, m, d = day.split("-")
    route_list = [(k.lower(), r) for k, r in routes]

    def route_of(name: str) -> str | None:
        low = name.lower()
        if not low.endswith(".csv"):
            return None
        return next((r for k, r in route_list if k in low), None)

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["archive", "member", "route", "file_path", "line_no", "line"]
        for batch in batches:
            for path, content in batch[["path", "content"]].itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        name = info.filename.rsplit("/", 1)[-1]
                        route = route_of(name)
                        if route is None:
                            yield pd.DataFrame([(path, info.filename, None, None, None, None)], columns=cols)
                            continue
                        target = f"{prefix}/{route}/{y}/{m}/{d}/{name}"
                        out = []
                        with zf.open(info) as fh:
                            for no, raw in enumerate(io.TextIOWrapper(fh, encoding=encoding, newline=""), start=1):
                                out.append((path, info.filename, route, target, no, raw.rstrip("\r\n")))
                                if len(out) >= BATCH_LINES:
                                    yield pd.DataFrame(out, columns=cols)
                                    out = []
                        if out:
                            yield pd.DataFrame(out, columns=cols)

    return archives.select("path", "content").mapInPandas(explode, LINE_SCHEMA)


def archive_manifest(lines: DataFrame) -> DataFrame:
    """One row per archive member: route (NULL when skipped) and line count."""
    return lines.groupBy("archive", "member", "route", "file_path").agg(
        F.count("line_no").cast("bigint").alias("lines")
    )
