"""The main text of web pages, read through templates learned per site.

Every page takes part in learning its host's wrapper (see ``wrappers``): tasks
learn one wrapper per host from their own pages, and these are joined in two
steps, so that a host with a third of all pages needs no task that sees them
all.  Then each page is read through its host's wrapper.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import wrappers
from shoplake.session import scratch_path

#: Partial wrappers of one host are first joined in so many groups.
GROUPS = 32


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from the columns ``host`` and ``html``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, wrappers.Slot] = {}
        for batch in batches:
            for host, page in zip(batch.column(0), batch.column(1), strict=True):
                if page.is_valid:
                    own = wrappers.describe(wrappers.parse(page.as_py()))
                    host = host.as_py()
                    found[host] = wrappers.join(found[host], own) if host in found else own
        part = TaskContext.get().partitionId() % GROUPS
        yield pa.record_batch(
            [pa.array([*found], pa.string()), pa.array([part] * len(found), pa.int32()),
             pa.array([wrappers.dump(w) for w in found.values()], pa.string())],
            names=["host", "part", "wrapper"],
        )

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(wrappers.join, map(wrappers.load, sorted(parts.wrapper)))
        return parts.head(1).assign(wrapper=wrappers.dump(whole))

    schema = "host string, part int, wrapper string"
    return (
        pages.select("host", "html").mapInArrow(learn, schema)
        .groupBy("host", "part").applyInPandas(combine, schema)
        .groupBy("host").applyInPandas(combine, schema)
        .select("host", "wrapper")
    )


def extract_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", column: str = "html"
) -> DataFrame:
    """One row per row of ``pages``: its key, url, main ``text`` and ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, comments, scripts and markup.  Character references are
    decoded, white space becomes single spaces, and blocks are joined in page
    order by one space.  Texts and lists of links that a site repeats inside its
    articles are left out too, unless an article holds nothing else.  Where a site
    marks no article, the text is what remains once links and texts that all its
    pages share are left out.

    A null page gives an empty text.  Pages without a readable url share one
    wrapper.  Repeated rows give repeated rows, and other columns are ignored.
    """
    host = F.coalesce(
        F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit("")
    )
    rows = pages.select(
        F.col(key).alias("k"), F.col(url).alias("url"), F.col(column).alias("html"),
        host.alias("host"),
    )
    path = scratch_path(pages.sparkSession, "wrappers")
    learn_wrappers(rows).write.parquet(path)
    # Read back, their size is known, and Spark sends them to all tasks if they are small.
    learned = pages.sparkSession.read.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest: dict[str | None, wrappers.Extractor] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2), batch.column(3), strict=True):
                if not page.is_valid:
                    texts.append("")
                    continue
                wrapper = wrapper.as_py()
                if wrapper not in latest:
                    if len(latest) > 500:
                        latest.clear()
                    latest[wrapper] = wrappers.Extractor(wrappers.load(wrapper))
                texts.append(latest[wrapper](page.as_py()))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["k", "url", "text", "n_chars"],
            )

    kinds = [pages.schema[c].dataType.simpleString() for c in (key, url)]
    return (
        rows.join(learned, "host", "left").select("k", "url", "html", "wrapper")
        .mapInArrow(extract, f"k {kinds[0]}, url {kinds[1]}, text string, n_chars long")
        .withColumnRenamed("k", key)
    )
