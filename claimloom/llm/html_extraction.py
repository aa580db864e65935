"""Main text extraction from web pages, using content paths voted on per host.

Scoring a page in isolation is unreliable, as its comments or teasers may be longer than its
article. However, a host generates its pages from a few templates. Each page therefore votes for
the path of its highest-scoring container, Spark aggregates the votes by host, and a second pass
extracts each page's text using its host's top-ranked paths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import limit_arrow_batches, text_or_empty
from claimloom.llm.page_tree import Page
from claimloom.llm.words import text_chunks
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import top_n_per_group
from claimloom.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def select_content_paths_by_host(
    pages: DataFrame, max_paths: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return a materialized table of each ``host`` and its top ``paths``, by votes then name.

    Args:
        pages: rows of ``page_id``, ``url`` and ``html``. Each row with text and a host votes once.
        max_paths: maximum number of paths per host.
        min_votes: minimum number of votes for a path to be selected.
    """
    votes = (
        _with_host(pages)
        .select("host", "text")
        .mapInArrow(_emit_path_votes, "host string, path string")
    )
    vote_counts = (
        votes.dropna()
        .groupBy("host", "path")
        .count()
        .filter(F.col("count") >= min_votes)
    )
    top_paths = top_n_per_group(
        vote_counts, ["host"], [F.desc("count"), "path"], max_paths, "place"
    )
    ranked_paths = F.array_sort(F.collect_list(F.struct("place", "path")))["path"]
    return materialize(top_paths.groupBy("host").agg(ranked_paths.alias("paths")))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's main text, excluding menus, ads, forms, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and each
    block becomes a line. Extraction uses the first of the host's paths found in the page, falling
    back to the page's own best path if none matches or there is no host.

    Null HTML is treated as empty. Rows with null or duplicate ids are kept. Long pages are not
    truncated, other columns are ignored, and empty input produces empty output.

    Args:
        pages: rows of ``page_id``, ``url`` and ``html``.
        paths: output of :func:`select_content_paths_by_host`; computed from ``pages`` by default.

    Returns:
        ``page_id``, ``url``, ``text`` (empty if none is found) and the ``path`` used to extract it.
    """
    paths = select_content_paths_by_host(pages) if paths is None else paths
    spread_by = ["page_id", F.spark_partition_id()]
    pages_with_paths = lookup_join(
        _with_host(pages), paths, ["host"], spread_by=spread_by
    )
    return pages_with_paths.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string, path string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    limit_arrow_batches(pages.sparkSession)
    url = F.col("url").cast("string")
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.make_valid_utf8(text_or_empty("html")).alias("text"),
    )


def _emit_path_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        paths = [Page(source).best_path() for source in chunk["text"].to_pylist()]
        yield chunk.select(["host"]).append_column("path", pa.array(paths, pa.string()))


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts, paths = [], []
        for source, host_paths in zip(
            chunk["text"].to_pylist(), chunk["paths"].to_pylist()
        ):
            page = Page(source)
            path = (
                next(filter(page.has_path, host_paths or ()), None) or page.best_path()
            )
            texts.append(page.text_at(path) if path else "")
            paths.append(path)
        extracted_columns = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
        }
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"]} | extracted_columns
        )
