"""Extract the main text of web pages using content containers chosen by a per-host vote.

Per-page detection is unreliable: comments or a sidebar can contain more text than a short article. Pages on one host
share a few templates, so each page votes for the generalised tag-and-class path of its best container, and all pages
are then parsed again using their host's top paths. Only pre-aggregated vote counts are shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    octet_length,
    sort_array,
    struct,
)

from clickmill.llm.outline import Outline, get_element_path
from clickmill.llm.rows import NARROW_ROW_BYTES, broadcast_if_small, unused_column_name
from clickmill.llm.udf import apply_text_udf
from clickmill.llm.urls import extract_host
from clickmill.operators.joins import join_aggregate, aggregate_after_join
from clickmill.sources.scratch import materialise

_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "content_path": pa.string()})


def infer_content_paths(pages: DataFrame, min_share: float = 0.15) -> DataFrame:
    """Return, per `host`, the `paths` chosen by at least `min_share` of its pages with text, most votes first."""
    candidates = pages.select(
        extract_host("url").alias("host"),
        apply_text_udf(_find_best_content_path, pa.string(), "html").alias("path"),
    )
    votes = materialise(
        candidates.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    votes = votes.filter((col("host") != "") & col("path").isNotNull())
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    top_paths = join_aggregate(votes, host_totals, "host").filter(
        col("votes") >= min_share * col("turnout")
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return aggregate_after_join(top_paths, ["host"], ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return `pages` (`url`, `html`) with their main `text` and the `content_path` it was extracted from.

    `paths` defaults to `infer_content_paths(pages)`; paths from an earlier crawl also work. A page with no host, or
    matching none of its host's paths, falls back to its own best container. Menus, ads, forms, comments and other
    boilerplate in the container are removed. Each block becomes a line, with entities decoded and whitespace collapsed.

    Null, empty or boilerplate-only HTML yields empty text. Tied paths are ranked alphabetically. Every row votes and
    gets a result, including duplicates. Existing `text` and `content_path` columns are overwritten.
    """
    host_col, paths_col, result_col = (
        unused_column_name(pages, name) for name in ("host", "paths", "extract")
    )
    paths = (
        (infer_content_paths(pages) if paths is None else paths)
        .select("host", "paths")
        .toDF(host_col, paths_col)
    )
    paths = broadcast_if_small(
        paths, NARROW_ROW_BYTES + octet_length(concat_ws("", host_col, paths_col))
    )
    extracted = pages.join(paths, extract_host("url") == col(host_col), "left")
    extracted = extracted.withColumn(
        result_col, apply_text_udf(_extract, _EXTRACTION_TYPE, "html", paths_col)
    )
    return extracted.withColumns(
        {name: col(result_col)[name] for name in _EXTRACTION_TYPE.names}
    ).drop(host_col, paths_col, result_col)


def _find_best_content_path(markup: bytes) -> str | None:
    container = Outline(markup.decode(errors="replace")).best()
    return container and get_element_path(container)


def _extract(markup: bytes, paths: list[str] | None) -> tuple[str, str | None]:
    outline = Outline(markup.decode(errors="replace"))
    container = (
        next(filter(None, map(outline.find, paths or [])), None) or outline.best()
    )
    return (
        (outline.text(container), get_element_path(container))
        if container
        else ("", None)
    )
