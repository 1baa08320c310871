"""Extract the main text of web pages, using a per-host vote to locate the article container.

Scoring a single page is unreliable, because its comments may be longer than its article. Pages on a host share a few
templates, so each page votes for the path of its highest-scoring container, votes are aggregated per host, and text
is extracted from whichever of the page's paths has the most votes. Pages are parsed once, and only paths are shuffled
as long as the layout overrides are small enough to broadcast.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)

from storymart.llm.html_blocks import BlockParser, parse_page
from storymart.llm.rows import MAX_LOOKUP_BYTES
from storymart.operators.joins import join_lookup
from storymart.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Fraction of its children's scores that a container inherits, so that a wrapper does not outscore its article.
INHERITED_SHARE = 0.5

OUTLINE_SCHEMA = "best_path string, paths array<string>, blocks array<struct<container: int, text: string>>"


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_chars` and the container `path` for rows of `page_id`, `url` and `html`.

    The text consists of the container's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. Boilerplate such as menus, forms, notices and comments is removed even inside the container.
    Only the headline is kept from the article header.

    Null and empty pages produce empty text; all others are parsed in full, however long or malformed. A page with no
    host, or no path with `min_votes` on its host, falls back to its own best path. Ties are broken by container order
    within a page and by path sort order in the vote. Duplicate rows each vote and are preserved, ids may be null,
    other columns are ignored, and empty input returns no rows.
    """
    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    outlines = pages.select(
        "page_id", "url", host.alias("host"), _parse_outline("html").alias("outline")
    )
    outlines = materialize(
        outlines.select("page_id", "url", "host", "outline.*"), as_table=True
    )
    outlines = outlines.withColumn("layout", xxhash64("best_path", "paths"))

    overrides = find_layout_overrides(outlines, min_votes)
    with_overrides = join_lookup(
        outlines,
        overrides,
        ["host", "layout"],
        "page_id, url",
        "left",
        MAX_LOOKUP_BYTES,
    )
    article_blocks_sql = (
        "filter(blocks, block -> startswith(paths[block.container], path))"
    )
    return (
        with_overrides.withColumn("path", coalesce("winner", "best_path"))
        .withColumn("text", array_join(expr(f"{article_blocks_sql}.text"), "\n"))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            "path",
        )
    )


def find_layout_overrides(outlines: DataFrame, min_votes: int) -> DataFrame:
    """Return each `host` and `layout` whose most-voted path (`winner`) differs from its `best_path`."""
    with_host = outlines.dropna(subset=["host"])
    votes = (
        with_host.groupBy("host", col("best_path").alias("path"))
        .count()
        .filter(col("count") >= min_votes)
    )
    candidates = with_host.select(
        "host", "layout", "best_path", explode("paths").alias("path")
    ).distinct()
    return (
        join_lookup(candidates, votes, ["host", "path"], "layout")
        .groupBy("host", "layout", "best_path")
        .agg(expr("min_by(path, struct(-count, path)) AS winner"))
        .filter("winner IS DISTINCT FROM best_path")
        .drop("best_path")
    )


def find_best_container(page: BlockParser) -> str | None:
    """Return the container path with the most non-link text, or None if the page has no text.

    A container inherits the full score of its only child path with text if that path is shared by several elements,
    or if the container holds the headline and the child is the article body.
    """
    paths = list(page.paths)
    scores = dict.fromkeys(page.paths, 0.0)
    children = defaultdict(list)
    for container, text, n_link_chars in page.blocks:
        scores[paths[container]] += max(len(text) - n_link_chars, 1)
    for path in reversed(paths):
        subpaths = children[path]
        inherits_all = (
            len(subpaths) == 1
            and path != "/"
            and (path in page.titled or page.n_elements[subpaths[0]] > 1)
        )
        scores[path] += (1 if inherits_all else INHERITED_SHARE) * sum(
            map(scores.get, subpaths)
        )
        if scores[path]:
            children[path[: path.rfind("/", 0, -1) + 1]].append(path)
    return max(paths, key=scores.get) if page.blocks else None


def _parse_outline(html_col: str) -> Column:
    @arrow_udf(OUTLINE_SCHEMA)
    def parse_outlines(pages: pa.Array) -> pa.Array:
        best, paths, blocks = [], [], []
        for page in pages:
            parser = parse_page(page.as_py() or "")
            paths.append(list(parser.paths))
            best.append(find_best_container(parser))
            blocks.append([block[:2] for block in parser.blocks])
        block_type = pa.list_(pa.struct({"container": pa.int32(), "text": pa.string()}))
        columns = [
            pa.array(best, pa.string()),
            pa.array(paths, pa.list_(pa.string())),
            pa.array(blocks, block_type),
        ]
        return pa.StructArray.from_arrays(columns, ["best_path", "paths", "blocks"])

    return parse_outlines(html_col)
