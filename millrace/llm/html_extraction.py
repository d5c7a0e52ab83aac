"""Extract the main text of web pages using per-site style trees.

Each page is parsed once, and only container and block hashes are shuffled to build the trees. Pages with the
same outline share a *layout*, which is classified once; the result is joined back as a compact content mask.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from millrace.llm.frames import map_texts, null_to_empty, unwrap_rows, wrap_rows
from millrace.llm.page_outline import ContainerKind, Outline, content_hash
from millrace.llm.style_tree import Layout, build_site_style_tree
from millrace.operators.skew import lookup
from millrace.session import overriding
from millrace.sources.scratch import Workspace, materialize

PARSED_PAGE_SCHEMA = """struct<
    site: long, layout: binary, version: binary,
    nodes: array<struct<
        key: long, shape: long, parent: int, kind: tinyint, has_text: boolean, is_named: boolean, is_leaf: boolean
    >>,
    styles: array<long>,
    contents: array<struct<key: long, feature: long, chars: long>>,
    blocks: array<struct<node: int, text: string>>
>"""
HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@\s]*@)?(?:[wW]{3}\.)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``: the main content, excluding the site template and user comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with blank lines. All rows are preserved, including duplicates, and any existing ``text`` is overwritten.
    Null HTML or a page with no main content yields "". Pages without a URL are treated as a single site.

    Pages are deduplicated before building the tree, since a frequently copied article would otherwise look like
    template text. Entropy gives no signal for single-page sites and little for rotating ads, so elements that
    the markup identifies as boilerplate also get zero importance.
    """
    host = F.regexp_extract(null_to_empty(url_col), HOST_PATTERN, 1)
    parsed = wrap_rows(
        pages, page=_parse_page(F.concat(host, F.lit(" "), null_to_empty(html_col)))
    )
    parsed = parsed.select(
        F.col("row").dropFields(f"`{html_col}`").alias("row"), "page.*"
    )
    with overriding(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed = materialize(parsed.withColumn("no", F.monotonically_increasing_id()))

    with Workspace(pages.sparkSession) as workspace:
        with workspace.capturing():
            unique_pages = parsed.select(
                "version", "site", "nodes", "styles", "contents"
            ).dropDuplicates(["version"])
            style_tree = materialize(build_site_style_tree(materialize(unique_pages)))
            layouts = materialize(
                parsed.select("layout", "nodes").dropDuplicates(["layout"])
            )
        masks = materialize(_build_content_masks(layouts, style_tree))

    with_masks = lookup(
        parsed.select("row", "layout", "blocks", "no"),
        masks,
        ["layout"],
        spread_by="no",
    )
    content_blocks = F.expr(
        "filter(blocks, block -> substring(mask, block.node + 1, 1) = X'01').text"
    )
    return unwrap_rows(
        with_masks.withColumn("text", F.array_join(content_blocks, "\n\n")), "text"
    )


def _parse_page(host_and_html: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(PARSED_PAGE_SCHEMA))

    def parse_batch(texts: pa.Array) -> pa.Array:
        parts = (text.partition(" ") for text in texts.to_pylist())
        return pa.array(
            [
                _outline_to_record(Outline(host.lower(), html))
                for host, _, html in parts
            ],
            arrow_type,
        )

    return map_texts(host_and_html, parse_batch, PARSED_PAGE_SCHEMA)


def _outline_to_record(outline: Outline) -> dict:
    """Convert an outline to a parsed page record. Pages that differ only in boilerplate text share a ``version``."""
    containers = outline.containers
    nodes = [
        (
            node.key,
            node.shape,
            node.parent,
            int(node.kind),
            node.chars > 0,
            node.is_named,
            not node.children,
        )
        for node in containers
    ]
    is_boilerplate = [False] * len(containers)
    for idx, node in enumerate(containers):
        is_boilerplate[idx] = (
            node.kind == ContainerKind.FURNITURE or is_boilerplate[node.parent]
        )
    block_lengths = {
        (containers[idx].key, content_hash(text)): len(text)
        for idx, text in outline.blocks
        if not is_boilerplate[idx]
    }
    contents = [
        (key, feature, chars) for (key, feature), chars in block_lengths.items()
    ]
    styles = [
        0 if boilerplate else node.style
        for node, boilerplate in zip(containers, is_boilerplate)
    ]
    layout_hash = xxh3_128_digest(repr(nodes).encode())
    return {
        "site": containers[0].key,
        "layout": layout_hash,
        "version": xxh3_128_digest(layout_hash + repr((styles, contents)).encode()),
        "nodes": nodes,
        "styles": styles,
        "contents": contents,
        "blocks": outline.blocks,
    }


def _build_content_masks(layouts: DataFrame, style_tree: DataFrame) -> DataFrame:
    """Build a ``mask`` for each ``layout`` with one byte per container, set to 1 if its text should be kept."""

    @F.arrow_udf("binary")
    def compute_masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [Layout(nodes.as_py()).mask() for nodes in batch], pa.binary()
            )

    nodes = layouts.selectExpr("layout", "posexplode(nodes) AS (place, node)").select(
        "layout", "place", "node.*"
    )
    scored_nodes = lookup(nodes, style_tree, ["key"], spread_by="layout")
    node_struct = F.struct(
        "place",
        *[name for name in scored_nodes.columns if name not in ("layout", "place")],
    )
    nodes_by_layout = scored_nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return nodes_by_layout.select("layout", compute_masks("nodes").alias("mask"))
