"""Extract the main text of web pages by inferring each host's template (see `html_templates`).

A host's pages are never collected in one place. Each token's occurrence vector is reduced to an additive checksum,
so Spark aggregates it like a count. Only tokens found on a minimum fraction of a host's pages are shuffled to a
single task, which bounds their number by the mean tokens per page divided by that fraction.
Pages are deduplicated by prose before counting, so a duplicated article is not mistaken for static template text.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from feedscope.llm.arrays import RaggedArray
from feedscope.llm.html_pages import ROOT_TOKEN, Page
from feedscope.llm.html_templates import (
    TokenCounts,
    infer_template,
    get_main_text,
    deserialize_template,
)
from feedscope.llm.skew import salted_join
from feedscope.llm.tasks import (
    Columns,
    pack_row,
    column,
    compute_columns,
    map_batches,
    map_groups,
    unpack_row_except,
    checkpoint_and_cleanup,
    sanitize_utf8,
)

MAX_BROADCAST_TEMPLATE_BYTES = 64 * 2**20

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_ON_PAGE = "token long, parent long, is_element boolean, occurrences long, place long, prose long"
_PACKED = np.dtype(
    [
        (name, "?" if sql_type == "boolean" else "<i8")
        for name, sql_type in map(str.split, _ON_PAGE.split(","))
    ]
)


def extract_main_text(
    pages: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 4,
    min_share: float = 0.1,
) -> DataFrame:
    """Replace the HTML column with `text`: the article's text blocks, one per line, with HTML entities decoded.

    A token class can be part of a template if it occurs on at least `min_pages` pages and at least the fraction
    `min_share` of a host's pages. Pages with identical prose count once, regardless of links and boilerplate. A page
    is scored without a template if its host has too few pages, or its URL is null or has no host. Content marked up
    as navigation, advertising, comments or hidden is always excluded.

    All rows, including duplicates, are returned with their other columns; an existing `text` column is replaced.
    Null or empty HTML gives an empty string, and empty input gives an empty result.
    """
    keyed_pages = pages.select(
        _hash_host(url_column),
        sanitize_utf8(html_column).alias("html"),
        pack_row(pages.drop(html_column)),
    )
    templates = _infer_host_templates(
        keyed_pages.drop("row").filter("host IS NOT NULL"), min_pages, min_share
    )
    # Give each page without a host its own join key, which matches no template and avoids skew.
    page_hash = xxhash64(col("row")[url_column], "html")
    keyed_pages = keyed_pages.withColumn("host", coalesce("host", page_hash))
    if (
        templates.agg(F.sum(length("template"))).first()[0] or 0
    ) <= MAX_BROADCAST_TEMPLATE_BYTES:
        keyed_pages = keyed_pages.join(broadcast(templates), "host", "left")
    else:
        keyed_pages = salted_join(
            keyed_pages, templates, ["host"], page_hash, counts=templates, how="left"
        )

    def extract_text(batch: pa.RecordBatch) -> Columns:
        serialized = batch["template"].to_pylist()
        deserialized = {
            template: deserialize_template(template) for template in set(serialized)
        }
        return {
            "text": [
                get_main_text(Page(html or ""), deserialized[key])
                for html, key in zip(batch["html"].to_pylist(), serialized)
            ]
        }

    text = compute_columns(
        extract_text, "text string", html=col("html"), template=col("template")
    )
    return keyed_pages.select(*unpack_row_except(pages, html_column, "text"), text)


def _hash_host(url_column: str) -> Column:
    hostname = lower(regexp_extract(column(url_column), _HOST, 1))
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _infer_host_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return `(host, count, template)` for hosts with at least `min_pages` distinct pages; `count` includes duplicates."""

    def parse_pages(batch: pa.RecordBatch) -> Columns:
        parsed = map(Page, batch["html"].to_pylist())
        digests, tokens = zip(
            *(
                (
                    _prose_digest(page),
                    np.array(_extract_page_tokens(page), _PACKED).tobytes(),
                )
                for page in parsed
            )
        )
        return {"host": batch["host"], "page": list(digests), "tokens": list(tokens)}

    def explode_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = RaggedArray.of_binary(batch["tokens"], _PACKED)
        page_columns = {
            name: batch[name].take(tokens.rows()) for name in ("host", "page", "copies")
        }
        return {
            **page_columns,
            **{name: tokens.values[name].copy() for name in _PACKED.names},
        }

    def build_template(host_tokens: pa.Table) -> Columns:
        template = infer_template(
            [
                TokenCounts(**row)
                for row in host_tokens.select(TokenCounts._fields).to_pylist()
            ]
        )
        return {
            "host": [host_tokens["host"][0].as_py()],
            "count": [host_tokens["host_rows"][0].as_py()],
            "template": [template],
        }

    pages = map_batches(
        pages.filter("html <> ''"), parse_pages, "host long, page binary, tokens binary"
    )
    pages = pages.groupBy("host", "page").agg(
        F.min("tokens").alias("tokens"), count("*").alias("copies")
    )
    tokens = map_batches(
        pages, explode_tokens, f"host long, page binary, copies long, {_ON_PAGE}"
    )
    tokens = tokens.groupBy("host", "token", "parent", "is_element").agg(
        count("*").alias("pages"),
        F.sum("copies").alias("copies"),
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.hash("page", "occurrences")).alias("vector"),
        (F.sum("place") / count("*")).alias("place"),
        F.sum("prose").alias("prose"),
    )
    tokens = checkpoint_and_cleanup(tokens.filter(col("pages") >= min_pages))
    host_counts = tokens.filter(col("token") == ROOT_TOKEN).selectExpr(
        "host", "pages AS host_pages", "copies AS host_rows"
    )
    frequent_tokens = salted_join(tokens, host_counts, ["host"], col("token"))
    frequent_tokens = frequent_tokens.filter(
        col("pages") >= min_share * col("host_pages")
    )
    return checkpoint_and_cleanup(
        map_groups(
            frequent_tokens,
            ["host"],
            build_template,
            "host long, count long, template binary",
        )
    )


def _prose_digest(page: Page) -> bytes:
    texts = (
        block.text
        for block in page.blocks
        if block.prose and not block.element.is_furniture
    )
    return xxhash.xxh3_128_digest("\n".join(texts).encode())


def _extract_page_tokens(page: Page) -> list[tuple]:
    """Return one tuple matching the `_ON_PAGE` schema for each distinct token in the page."""
    token_info = {}
    prose_lengths = dict.fromkeys(page.token_counts, 0)
    for element in page.elements:
        token_info[element.token] = (element.parent or element).token, True
        prose_lengths[element.token] += element.prose
    for block in page.blocks:
        token_info[block.token] = block.element.token, False
        prose_lengths[block.token] += 0 if block.element.is_furniture else block.prose
    indexed_counts = enumerate(page.token_counts.items())
    return [
        (token, *token_info[token], occurrences, position, prose_lengths[token])
        for position, (token, occurrences) in indexed_counts
    ]
