"""Parse stored responses from paginated APIs.

A response is a row with ``response_id``, ``pull_id`` (one pagination run), ``source``,
``_date``, ``url``, ``is_first``, ``http_status`` and ``body``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tierflow.feed import PAGINATION_KEYS, Feed
from tierflow.functions.json_text import (
    is_json,
    extract_array_items,
    extract_string_fields,
)
from tierflow.operators.chains import find_chain_ends, follow_chains, get_visited_nodes
from tierflow.operators.latest import latest_per_key
from tierflow.session import materialize

# Columns that identify a request, used to deduplicate its responses.
REQUEST_KEY = ("pull_id", "url")

_GRAPH_COLUMN_MAPPING = {"pull_id": "chain", "url": "node"}


def is_successful() -> Column:
    """Check whether a response has a 2xx HTTP status."""
    return col("http_status").between(200, 299)


def get_latest_pages(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the latest successful response for each request, with the given columns."""
    pages = responses.filter(is_successful()).select(
        *REQUEST_KEY, "response_id", *columns
    )
    return latest_per_key(pages, REQUEST_KEY, ["response_id"])


def parse_pages(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse one source's pages into ``_date``, ``response_id`` and ``records`` as JSON lines.

    If a page cannot be parsed, ``records`` is null and the raw ``body`` is kept.
    """
    pages = get_latest_pages(
        responses.filter(col("source") == feed.name), "_date", "body"
    )
    unparsed_body = when(col("records").isNull(), col("body")).alias("body")
    parsed = pages.withColumn(
        "records", extract_array_items(col("body"), feed.records_key)
    )
    return parsed.select("_date", "response_id", "records", unparsed_body)


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per record, with its ``position`` in the page."""
    # A plain explode would make the optimizer parse each body again just to test for emptiness.
    exploded = posexplode_outer("records").alias("position", "record")
    return (
        pages.select("*", exploded)
        .drop("records", "body")
        .filter(col("position").isNotNull())
    )


def get_pull_outcomes(
    responses: DataFrame, link_keys: Sequence[str] = PAGINATION_KEYS
) -> DataFrame:
    """Follow pagination links and classify each pull as complete, unreadable, broken or loop."""
    pages = _materialize_pages(
        responses.withColumn("page", _parse_next_link(link_keys))
    )
    start_nodes = _get_start_nodes(responses)
    return _classify_outcomes(pages, start_nodes, follow_chains(pages, start_nodes))


def resolve_complete_pulls(
    responses: DataFrame, feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Split the feeds' pulls into valid and rejected, parsing each page with its feed's keys.

    A pull is valid if it is complete and every visited page has a record list, even an empty one.
    Returns the valid pulls' pages, with ``page_number`` and ``records``, and the ``source``,
    ``_date`` and ``reason`` of each rejected pull.
    """

    def per_feed(expr_fn: Callable[[Feed], Column]) -> Column:
        return coalesce(
            *(when(col("source") == feed.name, expr_fn(feed)) for feed in feeds)
        )

    responses = responses.filter(col("source").isin([feed.name for feed in feeds]))
    parsed = responses.withColumns(
        {
            "page": per_feed(lambda feed: _parse_next_link(feed.link_keys)),
            "records": per_feed(
                lambda feed: extract_array_items(col("body"), feed.records_key)
            ),
        }
    )
    pages = _materialize_pages(parsed, "source", "_date", "records")
    start_nodes = _get_start_nodes(responses)
    visited = materialize(get_visited_nodes(pages, start_nodes))
    visited_pages = pages.join(visited, ["chain", "node"]).withColumnRenamed(
        "chain", "pull_id"
    )
    bad_page_counts = visited_pages.filter("records IS NULL").groupBy("pull_id").count()
    outcome = col("outcome")
    reason = when(outcome != "complete", outcome).when(col("count") > 0, "bad_page")
    rejected_pulls = materialize(
        _classify_outcomes(pages, start_nodes, find_chain_ends(pages, visited))
        .join(bad_page_counts, "pull_id", "left")
        .select("pull_id", reason.alias("reason"))
        .dropna()
    )
    page_number = (col("steps") + 1).cast("int").alias("page_number")
    valid_pages = visited_pages.join(rejected_pulls, "pull_id", "left_anti")
    return (
        valid_pages.select(
            "source", "_date", "pull_id", "response_id", page_number, "records"
        ),
        responses.select("source", "_date", "pull_id")
        .distinct()
        .join(rejected_pulls, "pull_id"),
    )


def _parse_next_link(link_keys: Sequence[str]) -> Column:
    """Parse the body into a struct of the next-page ``link`` and a ``readable`` flag."""

    def to_page_info(links: Column) -> Column:
        link = coalesce(*(when(links[key] != "", links[key]) for key in link_keys))
        readable = when(links.isNull(), is_json(col("body"))).otherwise(True)
        return struct(link.alias("link"), readable.alias("readable"))

    return transform(
        array(extract_string_fields(col("body"), *link_keys)), to_page_info
    )[0]


def _materialize_pages(responses: DataFrame, *columns: str) -> DataFrame:
    pages = (
        get_latest_pages(responses, "page", *columns).select("*", "page.*").drop("page")
    )
    return materialize(pages.withColumnsRenamed(_GRAPH_COLUMN_MAPPING))


def _get_start_nodes(responses: DataFrame) -> DataFrame:
    first_url = min_by("url", when(col("is_first"), col("response_id")))
    return (
        responses.groupBy("pull_id")
        .agg(first_url.alias("url"))
        .withColumnsRenamed(_GRAPH_COLUMN_MAPPING)
    )


def _classify_outcomes(
    pages: DataFrame, start_nodes: DataFrame, end_nodes: DataFrame
) -> DataFrame:
    pages_reached = coalesce("reached", lit(0))
    outcome = (
        when(col("loops"), "loop")
        .when(~col("readable"), "unreadable")
        .when(col("readable") & col("link").isNull(), "complete")
        .otherwise("broken")
    )
    return (
        start_nodes.select("chain")
        .join(pages.groupBy("chain").count(), "chain", "left")
        .join(end_nodes.join(pages, ["chain", "node"]), "chain", "left")
        .select(
            col("chain").alias("pull_id"),
            pages_reached.alias("pages_reached"),
            (coalesce("count", lit(0)) - pages_reached).alias("pages_unreached"),
            col("node").alias("last_url"),
            outcome.alias("outcome"),
        )
    )
