"""Line-level deduplication of boilerplate repeated across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode_outer,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from swaymeter.llm.joins import SideTable
from swaymeter.llm.text import WHITE_SPACE, split_lines, evaluate_once
from swaymeter.sources.scratch import materialize


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.`` or trailing dot, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(trim(url), lit("HOST"))), r"^www\.|\.$", ""
    )


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    count_copies: bool = True,
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    ``host`` identifies a page's site; use :func:`extract_host` for URLs. Lines are split on line feeds, compared
    after trimming whitespace, and counted once per page. Blank lines are always kept. If ``count_copies`` is false,
    a host's pages with identical text count as one, so heavily duplicated text is not removed as boilerplate.

    Returns all input rows and columns with the cleaned ``text``, plus ``n_lines`` and ``n_dropped_lines``, which
    replace input columns of the same name. Pages with a null host are treated as one site. Null text stays null
    and has no lines but still counts as a page, as does each duplicate row. A page containing only boilerplate
    becomes empty. ``doc_id`` may be null or non-unique.

    Lines are counted by hash, with partial aggregation before each shuffle, so large hosts and frequent lines do not
    cause skew. Texts are shuffled at most once, keyed by page. Work per page is linear in its length.
    """
    pages = docs.select(
        struct("*").alias("row"),
        struct("doc_id", xxhash64(host, isnull(host), "text").alias("content")).alias(
            "page"
        ),
        xxhash64(host, isnull(host)).alias("host"),
        "text",
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    occurrences = (
        pages.select(
            "page", "host", posexplode(split_lines("text")).alias("line_no", "line")
        )
        .where(trimmed_line != "")
        .select("page", "host", "line_no", xxhash64(trimmed_line).alias("line"))
    )
    dropped_lines = (
        SideTable(_find_boilerplate_lines(pages, max_ratio, min_pages, count_copies))
        .attach(occurrences, ["host", "line"], "left_semi", salt=col("page"))
        .groupBy("page")
        .agg(collect_set("line_no").alias("dropped"))
    )
    cleaned_text = when(isnull("dropped"), col("row.text")).otherwise(
        evaluate_once(split_lines("row.text"), _join_kept_lines)
    )
    cleaned_row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("n_lines", size(split_lines("row.text")).cast("bigint"))
        .withField("n_dropped_lines", zeroifnull(array_size("dropped")).cast("bigint"))
    )
    return (
        pages.select("row", "page")
        .join(dropped_lines, "page", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _join_kept_lines(all_lines: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(all_lines) - 1), "dropped")
    return array_join(transform(kept_indices, lambda index: all_lines[index]), "\n")


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, count_copies: bool
) -> DataFrame:
    """Return the (``host``, ``line``) hash pairs that identify boilerplate lines."""
    line_hashes = transform(
        split_lines("text"), lambda line: xxhash64(btrim(line, lit(WHITE_SPACE)))
    )
    pages = pages.select(
        "host", "page.content", array_distinct(line_hashes).alias("hashes")
    )
    if not count_copies:
        pages = materialize(pages.distinct())
    frequent_lines = (
        pages.select("host", explode_outer("hashes").alias("line"))
        .groupBy("host", "line")
        .agg(count("line").alias("n_pages"))
        .where(col("n_pages") >= min_pages)
    )
    return (
        SideTable(pages.groupBy("host").agg(count("*").alias("host_pages")))
        .attach(frequent_lines, ["host"], salt=col("line"))
        .where(col("n_pages") / col("host_pages") > max_ratio)
        .select("host", "line")
    )
