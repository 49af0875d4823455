"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count in each page of its host. Tokens that a template
   emits together have the same vector and form an equivalence class.
2. Frequent classes are validated against all pages. Valid classes are ordered and properly nested.
3. The valid classes nest to form the template. The gaps between their tokens are slots, and one
   slot holds the article.
4. A page's text is its blocks in that slot, excluding those that its markup marks as boilerplate.

Vectors are compared by a sum of hashes, which is aggregated map-side, so no step collects all
pages of a host. A host has at most ``1 / min_share`` times as many frequent tokens as its average
page has tokens, which bounds the template size. Pages with recurring but infrequent markup are
grouped by that markup, and each such minor layout is processed as a separate host until none remain.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innflow.llm.page_templates import (
    PageTemplate,
    TokenStats,
    find_invalid_classes,
    compute_token_stats,
    find_boilerplate_keys,
    find_main_slot,
    extract_article_text,
    split_by_element,
)
from innflow.llm.page_tokens import START, parse_page
from innflow.operators.sizing import broadcast_if_small, prepare_for_skew_join
from innflow.tasks import Record, map_records
from innflow.workspace import materialize_as_parquet

# Minimum count and fraction of a host's pages that a class must occur in to be frequent.
MIN_PAGES = 4
MIN_SHARE = 0.1

# Maximum fraction of a valid class's pages that may violate it, e.g. because they are truncated.
_TOLERANCE = 0.05

_TOKEN_STATS_SCHEMA = (
    f"struct<{', '.join(f'{name}: bigint' for name in TokenStats._fields)}>"
)


def _url_host() -> Column:
    """Extract the lowercase host from ``url``, without user info or port, or ``''`` if absent."""
    pattern = (
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
    )
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), pattern, 1)).alias(
        "host"
    )


def _page_hash() -> Column:
    return F.xxhash64("page_id", "url", "html").alias("page")


def _build_outlines(pages: Iterator[Record]) -> Iterator[Record]:
    for row in pages:
        page = parse_page(row.pop("html"))
        yield row | {"sequence": page.tokens, "tokens": compute_token_stats(page)}


def _aggregate_recurring_tokens(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Aggregate tokens found in at least ``min_pages`` pages of a host and flag frequent ones."""
    occurrence_hash = F.xxhash64("page", "occurrences").cast("decimal(20, 0)")
    return (
        outlines.select("host", "page", F.inline("tokens"))
        .groupBy("host", "key")
        .agg(
            F.count("*").alias("support"),
            F.sum(occurrence_hash).alias("vector"),
            *(F.max(name).alias(name) for name in ("parent", "role")),
            *(
                F.sum(name).alias(name)
                for name in ("occurrences", "position", "prose", "blocks")
            ),
        )
        .filter(F.col("support") >= min_pages)
        .join(prepare_for_skew_join(outlines.groupBy("host").count()), "host")
        .withColumn("frequent", F.col("support") >= min(min_share, 1) * F.col("count"))
    )


def _select_minor_layouts(outlines: DataFrame, markup_tokens: DataFrame) -> DataFrame:
    """Select outlines with any of ``markup_tokens``, re-keyed as ``<host>/<most common key>``."""
    layout_keys = (
        outlines.select("host", "page", F.explode("tokens.key").alias("key"))
        .join(
            broadcast_if_small(markup_tokens.select("host", "key", "support")),
            ["host", "key"],
        )
        .groupBy("host", "page")
        .agg(F.max(F.struct("support", "key"))["key"].alias("key"))
    )
    matched = outlines.join(prepare_for_skew_join(layout_keys), ["host", "page"])
    return matched.withColumn("host", F.concat_ws("/", "host", "key")).drop("key")


def _find_frequent_classes(tokens: DataFrame) -> DataFrame:
    """Return each host's frequent ``classes``, with ``support`` and ``members`` in page order."""
    sortable_token = F.struct("position", F.struct(*TokenStats._fields).alias("token"))
    return (
        tokens.filter("frequent")
        .groupBy("host", "support", "vector")
        .agg(F.sort_array(F.collect_list(sortable_token))["token"].alias("members"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "members"))).alias(
                "classes"
            )
        )
    )


def _find_class_violations(pages: Iterator[Record]) -> Iterator[Record]:
    for row in pages:
        for class_index in find_invalid_classes(row["sequence"], row["keys"]):
            yield {"host": row["host"], "number": class_index}


def _infer_host_templates(hosts: Iterator[Record]) -> Iterator[Record]:
    for row in hosts:
        violation_counts = dict(row["breaks"] or ())
        valid_classes = []
        for class_index, token_class in enumerate(row["classes"]):
            members = [TokenStats(**member) for member in token_class["members"]]
            is_valid = (
                violation_counts.get(class_index, 0)
                <= _TOLERANCE * token_class["support"]
            )
            valid_classes += [members] if is_valid else split_by_element(members)
        boilerplate_keys = find_boilerplate_keys(valid_classes)
        main_slot = find_main_slot(
            list(chain.from_iterable(valid_classes)), boilerplate_keys
        )
        yield {
            "host": row["host"],
            "template": PageTemplate(main_slot, sorted(boilerplate_keys)),
        }


def _extract_page_texts(pages: Iterator[Record]) -> Iterator[Record]:
    for row in pages:
        template, layout = (
            row[name] and PageTemplate(**row[name]) for name in ("template", "layout")
        )
        text = extract_article_text(parse_page(row["html"]), template, layout)
        yield {"page_id": row["page_id"], "url": row["url"], "text": text}


def _with_host(pages: DataFrame) -> DataFrame:
    markup = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    return pages.select(F.col("page_id").cast("bigint"), "url", _url_host(), markup)


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``(host, page, template)`` for hosts with enough pages of non-empty HTML.

    A host-level template has a null ``page``. A minor layout's template has one row per page,
    keyed by the page hash.
    """
    valid_pages = _with_host(pages).filter(
        (F.col("host") != "") & (F.col("html") != "")
    )
    keyed_pages = valid_pages.select("host", _page_hash(), "html")
    schema = f"host string, page bigint, sequence array<bigint>, tokens array<{_TOKEN_STATS_SCHEMA}>"
    outlines = materialize_as_parquet(
        map_records(keyed_pages, _build_outlines, StructType.fromDDL(schema)),
        "page-outlines",
    )
    tokens = materialize_as_parquet(
        _aggregate_recurring_tokens(outlines, min_pages, min_share), "page-tokens"
    )
    null_page = F.lit(None).cast("bigint").alias("page")
    host_templates = _build_templates(outlines, tokens).select(
        "host", null_page, "template"
    )

    # Each layout covers less than ``min_share`` of its parent's pages, so few passes are needed.
    is_markup = (F.col("key").bitwiseAND(3) == START) & F.col("parent").isNotNull()
    pass_results = []
    while not (
        infrequent_markup := tokens.filter(is_markup & ~F.col("frequent"))
    ).isEmpty():
        outlines = materialize_as_parquet(
            _select_minor_layouts(outlines, infrequent_markup), "page-outlines"
        )
        tokens = materialize_as_parquet(
            _aggregate_recurring_tokens(outlines, min_pages, min_share), "page-tokens"
        )
        templates = broadcast_if_small(_build_templates(outlines, tokens))
        pass_results.append(outlines.select("host", "page").join(templates, "host"))
    if not pass_results:
        return host_templates
    main_slot = F.max_by("template.main", F.length("host")).alias("main")
    boilerplate_keys = F.sort_array(F.flatten(F.collect_set("template.fixed"))).alias(
        "fixed"
    )
    page_templates = (
        reduce(DataFrame.union, pass_results)
        .groupBy(F.substring_index("host", "/", 1).alias("site"), "page")
        .agg(F.struct(main_slot, boilerplate_keys).alias("template"))
    )
    return materialize_as_parquet(host_templates.union(page_templates), "templates")


def _build_templates(outlines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build ``(host, template)`` rows from the frequent ``tokens``."""
    classes = materialize_as_parquet(_find_frequent_classes(tokens), "token-classes")
    class_keys = classes.select(
        "host", F.transform("classes", lambda x: x.members.key).alias("keys")
    )
    sequences = outlines.select("host", "sequence").join(
        broadcast_if_small(class_keys), "host"
    )
    violation_counts = (
        map_records(
            sequences,
            _find_class_violations,
            StructType.fromDDL("host string, number bigint"),
        )
        .groupBy("host", "number")
        .count()
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias(
                "breaks"
            )
        )
    )
    schema = StructType.fromDDL(
        "host string, template struct<main: bigint, fixed: array<bigint>>"
    )
    return materialize_as_parquet(
        map_records(
            classes.join(violation_counts, "host", "left"),
            _infer_host_templates,
            schema,
        ),
        "templates",
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, parsing its full ``html``.

    Character references are decoded, and the blocks' words are joined by single spaces. Null or
    empty HTML yields an empty text, and malformed HTML is parsed on a best-effort basis. If the
    URL is null, has no host or its host has no template, the page serves as its own template.
    IDs do not affect the text, duplicate rows get the same text, and extra columns are ignored.
    """
    host_templates = templates.filter(F.col("page").isNull()).drop("page")
    page_templates = templates.filter(F.col("page").isNotNull()).withColumnRenamed(
        "template", "layout"
    )
    joined = (
        _with_host(pages)
        .select("*", _page_hash())
        .join(broadcast_if_small(host_templates), "host", "left")
        .join(broadcast_if_small(page_templates), ["host", "page"], "left")
    )
    schema = StructType.fromDDL("page_id bigint, url string, text string")
    return map_records(joined, _extract_page_texts, schema)
