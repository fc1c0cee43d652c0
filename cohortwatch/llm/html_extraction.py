"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path holds long, punctuated text blocks;
menus and notices have many short blocks, or only a few. See Wu, Li, Hu and Wu, "Web news extraction via path
ratios" (CIKM 2013). A Python UDF parses each page into blocks and paths. The paths are then scored with array
expressions within the page's row, so there is no shuffle and no host or page can stall the others.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortwatch.functions.expressions import evaluate_once
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.frames import text_bytes, make_text_udf, unique_column_name
from cohortwatch.llm.html_paths import (
    BESIDE,
    BESIDE_ARTICLE,
    HEADLINE,
    extract_tag_paths,
)

THRESHOLD = 0.6

# Score multipliers for a path's boilerplate hint and its position on the page.
HINT_WEIGHTS = {"part_of_name": 0.7, "name": 0.02, "tag": 0.02}
POSITION_WEIGHTS = {BESIDE: 0.35, BESIDE_ARTICLE: 0.02}

# Lower bound on a page's best score, so that a boilerplate-only page yields no text.
MIN_BEST_SCORE = 0.75

# Sentence and clause delimiters in the Latin, Chinese, Japanese, Devanagari and Arabic scripts.
PUNCTUATION = "[.,;:!?。，、；：！？।،؟]"

_PAGE_SCHEMA = (
    "blocks array<string>, regions array<struct<start: int, end: int, paths: array<int>>>, paths array<struct<"
    "path: string, place: int, region: int, hint: string, standing: string, link_chars: bigint, nodes: array<int>>>"
)
_RATIOS = ("text_ratio", "punctuation_ratio")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html``, and ``tag_paths``, the per-path scoring details.

    Each path gets a text ratio and a punctuation ratio. Smoothing raises both to the maximum within the path's
    region, and the top-scoring path's region propagates its maxima to the headline and to all its descendants.
    This boosts an article's headings, lists and quotes. The score is the product of the two log-scaled ratios,
    penalized for link density, boilerplate hints and lying outside the headline's region. Paths scoring at least
    ``threshold`` times the best score are classified as content.

    Blocks are joined in document order with a blank line between them. Character references are decoded, and
    whitespace and ``<br>`` are collapsed to one space. Null, empty or textless HTML yields an empty string.
    Malformed markup is parsed on a best-effort basis, up to the first unterminated tag or comment. Each row is
    processed independently, regardless of its other columns.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_PAGE_SCHEMA))

    def parse_pages(texts: Texts) -> pa.Array:
        return pa.array(
            [extract_tag_paths(html.decode("utf-8-sig", "replace")) for html in texts],
            arrow_type,
        )

    page_col = unique_column_name(pages, "_page")
    paths = F.col("tag_paths")
    blocks = F.col(page_col)["blocks"]
    scored_df = pages.withColumn(
        page_col,
        evaluate_once(make_text_udf(parse_pages, _PAGE_SCHEMA)(text_bytes("html"))),
    )
    steps = [
        _aggregate_path_stats(F.col(page_col)["paths"], blocks),
        _with_ratios(paths),
        _smooth_and_fuse_ratios(paths, F.col(page_col)["regions"]),
        _apply_threshold(paths, threshold),
    ]
    for step in steps:
        scored_df = scored_df.withColumn("tag_paths", evaluate_once(step))
    content_nodes = F.sort_array(
        F.flatten(F.filter(paths, lambda path: path.content)["nodes"])
    )
    return scored_df.withColumn(
        "text",
        F.array_join(F.transform(content_nodes, lambda node: blocks[node]), "\n\n"),
    ).drop(page_col)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _aggregate_path_stats(paths: Column, blocks: Column) -> Column:
    def with_stats(path: Column) -> Column:
        def with_totals(text: Column) -> Column:
            punctuation_count = F.regexp_count(text, F.lit(PUNCTUATION))
            return path.withField("chars", F.length(text)).withField(
                "marks", punctuation_count
            )

        return _bind_once(
            F.array_join(F.transform(path.nodes, lambda node: blocks[node]), ""),
            with_totals,
        )

    return F.transform(paths, with_stats)


def _with_ratios(paths: Column) -> Column:
    def get_weight(value: Column, weights: dict[str, float]) -> Column:
        return F.coalesce(
            *(F.when(value == name, weight) for name, weight in weights.items()),
            F.lit(1.0)
        )

    def with_path_ratios(path: Column) -> Column:
        link_density = path.link_chars / path.chars
        # Dividing by the square root of the node count gives the geometric mean of a path's total and its average.
        scale = (1 - link_density) / F.sqrt(F.size(path.nodes))
        weight = get_weight(path.hint, HINT_WEIGHTS) * get_weight(
            path.standing, POSITION_WEIGHTS
        )
        path = path.withField("text_ratio", path.chars * scale).withField(
            "punctuation_ratio", (path.marks + 1) * scale
        )
        return path.withField("weight", weight * (1 - link_density * link_density))

    return F.transform(paths, with_path_ratios)


def _smooth_and_fuse_ratios(paths: Column, regions: Column) -> Column:
    def fuse_ratios(weight: Column, *ratios: Column) -> Column:
        return weight * F.log1p(ratios[0]) * F.log1p(ratios[1])

    def with_max_ratios(region: Column) -> Column:
        region_paths = F.transform(region.paths, lambda index: paths[index])
        max_ratios = (
            F.array_max(region_paths[ratio]).alias(ratio) for ratio in _RATIOS
        )
        return F.struct(
            region.start.alias("start"), region.end.alias("end"), *max_ratios
        )

    def score_paths(context: Column) -> Column:
        def with_score(path: Column) -> Column:
            path_region = context.regions[path.region]
            top_region = context.regions[context.leader]
            inherits_ratios = (path.standing == HEADLINE) | (
                (top_region.start <= path.place) & (path.place < top_region.end)
            )
            smoothed = (
                F.greatest(
                    path_region[ratio], F.when(inherits_ratios, top_region[ratio])
                )
                for ratio in _RATIOS
            )
            return path.withField("score", fuse_ratios(path.weight, *smoothed))

        return F.transform(paths, with_score)

    def rank_key(path: Column) -> Column:
        return F.struct(
            -fuse_ratios(path.weight, *(path[ratio] for ratio in _RATIOS)),
            path.region.alias("region"),
        )

    top_region_index = F.array_min(F.transform(paths, rank_key))["region"]
    return _bind_once(
        F.struct(
            F.transform(regions, with_max_ratios).alias("regions"),
            top_region_index.alias("leader"),
        ),
        score_paths,
    )


def _apply_threshold(paths: Column, threshold: float) -> Column:
    def flag_content(best_score: Column) -> Column:
        return F.transform(
            paths,
            lambda path: path.withField(
                "content", path.score >= threshold * best_score
            ),
        )

    return _bind_once(
        F.greatest(F.array_max(paths["score"]), F.lit(MIN_BEST_SCORE)), flag_content
    )
