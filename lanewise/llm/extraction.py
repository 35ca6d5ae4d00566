"""Extract the main content of web pages by classifying text blocks with a decision tree.

Each page is flattened into text blocks. The features are the word count and link density of each
block and its two neighbours, plus the block's tag and page region. The tree is fitted to a small
table of labelled blocks and evaluated as a Spark expression, without a shuffle.
"""

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.decision_tree import Tree, fit_tree, tree_to_sql
from lanewise.llm.html_blocks import extract_text_blocks
from lanewise.llm.rows import VALID_UTF8_TEXT

_BLOCKS_TYPE = "array<struct<text: string, tag: string, region: string, words: int, linked_words: int>>"
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.string()) for name in ("text", "tag", "region")]
        + [(name, pa.int32()) for name in ("words", "linked_words")]
    )
)

# SQL features of block ``b`` at index ``i`` of the ``text`` array. ``page`` holds page-level features.
_FEATURES = {
    "is_peripheral": (
        "int(CASE b.region WHEN 'main' THEN false WHEN 'plain' THEN page.has_main"
        " WHEN 'inset' THEN b.tag <> 'h1' ELSE true END)"
    ),
    "link_density": "b.linked_words / b.words",
    "in_main": "int(b.region IN ('main', 'inset'))",
    "words": "b.words",
    "previous_words": "coalesce(get(text, i - 1).words, 0)",
    "next_words": "coalesce(get(text, i + 1).words, 0)",
    "previous_link_density": "coalesce(get(text, i - 1).linked_words / get(text, i - 1).words, 0)",
    "next_link_density": "coalesce(get(text, i + 1).linked_words / get(text, i + 1).words, 0)",
    "is_title": "int(b.tag = 'h1')",
    "is_prose": "int(b.tag IN ('p', 'h1', 'h2', 'h3', 'h4', 'li', 'blockquote', 'pre'))",
}


def load_example_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled blocks from synthetic pages in common layouts, each with a ``keep`` label."""
    with files(__package__).joinpath("labelled_blocks.csv").open("rb") as file:
        blocks = csv.read_csv(file)
    return spark.createDataFrame(
        blocks.append_column("place", [np.arange(len(blocks))])
    )


def fit_block_tree(labelled_blocks: DataFrame, max_pages: int = 1_000) -> Tree:
    """Fit the tree to at most ``max_pages`` pages of blocks with the schema of ``load_example_blocks``."""
    pages = labelled_blocks.groupBy(F.col("page").alias("name")).agg(
        *named(
            text="sort_array(collect_list(struct(place, tag, region, words, linked_words, keep)))"
        )
    )
    columns_sql = ", ".join(f"double({sql})" for sql in (*_FEATURES.values(), "b.keep"))
    sampled_pages = pages.orderBy(F.xxhash64("name"), "name").limit(max_pages)
    rows = sampled_pages.selectExpr(
        f"explode({_apply_per_block('transform', f'array({columns_sql})')})"
    ).collect()
    training_data = np.array([row[0] for row in rows]).reshape(-1, len(_FEATURES) + 1)
    return fit_tree(list(_FEATURES), training_data[:, :-1], training_data[:, -1] > 0)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace ``html`` with ``text``: the page's content blocks in order, separated by blank lines.

    Null, empty or textless HTML gives an empty string. Malformed markup is parsed leniently, and
    long pages are not truncated. Each input row, including duplicates, produces one output row.
    Other columns pass through, but an existing ``text`` is overwritten. Empty input gives empty output.
    """
    if tree is None:
        tree = fit_block_tree(load_example_blocks(pages.sparkSession))
    blocks = F.arrow_udf(_parse_blocks, _BLOCKS_TYPE)(
        F.expr(VALID_UTF8_TEXT.format("html"))
    )
    content_sql = _apply_per_block("filter", tree_to_sql(tree, _FEATURES))
    return (
        pages.withColumn("text", blocks)
        .drop("html")
        .withColumn("text", F.expr(rf"array_join({content_sql}.text, '\n\n')"))
    )


def _apply_per_block(function_name: str, lambda_body: str) -> str:
    # The outer lambda computes page-level features once per page rather than once per block.
    page_features_sql = "array(struct(array_contains(text.region, 'main') AS has_main))"
    return f"transform({page_features_sql}, page -> {function_name}(text, (b, i) -> {lambda_body}))[0]"


def _parse_blocks(pages: pa.Array) -> pa.Array:
    return pa.array(
        (extract_text_blocks(html.as_py()) for html in pages),
        _BLOCKS_ARROW_TYPE,
        size=len(pages),
    )
