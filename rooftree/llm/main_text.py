"""Main text extraction from web pages, removing boilerplate such as menus, notices, adverts and comments.

A conditional random field labels the page's sequence of leaf blocks, using their DOM ancestors and text
as features. It is trained on pages whose main text is known.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from rooftree.llm.block_features import extract_block_features, flag_article_blocks
from rooftree.llm.columns import Fields, apply_text_udf, with_struct_fields
from rooftree.llm.crf import (
    LinearChainCRF,
    deterministic_sample,
    fit_crf,
    encode_labelled_sequences,
)
from rooftree.llm.dom import Page, parse_page
from rooftree.llm.ragged import RaggedArray
from rooftree.operators.sizing import repartition_if_small

BLOCK_SEPARATOR = "\n\n"

_BLOCKS_PER_CHUNK = 48


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive weak labels from semantic markup, returning the ``html`` and main ``text`` of eligible pages.

    A page is eligible if one ``article`` element encloses its ``h1``. Parts of the article marked as
    boilerplate, by an element like ``aside`` or a class name like ``comments``, are excluded.
    """

    def label_pages(htmls: pa.Array) -> Fields:
        return {
            "text": [
                _join_content_blocks(page, flag_article_blocks(page))
                for page in map(parse_page, htmls.to_pylist())
            ]
        }

    return with_struct_fields(
        pages.select("html"), apply_text_udf(label_pages, "text string", "html")
    ).where(col("text") != "")


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_blocks: int = 100_000
) -> LinearChainCRF:
    """Train the extractor on up to ``max_pages`` pages (``html``, main ``text``) and ``max_blocks`` of their blocks.

    A block is labelled as content if it matches a line of the text; a null text matches no blocks. Pages
    are deduplicated. With no positive examples, every block is classified as content.
    """

    def label_blocks(htmls: pa.Array, texts: pa.Array) -> Fields:
        pages = list(map(parse_page, htmls.to_pylist()))
        content_lines = (
            {" ".join(line.split()) for line in text.split("\n")}
            for text in texts.to_pylist()
        )
        labels = [
            block.text in lines
            for page, lines in zip(pages, content_lines)
            for block in page.blocks
        ]
        return {
            "items": encode_labelled_sequences(
                extract_block_features(pages), np.array(labels, bool)
            )
        }

    items = apply_text_udf(label_blocks, "items array<binary>", "html", "text")["items"]
    examples = repartition_if_small(
        deterministic_sample(labelled_pages.select("html", "text"), max_pages)
    )
    sequences = examples.select(xxhash64("html").alias("key"), items.alias("items"))
    return fit_crf(sequences, max_blocks, _BLOCKS_PER_CHUNK)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, along with ``n_blocks`` and ``n_content_blocks``.

    The text consists of the content blocks in page order, separated by blank lines. It is empty if the
    page is null, empty or has no content. Rows are processed independently, including duplicates. Input
    columns are preserved unless an output column has the same name.
    """

    def extract_batch(htmls: pa.Array) -> Fields:
        parsed_pages = list(map(parse_page, htmls.to_pylist()))
        sequences = extract_block_features(parsed_pages)
        is_content = RaggedArray(model.decode(sequences), sequences.bounds)
        return {
            "text": [
                _join_content_blocks(page, is_content[i].tolist())
                for i, page in enumerate(parsed_pages)
            ],
            "n_blocks": is_content.sizes(),
            "n_content_blocks": is_content.sums(is_content.values),
        }

    schema = "text string, n_blocks bigint, n_content_blocks bigint"
    return with_struct_fields(
        repartition_if_small(pages), apply_text_udf(extract_batch, schema, "html")
    )


def _join_content_blocks(page: Page, is_content: Iterable[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        block.text for block in compress(page.blocks, is_content)
    )
