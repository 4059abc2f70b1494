"""Main text extraction from web pages, using a minimum cut to label text blocks.

A logistic classifier gives each block its log-odds of being content, which set the capacity of its
edge to the source or the sink. Consecutive blocks and DOM siblings are joined by smoothness edges,
with higher capacity for closer blocks. The minimum cut is the lowest-cost labelling, so a short
line inside an article is kept, while an isolated sentence among menus is dropped as boilerplate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, lit, pmod, xxhash64

from playmart.llm.html_blocks import (
    CONTENT,
    EXCLUDED,
    MARGIN,
    PLAIN,
    Block,
    Element,
    parse_blocks,
)
from playmart.llm.min_cut import compute_min_cut
from playmart.llm.tables import read_pages


class BlockFeatures(NamedTuple):
    """A block's feature vector. Also used to hold the classifier's weight for each feature."""

    bias: float
    log_length: float
    link_share: float
    is_heading: float
    reads_like_a_notice: float
    marked_as_content: float
    beside_marked_content: float
    in_margin: float
    excluded: float
    in_densest_container: float


# Prior weights, before any training. Markup outweighs length, and exclusion outweighs all else.
PRIOR_WEIGHTS = BlockFeatures(
    bias=-4.5,
    log_length=0.8,
    link_share=-7.0,
    is_heading=1.5,
    reads_like_a_notice=-4.0,
    marked_as_content=2.5,
    beside_marked_content=-3.0,
    in_margin=-8.0,
    excluded=-30.0,
    in_densest_container=3.0,
)
# Penalty for assigning different labels to adjacent siblings.
SMOOTHNESS = 1.0

_CAPACITY_SCALE = 100
_PAGE_WEIGHT = 1 << 20
_MAX_TREE_DISTANCE = 8
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Boilerplate phrases found in legal and promotional notices.
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|uses? cookies|privacy policy|terms of (?:service|use)|our newsletter"
    "|^advertisement|^sponsored|^share (?:this|on)|^skip to|^powered by"
)
_MAX_NOTICE_CHARACTERS = 250


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _in_densest_container(blocks: Sequence[Block], zones: set[int]) -> list[bool]:
    """Flag the blocks inside the element whose children in ``zones`` have the most non-link text."""
    container_scores = Counter()
    for block in blocks:
        if block.element.zone in zones:
            parent = block.element.parent or block.element
            container_scores[parent] += _non_link_text_length(block)
            container_scores[parent.parent or parent] += (
                _non_link_text_length(block) / 2
            )
    in_container = {
        max(container_scores, key=container_scores.get, default=None): True,
        None: False,
    }
    for block in blocks:
        path, element = [], block.element
        while element not in in_container:
            path.append(element)
            element = element.parent
        in_container.update(dict.fromkeys(path, in_container[element]))
    return [in_container[block.element] for block in blocks]


def extract_block_features(blocks: Sequence[Block]) -> Iterator[BlockFeatures]:
    """Yield the features of each block in a page."""
    zones_with_text = {block.element.zone for block in blocks if block.link_share < 0.5}
    # If all of a page's text is in the margin zone, treat that zone as the body.
    body_zone = next(
        (zone for zone in (CONTENT, PLAIN, MARGIN) if zone in zones_with_text), PLAIN
    )
    for block, in_container in zip(blocks, _in_densest_container(blocks, {body_zone})):
        element, text = block.element, block.text
        may_be_notice = len(text) <= _MAX_NOTICE_CHARACTERS and not element.in_article
        yield BlockFeatures(
            bias=1,
            log_length=math.log(len(text)),
            link_share=block.link_share,
            is_heading=element.tag in _HEADING_TAGS,
            reads_like_a_notice=may_be_notice
            and bool(_NOTICE_PATTERN.search(text.lower())),
            marked_as_content=element.zone == CONTENT,
            beside_marked_content=element.zone == PLAIN and body_zone == CONTENT,
            in_margin=element.zone == MARGIN and body_zone != MARGIN,
            excluded=element.zone == EXCLUDED,
            in_densest_container=in_container,
        )


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _smoothness_edges(
    blocks: Sequence[Block], strength: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to each block's predecessor, and to its previous sibling if not adjacent."""
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, round(strength * 2 / max(distance, 2))
        if (sibling := last_child.get(block.element.parent, index - 1)) < index - 1:
            yield sibling, index, round(strength / 2)
        last_child[block.element.parent] = index


def extract_main_text(
    page: str | None,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    smoothness: float = SMOOTHNESS,
) -> str:
    """Return the text of a page's content blocks, one block per line."""
    blocks = parse_blocks(page or "")
    log_odds = [
        round(_CAPACITY_SCALE * sum(map(mul, weights, features)))
        for features in extract_block_features(blocks)
    ]
    labels = compute_min_cut(
        log_odds, _smoothness_edges(blocks, _CAPACITY_SCALE * smoothness)
    )
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _build_training_examples(page: str) -> Iterator[dict]:
    """Yield two examples for each block labelled by its markup: with and without markup features.

    The second helps the classifier generalise to pages without semantic markup. Pages are weighted
    equally, and features are quantised to bound the number of distinct examples.
    """
    blocks = parse_blocks(page)
    labelled_indices = [
        index for index, block in enumerate(blocks) if block.element.zone != PLAIN
    ]
    for variant in blocks, parse_blocks(page, heed_markup=False):
        features = list(extract_block_features(variant))
        for index in labelled_indices:
            yield {
                "features": [round(4 * value) / 4 for value in features[index]],
                "is_content": blocks[index].element.zone == CONTENT
                and blocks[index].link_share < 0.5,
                "weight": math.ceil(_PAGE_WEIGHT / len(labelled_indices)),
            }


def fit_block_classifier(
    pages: DataFrame, sample_size: int = 500, effective_sample_size: float = 50
) -> BlockFeatures:
    """Fit logistic regression weights on about ``sample_size`` pages, using markup as labels.

    These are weak labels, so the whole sample only counts as ``effective_sample_size`` independent
    examples against ``PRIOR_WEIGHTS``. Returns the prior if no block has a label.
    """

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"]:
                if examples := list(_build_training_examples(page.as_py())):
                    yield pa.RecordBatch.from_pylist(examples)

    is_sampled = pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_size
    sample = pages.select("html").dropna().filter(is_sampled).distinct()
    examples = sample.mapInArrow(
        generate_examples, "features array<double>, is_content boolean, weight long"
    )
    aggregated_rows = sorted(
        examples.groupBy("features", "is_content").sum("weight").collect()
    )
    if not aggregated_rows:
        return PRIOR_WEIGHTS
    features, is_content, sample_weights = map(np.array, zip(*aggregated_rows))
    sample_weights = sample_weights * effective_sample_size / sample_weights.sum()
    weights = np.array(PRIOR_WEIGHTS)
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inverse_hessian_bound = np.linalg.inv(
        features.T * sample_weights @ features / 4 + np.eye(len(PRIOR_WEIGHTS))
    )
    while True:
        errors = sample_weights * (1 / (1 + np.exp(-features @ weights)) - is_content)
        gradient = features.T @ errors + weights - PRIOR_WEIGHTS
        if np.abs(gradient).max() < 1e-6:
            return BlockFeatures(*weights.tolist())
        weights -= inverse_hessian_bound @ gradient


def extract_text(
    pages: DataFrame,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    smoothness: float = SMOOTHNESS,
) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, however long or badly nested.

    Null, empty and boilerplate-only pages get an empty string. Blocks with equal cost under both
    labels are dropped. Each row is processed independently, without a shuffle and regardless of
    its other columns. An existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), weights, smoothness) for page in batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page, without menus, adverts, comments or markup."""
    pages = read_pages(spark, data_dir)
    extracted = extract_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
