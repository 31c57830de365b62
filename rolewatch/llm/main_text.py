"""Extract the main text of web pages using shallow text block features (Kohlschütter et al., 2010).

A decision tree classifies each block using its word count and link density, those of its two neighbours, and
markup hints. The tree is trained on a small table of labelled blocks, in which the markup is often missing or
misleading. It is then applied as a column expression, so pages are never shuffled.
"""

import random
import re
from collections.abc import Iterator, Sequence
from importlib.resources import files
from itertools import chain

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.llm.batches import Columns, map_texts
from rolewatch.llm.corpus import keeps_other_columns
from rolewatch.llm.html_blocks import (
    Block,
    BoilerplateHint,
    Region,
    text_blocks,
    with_page_stats,
)
from rolewatch.session import create_local_dataframe

BLOCKS_SCHEMA = """_blocks array<struct<
    text: string, words: int, link_density: double, is_prose: boolean,
    region: int, hint: int, region_share: double, main_words: double>>"""
CONTENT_MARK = "¶"

# Maps each feature name to (block field, offset from the block being classified).
FEATURES = {
    "link_density": ("link_density", 0),
    "words": ("words", 0),
    "is_prose": ("is_prose", 0),
    "previous_words": ("words", -1),
    "previous_link_density": ("link_density", -1),
    "next_words": ("words", 1),
    "next_link_density": ("link_density", 1),
    "region": ("region", 0),
    "hint": ("hint", 0),
    "region_share": ("region_share", 0),
    "main_words": ("main_words", 0),
}


def _features(index: Column) -> list[Column]:
    """Return the feature columns for the block at ``index``. Features of a missing neighbour default to zero."""
    values = (
        F.get("_blocks", index + offset)[field] for field, offset in FEATURES.values()
    )
    return [F.coalesce(value.cast("double"), F.lit(0.0)) for value in values]


def _is_main(block: Block) -> bool:
    return block.text.startswith(CONTENT_MARK)


def _rotate_blocks(blocks: list[Block], steps: int) -> list[Block]:
    steps %= max(len(blocks), 1)
    return blocks[steps:] + blocks[:steps]


def _recombine_pages(pages: Sequence[list[Block]]) -> Iterator[list[Block]]:
    """Combine each article with boilerplate from every page to vary the neighbours of its first and last blocks."""
    sections = []
    for blocks in pages:
        main_indices = [
            index for index, block in enumerate(blocks) if _is_main(block)
        ] or [0]
        sections.append(
            (
                blocks[: main_indices[0]],
                blocks[main_indices[0] : main_indices[-1] + 1],
                blocks[main_indices[-1] + 1 :],
            )
        )
    for i, (_, article, _) in enumerate(sections):
        for j, (before, _, after) in enumerate(sections):
            rotated = _rotate_blocks(article, j - i)
            context = _rotate_blocks(before + after, i)
            yield from (
                before + rotated + after,
                context + rotated + context,
                before + rotated,
                rotated + context[:3],
            )


def _lengthen_paragraphs(blocks: list[Block], seed: int) -> list[Block]:
    """Randomly scale up paragraph word counts so that the tree cannot overfit to specific lengths."""
    rng = random.Random(seed)
    factors = (
        rng.choice([1, 1, 1.2, 1.5, 2, 4]) if block.words > 20 else 1
        for block in blocks
    )
    return [
        block._replace(words=round(block.words * factor))
        for block, factor in zip(blocks, factors, strict=True)
    ]


def _generate_markup_variants(
    blocks: list[Block], seed: int
) -> Iterator[tuple[list[Block], float]]:
    """Yield ``(blocks, weight)`` variants of a page with original, missing and common kinds of misleading markup."""
    unmarked = [
        block._replace(region=int(Region.UNMARKED), hint=int(BoilerplateHint.NONE))
        for block in blocks
    ]
    yield blocks, 1
    yield unmarked, 2
    # The name of a wrapper or section happens to contain a boilerplate keyword.
    yield [
        block._replace(hint=max(block.hint, int(BoilerplateHint.PARTLY)))
        for block in blocks
    ], 0.5
    # Reader comments and sidebars can have the same text features as the article.
    article = list(filter(_is_main, blocks))
    overrides = (
        {"hint": int(BoilerplateHint.WHOLLY)}
        if seed % 3
        else {"region": int(Region.FURNITURE)}
    )
    boilerplate = [
        block._replace(text="", **overrides) for block in article[: 1 + seed % 7]
    ]
    yield (boilerplate + article if seed % 2 else article + boilerplate), 1
    if paragraphs := [block for block in article if block.words > 9]:
        paragraph = paragraphs[seed % len(paragraphs)]
        negative = paragraph._replace(
            text="", region=int(Region.UNMARKED), is_prose=bool(seed % 3)
        )
        # Only a teaser is marked up as an article, or unrelated prose appears next to the marked-up article.
        teaser = negative._replace(words=6 + seed % 11, region=int(Region.MAIN))
        yield ([teaser, *unmarked] if seed % 2 else [*unmarked, teaser]), 0.5
        if paragraph.region > Region.UNMARKED:
            for marked in (article, [paragraph._replace(words=17 + seed % 13)]):
                negatives = [negative] * (1 + seed % 7)
                yield (negatives + marked if seed % 2 else marked + negatives), 0.5
            # A very short article is surrounded by boilerplate.
            yield [
                block._replace(words=1 + seed % 2) if _is_main(block) else block
                for block in blocks
            ], 0.2


def built_in_pages() -> list[str]:
    """Load the bundled synthetic pages, in which main text blocks are prefixed with ``CONTENT_MARK``."""
    return (
        files(__package__)
        .joinpath("labelled_pages.html")
        .read_text("utf-8")
        .split("<!DOCTYPE html>")[1:]
    )


def labelled_blocks(
    spark: SparkSession, pages: Sequence[str] | None = None
) -> DataFrame:
    """Build training data (``FEATURES``, ``label``, ``weight``) from a few pages labelled like :func:`built_in_pages`.

    Blocks are augmented with missing and misleading markup so that the tree learns how reliable markup is.
    """
    recombined = _recombine_pages(
        [text_blocks(page) for page in (built_in_pages() if pages is None else pages)]
    )
    variants = (
        _generate_markup_variants(_lengthen_paragraphs(blocks, seed), seed)
        for seed, blocks in enumerate(recombined)
    )
    rows = [
        (with_page_stats(blocks), weight)
        for blocks, weight in chain.from_iterable(variants)
    ]
    pages_df = create_local_dataframe(
        spark, rows, StructType.fromDDL(f"{BLOCKS_SCHEMA}, weight double")
    )
    features = (
        feature.alias(name)
        for name, feature in zip(FEATURES, _features(F.col("pos")), strict=True)
    )
    label = F.col("col.text").startswith(CONTENT_MARK).cast("double").alias("label")
    return pages_df.select("*", F.posexplode("_blocks")).select(
        *features, label, "weight"
    )


def train_block_tree(
    labelled: DataFrame, max_depth: int = 12
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on a small training set with the schema of :func:`labelled_blocks`."""
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled.coalesce(1))
    pruning_params = {
        "maxDepth": max_depth,
        "minWeightFractionPerNode": 0.001,
        "minInfoGain": 0.001,
    }
    return DecisionTreeClassifier(
        weightCol="weight", maxBins=128, seed=0, **pruning_params
    ).fit(assembled)


def _parse_subtree(lines: Iterator[str], features: Sequence[Column]) -> Column:
    """Parse the next subtree of a decision tree's debug string into a boolean column expression."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return F.lit(float(line.rpartition(":")[2]) == 1)
    left = _parse_subtree(lines, features)
    next(lines)
    return F.when(features[int(split[1])] <= float(split[2]), left).otherwise(
        _parse_subtree(lines, features)
    )


@keeps_other_columns
def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks classified as main text, one per line, in page order.

    Null, empty and textless pages produce an empty string. Malformed markup is parsed on a best-effort basis, and
    line breaks inside a block become spaces. Duplicate rows are each processed; other columns pass through unless
    named ``text``. Pages are never truncated, and an empty input produces an empty result.
    """
    tree = tree or train_block_tree(labelled_blocks(pages.sparkSession))

    def parse_blocks(html_batch: list[bytes]) -> Columns:
        return [[text_blocks(html.decode(errors="replace")) for html in html_batch]]

    def is_main(_: Column, index: Column) -> Column:
        return _parse_subtree(
            iter(tree.toDebugString.splitlines()[1:]), _features(index)
        )

    blocks = map_texts(pages, parse_blocks, BLOCKS_SCHEMA, column="html")
    return blocks.withColumn(
        "text", F.array_join(F.filter("_blocks", is_main)["text"], "\n")
    ).drop("_blocks")
