"""Main content extraction from HTML by text block classification (Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree classifies each block using its word count and link density, those of its neighbours, and the page
zone inferred from the markup. The tree is trained on a small dataset of labelled blocks.
"""

import csv
from collections.abc import Iterable
from dataclasses import dataclass
from importlib import resources
from itertools import compress, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgebook.llm.batches import add_columns
from lodgebook.llm.html_blocks import (
    PageZone,
    extract_block_features,
    extract_text_blocks,
)
from lodgebook.llm.trees import Condition, Node, grow_tree, holds, predict


@dataclass(frozen=True)
class BlockClassifier:
    tree: list[Node]

    def main_texts(self, pages: Iterable[str]) -> list[str]:
        page_blocks = [extract_text_blocks(page) for page in pages]
        is_main = iter(
            (predict(self.tree, extract_block_features(page_blocks)) >= 0.5).tolist()
        )
        main_blocks = (
            compress(blocks, list(islice(is_main, len(blocks))))
            for blocks in page_blocks
        )
        return ["\n".join(block.text for block in blocks) for blocks in main_blocks]

    def __call__(self, pages: pa.StringArray) -> dict:
        """Compute the `extract_main_text` output columns for a batch of pages."""
        texts = self.main_texts(pages.to_pylist())
        return {"text": texts, "n_chars": [len(text) for text in texts]}


def labelled_blocks() -> list[tuple[str, bool, str]]:
    """Load the bundled training data: hand-labelled synthetic pages in common layouts."""
    with resources.files(__package__).joinpath("labelled_blocks.tsv").open(
        encoding="utf-8"
    ) as tsv_file:
        rows = csv.DictReader(tsv_file, delimiter="\t", quoting=csv.QUOTE_NONE)
        return [(row["page"], row["is_main"] == "1", row["html"]) for row in rows]


def train_block_classifier(
    examples: Iterable[tuple[str, bool, str]], max_depth: int = 4, min_blocks: int = 2
) -> BlockClassifier:
    """Train a decision tree on `(page, is_main, html)` rows, one per block, grouped by page in document order.

    The root always splits on zone, since the same short block can be a caption in an article or a UI label outside it.
    """
    pages, labels = [], []
    for page, rows in groupby(examples, key=lambda row: row[0]):
        _, is_main, fragments = zip(*rows)
        pages.append(extract_text_blocks("".join(fragments)))
        labels.extend(is_main)
        if len(pages[-1]) != len(fragments):
            raise ValueError(
                f"Page {page} has {len(pages[-1])} blocks but {len(fragments)} labels"
            )

    features = extract_block_features(pages)
    targets = np.array(labels, float)
    tree = []
    for zone in PageZone:
        branch = Condition("zone", True, zone - 0.5), Condition(
            "zone", False, zone + 0.5
        )
        zone_mask = holds(branch, features)
        zone_features = {name: values[zone_mask] for name, values in features.items()}
        tree += grow_tree(
            zone_features, targets[zone_mask], max_depth, min_blocks, branch
        )
    return BlockClassifier(tree)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Extract the main content of each row's full `html` into `text` and `n_chars`, replacing any such columns.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order. Null or empty pages and pages without main content yield an empty string. Malformed markup is parsed on a
    best-effort basis. Duplicate rows get identical results, and empty input produces empty output.
    """
    classifier = classifier or train_block_classifier(labelled_blocks())
    return add_columns(pages, "html", "text string, n_chars bigint", classifier)
