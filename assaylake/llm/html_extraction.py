"""Extract the main content of a web page, removing menus, adverts, notices and comments.

A page is modelled as a sequence of leaf blocks. A conditional random field, trained on labelled
pages, scores each block using its ancestors, its text and its neighbours' labels, and Viterbi
decoding selects the blocks to keep. The model has only a few hundred weights, so extraction runs in
a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from assaylake.llm.crf import Crf, Features, fit_crf
from assaylake.llm.html_features import EDGE_KINDS, Layout
from assaylake.llm.html_layouts import generate_synthetic_pages
from assaylake.llm.sampling import collect_training_sample
from assaylake.llm.words import sanitise_text, make_text_udf

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Extractor:
    feature_ids: dict[str, int]
    crf: Crf

    def extract(self, chunk: pa.Array) -> pa.Array:
        layouts = [Layout(markup) for markup in chunk.to_pylist()]
        features = [block for layout in layouts for block in layout.features()]
        labels = self.crf.best_labels(
            _encode_features(features, self.feature_ids), _build_edges(layouts)
        )
        is_main = iter(labels.tolist())
        content = (
            compress(layout.blocks, islice(is_main, len(layout.blocks)))
            for layout in layouts
        )
        return pa.array(
            [BLOCK_SEPARATOR.join(b.text for b in blocks) for blocks in content],
            "string",
        )


def train_extractor(
    pages: DataFrame,
    main_text_col: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    n_practice_pages: int = 300,
    iterations: int = 60,
) -> Extractor:
    """Train on the ``html`` of up to ``max_pages`` pages, each at most ``max_page_bytes`` long.

    ``main_text_col`` names the column of ground-truth text, with blocks separated by blank lines.
    If omitted, labels are derived from pages that mark their content with an article or main
    element. Pages in other layouts are added from ``generate_synthetic_pages``, so the input may be
    empty. Rows with a null page or label are ignored, and duplicate rows count once.
    """
    columns = ["html", main_text_col] if main_text_col else ["html"]
    eligible_df = pages.dropna(subset=columns).filter(
        octet_length("html") <= max_page_bytes
    )
    sanitised_df = eligible_df.select(
        *(sanitise_text(col(name)).alias(name) for name in columns)
    )
    sampled_pages = collect_training_sample(sanitised_df, max_pages).to_pylist()
    examples = [(page["html"], page.get(main_text_col)) for page in sampled_pages]

    features, edges, labels = [], [], []
    for markup, target in chain(examples, generate_synthetic_pages(n_practice_pages)):
        layout = Layout(markup)
        if page_labels := (
            layout.declared_labels()
            if target is None
            else _align_blocks(layout, target)
        ):
            features += layout.features()
            edges += layout.edges()
            labels += page_labels
    if not labels:
        raise ValueError("there is no labelled page to learn from")
    feature_ids = {
        name: index for index, name in enumerate(sorted(set(chain(*features))))
    }
    crf = fit_crf(
        _encode_features(features, feature_ids),
        np.array(edges),
        np.array(labels, np.int64),
        n_features=len(feature_ids),
        n_labels=2,
        n_edge_kinds=EDGE_KINDS.stop,
        l2=1.0,
        iterations=iterations,
    )
    return Extractor(feature_ids, crf)


def extract_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each full ``html`` document.

    Blocks stay in order, separated by blank lines. Character references are decoded, and whitespace
    within a block, including line breaks, is collapsed to one space. Pages that are null, empty or
    have no main content yield an empty string. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, so identical pages produce identical text.
    """
    return pages.withColumn(
        "text", make_text_udf(extractor.extract, "string")(col("html"))
    )


def _align_blocks(layout: Layout, main_text: str) -> list[bool]:
    """Label the blocks that make up ``main_text``, resolving duplicates by longest matching run."""
    expected = [" ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)]
    matcher = SequenceMatcher(
        None, [block.text for block in layout.blocks], expected, autojunk=False
    )
    labels = [False] * len(layout.blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _build_edges(layouts: Sequence[Layout]) -> np.ndarray:
    return np.array([kind for layout in layouts for kind in layout.edges()], np.int64)


def _encode_features(
    features: Sequence[Sequence[str]], feature_ids: dict[str, int]
) -> Features:
    """Encode block features, deduplicating feature sets and dropping features unseen in training."""
    set_ids: dict[tuple[str, ...], int] = {}
    block_set_ids = [
        set_ids.setdefault(tuple(names), len(set_ids)) for names in features
    ]
    entries = [
        (feature_ids[name], set_id)
        for names, set_id in set_ids.items()
        for name in names
        if name in feature_ids
    ]
    ids, sets = np.array(entries, np.int64).reshape(-1, 2).T
    return Features(ids, sets, len(set_ids), np.array(block_set_ids, np.int64))
