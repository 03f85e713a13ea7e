"""Small test corpora. All texts, pages and license notices are synthetic."""

import math
import random

from tests.helpers import write_file

DOCS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SYLLABLES = {
    "aa": "the ing er on an re sh ou".split(),
    "bb": "sch ung ei ö keit zu ach ü".split(),
    "cc": "да не по сть ко ра ли же".split(),
}


def prose(seed, n_words, lang="aa"):
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_low_quality_text(seed, n_words):
    words = prose(seed, n_words).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * n_words),
    ]
    return variants[seed % len(variants)]


def make_article_html(*paragraphs):
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<nav><a href=/>Home</a></nav><article>{body}</article><footer>&copy; Nobody</footer>"


def make_edge_case_corpus():
    """Build tables with nulls in every column, empty and long texts, ties, and duplicate rows and IDs."""
    benchmark_text = prose("item", 30)
    shared_line = "This line is shared by several documents."
    texts = [prose(i, 60, list(SYLLABLES)[i % 3]) for i in range(60)]
    docs = [
        (i, text, list(SYLLABLES)[i % 3], f"s{i % 4}") for i, text in enumerate(texts)
    ]
    docs += [(i, make_low_quality_text(i, 60), "aa", "s0") for i in range(60, 90)]
    docs += [
        (100, None, "aa", "s1"),
        (101, "", None, None),
        (102, " \t\n\n", "aa", "only blanks"),
        (103, "12 345 --", "aa", "É"),
        (104, "One", "aa", "Z"),
        (105, "one\x0bTWO", None, None),
        (
            106,
            f"{prose('long', 200_000)}\nMIT License\n{benchmark_text}\n{shared_line}",
            "aa",
            "s2",
        ),
        (107, texts[0].upper(), "aa", "s3"),
        (108, f"  {shared_line.upper()}\r\n{texts[3]}\n{shared_line}", "aa", None),
        (
            109,
            f"{shared_line}\nÉÉ is not folded in this line\nCC-BY cc by 4.0",
            "aa",
            "s1",
        ),
        (109, "éé is not folded in this line\nApache License", "aa", "s1"),
        (
            110,
            "éé is not folded in this line\nthe GNU General Public\nLicense",
            "aa",
            "s1",
        ),
        (111, "éé is not folded in this line", "aa", "s1"),
        (None, f"{shared_line}\n{prose('no id', 40)}", "aa", "s2"),
        (None, None, None, None),
        (-5, texts[1], "bb", "s0"),
        (2**40, texts[2], "cc", "s0"),
        *[docs[6]] * 12,
    ]
    labels = [(i, int(i < 60)) for i in range(90)]
    unit_vector = [1.0, 0.0, 0.0]
    arc_vectors = [
        [math.cos(step * 0.15), math.sin(step * 0.15), 0.0] for step in range(1, 9)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    return {
        "documents": [(*doc, doc[1] and len(doc[1]) or None) for doc in docs],
        "labels": [*labels, (3, 1), (4, None), (None, 0), (999, 1), (5, 7)],
        "benchmark": [
            (1, benchmark_text),
            (1, benchmark_text),
            (2, None),
            (3, ""),
            (4, "one"),
            (None, texts[9]),
        ],
        "pages": [
            (1, "u", make_article_html("Fish &amp; chips", "two\n lines")),
            (1, "u", make_article_html("Fish &amp; chips", "two\n lines")),
            (2, None, None),
            (3, "u", ""),
            (None, "u", make_article_html(*(f"Paragraph {i}." for i in range(20_000)))),
        ],
        "embeddings": [
            *((20 - i, vector, 1) for i, vector in enumerate(arc_vectors)),
            *((30 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
            *[(50, unit_vector, 1)] * 7,
            (51, [3.0, 0.0, 0.0], 1),
            (52, unit_vector, 2),
            (53, unit_vector, None),
            (54, unit_vector, None),
            (55, [1.0, 0.0], 1),
            (None, unit_vector, 1),
            (None, [0.0, 0.0, 1.0], 1),
        ],
    }


def write_corpus(data_dir, tables):
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_file(f"{data_dir}/{name}.parquet/part-{part}.parquet", schema, rows)
    return str(data_dir)
