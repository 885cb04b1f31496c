"""Small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id copy row length digest fingerprint score size count bucket group keep_id copies target "
    "key space host verdict statistics language a.b"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung keit ein ver ö ü tz pf".split(),
    "ru": "ст но ен то на ов ни ра ко".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences of random words built from the language's syllables."""
    rng = random.Random(seed)
    punctuation = ["", "", "", "", "", "", ",", ".", ".", ".\n"]
    words = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return (
        " ".join("".join(word) + rng.choice(punctuation) for word in words).rstrip(
            ",.\n"
        )
        + "."
    )


LONG_TEXT = generate_text(200_000, seed=1)
EDGE_CASE_DOCS = [
    (1, generate_text(80, 2), "en", "web"),
    (1, generate_text(80, 2), "en", "web"),
    (2, generate_text(80, 2), "en", "books"),
    (3, None, None, None),
    (4, "", "en", "web"),
    (5, " \t\r\n\x0b\x0c", "de", "blank"),
    (6, LONG_TEXT, "en", "books"),
    (7, "Ünïcode\u00a0WORDS \U0001f600 a\x00b <|endoftext|>", "de", None),
    (8, "12 34 !!", None, "Web"),
    (None, generate_text(40, 3, "de"), "de", "web"),
    (None, generate_text(40, 4, "ru"), "ru", "web"),
    (-(2**63), "one", "en", "é"),
    (2**63 - 1, "ONE", "en", "é"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, rows, DOC_SCHEMA))


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_cols)


def reference_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each vertex to the smallest in its connected component, using depth-first search."""
    adjacency, components = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(vertices):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in components:
                components[vertex] = root
                stack += adjacency[vertex]
    return components
