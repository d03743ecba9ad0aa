"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ra to vi ön é pa du".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï  CODE 😀\x00\x1c\x85 İ\n\nΣΑΣ",
    "Two words",
]


def prose(seed, words: int = 80, line_words: int = 15) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(words)
    ]
    lines = (
        tokens[start : start + line_words] for start in range(0, words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def words_of(text: str | None) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    return (text or "").encode().split()


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    rows = zip(
        ids or range(len(texts)), texts, sources or [None] * len(texts), strict=True
    )
    return spark.createDataFrame(list(rows), "doc_id long, text string, source string")


def labels(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with operator output and temporary columns."""
    default_names = [
        "_result",
        "_hits",
        "count",
        "row",
        "node",
        "label",
        "draw",
        "size",
        "a.b c",
    ]
    return df.withColumns(dict.fromkeys([*default_names, *extra_names], lit("mine")))


def reference_components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {}
    for start in sorted(nodes):
        stack = [] if start in components else [start]
        components.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in components and is_linked(node, other)
            ]
            components |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return components
