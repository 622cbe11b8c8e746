"""Small corpora for the operator tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.llm.documents import WORD_PATTERN
from shelfkin.runtime import create_local_dataframe

# Names that collide with the operators' internal columns, and some that need quoting.
CLASHING_COLUMN_NAMES = (
    "_own0",
    "document",
    "node",
    "root",
    "id",
    "lineage",
    "alpha",
    "bin",
    "tie",
    "drawn",
    "a.b",
    "c`d",
)
PYTHON_STAGE_PATTERN = re.compile("Python|Arrow|Pandas")


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(rng: random.Random, length: int) -> str:
    """Generate ``length`` random words, about 10% of them followed by a full stop."""
    words = (
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(length)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return create_local_dataframe(spark, rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMN_NAMES]
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("tags"))


def assert_clashing_columns_survive(result_df: DataFrame) -> None:
    rows = result_df.toArrow().select(CLASHING_COLUMN_NAMES).to_pylist()
    assert rows and all(
        row == {name: f"own {name}" for name in CLASHING_COLUMN_NAMES} for row in rows
    )


def brute_force_components[Node: Hashable](
    nodes: list[Node], has_edge: Callable[[Node, Node], bool]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component by testing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
