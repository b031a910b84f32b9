"""Small synthetic corpora and brute-force test helpers."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row draw salt node count bucket text_hash entry measures edit component copies start digest a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ends in two spaces  ",
    "x\x00y \x1c\x85 no\xa0break\u2003\u3000wide",
    "ÉCOLE İstanbul ẞ \N{KELVIN SIGN} 한국어 漢字 😀👍🏽 e\u0301 \ufffd \U0010ffff",
    "it's we'll 'quoted' don't  I'M\n\nnext\r\n\ttab \n x",
    "<s> </s> <unk> <|endoftext|> <0x41> ▁ ▁▁a",
]


def prose(seed: int, words: int = 200) -> str:
    """Generate multiline text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = "an be co di el fu ga ho in jo ka lu me no or pa".split()
    separators = rng.choices([" ", ". ", ".\n"], [30, 2, 1], k=words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + separator
        for separator in separators
    ).strip()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return document rows with edge-case and very long texts, nulls in every column, and a duplicate row and ID."""
    texts = [*EDGE_CASE_TEXTS, prose(0, 120_000), *map(prose, range(1, 9))]
    rows = [
        (3 * i - 7, text, "en", ["a", "b", None][i % 3], 1)
        for i, text in enumerate(texts)
    ]
    duplicates = [rows[-1], (rows[-2][0], prose(20), None, "a", None)]
    return [*rows, *duplicates, (None, prose(21), None, None, None), (None,) * 5]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns, including one map column."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    rows = result_df.select(
        *[f"`{name}`" for name in CONFLICTING_COLUMNS], "tags"
    ).collect()
    assert rows and all(list(row) == [*CONFLICTING_COLUMNS, {"k": 1}] for row in rows)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def has_python_operator(plan: str) -> bool:
    """Return whether a physical plan contains a Python, pandas or Arrow operator."""
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
