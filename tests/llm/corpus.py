"""Small test corpora built entirely from synthetic text."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from swaymeter.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "page",
    "host",
    "line",
    "lines",
    "words",
    "version",
    "bytes",
    "group",
    "lot",
    "name",
    "_salt",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 😀 漢字かな x y",
    "a\0b\vc\fd",
    "\n\nx\n",
    "x" * 70_000,
]


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices("aeilnorst", k=6))
        )

    return [generate_word() for _ in range(n_words)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def documents(spark, texts, sources=None) -> DataFrame:
    rows = zip(range(len(texts)), texts, sources or ["site"] * len(texts))
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and one ID with two texts."""
    rows = [
        (doc_id, text, None if doc_id % 2 else "site")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(60, 1), "site")] * 2 + [
        (21, generate_text(60, 2), "site"),
        (21, generate_text(60, 3), "other"),
    ]
    return [
        *rows,
        (None, generate_text(60, 4), "site"),
        (None, None, None),
        (-(2**62), generate_text(40_000, 5), "other"),
    ]


def make_edge_case_documents(spark) -> DataFrame:
    return (
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
        .repartition(2)
        .withColumns({name: lit(7) for name in CONFLICTING_COLUMNS})
    )


def collect_sorted_records(table: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.sort_by(
        [(name, "ascending") for name in sort_cols or ["doc_id"]]
    ).to_pylist()


def collect_column(df: DataFrame, col_name: str) -> list:
    return [row[col_name] for row in collect_sorted_records(df)]


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
