"""Helpers for small test corpora. All texts, chats, pages and insults in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edulake.plain_sql import build_statement

_SYLLABLES = "ba ce di fo gu ha ké li mo nü pa re si to vu".split()
_STOP_WORDS = "the a of and is to".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def run_reference_query(source_dir: Path, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        return connection.sql(build_statement(query_name)).to_arrow_table()


def has_python_operator(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
