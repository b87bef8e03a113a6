"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Tokenizer edge cases: special tokens, combining marks, unusual whitespace, contractions and long repeated sequences.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "It's we'll they're 'tis ''s x'S don't  'd !'s",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "e\u0301 \u0301a İstanbul ΟΔΟΣ straße \u1100\u1161\u11a8 क़",
    "a\u00a0 b\u2003\u2003 c\u3000\nd\u0085 e\x1c f\x00g\u200b h  ",
    "世界。\U0001f600\U0001f1e9\U0001f1ea 12345 ½Ⅷ 3.14, a.b,c",
    "ab" * 3000,
    " " * 500 + "x" + "!" * 700,
]


def words(
    count: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def prose(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def generate_text(syllables: str, word_count: int, seed: object) -> str:
    """Generate text in a synthetic language built from the given syllables."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
            for _ in range(word_count)
        )
        + "."
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks held by executors."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return sorted(connection.sql(sql).fetchall(), key=repr)
