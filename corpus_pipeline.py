"""Pipeline from raw documents to packed training sequences: language filter, two deduplication passes, tokenize, pack.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last
preserves its input schema, including extra columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, length, sha2, to_json, when

from feedscope.execution import resolve_output_dir
from feedscope.llm import language, packing
from feedscope.llm.jaccard import find_jaccard_groups
from feedscope.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, WORD_TOKENIZER
from feedscope.llm.substrings import remove_repeated_passages
from feedscope.llm.tasks import pack_row
from feedscope.llm.tokenizer import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages, or that have no text or no letters.

    A missing or incorrect `lang` does not exclude a document. If no document has a `lang`, all texts that contain
    letters are kept.
    """
    classified_df = language.identify_language(
        docs.select("text", pack_row(docs)), language.train_language_models(docs)
    )
    return classified_df.filter("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and then the text that sorts last.

    Rows with a null id are not grouped and are deduplicated by exact text instead. Ties on id and text go to the
    row whose remaining columns sort first as JSON, so the result is deterministic across task retries.
    """
    packed_df = docs.select("doc_id", pack_row(docs))
    duplicate_ids_df = (
        find_jaccard_groups(docs).filter("doc_id <> component_id").select("doc_id")
    )
    canonical_df = packed_df.filter("doc_id IS NOT NULL").join(
        duplicate_ids_df.hint("merge"), "doc_id", "left_anti"
    )
    deduplicated_df = _deduplicate_by_key(canonical_df, col("doc_id"))
    return deduplicated_df.union(
        _deduplicate_by_key(packed_df.filter("doc_id IS NULL"), sha2("row.text", 256))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and update `n_chars` for the modified documents.

    A document is dropped only if all its words were removed. Null and empty texts pass through unchanged.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", pack_row(docs.drop("text")))
    )
    row = col("row")
    is_modified = col("n_removed_words") > 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_modified, length("text")).otherwise(row["n_chars"]),
    }
    filtered_df = cleaned_df.filter(~is_modified | (col("text") != ""))
    return filtered_df.select(
        *(updated_columns.get(name, row[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum and its position in a sequence.

    Use `packing.assemble_sequences` to concatenate the chunks. Every row is packed; null text is treated as empty.
    """
    chunks_df = packing.tokenize_and_split(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    packed_df = packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written under its name in `output_dir`, which defaults to a new directory in shared storage.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key. Spark applies the limit in each task before the shuffle, so duplicates cause no skew."""
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc("row.text"), tiebreaker)
    )
    return df.withColumn("number", row_number).filter("number = 1").select("row.*")
