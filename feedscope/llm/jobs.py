"""Jobs that each apply one corpus operator, with production settings, to a full table in a data directory.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from feedscope.llm import byte_bpe, language, packing
from feedscope.llm.embedding_dedup import find_near_duplicate_groups
from feedscope.llm.html_extraction import extract_main_text
from feedscope.llm.jaccard import find_jaccard_groups
from feedscope.llm.license_templates import PHRASES
from feedscope.llm.licenses import scan_licenses
from feedscope.llm.neighbours import find_nearest_neighbours
from feedscope.llm.substrings import remove_repeated_passages
from feedscope.llm.token_counts import count_tokens
from feedscope.llm.tokenizer import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def sequence_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack documents into training sequences, returning each chunk's position and a checksum of its token ids."""
    docs = _read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, capacity=capacity, end_id=END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def deduplicated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove long passages that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_passages(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_words=min_words,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning its token count and digests of both outputs."""
    docs = _read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_jaccard_groups(
        _read_table(spark, data_dir, "documents"),
        shingle_words=shingle_words,
        similarity=similarity,
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours in the full table for each embedding whose id is a multiple of `query_every`."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    ).neighbours


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    models = language.train_language_models(docs.filter("NOT held_out"))
    return language.identify_language(docs, models).drop("text", "lang")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    texts = extract_main_text(
        _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document. The `base` columns cover only short-phrase matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    scanned = scan_licenses(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches = col("matches")
    phrase_matches = F.filter(
        matches,
        lambda match: match["template"].isin([phrase.name for phrase in PHRASES]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length `limit`."""
    counts = count_tokens(
        _read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, cosine: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and select one representative per group."""
    return find_near_duplicate_groups(
        _read_table(spark, data_dir, "embeddings"), cosine=cosine
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
