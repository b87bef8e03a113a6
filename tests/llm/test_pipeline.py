import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

import corpus_pipeline
from feedscope.llm import jobs
from feedscope.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import documents, prose, rows_of, generate_text
from tests.support import make_df

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["rejected", "row", "n_removed_words", "a.b"], pa.string())
)


def run_pipeline_on_rows(spark, data_dir, rows: list[tuple]) -> list[list[tuple]]:
    """Run the pipeline on the given rows and return the rows written by each stage."""
    records = [dict(zip(SCHEMA.names, make_document(*row))) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_outputs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == SCHEMA.names for df in stage_outputs[:-1])
    return list(map(rows_of, stage_outputs))


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "ka"
) -> tuple:
    return doc_id, text, lang, None if text is None else len(text), "w", "x", None, "z"


def test_each_stage_writes_expected_output(spark, tmp_path):
    texts = [generate_text("ka ki ku ta to mi no ra", 120, seed) for seed in range(30)]
    valid = [(doc_id, texts[doc_id]) for doc_id in range(20)] + [
        (20, texts[20], None),
        (None, texts[21]),
    ]
    unknown_language = [(30, prose(80, 1), None), (31, None), (32, ""), (33, "123 !")]
    duplicates = [
        (40, texts[0]),
        (41, texts[1] + " kami"),
        (2, texts[2]),
        (None, texts[21]),
    ]
    partial_overlap = (50, f"{texts[22]} {texts[3]} {texts[23]}")
    full_overlap = (51, f"{texts[4]} {texts[5]}")
    filtered, deduplicated, cleaned, packed = run_pipeline_on_rows(
        spark,
        tmp_path,
        valid + unknown_language + duplicates + [partial_overlap, full_overlap],
    )

    def make_expected_rows(*rows: tuple) -> list[tuple]:
        return sorted((make_document(*row) for row in rows), key=repr)

    assert filtered == make_expected_rows(
        *valid, *duplicates, partial_overlap, full_overlap
    )
    assert deduplicated == make_expected_rows(*valid, partial_overlap, full_overlap)
    assert cleaned == make_expected_rows(*valid, (50, f"{texts[22]} {texts[23]}"))
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    tokens = {
        row[0]: reference_tokenizer.encode(row[1], add_special_tokens=False).ids + [1]
        for row in cleaned
    }
    assert {row[0]: np.frombuffer(row[-1], "<u4").tolist() for row in packed} == tokens


def test_downstream_stages_handle_unfiltered_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (None, None), (4, prose(30_000, "long"))]
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, [*rows, (3, ""), (4, None)]), ""
    )
    assert rows_of(deduplicated) == sorted(rows, key=repr)
    assert rows_of(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
    ) == sorted(rows, key=repr)
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, rows), "").filter(
        "piece = 0"
    )
    assert rows_of(packed.select("doc_id", "length")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4096),
        (None, 1),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == [[], [], [], []]


def test_dedup_breaks_id_and_text_ties_deterministically(spark):
    texts = {1: "one text", 2: "another text", None: "a text without an id"}
    sources = {1: "abc", 2: "cba", None: "bca"}
    rows = [
        (doc_id, text, source)
        for doc_id, text in texts.items()
        for source in sources[doc_id]
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string").coalesce(1)
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert rows_of(deduplicated) == [
        (doc_id, text, "a") for doc_id, text in texts.items()
    ]
