import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedscope.llm import arrays, jobs
from feedscope.llm.arrays import RaggedArray
from feedscope.llm.kneser_ney import (
    GramLookup,
    KneserNey,
    extract_char_ngrams,
    build_symbol_table,
)
from feedscope.llm.language import identify_language, train_language_models
from tests.llm.support import documents, prose, generate_text, words
from tests.support import make_df

SYLLABLES = {
    "ka": "ka ki ku ta to mi no ra",
    "sh": "sch ein ung ber ach keit",
    "cy": "да не ми",
}


def encode_utf8(*texts: str) -> RaggedArray:
    return RaggedArray.of_binary(pa.array(texts))


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (lang, generate_text(syllables, 60, seed))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [(None, prose(50, 0)), ("ka", None), ("digits", "123")]
    return train_language_models(make_df(spark, rows, "lang string, text string"))


def test_ngrams_are_lowercased_and_respect_word_boundaries():
    ngrams = extract_char_ngrams(encode_utf8("Ab, 12 c", "!"), build_symbol_table())
    decoded = [
        "".join(map(chr, ngram[::-1])).replace("\0", "_")
        for ngram in ngrams.values.view("<u2").reshape(-1, 4)
    ]
    assert (decoded, ngrams.lengths.tolist()) == (
        ["___a", "__ab", "_ab_", "___c", "__c_"],
        [5, 0],
    )


@pytest.mark.parametrize("context", ["___", "_ka", "kak", "qka", "qqq"])
def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(context):
    ngrams = extract_char_ngrams(
        encode_utf8(generate_text(SYLLABLES["ka"], 300, 0)), build_symbol_table()
    )
    model = KneserNey(*np.unique(ngrams.values, return_counts=True))
    history = int.from_bytes(
        context.replace("_", "\0").encode("utf-16-be") + b"\0\0", "big"
    )
    continuations = np.uint64(history) + np.arange(2**16, dtype=np.uint64)
    assert np.exp2(-model.bits(GramLookup(continuations))).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_backoff_favours_continuation_count_over_raw_frequency():
    ngrams = extract_char_ngrams(
        encode_utf8("qu " * 100 + "ae be ce de"), build_symbol_table()
    )
    model = KneserNey(*np.unique(ngrams.values, return_counts=True))
    unseen_ngrams = np.array(
        [ord("z") << 16 | ord(letter) for letter in "ue"], np.uint64
    )
    single_context_bits, multi_context_bits = model.bits(GramLookup(unseen_ngrams))
    assert multi_context_bits < single_context_bits


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    assert models.languages == ["cy", "ka", "sh"]
    mixed_text = (
        generate_text(SYLLABLES["ka"], 2000, 1)
        + " "
        + generate_text(SYLLABLES["sh"], 200_000, 2)
    )
    texts = [
        generate_text(SYLLABLES["cy"], 30, 99).upper(),
        "Kami",
        mixed_text,
        prose(40, 5),
        None,
        "",
        "12 !?",
        "Kami",
    ]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "Score", lit("clash")
    )
    rows = identify_language(docs, models).drop("text").collect()
    assert [row.lang_pred for row in rows[:3] + rows[4:]] == [
        "cy",
        "ka",
        "sh",
        "und",
        "und",
        "und",
        "ka",
    ]
    assert [row.rejected for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert (
        rows[3].lang_pred in models.languages
        and 0 <= rows[3].score < 0.5 < rows[0].score <= 1
    )
    assert rows[4].score == 0 and rows[1] == rows[-1]


def test_sharded_models_match_unsharded_models(spark):
    def make_text(lang: str, seed: int) -> str:
        """Generate synthetic text. Every tenth text includes rare words whose n-grams mostly occur only once."""
        rare_words = words(
            12 * (seed % 10 == 0),
            (lang, seed),
            SYLLABLES[lang].replace(" ", "") + "語한",
        )
        return " ".join([generate_text(SYLLABLES[lang], 30, seed), *rare_words])

    rows = [(lang, make_text(lang, seed)) for lang in SYLLABLES for seed in range(150)]
    rows += [(None, prose(40, "foreign")), ("ka", None), ("digits", "123"), rows[0]]
    docs = make_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "number long, lang string, text string",
    )
    unsharded = train_language_models(docs)
    sharded = train_language_models(docs, max_grams=1800)
    expected, actual = (
        identify_language(docs, model).orderBy("number").toArrow()
        for model in (unsharded, sharded)
    )
    assert actual["rejected"].to_pylist().count(True) == expected[
        "rejected"
    ].to_pylist().count(True)
    assert (
        actual.drop(["score", "cross_entropy"]).to_pylist()
        == expected.drop(["score", "cross_entropy"]).to_pylist()
    )
    for column in ("score", "cross_entropy"):
        assert actual[column].to_pylist() == pytest.approx(
            expected[column].to_pylist(), abs=1e-5
        )
    assert (
        sharded.limits == pytest.approx(unsharded.limits, abs=1e-5)
        and len(sharded.shards) > 2
    )
    assert identify_language(documents(spark, []), sharded).count() == 0


def test_cross_entropy_is_independent_of_block_size(models, monkeypatch):
    texts = encode_utf8(generate_text(SYLLABLES["sh"], 500, 1), "", prose(300, 2))
    expected = models.cross_entropies(texts)[1]
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 100)
    assert np.array_equal(models.cross_entropies(texts)[1], expected)


def test_empty_models_reject_only_texts_without_letters(spark):
    empty_models = train_language_models(make_df(spark, [], "lang string, text string"))
    predictions = identify_language(
        documents(spark, [(1, "words"), (2, "1")]), empty_models
    ).select("lang_pred", "rejected")
    assert predictions.collect() == [("und", False), ("und", True)]
    assert identify_language(documents(spark, []), empty_models).count() == 0


def test_breaks_language_ties_alphabetically(spark):
    tied_docs = make_df(
        spark, [("b", "same words"), ("a", "same words")], "lang string, text string"
    )
    assert {
        row.lang_pred
        for row in identify_language(
            tied_docs, train_language_models(tied_docs)
        ).collect()
    } == {"a"}


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    ]
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.01
