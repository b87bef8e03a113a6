"""Language identification by the lowest cross-entropy among Kneser-Ney character models, with rejection.

Spark counts the n-grams of all labelled texts. A held-out sample is also scored by models trained without it, and
its cross-entropies calibrate two things: the threshold above which a text is rejected as an unknown language, and
the softmax sharpness (inverse temperature) that converts cross-entropy margins into probabilities.

No n-grams are pruned. Models too large for a single broadcast are applied in shards (see `kneser_ney_shards`).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from feedscope.llm.arrays import RaggedArray, iter_text_blocks
from feedscope.llm.kneser_ney import (
    STEPS_PER_BIT,
    SYMBOL_BITS,
    GramLookup,
    KneserNey,
    extract_char_ngrams,
    build_symbol_table,
)
from feedscope.llm.kneser_ney_shards import (
    KneserNeyPart,
    iter_model_shards,
    symbol_entropies,
)
from feedscope.llm.tasks import (
    Columns,
    Shared,
    pack_row,
    column,
    compute_columns,
    map_batches,
    unpack_row_except,
    checkpoint_and_cleanup,
    sanitize_utf8,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Cross-entropy is noisy for short texts, so it may exceed the threshold by this many bits divided by sqrt(length).
_NOISE_BITS = 8.0
_SHARPNESS_GRID = np.geomspace(0.05, 5, 21)
_MAX_HOLDOUT_FRACTION = 0.2

_ScoreFn = Callable[["LanguageModels", np.ndarray, np.ndarray], Columns]


class Shard(NamedTuple):
    """Broadcast partial models, with the index of each one's language in `numbers`."""

    numbers: list[int]
    parts: Shared[list[KneserNeyPart]]


@dataclass(frozen=True)
class LanguageModels:
    """Holds either full `models`, one per language, or their `shards`, which can only be applied in Spark tasks."""

    languages: list[str]
    models: list[KneserNey]
    symbols: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0
    shards: tuple[Shard, ...] = ()

    def cross_entropies(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symbol count and its cross-entropy in bits per symbol under each model."""
        if self.shards:
            raise ValueError(
                "these models are too large for one process; apply them with identify_language"
            )
        lengths, surprisal = _compute_surprisal(texts, self.models, self.symbols)
        return lengths, _bits_per_symbol(lengths, surprisal)

    def judge(self, lengths: np.ndarray, entropies: np.ndarray) -> Columns:
        scorable = (lengths > 0) & bool(self.languages)
        predictions = np.full(len(lengths), UNDETERMINED, object)
        scores = np.zeros(len(lengths))
        rejected = lengths == 0
        if scorable.any():
            best_idx = entropies[scorable].argmin(axis=1)
            sqrt_lengths = np.sqrt(lengths[scorable])
            thresholds = self.limits[best_idx] + _NOISE_BITS / sqrt_lengths
            # Treat "unknown language" as an extra class whose cross-entropy is the rejection threshold.
            probs = _language_probabilities(
                np.column_stack([entropies[scorable], thresholds]),
                self.sharpness * sqrt_lengths,
            )
            predictions[scorable], scores[scorable] = np.array(self.languages, object)[
                best_idx
            ], probs[:, :-1].max(axis=1)
            rejected[scorable] = entropies[scorable].min(axis=1) > thresholds
        min_entropies = pa.array(entropies.min(axis=1, initial=np.inf), mask=~scorable)
        return {
            "lang_pred": predictions,
            "score": scores,
            "cross_entropy": min_entropies,
            "rejected": rejected,
        }


def train_language_models(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_grams: int = 2_000_000,
    calibration_rows: int = 5000,
    false_rejections: float = 0.001,
) -> LanguageModels:
    """Train one model per language on all rows that have a language label and a text containing letters.

    No n-grams are pruned. Models with up to `max_grams` n-grams in total are broadcast together. Larger ones are split
    into shards of about that size, each requiring a pass over the texts; cross-entropies are the same up to rounding.

    Calibration uses at most `calibration_rows` distinct texts, sampled by hash. Each language's threshold targets a
    false rejection rate of `false_rejections`, but never rejects a text on which its model achieves at least half its
    median gain over the unigram baseline. Duplicate rows count each time. Input with no usable rows gives no models.
    """
    spark = labelled.sparkSession
    symbols = build_symbol_table()
    texts = labelled.select(
        column(language_column).cast("string").alias("lang"),
        sanitize_utf8(text_column).alias("text"),
    )
    texts = texts.filter("lang IS NOT NULL")
    n_rows, n_languages = texts.agg(count("*"), count_distinct("lang")).first()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has {n_languages:,} different values, too many to be languages"
        )
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    texts = texts.withColumn(
        "held_out",
        sample_key < min(_MAX_HOLDOUT_FRACTION, calibration_rows / max(n_rows, 1)),
    )
    counts = checkpoint_and_cleanup(
        _count_ngrams(texts, Shared(spark, np.asarray, symbols))
    )
    models = _fit_models(counts, "count", symbols, max_grams)
    if not models.languages:
        return models

    def as_columns(
        _: LanguageModels, lengths: np.ndarray, entropies: np.ndarray
    ) -> Columns:
        return {"size": lengths, "entropies": list(entropies)}

    calibration_models = _fit_models(counts, "count_not_held_out", symbols, max_grams)
    held_out = texts.filter("held_out").select(sample_key.alias("draw"), "lang", "text")
    scored = _score_documents(
        held_out,
        calibration_models,
        "text",
        as_columns,
        "size long, entropies array<double>",
    )
    scored = scored.drop("text").filter("size > 0").distinct()
    scored = (
        scored.filter(col("lang").isin(models.languages))
        .orderBy("draw", "lang")
        .limit(calibration_rows)
    )
    return _calibrate_models(models, scored.toArrow(), false_rejections)


def identify_language(
    docs: DataFrame, models: LanguageModels, *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, its `cross_entropy` in bits, and `rejected`.

    The full text is the only input. Rejected texts keep their prediction, and ties go to the language that sorts
    first. Null texts and texts without letters are labelled "und" with score 0 and rejected. If there are no models,
    every text is "und", and those with letters are not rejected. Existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return _score_documents(docs, models, text_column, LanguageModels.judge, schema)


def _score_documents(
    docs: DataFrame,
    models: LanguageModels,
    text_column: str,
    score_fn: _ScoreFn,
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, computed by `score_fn` from the models, text lengths and cross-entropies."""
    if models.shards:
        return _score_documents_sharded(docs, models, text_column, score_fn, schema)
    broadcast_models = Shared(docs.sparkSession, replace, models)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return score_fn(
            broadcast_models.get(),
            *broadcast_models.get().cross_entropies(
                RaggedArray.of_binary(batch["text"])
            ),
        )

    return with_computed_columns(
        docs, score_batch, schema, text=sanitize_utf8(text_column)
    )


def _score_documents_sharded(
    docs: DataFrame,
    models: LanguageModels,
    text_column: str,
    score_fn: _ScoreFn,
    schema: str,
) -> DataFrame:
    """Score with one shard at a time per task. Rows are checkpointed first to keep row ids stable across passes."""
    broadcast_models = Shared(docs.sparkSession, replace, replace(models, shards=()))
    n_languages = len(models.languages)
    indexed_docs = checkpoint_and_cleanup(
        docs.select(monotonically_increasing_id().alias("number"), pack_row(docs))
    )
    texts = indexed_docs.select("number", col("row")[text_column].alias("text"))

    def compute_shard_costs(shard: Shard) -> DataFrame:
        def score_batch(batch: pa.RecordBatch) -> Columns:
            lengths, surprisal = _compute_surprisal(
                RaggedArray.of_binary(batch["text"]),
                shard.parts.get(),
                broadcast_models.get().symbols,
            )
            return {
                "size": lengths,
                "steps": RaggedArray.of_matrix(surprisal).to_lists(),
            }

        costs = texts.select(
            "number",
            compute_columns(
                score_batch, "size long, steps array<long>", text=sanitize_utf8("text")
            ),
        )
        return costs.select(
            "number", "size", arrays_zip(lit(shard.numbers), "steps").alias("costs")
        )

    def merge_and_score(batch: pa.RecordBatch) -> Columns:
        lengths = batch["size"].to_numpy()
        surprisal = np.repeat(
            lengths[:, None] * SYMBOL_BITS * STEPS_PER_BIT, n_languages, axis=1
        )
        language_idx, costs = (
            field.to_numpy() for field in batch["costs"].flatten().flatten()
        )
        row_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["costs"]).to_numpy()
        )
        np.add.at(surprisal, (row_idx, language_idx), costs)
        return score_fn(
            broadcast_models.get(), lengths, _bits_per_symbol(lengths, surprisal)
        )

    shard_costs = reduce(DataFrame.union, map(compute_shard_costs, models.shards))
    doc_costs = shard_costs.groupBy("number").agg(
        F.max("size").alias("size"), collect_list("costs").alias("costs")
    )
    scored = doc_costs.select(
        "number",
        compute_columns(
            merge_and_score, schema, size=col("size"), costs=flatten("costs")
        ),
    )
    score_columns = scored.columns[1:]
    return indexed_docs.join(scored, "number").select(
        *unpack_row_except(docs, *score_columns), *score_columns
    )


def _compute_surprisal(
    texts: RaggedArray,
    models: list[KneserNey] | list[KneserNeyPart],
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count and its total surprisal under each model, in units of 1 / STEPS_PER_BIT bits."""
    lengths = np.zeros(len(texts), np.int64)
    surprisal = np.zeros((len(texts), len(models)), np.int64)
    for block in iter_text_blocks(texts):
        ngrams = extract_char_ngrams(block, symbols)
        encoded = pa.array(ngrams.values).dictionary_encode()
        lookup = GramLookup(encoded.dictionary.to_numpy())
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        nonempty_rows = np.flatnonzero(ngrams.lengths)
        lengths += ngrams.lengths
        for model_idx, model in enumerate(models):
            # Use fixed-point integers so that the total does not depend on how a text is split into blocks.
            costs = np.round(model.bits(lookup) * STEPS_PER_BIT).astype(np.int64)
            surprisal[nonempty_rows, model_idx] += np.add.reduceat(
                costs[ngram_idx], ngrams.offsets[nonempty_rows]
            )
    return lengths, surprisal


def _bits_per_symbol(lengths: np.ndarray, surprisal: np.ndarray) -> np.ndarray:
    return surprisal / (np.maximum(lengths, 1)[:, None] * STEPS_PER_BIT)


def _count_ngrams(texts: DataFrame, symbols: Shared[np.ndarray]) -> DataFrame:
    def count_batch_ngrams(batch: pa.RecordBatch) -> Columns:
        groups = (
            pa.table(batch)
            .select(["lang", "held_out"])
            .append_column("row", [np.arange(len(batch))])
        )
        groups = groups.group_by(["lang", "held_out"], use_threads=False).aggregate(
            [("row", "list")]
        )
        block_counts = [
            (
                group_id,
                pc.value_counts(
                    extract_char_ngrams(block, symbols.get()).values.view(np.int64)
                ),
            )
            for group_id, row_idx in enumerate(groups["row_list"])
            for block in iter_text_blocks(
                RaggedArray.of_binary(batch["text"].take(row_idx.values))
            )
        ]
        group_ids = np.concatenate(
            [np.full(len(counts), group_id) for group_id, counts in block_counts]
        )
        ngrams, counts = pa.concat_arrays(
            [counts for _, counts in block_counts]
        ).flatten()
        labels = {
            name: groups[name].combine_chunks().take(group_ids)
            for name in ("lang", "held_out")
        }
        return {**labels, "gram": ngrams, "count": counts}

    counts = map_batches(
        texts,
        count_batch_ngrams,
        "lang string, held_out boolean, gram long, count long",
    )
    train_count = F.sum(when(col("held_out"), 0).otherwise(col("count")))
    return counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), train_count.alias("count_not_held_out")
    )


def _fit_models(
    counts: DataFrame, count_column: str, symbols: np.ndarray, max_grams: int
) -> LanguageModels:
    counts = counts.select("lang", "gram", col(count_column).alias("count")).filter(
        "count > 0"
    )
    if counts.count() <= max_grams:
        return _fit_models_unsharded(counts.toArrow(), symbols)
    languages, thresholds = map(list, zip(*sorted(symbol_entropies(counts).items())))
    shards = tuple(
        Shard(
            [languages.index(language) for language in parts],
            Shared(counts.sparkSession, list, list(parts.values())),
        )
        for parts in iter_model_shards(counts, max_grams)
    )
    return LanguageModels(languages, [], symbols, np.array(thresholds), shards=shards)


def _fit_models_unsharded(counts: pa.Table, symbols: np.ndarray) -> LanguageModels:
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        language_counts = counts.filter(pc.field("lang") == language).sort_by("gram")
        models.append(
            KneserNey(
                language_counts["gram"].to_numpy().view(np.uint64),
                language_counts["count"].to_numpy(),
            )
        )
    return LanguageModels(
        languages, models, symbols, np.array([model.symbol_entropy for model in models])
    )


def _calibrate_models(
    models: LanguageModels, held_out: pa.Table, false_rejections: float
) -> LanguageModels:
    """Fit the sharpness and rejection thresholds on held-out data. The initial thresholds are unigram entropies."""
    if not len(held_out):
        return models
    labels = pc.index_in(held_out["lang"], pa.array(models.languages)).to_numpy()
    entropies = np.stack(held_out["entropies"].to_numpy())
    sqrt_lengths = np.sqrt(held_out["size"].to_numpy())
    row_idx = np.arange(len(labels))
    thresholds = models.limits.copy()
    # A text that another model predicts better is probably mislabelled and must not raise the threshold.
    is_correct = entropies.argmin(axis=1) == labels
    for language_idx in np.unique(labels[is_correct]):
        language_mask = is_correct & (labels == language_idx)
        midpoint = (
            np.median(entropies[language_mask, language_idx])
            + models.limits[language_idx]
        ) / 2
        required_thresholds = (
            entropies[language_mask, language_idx]
            - _NOISE_BITS / sqrt_lengths[language_mask]
        )
        thresholds[language_idx] = max(
            midpoint, np.quantile(required_thresholds, 1 - false_rejections)
        )

    # As in Platt scaling, smooth the targets to allow for errors too rare to appear in a sample of this size.
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(entropies.shape, smoothing / entropies.shape[1])
    targets[row_idx, labels] += 1 - smoothing
    log_likelihoods = [
        (
            targets
            * np.log(
                _language_probabilities(entropies, sharpness * sqrt_lengths)
                + smoothing**2
            )
        ).sum()
        for sharpness in _SHARPNESS_GRID
    ]
    return replace(
        models,
        limits=thresholds,
        sharpness=float(_SHARPNESS_GRID[np.argmax(log_likelihoods)]),
    )


def _language_probabilities(entropies: np.ndarray, sharpness: np.ndarray) -> np.ndarray:
    odds = np.exp2(
        sharpness[:, None] * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return odds / odds.sum(axis=1, keepdims=True)
