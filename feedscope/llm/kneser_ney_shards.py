"""Kneser-Ney models too large for one process, estimated in Spark over all n-grams and applied in shards.

An n-gram's surprisal is the sum of a uniform baseline, a backoff penalty for each known context, and a negative
correction for each known suffix. Each term belongs to a single key, so terms can be partitioned across shards
arbitrarily, and a text's per-shard costs sum to its cost under the full model.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count_if,
    lit,
    log2,
    pmod,
    rint,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
)

from feedscope.llm.arrays import prefix_sums
from feedscope.llm.kneser_ney import (
    ORDER,
    STEPS_PER_BIT,
    SYMBOL_BITS,
    GramLookup,
    HashArray,
    estimate_discount,
)
from feedscope.llm.tasks import checkpoint_and_cleanup


class KneserNeyPart:
    """A subset of the additive terms of one language's model."""

    def __init__(self, terms: pa.Table):
        self._tables = {}
        for group in terms.group_by(["order", "is_context"]).aggregate([]).to_pylist():
            order = group["order"]
            is_context = group["is_context"]
            group_terms = terms.filter(
                (pc.field("order") == order) & (pc.field("is_context") == is_context)
            )
            self._tables[order, is_context] = HashArray(
                group_terms["key"].to_numpy().view(np.uint64),
                group_terms["bits"].to_numpy(),
            )

    def bits(self, lookup: GramLookup) -> np.ndarray:
        """Return the contribution of these terms to each n-gram's surprisal."""
        total = np.zeros(lookup.size)
        for (order, is_context), table in self._tables.items():
            hashes, indices = (lookup.contexts if is_context else lookup.grams)[
                order - 1
            ]
            total += table.get(hashes, 0)[indices]
        return total


def iter_model_shards(
    counts: DataFrame, shard_size: int
) -> Iterator[dict[str, KneserNeyPart]]:
    """Yield shards of about `shard_size` terms fitted on `(lang, gram, count)`, keeping each language contiguous."""
    terms = _compute_terms(counts)
    term_counts = sorted(terms.groupBy("lang").count().collect())
    offsets = prefix_sums(np.array([count for _, count in term_counts])).tolist()
    spans = [(*row, start) for row, start in zip(term_counts, offsets)]
    spans = counts.sparkSession.createDataFrame(
        spans, "lang string, terms long, start long"
    )
    position = col("start") + pmod(xxhash64("order", "is_context", "key"), col("terms"))
    terms = checkpoint_and_cleanup(
        terms.join(broadcast(spans), "lang").select(
            *terms.columns, position.alias("place")
        )
    )
    for start in range(0, offsets[-1], shard_size):
        shard = (
            terms.filter(col("place").between(start, start + shard_size - 1))
            .drop("place")
            .toArrow()
        )
        languages = sorted(shard["lang"].unique().to_pylist())
        yield {
            language: KneserNeyPart(shard.filter(pc.field("lang") == language))
            for language in languages
        }


def symbol_entropies(counts: DataFrame) -> dict[str, float]:
    """Return each language's unigram entropy in bits per symbol."""
    symbol_counts = counts.groupBy("lang", _gram_suffix(1)).agg(
        F.sum("count").alias("count")
    )
    language_counts = symbol_counts.groupBy("lang").agg(
        collect_list("count").alias("counts"), F.sum("count").alias("total")
    )
    probs = transform(sort_array("counts"), lambda count: count / col("total"))
    entropy = aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))
    return dict(language_counts.select("lang", entropy).collect())


def _compute_terms(counts: DataFrame) -> DataFrame:
    """Compute `(lang, order, is_context, key, bits)` terms. The alphabet size bounds the rows per shuffle join key."""
    levels, terms, lower_order = [counts], [], None
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        levels.insert(
            0,
            checkpoint_and_cleanup(
                levels[0].groupBy("lang", _gram_suffix(order).alias("gram")).count()
            ),
        )
    count = col("count")
    discount = col("discount")
    total = col("total")
    backoff_weight = discount * col("followers") / total
    backoff_prob = backoff_weight * col("lower")
    probability = (count - discount) / total + backoff_prob
    for order, ngrams in enumerate(levels, 1):
        estimate = estimate_discount(count_if(count == 1), count_if(count == 2))
        discounts = broadcast(ngrams.groupBy("lang").agg(estimate.alias("discount")))
        ngrams = ngrams.withColumn("context", shiftrightunsigned("gram", SYMBOL_BITS))
        contexts = ngrams.groupBy("lang", "context").agg(
            F.sum(count).alias("total"), F.count("*").alias("followers")
        )
        contexts = checkpoint_and_cleanup(contexts.join(discounts, "lang"))
        ngrams = ngrams.join(contexts.hint("merge"), ["lang", "context"])
        if lower_order is None:
            ngrams = ngrams.withColumn("lower", lit(2.0**-SYMBOL_BITS))
        else:
            ngrams = ngrams.withColumn("shorter", _gram_suffix(order - 1)).join(
                lower_order.hint("merge"), ["lang", "shorter"]
            )
        ngrams = checkpoint_and_cleanup(
            ngrams.select(
                "lang",
                "gram",
                backoff_prob.alias("backed_off"),
                probability.alias("probability"),
            )
        )
        lower_order = ngrams.selectExpr(
            "lang", "gram AS shorter", "probability AS lower"
        )
        terms.append(contexts.select(_term_columns(order, "context", backoff_weight)))
        terms.append(
            ngrams.select(
                _term_columns(order, "gram", col("probability") / col("backed_off"))
            )
        )
    return reduce(DataFrame.union, terms)


def _term_columns(order: int, key_column: str, factor: Column) -> list[Column]:
    """Build a term's columns, rounding `bits` to fixed point so that sums do not depend on the sharding."""
    bits = rint(-log2(factor) * STEPS_PER_BIT) / STEPS_PER_BIT
    fields = {
        "order": lit(order),
        "is_context": lit(key_column == "context"),
        "key": col(key_column),
        "bits": bits,
    }
    return [col("lang"), *(value.alias(name) for name, value in fields.items())]


def _gram_suffix(length: int) -> Column:
    return col("gram").bitwiseAND(2 ** (SYMBOL_BITS * length) - 1)
