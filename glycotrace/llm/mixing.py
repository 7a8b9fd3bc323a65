"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first contributes two guaranteed copies of every
document. The remaining 0.4 is a fixed-size sample: documents are ranked by random odds divided by
their inclusion odds, and those with the lowest ratios get an extra copy. Targets are measured in
words but sample sizes in documents, so the sample is stratified by document length. This also
preserves each source's length distribution.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.llm.corpus import (
    document_key,
    evaluate_once,
    text_or_empty,
    replicate_documents,
    words,
)
from glycotrace.llm.ordering import with_prefix_sums
from glycotrace.storage.scratch import materialize

Weights = Callable[[DataFrame], DataFrame]

MAX_COPIES = 3
CLASSES_PER_DOUBLING = 4
_MIN_PRIORITY = 1e-12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name."""
    cases = [
        F.when(F.col("source").eqNullSafe(k), float(v)) for k, v in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a transform that cycles weights over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [], [F.asc_nulls_last("source")], rank=F.lit(1)
        )
        index = (F.col("rank") % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(w) for w in cycle])[index]
        ).drop("rank")

    return assign_weights


def word_variety(all_words: Column) -> Column:
    """Return the type-token ratio (distinct words / total words) as a sampling priority."""
    return F.try_divide(F.size(F.array_distinct(all_words)), F.size(all_words))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    priority: Column | Callable[[Column], Column] = word_variety,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per row of ``documents``, with its number of ``copies`` in the mix.

    ``budget`` times the total word count is split across sources by ``weights``, with at most
    ``max_copies`` copies per document. Within a stratum, the probability of an extra copy is
    proportional to ``priority``, a column or a function of the word array; null, NaN and
    non-positive priorities rank last. Probabilities are capped at one and the excess is
    redistributed. The sample depends only on the rows and ``seed``; ties go to the smaller id.

    A null source is treated as a separate source. Documents with no words, including null texts,
    get no copies, and long documents are never truncated. Duplicate rows each count, but share a
    random number and so get adjacent ranks. Other columns are ignored, and empty input returns no
    rows. The result also has ``size``, ``source_size`` and the source's ``target``, all in words,
    and the target ``inclusion`` probability.
    """
    doc_stats = materialize(_measure_documents(documents, priority))
    class_stats = materialize(
        doc_stats.groupBy("source", "size_class").agg(
            F.count("*").alias("n_documents"),
            F.sum("size").alias("n_words"),
            F.sum("priority").alias("priorities"),
            F.max("priority").alias("top_priority"),
        )
    )
    # The maximum text length limits each source to about 120 size classes.
    sources = class_stats.groupBy("source").agg(
        F.sum("n_words").alias("source_size"),
        F.sort_array(
            F.collect_list(F.struct(*class_stats.columns[1:])), asc=False
        ).alias("classes"),
    )
    strata = materialize(
        _allocate_sample_sizes(
            allocate_source_targets(weights(sources), budget, max_copies)
        )
    )
    doc_stats = doc_stats.withColumn("stratum", F.struct("source", "size_class"))
    df = doc_stats.join(
        materialize(_with_sampling_levels(strata, doc_stats)), "stratum"
    )

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2.0**52
    inclusion = F.least(F.expr("level * priority"), F.lit(1.0))
    odds_ratio = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    df = df.withColumns({"inclusion": inclusion, "odds_ratio": odds_ratio}).drop(
        "stratum"
    )
    ranked = with_prefix_sums(
        df, ["source", "size_class"], ["odds_ratio", "key"], rank=F.lit(1)
    )
    copies = F.col("certain") + (F.col("rank") < F.col("sample_size")).cast("long")
    size_cols = ["size", "source_size", "target"]
    return ranked.select(
        "key.doc_id", "source", *size_cols, copies.alias("copies"), "inclusion", "key"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, preserving all columns, including ``doc_id``.

    Rows with the same id, source and text are treated as one document and their copies are summed.
    """
    return replicate_documents(documents, document_key("source"), plan)


def allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Uses water-filling: any allocation above a source's cap is redistributed to the others by
    weight until none exceeds its cap. Sources reach their cap in order of size per unit weight, so
    the final words per unit weight is the maximum remaining after capping any prefix of that order.
    """
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    available_words = F.when(weight > 0, cap).otherwise(0)
    order = [F.try_divide(cap, weight), "source"]
    cumulative = materialize(
        with_prefix_sums(sources, [], order, supplied=available_words, weighed=weight)
    )
    total_words, total_weight = cumulative.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    remaining_words = budget * (total_words or 0) - F.col("supplied")
    words_per_weight = F.try_divide(
        remaining_words, (total_weight or 0) - F.col("weighed")
    )
    (scale_factor,) = cumulative.filter(weight > 0).agg(F.max(words_per_weight)).first()
    target = F.least(cap.cast("double"), (scale_factor or 0.0) * weight)
    return cumulative.withColumn("target", target).drop("supplied", "weighed")


def _with_sampling_levels(strata: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add ``level``, the factor that scales priorities to inclusion probabilities.

    A stratum's probabilities must sum to its sample size. They reach the cap of one in descending
    priority order, so ``level`` is the maximum, over all priority thresholds, of the factor left
    for the other documents after capping those above the threshold.
    """
    capped_strata = strata.filter("sample_size * top_priority > priorities").selectExpr(
        "stratum", "n_documents - sample_size AS n_left_out"
    )
    counts = (
        doc_stats.join(capped_strata, "stratum")
        .groupBy("stratum", "n_left_out", "priority")
        .count()
    )
    value_cols = {"n_lower": F.col("count"), "lower": F.expr("count * priority")}
    cumulative = with_prefix_sums(
        materialize(counts), ["stratum"], ["priority"], **value_cols
    )
    level_expr = "(n_lower + count - n_left_out) / (lower + count * priority)"
    levels = cumulative.groupBy("stratum").agg(F.expr(f"max({level_expr}) AS level"))
    level = F.expr("coalesce(level, sample_size / priorities)")
    return strata.join(levels, "stratum", "left").withColumn("level", level)


def _measure_documents(
    documents: DataFrame, priority: Column | Callable[[Column], Column]
) -> DataFrame:
    is_column = isinstance(priority, Column)
    df = documents.select(
        document_key("source").alias("key"),
        "source",
        "text",
        (priority if is_column else F.lit(None)).alias("priority"),
    )
    raw_priority = (F.col("priority") if is_column else priority(F.col("words"))).cast(
        "double"
    )
    word_count = F.size("words").cast("long")
    return evaluate_once(df, words=words(text_or_empty("text"))).select(
        "key",
        "source",
        word_count.alias("size"),
        F.floor(CLASSES_PER_DOUBLING * F.log2(word_count + 1)).alias("size_class"),
        F.greatest(F.nanvl(raw_priority, F.lit(0.0)), F.lit(_MIN_PRIORITY)).alias(
            "priority"
        ),
    )


def _allocate_sample_sizes(targets: DataFrame) -> DataFrame:
    """Compute the guaranteed copies (``certain``) and sample size per source and size class.

    Sample sizes are rounded in descending order of document length. Each class carries its
    rounding error, in words, to the next, where the same error corresponds to more documents.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def round_sample_size(acc: Column, size_class: Column) -> Column:
        target_words = (rate - F.floor(rate)) * size_class.n_words + acc.missed
        mean_doc_size = size_class.n_words / size_class.n_documents
        rounded = F.floor(F.try_divide(target_words, mean_doc_size) + 0.5)
        sample_size = F.least(F.greatest(rounded, F.lit(0)), size_class.n_documents)
        error = target_words - sample_size * mean_doc_size
        return F.struct(
            F.array_append(acc.sizes, sample_size).alias("sizes"), error.alias("missed")
        )

    initial = F.struct(
        F.array().cast("array<bigint>").alias("sizes"), F.lit(0.0).alias("missed")
    )
    sample_sizes = F.aggregate("classes", initial, round_sample_size).sizes.alias(
        "sample_size"
    )
    strata = targets.select(
        "source",
        "source_size",
        "target",
        F.inline(F.arrays_zip("classes", sample_sizes)),
    )
    return strata.select(
        F.struct("source", "classes.size_class").alias("stratum"),
        "source_size",
        "target",
        "classes.n_documents",
        "classes.priorities",
        "classes.top_priority",
        "sample_size",
        F.when(F.col("classes.n_words") > 0, F.floor(rate))
        .otherwise(0)
        .alias("certain"),
    )
