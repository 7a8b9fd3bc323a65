"""Rejecting documents that do not look like prose in their language, with built-in functions only.

After plain rules on length and repetition, two histograms of each document are compared with those
of its language by Jensen-Shannon distance: one of character classes, which exposes symbol noise,
shouting and number tables, and one of the language's commonest words, which exposes menus, keyword
lists and text in another language.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.llm.corpus import evaluate_once, let, text_or_empty, words
from glycotrace.operators.lookups import lookup_join
from glycotrace.storage.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 3

_SYMBOLS = r"#*$%&|<>"
# The classes of the character histogram; all remaining characters make up a sixth.
_SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SPACE = r"\x20\x09-\x0D"
_CAPITALS, _DIGITS = r"\p{Lu}\p{Lt}", r"\p{N}"
_PUNCTUATION = r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，"""
_N_CHAR_CLASSES = 6


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    A histogram of few observations is far from its reference by chance alone. Distances are
    therefore not taken below ``min_chars`` characters or ``min_words`` words, and above that the
    squared limit grows by ``noise_margin`` times the divergence that chance gives.

    A language's character reference is pulled towards that of all languages, which weighs as much
    as ``pooled_documents`` of its own. Junk thus cannot vouch for itself in a rare language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    noise_margin: float = 2.0
    min_chars: int = 200
    n_common_words: int = 20
    pooled_documents: float = 10.0


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """One row per row of ``documents``: its ``COUNTS``, both distances, and whether it is ``kept``.

    The references are learned per ``lang`` from all of ``trusted``, by default the documents
    themselves. ``base_failed`` marks texts that are too short or repeat themselves, which includes
    null and empty ones; a long text is measured whole. A null ``lang`` counts as the empty one. A
    distance is null, and rejects nothing, where a length guard applies or no example has a word to
    compare with. Repeated rows get equal results, other columns are ignored, and an empty table
    gives no rows.
    """
    verdicts = _evaluate_rules(documents, F.col("doc_id"), rules, trusted)
    return verdicts.withColumnRenamed("document", "doc_id")


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged and with all their columns and repeats.

    Each row is stored beside its profile until the references are known, so no text is shuffled.
    """
    return (
        _evaluate_rules(documents, F.struct("*"), rules, trusted)
        .filter("kept")
        .select("document.*")
    )


def _evaluate_rules(
    documents: DataFrame,
    carried: Column,
    rules: QualityRules,
    trusted: DataFrame | None,
) -> DataFrame:
    vocabulary = materialize(
        find_common_words(trusted or documents, rules.n_common_words)
    )
    profiles = materialize(profile_documents(documents, carried, vocabulary, rules))
    examples = (
        profile_documents(trusted, F.lit(0), vocabulary, rules) if trusted else profiles
    )
    compared = with_reference_distributions(profiles, examples, rules)

    within_limits = ~F.col("base_failed")
    for kind, least, limit in (
        ("char", rules.min_chars, rules.max_char_distance),
        ("word", rules.min_words, rules.max_word_distance),
    ):
        counts = F.col(f"{kind}_counts")
        distance = jensen_shannon_distance(
            _normalize_counts(counts), F.col(f"{kind}_reference")
        )
        compared = compared.withColumn(
            f"{kind}_distance", F.when(_sum(counts) >= least, distance)
        )
        by_chance = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * _sum(counts))
        allowed = F.sqrt(limit**2 + rules.noise_margin * by_chance)
        within_limits &= F.coalesce(F.col(f"{kind}_distance") <= allowed, F.lit(True))
    verdict = [
        "base_failed",
        within_limits.alias("kept"),
        "char_distance",
        "word_distance",
    ]
    return compared.select("document", *COUNT_COLUMNS, *verdict)


def find_common_words(documents: DataFrame, size: int) -> DataFrame:
    """Per ``lang``, the ``size`` words of letters that most documents contain, joined by commas.

    Documents with the same words count once, so that a flood of copies cannot impose its own. Ties
    go by spelling.
    """
    # Matching the space before a word is much cheaper than looking behind at every character.
    word = r"\s([\p{L}\p{M}]++)(?!\S)"
    spaced = F.concat(F.lit(" "), "text")
    contained = F.array_distinct(F.regexp_extract_all(spaced, F.lit(word), 1))
    listed = F.concat_ws(",", contained).alias("terms")
    lists = documents.select(text_or_empty("lang").alias("lang"), listed).distinct()
    terms = lists.select("lang", F.explode(F.split("terms", ",")).alias("term")).filter(
        "term != ''"
    )
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "term")
    counted = terms.groupBy("lang", "term").count()
    leading = counted.withColumn("rank", F.row_number().over(by_frequency)).filter(
        f"rank <= {size}"
    )
    listing = F.array_join(F.sort_array(F.collect_list("term")), ",")
    return leading.groupBy("lang").agg(listing.alias("common"))


def profile_documents(
    documents: DataFrame, carried: Column, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    """The counts and both histograms of each row, beside ``carried`` as its ``document``."""
    rows = documents.select(
        carried.alias("document"),
        text_or_empty("lang").alias("lang"),
        text_or_empty("text").alias("text"),
    )
    text, marked, all_words = map(F.col, ("text", "marked", "words"))
    rows = evaluate_once(
        lookup_join(rows, vocabulary, ["lang"]),
        words=let(words(text), _word_statistics),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")),
        marked=F.regexp_replace(text, f"[a-z{_SPACE}{_SMALL_LETTERS}]+", ""),
    )
    counts = {
        "n_words": all_words.n_words,
        "word_chars": all_words.n_chars,
        "n_symbols": _count_chars(marked, _SYMBOLS),
        "n_dup_lines": F.size("lines") - _count_distinct(F.col("lines")),
        "n_repeat_words": all_words.n_in_repeats,
    }
    # A number counts once, however long, or one key or telephone number would condemn a short text.
    char_counts = F.array(
        all_words.n_chars - F.length(marked),
        F.length(text) - all_words.n_chars,
        _count_chars(marked, _CAPITALS),
        F.when(
            marked.rlike(_DIGITS), F.regexp_count(text, F.lit(f"{_DIGITS}+"))
        ).otherwise(0),
        _count_chars(marked, _PUNCTUATION),
        F.length(
            F.regexp_replace(marked, f"[{_CAPITALS}{_DIGITS}{_PUNCTUATION}]+", "")
        ),
    )
    profiles = rows.select(
        "document",
        "lang",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        char_counts.alias("char_counts"),
        all_words.histogram.alias("word_counts"),
    )
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | repetitive
    )


def with_reference_distributions(
    profiles: DataFrame, examples: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add the typical shares of the character classes and common words in each profile's ``lang``.

    Examples that pass the plain rules weigh the same whatever their length, and copies count once.
    Character shares are medians, which a minority of junk cannot move; they are rounded first, so
    that the exact median keeps a bounded state. Word shares are too sparse for that and are means.
    """
    examples = examples.filter(~F.col("base_failed")).select(
        "lang", "char_counts", "word_counts"
    )
    shares = evaluate_once(
        examples.distinct(),
        chars=_normalize_counts(F.col("char_counts")),
        words=_normalize_counts(F.col("word_counts")),
    )
    medians = (F.median(F.round(F.get("chars", i), 3)) for i in range(_N_CHAR_CLASSES))
    means = (F.avg(F.get("words", i)) for i in range(rules.n_common_words + 1))
    typical = materialize(
        shares.rollup("lang").agg(
            F.count("*").alias("n_documents"),
            F.array(*medians).alias("chars"),
            F.array_compact(F.array(*means)).alias("word_reference"),
        )
    )
    everyone = typical.filter(F.isnull("lang")).first()
    pooled = F.lit(everyone and everyone.chars).cast("array<double>")

    def blend(own: Column, common: Column) -> Column:
        return F.col("n_documents") * own + rules.pooled_documents * common

    blended = F.coalesce(F.zip_with("chars", pooled, blend), pooled)
    return lookup_join(profiles, typical, ["lang"]).withColumn(
        "char_reference", _normalize_counts(blended)
    )


def jensen_shannon_distance(shares: Column, other: Column) -> Column:
    """The distance of two distributions: 0 if they are equal, 1 if they have nothing in common."""

    def against_mean(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    parts = F.zip_with(
        shares, other, lambda p, q: (against_mean(p, q) + against_mean(q, p)) / 2
    )
    return F.sqrt(F.abs(_sum(parts)))


def _count_chars(text: Column, members: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _word_statistics(all_words: Column) -> Column:
    """The histogram has an entry for all other words, and then one per word in ``common``."""

    def histogram(hits: Column) -> Column:
        def count(_: Column, i: Column) -> Column:
            return F.size(hits) - F.size(F.array_remove(hits, i + 1))

        each = F.transform(F.split("common", ","), count)
        return F.array_prepend(each, F.size(all_words) - F.size(hits))

    # Each word is looked up once, so that the counting compares numbers and not texts.
    numbers = F.transform(all_words, lambda word: F.find_in_set(word, "common"))
    return F.struct(
        F.size(all_words).alias("n_words"),
        F.length(F.concat_ws("", all_words)).alias("n_chars"),
        _count_repeated_words(all_words).alias("n_in_repeats"),
        let(F.array_remove(numbers, 0), histogram).alias("histogram"),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Sorting makes equal windows neighbours. Plain numbers sort many times faster than pairs, so what
    is sorted are hashes whose low bits hold the start. Only if two different windows turn out to
    share a hash are the finds sorted again, by their text.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(all_words, start + step) for step in range(REPEAT_WINDOW)]

    def hashed(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start)

    def hash_of(number: Column) -> Column:
        return F.shiftright(number, 32)

    def start_of(number: Column) -> Column:
        return number.bitwiseAND(0xFFFFFFFF).cast("int")

    def text_of(number: Column) -> Column:
        return F.concat_ws(" ", *window(start_of(number)))

    def verified(suspects: Column) -> Column:
        n_texts, n_hashes = (
            _count_distinct(F.transform(suspects, of)) for of in (text_of, hash_of)
        )
        spelt = F.transform(
            suspects, lambda n: F.struct(text_of(n).alias("text"), n.alias("n"))
        )
        by_text = _find_duplicates(spelt, lambda found: found.text).n
        return F.when(n_texts == n_hashes, suspects).otherwise(by_text)

    def places(number: Column) -> Column:
        return F.array(*(start_of(number) + step for step in range(REPEAT_WINDOW)))

    # Windows that run over the end have fewer words than any other, so they are never repeats.
    suspects = F.array_distinct(
        _find_duplicates(F.transform(all_words, hashed), hash_of)
    )
    return _count_distinct(F.flatten(F.transform(let(suspects, verified), places)))


def _find_duplicates(items: Column, content: Callable[[Column], Column]) -> Column:
    """The items whose content, by which they sort first, another item has too; some come twice."""

    def if_twins(item: Column, following: Column) -> Column:
        return F.when(content(item) == content(following), F.array(item, following))

    def neighbours(ordered: Column) -> Column:
        return F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), if_twins)

    return F.flatten(F.array_compact(let(F.sort_array(items), neighbours)))


def _count_distinct(items: Column) -> Column:
    return F.size(F.array_distinct(items))
