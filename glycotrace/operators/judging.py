"""Food name matching with a pluggable matcher, such as a language model, instead of fixed rules.

Spark searches the catalog and distributes matcher calls across the executors. The matcher handles
one name at a time, and evaluates the next candidate only after rejecting the previous one.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.text import tokenize_food_name
from glycotrace.functions.units import DEFAULT_GI_CLASS, GI_BY_CLASS, gi_for_class
from glycotrace.operators.kernels import spread
from glycotrace.operators.matching import candidates, rated_foods
from glycotrace.operators.series import preceding_frame
from glycotrace.storage.scratch import materialize

# Everyday foods that are typical of each glycemic class.
TYPICAL_FOODS = {
    "High": "bagel bread candy cracker doughnut fries potato pretzel rice soda waffle".split(),
    "Med": "banana cake couscous honey mango muffin pizza polenta porridge raisin".split(),
    "Low": (
        "apple bean beef berries cheese chicken egg fish kefir lentil milk nut pasta pork salad "
        "salmon tofu tuna turkey yogurt"
    ).split(),
}


class FoodMatcher(Protocol):
    """Interface for food matching. Implementations run on executors, so they must be picklable."""

    def simplify(self, name: str) -> str:
        """Remove brands and other words that do not describe the food."""

    def rank_words(self, words: list[str]) -> Sequence[str]:
        """Rank words from least to most informative. Omitted words are dropped first."""

    def compare(self, name: str, candidate: str) -> str:
        """Return whether a catalog candidate matches the name: 'yes', 'no' or 'maybe'."""

    def confirm(self, name: str, candidate: str) -> bool:
        """Apply a stricter check to a pair for which ``compare`` returned 'maybe'."""

    def classify(self, name: str) -> str | None:
        """Classify an unmatched name as 'High', 'Med' or 'Low', or return None if unknown."""


class WordOverlapMatcher:
    """A matcher that compares names by word overlap and requires no model."""

    def simplify(self, name: str) -> str:
        without_brands = re.sub(r"\([^)]*\)|\b\w+(?:®|™|'s\b)|,.*|\bw/.*", " ", name)
        return " ".join(_words(without_brands)) or name

    def rank_words(self, words: list[str]) -> Sequence[str]:
        # English food names put modifiers before the head noun, so the words are already in order.
        return words

    def compare(self, name: str, candidate: str) -> str:
        name_words = set(_words(self.simplify(name)))
        shared_words = name_words.intersection(_words(candidate))
        return (
            "yes"
            if 2 * len(shared_words) > len(name_words)
            else "maybe" if shared_words else "no"
        )

    def confirm(self, name: str, candidate: str) -> bool:
        # A catalog entry names the food before its first comma, parenthesis or quotation mark.
        return set(_words(re.split(r'[,("]', candidate)[0])) <= set(_words(name))

    def classify(self, name: str) -> str | None:
        for word in reversed(_words(name)):
            for gi_class, foods in TYPICAL_FOODS.items():
                if word in foods or word.removesuffix("s") in foods:
                    return gi_class
        return None


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


@dataclass(frozen=True)
class LanguageModelMatcher:
    """A matcher backed by ``complete``, any callable that maps a prompt to a response.

    Multiple-choice prompts are tried up to ``attempts`` times until the response is a valid choice.
    """

    complete: Callable[[str], str]
    attempts: int = 3

    def simplify(self, name: str) -> str:
        return self.complete(
            f"Give only the generic food name, without any brand, for: {name}"
        )

    def rank_words(self, words: list[str]) -> Sequence[str]:
        prompt = "Reorder these words from least to most important for identifying the food: "
        return (
            self.complete(prompt + " ".join(words)).lower().replace(", ", " ").split()
        )

    def compare(self, name: str, candidate: str) -> str:
        prompt = f"Can the glycemic index of <{candidate}> be used for <{name}>?"
        return self._choose(prompt, ["yes", "no", "maybe"]) or "no"

    def confirm(self, name: str, candidate: str) -> bool:
        prompt = f"Do <{candidate}> and <{name}> have about the same glycemic index?"
        return self._choose(prompt, ["yes", "no"]) == "yes"

    def classify(self, name: str) -> str | None:
        return self._choose(
            f"What is the glycemic index class of <{name}>?", list(GI_BY_CLASS)
        )

    def _choose(self, prompt: str, choices: list[str]) -> str | None:
        allowed = {choice.lower(): choice for choice in choices}
        for _ in range(self.attempts):
            answer = _words(
                self.complete(f"{prompt} Answer with one of: {', '.join(choices)}.")
            )
            if answer and answer[0] in allowed:
                return allowed[answer[0]]
        return None


def match_or_classify_names(
    names: DataFrame, catalog: DataFrame, matcher: FoodMatcher
) -> DataFrame:
    """Resolve each name to a catalog food or a GI class, and add the corresponding ``gi``.

    ``status`` is 'matched', 'confirmed' (accepted by ``confirm`` after a 'maybe'), 'classed', or
    'default' if the matcher returned neither a match nor a valid class.
    """

    @F.pandas_udf("string")
    def simplify_names(batch: pd.Series) -> pd.Series:
        return batch.map(lambda name: matcher.simplify(name) or name)

    @F.pandas_udf("array<string>")
    def rank_tokens(batch: pd.Series) -> pd.Series:
        return batch.map(lambda tokens: _get_token_drop_order(matcher, list(tokens)))

    @F.pandas_udf("status string, catalog_row bigint, gi_class string")
    def resolve_matches(batch: pd.Series, candidate_lists: pd.Series) -> pd.DataFrame:
        decisions = [
            _resolve_match(matcher, name, foods)
            for name, foods in zip(batch, candidate_lists)
        ]
        return pd.DataFrame(
            decisions, columns=["status", "catalog_row", "gi_class"], dtype=object
        )

    # Matcher calls are slow and may be nondeterministic, so repartition across all cores and
    # materialize the results to avoid recomputation.
    tokenized = materialize(
        spread(names.select("searched_food"), "searched_food")
        .withColumn(
            "tokens",
            tokenize_food_name(simplify_names.asNondeterministic()("searched_food")),
        )
        .withColumn("tokens", rank_tokens.asNondeterministic()("tokens"))
    )
    candidate_foods = _find_candidates(
        candidates(tokenized, catalog, lambda token, position, _: position), catalog
    )
    decisions = materialize(
        spread(
            tokenized.join(candidate_foods, "searched_food", "left"), "searched_food"
        )
        .selectExpr("searched_food", "coalesce(foods, array()) AS foods")
        .withColumn(
            "decision", resolve_matches.asNondeterministic()("searched_food", "foods")
        )
        .select("searched_food", "decision.*")
    )
    return (
        decisions.join(rated_foods(catalog), "catalog_row", "left")
        .withColumn("gi", F.coalesce("gi", gi_for_class("gi_class")))
        .select("searched_food", "status", "catalog_row", "food_name", "gi_class", "gi")
    )


def _find_candidates(token_matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect the distinct candidate foods for each name.

    After each token drop, the candidate is the first catalog food containing the remaining tokens.
    """
    preceding_window = preceding_frame(
        Window.partitionBy("searched_food").orderBy("n_dropped")
    )
    return (
        token_matches.withColumn("offered", F.min("catalog_row").over(preceding_window))
        .where("offered IS NULL OR catalog_row < offered")
        .join(catalog, "catalog_row")
        .groupBy("searched_food")
        .agg(
            F.expr(
                "sort_array(collect_list((n_dropped, catalog_row, food_name))) AS foods"
            )
        )
    )


def _get_token_drop_order(matcher: FoodMatcher, tokens: list[str]) -> list[str]:
    if len(tokens) < 2:
        return tokens
    rank_by_word = {
        word: rank for rank, word in enumerate(matcher.rank_words(list(tokens)))
    }
    return sorted(tokens, key=lambda token: rank_by_word.get(token, -1))


def _resolve_match(
    matcher: FoodMatcher, name: str, candidate_foods: Sequence[dict]
) -> tuple[str, int | None, str | None]:
    for candidate in candidate_foods:
        answer = matcher.compare(name, candidate["food_name"])
        if answer == "yes":
            return "matched", candidate["catalog_row"], None
        if answer == "maybe":
            if matcher.confirm(name, candidate["food_name"]):
                return "confirmed", candidate["catalog_row"], None
            break
    gi_class = matcher.classify(name)
    if gi_class in GI_BY_CLASS:
        return "classed", None, gi_class
    return "default", None, DEFAULT_GI_CLASS
