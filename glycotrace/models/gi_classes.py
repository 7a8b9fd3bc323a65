"""Naive Bayes classifier that predicts a food's glycemic class from the words in its name.

The model consists only of counts, so subtracting a name's own label is equivalent to training
without it. Every labelled name therefore gets a leave-one-out prediction in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.units import GI_BY_CLASS, gi_for_class
from glycotrace.operators.lookups import lookup_join
from glycotrace.storage.scratch import materialize

# Pseudo-count, in names, that smooths each word's counts toward the class priors. This keeps rare
# words such as brands from outweighing the words that describe the food.
SMOOTHING = 10.0


def predict_gi_classes(names: DataFrame, gi_labels: DataFrame) -> DataFrame:
    """Return ``predicted_class`` and its GI for ``names`` and every name with a valid ``gi_class``.

    Ties are resolved conservatively by choosing the class with the highest GI.
    """
    classes = list(GI_BY_CLASS)
    valid_labels = gi_labels.filter(F.col("gi_class").isin(classes)).selectExpr(
        "searched_food", "gi_class AS label_class"
    )
    class_counts = dict(valid_labels.groupBy("label_class").count().collect())
    words = F.regexp_extract_all(F.lower("searched_food"), F.lit(r"[\p{L}\p{M}]+"), 0)
    food_words = materialize(
        valid_labels.join(
            names.select("searched_food"), "searched_food", "full"
        ).withColumn("word", F.explode_outer(F.array_distinct(words)))
    )
    word_counts = food_words.groupBy("word").agg(
        F.expr("count(label_class) AS seen"),
        *(
            F.expr(f"count_if(label_class = '{gi_class}') AS seen_{gi_class}")
            for gi_class in classes
        ),
    )

    def build_score_sql(gi_class: str) -> str:
        is_own_class = f"int(label_class <=> '{gi_class}')"
        is_labelled = "int(label_class IS NOT NULL)"
        smoothed_total = (
            f"({sum(class_counts.values())} - {is_labelled} + {len(classes)})"
        )
        prior = f"(({class_counts.get(gi_class, 0)} - {is_own_class} + 1) / {smoothed_total})"
        scaled_count = f"(seen_{gi_class} - {is_own_class}) / {prior}"
        lift = f"({scaled_count} + {SMOOTHING}) / (seen - {is_labelled} + {SMOOTHING})"
        # Sum as decimals so the result does not depend on aggregation order.
        return f"ln({prior}) + coalesce(sum(cast(ln({lift}) AS decimal(8, 6))), 0)"

    score_structs = (
        f"({build_score_sql(c)} AS score, {GI_BY_CLASS[c]} AS gi, '{c}' AS name)"
        for c in classes
    )
    return (
        lookup_join(food_words, materialize(word_counts), ["word"])
        .groupBy("searched_food", "label_class")
        .agg(F.expr(f"greatest({', '.join(score_structs)}).name AS predicted_class"))
        .withColumn("predicted_gi", gi_for_class("predicted_class"))
    )
