"""End-to-end job that enriches diary items with glycemic index and load based on food names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.units import GI_BY_CLASS
from glycotrace.models.gi_classes import predict_gi_classes
from glycotrace.operators import matching
from glycotrace.operators.diary import resolve_gi
from glycotrace.operators.selection import split_into_batches, union_all
from glycotrace.operators.series import number_rows, sort_into_blocks
from glycotrace.plans.catalog import catalog_refresh
from glycotrace.plans.cleaning import clean_food_log
from glycotrace.plans.study import RATINGS, Study, tidy
from glycotrace.storage.scratch import materialize


@tidy
def diary_gi_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    names_per_batch: int = 5_000_000,
) -> DataFrame:
    """Refresh the catalog, match or classify new food names, and assign each diary item a GI.

    ``gi_source`` records where the GI came from: an existing catalog match ('match'), a new one
    ('new_match'), an existing GI class estimate ('guess'), a predicted class ('new_guess'), or
    the fallback used only for empty names ('default').

    Writes ``extended_matches``, ``extended_guesses``, ``diary_ratings`` and the cleaned diary.
    Until their inputs change, all jobs with the same ``output_dir`` use these ratings instead of
    ``diary_gi``. Matches are checkpointed after each batch so an interrupted run can resume.
    """
    study = Study(spark, data_dir, output_dir)
    ratings = study.ensure(RATINGS, lambda: _rate_items(study, names_per_batch))
    items = clean_food_log(spark, data_dir, study.output_dir)
    is_catalog_match = "endswith(gi_source, 'match')"
    return items.join(
        ratings.drop("time_begin", "gi"), ["subject_id", "row_no"]
    ).selectExpr(
        *(
            "subject_id",
            "row_no",
            "time_begin",
            "searched_food",
            "total_carb",
            "gi_source",
        ),
        f"if({is_catalog_match}, gi_food, NULL) AS food_name",
        f"if({is_catalog_match}, NULL, gi_food) AS gi_class",
        "gi",
        "gl",
    )


def _rate_items(study: Study, names_per_batch: int) -> DataFrame:
    existing_matches = study.raw("food_matches")
    existing_guesses = study.raw("food_guesses").filter(
        F.col("gi_class").isin(*GI_BY_CLASS)
    )
    names = matching.distinct_names(study.raw("food_log"))
    pending = materialize(names.join(existing_matches, "searched_food", "left_anti"))

    new_matches, predictions = study.together(
        lambda: _match_names(study, pending, names_per_batch),
        lambda: materialize(
            predict_gi_classes(pending, existing_guesses).filter("label_class IS NULL")
        ),
    )
    unmatched = predictions.join(new_matches, "searched_food", "left_anti")
    new_guesses = unmatched.selectExpr("searched_food", "predicted_class AS gi_class")

    def union_and_publish(
        name: str, source: str, existing: DataFrame, new: DataFrame
    ) -> DataFrame:
        dfs_by_source = {source: existing, f"new_{source}": new}
        tagged_dfs = (
            df.withColumn("gi_source", F.lit(tag)) for tag, df in dfs_by_source.items()
        )
        return study.publish(name, union_all(tagged_dfs))

    matches, guesses = study.together(
        lambda: union_and_publish(
            "extended_matches", "match", existing_matches, new_matches
        ),
        lambda: union_and_publish(
            "extended_guesses", "guess", existing_guesses, new_guesses
        ),
    )
    items = study.raw("food_log").select(
        "subject_id", "row_no", "time_begin", "searched_food"
    )
    return resolve_gi(items, matches, guesses).drop("searched_food")


def _match_names(study: Study, names: DataFrame, names_per_batch: int) -> DataFrame:
    """Match food names against the catalog in checkpointed batches.

    Checkpoints are keyed by the input fingerprint, so only a run on the same data reuses them.
    """
    checkpoint_dir = (
        f"{study.output_dir}/matching/{study.fingerprint(RATINGS, names_per_batch)}"
    )
    matches_table = Study(study.spark, study.data_dir, checkpoint_dir).output(
        "new_matches"
    )
    foods = catalog_refresh(study.spark, study.data_dir, checkpoint_dir).select(
        "food_name", "gi"
    )
    numbered_foods = number_rows(*sort_into_blocks(foods, [], ["food_name"]))
    catalog = materialize(
        numbered_foods.selectExpr("pos AS catalog_row", "food_name", "gi")
    )
    for batch_id, batch in enumerate(
        split_into_batches(names, "searched_food", names_per_batch) or [names]
    ):
        if batch_id not in matches_table.versions():
            reviewed = matching.review_matches(
                matching.match_names(batch, catalog), catalog
            )
            matched = reviewed.filter("status = 'matched'")
            matches_table.append(
                matched.select("searched_food", "food_name", "gi"), batch_id
            )
    return matches_table.read()
