"""Small synthetic embedding tables and reference implementations of the vector operators."""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.llm.hard_negatives import MiningConfig

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "code",
    "error",
    "row",
    "cell",
    "score",
    "slot",
    "edges",
    "is_anchor",
    "best",
)

EDGE_CASE_VECTORS = [
    (900, None, 1),
    (901, [1.0, None, 0.5], 1),
    (902, [math.nan] * 8, 0),
    (903, [0.0, -math.inf], 2),
    (904, [], 1),
    (905, [0.25, -0.5, 0.125], None),
    (906, [0.5] * 7, 0),
    (906, [0.5] * 7, 0),
    (906, [0.25] * 7, 1),
    (None, [0.25] * 7, 1),
    (None, [-0.0, -1e-9], None),
    (-4, [0.0] * 8, 2),
]


def random_vectors(
    count: int, dim: int = 8, step: float = 1 / 1024, seed: int = 0
) -> list:
    """Generate (id, vector, label) rows in three classes; a coarse ``step`` produces many ties."""
    rng = np.random.default_rng(seed)
    vectors = np.rint(rng.normal(0.1, 0.4, (count, dim)) / step) * step
    return [
        (i, vector, int(rng.integers(3))) for i, vector in enumerate(vectors.tolist())
    ]


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS * clashing})


def scale_valid_vectors(rows: Iterable[Sequence], scale: int) -> list[tuple]:
    """Return the rows with valid vectors, scaled to integers and sorted by id with nulls last."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return sorted(valid_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


def reference_triplets(
    rows: Iterable[Sequence],
    is_anchor: Callable[[int], bool],
    config: MiningConfig = MiningConfig(),
) -> list[tuple]:
    """Mine hard negatives by brute force, scoring and sorting all other rows for each anchor."""
    rows, triplets = [
        row for row in scale_valid_vectors(rows, config.scale) if row[2] is not None
    ], []
    for anchor_index, (anchor_id, anchor, label) in enumerate(rows):
        if anchor_id is None or not is_anchor(anchor_id):
            continue
        candidates = [
            (
                sum(x * y for x, y in zip(anchor, vector)),
                vec_id,
                candidate_label == label,
            )
            for vec_id, vector, candidate_label in rows[:anchor_index]
            + rows[anchor_index + 1 :]
        ]
        candidates.sort(key=lambda row: -row[0])
        for positive_score, positive_id, _ in [row for row in candidates if row[2]][
            : config.n_positives
        ]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                row for row in candidates if not row[2] and low <= 100 * row[0] <= high
            ]
            for rank, (score, vec_id, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets
