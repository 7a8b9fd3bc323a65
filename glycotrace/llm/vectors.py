"""Integer quantization of embeddings, so that distances and ties are reproducible across machines."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.sources.tables import table_path


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop rows with an invalid ``embedding`` and map each component ``x`` to ``floor(scale * x)``.

    A vector is invalid if it is null, or has a null, NaN or infinite component.
    """
    valid_embeddings = embeddings.filter(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_embeddings.withColumn("embedding", scaled)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack integer vectors as the rows of a matrix, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(f"a vector has {lengths.max()} components, more than {width}")
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def max_norm_bound(matrix: np.ndarray) -> float:
    """Return an upper bound on the L2 norm of the rows."""
    return float(np.linalg.norm(matrix.astype(float), axis=-1).max(initial=0)) + 1


def select_exact_dtype(max_value: float) -> type:
    """Return the fastest dtype in which integer sums and products are exact up to ``max_value``."""
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 62)):
        if max_value < 2**bits:
            return dtype
    raise OverflowError(
        "the vectors are too long for 64-bit arithmetic; choose a smaller scale"
    )
