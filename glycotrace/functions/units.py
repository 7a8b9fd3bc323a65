"""Device constants and unit conversions."""

import operator
from datetime import timedelta
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from glycotrace.functions.values import ColumnOrName, as_column

# The accelerometer samples at 32 Hz and reports 2 g as a count of 127.
ACC_RATE_HZ = 32
ACC_FULL_SCALE_G = 2
ACC_FULL_SCALE_COUNT = 127
GRAVITY = 9.81

# The glucose monitor's sampling interval, and the inclusive high-glucose threshold in mg/dL.
READING_INTERVAL = timedelta(minutes=5)
HIGH_GLUCOSE = 180.0

# The representative glycemic index for each class, and the default class for unrated foods.
GI_BY_CLASS = {"High": 85.0, "Med": 62.0, "Low": 28.0}
DEFAULT_GI_CLASS = "High"


def acceleration(count: ColumnOrName | np.ndarray) -> Column | np.ndarray:
    """Convert a column or array of raw accelerometer counts to m/s^2."""
    counts = count if isinstance(count, np.ndarray) else as_column(count)
    return counts * (ACC_FULL_SCALE_G * GRAVITY) / ACC_FULL_SCALE_COUNT


def magnitude(*components: ColumnOrName) -> Column:
    """Compute the Euclidean norm of a vector."""
    return F.sqrt(reduce(operator.add, (x * x for x in map(as_column, components))))


def glycemic_load(carbohydrate: ColumnOrName, gi: ColumnOrName) -> Column:
    """Compute glycemic load from grams of carbohydrate and the glycemic index (a percentage)."""
    return as_column(carbohydrate) * as_column(gi) * 0.01


def gi_for_class(gi_class: ColumnOrName) -> Column:
    """Look up a class's glycemic index; return null unless the class is High, Med or Low."""
    gi_map = F.create_map(
        *(F.lit(item) for entry in GI_BY_CLASS.items() for item in entry)
    )
    return F.try_element_at(gi_map, gi_class)
