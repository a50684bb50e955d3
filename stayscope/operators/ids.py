"""Dense integer ids in key order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.ranking import global_positions


def dense_ids(keys: DataFrame, key: str, id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Give each distinct non-NULL ``key`` an id 0, 1, 2, ... in ascending key order.

    The id of a key is the number of smaller keys, so it does not depend on
    the number of partitions, the row order or the sample the range bounds
    were drawn from.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = global_positions(distinct, [F.col(key).asc()], "_pos", partitions)
    return ranked.select(key, (F.col("_pos") - 1).alias(id_col))
