"""Previous and next row of the same key, without one task per key.

A plain ``lag``/``lead`` window partitioned by instrument puts every second of the
busiest instrument into one task. Here the rows of a key are cut into time
segments (an hour by default) and windowed in two passes, one chain with no join:

1. per key and segment: ``lag``/``lead`` are right for every row except the first
   and last row of each segment;
2. per key, over only those boundary rows (at most two per segment), ordered by
   time: the row before a segment's first row is the last row of the previous
   non-empty segment, and the row after its last row is the first row of the next
   one. Interior rows sit in their own segment's partition in this pass.

So no task holds more than one segment of one key, or the boundary rows of one key
(two per segment, bounded by the time span, not by the row count). The result
equals the unsegmented window: a neighbour may lie any distance away, across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions import epoch_second

DEFAULT_SEGMENT_SECONDS = 3600


def adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    prev_names: Sequence[str],
    next_names: Sequence[str],
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Add the ``values`` of the previous and next row of each key, ordered by ``order``.

    ``order`` must be a non-null timestamp unique within a key. The first row of a
    key gets nulls for its previous values, the last row for its next values. A
    neighbour whose own values are null still counts as the neighbour.
    """
    keys, values = list(keys), list(values)
    segment = F.floor(epoch_second(order) / F.lit(segment_seconds))
    marked = df.withColumn("_segment", segment)

    inside = Window.partitionBy(*keys, "_segment").orderBy(order)
    first = F.lag(order).over(inside).isNull()
    last = F.lead(order).over(inside).isNull()
    pass_one = marked.select(
        *marked.columns,
        first.alias("_first"),
        last.alias("_last"),
        *(F.lag(v).over(inside).alias(f"_prev_{i}") for i, v in enumerate(values)),
        *(F.lead(v).over(inside).alias(f"_next_{i}") for i, v in enumerate(values)),
    )

    boundary = F.col("_first") | F.col("_last")
    # Boundary rows of a key share one partition (segment null); interior rows stay
    # in their segment's partition and ignore this pass.
    group = F.when(boundary, F.lit(None)).otherwise(F.col("_segment"))
    across = Window.partitionBy(*keys, boundary, group).orderBy(order)
    return pass_one.select(
        *df.columns,
        *(
            F.when(F.col("_first"), F.lag(v).over(across))
            .otherwise(F.col(f"_prev_{i}"))
            .alias(name)
            for i, (v, name) in enumerate(zip(values, prev_names))
        ),
        *(
            F.when(F.col("_last"), F.lead(v).over(across))
            .otherwise(F.col(f"_next_{i}"))
            .alias(name)
            for i, (v, name) in enumerate(zip(values, next_names))
        ),
    )
