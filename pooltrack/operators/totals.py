"""Total rows appended under a table, last in its order.

``rollup`` yields no row on empty input, so the total is an ungrouped
aggregate (always one row) unioned with a sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "__total_order"


def with_total_row(df: DataFrame, label_col: str, label: str, total_exprs: dict[str, Column],
                   order_by: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` sorted by ``order_by``, then one total row.

    ``total_exprs`` gives an aggregate expression per column; columns
    without one are filled with ``''`` (text) or NULL.
    """
    aggs = []
    for field in df.schema.fields:
        if field.name == label_col:
            aggs.append(F.lit(label).alias(field.name))
        elif field.name in total_exprs:
            aggs.append(total_exprs[field.name].cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "string":
            aggs.append(F.lit("").alias(field.name))
        else:
            aggs.append(F.lit(None).cast(field.dataType).alias(field.name))
    total = df.agg(*aggs).withColumn(ORDER_KEY, F.lit(1))
    body = df.withColumn(ORDER_KEY, F.lit(0))
    return body.unionByName(total).orderBy(F.col(ORDER_KEY), *order_by).drop(ORDER_KEY)
