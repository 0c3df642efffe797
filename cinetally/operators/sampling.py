"""Exact-size sampling. Each task keeps only its top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, lit, md5, rand

from cinetally.operators.ranking import top_n_rows


def random_sample(df: DataFrame, size: int, row_count: int | None = None) -> DataFrame:
    """Sample `size` rows uniformly without replacement, numbered in `sample_no`.

    A known `row_count` saves work by dropping rows whose random key is 100 times the expected
    cutoff or more.
    """
    candidates = df.withColumn("_draw", rand())
    if row_count:
        candidates = candidates.filter(col("_draw") < 100 * size / row_count)
    return top_n_rows(candidates, ["_draw"], size, "sample_no").drop("_draw")


def seeded_sample(
    df: DataFrame, id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows determined only by the seed and the data, numbered in `sample_no`.

    A seeded random number would change with the partitioning. Rows are ordered instead by the MD5
    of the seed and their non-null `id_cols` joined by ':', which any tool can reproduce. Ties are
    broken by the other columns and then by `id_cols`, nulls last.
    """
    digest = md5(concat_ws(":", lit(seed), *id_cols))
    other_cols = [name for name in df.columns if name not in id_cols]
    order_by = ["_draw", *(asc_nulls_last(name) for name in [*other_cols, *id_cols])]
    return top_n_rows(df.withColumn("_draw", digest), order_by, size, "sample_no").drop(
        "_draw"
    )
