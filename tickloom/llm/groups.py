"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod


def with_group_totals(
    df: DataFrame, key: str, member_col: str, agg_exprs: list[str], having: str
) -> DataFrame:
    """Add the SQL aggregates ``agg_exprs`` to each row, keeping groups that satisfy ``having``.

    Partial aggregation runs before the shuffle. For the join back, each group's rows are hashed to
    up to 64 salts, and its aggregates are replicated only to the salts in use, so small groups stay
    cheap. Adaptive query execution can split any remaining skewed partitions.
    """
    salted = df.withColumn("salt", pmod(F.hash(member_col), lit(64)))
    salt_bitmask = expr("bit_or(shiftleft(1L, salt)) AS salts")
    groups = salted.groupBy(key).agg(salt_bitmask, *map(expr, agg_exprs)).filter(having)
    salts = "explode(filter(sequence(0, 63), salt -> getbit(salts, salt) = 1)) AS salt"
    return salted.join(
        groups.selectExpr("* EXCEPT (salts)", salts), [key, "salt"]
    ).drop("salt")
