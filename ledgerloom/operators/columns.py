"""Column-level reshaping: conforming to a column list and promoting text
columns whose every value is a whole number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.landing import parse_integer


def conform_to(
    df: DataFrame, columns: Sequence[str], missing_value: str | None = "", discard_extras: bool = True
) -> DataFrame:
    """Select ``columns`` in order; an absent column holds ``missing_value``.

    Columns of ``df`` outside the list are dropped, or rejected with a
    ``ValueError`` when ``discard_extras`` is false.
    """
    extras = [c for c in df.columns if c not in columns]
    if extras and not discard_extras:
        raise ValueError(f"columns {extras} are not in the column list")
    return df.select(*[F.col(c) if c in df.columns else F.lit(missing_value).alias(c) for c in columns])


def promote_integer_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast to bigint each text column whose every non-null value reads as a
    whole number; other columns keep their text.

    One aggregate pass over all candidate columns decides which to promote,
    since a column holds one type.
    """
    candidates = [c for c in (columns or df.columns) if dict(df.dtypes)[c] == "string"]
    if not candidates:
        return df
    checks = df.agg(
        *[
            F.coalesce(F.bool_and(parse_integer(F.col(c)).isNotNull() | F.col(c).isNull()), F.lit(True)).alias(c)
            for c in candidates
        ]
    ).first()
    promote = {c for c in candidates if checks[c]}
    return df.select(*[parse_integer(F.col(c)).alias(c) if c in promote else F.col(c) for c in df.columns])
