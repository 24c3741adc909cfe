"""An optimisation barrier that prevents Catalyst from re-evaluating expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows as ``df``, blocking filter pushdown on ``columns`` to avoid recomputing them.

    Catalyst pushes a filter below a projection by inlining a column's expression at every reference
    in the filter. For expensive columns this duplicates work and can make the generated code exceed
    the JIT size limit. Filters on generator output cannot be pushed down, so the columns pass through
    a generator that emits each row unchanged. Filters on other columns are still pushed to the scan.
    """
    quoted_columns = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({quoted_columns})", f"inline(array(struct({quoted_columns})))"
    ).selectExpr(*(f"`{name}`" for name in df.columns))
