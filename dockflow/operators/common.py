"""Building blocks shared by the operators: zero-filled code domains and checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sql_literal(value) -> str:
    """A SQL literal for an int or str code."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(int(value))


def years_table(spark, years: Iterable[int]) -> DataFrame:
    """A one-column (``year int``) table of the given years, generated in the plan."""
    values = ", ".join(str(int(y)) for y in sorted(set(years)))
    return spark.range(1).selectExpr(f"explode(array({values})) AS year" if values else "CAST(NULL AS INT) AS year").filter(
        "year IS NOT NULL"
    )


def fill_domain(
    best: DataFrame,
    name: str,
    domain: Sequence,
    years: Iterable[int] | None,
    values: dict[str, tuple[str, str | None]],
) -> DataFrame:
    """Spread per-(year, code) results over every code of ``domain`` for each year.

    ``best`` holds ``year``, the code column ``name`` and the value columns; it may contain
    codes outside the domain, which only make their year appear. Per year, the in-domain
    rows are folded into a map (at most ``len(domain)`` entries), and the domain is exploded
    against it. Years thus come from the same aggregate, with no second scan and no join;
    a given ``years`` list is joined on as a small literal table instead.
    ``values`` maps each output column to (column of ``best``, SQL fill when missing).
    """
    codes = ", ".join(sql_literal(c) for c in domain)
    packed = "named_struct(" + ", ".join(f"'{out}', {src}" for out, (src, _) in values.items()) + ")"
    per_year = best.groupBy("year").agg(
        F.expr(f"map_from_entries(collect_list(CASE WHEN {name} IN ({codes}) THEN struct({name}, {packed}) END))")
        .alias("found")
    )
    if years is not None:
        per_year = years_table(best.sparkSession, years).join(per_year, "year", "left")
    grid = per_year.selectExpr("year", f"explode(array({codes})) AS {name}", "found")
    outs = []
    for out, (_, fill) in values.items():
        hit = f"element_at(found, {name}).{out}"
        outs.append(f"coalesce({hit}, {fill}) AS {out}" if fill is not None else f"{hit} AS {out}")
    return grid.selectExpr("year", name, *outs)


# Largest catalogue broadcast to every task; a bigger one is joined by shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``.

    The count is taken from the data (a small job on a small table), so a broadcast is
    only requested for a side whose size has been checked; otherwise the planner is left to
    shuffle both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
