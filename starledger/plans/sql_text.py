"""Building blocks for the DuckDB check SQL kept beside each job.

The check SQL states what a job returns in plain SQL so tests can compare
the Spark result with an independent engine. DuckDB divides decimals in double
precision, so ratios are rounded here in exact integer arithmetic instead.
"""


def round_ratio(num: str, den: str, places: int, factor: int = 1, scale: int = 2,
                out_type: str = "DECIMAL(18,2)") -> str:
    """SQL for round(num * factor / den, places) half away from zero; null if den is 0 or null.

    ``num`` and ``den`` are decimal expressions with at most ``scale`` places.
    """
    unit = 10 ** scale
    n = f"CAST(({num}) * {unit} AS HUGEINT)"
    d = f"CAST(({den}) * {unit} AS HUGEINT)"
    mult = factor * 10 ** places
    body = (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    )
    return (
        f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({body} AS DOUBLE) / {10 ** places} END "
        f"AS {out_type})"
    )


def margin(profit: str, sales: str) -> str:
    """Aggregate margin in percent at 2 places."""
    return round_ratio(profit, sales, 2, factor=100)


def growth(cur: str, prev: str) -> str:
    """(cur - prev) * 100 / prev at 2 places; null if prev is 0 or null."""
    return round_ratio(f"({cur}) - ({prev})", prev, 2, factor=100)


def trunc_mean(total: str, count: str) -> str:
    """Integer mean truncated toward zero."""
    return (
        f"CAST(CASE WHEN ({count}) = 0 THEN NULL "
        f"ELSE sign({total}) * (abs({total}) // ({count})) END AS INTEGER)"
    )


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,2))"
