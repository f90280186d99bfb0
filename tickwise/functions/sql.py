"""Building blocks for the reference SQL (DuckDB dialect) that tests compare queries with."""

from __future__ import annotations

from tickwise.functions.keys import NULL_KEY_PART


def exact_mean_sql(expr: str, in_scale: int, out_scale: int) -> str:
    """Mean of non-NULL ``expr`` rounded half away from zero, in exact integer arithmetic.

    ``expr`` has ``in_scale`` decimal places; the result is DECIMAL(38, out_scale).
    """
    num = f"(CAST(sum({expr}) * {10 ** in_scale} AS HUGEINT) * {10 ** out_scale})"
    den = f"(count({expr}) * {10 ** in_scale})"
    unit = "1" if out_scale == 0 else "0." + "0" * (out_scale - 1) + "1"
    rounded = f"sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den}))"
    return (
        f"CASE WHEN count({expr}) = 0 THEN NULL ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) "
        f"* CAST({unit} AS DECIMAL({out_scale + 1},{out_scale})) AS DECIMAL(38,{out_scale})) END"
    )


def surrogate_key_sql(*exprs: str) -> str:
    """MD5 of the parts joined by '-', NULL parts replaced by the placeholder text."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '{NULL_KEY_PART}')" for e in exprs)
    return f"md5(concat_ws('-', {parts}))"


def _unit(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def rounded_ratio_sql(num: str, den: str, out_scale: int) -> str:
    """``num / den`` rounded half away from zero to ``out_scale`` places; NULL when ``den`` is 0.

    ``num`` and ``den`` must be integer-valued expressions.
    """
    a = f"(CAST({num} AS HUGEINT) * {10 ** out_scale})"
    b = f"CAST({den} AS HUGEINT)"
    q = f"sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return (
        f"CASE WHEN {b} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) "
        f"* CAST({_unit(out_scale)} AS DECIMAL({out_scale + 1},{out_scale})) AS DECIMAL(38,{out_scale})) END"
    )
