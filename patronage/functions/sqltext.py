"""Helpers for the DuckDB reference SQL kept beside the operators as executable
specifications (used by the tests to cross-check the Spark plans)."""

from __future__ import annotations

WS = "E' \\t\\r\\n'"
PLAIN_DECIMAL_SQL = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
STRICT_DATETIME_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$'"


def with_views(sql: str, views: dict[str, str]) -> str:
    """Prefix ``sql`` with common table expressions named after upstream results."""
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in views.items())
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def strict_timestamp_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {STRICT_DATETIME_SQL}) THEN "
            f"try_strptime({c}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END")


def round_half_up_sql(x: str, digits: int = 2) -> str:
    """Half-up rounding of the value's shortest decimal form, as Spark's ``round``.

    DuckDB rounds a double by scaling its binary value, so 39504.075 (held as 39504.07499...)
    would go down while Spark, rounding the printed form, goes up; and 19965.194999999996 must
    stay below the tie. Rounding the shortest printed form as an exact decimal does both.
    """
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38, 17)), {digits}) AS DOUBLE)"


def plain_decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {PLAIN_DECIMAL_SQL}) THEN CAST({c} AS DOUBLE) END"


def clean_table_sql(table: str, columns: list[tuple[str, str]], dates, numerics, flags,
                    fill: bool = True) -> str:
    """SQL of the cleaning contract for one table. ``columns`` = (name, raw kind) with kind
    'text' or 'number' or 'other'."""
    stripped = ",\n    ".join(
        f"trim({n}, {WS}) AS {n}" if kind == "text" else n for n, kind in columns)
    parsed = []
    kinds = dict(columns)
    for n, _ in columns:
        if n in dates:
            parsed.append(f"{strict_timestamp_sql(n)} AS {n}")
        elif n in numerics:
            parsed.append(plain_decimal_sql(n) + f" AS {n}" if kinds[n] == "text"
                          else f"CAST({n} AS DOUBLE) AS {n}")
        elif n in flags:
            parsed.append(f"CASE {n} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS {n}")
        else:
            parsed.append(n)
    sql = (f"WITH stripped AS (\n  SELECT DISTINCT\n    {stripped}\n  FROM {table}\n),\n"
           f"parsed AS (\n  SELECT\n    " + ",\n    ".join(parsed) + "\n  FROM stripped\n)")
    if not fill:
        return sql + "\nSELECT * FROM parsed"
    stats = ",\n    ".join(f"count({n}) AS n_{n}, median({n}) AS m_{n}" for n in numerics)
    final = []
    for n, _ in columns:
        if n in numerics:
            final.append(f"CASE WHEN n_{n} >= 0.5 * n_rows THEN coalesce({n}, m_{n}) ELSE {n} END AS {n}")
        else:
            final.append(n)
    return (sql + f",\nstats AS (\n  SELECT count(*) AS n_rows,\n    {stats}\n  FROM parsed\n)\n"
            + "SELECT\n  " + ",\n  ".join(final) + "\nFROM parsed CROSS JOIN stats")
