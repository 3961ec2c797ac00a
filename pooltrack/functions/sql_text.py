"""Text rules written as DuckDB SQL, for the plain-SQL statements that state
each report's result over the landed tables.

DuckDB's regular expressions are RE2, whose ``\\s`` is ASCII only, so the
Unicode white space that the Spark side strips is listed explicitly.
"""

from __future__ import annotations

# Unicode white space plus the \x1c-\x1f separators, as one RE2 class.
WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_strip(expr: str) -> str:
    """Leading and trailing Unicode white space removed."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def sql_country_key(expr: str) -> str:
    """NULL to '', stripped, every '(...)' with the white space before it
    removed, stripped again (alias lookup not included)."""
    inner = sql_strip(f"coalesce({expr}, '')")
    return sql_strip(f"regexp_replace({inner}, '{WS_CLASS}*\\(.*?\\)', '', 'g')")


# One canonical spelling per alias of the 'country' set.
COUNTRY_ALIAS_CTE = """country_alias AS (
  SELECT alias, min(canonical) AS canonical FROM name_aliases WHERE alias_set = 'country' GROUP BY alias
)"""


def sql_country(expr: str, alias_table: str = "ca") -> str:
    """Country key after the alias lookup; needs ``country_alias`` joined as
    ``alias_table`` on ``alias = sql_country_key(expr)``."""
    return f"coalesce({alias_table}.canonical, {sql_country_key(expr)})"
