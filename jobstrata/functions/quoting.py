"""Quoting of literals and identifiers for Spark SQL that cannot be parameterized, such as view definitions."""


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
