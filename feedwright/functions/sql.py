"""Quoting helpers for generated SQL expressions, such as the per-field checks of a spec."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(identifier, names))


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Also escapes `$`, since Spark substitutes `${name}` even inside strings."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
