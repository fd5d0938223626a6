"""Reference implementations of the queries, written in DuckDB SQL over views of the archive's tables.

`sql/NAME.sql` defines the expected result of the query function with that name. The statements favour readability
over performance, and may use the common table expressions in `sql/shared`.
"""

from importlib import resources
from string import Template

_SQL_DIR = resources.files(__package__) / "sql"

# Each CTE applies the record validation rules to a raw table, adding error_kind, error and fields to its rows.
_CLASSIFIED_CTES = {
    "judged_reviews": ("review_lines", "line_id", "line", "review"),
    "judged_businesses": ("business_lines", "line_id", "line", "business"),
    "judged_covid": ("covid_lines", "line_id", "line", "covid"),
    "judged_messages": ("covid_messages", "message_id", "payload", "covid"),
    "all_as_reviews": ("all_lines", "feed_line", "line", "review"),
    "all_as_businesses": ("all_lines", "feed_line", "line", "business"),
}


def names() -> list[str]:
    """Return the names of the queries that have an exact reference result."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_reference_sql(query_name: str) -> str:
    rules_template = Template(_read("shared/record_rules"))
    classified_ctes = [
        rules_template.substitute(
            name=alias, table=table, id=id_column, column=column, feed=feed
        )
        for alias, (table, id_column, column, feed) in _CLASSIFIED_CTES.items()
    ]
    shared_ctes = ",\n".join(
        [_read("shared/feeds"), *classified_ctes, _read("shared/typed_rows")]
    )
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{_read(query_name)}\n)"


def _read(name: str) -> str:
    return _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
