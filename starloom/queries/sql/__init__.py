"""Reference implementations of the queries in DuckDB SQL. Tests compare each query's output with its reference.

The statements read the dataset's tables as views. In a SQL file, ``${name}`` expands to a parameter value or to the
file of that name in parentheses. ``${name snapshot=prev}`` sets a parameter for the included file.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?: (\w+)=(\w+))?\}")


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str, **parameters: str) -> str:
    """Load ``<name>.sql`` and return the rendered SQL."""
    return render_statement(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8"),
        **parameters,
    )


def render_statement(text: str, **parameters: str) -> str:
    """Expand the placeholders in a SQL template, using the latest snapshot by default."""
    parameters = {"snapshot": "shop", **parameters}

    def expand_placeholder(match: re.Match) -> str:
        name, key, value = match.groups()
        if name in parameters:
            return parameters[name]
        return (
            f"(\n{statement(name, **(parameters | ({key: value} if key else {})))}\n)"
        )

    return _PLACEHOLDER.sub(expand_placeholder, text.strip())
