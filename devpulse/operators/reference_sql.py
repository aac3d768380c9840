"""Reference SQL (DuckDB dialect) stating what several operators return.

The ``.sql`` files beside the operator modules are each named for the table
they compute and read the input tables as views under their own names; the
tests run them in DuckDB and compare with the Spark operators.
"""

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files("devpulse.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def compose(name: str) -> str:
    """``load(name)`` with ``{other}`` placeholders replaced by those queries, recursively."""
    import re
    text = load(name)
    for dep in sorted(set(re.findall(r"\{(\w+)\}", text))):
        text = text.replace("{" + dep + "}", compose(dep))
    return text
