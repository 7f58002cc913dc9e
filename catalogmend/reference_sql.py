"""Reference SQL kept beside the code it states a result for.

Some results can be stated as one plain SQL query over the input tables. Those
statements live as ``.sql`` files next to the module that computes the result, as
an independent statement of what the job returns; tests run them on another SQL
engine over the same tables and compare. Placeholders in braces are filled with
the request's parameters.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str, **params: object) -> str:
    """Text of ``<name>.sql`` in ``package`` with ``{placeholders}`` filled from ``params``."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
