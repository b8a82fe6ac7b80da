"""Load the DuckDB statements that state what a job returns, for testing it.

Each statement sits beside its job as ``<name>.sql`` and reads the raw tables as
views of the same names. Parameters are written ``$name`` and filled with
:class:`string.Template`.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def load(package: str, name: str, **params) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return Template(text).substitute({k: str(v) for k, v in params.items()})


def available(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
