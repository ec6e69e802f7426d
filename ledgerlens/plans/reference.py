"""Locating the plain-SQL statements that restate what a query returns.

Statements live in ``<module>_sql/<name>.sql`` beside the operator module
that computes the same table.  ``reference_sql(name)`` renders one with the
report parameters; ``reference_names()`` lists them all.
"""

from __future__ import annotations

import os

from ..config import DEFAULT, ReportConfig
from ..functions import sqltext

_OPERATORS = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators")
_SOURCES = os.path.join(os.path.dirname(os.path.dirname(__file__)), "sources")
_STREAMING = os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming")


def _modules() -> list[str]:
    out = []
    for folder in (_OPERATORS, _SOURCES, _STREAMING):
        for f in sorted(os.listdir(folder)):
            if f.endswith(".py") and f != "__init__.py":
                out.append(os.path.join(folder, f))
    return out


def reference_names() -> dict[str, str]:
    """Query name -> the module file whose SQL folder holds its statement."""
    found = {}
    for mod in _modules():
        for name in sqltext.available(mod):
            found[name] = mod
    return found


def reference_sql(name: str, cfg: ReportConfig = DEFAULT) -> str:
    return sqltext.render(reference_names()[name], name, cfg)
