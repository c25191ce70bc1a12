"""Helpers for composing the reference SQL kept beside each table builder.

The SQL is DuckDB dialect over views named after the raw feeds; it restates what each builder computes so tests can
compare the Spark result with an independent engine.
"""

from __future__ import annotations

from collections.abc import Mapping


def with_ctes(ctes: Mapping[str, str], final: str) -> str:
    """``WITH name AS (body), ... final`` from named SELECT bodies, in the given order."""
    parts = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in ctes.items())
    return f"WITH {parts}\n{final.strip()}"


def trimmed(column: str) -> str:
    return f"trim({column})"


def yorkshire(column: str) -> str:
    """The Yorkshire renaming rule in DuckDB SQL."""
    return f"CASE WHEN contains({column}, 'Yorkshire') THEN 'Yorkshire and Humber' ELSE {column} END"
