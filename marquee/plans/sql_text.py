"""Text helpers for the reference SQL (DuckDB dialect).

DuckDB's ``lower`` uses simple case mapping. The catalog lower-cases with the
full default Unicode mapping, which differs in two places: capital I with dot
above becomes ``i`` plus a combining dot, and a capital sigma at the end of a
word becomes the final form. ``full_lower`` adds both.
"""

from __future__ import annotations


def full_lower(expr: str) -> str:
    """SQL for the full default lower-casing of ``expr``."""
    return (
        f"regexp_replace(lower(replace({expr}, 'İ', 'i̇')), "
        "'(\\p{L})σ(\\P{L}|$)', '\\1ς\\2', 'g')"
    )
