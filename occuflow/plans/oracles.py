"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``<job>.sql`` file beside this module computes the job's rows over views
named after the input tables. A statement may read another statement's rows
by its name (for example ``FROM frame_quality_metrics``); those statements are
inlined as common table expressions, dependencies first.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _references(sql: str, names: set[str]) -> list[str]:
    found = re.findall(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)", sql)
    return [n for n in dict.fromkeys(found) if n in names]


def _inline(sql: str, ctes: list[tuple[str, str]]) -> str:
    if not ctes:
        return sql
    block = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in ctes)
    stripped = sql.lstrip()
    lead = [line for line in stripped.splitlines() if line.startswith("--")]
    rest = "\n".join(line for line in stripped.splitlines() if not line.startswith("--"))
    rest = rest.lstrip()
    if rest.startswith("WITH "):
        return "\n".join(lead) + f"\nWITH {block},\n" + rest[len("WITH "):]
    return "\n".join(lead) + f"\nWITH {block}\n" + rest


def reference_sql() -> dict[str, str]:
    """Job name -> self-contained reference SQL."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    names = set(texts)

    def closure(name: str, seen: list[str]) -> list[str]:
        for dep in _references(texts[name], names - {name}):
            if dep not in seen:
                closure(dep, seen)
                seen.append(dep)
        return seen

    out = {}
    for name, sql in texts.items():
        deps = closure(name, [])
        out[name] = _inline(sql, [(d, texts[d]) for d in deps])
    return {k: v for k, v in out.items() if k != "feed_readings"}
