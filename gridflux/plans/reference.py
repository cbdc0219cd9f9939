"""The DuckDB SQL that states what jobs return, for checking them."""

from __future__ import annotations

import re
from pathlib import Path


def reference_sql() -> dict[str, str]:
    """SQL of each job over the landed tables; results of other jobs that it reads are inlined."""
    texts = {p.stem: p.read_text().rstrip() for p in sorted(Path(__file__).parent.glob("*.sql"))}
    out = {}
    for name, text in texts.items():
        used = [u for u in re.findall(r"\bjob_(\w+)", text) if u in texts]
        shared = ",\n".join(f"job_{u} AS (\n{texts[u]})" for u in dict.fromkeys(used))
        out[name] = f"WITH {shared}\nSELECT * FROM (\n{text})" if used else text
    return out
