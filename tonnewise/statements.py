"""Build DuckDB statements from the ``.sql`` files stored next to the jobs.

Each file is a reference implementation, written for clarity rather than speed, that the tests compare the
Spark job against. A file may select from the source tables and, by name, from any other file.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}*$"

# SQL files invoke a macro as $name{argument}; the argument is substituted for each @.
MACROS = {
    "number": f"nullif(nullif(try_cast(regexp_extract(@, '{_NUMBER_PATTERN}', 1) AS DOUBLE), 'inf'), '-inf')",
    "trim": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "nearest_integer": "(CASE WHEN abs((@) - round(@)) = 0.5 THEN 2 * round((@) / 2) ELSE round(@) END)",
    "median_slopes": """(
        SELECT id, min(slope) AS slope_lo, max(slope) AS slope_hi, (min(slope) + max(slope)) / 2 AS slope
        FROM (
            SELECT a.id, (b.y - a.y) / (b.x - a.x) AS slope,
                   sum(abs(p.y - a.y - (b.y - a.y) / (b.x - a.x) * (p.x - a.x))) AS loss
            FROM @ a JOIN @ b ON b.id = a.id AND b.x > a.x JOIN @ p ON p.id = a.id
            GROUP BY a.id, a.x, a.y, b.x, b.y
            QUALIFY loss - min(loss) OVER (PARTITION BY a.id)
                <= 1e-9 * greatest(min(loss) OVER (PARTITION BY a.id), 1))
        GROUP BY id)""",
}


def build_statement(name: str) -> str:
    """Build a single statement from ``<name>.sql``, inlining the files it depends on as common table expressions."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = re.sub(
            r"(?m)^--.*\n", "", SQL_FILES[cte_name].read_text(encoding="utf-8")
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in SQL_FILES and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[cte_name] = re.sub(
            r"\$(\w+)\{([^{}]*)\}",
            lambda match: MACROS[match[1]].replace("@", match[2]),
            body,
        )

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
