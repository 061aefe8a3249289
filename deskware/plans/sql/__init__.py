"""Reference SQL of the warehouse queries, for checking the DataFrame jobs.

Each ``<name>.sql`` states what one query returns, written against the raw
feeds registered as tables under their feed names.  A first line
``-- needs: a, b`` names other files whose results it reads; ``reference_sql``
puts those in front as common table expressions, so every query comes out
as one self-contained statement.
"""

from __future__ import annotations

from importlib import resources

_HEADER = "-- needs:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_HEADER):
        return []
    return [n.strip() for n in first[len(_HEADER):].split(",") if n.strip()]


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith(_HEADER):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One statement computing query ``name`` from the raw feed tables."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"circular reference through {n}")
        for dep in _needs(_text(n)):
            visit(dep, path + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    body = _body(_text(name))
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_text(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
