"""Read packaged SQL scripts and split scripts into statements."""

import re
from importlib import resources
from typing import NamedTuple

from assaymill.errors import UsageError

# A semicolon inside a comment, string literal or quoted identifier does not end a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_REPORT_NAME = re.compile(r"^\s*--\s*report:\s*([A-Za-z]\w*)\s*$", re.MULTILINE)


class Statement(NamedTuple):
    """A SQL statement with its 1-based position in the script and the name of its result."""

    number: int
    name: str
    sql: str


def read_packaged_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def split_script(script: str) -> list[Statement]:
    """Split ``script`` into statements, skipping empty and comment-only ones.

    A ``-- report: <name>`` line sets the statement's name; the default is ``statement_<number>``.
    """
    statements: list[Statement] = []
    for sql in _STATEMENT.findall(script):
        if not re.sub(_COMMENT, "", sql, flags=re.DOTALL).strip():
            continue
        number = len(statements) + 1
        name_match = _REPORT_NAME.search(sql)
        name = name_match[1] if name_match else f"statement_{number}"
        if any(name == statement.name for statement in statements):
            raise UsageError(f"two statements are named {name}")
        statements.append(Statement(number, name, sql.strip()))
    return statements
