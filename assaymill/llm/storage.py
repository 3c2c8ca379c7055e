"""Access shared storage from within a Spark task using Arrow filesystems."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(//(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified, Spark-style ``location``."""
    parts = _URI_PATTERN.fullmatch(location)
    if not parts:
        raise ValueError(f"{location} names no file system")
    scheme = _SCHEME_ALIASES.get(parts["scheme"], parts["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{parts['host'] or ''}{quote(parts['path'])}"
    )
