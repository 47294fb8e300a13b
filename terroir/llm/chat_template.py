"""A chat template and its parser. Delimiters are escaped so that a turn's content cannot inject them."""

import re
from collections.abc import Sequence

# A (role, text) pair.
Turn = tuple[str, str]

_OPEN, _CLOSE = "### ", "</turn>\n"
# Escape sequences for control strings inside a turn. Backslash must come first because the other escapes insert one.
_ESCAPES = {"\\": "\\\\", "###": "\\H", "</turn>": "\\E"}
_ROLE_ESCAPES = {**_ESCAPES, ":": "\\C"}
_UNESCAPES = {escaped: plain for plain, escaped in _ROLE_ESCAPES.items()}


def render(turns: Sequence[Turn]) -> str:
    """Render each turn as `### role: text</turn>` followed by a newline."""
    return "".join(
        f"{_OPEN}{_escape(role, _ROLE_ESCAPES)}: {_escape(text, _ESCAPES)}{_CLOSE}"
        for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    bodies = (
        turn.removeprefix(_OPEN).partition(": ")
        for turn in formatted.split(_CLOSE)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in bodies]


def unescape(escaped: str) -> str:
    """Restore the original role or text from its escaped form."""
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], escaped)


def _escape(text: str, escapes: dict[str, str]) -> str:
    for plain, escaped in escapes.items():
        text = text.replace(plain, escaped)
    return text
