"""Chat template that wraps each turn's role and text in start and end control strings.

Both control strings begin with ``<|``. Escaping inserts a backslash between any ``<`` and ``|`` separated only by
zero or more backslashes, which prevents text from injecting a turn. Unescaping removes one backslash.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control strings."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape` and return the original text."""
    return _UNESCAPE_PATTERN.sub("<", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a ``(prefix, escaped text, suffix)`` tuple."""
    return f"{TURN_START}{quote(role)}\n", escape(text), f"{TURN_END}\n"


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each formatted turn."""
    for match in _TURN_PATTERN.finditer(formatted_text):
        yield unquote(match[1]), unescape(match[2])
