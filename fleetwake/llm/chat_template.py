"""A reversible chat template: formatted output parses back into exactly the original turns.

    <s>[SYS]system text[/SYS][INST]user text[/INST][REPLY]assistant text</s>[ROLE]tool[/ROLE]its text</s>

Control tokens inside a text or role are escaped by inserting a backslash after their first character, even if they
already have backslashes there. This prevents content from opening or closing a turn. All other text is unchanged.
"""

from __future__ import annotations

import re

BEGIN, END = "<s>", "</s>"
SYSTEM, ASSISTANT = "system", "assistant"

_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", END),
}
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _MARKERS.items()}
_CONTROL_PATTERN = r"<(?=\\*(?:/?s|unk)>)|\[(?=\\*/?(?:SYS|INST|REPLY|ROLE)\])"
_TURN_PATTERN = r"(?s)(?:(\[SYS\]|\[INST\]|\[REPLY\])|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>)"


def escape(text: str) -> str:
    """Escape every control token in ``text``."""
    return re.sub(_CONTROL_PATTERN, r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(rf"({_CONTROL_PATTERN})\\", r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker of a turn."""
    opening, closing = _MARKERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", END)
    return opening, escape(text), closing


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    turns = re.findall(_TURN_PATTERN, formatted)
    return [
        (_ROLE_BY_MARKER.get(marker) or unescape(role), unescape(text))
        for marker, role, text in turns
    ]
