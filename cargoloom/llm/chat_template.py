"""Serialize conversation turns to a single string that can be parsed back losslessly."""

import re
from collections.abc import Mapping
from types import MappingProxyType

# Opening and closing markers for each standard role.
ROLE_MARKERS = MappingProxyType(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }
)
# Markers for any other role: before the role name, between the name and the text, and after the text.
OTHER_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")

_CHAR_REFERENCE_PATTERN = re.compile("&#([0-9]+);")


class ChatTemplate:
    """Control strings that begin a conversation and enclose its turns.

    Where a text spells a control string, its first character is written as a character code, `</s>` as
    `&#60;/s>`, and so is the `&` of what only looks like such a code. Any other text stays as it is.
    """

    def __init__(
        self,
        begin: str = "<s>",
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        fallback_markers: tuple[str, str, str] = OTHER_MARKERS,
    ):
        self.begin = begin
        self._roles = dict(roles)
        self._other = fallback_markers
        self._opened_by = {prefix: role for role, (prefix, _) in roles.items()}
        markers = sorted(
            {
                begin,
                *fallback_markers,
                *(marker for pair in roles.values() for marker in pair),
            }
        )
        if len({begin, fallback_markers[0], *self._opened_by}) < len(
            roles
        ) + 2 or not _are_unambiguous(markers):
            raise ValueError(
                "Control strings must tell roles apart, and overlap neither each other nor an escape."
            )
        marker_pattern = "|".join(map(re.escape, markers))
        self._marker = re.compile(f"({marker_pattern})")
        self._unsafe = re.compile(
            f"(?={marker_pattern}|{_CHAR_REFERENCE_PATTERN.pattern}).", re.DOTALL
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a (prefix, escaped text, suffix) tuple."""
        start_marker, separator, end_marker = self._other
        prefix, suffix = self._roles.get(role) or (
            start_marker + self.escape(role) + separator,
            end_marker,
        )
        return prefix, self.escape(text), suffix

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation, or one part of it, into a (role, text) pair per turn."""
        fragments = self._marker.split(formatted.removeprefix(self.begin))
        segments = zip(fragments[1::2], map(self.unescape, fragments[2::2]))
        turns = []
        for prefix, value in segments:
            turns.append(
                (self._opened_by[prefix], value)
                if prefix in self._opened_by
                else (value, next(segments)[1])
            )
            next(segments)
        return turns


def _are_unambiguous(markers: list[str]) -> bool:
    """Check that markers and escape sequences cannot combine with adjacent text to form another marker."""
    return not any(
        re.search("[&#;]|^[0-9]*$", marker)
        or (marker != other and marker in other)
        or any(other.startswith(marker[offset:]) for offset in range(1, len(marker)))
        for marker in markers
        for other in markers
    )
