"""Column functions: text keys, contact cleaning, name builders and encryption."""

from rollcall.functions.text import (
    full_name,
    initials,
    initials2,
    lookup_name,
    maiden_from_display,
    match_key,
    normalize_email,
    normalize_phone,
    strip_ws,
)

__all__ = [
    "full_name",
    "initials",
    "initials2",
    "lookup_name",
    "maiden_from_display",
    "match_key",
    "normalize_email",
    "normalize_phone",
    "strip_ws",
]
