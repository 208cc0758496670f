"""Text functions for contact cleaning and matching, all built-in Spark expressions.

Roster comparisons follow the target database's default collation: equality ignores
case and trailing spaces (U+0020) and NULL equals nothing. ``match_key`` builds that
comparison key once so joins stay plain equi-joins; stored values are never altered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (tab, line breaks, no-break
# space, ideographic space, ...). Spark's trim functions only remove U+0020.
OUTER_WHITESPACE = r"(?U)\A\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c, case_sensitive: bool = False) -> Column:
    """Comparison key: trailing spaces removed and, by default, lower case."""
    trimmed = F.rtrim(_col(c))
    return trimmed if case_sensitive else F.lower(trimmed)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any Unicode kind; inner kept."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def normalize_email(c) -> Column:
    """Upper-case an email, without trimming. NULL stays NULL."""
    return F.upper(_col(c))


def normalize_phone(c) -> Column:
    """Remove every hyphen, then outer white space; other punctuation stays."""
    return strip_ws(F.replace(_col(c), F.lit("-"), F.lit("")))


def maiden_from_display(c) -> Column:
    """Maiden name from a display name.

    The name is split on single spaces (empty tokens count). With exactly three
    tokens the middle one, without parentheses, is returned; otherwise NULL. So
    'Bea (Ray) Cole' gives 'Ray' and a plain middle name qualifies too.
    """
    tokens = F.split(_col(c), " ", -1)
    return F.when(F.size(tokens) == 3, F.translate(F.get(tokens, 1), "()", ""))


def full_name(first, last) -> Column:
    """``first + ' ' + last`` with NULL parts as empty; the space is always kept."""
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )


def lookup_name(first, maiden, last) -> Column:
    """Employee lookup name: first plus maiden name when not NULL, else plus last."""
    return full_name(first, F.coalesce(_col(maiden), _col(last)))


def initials2(first, last) -> Column:
    """First character of each name, NULL counting as empty."""
    return F.concat(
        F.coalesce(F.substring(_col(first), 1, 1), F.lit("")),
        F.coalesce(F.substring(_col(last), 1, 1), F.lit("")),
    )


def initials(first, last, taken) -> Column:
    """Two-letter initials, or first plus two letters of the last name when taken."""
    last_part = F.when(_col(taken), F.substring(_col(last), 1, 2)).otherwise(
        F.substring(_col(last), 1, 1)
    )
    return F.concat(
        F.coalesce(F.substring(_col(first), 1, 1), F.lit("")), F.coalesce(last_part, F.lit(""))
    )
