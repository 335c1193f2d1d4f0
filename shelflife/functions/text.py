"""Text rules: accent- and case-insensitive matching, trimming, order codes."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented lower-case Latin letters and their base letters.

    Built by rule from Unicode decomposition over Latin-1 Supplement and
    Latin Extended-A, so matching stays a JVM-side ``translate``.
    """
    src, dst = [], []
    for code in range(0xC0, 0x250):
        ch = chr(code)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() \
                and all(unicodedata.combining(c) for c in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()
_PY_TABLE = str.maketrans(ACCENTED, UNACCENTED)

# Characters stripped from typed form input: space, tab, newline, carriage
# return, NUL and vertical tab.
FORM_WHITESPACE = " \t\n\r\x00\x0b"
# Characters stripped from sign-up names and emails: space, tab, newline.
SIGNUP_WHITESPACE = " \t\n"


def fold(col: Column) -> Column:
    """Lower-case and strip accents, for case- and accent-insensitive rules."""
    return F.translate(F.lower(col), ACCENTED, UNACCENTED)


def fold_text(text: str) -> str:
    """The same folding for a Python string (a search parameter)."""
    return text.lower().translate(_PY_TABLE)


def contains_pattern(col: Column, q: str) -> Column:
    """``col`` contains ``q`` ignoring case and accents; ``%`` and ``_`` in
    ``q`` match any run of characters and any one character."""
    pattern = "%" + fold_text(q).replace("\\", "\\\\") + "%"
    return fold(col).like(pattern)


def trim_chars(col: Column, chars: str = FORM_WHITESPACE) -> Column:
    """Strip the given characters from both ends."""
    return F.btrim(col, F.lit(chars))


def is_blank(col: Column, chars: str = FORM_WHITESPACE) -> Column:
    """NULL or empty after trimming; the text '0' is a value."""
    return col.isNull() | (trim_chars(col, chars) == "")


def leading_int(q: str) -> int:
    """The integer a search text starts with (spaces and a sign allowed), else 0."""
    match = re.match(r"\s*([+-]?\d+)", q or "")
    return int(match.group(1)) if match else 0


def order_code(order_id: Column) -> Column:
    """'ORD-' and the id padded to at least three digits, never cut."""
    return F.format_string("ORD-%03d", order_id)


def status_label(status: Column) -> Column:
    """'out_for_delivery' -> 'Out For Delivery'."""
    return F.initcap(F.regexp_replace(status, "_", " "))
