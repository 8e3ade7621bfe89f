"""Search-safe player names as a pure column expression (no Python UDF).

Accented Latin letters become their base letter; the table is generated from
Unicode decompositions.  Letters without a decomposition are spelled out by
the list below; any other non-ASCII character is dropped, so the result is
always ASCII.  The result is lower-cased, so input case does not matter, and
applying the function twice gives the same text as applying it once.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with no Unicode decomposition and their ASCII spelling.
SPELLED_OUT = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L", "ı": "i", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th",
    "Þ": "Th", "ħ": "h", "Ħ": "H", "ŀ": "l", "Ŀ": "L", "ŧ": "t", "Ŧ": "T", "ŋ": "ng",
    "Ŋ": "NG", "ĸ": "q",
}

# Unicode blocks holding accented Latin letters.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _decomposition_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in SPELLED_OUT or not unicodedata.category(ch).startswith("L"):
                continue
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, BASE_LETTERS = _decomposition_table()


def safe_name(col: Column | str) -> Column:
    """Transliterate a display name to ASCII, then lower-case it."""
    c = F.col(col) if isinstance(col, str) else col
    for letter, spelling in SPELLED_OUT.items():
        c = F.replace(c, F.lit(letter), F.lit(spelling))
    c = F.translate(c, ACCENTED, BASE_LETTERS)
    c = F.regexp_replace(c, r"[^\x00-\x7F]", "")
    return F.lower(c)


def safe_name_py(text: str | None) -> str | None:
    """The same mapping in plain Python, for tests and driver-side labels."""
    if text is None:
        return None
    for letter, spelling in SPELLED_OUT.items():
        text = text.replace(letter, spelling)
    text = text.translate(str.maketrans(ACCENTED, BASE_LETTERS))
    text = "".join(ch for ch in text if ord(ch) < 128)
    return text.lower()


def safe_name_sql(expr: str) -> str:
    """The same mapping as a DuckDB SQL expression over ``expr`` (for checking queries)."""
    out = expr
    for letter, spelling in SPELLED_OUT.items():
        out = f"replace({out}, '{letter}', '{spelling}')"
    out = f"translate({out}, '{ACCENTED}', '{BASE_LETTERS}')"
    out = f"regexp_replace({out}, '[^\\x01-\\x7F]', '', 'g')"
    return f"lower({out})"
