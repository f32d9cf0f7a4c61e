"""Word segmentation using the default rules of Unicode Standard Annex #29."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_char_class(code_points: str) -> str:
    """Build a Java regex character class from hexadecimal code points and ranges."""
    members = (
        "-".join(rf"\x{{{point}}}" for point in entry.split("-"))
        for entry in code_points.split()
    )
    return f"[{''.join(members)}]"


# UAX #29 Word_Break classes. Scripts written without spaces (Thai, Lao, Myanmar, Khmer, Tai,
# kana and ideographs) are not classed as letters: each character is a separate word.
_UNSPACED = _build_char_class(
    "0E00-0EFF 1000-109F 1780-17FF 1950-19DF 1A20-1AAF 3006-303A 3040-30FF 31F0-9FFF"
    " A9E0-A9FF AA60-AADF F900-FAFF FF66-FF9F 17000-1B2FF 20000-3FFFF"
)
_LETTER = rf"[[\p{{L}}\p{{Nl}}]&&[^{_UNSPACED}]]"
_DIGIT = r"\p{Nd}"
_KATAKANA = _build_char_class("3031-3035 30A1-30FA 30FC-30FF 31F0-31FF FF66-FF9D")
_HEBREW = _build_char_class("05D0-05F2")
_CONNECTOR = r"[\p{Pc}\x{202F}]"
_EXTEND = r"[[\p{M}\p{Cf}\x{FF9E}\x{FF9F}]&&[^\x{200B}]]"
_MID_NUM_LETTER = "0027 002E 2018 2019 2024 FE52 FF07 FF0E"
_MID_LETTER = _build_char_class(
    f"{_MID_NUM_LETTER} 003A 00B7 0387 055F 05F4 2027 FE13 FE55 FF1A"
)
_MID_NUM = _build_char_class(
    f"{_MID_NUM_LETTER} 002C 003B 037E 0589 060C 060D 066C 07F8 2044 FE50 FE54 FF0C FF1B"
)


def _build_run_pattern(char_class: str) -> str:
    """Build a regex for a run of characters from one class, including their combining marks.

    Repetition here and below uses possessive quantifiers, which keep matching linear and avoid
    JVM stack overflows on long words.
    """
    return f"(?:{char_class}++{_EXTEND}*+)++"


def _build_infix_pattern(punctuation: str, lookahead: str) -> str:
    return f"{punctuation}{_EXTEND}*+(?={lookahead})"


_AFTER_HEBREW = f"(?<={_HEBREW}{_EXTEND}{{0,9}})"
_HEBREW_QUOTE = '(?=")' + _AFTER_HEBREW + _build_infix_pattern('"', _HEBREW)
_HEBREW_APOSTROPHE = f"(?='){_AFTER_HEBREW}'{_EXTEND}*+"
_LETTERS = f"{_build_run_pattern(_LETTER)}(?:{_build_infix_pattern(_MID_LETTER, _LETTER)}|{_HEBREW_QUOTE})?+"
_DIGITS = f"{_build_run_pattern(_DIGIT)}(?:{_build_infix_pattern(_MID_NUM, _DIGIT)})?+"
_CORE = f"(?:(?:{_LETTERS}|{_DIGITS})++|{_build_run_pattern(_KATAKANA)})"
_CONNECTORS = _build_run_pattern(_CONNECTOR)
_COMPOUND_WORD = (
    f"(?:(?<!{_CONNECTOR}){_CONNECTORS})?+{_CORE}(?:{_CONNECTORS}{_CORE}?+)*+"
)
_SINGLE_LETTER = rf"\p{{L}}{_EXTEND}*+"
# Two fast paths bypass the general rules for typical text: plain letters or digits before a space
# match immediately, and trailing spaces and punctuation are consumed in the same match as the word.
_SIMPLE_WORD = r"(?:[а-ё]++|[0-9]++)(?= |[.,] |\z)"
_WORD = f"({_SIMPLE_WORD}|{_COMPOUND_WORD}(?:{_HEBREW_APOSTROPHE})?+|{_SINGLE_LETTER})[ -/]*+"


def words(text: Column | str) -> Column:
    """Tokenize text into an array of lowercase words, indexed by word position."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 1)
