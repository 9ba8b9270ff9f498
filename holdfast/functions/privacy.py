"""PII detection and masking for free text."""

from holdfast.functions.sql import literal

MASK = "[masqué]"

# Unicode word characters, digits and whitespace.
_WORD = r"\p{L}\p{N}_"
_DIGIT = r"\p{Nd}"
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Regex per PII type, in masking order. An email match is anchored to the start of a run of address characters,
# or to the end of the previous match, which keeps matching linear on very long words.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_WORD}.\-]))[{_WORD}.\-]++@[{_WORD}.\-]+\.[{_WORD}]{{2,}}",
    "phone": rf"(?:\+33|0)[{_SPACE}]?[1-9](?:[{_SPACE}.\-]?{_DIGIT}{{2}}){{4}}",
    "name": rf"(?=M)(?<![{_WORD}])(?:M\.|Mme|Monsieur|Madame)[{_SPACE}]++[A-ZÀ-Ý][a-zà-ÿ]+",
    "url": rf"https?://[^{_SPACE}]+",
}

# A substring that every match contains. Checking for it first skips the regex for most comments.
_REQUIRED_SUBSTRINGS = {"email": "@", "phone": "", "name": "M", "url": "://"}


def contains_pii(comment: str, pii_type: str) -> str:
    """Check whether the comment contains PII of the given type."""
    return f"(contains({comment}, '{_REQUIRED_SUBSTRINGS[pii_type]}') AND {comment} RLIKE {literal(PATTERNS[pii_type])})"


def split_on_pii(comment: str, pii_type: str) -> str:
    """Split the comment on matches of the given PII type. The array has one more element than there are matches."""
    segments = f"split({comment}, {literal(PATTERNS[pii_type])}, -1)"
    return f"IF(contains({comment}, '{_REQUIRED_SUBSTRINGS[pii_type]}'), {segments}, array({comment}))"
