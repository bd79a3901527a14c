"""Normalise obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

import re
import string
import unicodedata
from functools import lru_cache

# Lower-case Cyrillic, Greek and Latin letters whose lower- or upper-case form resembles an ASCII letter.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Digits are always replaced; symbols only before a letter or digit, so "idiot!" does not become "idioti".
DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_ASCII = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SEPARATOR_MAP = dict.fromkeys(
    set(map(chr, range(128))) - set(string.ascii_lowercase + string.digits), " "
)
_ASCII_TABLE = bytes.maketrans(
    "".join(_SEPARATOR_MAP | DIGITS).encode(),
    "".join((_SEPARATOR_MAP | DIGITS).values()).encode(),
)
_NEEDS_FOLDING = re.compile("[^\x00-\x7fß-öø-ÿ]")
_SYMBOL_AS_LETTER = re.compile(
    r"""[@$!] (?=\w) (?:
        (?<=\w!)               # an exclamation mark inside a word,
        | (?<!!) (?<![@$!].)   # or another symbol that does not end a run of symbols
    )""",
    re.VERBOSE,
)


def normalize_words(text: str | None) -> list[str]:
    """Split text into lower-case words, mapping homoglyphs, digits and symbols to ASCII letters.

    Invisible characters and leftover combining marks are removed. Accented letters are preserved because
    they distinguish words in many languages.
    """
    text = _NEEDS_FOLDING.sub(
        lambda match: _fold_character(match[0]),
        unicodedata.normalize("NFKC", text or "").lower(),
    )
    text = _SYMBOL_AS_LETTER.sub(lambda match: SYMBOLS[match[0]], text)
    return text.encode().translate(_ASCII_TABLE).decode().split()


@lru_cache(maxsize=1 << 16)
def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn"):
        return ""
    return _HOMOGLYPH_TO_ASCII.get(
        character, character if unicodedata.category(character)[0] in "LMN" else " "
    )
