"""Helpers for trimming, decoding and tokenising French text."""

import re
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column

# Unicode whitespace. French typography uses U+00A0 and U+202F in numbers and before punctuation.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# A word is a sequence of three or more ASCII or Latin-1 letters.
WORD_PATTERN = "[A-Za-zÀ-ÿ]{3,}"

# Default French stop words, excluded from term counts unless the caller provides a custom list.
STOP_WORDS = (
    "avec",
    "dans",
    "des",
    "est",
    "les",
    "mais",
    "nous",
    "pas",
    "pour",
    "que",
    "qui",
    "sur",
    "une",
)

# Common French adverbs, prepositions and determiners missing from Spark's French stop word list.
_EXTRA_STOP_WORDS = (
    "alors après assez aussi autre avant avoir beaucoup bien car cela cet cette chaque chez comme déjà depuis dès donc "
    "dont elles encore entre être faire fait franchement ici ils jamais leurs moins parfois peu plus plutôt près "
    "quand quelques sans sous souvent surtout toujours tous tout toute toutes très trop vers voici voilà vraiment"
).split()

# Accented letters and ligatures, with their ASCII replacements for URL slugs.
ACCENTED = "éèêëàâîïôûüçÿ"
UNACCENTED = "eeeeaaiiouucy"
LIGATURES = {"œ": "oe", "æ": "ae"}

_REPLACEMENT_CHARACTER, _ESCAPE = "\ufffd", "\x1b"


def french_stop_words() -> list[str]:
    """Return a full French stop word list to use instead of the short `STOP_WORDS`. Requires an active SparkSession."""
    return sorted(
        {
            *STOP_WORDS,
            *_EXTRA_STOP_WORDS,
            *StopWordsRemover.loadDefaultStopWords("french"),
        }
    )


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def replaced(text: ColumnOrName, *replacements: tuple[str, str]) -> Column:
    """Apply literal (old, new) replacements in order."""
    text = column(text)
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def matches_wildcard(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`, where `*` is the only wildcard."""
    return column(text).like(re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%"))


def decode_utf8(raw_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, dropping invalid ones.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD already in the text is
    escaped first and restored after the inserted replacement characters are removed.
    """
    text = column(raw_bytes).cast("string")
    escapes = [(_ESCAPE, _ESCAPE + "0"), (_REPLACEMENT_CHARACTER, _ESCAPE + "1")]
    unescapes = [(new, old) for old, new in reversed(escapes)]
    repaired = replaced(
        F.make_valid_utf8(replaced(text, *escapes)),
        (_REPLACEMENT_CHARACTER, ""),
        *unescapes
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def _words(text: ColumnOrName) -> Column:
    """Extract lowercased words. Text without words yields an array containing one empty string."""
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.split(F.lower(F.array_join(matches, " ")), " ")


def tokens(text: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokenise text and remove stop words, preserving order and duplicates. Null text yields an empty array."""
    return F.filter(_words(text), lambda word: ~word.isin("", *stop_words))


def distinct_tokens(
    text: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return the same words as `tokens`, deduplicated."""
    return F.array_except(_words(text), F.lit(["", *stop_words]))


def strip_accents(text: ColumnOrName) -> Column:
    """Replace French accented letters and ligatures in lowercase text with their ASCII equivalents."""
    return replaced(F.translate(text, ACCENTED, UNACCENTED), *LIGATURES.items())


def slug(name: ColumnOrName) -> Column:
    """A place name as it is spelt in review URLs: `L'Île aux Bœufs` gives `lile-aux-boeufs`."""
    return strip_accents(F.lower(replaced(name, (" ", "-"), ("'", ""))))
