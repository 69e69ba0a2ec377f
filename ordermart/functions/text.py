"""Text standardisation: trimming Unicode white space and two casing rules.

Spark's ``trim`` removes only the ASCII space and ``initcap`` breaks words only
at spaces, so both are rebuilt from ``btrim`` with an explicit character set
and from a look-behind ``split`` followed by a per-piece case change.  Every
expression here stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# Punctuation after which the SQL-model casing starts a new word.
WORD_DELIMITERS = "[]{}()/|\\<>!?@\"^#$&~_,.:;*%+-"


def regex_class(chars: str, negate: bool = False) -> str:
    """A regex character class matching ``chars``, valid for Java and RE2.

    Consecutive code points collapse into ranges, which keeps the class a
    cheap lookup in Java's regex engine.
    """
    points = sorted({ord(c) for c in chars})
    runs: list[list[int]] = []
    for p in points:
        if runs and p == runs[-1][1] + 1:
            runs[-1][1] = p
        else:
            runs.append([p, p])
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in runs
    )
    return f"[{'^' if negate else ''}{body}]"


WHITESPACE_CLASS = regex_class(WHITESPACE)
MODEL_DELIMITER_CLASS = regex_class(WHITESPACE + WORD_DELIMITERS)
# A cased letter is upper, lower or title case; anything else starts a word.
CASED_LETTER_CLASS = r"[\p{Lu}\p{Ll}\p{Lt}]"
UNCASED_CLASS = r"[^\p{Lu}\p{Ll}\p{Lt}]"


def trim_text(col: Column) -> Column:
    """Strip Unicode white space (tab and U+00A0 included) at both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def _capitalise_pieces(col: Column, boundary_class: str) -> Column:
    # Split just after every boundary character, so each piece starts where a
    # word starts and holds no boundary except possibly its last character.
    # initcap then title-cases the first character and lower-cases the rest
    # (a leading sharp s becomes "Ss", as title casing defines it).
    pieces = F.split(col, f"(?<={boundary_class})", -1)
    capitalised = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    # Most values are plain words between spaces, for which initcap alone does the same much faster.
    return F.when(col.rlike("^[A-Za-z ]*$"), F.initcap(col)).otherwise(capitalised)


def initcap_delimited(col: Column) -> Column:
    """Upper-case a letter when first or after white space or listed punctuation.

    Everything else is lower-cased, so ``o'brien`` gives ``O'brien``, ``3m``
    stays ``3m`` and ``winston-salem`` gives ``Winston-Salem``.
    """
    return _capitalise_pieces(col, MODEL_DELIMITER_CLASS)


def title_case(col: Column) -> Column:
    """Upper-case a letter when first or after any character that is not a cased letter.

    ``o'brien`` gives ``O'Brien`` and ``3m post-it`` gives ``3M Post-It``.
    """
    return _capitalise_pieces(col, UNCASED_CLASS)


def is_padded(col: Column) -> Column:
    """True when a non-null value begins or ends with Unicode white space."""
    return col.rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$")
