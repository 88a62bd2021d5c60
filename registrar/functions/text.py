"""Column expressions for names, e-mail addresses and statement texts.

All of them are built-in Spark expressions (no Python UDF), so they stay inside
whole-stage code generation.

Case mapping: Spark's ``lower``/``upper`` apply Unicode *full* case mapping
(``'ß'`` upper-cases to ``'SS'``, ``'İ'`` lower-cases to two characters, a final
capital sigma becomes ``'ς'``). The records use the *simple*, one-to-one
mapping, so the few characters whose full mapping differs are routed around
Spark's functions with ``translate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (the White_Space property), tabs and no-break
# spaces included.
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}]+"

# A well-formed address: dot-separated local parts of a-z, 0-9, _ % + -, an
# '@', then two or more dot-separated domain labels of a-z, 0-9 and -.
EMAIL_PATTERN = r"\A[a-z0-9_%+-]+(\.[a-z0-9_%+-]+)*@[a-z0-9-]+(\.[a-z0-9-]+)+\z"


def _full_upper_exceptions() -> tuple[str, str]:
    """Characters whose full upper-case form is longer than one character.

    Returns them with their simple upper-case form (the one-character title
    case form where there is one, else the character itself).
    """
    source, target = [], []
    for code in range(0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        if len(char.upper()) > 1:
            title = char.title()
            source.append(char)
            target.append(title if len(title) == 1 else char)
    return "".join(source), "".join(target)


_UPPER_SOURCE, _UPPER_TARGET = _full_upper_exceptions()
# Private-use placeholders have no case, so upper() leaves them alone.
_PLACEHOLDERS = "".join(chr(0xE000 + i) for i in range(len(_UPPER_SOURCE)))

# Lower-case exceptions: capital I with dot above (full form is two characters)
# and capital sigma (full mapping depends on the position in the word).
_LOWER_SOURCE = "İΣ"
_LOWER_TARGET = "iσ"


def simple_lower(col: Column) -> Column:
    """Lower-case with the one-to-one Unicode mapping."""
    return F.lower(F.translate(col, _LOWER_SOURCE, _LOWER_TARGET))


def simple_upper(col: Column) -> Column:
    """Upper-case with the one-to-one Unicode mapping."""
    protected = F.translate(col, _UPPER_SOURCE, _PLACEHOLDERS)
    return F.translate(F.upper(protected), _PLACEHOLDERS, _UPPER_TARGET)


def collapse_spaces(col: Column) -> Column:
    """Each white-space run becomes one space and the ends are trimmed."""
    return F.trim(F.regexp_replace(col, WHITE_SPACE_RUN, " "))


def normalize_name(col: Column) -> Column:
    """Collapse white space, trim, lower-case, then capitalise each word.

    Words are split on spaces only, so ``'kel-DORA'`` gives ``'Kel-dora'``.
    An empty result becomes NULL.
    """
    collapsed = collapse_spaces(col)
    lowered = simple_lower(F.nullif(collapsed, F.lit("")))
    words = F.split(lowered, " ")
    capitalised = F.transform(
        words, lambda w: F.concat(simple_upper(F.substr(w, F.lit(1), F.lit(1))), F.substr(w, F.lit(2)))
    )
    return F.array_join(capitalised, " ")


def name_key(col: Column) -> Column:
    """Case- and padding-insensitive comparison key of a name (NULL if blank)."""
    return simple_lower(normalize_name(col))


def clean_email(col: Column) -> Column:
    """Trim spaces, lower-case, and keep the address only if well formed."""
    candidate = simple_lower(F.trim(col))
    return F.when(candidate.rlike(EMAIL_PATTERN), candidate)


def email_slug(normalized_name: Column) -> Column:
    """Local part built from a name: runs outside a-z0-9 become one dot.

    Leading and trailing dots are removed; an empty slug is NULL.
    """
    dotted = F.regexp_replace(simple_lower(normalized_name), "[^a-z0-9]+", ".")
    stripped = F.regexp_replace(dotted, r"^\.+|\.+$", "")
    return F.nullif(stripped, F.lit(""))


def _half(col: Column) -> Column:
    return F.floor(col / F.lit(2)).cast("long")


def utf16_units(text: Column) -> Column:
    """The UTF-16LE encoding of a text (two bytes per code unit)."""
    return F.encode(text, "UTF-16LE")


def utf16_trimmed_bytes(text: Column) -> Column:
    """Byte length of the UTF-16LE encoding of the text without trailing spaces."""
    return F.octet_length(F.encode(F.rtrim(text), "UTF-16LE"))


def utf16_statement(
    units: Column, trimmed_bytes: Column, start_offset: Column, end_offset: Column
) -> Column:
    """Cut a statement out of a batch text by UTF-16 byte offsets.

    ``units`` and ``trimmed_bytes`` come from ``utf16_units`` and
    ``utf16_trimmed_bytes`` of the text, so a text shared by many requests is
    encoded once. Offsets count two bytes per UTF-16 code unit; the end is
    inclusive and -1 means the end of the text without trailing spaces.
    Characters outside the Basic Multilingual Plane count as two units; a
    surrogate half left alone by the cut becomes U+FFFD. The result is empty
    when the start lies past the end and NULL when an offset is NULL.
    """
    end = F.when(end_offset == F.lit(-1), trimmed_bytes).otherwise(end_offset)
    first_unit = _half(start_offset)
    unit_count = _half(end - start_offset) + F.lit(1)
    piece = F.substr(units, first_unit * 2 + 1, F.greatest(unit_count, F.lit(0)) * 2)
    size = F.octet_length(piece)
    lone_low_first = (size >= 2) & F.hex(F.substr(piece, F.lit(2), F.lit(1))).isin(
        "DC", "DD", "DE", "DF"
    )
    lone_high_last = (size >= 2) & F.hex(F.substr(piece, F.lit(-1), F.lit(1))).isin(
        "D8", "D9", "DA", "DB"
    )
    drop_first = F.when(lone_low_first, F.lit(2)).otherwise(F.lit(0))
    drop_last = F.when(lone_high_last, F.lit(2)).otherwise(F.lit(0))
    core = F.substr(piece, drop_first + 1, F.greatest(size - drop_first - drop_last, F.lit(0)))
    replacement = "\ufffd"
    cut = F.concat(
        F.when(lone_low_first, F.lit(replacement)).otherwise(F.lit("")),
        F.decode(core, "UTF-16LE"),
        F.when(lone_high_last, F.lit(replacement)).otherwise(F.lit("")),
    )
    missing = start_offset.isNull() | end_offset.isNull() | units.isNull()
    return F.when(missing, F.lit(None)).otherwise(cut)


# A statement read from left to right: strings in single quotes (a doubled quote
# stays inside, an open one runs to the end), comments up to the end of the line,
# and whatever lies between. Possessive, so that long strings need no stack.
_WORD_BEFORE = r"(?<=[\p{L}\p{N}_])"
_STATEMENT_PARTS = (
    rf"(?:(?!{_WORD_BEFORE})N)?'[^']*+(?:''[^']*+)*+(?:'|\z)"
    r"|--[^\n]*+"
    rf"|(?:[^'N-]|N(?!')|{_WORD_BEFORE}N|-(?!-))++"
)
_NUMBER = r"(?<![\p{L}_0-9])[0-9]++(?![\p{L}_])"


def statement_shape(statement: Column) -> Column:
    """A SQL statement with its literals, comments and spacing taken out.

    Strings and numbers become ``?`` and a list of them one ``?``, so that
    statements that differ only in their values are equal. Case stays.
    """
    parts = F.transform(
        F.regexp_extract_all(statement, F.lit(_STATEMENT_PARTS), F.lit(0)),
        lambda part: F.when(part.startswith("'") | part.startswith("N'"), "?")
        .when(part.startswith("--"), " ")
        .otherwise(part),
    )
    numbers = F.regexp_replace(F.array_join(parts, ""), _NUMBER, "?")
    return F.regexp_replace(collapse_spaces(numbers), r"\?(?: ?, ?\?)++", "?")
