"""Reading grading-callback parameters sent as a Python dict literal.

The feed sends ``passback_params`` as the text of a Python dict such as
``{'oauth_consumer_key': 'k1', 'lis_result_sourcedid': None}``.  The text is cut
into quoted strings and what stands between them, each part is rewritten as
JSON, and the result is parsed once.  A field is kept only when the dict itself
(not one inside it) has a string there.  ``None``, numbers and nested values
give null, as does text that is null, empty, unreadable or not a dict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.let import let

# The three grading-callback keys, in output order.
PASSBACK_FIELDS = ("oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url")

# Parts of a literal, in order: a complete single- or double-quoted string
# (backslash escapes allowed), text outside strings, or a stray quote.
# Together they cover the whole text; possessive repeats take any length.
_PART = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++|['"]"""

# Marks that stand for the quotes around a string until neighbours are joined.
_OPEN, _CLOSE = "\u0001", "\u0002"

# Escapes of Python strings in JSON.  Escaped backslashes come first, so that
# every backslash left starts an escape of its own.  Then come character codes in
# octal or with eight hexadecimal digits.
_BACKSLASH = (r"\\\\", r"\\u005c")
_ESCAPES = (
    (r"\\'", "'"),
    (r'(?<!\\)"', r'\\"'),
    (r"\\x([0-9a-fA-F]{2})", r"\\u00$1"),
    (r"\\\n", ""),
    (r"\\a", r"\\u0007"),
    (r"\\v", r"\\u000b"),
    (r'\\(?!["bfnrtu])', r"\\u005c"),
    (r"\t", r"\\t"),
)

_CODES = r"(?s)\\[0-7]{1,3}|\\U[0-9a-fA-F]{8}|\\.|[^\\]++"

# Text outside strings: punctuation, numbers, the three constants, and a string
# prefix at the end.  Anything else makes the literal unreadable.
_CODE = r"^(?:[\s{}\[\](),:+-]++|(?:None|True|False)\b|\d[\d.]*+(?:[eE][+-]?\d+)?|[uU]$)*+$"
_REWRITES = (
    (r"[uU]$", ""),
    (r"None", "null"),
    (r"True", "true"),
    (r"False", "false"),
    (r"\(", "["),
    (r"\)", "]"),
    (r"(\d)\.(?!\d)", "$1.0"),
    (r",(?=\s*+[}\]])", ""),
    (r"([{,]\s*+)([+-]?\d[\d.]*+)(\s*+:)", '$1"$2"$3'),
)


def _replace_all(text: Column, pairs) -> Column:
    for pattern, replacement in pairs:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _with_short_codes(text: Column) -> Column:
    """Octal and eight-digit character codes as JSON writes them: one or two codes of four digits."""

    def code(number: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.hex(number), 4, "0"))

    def short(piece: Column) -> Column:
        octal = code(F.conv(piece.substr(F.lit(2), F.lit(3)), 8, 10).cast("int"))
        number = F.conv(piece.substr(F.lit(3), F.lit(8)), 16, 10).cast("long")
        high, low = F.shiftright(number - 0x10000, 10) + 0xD800, (number - 0x10000).bitwiseAND(0x3FF) + 0xDC00
        pair = F.when(number < 0x10000, code(number)).otherwise(F.concat(code(high), code(low)))
        return F.when(piece.rlike(r"^\\[0-7]"), octal).when(piece.rlike(r"^\\U.{8}"), pair).otherwise(piece)

    pieces = F.transform(F.regexp_extract_all(text, F.lit(_CODES), 0), short)
    return F.when(text.rlike(r"\\[0-7U]"), F.array_join(pieces, "")).otherwise(text)


def _part_as_json(part: Column) -> Column:
    quoted = (F.length(part) > 1) & (part.startswith("'") | part.startswith('"'))
    inner = _with_short_codes(_replace_all(part.substr(F.lit(2), F.length(part) - 2), [_BACKSLASH]))
    inner = F.when(part.contains("\\") | part.contains('"') | part.contains("\t"), _replace_all(inner, _ESCAPES)).otherwise(inner)
    code = F.when(part.rlike(_CODE), _replace_all(part, _REWRITES))
    return F.when(quoted, F.concat(F.lit(_OPEN), inner, F.lit(_CLOSE))).otherwise(code)


def python_literal_as_json(text) -> Column:
    """The JSON text of a Python literal of dicts, lists, tuples, strings, numbers and constants.

    Null when something else stands outside the strings.  Adjacent strings are
    joined and trailing commas dropped, as Python does.
    """
    text = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\r\n\f"))
    parts = F.transform(F.regexp_extract_all(text, F.lit(_PART), 0), _part_as_json)

    def joined(parts: Column) -> Column:
        whole = F.when(~F.exists(parts, lambda p: p.isNull()), F.array_join(parts, ""))
        return _replace_all(whole, ((f"{_CLOSE}\\s*+{_OPEN}", ""), (f"[{_OPEN}{_CLOSE}]", '"')))

    return let(parts, joined)


# A dict of a few single-quoted strings and constants, without escapes, and without a
# field's name as a value: nearly all texts are so, and need no parsing.
_STRING = r"'[^'\\\x00-\x1f]*+'"
_VALUE = rf"(?!'(?:{'|'.join(PASSBACK_FIELDS)})'){_STRING}|None|True|False"
_PLAIN = rf"^\{{(?: *+{_STRING} *+: *+(?:{_VALUE}) *+(?:,|(?=\}}))){{0,16}}+ *+\}}\z"


def _plain_fields(pieces: Column) -> Column:
    """The fields of a plain text that was cut at its quotes; ``pieces`` has the last first, as the last value counts."""

    def field(key: str) -> Column:
        place = F.array_position(pieces, key).cast("int")  # counts from 1; before it come the colon and the value
        return F.when(F.trim(F.get(pieces, place - 2)) == ":", F.get(pieces, place - 3))

    return F.struct(*[field(key).alias(key) for key in PASSBACK_FIELDS])


def extract_passback(text) -> Column:
    """Struct of the three callback fields read from ``text``.

    The parsed value is bound once per row (a one-element ``transform`` acts as
    a ``let``), so it is not parsed again for every field that reads it.
    """

    def fields(parsed: Column) -> Column:
        # The parser stops after one value; within a list, anything after the dict shows.
        alone = F.size(parsed) == 1
        found = []
        for key in PASSBACK_FIELDS:
            value = F.get(parsed, F.lit(0)).getField(key)
            is_text = F.schema_of_variant(value) == "STRING"
            found.append(F.when(alone & is_text, value.cast("string")).alias(key))
        return F.struct(*found)

    # Of a key that the dict has twice, the last value counts, as in Python.
    schema = f"array<struct<{', '.join(f'{key}: variant' for key in PASSBACK_FIELDS)}>>"
    parsed = let(F.from_json(F.concat(F.lit("["), python_literal_as_json(text), F.lit("]")), schema), fields)
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_PLAIN), let(F.reverse(F.split(text, "'")), _plain_fields)).otherwise(parsed)


def with_passback_fields(df: DataFrame, text: str = "passback_params") -> DataFrame:
    """Add the three callback fields as columns of ``df``."""
    return df.select("*", extract_passback(text).alias("_pb")).select(
        *df.columns, *[F.col("_pb").getField(k).alias(k) for k in PASSBACK_FIELDS]
    )
