"""Column expressions for raw chat events.

A raw event is one line of text that normally holds one JSON object. The
expressions here parse it once with ``from_json``. A bad line never fails a job:
it is flagged instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level keys read from every event. Nested objects (the edited message of
# a message_changed event, the item of a reaction) are deliberately not read.
EVENT_FIELDS = ("type", "subtype", "channel", "user", "text", "ts", "event_ts")

MESSAGE_TYPE = "message"

_BLANK_PATTERN = "(?U)^\\s*$"

# A number, true or false as the value of an event field. Inside a JSON string the
# quotes around the name would be escaped, so only real fields are found.
_SPACE = "[ \t\r\n]*"
_BARE_VALUE = (
    f'("(?:{"|".join(EVENT_FIELDS)})"{_SPACE}:{_SPACE})'
    f"(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)(?={_SPACE}[,}}])")
# Such a value is parsed as a string that starts with these control characters.
_BARE = "\x01\x02"
_BARE_AS_STRING = r'$1"\\u0001\\u0002$2"'


def written(field: Column) -> Column:
    """A field parsed from a raw line as that line has it: without the mark of a bare value."""
    return F.when(field.startswith(_BARE), F.substring(field, len(_BARE) + 1, F.length(field))).otherwise(field)


def event_schema(extra: T.StructType | None = None) -> T.StructType:
    """Schema for ``from_json``: the event fields as strings."""
    fields = [T.StructField(name, T.StringType()) for name in EVENT_FIELDS]
    if extra is not None:
        known = set(EVENT_FIELDS)
        fields += [f for f in extra.fields if f.name not in known]
    return T.StructType(fields)


def parse_event(value: Column | str, extra: T.StructType | None = None) -> Column:
    """Parse a raw line into a struct of its top-level fields.

    Strings come out unchanged. Numbers and other JSON values come out as their
    JSON text, exactly as written (``5.10`` becomes ``"5.10"``); missing keys are
    null. ``named`` tells whether the type is a string. A line that is not
    exactly one JSON object gives a null struct.
    """
    v = F.col(value) if isinstance(value, str) else value
    bare = F.btrim(v, F.lit(" \t\r\n"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    texts = F.regexp_replace(v, F.lit(_BARE_VALUE), F.lit(_BARE_AS_STRING))
    # As the only element of an array, an object can have nothing before or after it.
    alone = F.from_json(F.concat(F.lit("["), texts, F.lit("]")), T.ArrayType(event_schema(extra)), strict)
    one = F.get(F.filter(F.array(alone), lambda found: F.size(found) == 1), F.lit(0))
    # Unless the line itself closes that array. Then it can't be a field's value.
    inside = F.from_json(F.concat(F.lit('{"line":'), v, F.lit("}")), T.StructType([T.StructField("line", T.StringType())]), strict)
    whole = F.when(F.regexp_like(v, F.lit(f"}}{_SPACE}]")), inside["line"].isNotNull()).otherwise(F.lit(True))

    def clean(found: Column) -> Column:
        nested = F.regexp_like(found["type"], F.lit("^[\\[{]")) & F.regexp_like(v, F.lit(f'"type"{_SPACE}:{_SPACE}[\\[{{]'))
        return F.struct(
            *(written(found[name]).alias(name) for name in EVENT_FIELDS),
            *(found[f.name].alias(f.name) for f in event_schema(extra).fields[len(EVENT_FIELDS):]),
            (found["type"].isNotNull() & ~found["type"].startswith(_BARE) & ~nested).alias("named"))

    return F.when(bare.startswith("{") & bare.endswith("}") & whole, F.get(F.transform(one, clean), F.lit(0)))


def is_blank(value: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_like(v, F.lit(_BLANK_PATTERN))


def is_corrupt(value: Column | str, parsed: Column | str) -> Column:
    """True for a non-blank line that is not one JSON object.

    Truncated JSON, top-level arrays and scalars (numbers, strings, ``true``,
    ``null``) are corrupt; blank lines and valid objects of any type are not.
    """
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return ~is_blank(value) & p.isNull()


def is_message(parsed: Column | str, event_type: str = MESSAGE_TYPE) -> Column:
    """True for a parsed object whose ``type`` equals ``event_type`` exactly
    (case matters) and whose ``text`` is present and not null."""
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.coalesce((p["type"] == F.lit(event_type)) & p["text"].isNotNull(), F.lit(False))


def epoch_seconds_to_timestamp(ts: Column | str) -> Column:
    """A ``ts`` string of epoch seconds with a fraction as a UTC timestamp.

    Unreadable values give null rather than an error. Microsecond precision
    is kept by scaling the decimal value, not by going through a double.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = t.try_cast("decimal(24,6)")
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(1000000)).try_cast("long"))
