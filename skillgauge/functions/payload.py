"""JSON payloads: decoding file bytes, telling one valid JSON value from anything else,
and rendering a payload as the lower-case text that keywords are searched in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a NULL payload, as a Python ``str(None)`` would render it.
NULL_PAYLOAD_TEXT = "None"

# JSON as the standard has it, with strings and numbers of any length.
STRICT_JSON = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def utf8_text(content: Column) -> Column:
    """Decoded text of file bytes, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def is_single_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, white space around it allowed.

    The text is parsed inside both an array and an object, whose items are kept as text:
    anything after the value breaks at least one of them. NULL text gives false, and the
    length of strings and numbers does not matter.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce(F.size(in_array) == 1, F.lit(False)) & F.coalesce(F.size(in_object) == 1, F.lit(False))


def wrap_raw_text(text: Column) -> Column:
    """``{"raw_text": text}`` as JSON text."""
    return F.to_json(F.struct(text.alias("raw_text")))


def json_or_wrapped(text: Column) -> Column:
    """``text`` as it stands when it is one valid JSON value, else ``{"raw_text": text}``."""
    return F.when(is_single_json(text), text).otherwise(wrap_raw_text(text))


def parsed_json(text: Column) -> Column:
    """The first JSON value of ``text`` as a VARIANT; NULL for text that does not start with one.

    Strings may have any length, where ``try_parse_json`` stops at 20 million characters. A
    VARIANT itself holds up to 128 MB.
    """
    return F.from_json(text, "variant", STRICT_JSON)


def lower_json(text: Column) -> Column:
    """JSON text with its keys and strings lower-cased as if they stood alone.

    How a capital sigma is lower-cased depends on the letters around it, and the ``n`` of an
    escaped line break is none of them. A control character, which JSON text never holds, keeps
    them apart in the meantime.
    """
    apart = F.regexp_replace(text, r"(\\(?:u[0-9a-fA-F]{4}|[^u]))", "$1\u0001")
    return F.replace(F.lower(apart), F.lit("\u0001"), F.lit(""))


def search_text_of(payload: Column) -> Column:
    """Lower-cased JSON rendering of a Bronze payload.

    A valid payload is rendered as its own value, anything else as ``{"raw_text": ...}``,
    a NULL one as ``{"raw_text": "None"}``. Non-ASCII characters stay literal and control
    characters are escaped, so a newline is the two characters backslash and n and a
    phrase never matches across lines.
    """
    return lower_json(
        F.when(payload.isNull(), wrap_raw_text(F.lit(NULL_PAYLOAD_TEXT))).otherwise(
            F.when(is_single_json(payload), F.coalesce(F.to_json(parsed_json(payload)), payload)).otherwise(
                wrap_raw_text(payload)
            )
        )
    )
