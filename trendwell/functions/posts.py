"""Column expressions that decode one landed message value into post fields.

A message value is a JSON document.  It is parsed once with ``from_json``
against a narrow schema whose top-level fields are VARIANT, so a field of an
unexpected JSON type never fails the whole record and each field's JSON type
can be checked exactly ("is a string", "is a non-empty array").  Catalyst prunes
the fields a query does not use from the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# The top-level fields any summary reads.  VARIANT keeps each field's JSON type.
MESSAGE_FIELDS = (
    "text variant, id variant, created_at variant, lang variant, user variant, "
    "entities variant, `delete` variant, `limit` variant, " + CORRUPT + " string"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
}

# created_at as the sample endpoint writes it, e.g. "Mon Mar 02 00:17:44 +0000 2026".
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
CREATED_AT_PATTERN = "MMM dd HH:mm:ss xx yyyy"


def parse_message(value: Column) -> Column:
    """The parsed struct of a message value; null for null, empty or blank values."""
    return F.from_json(value, MESSAGE_FIELDS, JSON_OPTIONS)


# JSON's white space: what may come before a document.
JSON_WHITESPACE = " \t\r\n"


def is_object(parsed: Column) -> Column:
    """True when the value parsed as one JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_one_document(value: Column) -> Column:
    """True when the value holds one JSON document and nothing after it.

    ``from_json`` stops after the first complete document; as the only element of an
    array, the value is read to its end.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def object_of(value: Column, parsed: Column) -> Column:
    """``parsed`` when ``value`` is exactly one JSON object, else null."""
    return F.when(is_object(parsed) & is_one_document(value), parsed)


def json_type(v: Column) -> Column:
    """The JSON type of a variant, as Spark names it ('STRING', 'BIGINT', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    """The string held by a variant, or null when it holds any other JSON type."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def as_integer(v: Column) -> Column:
    """The integer held by a variant, or null when it holds any other JSON type."""
    return F.when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def has_key(parsed: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return parsed[key].isNotNull()


def message_kind(parsed: Column) -> Column:
    """'bad', 'delete', 'limit' or 'post'."""
    return (
        F.when(~is_object(parsed) | parsed.isNull(), F.lit("bad"))
        .when(has_key(parsed, "delete"), F.lit("delete"))
        .when(has_key(parsed, "limit"), F.lit("limit"))
        .otherwise(F.lit("post"))
    )


def is_post(parsed: Column) -> Column:
    """True for an object with neither a 'delete' nor a 'limit' key."""
    return is_object(parsed) & ~has_key(parsed, "delete") & ~has_key(parsed, "limit")


def reason_not_object(value: Column) -> Column:
    """Why a value known not to be a JSON object is bad: 'null', 'unparsable' or 'not_object'.

    A value starting like an object that still is not one has text after it.
    """
    starts_as_object = F.startswith(F.ltrim(value, F.lit(JSON_WHITESPACE)), F.lit("{"))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.try_parse_json(value).isNull() | starts_as_object, F.lit("unparsable"))
        .otherwise(F.lit("not_object"))
    )


def bad_reason(value: Column, parsed: Column) -> Column:
    """Why a value is not a JSON object; null for objects.

    The second, full parse runs only for the rare values the narrow parse rejected.
    """
    return F.when(~is_object(parsed) | parsed.isNull(), reason_not_object(value))


def post_text(parsed: Column) -> Column:
    """Top-level ``text`` when it is a JSON string."""
    return as_string(parsed["text"])


def post_lang(parsed: Column) -> Column:
    """Top-level ``lang`` when it is a JSON string."""
    return as_string(parsed["lang"])


def post_id(parsed: Column) -> Column:
    """Top-level integer ``id``."""
    return as_integer(parsed["id"])


def screen_name(parsed: Column) -> Column:
    """``user.screen_name`` when ``user`` is an object and the name a string."""
    return as_string(F.variant_get(parsed["user"], "$.screen_name", "variant"))


def user_id(parsed: Column) -> Column:
    """``user.id`` when ``user`` is an object and the id an integer."""
    return as_integer(F.variant_get(parsed["user"], "$.id", "variant"))


def deleted_status_id(parsed: Column) -> Column:
    """``delete.status.id`` of a delete notice."""
    return as_integer(F.variant_get(parsed["delete"], "$.status.id", "variant"))


def has_hashtags(parsed: Column) -> Column:
    """True when ``entities.hashtags`` is a non-empty array."""
    tags = F.variant_get(parsed["entities"], "$.hashtags", "variant")
    return F.coalesce(json_type(tags).startswith("ARRAY") & F.variant_get(tags, "$[0]", "variant").isNotNull(), F.lit(False))


def first_hashtag_text(parsed: Column) -> Column:
    """Text of the first hashtag entry when the list is non-empty and the text a string."""
    return as_string(F.variant_get(parsed["entities"], "$.hashtags[0].text", "variant"))


def hashtag_texts(parsed: Column) -> Column:
    """Texts of all hashtag entries in order, null where an entry has no string text.

    Null when ``entities.hashtags`` is absent or not an array.
    """
    tags = F.try_variant_get(parsed["entities"], "$.hashtags", "array<variant>")
    return F.transform(tags, lambda t: as_string(F.variant_get(t, "$.text", "variant")))


def hashtag_count(parsed: Column) -> Column:
    """Number of entries of ``entities.hashtags`` when it is an array, else null."""
    return F.size(F.try_variant_get(parsed["entities"], "$.hashtags", "array<variant>"))


def kept_hashtag(first_text: Column, min_chars: int = 4) -> Column:
    """The first hashtag when it has at least ``min_chars`` code points."""
    return F.when(F.length(first_text) >= min_chars, first_text)


def created_at(parsed: Column) -> Column:
    """``created_at`` read as UTC; null when absent or not in the endpoint's format."""
    raw = as_string(parsed["created_at"])
    return F.when(
        raw.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(raw, 5, 100), F.lit(CREATED_AT_PATTERN)),
    )
