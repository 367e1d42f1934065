"""JSON serialization and deserialization of posts, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)

from feedpulse.functions.columns import evaluate_once
from feedpulse.functions.times import parse_iso_timestamp
from feedpulse.schemas import POST

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_TYPES = {field.name: field.dataType.simpleString() for field in POST}
_COUNT_COLUMNS = ("likes", "comments", "followers")
_TYPED_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _TYPES.items())

# Any JSON object matches this schema, so a corrupt record always indicates a syntax error.
_STRING_SCHEMA = ", ".join(f"{name} string" for name in _TYPES)

# Captures the text before the next unquoted number and the number itself, unless it is used as a key.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Matches the start of a string field in which the fast path may have reformatted a number.
_REFORMATTED_VALUE_PATTERN = r'^(?:-?\d++\.\d|"?-?Infinity|[\[{]|0\z)'


def encode_posts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Serialize each post from a registered account as a ``(topic, value)`` message.

    ``value`` is a UTF-8 JSON object containing all six fields, including nulls.
    """
    payload = to_json(struct(*POST.names), {"ignoreNullFields": "false"})
    routed = posts.select(*POST.names).join(accounts.select("team", "topic"), "team")
    return routed.select("topic", payload.cast("binary").alias("value"))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add the six post columns and ``is_object`` to each message. Never fails on malformed input.

    A value that is not exactly one UTF-8 JSON object yields six nulls. Within an object, a count
    that is not an integer or overflows its type makes only that field null.

    Nearly all messages are flat objects that match the post schema and are parsed once on the fast
    path. The rest use a slower fallback that distinguishes type mismatches from malformed JSON.
    """
    payload, parsed, marker, fallback = map(
        col, ("_text", "_plain", "_mark", "_careful")
    )
    string_fields = (parsed[name] for name in POST.names if name not in _COUNT_COLUMNS)
    maybe_reformatted = greatest(
        lit(False),
        *(regexp_like(x, lit(_REFORMATTED_VALUE_PATTERN)) for x in string_fields),
    )
    fast_path_ok = parsed.isNotNull() & parsed["fault"].isNull() & ~maybe_reformatted
    post = when(marker.isNull() & payload.isNotNull(), parsed.dropFields("fault"))
    post = post.when(
        _is_single_object(fallback, marker),
        _cast_post_fields(fallback["items"][0], marker),
    )
    return (
        messages.withColumn("_text", try_validate_utf8(col("value").cast("string")))
        .withColumn("_plain", _parse_flat_json(payload))
        # A payload cannot contain its own hash, so it cannot forge the fallback parser's marker.
        .withColumn(
            "_mark", when(~fast_path_ok, concat(lit("~"), sha2(payload, 256), lit("~")))
        )
        .withColumn(
            "_careful", when(marker.isNotNull(), _parse_wrapped_json(payload, marker))
        )
        .withColumn("_post", evaluate_once(post))
        .select(
            *messages.columns, "_post.*", col("_post").isNotNull().alias("is_object")
        )
    )


def with_event_time(posts: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into an ``event_time`` column, which is null if parsing fails."""
    return posts.withColumn(
        "event_time", evaluate_once(parse_iso_timestamp(col("timestamp")))
    )


def filter_valid_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop posts whose timestamp cannot be parsed."""
    return with_event_time(posts).filter(col("event_time").isNotNull())


def decode_valid_posts(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping only posts with a valid event time."""
    return filter_valid_event_time(decode_posts(messages))


def _parse_flat_json(payload: Column) -> Column:
    # from_json ignores anything after the first value. Requiring the first closing brace to be
    # the last byte rules out trailing content.
    is_flat = (
        octet_length(substring_index(payload, "}", 1)) == octet_length(payload) - 1
    )
    return when(
        is_flat,
        from_json(payload, f"{_TYPED_SCHEMA}, fault string", _STRICT_JSON_OPTIONS),
    )


def _parse_wrapped_json(payload: Column, marker: Column) -> Column:
    # Convert numbers to marked strings to preserve their format and distinguish them from quoted numbers.
    replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    items = regexp_replace(payload, lit(_NEXT_NUMBER), replacement)
    # The envelope exposes trailing content, which breaks the syntax, adds an item or hides the closing marker.
    wrapped = concat(lit('{"items":['), items, lit('],"closed":"'), marker, lit('"}'))
    envelope_schema = (
        f"items array<struct<{_STRING_SCHEMA}>>, closed string, fault string"
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_object(envelope: Column, marker: Column) -> Column:
    items = envelope["items"]
    is_well_formed = (envelope["closed"] == marker) & envelope["fault"].isNull()
    return is_well_formed & (size(items) == 1) & get(items, 0).isNotNull()


def _cast_post_fields(post: Column, marker: Column) -> Column:
    """Strip the fallback parser's markers from a post's fields and cast its counts to integers."""

    def cast_field(name: str) -> Column:
        value, quote = post[name], lit('"')
        if name in _COUNT_COLUMNS:
            digits = regexp_extract(value, r"~(-?\d+)~\w+~\z", 1)
            return when(value.startswith(marker), digits.try_cast(_TYPES[name]))
        for token in (concat(quote, marker), concat(marker, quote), marker):
            value = replace(value, token)
        return value

    return struct(*(cast_field(name).alias(name) for name in POST.names))
