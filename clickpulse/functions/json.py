"""JSON codecs of the two topics: event messages and per-batch counts messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.times import parse_event_time
from clickpulse.functions.values import to_decimal_number, to_long_exact
from clickpulse.schema import EVENT_FIELDS, ID_FIELDS, REPORT_TYPES

MALFORMED = "malformed"
NO_EVENT_TYPE = "no_event_type"

# Name of the object that ends the array in which a message is parsed.
_END = "#end"
# Every field is read as text: a JSON string as it is, any other JSON value by its JSON text.
_MESSAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*EVENT_FIELDS, _END]]))
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser would write 1.10 as 1.1, so numbers are parsed as strings between these noncharacters.
_OPEN, _CLOSE = "\ufffe", "\uffff"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# A colon behind a name and before a number; most messages have none.
_HAS_NUMBER = r':(?<=["\s]:)\s*+[-0-9]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _mark_numbers(value: Column) -> Column:
    """The JSON text with every number as a marked string; other texts stay as they are."""
    # Strings match first, so that digits within them are passed over.
    marked = F.regexp_replace(value, f"({_STRING})|({_NUMBER})(?=\\s*[,}}\\]])", f"$1{_OPEN}$2{_CLOSE}")
    marked = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    marked = F.replace(F.replace(marked, F.lit(_OPEN), F.lit(f'"{_OPEN}')), F.lit(_CLOSE), F.lit(f'{_CLOSE}"'))
    return F.when(value.rlike(_HAS_NUMBER), marked).otherwise(value)


def _unmark_numbers(text: Column) -> Column:
    """A field's text with numbers as they were sent, also those within a nested value."""
    plain = F.regexp_replace(text, f'"?{_OPEN}({_NUMBER}){_CLOSE}"?', "$1")
    return F.when(text.contains(_OPEN), plain).otherwise(text)


def parse_message_fields(value: Column | str) -> Column:
    """Struct of the nine event fields as text, null for bad JSON; numbers keep their text.

    The parser ignores what follows a value. So the value is parsed as the first element
    of an array that ends with a hash of the value, which a value cannot hold itself: anything
    after its end is then an error, a further element or a missing hash.
    """
    value = _col(value)
    end = F.xxhash64(value).cast("string")
    array = F.concat(F.lit("["), _mark_numbers(value), F.lit(f',{{"{_END}":"'), end, F.lit('"}]'))

    def fields(parsed: Column) -> Column:
        whole = (F.size(parsed) == 2) & (F.get(parsed, 1)[_END] == end) & F.get(parsed, 0).isNotNull()
        return F.when(whole, F.struct(*(_unmark_numbers(F.get(parsed, 0)[f]).alias(f) for f in EVENT_FIELDS)))

    return _let(F.from_json(array, _MESSAGE_SCHEMA, _JSON_OPTIONS), fields)


def message_problem(value: Column | str, fields: Column | str) -> Column:
    """Why a message cannot be counted, or null when it is accepted.

    ``malformed``: the value is null, empty, not JSON or JSON that is not an
    object. ``no_event_type``: an object without ``event_type`` or with a JSON null.
    """
    value, fields = _col(value), _col(fields)
    malformed = (
        value.isNull()
        | ~value.rlike(r"^\s*\{")
        | fields.isNull()
    )
    return F.when(malformed, F.lit(MALFORMED)).when(fields.getField("event_type").isNull(), F.lit(NO_EVENT_TYPE))


def typed_event_columns(fields: Column | str) -> list[Column]:
    """The nine fields typed, plus ``event_ts``; ids exact or null, bad prices null."""
    fields = _col(fields)
    cols = []
    for name in EVENT_FIELDS:
        text = fields.getField(name)
        if name in ID_FIELDS:
            cols.append(to_long_exact(text).alias(name))
        elif name == "price":
            cols.append(to_decimal_number(text).alias(name))
        else:
            cols.append(text.alias(name))
        if name == "event_time":
            cols.append(parse_event_time(text).alias("event_ts"))
    return cols


def encode_event_json(names: tuple[str, ...] | list[str] = tuple(EVENT_FIELDS)) -> Column:
    """An event row as a topic message: the named fields in order, all JSON strings,
    nulls as empty strings (``to_json`` would drop a null field otherwise)."""
    return F.to_json(F.struct(*[F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in names]))


def counts_json_agg(event_type: Column | str, count: Column | str) -> Column:
    """Aggregate: one JSON object per group mapping each event type to its count,
    keys in code-point order. The list holds one entry per distinct type of the
    group, so it stays small however many events were counted."""
    entries = F.collect_list(F.struct(_col(event_type).alias("k"), _col(count).cast("bigint").alias("v")))
    return F.to_json(F.map_from_entries(F.array_sort(entries)))


def _json_integer(parsed: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON integer within 64 bits, else 0."""
    item = F.try_variant_get(parsed, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(item) == "BIGINT", F.try_variant_get(item, "$", "bigint")).otherwise(F.lit(0))


def counts_fields(value: Column | str, types: tuple[str, ...] = REPORT_TYPES) -> Column:
    """Counts object to a struct with one field per type.

    A missing key, JSON null or a value that is not an integer gives 0; other keys are
    ignored. A value that is not one JSON object gives null, and so does an object with a
    repeated key.
    """
    value = _col(value)
    # Ended by a hash of the value, as in ``parse_message_fields``.
    end = F.xxhash64(value).cast("string")
    array = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), end, F.lit('"]')))

    def counts(parsed: Column) -> Column:
        whole = F.try_variant_get(parsed, "$[1]", "string") == end
        is_object = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")
        first = F.try_variant_get(parsed, "$[0]", "variant")
        return F.when(whole & is_object, F.struct(*(_json_integer(first, t).alias(t) for t in types)))

    return _let(array, counts)


def decode_counts_json(value: Column | str, types: tuple[str, ...] = REPORT_TYPES) -> list[Column]:
    """The fields of ``counts_fields`` as one column per type."""
    counts = counts_fields(value, types)
    return [counts.getField(t) for t in types]
