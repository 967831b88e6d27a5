"""JSON column expressions over response bodies, all evaluated on the JVM.

Bodies are parsed once into ``VARIANT`` values. Object keys of a variant are
kept sorted, so its JSON text is canonical: sorted keys, no white space and
numbers by value (``1.50`` prints as ``1.5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
#: JSON types of variant values that are no numbers.
_TYPE_NAMES = {"VOID": "null", "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_path(name: str) -> str:
    """JSON path of a top-level field; bracket form for unusual names."""
    if name.replace("_", "a").isalnum() and not name[0].isdigit():
        return f"$.{name}"
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


#: Stands behind a body while it is parsed.
END = "<end of body>"


def parse(body: Column | str) -> Column:
    """Parse JSON text into a variant; null for text that is not exactly one JSON value.

    The parser ignores what follows the first value. So the body is parsed as
    the first of two array elements, the second being a mark that only stands
    there if the body is a single value.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == END
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def field(v: Column | str, name: str) -> Column:
    """The variant value of a top-level field; SQL null when absent."""
    return F.try_variant_get(_col(v), field_path(name), "variant")


def is_object(v: Column | str) -> Column:
    """True when the variant value is a JSON object."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def search_records(v: Column | str) -> Column:
    """The ``items`` array of a search page object; null for other shapes."""
    return F.try_variant_get(_col(v), "$.items", "array<variant>")


def child_records(v: Column | str) -> Column:
    """Records of a child response: the body when it is an array, else the
    ``items`` array of an object; null for any other shape."""
    v = _col(v)
    return F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.try_variant_get(v, "$.items", "array<variant>"),
    )


def records(v: Column | str, stage: str) -> Column:
    """The records array of a response body for a stage (search or child)."""
    return search_records(v) if stage == "search" else child_records(v)


def value_type(x: Column) -> Column:
    """Variant type name as reported by ``schema_of_variant``."""
    return F.schema_of_variant(x)


def json_type(x: Column) -> Column:
    """JSON type of a variant value: null, object, array, string, boolean or number."""
    names = F.create_map(*(F.lit(part) for pair in _TYPE_NAMES.items() for part in pair))
    return F.coalesce(F.try_element_at(names, F.substring_index(value_type(x), "<", 1)), F.when(x.isNotNull(), "number"))


def field_types(v: Column | str) -> Column:
    """The fields of an object in the order of their names, each with its :func:`json_type`: ``array<struct<field,t>>``."""
    fields = F.map_entries(F.try_variant_get(_col(v), "$", "map<string,variant>"))
    return F.transform(fields, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("t")))


def text(v: Column | str, name: str) -> Column:
    """Payload field as text: strings as is, numbers by value (integral ones as
    digits), booleans ``true``/``false``, objects and arrays as canonical JSON,
    JSON null and absent fields as null."""
    return F.try_variant_get(_col(v), field_path(name), "string")


def key_text(v: Column | str, name: str) -> Column:
    """Key field as text: JSON strings as is, integral numbers as digits,
    anything else null."""
    t = value_type(field(v, name))
    keep = (t == "STRING") | t.isin(*_INTEGRAL_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(keep, text(v, name))


def number(v: Column | str, name: str) -> Column:
    """JSON number as double; null for absent fields and non-numbers."""
    t = value_type(field(v, name))
    numeric = t.isin(*_INTEGRAL_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(_col(v), field_path(name), "double"))


def boolean(v: Column | str, name: str) -> Column:
    """JSON boolean; null for absent fields and other types."""
    t = value_type(field(v, name))
    return F.when(t == "BOOLEAN", F.try_variant_get(_col(v), field_path(name), "boolean"))


def is_true(v: Column | str, name: str) -> Column:
    """True only when the field holds JSON ``true``."""
    return F.coalesce(boolean(v, name), F.lit(False))


def canonical(x: Column) -> Column:
    """Canonical JSON text of a variant value; JSON null and SQL null give null."""
    return F.when(~F.is_variant_null(x), F.to_json(x))


def text_map(v: Column | str) -> Column:
    """An object record as ``map<string,string>`` of its fields' text values."""
    return F.try_variant_get(_col(v), "$", "map<string,string>")


def payload_identity(v: Column | str, exclude: tuple[str, ...] = ()) -> Column:
    """A string identifying an object record by the text of its fields.

    Fields named in ``exclude`` (parent keys stamped over the payload) do not
    take part; values are compared as text, so ``1`` and ``"1"`` are equal, and
    a null field equals an absent one.
    """
    m = F.map_filter(text_map(v), lambda _, value: value.isNotNull())
    if exclude:
        names = F.array(*[F.lit(n) for n in exclude])
        m = F.map_filter(m, lambda k, _: ~F.array_contains(names, k))
    return F.to_json(F.array_sort(F.map_entries(m)))
