"""Expressions for reading and rewriting schemaless JSON objects.

A parsed row stores its fields in the ``document`` variant column. The rare fields that a variant cannot
represent losslessly go in the ``oversized`` map instead. Field names are case-sensitive. Both columns
keep their fields sorted, so equivalent JSON objects can be serialized to the same string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace and numbers as defined by the JSON grammar.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Maps each SQL type a parsed value can have to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def field(name: str) -> Column:
    """Return a field of ``document`` as a variant, or null if it is missing."""
    return F.try_variant_get("document", f"$.{name}", "variant")


def fields(without: Iterable[str] = ()) -> Column:
    """Return the fields of ``document`` as a map from name to variant, excluding those in ``without``."""
    field_map = F.try_variant_get("document", "$", "map<string,variant>")
    excluded_names = list(without)
    return (
        F.map_filter(field_map, lambda name, _: ~name.isin(excluded_names))
        if excluded_names
        else field_map
    )


def text_field(name: str) -> Column:
    """Return a string field's value, or the JSON text of any other type; null if missing or JSON null."""
    variant_sql = f"try_variant_get(document, '$.{name}', 'string')"
    oversized_sql = f"try_element_at(oversized, '{name}')"
    return F.expr(f"coalesce({variant_sql}, {oversized_sql}.text)")


def string_field(name: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    sql_type = F.coalesce(
        F.schema_of_variant(field(name)), F.upper(oversized_field(name)["json_type"])
    )
    return F.when(sql_type == "STRING", text_field(name))


def literal_text_field(name: str) -> Column:
    """Like :func:`text_field`, but append ``.0`` to whole numbers that were written with a decimal point."""
    # Integer literals are only parsed as DECIMAL when they have at least 19 digits.
    had_fraction = F.schema_of_variant(field(name)).rlike(
        r"\ADECIMAL\(([0-9]|1[0-8]),0\)"
    )
    return F.concat(text_field(name), F.when(had_fraction, ".0").otherwise(""))


def integer_field(name: str) -> Column:
    """Extract a field's integer literal (quoted or not, leading zeros allowed), or an empty string if it is not one."""
    return F.regexp_extract(literal_text_field(name), r"\A-?[0-9]+\z", 0)


def extract_json_number(text: Column | str) -> Column:
    """Return the text without surrounding spaces if it is a JSON number, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A *({NUMBER_PATTERN}) *\z", 1)


def canonicalize(value: Column | str) -> Column:
    """Round-trip a variant or map of variants through JSON to sort keys and normalize numbers (1e2 equals 100)."""
    return F.try_parse_json(F.to_json(value))


def oversized_field(name: Column | str) -> Column:
    """Return an entry of ``oversized``, or null if the field is missing or not oversized.

    Avoids subscript access because Spark 4.1 fails when pruning multiple subscripts through a generator.
    """
    return F.try_element_at("oversized", F.lit(name))


def oversized_members() -> Column:
    """Return the oversized fields as an array of ``"name":value`` strings."""
    return F.transform(F.map_values("oversized"), lambda serialized: serialized.member)


def to_json_object(value: Column | str, *extra_members: Column) -> Column:
    """Serialize a variant object or map to JSON, adding extra ``"name":value`` strings or arrays of them."""
    object_body = F.regexp_extract_all(F.to_json(value), F.lit(r"(?s)\A\{(.+)\}\z"))
    return F.concat(
        F.lit("{"), F.concat_ws(",", *extra_members, object_body), F.lit("}")
    )


def explode_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode each document into one row per top-level field. An empty object yields one row with nulls.

    Adds ``position``, ``field`` (the name), ``json_type``, ``json_text``, ``text`` (see :func:`text_field`),
    ``members`` (the member count) and ``content`` (the variant value, null for oversized fields).
    """
    variant_entries = F.transform(
        F.map_entries(fields()), lambda kv: _entry(kv.key, kv.value, F.lit(None))
    )
    oversized_entries = F.transform(
        F.map_entries("oversized"), lambda kv: _entry(kv.key, F.lit(None), kv.value)
    )
    type_map_sql = ", ".join(
        f"'{name[:4]}', '{json_type}'" for name, json_type in _JSON_TYPES.items()
    )
    content_exprs = {
        "json_type": f"map({type_map_sql})[left(schema_of_variant(content), 4)]",
        "json_text": "to_json(content)",
        "text": "try_variant_get(content, '$', 'string')",
        "members": """coalesce(array_size(map_keys(try_variant_get(content, '$', 'map<string,variant>'))),
                               array_size(try_variant_get(content, '$', 'array<variant>')))""",
    }
    entries = F.posexplode_outer(
        F.concat(variant_entries, F.coalesce(oversized_entries, F.array()))
    )
    return (
        parsed_df.select("*", entries.alias("position", "_entry"))
        .select("*", "_entry.*")
        .withColumns(
            {
                name: F.expr(f"coalesce(_spelled.{name}, {expr})")
                for name, expr in content_exprs.items()
            }
        )
        .drop("document", "oversized", "_entry", "_spelled")
    )


def _entry(name: Column, content: Column, serialized: Column) -> Column:
    return F.struct(
        name.alias("field"), content.alias("content"), serialized.alias("_spelled")
    )
