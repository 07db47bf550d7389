"""Catalog topic messages: UTF-8 JSON objects keyed by item id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schemas import CATALOG_TOPIC_FIELDS


def json_text(message: Column, variant: Column, name: str) -> Column:
    """A top-level field's text, numbers as written: a VARIANT keeps neither trailing zeros nor exponents.

    Only where the field is a JSON number is its text looked up in the message, past objects and lists inside it.
    """
    value = F.try_variant_get(variant, f"$.{name}", "string")
    kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))
    own = F.regexp_extract(message, r"(?s)^\s*\{(.*)\}\s*$", 1)
    for _ in range(3):
        own = F.regexp_replace(own, r"\{[^{}]*\}|\[[^\[\]]*\]", "null")
    written = F.regexp_extract(own, f'(?s)^.*"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = F.when(written.try_cast("double") == value.try_cast("double"), written)
    return F.when(value.rlike("^-?[0-9]") & ~kind.isin("STRING"), F.coalesce(same, value)).otherwise(value)


def parse_catalog_message(
    df: DataFrame,
    value: str = "value",
    fields: Sequence[str] = CATALOG_TOPIC_FIELDS,
    with_shape: bool = False,
) -> DataFrame:
    """Add the fields of a catalog message value to each row.

    The value is parsed once into a VARIANT column, from which ``item_id`` is
    read when it is a JSON string (NULL otherwise) and each requested field as
    text: strings as they are, numbers as their JSON text, a missing or null
    field NULL.  Field names are case-sensitive, and of a repeated field the last
    one holds, which is a setting of the session and is switched on here.  With ``with_shape`` the rows
    also get ``is_object`` (the value is a JSON object) and ``item_id_type``
    (the JSON type of item_id), which quarantine reports need.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("_variant", F.try_parse_json(F.col(value).cast("string")))
    id_type = F.schema_of_variant(F.try_variant_get(F.col("_variant"), "$.item_id", "variant"))
    extra = []
    if with_shape:
        extra = [
            F.coalesce(F.schema_of_variant(F.col("_variant")).startswith("OBJECT"), F.lit(False)).alias("is_object"),
            id_type.alias("item_id_type"),
        ]
    text = F.col(value).cast("string")
    return parsed.select(
        *[c for c in df.columns if c != "item_id" and c not in fields],
        *extra,
        F.when(id_type == "STRING", F.try_variant_get(F.col("_variant"), "$.item_id", "string")).alias("item_id"),
        *[json_text(text, F.col("_variant"), name).alias(name) for name in fields],
    )


def decode_json(value, schema):
    """UTF-8 JSON bytes or text to a struct of ``schema``; absent fields and unparsable values give NULLs."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), schema)
