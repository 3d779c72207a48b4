"""Typed extraction of JSON message fields.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``:
NULL for anything that is not well-formed JSON).  A field is then taken
only when its JSON type matches the declared one: an integer field must
hold a JSON integer within the column's range, a text field a JSON string.
Everything stays in JVM expressions -- no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_object(df: DataFrame, text: Column, name: str = "__v") -> DataFrame:
    """Add ``name``: the VARIANT of a complete JSON object, NULL for any other text.

    Where an object repeats a name, its last value counts.  Spark refuses such
    objects unless a setting allows them, which it reads when a column is added.

    The parser stops after the first value, so text that follows an object would go
    unnoticed.  Only one whole value fits both inside brackets and inside braces.
    """
    conf, key = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))),
                                   "$.v", "variant")
        whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        return df.withColumn(name, F.when(text.rlike(r"^[ \t\r\n]*\{") & whole, inside))
    finally:
        conf.set(key, before)


def json_path(*names: str) -> str:
    """A variant path for nested keys that may hold '-' or other symbols."""
    return "$" + "".join("['" + n.replace("'", "\\'") + "']" for n in names)


def typed_field(v: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` when its JSON type fits ``spark_type``.

    ``int``/``bigint``: a JSON integer within range; ``string``: a JSON
    string.  Missing, JSON null or mistyped values give NULL.
    """
    raw = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(raw)
    if spark_type in ("int", "bigint", "smallint", "tinyint"):
        return F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, path, spark_type))
    if spark_type == "string":
        return F.when(kind == F.lit("STRING"), F.try_variant_get(v, path, "string"))
    raise ValueError(f"unsupported field type {spark_type}")

