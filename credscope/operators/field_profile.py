"""Which fields the capture files of a drop carry, and with what kind of value.

Only an object's own fields and the kinds of their values matter, so the text of
every string value is cut out before parsing.  What is left is small, even for a
file with a very long list, and an empty value is sure to have been a string.
Strings that JSON doesn't allow stay as they are, so that parsing still refuses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.functions.record_json import BYTE_ORDER_MARK, STRICT_JSON, SCALAR_FIELDS
from credscope.operators.files import distinct_listing, file_number
from credscope.schemas import CHILD_KINDS

LOADED_FIELDS = ("id", *SCALAR_FIELDS, *CHILD_KINDS)

_PLAIN = r'[^"\\\x00-\x1f]*+'
_BODY = _PLAIN + r'(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})' + _PLAIN + ")*+"
_NAME_AND_STRING = rf'("{_BODY}"[ \t\r\n]*+:[ \t\r\n]*+)?+(?:(")(?:{_BODY})("))?+'
"""A field name with its colon, if there is one, and a string value, if one follows."""


def _outline(text: Column) -> Column:
    """JSON text with every string value emptied; field names stay."""
    return F.regexp_replace(text, _NAME_AND_STRING, "$1$2$3")


def _value_type(value: Column) -> Column:
    """The kind of a value, from its text in an outline."""
    first = F.substring(value, 1, 1)
    return F.when(value.isNull(), "null").when(value == "", "string").when(first == "[", "array").when(first == "{", "object") \
        .when(first.isin("t", "f"), "boolean").otherwise("number")


def drop_field_profile(record_files: DataFrame) -> DataFrame:
    """(field, value_type, files, loaded): files in which a field has a value of a kind.

    Counts numbered files that hold exactly one JSON object in UTF-8, whether or
    not they would load.  A field repeated in an object counts once, with its
    last value.  ``loaded`` tells whether the loader reads the field.
    """
    numbered = record_files.select("filename", file_number().alias("file_no"), "content").where("file_no is not null")
    text = F.col("content").cast("string")
    readable = distinct_listing(numbered).where(F.is_valid_utf8(text) & (F.substring("content", 1, 3) != F.lit(BYTE_ORDER_MARK)))
    outline = readable.select("file_no", _outline(text).alias("outline")) \
        .where(F.json_array_length(F.concat(F.lit("["), "outline", F.lit("]"))) == 1)
    values = F.map_entries(F.from_json("outline", "map<string,string>", STRICT_JSON))
    fields = outline.select("file_no", F.posexplode(values).alias("at", "entry")) \
        .groupBy("file_no", F.col("entry.key").alias("field")) \
        .agg(F.max_by(_value_type(F.col("entry.value")), "at").alias("value_type"))
    return fields.groupBy("field", "value_type").agg(F.count("*").alias("files")) \
        .withColumn("loaded", F.col("field").isin(*LOADED_FIELDS))
