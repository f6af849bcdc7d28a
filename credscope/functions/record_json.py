"""Strict parsing and validation of one device capture file, as column expressions.

A file is valid only if its bytes are UTF-8 (no byte-order mark) holding
exactly one JSON object and nothing else but JSON white space; ``id`` is an
integer, or a string of an optional sign and digits, that fits 64 bits; the
other known scalars are strings or null; each of the five lists is absent,
null or an array of strings and nulls.  Unknown keys are ignored and a
repeated key keeps its last value.

Everything runs in the JVM: ``from_json`` reads the known scalars and the
elements of the lists as variants (so a number and a string stay distinguishable, and the size limit of a
variant holds for one element, not for a list) with single quotes and
non-numeric numbers refused, ``json_array_length`` over ``[`` body ``]``
proves there is exactly one top-level value (``from_json`` alone ignores
trailing text), and ``schema_of_variant`` checks each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.schemas import CHILD_KINDS

SCALAR_FIELDS = ("device_ip_addr", "timestamp", "country", "keyboard")
MAX_ERROR_CHARS = 1000

_PARSE_SCHEMA = ", ".join(
    ["id variant"] + [f"{f} variant" for f in SCALAR_FIELDS] + [f"{k} array<variant>" for k in CHILD_KINDS]
    + ["_corrupt string"])
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}
BYTE_ORDER_MARK = bytes([0xEF, 0xBB, 0xBF])
_CHECK_MESSAGES = (
    "empty file",
    "not valid UTF-8",
    "starts with a byte-order mark",
    "not exactly one JSON value",
    "top-level JSON value is not an object",
    "malformed JSON object, or a list field that is not a list",
    "missing id",
    "id is not a 64-bit integer",
    *[f"{f} is not a string" for f in SCALAR_FIELDS],
    *[f"{k} is not a list of strings" for k in CHILD_KINDS],
)
"""Reason of each check, in the order the checks run; the first failing one is reported."""
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_STRING_TYPES = ("STRING", "VOID")


def parse_capture_date(s) -> Column:
    """A date only for exact year-month-day text (4-digit year from 0001, 1-2 digit month and day)."""
    s = F.col(s) if isinstance(s, str) else s
    shaped = s.rlike(_DATE_TEXT) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(s, "yyyy-M-d"))


def parse_captures(df: DataFrame, content: str = "content") -> DataFrame:
    """``df`` plus the parsed fields and ``error_msg`` (NULL when valid), dropping ``content``.

    Two projections.  The first parses the JSON once (``_j``) and computes
    ``_fail``, the number of the first failing check (0 when valid); Spark's
    subexpression elimination evaluates the shared parse once per row.  The
    second turns ``_fail`` into the message and extracts the fields of valid
    files.  Keeping the intermediate columns few keeps plans small when a
    later filter on validity is pushed down into the parse.  For an invalid
    file every parsed field is NULL.  Lists that are absent or null become
    empty arrays; strings are kept exactly.
    """
    others = [c for c in df.columns if c != content]
    raw = F.col(content)
    text = raw.cast("string")
    j = F.from_json(text, _PARSE_SCHEMA, {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})
    id_type = F.schema_of_variant(j["id"])
    id_text = F.when(id_type == F.lit("STRING"), F.variant_get(j["id"], "$", "string"))
    id_value = (F.when(id_type == F.lit("BIGINT"), F.variant_get(j["id"], "$", "bigint"))
                .when(id_text.rlike(_INT_TEXT), id_text.try_cast("bigint")))
    checks: list[Column] = [
        F.length(raw) == F.lit(0),
        ~F.is_valid_utf8(text),
        F.substring(raw, 1, 3) == F.lit(BYTE_ORDER_MARK),
        F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) != F.lit(1),
        ~text.rlike(r"\A[ \t\r\n]*\{"),
        j.isNull() | j["_corrupt"].isNotNull(),
        j["id"].isNull() | (id_type == F.lit("VOID")),
        id_value.isNull(),
    ]
    checks += [j[f].isNotNull() & ~F.schema_of_variant(j[f]).isin(*_STRING_TYPES) for f in SCALAR_FIELDS]
    checks += [~F.forall(j[k], lambda v: v.isNull() | F.schema_of_variant(v).isin(*_STRING_TYPES)) & j[k].isNotNull()
               for k in CHILD_KINDS]
    fail = F.coalesce(*[F.when(F.coalesce(c, F.lit(True)), F.lit(i + 1)) for i, c in enumerate(checks)], F.lit(0))
    stage1 = df.select(*others, fail.alias("_fail"), j.alias("_j"), id_value.alias("_id"))

    ok = F.col("_fail") == F.lit(0)
    messages = F.array(*[F.lit(m) for m in _CHECK_MESSAGES])
    empty = F.array().cast("array<string>")
    fields = [F.when(ok, F.col("_id")).alias("id")]
    for f in SCALAR_FIELDS:
        value = F.when(ok, F.variant_get(F.col("_j")[f], "$", "string"))
        fields.append((parse_capture_date(value) if f == "timestamp" else value).alias(f))
    for k in CHILD_KINDS:
        arr = F.coalesce(F.transform(F.col("_j")[k], lambda v: F.variant_get(v, "$", "string")), empty)
        fields.append(F.when(ok, arr).alias(k))
    error = F.when(~ok, F.substring(F.element_at(messages, F.col("_fail")), 1, MAX_ERROR_CHARS))
    return stage1.select(*others, *fields, error.alias("error_msg"))
