"""The JSON wire format of trade messages.

The splitting and parsing helpers take and return SQL expression strings, so catalog views can reuse them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, struct, to_json

from tapeworks.schemas import MESSAGE_FIELDS

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt_text')"
_TEXT_KEYS = {
    field.column: field.key for field in MESSAGE_FIELDS if field.type == "string"
}

_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
_NUMBER_AS_TEXT = rf"""((?<!\\)"(?:[espq]|\\u00(?:65|7[013]))"\s*+:\s*+){_NUMBER}"""
# The JSON parser rejects numbers longer than 1,000 digits, even in fields that are not in the schema.
_LONG_NUMBER_SIZE = 1000
_OTHER_TOKEN = rf"""[^"\d-]++|"(?:[^"\\]++|\\.)*+"|[-+.eE\d]{{1,{_LONG_NUMBER_SIZE - 1}}}+(?![-+.eE\d])"""
_LONG_NUMBER = rf"\G((?:{_OTHER_TOKEN})*+){_NUMBER}"


def message_json() -> Column:
    """Serialize the row's eleven message columns as single-line JSON, omitting null fields."""
    return to_json(
        struct(*(col(field.column).alias(field.key) for field in MESSAGE_FIELDS))
    )


def quote_json_numbers(json_expr: str) -> str:
    """Quote the numeric literals that the JSON parser would round, reformat or reject."""
    quoted = f"""regexp_replace({json_expr}, r'{_NUMBER_AS_TEXT}', '$1"$2"')"""
    all_quoted = f"""regexp_replace({quoted}, r'{_LONG_NUMBER}', '$1"$2"')"""
    return (
        f"if(octet_length({json_expr}) > {_LONG_NUMBER_SIZE}, {all_quoted}, {quoted})"
    )


def parse_message(json_expr: str, columns: Sequence[str]) -> str:
    """Parse a message into a struct of the requested columns and ``corrupt_text``, which is null on success.

    The struct fields are renamed by position, so keys that differ only by case do not require a
    case-sensitive session.
    """
    fields = [field for field in MESSAGE_FIELDS if field.column in columns]
    json_schema = "".join(f"{field.key} {field.type}, " for field in fields)
    output_schema = "".join(f"{field.column} {field.type}, " for field in fields)
    parsed_expr = f"from_json({quote_json_numbers(json_expr)}, '{json_schema}corrupt_text string', {_STRICT_JSON})"
    return f"cast({parsed_expr} AS struct<{output_schema}corrupt_text string>)"


def message_field(json_expr: str, parsed_expr: str, column: str) -> str:
    """Extract one column of the message in ``json_expr``, given its :func:`parse_message` result."""
    value = f"{parsed_expr}.{column}"
    if column in _TEXT_KEYS:
        # Read nested values from the original JSON, where no numbers have been quoted.
        nested_value = (
            f"coalesce(get_json_object({json_expr}, '$.{_TEXT_KEYS[column]}'), {value})"
        )
        value = f"if(startswith({value}, '{{') OR startswith({value}, '['), {nested_value}, {value})"
    # The parser can return partial results for malformed JSON, which must not be accepted as a message.
    is_valid_json = f"{parsed_expr}.corrupt_text IS NULL OR json_object_keys({parsed_expr}.corrupt_text) IS NOT NULL"
    return f"CASE WHEN {is_valid_json} THEN {value} END"


def begins_with_object(payload_expr: str) -> str:
    """Check whether a trimmed payload begins with a complete JSON object, regardless of its fields."""
    return f"startswith({payload_expr}, '{{') AND {parse_message(payload_expr, ())}.corrupt_text IS NULL"


def split_payloads(body_expr: str) -> str:
    """Split delivered text at line breaks and between concatenated JSON objects, as in ``{...}{...}``."""
    return rf"split(regexp_replace({body_expr}, r'\}}\s*+\{{', '}}\n{{'), r'[\r\n]')"


def strip_whitespace(payload_expr: str) -> str:
    """Trim leading and trailing whitespace from the payload."""
    return rf"btrim({payload_expr}, ' \t\n\u000b\u000c\r')"


def replace_line_breaks(payload: Column) -> Column:
    """Replace each CR and LF byte in the payload with a space. Invalid UTF-8 passes through unchanged."""
    space = lit(" ")
    return replace(replace(payload.cast("string"), lit("\r"), space), lit("\n"), space)
