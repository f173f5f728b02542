"""JSON conversion for payloads serialised with Python's ``repr`` instead of ``json.dumps``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single- or double-quoted string, a run of unquoted text, or an unterminated quote.
_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"']++|["']"""
_MAYBE_NOT_JSON = r"['(]|None|True|False|,\s*\]|^\s*\[\s*[^\s\[]"

# Applied in order. Escaped backslashes are replaced first so they cannot start another escape.
_QUOTED_REPLACEMENTS = (
    (r"\\", r"\u005c"),
    (r"\'", "'"),
    (r"\"", '"'),
    ('"', r"\""),
    (r"\x", r"\u00"),
)
_UNQUOTED_REPLACEMENTS = (
    ("(", "["),
    (")", "]"),
    ("None", "null"),
    ("True", "true"),
    ("False", "false"),
)
_TRAILING_COMMA = r"(?<![\[,\s])\s*,\s*(?=\])"


def literal_as_json(payload: Column) -> Column:
    """Rewrite tuples, single quotes, ``None``, booleans and trailing commas as standard JSON.

    Valid JSON keeps its meaning, and nothing is evaluated. Unsupported input remains unparseable,
    including the eight-digit escapes that ``repr`` uses for unprintable characters beyond U+FFFF.
    """

    def apply_replacements(
        text: Column, replacements: tuple[tuple[str, str], ...]
    ) -> Column:
        for old, new in replacements:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    def token_to_json(token: Column) -> Column:
        content = apply_replacements(
            token.substr(F.lit(2), F.length(token) - 2), _QUOTED_REPLACEMENTS
        )
        unquoted = F.regexp_replace(
            apply_replacements(token, _UNQUOTED_REPLACEMENTS), _TRAILING_COMMA, ""
        )
        is_string = token.rlike("""(?s)^["'].""")
        return F.when(is_string, F.concat(F.lit('"'), content, F.lit('"'))).otherwise(
            unquoted
        )

    def wrap_bare_tuple(text: Column) -> Column:
        # Comma-separated values form a tuple even without parentheses.
        json_array = F.concat(F.lit("["), text, F.lit("]"))
        return F.when(F.json_array_length(json_array) > 1, json_array).otherwise(text)

    tokens = F.regexp_extract_all(payload, F.lit(_TOKEN_PATTERN), 0)
    joined = F.array_join(F.transform(tokens, token_to_json), "")
    # Bind the text to a lambda variable so it is evaluated once rather than once per reference.
    rewritten = F.transform(F.array(joined), wrap_bare_tuple)[0]
    return F.when(payload.rlike(_MAYBE_NOT_JSON), rewritten).otherwise(payload)
