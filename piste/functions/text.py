"""Text expressions: Python-literal documents to JSON, keys and integers.

Older loads stored each document's ``events`` subtree with Python's
``str()``, so it reads like ``{'1': {'detailedResults': True, ...}}``.  JSON
readers reject that text.  The rewrite here stays in the JVM, built only
from built-in expressions, so Catalyst plans it like any other projection:

* Spark's JSON reader already accepts single-quoted strings and ``\\'``
  escapes, so quoted text is left as it is;
* one ``regexp_replace`` wraps every token (a run of quoted strings and
  punctuation, a bare word, a stray quote) in a marker character; the bare
  constants ``True``, ``False`` and ``None`` are then whole marked tokens and
  plain replacement turns them into ``true``, ``false`` and ``null`` without
  touching quoted text, so a club called ``None Such`` survives;
* Python's ``\\xNN`` escapes become ``\\u00NN``.

Strict JSON, for storage or exchange, comes from reading that relaxed text
into a VARIANT and writing it back out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Python constants and the JSON words they become.
PYTHON_WORDS = {"True": "true", "False": "false", "None": "null"}
JSON_WORDS = ("true", "false", "null")
# Letters that may stand inside a number (exponent markers).
NUMBER_LETTERS = ("e", "E")
# A character no JSON text may contain outside a string; marks text that is
# neither a Python literal nor JSON, so that the JSON reader rejects it.
INVALID = "\u0001"

# An escape is a backslash preceded by an even run of backslashes.
_EVEN_BACKSLASHES = r"(?<!\\)((?:\\\\)*+)"


# Reader options for relaxed JSON: single-quoted strings (the reader's
# default) and backslash-escaped quotes inside them, but no NaN or Infinity,
# which neither JSON nor a Python literal allows.
RELAXED_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                        "allowNonNumericNumbers": "false"}


# Coarse tokens for the relaxed rewrite: a run of quoted strings and
# punctuation (nothing in it changes but escapes), a bare word, or a stray
# quote.  The possessive group is matched iteratively by the JVM regex
# engine, so long runs cost no stack.
RUN_PATTERN = (
    r"(?s)(?:'(?:[^'\\]++|\\.)*+'|\"(?:[^\"\\]++|\\.)*+\"|[^'\"A-Za-z_]++)++"
    r"|[A-Za-z_]++"
    r"|['\"]"
)
# Text with a single quote outside double-quoted strings: Python-style
# quoting.  Only asked of text that has JSON words and no Python constants.
_SINGLE_QUOTED = r"(?s)^(?:\"(?:[^\"\\]++|\\.)*+\"|[^'\"]++)*+'"
# Marks token edges while rewriting; a control character that valid JSON
# or Python-literal text never holds outside an escape.
SEP = "\u0002"
# Tokens that make text invalid in the relaxed form: non-numbers the JSON
# reader would accept, and quotes that open a string which never ends.
# JSON constants are rejected only beside Python ones (mixed text).
_REJECTED_TOKENS = ("NaN", "Infinity", "'", '"')


STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _marked(text: Column, before: str, after: str) -> Column:
    """A JSON array of the text and its own digest, which no text can hold itself."""
    return F.concat(F.lit("["), text, F.lit("," + before), F.sha2(text, 256), F.lit(after + "]"))


def _complete(read: Column, mark: Column, text: Column) -> Column:
    """Whether an array read from marked text holds one value and then the mark.

    JSON readers stop after the first complete value.  Text that ends its value early, goes on
    after it or leaves it open moves or spoils the mark.
    """
    return F.coalesce((F.size(read) == 2) & (mark == F.sha2(text, 256)), F.lit(False))


def is_json(text: Column) -> Column:
    """Whether text is exactly one JSON value, with nothing after it; keys may repeat."""
    read = F.from_json(_marked(text, '"', '"'), "array<string>", STRICT_JSON_OPTIONS)
    return _complete(read, F.get(read, F.lit(1)), text)


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one JSON object; its fields are passed over, not read."""
    read = F.from_json(_marked(text, '{"mark":"', '"}'), "array<struct<mark:string>>", STRICT_JSON_OPTIONS)
    return _complete(read, F.get(read, F.lit(1)).getField("mark"), text) & F.get(read, F.lit(0)).isNotNull()


def _finish_relaxed(marked: Column, text: Column) -> Column:
    """Relaxed JSON from text whose tokens are wrapped in :data:`SEP`."""
    out = marked
    for py, js in PYTHON_WORDS.items():
        out = F.replace(out, F.lit(SEP + py + SEP), F.lit(js))
    out = F.replace(out, F.lit(SEP), F.lit(""))
    out = F.when(F.instr(out, "\\") > 0, F.regexp_replace(
        out, _EVEN_BACKSLASHES + r"\\x([0-9A-Fa-f]{2})", r"$1\\u00$2")).otherwise(out)
    # \\U escapes lie beyond what JSON can write as one escape, so the character itself goes in.
    codes = F.array_distinct(F.regexp_extract_all(out, F.lit(_EVEN_BACKSLASHES + r"\\U([0-9A-Fa-f]{8})"), F.lit(2)))
    out = F.when(F.instr(out, "\\U") > 0, F.aggregate(codes, out, lambda done, code: F.replace(
        done, F.concat(F.lit("\\U"), code), F.decode(F.unhex(code), "UTF-32")))).otherwise(out)

    def any_token(words):
        found = F.lit(False)
        for word in words:
            found = found | (F.instr(marked, SEP + word + SEP) > 0)
        return found

    json_words = any_token(JSON_WORDS)
    pythonic = any_token(PYTHON_WORDS) | ((F.instr(text, "'") > 0) & text.rlike(_SINGLE_QUOTED))
    rejected = (any_token(_REJECTED_TOKENS) | (json_words & pythonic) | (F.instr(text, SEP) > 0))
    return F.when(rejected, F.lit(INVALID)).otherwise(out)


def _mark_tokens(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(RUN_PATTERN), F.lit(SEP + "$0" + SEP))


def python_literal_to_relaxed_json(text: Column) -> Column:
    """Rewrite only what a relaxed JSON reader cannot take from a Python literal.

    Quoted strings stay as they are, single quotes included, since the JSON
    reader accepts them with :data:`RELAXED_JSON_OPTIONS`; only the bare
    constants and ``\\xNN`` escapes change.  Every token is first wrapped in
    :data:`SEP` by one regular-expression pass; a bare constant is then a
    whole wrapped token, so plain string replacement rewrites it without
    touching quoted text.  No arrays or per-token lambdas are involved.

    The marked text is referenced several times; inside a larger expression
    prefer :func:`with_relaxed_json`, which computes it once per row.
    """
    return _finish_relaxed(_mark_tokens(text), text)


# Text that may hold Python constants or Python-only escapes.  Matching
# inside quoted strings too only sends such text down the slower path.
_MAYBE_PYTHON = r"True|False|None|\\[^\"\\\\/bfnrtu]"


def with_relaxed_json(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the text of column ``source`` as a relaxed JSON reader takes it.

    Text holding no Python constants or Python-only escapes is kept as it is.
    Other text is rewritten.  The token marking is its own projection, so
    it runs once per row however often the rewrite refers to it.  Malformed
    text stays malformed, and :func:`with_whole_json` finds it while reading.
    """
    src = F.col(source)
    # Read as it is only text with no Python constants or escapes that cannot
    # mix single quotes with JSON words (no quote, no JSON word, or strict
    # JSON -- checked in that order).
    plain = (~src.rlike(_MAYBE_PYTHON)
             & ((F.instr(src, "'") == 0) | ~src.rlike(r"\b(?:true|false|null)\b")
                | F.try_parse_json(src).isNotNull()))
    return (
        df.withColumn("_plain", F.coalesce(plain, F.lit(False)))
        .withColumn("_marked", F.when(~F.col("_plain"), _mark_tokens(src)))
        .withColumn(target, F.when(F.col("_plain"), src).otherwise(_finish_relaxed(F.col("_marked"), src)))
        .drop("_plain", "_marked")
    )


def with_whole_json(df: DataFrame, source: str, target: str, schema: T.DataType) -> DataFrame:
    """Add ``target``: the relaxed JSON of ``source`` read as a map or VARIANT, null unless it is one whole value.

    One read gives the value and shows that the text is complete.
    """
    text = F.col(source)
    as_map = isinstance(schema, T.MapType)
    marked = _marked(text, '{"', '":null}') if as_map else _marked(text, '"', '"')
    read = df.withColumn("_read", F.from_json(marked, T.ArrayType(schema), RELAXED_JSON_OPTIONS))
    last = F.get("_read", F.lit(1))
    mark = F.get(F.map_keys(last), F.lit(0)) if as_map else last.try_cast("string")
    return read.withColumn(target, F.when(_complete(F.col("_read"), mark, text), F.get("_read", F.lit(0)))).drop("_read")


def with_parsed_events(df: DataFrame, source: str, target: str, schema: T.MapType) -> DataFrame:
    """Add ``target``: Python-literal or JSON text of ``source`` read under ``schema``."""
    return with_whole_json(with_relaxed_json(df, source, "_relaxed_json"), "_relaxed_json", target, schema).drop(
        "_relaxed_json")


def with_json_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: strict JSON for the text of ``source``, or null.

    Python-literal or JSON text is read (see :func:`with_relaxed_json`) into
    a VARIANT and written back as JSON, so the result has the same value as
    the text read as a Python literal (or as JSON, when it is JSON); key
    order and spacing may differ.  Text that is neither gives null.
    """
    read = with_whole_json(with_relaxed_json(df, source, "_relaxed_json"), "_relaxed_json", "_value", T.VariantType())
    return read.withColumn(target, F.to_json("_value")).drop("_relaxed_json", "_value")


def int_text(col: Column, type_name: str = "int") -> Column:
    """Integer read from text, null when the text is not an integer.

    Surrounding white space is ignored; signs are allowed, decimals and
    exponents are not.
    """
    return col.try_cast(type_name)


def composite_key(*cols) -> Column:
    """Parts joined with ``_``; null when any part is null (unlike concat_ws)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)
