"""Text expressions: reference names and generated-SQL cleanup.

All are built-in Spark expressions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.scalars import strict_json

# Characters a reference name may not contain; each becomes one underscore:
# ! @ # $ % ^ & * ( ) + { } [ ] ' " , . - and space.
NAME_PUNCTUATION = r"""[!@#$%^&*()+{}\[\]'",. \-]"""


# White space as str.strip() sees it: ASCII white space, Unicode separators and
# the information separators U+001C to U+001F and U+0085.
WHITE_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def trim_ws(c: Column) -> Column:
    """Remove white space (not only spaces) at both ends."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def reference_name(c: Column) -> Column:
    """A valid reference name for a source column name.

    Listed punctuation and spaces become ``_`` one for one; the result gets a
    ``col_`` prefix unless it starts with an ASCII letter.  Other characters,
    Unicode and case are kept.  Example: ``1st col.x`` gives ``col_1st_col_x``.
    """
    replaced = F.regexp_replace(c, NAME_PUNCTUATION, "_")
    return F.when(replaced.rlike("^[A-Za-z]"), replaced).otherwise(F.concat(F.lit("col_"), replaced))


def table_reference(c: Column) -> Column:
    """A table reference name: dots become underscores."""
    return F.regexp_replace(c, r"\.", "_")


def clean_sql_reply(c: Column) -> Column:
    """Clean a generated SQL reply.

    If the trimmed text is a JSON object with a string field ``sql``, that
    field is taken.  A leading code-fence line (three backticks and any
    language tag) and a trailing fence line are removed, the text is trimmed,
    and one trailing semicolon is dropped.  Inner white space, comments and
    string literals are left alone.
    """
    trimmed = trim_ws(c)
    parsed = strict_json(trimmed)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    sql_field = F.try_variant_get(parsed, "$.sql", "string")
    sql_is_text = F.coalesce(
        F.schema_of_variant(F.try_variant_get(parsed, "$.sql", "variant")) == "STRING", F.lit(False))
    body = F.when(is_object & sql_is_text, sql_field).otherwise(c)
    no_open = F.regexp_replace(body, r"^\s*```[^\n]*(\n|$)", "")
    no_close = F.regexp_replace(no_open, r"(^|\n)[ \t]*```[ \t]*\s*$", "")
    stripped = trim_ws(no_close)
    return trim_ws(F.regexp_replace(stripped, r";$", ""))


def strip_utc_suffix(c: Column) -> Column:
    """Remove a trailing `` UTC+hh:mm`` or `` UTC-hh:mm`` without shifting the time."""
    return F.regexp_replace(c, r" UTC[+-][0-9]{2}:[0-9]{2}$", "")


def collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"[\r\n]+", " ")


def split_outside_brackets(c: Column) -> Column:
    """Parts of a text between commas, except commas within round or angle brackets."""
    def opened(text: Column) -> Column:
        return F.length(F.regexp_replace(text, "[^(<]", "")) - F.length(F.regexp_replace(text, "[^)>]", ""))

    def add(done: Column, part: Column) -> Column:
        text = F.coalesce(F.concat(done["open"], F.lit(","), part), part)
        whole = opened(text) <= 0
        return F.struct(F.when(whole, F.concat(done["parts"], F.array(text))).otherwise(done["parts"]).alias("parts"),
                        F.when(~whole, text).alias("open"))

    first = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(None).cast("string").alias("open"))
    return F.aggregate(F.split(c, ","), first, add, lambda done: F.when(
        done["open"].isNull(), done["parts"]).otherwise(F.concat(done["parts"], F.array(done["open"]))))
