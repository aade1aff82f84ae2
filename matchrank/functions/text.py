"""Column expressions for trimming whitespace, case folding and converting blank strings to null."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, substring, when

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's default ``trim`` removes only spaces."""
    is_trimmed = _starts_with_visible_char(text) & _starts_with_visible_char(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def blank_as_null(text: Column) -> Column:
    """Replace empty and whitespace-only strings with null, leaving other values unchanged."""
    return when(
        _starts_with_visible_char(text) | (btrim(text, lit(WHITE_SPACE)) != ""), text
    )


def caseless_key(text: Column) -> Column:
    """Return a key for Unicode canonical caseless matching of the trimmed text, or null if it is blank.

    Spark supports neither full case folding nor normalisation, so non-ASCII strings are processed in Python.
    """

    def fold_case(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        decomposed = (
            unicodedata.normalize("NFD", value)
            for value in texts.filter(is_non_ascii).to_pylist()
        )
        folded = pa.array(
            [unicodedata.normalize("NFD", value.casefold()) for value in decomposed],
            texts.type,
        )
        return pc.replace_with_mask(pc.ascii_lower(texts), is_non_ascii, folded)

    return arrow_udf(fold_case, "STRING")(empty_as_null(strip(text)))


def _starts_with_visible_char(text: Column) -> Column:
    """Check for a visible ASCII first character. This byte comparison avoids the slow ``btrim`` for most names."""
    return text.between("!", "~")
