"""Text normalisation for postcodes and brands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white space character: ASCII white space, every Unicode space separator
# (which includes the no-break space U+00A0), NEL and the information separators.
WHITE_SPACE = r"[\s\p{Z}\u0085\u001C-\u001F]"

# A UK-style postcode written canonically: outward code (one or two letters,
# a digit, an optional letter or digit), one ASCII space, inward code (a digit
# and two letters).
CANONICAL_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete_json(body: Column | str) -> Column:
    """True when the text is exactly one JSON value with nothing before or after it but white space.

    The text becomes the first of two array elements, so a second value, text
    after the end, a missing end, single quotes and bare NaN are all told apart.
    """
    pair = F.concat(F.lit("["), _col(body), F.lit(",null]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.size(F.from_json(pair, "array<string>", options)) == 2, F.lit(False))


def postcode_key(postcode: Column | str) -> Column:
    """Postcode with every white space character removed and letters upper-cased.

    NULL for NULL input or for text that is only white space.
    """
    k = F.upper(F.regexp_replace(_col(postcode), WHITE_SPACE, ""))
    return F.when(k != "", k)


def postcode_respaced(postcode: Column | str) -> Column:
    """The postcode key with one space put before its last three characters."""
    k = postcode_key(postcode)
    return F.when(
        F.length(k) > 3,
        F.concat(k.substr(F.lit(1), F.length(k) - 3), F.lit(" "), F.substring(k, -3, 3)),
    )


def postcode_status(postcode: Column | str) -> Column:
    """'null', 'canonical', 'fixable' (canonical once spaces and case are fixed) or 'invalid'."""
    p = _col(postcode)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(p.rlike(CANONICAL_POSTCODE), F.lit("canonical"))
        .when(F.coalesce(postcode_respaced(p).rlike(CANONICAL_POSTCODE), F.lit(False)),
              F.lit("fixable"))
        .otherwise(F.lit("invalid"))
    )


def brand_key(brand: Column | str) -> Column:
    """Brand with surrounding white space removed and letters upper-cased; NULL if empty."""
    edges = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
    k = F.upper(F.regexp_replace(_col(brand), edges, ""))
    return F.when(k != "", k)


def lookup_url(base: str, postcode: Column | str) -> Column:
    """Request address for a postcode: base + RFC 3986 percent-encoding of its UTF-8 bytes.

    url_encode follows HTML form encoding, so a space becomes '+', '*' stays
    and '~' is escaped; those three are put back to RFC 3986 form.  A literal
    '+' in the input is already '%2B' at that point.
    """
    enc = F.url_encode(_col(postcode))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.concat(F.lit(base), enc)
