"""Text normalisation of free-form fields reported by phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetrix.schema import HOME_TOKENS, KNOWN_BRANDS


def blank_to_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL."""
    return F.when(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column) -> Column:
    return F.coalesce(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(False))


def url_page(url: Column) -> Column:
    """App page named by a request path.

    The page is the text after the second '/', cut at the first '?' or '/'.
    Missing URLs, paths with fewer than two '/', and non-page tokens are 'home'.
    An absolute URL yields its host; '/v1/?x' and '/v1//x' yield ''.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^[^/]*/[^/]*/(.*)$", 1), F.lit(""))
    token = F.regexp_extract(rest, r"(?s)^([^?/]*)", 1)
    return (
        F.when(rest == F.lit(""), F.lit("home"))
        .when(token.isin(HOME_TOKENS), F.lit("home"))
        .otherwise(token)
    )


def brand_bucket(brand: Column) -> Column:
    """The brand itself when it is one of the known brands (exact text), else 'Other'."""
    return F.when(brand.isin(KNOWN_BRANDS), brand).otherwise(F.lit("Other"))


def carrier_letters(carrier: Column) -> Column:
    """Upper-case, every character other than ASCII letters and space turned
    into a space, runs of spaces collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.upper(carrier), r"[^A-Z ]", " "), r" +", " "))


def carrier_bucket(carrier: Column) -> Column:
    """Normalise a carrier name into JIO, AIRTEL, VODAFONE, BSNL or Other."""
    return carrier_bucket_of_letters(carrier_letters(carrier))


def carrier_bucket_of_letters(norm: Column) -> Column:
    """First matching rule over normalised carrier letters."""
    return (
        F.when(norm.contains("JIO"), F.lit("JIO"))
        .when(norm.contains("AIRT"), F.lit("AIRTEL"))
        .when(norm.contains("VODA") | norm.contains("IDEA"), F.lit("VODAFONE"))
        .when(norm.contains("VI") & ~norm.contains("SERVICE"), F.lit("VODAFONE"))
        .when(norm.contains("BSNL"), F.lit("BSNL"))
        .otherwise(F.lit("Other"))
    )


def clean_os_version(v: Column) -> Column:
    """Blank text and the text 'nan' count as missing."""
    return F.when(is_blank(v) | (v == F.lit("nan")), F.lit(None).cast("string")).otherwise(v)


def os_version_number(v: Column) -> Column:
    """Digits and dots only, then the first two dot-separated parts as a double.

    '8.1.0' gives 8.1, '10.10' gives 10.1, 'Android 11' gives 11.0; text without
    digits gives NULL.
    """
    digits = F.regexp_replace(v, r"[^0-9.]", "")
    head = F.substring_index(digits, ".", 2)
    return F.when(F.regexp_like(digits, F.lit("[0-9]")), head.try_cast("double"))


def locale_language(locale: Column) -> Column:
    """First two characters of a locale; 'na', 'un' and missing give 'en'."""
    lang = F.substring(locale, 1, 2)
    return F.when(locale.isNull() | lang.isin("na", "un"), F.lit("en")).otherwise(lang)


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for null.

    JSON readers stop at the end of the first value, so the text is also read
    as the only entry of a list and of an object: whatever follows the first
    value breaks at least one of the two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "map<string,map<string,string>>", strict)
    one = (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull()
    return F.coalesce(one & (F.size(held) == 1) & F.try_element_at(held, F.lit("a")).isNotNull(), F.lit(False))
