"""Per-row derivations on hand-built rows, including boundary and odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetrix.functions import geo, text, time


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_url_page_examples(spark):
    urls = ["/v1/qr/7?x", "/v1/wp", "/v1", "/", "/v1/user?", "/v1/?x", "/v1//payments",
            "https://h.test/v1/a", None, "/v1/Payments/3", "/v1/xmlrpc.php", "/v1/payments%2F1",
            "/v1/nan", "/v1/HEAD", "/v1/head", "//x"]
    expected = ["qr", "home", "home", "home", "home", "", "", "h.test", "home", "Payments", "home",
                "payments%2F1", "home", "home", "head", "x"]
    assert one_column(spark, urls, "string", text.url_page) == expected


def test_carrier_rules(spark):
    carriers = ["Jio 4G", "No Service", "Movistar", "airtel", "IDEA", "Vi India", "BSNL 3G", "MTNL",
                None, "", "J​io", "A1R7EL", "vodafone-in"]
    expected = ["JIO", "Other", "VODAFONE", "AIRTEL", "VODAFONE", "VODAFONE", "BSNL", "Other",
                "Other", "Other", "Other", "Other", "VODAFONE"]
    assert one_column(spark, carriers, "string", text.carrier_bucket) == expected


def test_brand_bucket_is_exact(spark):
    brands = ["samsung", "Samsung", " samsung", "poco", None, "apple"]
    assert one_column(spark, brands, "string", text.brand_bucket) == [
        "samsung", "Other", "Other", "poco", "Other", "Other"]


def test_os_version_number(spark):
    versions = ["8.1.0", "10.10", "Android 11", "nan", "", "abc", "12", "9.0.1.2"]
    got = one_column(spark, versions, "string", lambda c: text.os_version_number(text.clean_os_version(c)))
    assert got == [8.1, 10.1, 11.0, None, None, None, 12.0, 9.0]


def test_locale_language(spark):
    locales = ["hi-IN", "und", "na", None, "en_GB", "EN"]
    assert one_column(spark, locales, "string", text.locale_language) == ["hi", "en", "en", "en", "en", "EN"]


def test_day_period_boundaries(spark):
    stamps = [dt.datetime(2024, 1, 1, 6, 59, 59), dt.datetime(2024, 1, 1, 7, 0, 0),
              dt.datetime(2024, 1, 1, 11, 59, 59), dt.datetime(2024, 1, 1, 12, 0, 0),
              dt.datetime(2024, 1, 1, 21, 59, 59, 999999), dt.datetime(2024, 1, 1, 22, 0, 0)]
    got = one_column(spark, stamps, "timestamp_ntz", time.day_period)
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Evening", "Night"]


def test_second_and_minute_of_day(spark):
    stamps = [dt.datetime(2024, 1, 1, 23, 59, 59, 999000), dt.datetime(2024, 3, 5, 0, 0, 0)]
    assert one_column(spark, stamps, "timestamp_ntz", time.second_of_day) == [86399, 0]
    assert one_column(spark, stamps, "timestamp_ntz", time.minute_of_day) == ["23:59", "00:00"]


@pytest.mark.parametrize("value,key", [(12.00149, 12002), (0.0, 0), (-0.00049, 0), (12.0125, 12012),
                                        (77.12345, 77123)])
def test_double_rounding_to_grid(spark, value, key):
    assert one_column(spark, [value], "double", geo.grid3) == [key]


def test_blank_detection(spark):
    values = ["", "  ", "\t\n", "x", None, " x "]
    assert one_column(spark, values, "string", text.is_blank) == [True, True, True, False, False, False]
