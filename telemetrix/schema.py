"""Canonical field names, vocabularies and the feature table layout.

Everything a feature depends on that must stay fixed between runs lives here:
the canonical ping schema, the accepted spellings of each raw document key,
the category vocabularies that become pivot columns, and the 153 output
features in their published order.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The canonical typed ping record; `createdAt` is the server arrival time and
# is absent from raw documents.
PING_FIELDS: list[tuple[str, T.DataType]] = [
    ("_id", T.StringType()),
    ("user_id", T.LongType()),
    ("device", T.StringType()),
    ("updatedAt", T.TimestampNTZType()),
    ("createdAt", T.TimestampNTZType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("battery", T.DoubleType()),
    ("battery_state", T.StringType()),
    ("speed", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("build", T.DoubleType()),
    ("memory_used", T.DoubleType()),
    ("memory_total", T.DoubleType()),
    ("disk_available", T.DoubleType()),
    ("disk_total", T.DoubleType()),
    ("pin_or_fingerprint_set", T.StringType()),
    ("url", T.StringType()),
    ("brand", T.StringType()),
    ("carrier", T.StringType()),
    ("os_version", T.StringType()),
    ("preferred_locale", T.StringType()),
    ("platform", T.StringType()),
]
PING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PING_FIELDS])
PING_COLUMNS = [n for n, _ in PING_FIELDS]

# Fields read from raw documents (all canonical fields except createdAt).
DOC_FIELDS = [(n, t) for n, t in PING_FIELDS if n != "createdAt"]

# Accepted key spellings of raw ping documents, first non-null wins.
# Fields not listed here are read under their own name only.
FIELD_SPELLINGS: dict[str, list[str]] = {
    "battery": ["battery", "battery-level"],
    "pin_or_fingerprint_set": [
        "pin_or_fingerprint_set", "pin-or-fingerprint-set",
        "Pinorfingerprintset", "Pin Or Fingerprint Set",
    ],
    "memory_used": ["memory_used", "memory-used", "Memoryused", "Memory Used", "Memory used"],
    "memory_total": ["memory_total", "memory-total", "Memorytotal", "Memory Total", "Memory total"],
    "disk_total": ["disk_total", "disk-total", "Disktotal", "Disk Total"],
    "disk_available": ["disk_available", "disk-available", "Diskavailable", "Disk Available"],
    "speed": ["speed", "Speed"],
    "altitude": ["altitude", "Altitude"],
    "_id": ["_id", "id"],
    "updatedAt": ["updatedAt", "updatedat"],
    "os_version": ["os-version", "os_version"],
    "preferred_locale": ["preferred-locale", "preferred_locale"],
    "battery_state": ["battery_state", "battery-state"],
}


def spellings(field: str) -> list[str]:
    """Raw key spellings of a canonical field, in priority order."""
    return FIELD_SPELLINGS.get(field, [field])


# Day periods by hour of the stored clock time: Morning [7, 12),
# Afternoon [12, 17), Evening [17, 22), otherwise Night.
DAY_PERIODS = ["Afternoon", "Evening", "Morning", "Night"]

# Phone brands kept as their own bucket (exact text); everything else is Other.
KNOWN_BRANDS = ["vivo", "samsung", "oppo", "realme", "redmi", "xiaomi", "oneplus", "poco"]
BRAND_BUCKETS = ["Other", "oneplus", "oppo", "poco", "realme", "redmi", "samsung", "vivo", "xiaomi"]

CARRIER_BUCKETS = ["AIRTEL", "BSNL", "JIO", "Other", "VODAFONE"]

# The 21 app pages that get their own visit-count column.
PAGES = [
    "app", "device", "documents", "files", "giftcards", "gold", "home", "payments",
    "qr", "recharges", "session", "shopping", "subscriptions", "virtual_cards",
    "contacts", "notifications", "onboarding", "references", "referrer",
    "repayments", "service",
]

# URL path tokens that are not app pages (bot probes, web-server paths); they
# count as `home`, as do `user` and `nan`.
NON_PAGE_TOKENS = [
    "_metrics", "shop", "document", "sito", "cms", "site", "wp2", "media", "test",
    "wp1", "news", "2019", "wp", "website", "wordpress", "web", "blog",
    "xmlrpc.php", "wp-includes", "2018", "aws.yml", "users", "phpunit", "phpinfo",
    "credentials", "default", "main.installer.php", "docum=", "config", "sync",
    "=", "favicon.ico", "HEAD",
]
HOME_TOKENS = ["user", "nan"] + NON_PAGE_TOKENS

# Address components flagged as present at the user's usual location.
ADDRESS_KEYS = ["county", "suburb", "city", "town", "village", "city_district", "neighbourhood"]

CLASSES = [0, 1, 2]
MOVEMENT_STATS = ["Max", "Average", "Total"]

# Users never scored (a test account).
DEFAULT_EXCLUDED_USERS = [1]

# The 153 features of the feature table, in their published order.
FEATURE_COLUMNS: list[str] = (
    [f"{p}_Battery" for p in DAY_PERIODS]
    + ["Phone_Build_Median", "user_different_locations_visited",
       "User_Max_Movement", "User_Average_Movement"]
    + [f"Associated_User_{p}_Count" for p in DAY_PERIODS]
    + ["associated_devices"]
    + [f"user_associated_brand_{b}_count" for b in BRAND_BUCKETS]
    + ["user_total_brands"]
    + [f"user_carriers_{c}" for c in CARRIER_BUCKETS]
    + ["total_user_carriers", "different_os_versions", "latest_os_version", "different_locales"]
    + [f"user_page_visit_{u}" for u in PAGES]
    + ["user_total_page_visits", "associated_device_different_locations_visited"]
    + [f"associated_device_brand_{b}_count" for b in BRAND_BUCKETS]
    + ["associated_device_total_brands"]
    + [f"associated_device_carriers_{c}" for c in CARRIER_BUCKETS]
    + ["associated_device_total_carriers"]
    + [f"associated_device_page_visit_{u}" for u in PAGES]
    + ["associated_device_total_page_visits", "associated_users",
       "Associated_Device_Max_Movement", "Associated_Device_Average_Movement"]
    + [f"Associated_Device_{p}_Count" for p in DAY_PERIODS]
    + ["Associated_Device_Total_Movement", "Total_Entries", "User_Total_Movement"]
    + [f"battery_location_{k}_timing_{j}" for k in CLASSES for j in CLASSES]
    + [f"battery_location_class_{k}" for k in CLASSES]
    + [f"battery_timing_class_{k}" for k in CLASSES]
    + [f"entries_location_class_{k}" for k in CLASSES]
    + [f"entries_timing_class_{k}" for k in CLASSES]
    + [f"time_spent_location_class_{k}" for k in CLASSES]
    + ["total_timings"]
    + [f"address_{k}_specific" for k in ADDRESS_KEYS]
    + ["memory_pct", "disk_pct", "pin_or_fingerprint_ratio", "battery_state", "speed", "altitude"]
    + [f"speed_location_class_{k}" for k in CLASSES]
    + [f"altitude_location_class_{k}" for k in CLASSES]
    + [f"speed_timing_class_{k}" for k in CLASSES]
    + [f"altitude_timing_class_{k}" for k in CLASSES]
)

# Features that stay NULL when nothing was observed; every other numeric
# feature defaults to 0.
NULLABLE_FEATURES = {"memory_pct", "disk_pct", "Phone_Build_Median", "latest_os_version", "battery_state"}
STRING_FEATURES = {"battery_state"}


def feature_type(name: str) -> str:
    """SQL type of a feature: flags are int, measurements double, counts bigint."""
    if name in STRING_FEATURES:
        return "string"
    if re.match("user_associated_brand_|user_carriers_|address_", name):
        return "int"
    if re.search("_Battery$|_Movement$|_pct$|_ratio$|^battery_|^speed|^altitude|^time_spent_|^Phone_Build|^latest_os", name):
        return "double"
    return "bigint"
