"""Raw JSON ping documents into canonical typed pings.

Documents are read as text. Keys are matched exactly (case matters), so each
body is probed with `json_tuple` for every accepted spelling rather than
parsed into a case-insensitive struct. Blank values count as missing; the
first non-missing spelling of each field wins; numbers may arrive as JSON
numbers or numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetrix.functions.text import blank_to_null, is_json_object
from telemetrix.schema import DOC_FIELDS, PING_COLUMNS, spellings

# Accepted numbers, and clock-time layouts (after unwrapping {"$date": ...}).
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def all_spellings() -> list[str]:
    keys: list[str] = []
    for name, _ in DOC_FIELDS:
        for k in spellings(name):
            if k not in keys:
                keys.append(k)
    return keys


def canonical_of_key() -> dict[str, str]:
    """Raw key spelling -> canonical field it feeds."""
    out: dict[str, str] = {}
    for name, _ in DOC_FIELDS:
        for k in spellings(name):
            out.setdefault(k, name)
    return out


def parse_doc_time(raw: Column) -> Column:
    """Clock time as written: ISO text (optional fraction and Z), 'YYYY-MM-DD
    HH:MM:SS', or {"$date": ISO}. Anything else is NULL."""
    inner = F.when(F.regexp_like(raw, F.lit(r"^\s*\{")),
                   F.get_json_object(raw, "$['$date']")).otherwise(raw)
    ok = F.regexp_like(inner, F.lit(ISO_PATTERN))
    norm = F.regexp_replace(F.regexp_replace(inner, "Z$", ""), "T", " ")
    return F.when(ok, norm.try_cast("timestamp_ntz"))


def _number(v: Column) -> Column:
    d = F.when(F.regexp_like(v, F.lit(NUMBER_PATTERN)), v.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def _long(v: Column) -> Column:
    d = _number(v)
    return F.when(d == F.floor(d), F.coalesce(v.try_cast("long"), d.try_cast("long")))


def _typed(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return _number(v)
    if isinstance(dtype, T.LongType):
        return _long(v)
    return v


def _probe_col(key: str) -> str:
    """Column holding one key spelling's raw value. Columns are named by
    position because Spark resolves names case-insensitively, while
    'updatedAt' and 'updatedat' are different keys."""
    return f"k{all_spellings().index(key)}"


def probe(docs: DataFrame) -> DataFrame:
    """Adds `is_object` and one raw text column per key spelling."""
    keys = all_spellings()
    raw = F.json_tuple(F.col("body"), *keys)
    probed = docs.select("doc_id", "body", raw)
    renamed = probed.toDF("doc_id", "body", *[_probe_col(k) for k in keys])
    return renamed.withColumn("is_object", is_json_object(F.col("body")))


def _field(name: str, dtype: T.DataType) -> Column:
    if name == "updatedAt":
        return F.coalesce(*[parse_doc_time(blank_to_null(F.col(_probe_col(k)))) for k in spellings(name)])
    return _typed(F.coalesce(*[blank_to_null(F.col(_probe_col(k))) for k in spellings(name)]), dtype)


def with_canonical(probed: DataFrame) -> DataFrame:
    return probed.select("doc_id", "body", "is_object",
                         *[_field(n, t).cast(t).alias(n) for n, t in DOC_FIELDS])


def ingest_ping_docs(docs: DataFrame) -> DataFrame:
    """Canonical pings from raw documents; identical output rows count once.

    Documents that are not JSON objects or have no usable clock time are left
    out (see `ping_rejects`).
    """
    canon = with_canonical(probe(docs))
    kept = canon.where(F.col("is_object") & F.col("updatedAt").isNotNull())
    return kept.select(*[n for n, _ in DOC_FIELDS]).dropDuplicates()


def latest_documents(docs: DataFrame) -> DataFrame:
    """The latest usable version of each document as a ping whose `_id` is the document's id.

    Versions are ordered by `__v` where that is a JSON number (anything else
    comes first), then clock time, then text.
    """
    version = F.from_json("body", "`__v` double", {"allowNonNumericNumbers": "false"})["__v"]
    usable = with_canonical(probe(docs)).where(F.col("is_object") & F.col("updatedAt").isNotNull())
    fields = [n for n, _ in DOC_FIELDS if n != "_id"]
    latest = usable.groupBy("doc_id").agg(
        F.max_by(F.struct(*fields), F.struct(version.alias("version"), "updatedAt", "body")).alias("latest"))
    return latest.select(F.col("doc_id").alias("_id"), *[F.col(f"latest.{n}").alias(n) for n in fields])


def upsert_pings(store: DataFrame, documents: DataFrame) -> DataFrame:
    """`store` with every row of `documents` in place of the one with its `_id`, or added.

    Rows are replaced whole, nulls included, so merging again changes nothing.
    """
    columns = [n for n, _ in DOC_FIELDS]
    return (store.select(columns).join(documents.select("_id"), "_id", "left_anti").select(columns)
            .unionByName(documents.select(columns)))


def ping_rejects(docs: DataFrame) -> DataFrame:
    """Documents ingest leaves out, with the reason ('bad_json' or 'no_timestamp')."""
    canon = with_canonical(probe(docs))
    reason = (F.when(~F.col("is_object"), F.lit("bad_json"))
              .when(F.col("updatedAt").isNull(), F.lit("no_timestamp")))
    return canon.select("doc_id", "body", reason.alias("reason")).where(F.col("reason").isNotNull())


def doc_key_census(docs: DataFrame) -> DataFrame:
    """Top-level key spellings in JSON-object bodies, documents containing
    each, and the canonical field each feeds (NULL when none reads it)."""
    keys = F.json_object_keys(F.col("body"))
    exploded = (docs.where(is_json_object(F.col("body")))
                .select(F.explode(F.array_distinct(keys)).alias("key")))
    counts = exploded.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))
    mapping = canonical_of_key()
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return counts.select("key", "n_docs", F.try_element_at(lookup, F.col("key")).alias("canonical"))


def as_ping_table(ingested: DataFrame) -> DataFrame:
    """Canonical ping layout (createdAt unknown) for the feature pipeline."""
    return ingested.withColumn("createdAt", F.lit(None).cast("timestamp_ntz")).select(*PING_COLUMNS)
