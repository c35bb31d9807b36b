"""Runnable jobs: each takes a SparkSession and a folder of input tables and
returns the job's result as a DataFrame.

Every job reads whole tables from `data_dir` (`<name>.parquet`) and runs
entirely on Spark; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetrix.functions import geo
from telemetrix.operators import (address, approx, clustering, enrich, graph, handovers, locations, peers, profiles,
                                  quality, rollups)
from telemetrix.operators import sessions as sess
from telemetrix.operators import travel
from telemetrix.plans import applications
from telemetrix.plans import features as feat
from telemetrix.plans import model, targets as tgt
from telemetrix.schema import DAY_PERIODS
from telemetrix.session import materialize, new_output_path
from telemetrix.sources import ping_docs, tables
from telemetrix.sources.store import VersionedTable
from telemetrix.streaming import day_periods as stream_periods
from telemetrix.streaming import sessions as stream_sessions_mod


# ------------------------------------------------------------------ helpers

def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_pings(tables.read_pings(spark, data_dir))


def _users(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def _devices(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("device").isNotNull()).select("device").distinct()


def _frames(spark: SparkSession, data_dir: str, parts: set[str] = frozenset(), also: tuple[str, ...] = ()) -> feat.FeatureFrames:
    """The tables behind some features: those that read the given parts of `enrich` and ping columns."""
    return feat.FeatureFrames(pings=_pings(spark, data_dir), parts=frozenset(parts), also=also)


def _selected(spark: SparkSession, data_dir: str, excluded=(1,)) -> DataFrame:
    return tgt.select_targets(tables.read_targets(spark, data_dir), excluded)


# ------------------------------------------------------------ per-ping jobs

def ping_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day period, clock minute and second of day of each ping."""
    return enrich.with_time_parts(_pings(spark, data_dir)).select(
        "_id", "day_period", "minute_of_day", "second_of_day")


def url_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """App page named by each ping's request URL."""
    return enrich.with_page(_pings(spark, data_dir)).select("_id", "page")


def brand_carrier_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand bucket and device-filled carrier bucket of each ping."""
    df = enrich.with_carrier_bucket(enrich.with_brand_bucket(_pings(spark, data_dir)))
    return df.select("_id", "brand_bucket", "carrier_bucket")


def os_locale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-filled OS version number and user-filled language of each ping."""
    df = enrich.with_language(enrich.with_os_number(_pings(spark, data_dir)))
    return df.select("_id", "os_version_num", "language")


def impute_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and altitude with gaps filled (device mean, user mean, 0)."""
    df = enrich.impute_sensor_means(_pings(spark, data_dir))
    return df.select("_id", F.col("speed_filled").alias("speed"), F.col("altitude_filled").alias("altitude"))


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located pings on the 3-decimal grid, missing axes filled from the device."""
    df = enrich.impute_coordinates(_pings(spark, data_dir))
    return df.select("_id", "user_id", "device", F.col("lat3").alias("latitude"),
                     F.col("lon3").alias("longitude"))


# ------------------------------------------------------------ graph jobs

def user_device_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, device) pairs with the pings linking them."""
    return graph.user_device_edges(_pings(spark, data_dir))


def user_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per user."""
    return graph.user_device_counts(tables.read_pings(spark, data_dir))


def device_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and pings per device."""
    return graph.device_user_counts(_pings(spark, data_dir))


def top_shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 devices with the most distinct users."""
    return graph.top_shared_devices(graph.device_user_counts(_pings(spark, data_dir)), 100)


def device_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users connected through shared devices, any number of hops."""
    return graph.device_graph_components(graph.user_device_edges(tables.read_pings(spark, data_dir)))


def cohort_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected target's own pings plus all pings on its devices."""
    return tgt.cohort_for_targets(_selected(spark, data_dir), _pings(spark, data_dir))


def device_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints of each device's users in order, to tell handsets sold on from shared ones."""
    return handovers.device_user_history(tables.read_pings(spark, data_dir))


# ------------------------------------------------------------ user profiles

def _user_agg(pings: DataFrame, aggs) -> DataFrame:
    return pings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)


def _device_agg(pings: DataFrame, aggs) -> DataFrame:
    return pings.where(F.col("device").isNotNull()).groupBy("device").agg(*aggs)


def day_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per day period for each user."""
    return _user_agg(enrich.with_time_parts(_pings(spark, data_dir)), profiles.period_counts("Associated_User"))


def device_day_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per day period for each device, all users included."""
    return _device_agg(enrich.with_time_parts(_pings(spark, data_dir)), profiles.period_counts("Device"))


def brand_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 presence of each brand bucket per user, and distinct buckets."""
    df = enrich.with_brand_bucket(_pings(spark, data_dir))
    return _user_agg(df, profiles.brand_flags(lambda b: f"user_associated_brand_{b}_count", "user_total_brands"))


def device_brand_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 presence of each brand bucket per device, and distinct buckets."""
    df = enrich.with_brand_bucket(_pings(spark, data_dir))
    return _device_agg(df, profiles.brand_flags(lambda b: f"device_brand_{b}_count", "device_total_brands"))


def carrier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 presence of each carrier bucket per user, and distinct buckets."""
    df = enrich.with_carrier_bucket(_pings(spark, data_dir))
    return _user_agg(df, profiles.carrier_flags(lambda c: f"user_carriers_{c}", "total_user_carriers"))


def device_carrier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 presence of each carrier bucket per device, and distinct buckets."""
    return _device_agg(enrich.with_known_carrier(tables.read_pings(spark, data_dir)), profiles.device_carrier_flags())


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per app page for each user, and in total."""
    df = enrich.with_page(_pings(spark, data_dir))
    return _user_agg(df, profiles.page_counts("user_page_visit", "user_total_page_visits"))


def device_page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per app page for each device, and in total."""
    df = enrich.with_page(_pings(spark, data_dir))
    return _device_agg(df, profiles.page_counts("device_page_visit", "device_total_page_visits"))


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per page over all pings: pings and distinct users."""
    df = enrich.with_page(_pings(spark, data_dir))
    return df.groupBy("page").agg(F.count(F.lit(1)).alias("n_pings"),
                                  F.count_distinct("user_id").alias("n_users"))


def health_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory in use, free disk share and screen-lock share per user."""
    return _user_agg(_pings(spark, data_dir), profiles.health_ratios())


def entry_and_timing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and distinct clock minutes per user."""
    return _user_agg(enrich.with_time_parts(_pings(spark, data_dir)), profiles.entry_and_timing_counts())


def os_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct OS versions and the highest one per user."""
    return _user_agg(enrich.with_os_number(_pings(spark, data_dir)), profiles.os_version_summary())


def locale_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interface languages per user."""
    return _user_agg(enrich.with_language(_pings(spark, data_dir)), profiles.locale_diversity())


def first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, altitude and battery state of each user's earliest ping."""
    df = enrich.impute_sensor_means(_pings(spark, data_dir))
    return _user_agg(df, profiles.first_reading()).select("user_id", *profiles.first_reading_columns())


def build_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over the user's pings of their device's median build."""
    p = _pings(spark, data_dir)
    df = enrich.attach_key_values(p, "device", {"device_build": F.median("build")})
    return _user_agg(df, profiles.build_median())


def battery_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median battery per day period, gaps filled from co-users of the same devices."""
    p = enrich.with_time_parts(_pings(spark, data_dir))
    own = _user_agg(p, profiles.own_battery_medians())
    return peers.battery_by_day_period(own, graph.user_device_edges(p).select("user_id", "device"))


# ------------------------------------------------------------ locations

def modal_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent 4-decimal location."""
    return locations.modal_location(_pings(spark, data_dir)).select("user_id", "latitude", "longitude", "n_pings")


def _places(pings: DataFrame, key: str) -> DataFrame:
    return locations.places_of(locations.place_counts(pings, *{key: None, "device": None}), key)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 3-decimal places per user (0 when none)."""
    p = _pings(spark, data_dir)
    counts = locations.point_counts(_places(p, "user_id"), "user_id", "user_different_locations_visited")
    return _users(p).join(counts, "user_id", "left").fillna(0, subset=["user_different_locations_visited"])


def device_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 3-decimal places per device (0 when none)."""
    p = _pings(spark, data_dir)
    counts = locations.point_counts(_places(p, "device"), "device", "device_different_locations_visited")
    return _devices(p).join(counts, "device", "left").fillna(0, subset=["device_different_locations_visited"])


def _movement(spark, data_dir, key, prefix):
    p = _pings(spark, data_dir)
    spread = locations.pairwise_spread(materialize(_places(p, key), "places"), key, prefix)
    keys = _users(p) if key == "user_id" else _devices(p)
    cols = [f"{prefix}_{s}_Movement" for s in ("Max", "Average", "Total")]
    return keys.join(spread, key, "left").fillna(0.0, subset=cols).select(key, *cols)


def user_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, mean and total pairwise distance between a user's distinct places."""
    return _movement(spark, data_dir, "user_id", "User")


def device_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, mean and total pairwise distance between a device's distinct places."""
    return _movement(spark, data_dir, "device", "Device")


# ------------------------------------------------------------ addresses

def address_cache_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and address-component flags of every cache entry."""
    return address.address_cache_flags(tables.read_address_cache(spark, data_dir))


def address_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level address component name in the cache, one row per occurrence."""
    return address.address_key_list(tables.read_address_cache(spark, data_dir))


def address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached address of each user's modal location."""
    modal = locations.modal_location(_pings(spark, data_dir))
    return address.address_lookup(modal, tables.read_address_cache(spark, data_dir)).select(
        "user_id", "lat_long", "address_json")


def address_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal points the cache cannot answer, with the users at each."""
    modal = locations.modal_location(_pings(spark, data_dir))
    misses = address.cache_misses(modal, tables.read_address_cache(spark, data_dir))
    return misses.groupBy("lat4", "lon4").agg(F.count(F.lit(1)).alias("n_users")).select(
        geo.from_grid4(F.col("lat4")).alias("latitude"), geo.from_grid4(F.col("lon4")).alias("longitude"),
        "n_users")


def reverse_geocode_nearest(spark: SparkSession, data_dir: str, radius: float = feat.DEFAULT_RADIUS) -> DataFrame:
    """Nearest known place within the radius of each cache-missing modal point."""
    modal = locations.modal_location(_pings(spark, data_dir))
    misses = address.cache_misses(modal, tables.read_address_cache(spark, data_dir))
    return address.nearest_place(misses, tables.read_places(spark, data_dir), radius)


def modal_address_flags(spark: SparkSession, data_dir: str, radius: float = feat.DEFAULT_RADIUS) -> DataFrame:
    """Address components present at each user's modal location."""
    modal = locations.modal_location(_pings(spark, data_dir))
    return address.modal_address_flags(modal, tables.read_address_cache(spark, data_dir),
                                       tables.read_places(spark, data_dir), radius)


# ------------------------------------------------------------ classes, sessions

def location_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three location classes per user, numbered by pings held."""
    points = materialize(_places(_pings(spark, data_dir), "user_id"), "places")
    return clustering.classify_points(points).select(
        "user_id", geo.from_grid3(F.col("lat_k")).alias("latitude"),
        geo.from_grid3(F.col("lon_k")).alias("longitude"), "location_class", "n_pings")


def timing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three timing classes per user over the clock times of their pings."""
    return clustering.timing_classes(enrich.with_time_parts(_pings(spark, data_dir)))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of located pings, split on a 30-minute gap or a class change."""
    return _frames(spark, data_dir, {"coordinates"}).sessions.select(
        "user_id", "session_no", "location_class", "session_start", "session_end", "n_pings", "time_spent")


def dwell_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median distinct session length per location class."""
    return sess.dwell_by_location(_frames(spark, data_dir, {"coordinates"}).sessions)


def battery_by_location_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median battery per (location class, timing class)."""
    fr = _frames(spark, data_dir, {"coordinates", "time"}, ("battery",))
    classed = fr.with_timing_class(fr.with_location_class(fr.enriched, "inner"))
    return classed.groupBy("user_id").agg(*sess.battery_by_location_timing_aggs())


def sensors_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median battery, speed and altitude per location class."""
    fr = _frames(spark, data_dir, {"coordinates", "sensors"}, ("battery",))
    return fr.with_location_class(fr.enriched, "inner").groupBy("user_id").agg(
        *sess.sensors_by_class_aggs("location_class", "location"))


def entries_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located pings per location class."""
    classes = _frames(spark, data_dir, {"coordinates"}).location_classes
    return classes.groupBy("user_id").agg(*sess.entries_of_classes("location_class", "location"))


def sensors_by_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median battery, speed and altitude per timing class."""
    fr = _frames(spark, data_dir, {"time", "sensors"}, ("battery",))
    return fr.with_timing_class(fr.enriched).groupBy("user_id").agg(*sess.sensors_by_class_aggs("timing_class", "timing"))


def entries_by_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per timing class."""
    return _frames(spark, data_dir, {"time"}).timing_classes.groupBy("user_id").agg(
        *sess.entries_of_classes("timing_class", "timing"))


# ------------------------------------------------------------ roll-ups

def _rolled(fr: feat.FeatureFrames, rolled: DataFrame, columns: list[str]) -> DataFrame:
    return rollups.with_users(_users(fr.base), rolled.select("user_id", *columns), columns)


def rollup_associated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per device, summed over each user's pings."""
    fr = _frames(spark, data_dir)
    return _rolled(fr, fr.sharing(), ["associated_users"])


def rollup_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device location, brand, carrier and page profiles rolled up per user."""
    fr = _frames(spark, data_dir, {"coordinates", "brand", "carrier", "page", "time"})
    return _rolled(fr, fr.rolled_device_profiles(), [c for c in feat.FEATURE_COLUMNS if c.startswith("associated_device_")])


def rollup_device_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest movement of any device a user used."""
    fr = _frames(spark, data_dir, {"coordinates"})
    return _rolled(fr, fr.rolled_device_movement(), [f"Associated_Device_{s}_Movement" for s in ("Max", "Average", "Total")])


def rollup_device_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device day-period counts summed over each user's pings."""
    p = enrich.with_time_parts(_pings(spark, data_dir))
    dev = _device_agg(p, profiles.period_counts("Device"))
    edges = graph.user_device_edges(p)
    cols = [f"Associated_Device_{q}_Count" for q in DAY_PERIODS]
    rolled = edges.join(dev, "device").groupBy("user_id").agg(*[
        F.sum(F.col("n_pings") * F.col(f"Device_{q}_Count")).cast("long").alias(f"Associated_Device_{q}_Count")
        for q in DAY_PERIODS])
    return _users(p).join(rolled, "user_id", "left").fillna(0, subset=cols)


# ------------------------------------------------------------ quality, history

def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values per ping column."""
    return quality.ping_quality_report(tables.read_table(spark, data_dir, "pings"))


def duplicate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each `_id` delivered more than once, with its copies."""
    return quality.duplicate_pings(tables.read_table(spark, data_dir, "pings"))


def feature_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest feature-history row."""
    return tgt.feature_history_latest(tables.read_feature_history(spark, data_dir))


def select_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct target ids minus the excluded test account."""
    return _selected(spark, data_dir)


def _kept_table(spark: SparkSession, path: str | None, name: str, first: DataFrame) -> VersionedTable:
    """The table that earlier runs left at `path`, or a new one that starts with `first`."""
    table = VersionedTable(spark, path or new_output_path(spark, name))
    if not table.version():
        table.replace(first)
    return table


def resume_pending(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Selected targets that have no feature-history row yet; theirs are computed and appended.

    `history` is the folder of the feature history that runs share. Where it is
    new or not given, the history starts with the `feature_history` table. A
    run after this one finds only targets pending that have no known device.
    """
    table = _kept_table(spark, history, "feature-history", tables.read_feature_history(spark, data_dir))
    pending = materialize(tgt.resume_pending(_selected(spark, data_dir), table.read()), "pending-targets")
    table.append(tgt.history_rows(_pings(spark, data_dir), pending))
    return pending


def targets_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target list written as CSV files and read back from them, value for value."""
    targets = tables.read_targets(spark, data_dir)
    path = new_output_path(spark, "targets-csv")
    tables.write_csv_table(targets, path)
    return tables.read_csv_table(spark, path, targets.schema)


def refresh_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows of users with feature rows, written as the next run's target table."""
    out = tgt.refresh_targets(tables.read_targets(spark, data_dir), tables.read_feature_history(spark, data_dir))
    path = new_output_path(spark, "refreshed-targets")
    tables.write_parquet_table(out, path)
    return spark.read.parquet(path)


def targets_without_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected targets with no known device; they get no feature row."""
    return tgt.targets_without_devices(_selected(spark, data_dir), tables.read_pings(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive pings of one user too far apart for anyone to have travelled."""
    return travel.impossible_travel(_pings(spark, data_dir))


# ------------------------------------------------------------ raw documents

def ingest_ping_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical typed pings from raw JSON documents, written as a table beside one of the rejects."""
    ping_rejects(spark, data_dir)
    return materialize(ping_docs.ingest_ping_docs(tables.read_ping_docs(spark, data_dir)), "pings")


def ping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents that cannot become pings, with the reason, written as a table."""
    return materialize(ping_docs.ping_rejects(tables.read_ping_docs(spark, data_dir)), "ping-rejects")


def upsert_ping_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ping store with the latest version of every raw document merged in."""
    latest = materialize(ping_docs.latest_documents(tables.read_ping_docs(spark, data_dir)), "latest-documents")
    return materialize(ping_docs.upsert_pings(_pings(spark, data_dir), latest), "ping-store")


def doc_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key spellings seen in raw documents and the field each feeds."""
    return ping_docs.doc_key_census(tables.read_ping_docs(spark, data_dir))


# ------------------------------------------------------------ feature table

def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: user_id plus 153 features for every selected target."""
    pings = tables.distinct_pings_by_user(tables.read_pings(spark, data_dir))
    fr = feat.FeatureFrames(pings=pings, cache=tables.read_address_cache(spark, data_dir),
                            places=tables.read_places(spark, data_dir))
    return materialize(feat.user_features(fr, _selected(spark, data_dir)), "feature-table")


def application_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan application, the applicant's behaviour as it was known when they applied."""
    return applications.application_features_as_of(tables.read_targets(spark, data_dir), _pings(spark, data_dir))


def conform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial feature frames shaped into the fixed feature schema."""
    p = enrich.with_time_parts(_pings(spark, data_dir))
    partial_a = _user_agg(p, profiles.period_counts("Associated_User") + profiles.entry_and_timing_counts())
    partial_b = graph.user_device_counts(p).withColumn("not_a_feature", F.lit(1))
    return feat.conform_features(_selected(spark, data_dir), partial_a, partial_b)


def user_features_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from raw JSON documents."""
    docs = tables.read_ping_docs(spark, data_dir)
    pings = ping_docs.as_ping_table(ping_docs.latest_documents(docs))
    by_user = pings.repartition(F.coalesce("user_id", F.xxhash64("_id")))  # as in `distinct_pings_by_user`
    fr = feat.FeatureFrames(pings=by_user, cache=tables.read_address_cache(spark, data_dir),
                            places=tables.read_places(spark, data_dir))
    return feat.user_features(fr, _selected(spark, data_dir))


def user_features_incremental(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """The feature table, with the rows of targets that have newer pings computed anew.

    `features` is the folder of the feature table that runs share. Where it is
    new or not given, the table starts with `feature_table`.
    """
    table = _kept_table(spark, features, "feature-table", tables.read_table(spark, data_dir, "feature_table"))
    table.replace(feat.incremental_update(
        tables.read_pings(spark, data_dir), tables.read_address_cache(spark, data_dir), tables.read_places(spark, data_dir),
        _selected(spark, data_dir), table.read()))
    return table.read()


# ------------------------------------------------------------ streaming

def stream_day_period_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Day-period counts per user maintained from the ping feed as a stream.

    With `state`, a folder that runs share, each run goes on where the one
    before it ended or stopped. Without it, a run reads the feed from its start.
    """
    return stream_periods.run_to_completion(spark, tables.table_path(data_dir, "pings"), state)


def stream_sessions(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Inactivity-gap sessions per user maintained from the ping feed as a stream; `state` as above."""
    return stream_sessions_mod.run_to_completion(spark, tables.table_path(data_dir, "pings"), state)


# ------------------------------------------------------------ approximate

def approx_user_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per user."""
    return approx.user_device_counts(tables.read_pings(spark, data_dir))


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct 3-decimal places per device."""
    pings = _pings(spark, data_dir)
    return approx.distinct_points(pings, _places(pings, "device"))


def approx_battery_median_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median battery per user and day period."""
    return approx.battery_median_by_period(enrich.with_time_parts(_pings(spark, data_dir)))


# ------------------------------------------------------------ model

def profitability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of the profitability label from behavioural features, with its held-out quality."""
    labels = model.latest_labels(tables.read_targets(spark, data_dir))
    features = user_features(spark, data_dir)
    return model.coefficients(spark, model.train(features, labels)).unionByName(model.held_out_quality(features, labels))


def profitability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a profitable outcome for every selected target."""
    labels = model.latest_labels(tables.read_targets(spark, data_dir))
    features = user_features(spark, data_dir)
    everyone = _selected(spark, data_dir).join(features, "user_id", "left")
    return model.cross_scores(everyone, features, labels)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates profitable from unprofitable targets."""
    labels = model.latest_labels(tables.read_targets(spark, data_dir))
    return model.screen_features(user_features(spark, data_dir), labels)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's applicants differ from the first month's, feature by feature."""
    return model.feature_drift(user_features(spark, data_dir), tables.read_targets(spark, data_dir))
