"""The per-user feature table.

One pass over the whole ping table computes the device grain, the user-device
edge grain and the user grain, then joins user-grain frames onto the selected
targets. A target's features depend on its own pings and on all pings of the
devices it used; computing every user at once gives the same values as
computing each target's cohort on its own, without refetching shared devices
once per target.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.functions import geo, time
from telemetrix.operators import address, clustering, enrich, graph, locations, peers, profiles, rollups, sessions
from telemetrix.schema import (BRAND_BUCKETS, CARRIER_BUCKETS, CLASSES, DAY_PERIODS, FEATURE_COLUMNS, MOVEMENT_STATS,
                               NULLABLE_FEATURES, PAGES, feature_type)
from telemetrix.session import materialize
from telemetrix.sources.tables import distinct_pings_by_user

DEFAULT_RADIUS = 0.02


@dataclass
class FeatureFrames:
    """Intermediate tables of one run, each built when a feature first asks for it.

    `parts` are the per-ping derivations (see `enrich.PARTS`) that the run's
    features need, and `also` the ping columns they read as sent; nothing else
    is read or computed.
    """

    pings: DataFrame                      # distinct canonical pings
    cache: DataFrame | None = None
    places: DataFrame | None = None
    radius: float = DEFAULT_RADIUS
    parts: frozenset[str] = enrich.ALL_PARTS
    also: tuple[str, ...] = profiles.READINGS
    _memo: dict = field(default_factory=dict)

    def _get(self, name, build, keep: bool = False):
        """Build a frame once. `keep` frames feed several later branches and are
        written, so that each is computed exactly once."""
        if name not in self._memo:
            df = build()
            self._memo[name] = materialize(df, name) if keep else df
        return self._memo[name]

    @property
    def base(self) -> DataFrame:
        """The distinct pings with the columns the run reads; every branch of the plan starts here."""
        wanted = enrich.columns_for(self.parts).union(self.also)
        return self._get("base", lambda: self.pings.select([c for c in self.pings.columns if c in wanted]), keep=True)

    @property
    def enriched(self) -> DataFrame:
        """Pings with the parts asked for, without the texts behind them."""
        def build():
            texts = ["url", "brand", "carrier", "os_version", "preferred_locale", "platform", "lat3", "lon3"]
            return enrich.enrich(self.base, self.parts).drop(*texts)
        return self._get("enriched", build)

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: graph.user_device_edges(self.base), keep=True)

    @property
    def user_points(self) -> DataFrame:
        return self._get("user_points", lambda: locations.places_of(
            locations.place_counts(self.base, "user_id", "device"), "user_id"), keep=True)

    @property
    def device_points(self) -> DataFrame:
        return self._get("device_points", lambda: locations.places_of(
            locations.place_counts(self.base, "device"), "device"), keep=True)

    @property
    def location_classes(self) -> DataFrame:
        return self._get("location_classes", lambda: clustering.classify_points(self.user_points), keep=True)

    @property
    def timing_classes(self) -> DataFrame:
        return self._get("timing_classes", lambda: clustering.timing_classes(enrich.with_time_parts(self.base)), keep=True)

    def with_location_class(self, pings: DataFrame, how: str = "left") -> DataFrame:
        """User pings with the class of their place; `how="inner"` keeps only those with a place."""
        classes = self.location_classes.select("user_id", "lat_k", "lon_k", "location_class")
        return pings.where(F.col("user_id").isNotNull()).join(classes, ["user_id", "lat_k", "lon_k"], how)

    def with_timing_class(self, pings: DataFrame) -> DataFrame:
        """User pings with the class of their time of day."""
        return pings.join(self.timing_classes.select("user_id", "second_of_day", "timing_class"), ["user_id", "second_of_day"])

    @property
    def device_fills(self) -> DataFrame:
        """Per device, the statistics that fill gaps of its pings."""
        def build():
            which = set().union(*(enrich.PARTS[p][1] for p in self.parts))
            return self.base.where(F.col("device").isNotNull()).groupBy("device").agg(
                *[c.alias(name) for name, c in enrich.device_fill_exprs(which).items()])
        return self._get("device_fills", build, keep=True)

    @property
    def user_means(self) -> DataFrame:
        """Per user, mean speed and altitude (`usr_speed`, `usr_altitude`) with gaps filled from the device.

        Pings are combined by user and device first. A device's mean then
        counts once for each of the pings that it fills.
        """
        def build():
            sums = [f(c).alias(f"{name}_{c}") for c in ("speed", "altitude") for name, f in (("sum", F.sum), ("n", F.count))]
            pairs = self.base.where(F.col("user_id").isNotNull()).groupBy("user_id", "device").agg(
                F.count(F.lit(1)).alias("n"), *sums).join(self.device_fills, "device", "left")

            def mean(c: str):
                filled = F.when(F.col(f"dev_{c}").isNotNull(), F.col("n") - F.col(f"n_{c}")).otherwise(0)
                total = F.coalesce(f"sum_{c}", F.lit(0.0)) + filled * F.coalesce(f"dev_{c}", F.lit(0.0))
                return F.try_divide(F.sum(total), F.sum(F.col(f"n_{c}") + filled)).alias(f"usr_{c}")
            return pairs.groupBy("user_id").agg(mean("speed"), mean("altitude"))
        return self._get("user_means", build, keep=True)

    @property
    def classed(self) -> DataFrame:
        """User pings with the class of their place, or null without one.

        Only pings with a gap meet the statistics of their device.
        """
        def build():
            axes = {"lat_k": geo.grid3(F.col("latitude")), "lon_k": geo.grid3(F.col("longitude"))}
            values = {c: F.col(c) for c in ("battery", "speed", "altitude") if c in self.base.columns}
            rows = self.base.where(F.col("user_id").isNotNull()).select(
                "user_id", "device", "_id", "updatedAt", *[c.alias(name) for name, c in (axes | values).items()])
            filled = [c for c in rows.columns if f"dev_{c}" in self.device_fills.columns]
            gap = F.col("device").isNotNull() & functools.reduce(operator.or_, [F.col(c).isNull() for c in filled])
            mended = rows.where(gap).join(self.device_fills, "device").select(
                *[F.coalesce(c, f"dev_{c}").alias(c) if c in filled else c for c in rows.columns])
            classes = self.location_classes.select("user_id", "lat_k", "lon_k", "location_class")
            return rows.where(~gap).unionByName(mended).drop("device").join(
                classes, ["user_id", "lat_k", "lon_k"], "left").drop("lat_k", "lon_k")
        return self._get("classed", build, keep=True)

    @property
    def sessions(self) -> DataFrame:
        def build():
            rows = self.classed.where(F.col("location_class").isNotNull())
            return sessions.session_table(sessions.sessionize(rows.select("user_id", "_id", "updatedAt", "location_class")))
        return self._get("sessions", build)

    @property
    def user_profile(self) -> DataFrame:
        """What each user's pings say as sent, in one pass."""
        def build():
            pings = self.base.where(F.col("user_id").isNotNull())
            return enrich.enrich(pings, {"time", "page", "brand"}).groupBy("user_id").agg(*profiles.user_profile_aggs())
        return self._get("user_profile", build, keep=True)

    def user_carriers_and_versions(self) -> DataFrame:
        """Per user, carriers and OS versions with gaps filled from the device; each combination is looked at once."""
        sent = self.base.where(F.col("user_id").isNotNull()).select("user_id", "device", "carrier", "os_version").distinct()
        filled = enrich.finish_os(enrich.finish_carrier(
            sent.join(self.device_fills.select("device", "dev_carrier", "dev_os"), "device", "left")))
        return filled.groupBy("user_id").agg(
            *profiles.carrier_flags(lambda c: f"user_carriers_{c}", "total_user_carriers"), *profiles.os_version_summary())

    def user_builds(self) -> DataFrame:
        """Per user, the median over their pings of each device's median build."""
        return self.edges.join(self.device_fills.select("device", "dev_build"), "device").groupBy("user_id").agg(
            F.percentile("dev_build", 0.5, F.col("n_pings")).alias("Phone_Build_Median"))

    def first_readings(self) -> DataFrame:
        """Per user, the readings of their earliest ping, with gaps filled."""
        first = self.user_profile.select("user_id", "first.*")
        filled = first.join(self.device_fills.select("device", "dev_speed", "dev_altitude"), "device", "left").join(
            self.user_means, "user_id", "left")
        return filled.select("user_id", "battery_state", *[
            F.coalesce(c, f"dev_{c}", f"usr_{c}", F.lit(0.0)).alias(c) for c in ("speed", "altitude")])

    def user_classes(self) -> DataFrame:
        """Per user, readings and entries in each location and timing class.

        A timing class is one stretch of the day, so its first and last second
        tell it, and pings meet one row for their user.
        """
        of_class = {k: F.when(F.col("timing_class") == f"class_{k}", F.col("second_of_day")) for k in CLASSES}
        stretches = self.timing_classes.groupBy("user_id").agg(
            *[f(c).alias(f"{name}_{k}") for k, c in of_class.items() for name, f in (("from", F.min), ("to", F.max))])
        rows = self.classed.select("user_id", "location_class", time.second_of_day(F.col("updatedAt")).alias("second_of_day"),
                                   "battery", "speed", "altitude").repartition("user_id")
        timed = rows.join(stretches, "user_id").join(self.user_means, "user_id")
        timing_class = F.coalesce(*[
            F.when(F.col("second_of_day").between(F.col(f"from_{k}"), F.col(f"to_{k}")), F.lit(f"class_{k}")) for k in CLASSES])
        return timed.select("user_id", "location_class", timing_class.alias("timing_class"), "battery", *[
            F.coalesce(c, f"usr_{c}", F.lit(0.0)).alias(f"{c}_filled") for c in ("speed", "altitude")]
        ).groupBy("user_id").agg(
            *sessions.battery_by_location_timing_aggs(),
            *sessions.sensors_by_class_aggs("location_class", "location"), *sessions.entries_by_class_aggs("location_class", "location"),
            *sessions.sensors_by_class_aggs("timing_class", "timing"), *sessions.entries_by_class_aggs("timing_class", "timing"))

    @property
    def modal(self) -> DataFrame:
        return self._get("modal", lambda: locations.modal_location(self.base))

    @property
    def address_flags(self) -> DataFrame:
        return self._get("address_flags", lambda: address.modal_address_flags(
            self.modal, self.cache, self.places, self.radius))

    @property
    def battery(self) -> DataFrame:
        def build():
            own = self.user_profile.select("user_id", *[f"own_{p}" for p in DAY_PERIODS])
            return peers.battery_by_day_period(own, self.edges.select("user_id", "device"))
        return self._get("battery", build)

    @property
    def device_profile(self) -> DataFrame:
        """What each device's pings report, counted over all its users.

        Pings are combined by device as they are read: no derivation here needs
        a statistic of the device.
        """
        def build():
            pings = self.base.where(F.col("device").isNotNull())
            derived = enrich.with_known_carrier(enrich.enrich(pings, {"time", "page", "brand"}))
            return derived.groupBy("device").agg(*profiles.device_profile_aggs())
        return self._get("device_profile", build)

    def rolled_device_profiles(self) -> DataFrame:
        """Per user: places, brands, carriers, pages and day periods of their devices, once for each ping."""
        sums = {"associated_device_different_locations_visited": "device_different_locations_visited"}
        sums.update({f"associated_device_brand_{b}_count": f"device_brand_{b}_count" for b in BRAND_BUCKETS})
        sums["associated_device_total_brands"] = "device_total_brands"
        sums.update({f"associated_device_carriers_{c}": f"device_carriers_{c}" for c in CARRIER_BUCKETS})
        sums["associated_device_total_carriers"] = "device_total_carriers"
        sums.update({f"associated_device_page_visit_{u}": f"device_page_visit_{u}" for u in PAGES})
        sums["associated_device_total_page_visits"] = "device_total_page_visits"
        sums.update({f"Associated_Device_{p}_Count": f"Device_{p}_Count" for p in DAY_PERIODS})
        n_points = locations.point_counts(self.device_points, "device", "device_different_locations_visited")
        return rollups.weighted_rollup(self.edges, self.device_profile.join(n_points, "device", "left"), sums)

    def rolled_device_movement(self) -> DataFrame:
        """Per user: the largest movement of any device they used."""
        move = locations.pairwise_spread(self.device_points, "device", "Device")
        return rollups.max_rollup(self.edges, move, {
            f"Associated_Device_{s}_Movement": f"Device_{s}_Movement" for s in MOVEMENT_STATS})

    def sharing(self) -> DataFrame:
        """Per user: devices used, and users of those devices, once for each ping."""
        n_users = self.edges.groupBy("device").agg(F.count(F.lit(1)).alias("n_users"))
        return self.edges.join(n_users, "device").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("associated_devices"),
            F.sum(F.col("n_pings") * F.col("n_users")).cast("long").alias("associated_users"))


def conform_features(users: DataFrame, *frames: DataFrame) -> DataFrame:
    """Shape partial user-grain frames into the fixed feature schema.

    Every user of `users` gets one row; each of the 153 features is taken from
    the first frame that has it. Features that no frame has are 0, as are empty
    cells, except those that are NULL when nothing was observed. Extra columns
    are dropped; columns have fixed types and follow the published order after
    `user_id`.
    """
    out = users.select("user_id").distinct()
    seen: set[str] = set()
    for frame in frames:
        keep = [c for c in frame.columns if c in FEATURE_COLUMNS and c not in seen]
        if not keep:
            continue
        seen.update(keep)
        out = out.join(frame.select("user_id", *keep), "user_id", "left")
    cols = [F.col("user_id").cast("long")]
    for name in FEATURE_COLUMNS:
        value = F.col(name) if name in seen else F.lit(0)
        if name not in NULLABLE_FEATURES:
            value = F.coalesce(value, F.lit(0))
        cols.append(value.cast(feature_type(name)).alias(name))
    return out.select(*cols)


def user_features(frames: FeatureFrames, selected: DataFrame) -> DataFrame:
    """Feature rows for the selected targets that have at least one device.

    Frames that take much sorting are stored first. Otherwise all would be
    computed in the tasks of the last join, and share their memory.
    """
    users = selected.join(frames.edges.select("user_id").distinct(), "user_id", "left_semi")
    user_points = locations.point_counts(frames.user_points, "user_id", "user_different_locations_visited")
    user_move = locations.pairwise_spread(frames.user_points, "user_id", "User")
    dwell = materialize(sessions.dwell_by_location(frames.sessions), "dwell")
    classes = materialize(frames.user_classes(), "user-classes")
    filled = materialize(frames.user_carriers_and_versions().join(frames.first_readings(), "user_id").join(
        frames.user_builds(), "user_id", "left"), "filled-profile")
    return conform_features(users, frames.user_profile, filled, classes, frames.battery, user_points, user_move,
                            frames.rolled_device_profiles(), frames.rolled_device_movement(), frames.sharing(), dwell,
                            frames.address_flags)


def pings_behind(pings: DataFrame, users: DataFrame) -> DataFrame:
    """The pings that features of `users` depend on.

    These are all pings of their devices, and all pings of everyone who used
    one of them, whose readings fill gaps.
    """
    used = materialize(pings.where("user_id is not null and device is not null").select("user_id", "device").distinct())
    devices = used.join(users, "user_id", "left_semi").select("device").distinct()
    people = used.join(devices, "device", "left_semi").select("user_id").unionByName(users.select("user_id")).distinct()
    # Whoever used one of the devices is among the people, so only pings without a user are told by device.
    return pings.where("user_id is not null").join(people, "user_id", "left_semi").unionByName(
        pings.where("user_id is null").join(devices, "device", "left_semi").select(pings.columns)).select(pings.columns)


def due_users(pings: DataFrame, selected: DataFrame, table: DataFrame) -> DataFrame:
    """Selected users whose row in `table` is missing or older than a ping on them or their devices.

    Users without a known device get no features and are never due.
    """
    by_pair = materialize(pings.groupBy("user_id", "device").agg(F.max("createdAt").alias("arrival")))
    by_device = by_pair.where("device is not null").groupBy("device").agg(F.max("arrival").alias("arrival"))
    used = by_pair.where("user_id is not null")
    shared = used.select("user_id", "device").join(by_device, "device").groupBy("user_id").agg(F.max("arrival").alias("shared"))
    arrivals = used.groupBy("user_id").agg(F.max("arrival").alias("own")).join(shared, "user_id").select(
        "user_id", F.greatest("own", "shared").alias("arrival"))
    return (selected.join(arrivals, "user_id").join(table.select("user_id", "computed_at"), "user_id", "left")
            .where("computed_at is null or arrival > computed_at").select("user_id"))


def incremental_update(pings: DataFrame, cache: DataFrame, places: DataFrame, selected: DataFrame,
                       table: DataFrame) -> DataFrame:
    """`table` brought up to date: due users get a new row, everyone else keeps theirs.

    `table` has one row per user: `user_id`, `computed_at` (the time up to
    which stored pings are counted) and the features. What is due follows from
    the inputs alone, so a rerun after a stop does the same work, and a run on
    the result without new pings finds nobody due.
    """
    due = materialize(due_users(pings, selected, table), "due-users")
    counted = pings.agg(F.max("createdAt")).first()[0]
    frames = FeatureFrames(pings=distinct_pings_by_user(pings_behind(pings, due)), cache=cache, places=places)
    fresh = materialize(user_features(frames, due).withColumn(
        "computed_at", F.lit(counted).cast("timestamp_ntz")), "new-features")
    columns = ["user_id", "computed_at", *FEATURE_COLUMNS]
    return fresh.select(columns).unionByName(table.select(columns).join(fresh.select("user_id"), "user_id", "left_anti"))
