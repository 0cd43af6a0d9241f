"""Dispatch advice for each live order: ETA, price, driver bonus and a flood-avoiding route.

The conditions of a ten-minute slot are the rainfall and water levels observed in that slot and the previous one.
An order gets its initial advice in the slot in which it was placed, and is reviewed in each slot of its promised
delivery window in which conditions change. A review that changes the advice is published as the next revision.
The customer's price is set once and never changes.

Each order remains a single row, with its reviews in an array bounded by the number of slots in its delivery
window. Joins and shuffles therefore operate on orders, never on exploded reviews or routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    any_of,
    to_indicator,
    alias_columns,
    or_default,
    positive,
    with_expensive_columns,
)
from stormlane.functions.conditions import HEAVY_RAIN_MM, IMPASSABLE_DEPTH_CM
from stormlane.functions.delivery import (
    PROMISED_MIN,
    RAIN_INCENTIVE_MULTIPLIER,
    promised_minutes,
)
from stormlane.functions.geo import (
    CITY_BBOX,
    REPORT_COORDS,
    endpoints_within_bbox,
    great_circle_m,
)
from stormlane.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    epoch_micros,
    from_epoch,
    to_micros,
    period_number,
)
from stormlane.models.eta import EtaModels
from stormlane.operators.joins import lookup
from stormlane.operators.nearby import join_within_radius
from stormlane.operators.road_graph import DRIEST
from stormlane.plans.exposure import NEAR_END_M
from stormlane.plans.roads import DRY_SCENARIO, JUNCTION, JUNCTION_RADIUS_M, RoadNetwork
from stormlane.scratch import MaterializedTable, materialize
from stormlane.session import run_concurrently
from stormlane.sources.formats import write_parquet
from stormlane.sources.schemas import to_ddl, field_names
from stormlane.sources.tables import KeyedTable
from stormlane.sources.topics import Topic, to_json_payload, to_messages
from stormlane.streaming.eta import (
    predict_adaptive_eta,
    predict_dry_eta,
    with_local_hour,
)
from stormlane.streaming.matching import SLOT
from stormlane.streaming.orders import (
    ENDPOINT_COLUMNS,
    ORDER_FIELDS,
    OrderContextBatch,
    add_order_context_handler,
    once,
)
from stormlane.streaming.pricing import with_prices
from stormlane.streaming.service import Service

ADVICE_SCHEMA = (
    "order_id string, order_time timestamp_ntz, service_type string, revision int, advised_at timestamp_ntz, "
    "prcp_mm double, max_depth_cm double, eta_min double, price_vnd bigint, driver_bonus_vnd bigint, "
    "shortest_m bigint, route_m bigint, route_flooded_m bigint, route_junctions array<bigint>"
)

# Order attributes stored alongside the advice for use in later reviews.
_REVIEW_COLUMN_TYPES = {
    "source": "bigint",
    "target": "bigint",
    "distance_km": "double",
    "traffic_congestion_index": "double",
    "base_fee_vnd": "bigint",
}
_ORDER_COLUMNS = (
    "order_id",
    "order_time",
    "service_type",
    "price_vnd",
    *_REVIEW_COLUMN_TYPES,
)
# A review produces a new revision if it changes any of these columns.
_ADVICE_COLUMNS = ("eta_min", "driver_bonus_vnd", "route_flooded_m", "route_junctions")
_MAX_OPEN_SLOTS = max(PROMISED_MIN.values()) * MINUTE // SLOT


def _slot_start_time(slot: Column) -> Column:
    return from_epoch("MICROSECOND", slot.cast("long") * to_micros(SLOT))


def _max_for_slot(value: Column, slots_ago: int) -> Column:
    """Return the maximum of ``value`` over the two-slot window ending ``slots_ago`` slots before ``slot``."""
    age = F.col("slot") - period_number("at", SLOT)
    return F.max(F.when(age.between(slots_ago, slots_ago + 1), value))


def _aggregate_rain_by_slot(readings: DataFrame) -> DataFrame:
    """Return the maximum rainfall per ``slot`` and whether heavy rain started or stopped."""
    current, previous = (
        _max_for_slot(F.col("prcp_mm"), slots_ago) for slots_ago in (0, 1)
    )
    changed = to_indicator(current > HEAVY_RAIN_MM) != to_indicator(
        previous > HEAVY_RAIN_MM
    )
    return readings.groupBy("slot").agg(
        current.alias("prcp_mm"), changed.alias("changed")
    )


def _aggregate_water_by_junction(
    water_levels: DataFrame, roads: RoadNetwork
) -> DataFrame:
    """Return the maximum nearby depth and flood status per ``slot`` and ``junction``, and whether either changed."""
    depth = F.col("depth_cm")
    is_flooded = (depth > IMPASSABLE_DEPTH_CM) & (
        great_circle_m(REPORT_COORDS, JUNCTION) <= JUNCTION_RADIUS_M
    )
    current, previous = (
        F.struct(
            *alias_columns(
                {
                    "depth_cm": _max_for_slot(depth, slots_ago),
                    "flooded": _max_for_slot(is_flooded, slots_ago),
                }
            )
        )
        for slots_ago in (0, 1)
    )
    grouped = join_within_radius(
        water_levels, REPORT_COORDS, roads.junctions.rows, JUNCTION, NEAR_END_M
    ).groupBy("slot", "junction")
    return grouped.agg(
        current.alias("now"), (current != previous).alias("changed")
    ).select("slot", "junction", "now.*", "changed")


def _build_slot_conditions(
    rain: MaterializedTable, water: MaterializedTable
) -> DataFrame:
    """For each order slot (``own_slot``), return its ``own`` conditions and those of ``later`` slots with changes."""
    slot, own_slot = F.col("slot"), F.col("own_slot")
    slots = (
        rain.rows.unionByName(
            water.rows.select("slot", "flooded", "changed"), allowMissingColumns=True
        )
        .groupBy("slot")
        .agg(*(F.max(name).alias(name) for name in ("prcp_mm", "flooded", "changed")))
    )
    conditions = F.struct("slot", "prcp_mm", "flooded")
    first_affected_slot = F.when(F.col("changed"), slot - _MAX_OPEN_SLOTS).otherwise(
        slot
    )
    return (
        slots.withColumn("own_slot", F.explode(F.sequence(first_affected_slot, slot)))
        .groupBy("own_slot")
        .agg(
            F.max(F.when(slot == own_slot, conditions)).alias("own"),
            F.sort_array(F.collect_list(F.when(slot > own_slot, conditions))).alias(
                "later"
            ),
        )
    )


def _span_start_slot(slot: Column) -> Column:
    return slot - F.pmod(slot, F.lit(_MAX_OPEN_SLOTS))


def _collect_junction_depths(water: MaterializedTable) -> DataFrame:
    """Collect per-slot ``depths`` by ``span`` and ``junction``, covering all slots where the span's orders are open."""
    slot, span = F.col("slot"), F.col("span")
    spans = F.explode(
        F.array(_span_start_slot(slot), _span_start_slot(slot) - _MAX_OPEN_SLOTS)
    )
    depth_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", "depth_cm"))
    ).alias("by_slot")
    grouped = (
        water.rows.where(F.col("depth_cm").isNotNull())
        .withColumn("span", spans)
        .groupBy("span", "junction")
    )
    depths = F.transform(
        F.sequence(span, span + 2 * _MAX_OPEN_SLOTS - 1),
        lambda x: F.try_element_at("by_slot", x),
    )
    return grouped.agg(depth_by_slot).select("span", "junction", depths.alias("depths"))


def _with_reviews(
    new_orders: DataFrame,
    current_advice: DataFrame,
    slot_conditions: MaterializedTable,
    depths: MaterializedTable,
) -> DataFrame:
    """Add a ``reviews`` array and drop the orders that have none.

    New orders are reviewed in their own slot, and all open orders in each later slot whose conditions changed.
    A review holds the slot's rainfall and the maximum water depth near either endpoint; ``scenarios`` lists
    the flood scenario to route each review against.
    """
    own_slot = F.col("own_slot")
    existing_orders = current_advice.select(
        *_ORDER_COLUMNS, "revision", F.struct(*_ADVICE_COLUMNS).alias("standing")
    )
    orders = new_orders.unionByName(existing_orders, allowMissingColumns=True)
    enriched = orders.withColumn(
        "own_slot", period_number("order_time", SLOT)
    ).withColumn("span", _span_start_slot(own_slot))
    for endpoint in ("source", "target"):
        enriched = lookup(
            enriched,
            depths.narrowed(depths.rows.toDF("span", endpoint, f"{endpoint}_depths")),
            ["span", endpoint],
        )

    def build_review(slot: Column, advised_at: Column, conditions: Column) -> Column:
        endpoint_depths = (
            F.get(f"{endpoint}_depths", (slot - F.col("span")).cast("int"))
            for endpoint in ("source", "target")
        )
        scenario = F.when(conditions["flooded"], slot).otherwise(DRY_SCENARIO)
        fields = {
            "advised_at": advised_at,
            "prcp_mm": conditions["prcp_mm"],
            "max_depth_cm": F.greatest(*endpoint_depths),
        }
        return F.struct(*alias_columns({**fields, "scenario": scenario}))

    deadline_micros = (
        epoch_micros("order_time") + promised_minutes().cast("long") * MICROS_PER_MINUTE
    )
    open_slots = F.filter("later", lambda x: x["slot"] * to_micros(SLOT) < F.col("due"))
    later_reviews = F.transform(
        open_slots,
        lambda x: build_review(x["slot"], _slot_start_time(x["slot"] + 1), x),
    )
    initial_review = F.when(
        F.col("revision").isNull(),
        F.array(build_review(own_slot, F.col("order_time"), F.col("own"))),
    )
    reviews = F.concat(
        *(F.coalesce(part, F.array()) for part in (initial_review, later_reviews))
    )
    reviewed = with_expensive_columns(
        lookup(
            with_expensive_columns(enriched, due=deadline_micros),
            slot_conditions,
            ["own_slot"],
        ),
        reviews=reviews,
    )
    with_scenarios = reviewed.select(
        *orders.columns, "reviews", F.col("reviews.scenario").alias("scenarios")
    )
    return with_scenarios.where(F.array_size("reviews") > 0)


def _with_advice(routed: DataFrame, models: EtaModels) -> DataFrame:
    """Add an ``advice`` array with one entry per review. Detours scale the order's distance proportionally.

    The bonus keeps the driver's pay per minute at its dry-weather level, and in heavy rain is at least the
    rain incentive.
    """

    def predict_eta(review: Column, route: Column) -> Column:
        detour_ratio = or_default(
            route["safe_second"] / positive(route["shortest_m"]), 1.0
        )
        return predict_adaptive_eta(
            models, review["max_depth_cm"], F.col("distance_km") * detour_ratio
        )

    def build_advice(eta_min: Column, index: Column) -> Column:
        review = F.get("reviews", index)
        route = F.get("routes", index)
        rain_bonus_rate = to_indicator(review["prcp_mm"] > HEAVY_RAIN_MM) * (
            RAIN_INCENTIVE_MULTIPLIER - 1
        )
        bonus = F.col("base_fee_vnd") * F.greatest(
            eta_min / positive("original_eta_min") - 1, rain_bonus_rate
        )
        fields = {
            **{
                name: review[name] for name in ("advised_at", "prcp_mm", "max_depth_cm")
            },
            "eta_min": F.round(eta_min, 1),
            "driver_bonus_vnd": F.round(bonus).try_cast("long"),
            "shortest_m": route["shortest_m"],
            "route_m": route["safe_second"].cast("long"),
            "route_flooded_m": route["safe_first"].cast("long"),
            "route_junctions": route["path"],
        }
        return F.struct(*alias_columns(fields))

    with_dry_eta = with_local_hour(routed, "order_time").withColumn(
        "original_eta_min", predict_dry_eta(models)
    )
    return with_dry_eta.withColumn(
        "advice",
        F.transform(F.zip_with("reviews", "routes", predict_eta), build_advice),
    )


def compute_revisions(advice_df: DataFrame) -> DataFrame:
    """Return each order with its last published ``revision`` number and its ``changes``.

    ``changes`` holds the ``advice`` entries that differ from the preceding advice.
    """

    def is_changed(advice: Column, index: Column) -> Column:
        def differs_from(previous: Column) -> Column:
            return previous.isNull() | any_of(
                ~advice[name].eqNullSafe(previous[name]) for name in _ADVICE_COLUMNS
            )

        return F.when(index == 0, differs_from(F.col("standing"))).otherwise(
            differs_from(F.get("advice", index - 1))
        )

    revision_cols = {
        "revision": or_default("revision", 0),
        "changes": F.filter("advice", is_changed),
    }
    return advice_df.select(*_ORDER_COLUMNS, *alias_columns(revision_cols))


def _explode_revisions(revisions: DataFrame) -> DataFrame:
    exploded = revisions.select(
        *_ORDER_COLUMNS, "revision", F.posexplode("changes").alias("place", "change")
    )
    return exploded.select(
        *_ORDER_COLUMNS,
        (F.col("revision") + F.col("place") + 1).alias("revision"),
        "change.*",
    )


def _select_latest_revision(revisions: DataFrame) -> DataFrame:
    latest_revision = F.col("revision") + F.array_size("changes")
    return revisions.select(
        *_ORDER_COLUMNS,
        latest_revision.alias("revision"),
        F.inline(F.slice("changes", -1, 1)),
    )


def add_dispatch_advice(
    service: Service,
    deduped_orders: DataFrame,
    weather: DataFrame,
    water_levels: DataFrame,
    models: EtaModels,
    fees: MaterializedTable,
    roads: RoadNetwork,
    topic: Topic,
) -> KeyedTable:
    """Publish every revision (``ADVICE_SCHEMA``) and return a table with the latest revision of each order.

    Routes are arrays of junction IDs, whose coordinates are in the service's ``junctions`` table. Orders with an
    endpoint outside the city get no route.
    """
    write_parquet(roads.junctions.rows, service.path("junctions"))
    schema = f"{ADVICE_SCHEMA}, {to_ddl(_REVIEW_COLUMN_TYPES)}"
    advice_table = service.keyed_table(
        "advice", schema, ["order_time", "order_id"], newest_by=["revision"]
    )

    def prepare_new_orders(batch: OrderContextBatch) -> DataFrame:
        priced = with_prices(
            batch.with_closest_reading(roads.snapped(batch.orders)), fees, "at"
        )
        routable_endpoints = {
            endpoint: F.when(endpoints_within_bbox(CITY_BBOX), F.col(endpoint))
            for endpoint in ("source", "target")
        }
        return materialize(
            priced.withColumns(
                {**routable_endpoints, "order_time": F.col("at")}
            ).select(*_ORDER_COLUMNS),
            "orders",
        ).rows

    def process_batch(batch: OrderContextBatch, label: str) -> None:
        if advice_table.has(label):
            return
        new_orders, rain, water = run_concurrently(
            service.spark,
            lambda: prepare_new_orders(batch),
            lambda: materialize(_aggregate_rain_by_slot(batch.readings), "rain"),
            lambda: materialize(
                _aggregate_water_by_junction(batch.sightings, roads), "water"
            ),
        )
        slots = (
            batch.orders.select("slot")
            .union(rain.rows.select("slot"))
            .union(water.rows.select("slot"))
        )
        min_open_order_time = _slot_start_time(
            F.lit(slots.agg(F.min("slot")).first()[0] - _MAX_OPEN_SLOTS)
        )
        current_advice = advice_table.read().where(
            F.col("order_time") >= min_open_order_time
        )
        lookup_tables = run_concurrently(
            service.spark,
            lambda: materialize(_build_slot_conditions(rain, water), "outlooks"),
            lambda: materialize(_collect_junction_depths(water), "depths"),
        )
        reviewed = materialize(
            _with_reviews(new_orders, current_advice, *lookup_tables), "reviews"
        ).rows
        flooded_junctions = water.rows.where("flooded").select(
            F.col("slot").alias("scenario"), "junction"
        )
        routed = roads.graph.with_routes(
            reviewed, flooded_junctions, {"safe": DRIEST}, path="junctions"
        )
        revisions = materialize(
            compute_revisions(_with_advice(routed, models)), "revisions"
        ).rows
        messages = _explode_revisions(revisions).withColumn(
            "msg_id", F.xxhash64("order_id", "revision")
        )
        # Upsert last: until the label is committed to the table, a retry recomputes the same revisions.
        topic.publish(
            to_messages(
                messages,
                to_json_payload(*field_names(ADVICE_SCHEMA)),
                received_at="advised_at",
            ),
            label,
        )
        advice_table.upsert(_select_latest_revision(revisions), label)

    orders = once(deduped_orders, (*ORDER_FIELDS, *ENDPOINT_COLUMNS))
    add_order_context_handler(
        service,
        "advice",
        process_batch,
        orders,
        weather,
        water_levels,
        lingering=2 * SLOT,
    )
    return advice_table
