"""Explicit schemas for every table that the jobs read.

Timestamps are local wall-clock time with second precision, unless the name ends in ``_utc``. Ping,
tap and request ids reset daily, so ``service_date`` is part of every fact table's key.
"""

Schema = dict[str, str]

GPS_PINGS: Schema = {
    "gps_id": "bigint",
    "service_date": "date",
    "bus_code": "string",
    "latitude": "double",
    "longitude": "double",
    "ping_time": "timestamp_ntz",
    "line_code": "string",
}

GPS_FEED_LINES: Schema = {
    "file_path": "string",
    "line_no": "bigint",
    "layout": "string",
    "line_text": "string",
}

SHAPE_POINTS: Schema = {
    "shape_id": "string",
    "seq": "int",
    "route": "string",
    "lat": "double",
    "lon": "double",
    "dist_m": "double",
    "route_frequency": "string",
}

SHAPE_STOPS: Schema = {"stop_id": "bigint", "shape_id": "string", "seq": "int"}

BUS_STOPS: Schema = {
    "stop_id": "bigint",
    "feed_id": "string",
    "stop_name": "string",
    "stop_lat": "double",
    "stop_lon": "double",
    "parent_station": "bigint",
}

FEED_VERSIONS: Schema = {"feed_id": "string", "valid_from": "date", "valid_to": "date"}

PLACES: Schema = {
    "place_id": "bigint",
    "place_name": "string",
    "lat": "double",
    "lon": "double",
}

STOP_EVENTS: Schema = {
    "service_date": "date",
    "bus_code": "string",
    "trip_num": "int",
    "shape_id": "string",
    "shape_seq": "int",
    "stop_id": "bigint",
    "route": "string",
    "route_frequency": "string",
    "shape_lat": "double",
    "shape_lon": "double",
    "dist_m": "double",
    "gps_id": "bigint",
    "gps_lat": "double",
    "gps_lon": "double",
    "snap_m": "double",
    "event_time": "timestamp_ntz",
    "problem": "string",
}

BOARDINGS: Schema = {
    "o_boarding_id": "bigint",
    "service_date": "date",
    "card_num": "string",
    "o_route": "string",
    "o_bus_code": "string",
    "o_trip_num": "int",
    "o_stop_id": "bigint",
    "o_stop_lat": "double",
    "o_stop_lon": "double",
    "o_boarding_time": "timestamp_ntz",
    "o_gps_time": "timestamp_ntz",
    "next_o_boarding_id": "bigint",
    "next_o_stop_lat": "double",
    "next_o_stop_lon": "double",
    "next_o_boarding_time": "timestamp_ntz",
    "next_o_gps_time": "timestamp_ntz",
}

# Raw tap records from the fare system. The stop is only known for turnstile taps.
RAW_TAPS: Schema = {
    name: BOARDINGS[name]
    for name in ("o_boarding_id", "service_date", "card_num", "o_route", "o_bus_code")
    + ("o_stop_id", "o_boarding_time")
}

PLAN_REQUESTS: Schema = {
    "service_date": "date",
    "request_id": "bigint",
    "url": "string",
}

PLAN_RESPONSES: Schema = {
    "request_id": "bigint",
    "service_date": "date",
    "fetched_at": "timestamp_ntz",
    "latency_s": "double",
    "response_json": "string",
}

PLAN_ANSWERS: Schema = {
    **PLAN_RESPONSES,
    "url": "string",
    "http_status": "int",
    "attempts": "int",
    "outcome": "string",
}

PLANNER_REPLIES: Schema = {
    "reply_id": "bigint",
    "url": "string",
    "status": "int",
    "latency_s": "double",
    "body": "string",
}

PLANNED_LEGS: Schema = {
    "service_date": "date",
    "request_id": "bigint",
    "itinerary_id": "int",
    "leg_id": "int",
    "plan_date": "date",
    "start_utc": "timestamp_ntz",
    "end_utc": "timestamp_ntz",
    "leg_mode": "string",
    "route": "string",
    "from_stop_id": "bigint",
    "to_stop_id": "bigint",
    "duration_mins": "double",
}

MATCHED_LEGS: Schema = {
    "service_date": "date",
    "request_id": "bigint",
    "itinerary_id": "int",
    "leg_id": "int",
    "leg_mode": "string",
    "route": "string",
    "bus_code": "string",
    "trip_num": "int",
    "from_stop_id": "bigint",
    "to_stop_id": "bigint",
    "sch_start": "timestamp_ntz",
    "sch_end": "timestamp_ntz",
    "obs_start": "timestamp_ntz",
    "obs_end": "timestamp_ntz",
}

TRANSFERS: Schema = {
    "service_date": "date",
    "request_id": "bigint",
    "itinerary_id": "int",
    "first_leg_id": "int",
    "second_leg_id": "int",
    "first_route": "string",
    "second_route": "string",
    "first_boarding": "timestamp_ntz",
    "second_boarding": "timestamp_ntz",
    "transfer_s": "bigint",
    "category": "string",
}

DESTINATIONS: Schema = {
    "service_date": "date",
    "boarding_id": "bigint",
    "card_num": "string",
    "itinerary_id": "int",
    "from_stop_id": "bigint",
    "to_stop_id": "bigint",
    "to_stop_lat": "double",
    "to_stop_lon": "double",
    "obs_start": "timestamp_ntz",
    "obs_end": "timestamp_ntz",
    "obs_duration_mins": "double",
    "num_transfers": "int",
}

DESTINATION_LEGS: Schema = {
    **{
        name.replace("request_", "boarding_"): dtype
        for name, dtype in MATCHED_LEGS.items()
    },
    "card_num": "string",
    "from_stop_lat": "double",
    "from_stop_lon": "double",
    "to_stop_lat": "double",
    "to_stop_lon": "double",
}

JOURNEY_RIDES: Schema = {
    "service_date": "date",
    "request_id": "bigint",
    "ride_num": "int",
    "rides": "int",
    "arrive_time": "timestamp_ntz",
    "bus_code": "string",
    "trip_num": "int",
    "from_stop_id": "bigint",
    "to_stop_id": "bigint",
    "obs_start": "timestamp_ntz",
    "obs_end": "timestamp_ntz",
}

# Input table schemas, keyed by table name in the data directory.
TABLES: dict[str, Schema] = {
    "gps_pings": GPS_PINGS,
    "gps_feed_lines": GPS_FEED_LINES,
    "shape_points": SHAPE_POINTS,
    "shape_stops": SHAPE_STOPS,
    "bus_stops": BUS_STOPS,
    "feed_versions": FEED_VERSIONS,
    "places": PLACES,
    "stop_events": STOP_EVENTS,
    "boardings": BOARDINGS,
    "plan_responses": PLAN_RESPONSES,
    "planner_replies": PLANNER_REPLIES,
    "planned_legs": PLANNED_LEGS,
    "matched_legs": MATCHED_LEGS,
}

# Composite keys list their most selective column first, which speeds up Spark's sorts.
TRACK_KEY = ["bus_code", "service_date"]
RUN_KEY = [*TRACK_KEY, "trip_num", "shape_id"]
REQUEST_KEY = ["request_id", "service_date"]
ITINERARY_KEY = [*REQUEST_KEY, "itinerary_id"]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
