"""Network queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetrace.network import areas, fastest, placement, reachability, stops, structure
from ridetrace.sources.tables import read_table, read_tables

# Noon on a typical Monday in the study period.
DEFAULT_DEPARTURE_TIME = datetime(2019, 5, 13, 12)

_SERVICE_TABLES = ("stop_events", "bus_stops", "feed_versions")


def walking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stops that are close enough for a walking transfer."""
    return stops.walking_links(read_table(spark, data_dir, "bus_stops"))


def place_stops_on_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each feed's stops to the vertices of their shapes, preserving stop order."""
    tables = read_tables(spark, data_dir, "shape_stops", "shape_points", "bus_stops")
    return placement.place_stops(*tables)


def isochrone_from_places(
    spark: SparkSession,
    data_dir: str,
    departure_time: datetime = DEFAULT_DEPARTURE_TIME,
) -> DataFrame:
    """Return stops within 30, 60 and 70 minutes of each named place, with at most one transfer."""
    return reachability.compute_reachability_from_places(
        *read_tables(spark, data_dir, "places", *_SERVICE_TABLES), departure_time
    )


def isochrone_polygons(
    spark: SparkSession,
    data_dir: str,
    departure_time: datetime = DEFAULT_DEPARTURE_TIME,
) -> DataFrame:
    """Return the 30, 60 and 70-minute isochrones around each named place as GeoJSON features."""
    places, *feed_tables = read_tables(
        spark, data_dir, "places", "bus_stops", "feed_versions"
    )
    stop_locations = stops.get_stops_for_day(departure_time.date(), *feed_tables)
    return areas.build_isochrones(
        places,
        isochrone_from_places(spark, data_dir, departure_time).join(
            stop_locations, "stop_id"
        ),
    )


def station_reachability(
    spark: SparkSession,
    data_dir: str,
    departure_time: datetime = DEFAULT_DEPARTURE_TIME,
) -> DataFrame:
    """Return the earliest arrival at every stop from every station, with unlimited transfers."""
    return reachability.compute_reachability_from_stations(
        *read_tables(spark, data_dir, *_SERVICE_TABLES), departure_time
    )


def fastest_real_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides of each tap's fastest journey to the card's next tap, on observed trips."""
    return fastest.compute_fastest_journeys(
        *read_tables(spark, data_dir, "boardings", *_SERVICE_TABLES)
    )


def route_transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of transfers between each pair of routes."""
    tables = read_tables(spark, data_dir, "shape_points", "shape_stops", "bus_stops")
    return structure.route_transfer_hops(*tables)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's connected components, which reveal disconnected areas."""
    return structure.daily_components(*read_tables(spark, data_dir, *_SERVICE_TABLES))


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's centrality in the graph of observed bus movements."""
    return structure.stop_centrality(read_table(spark, data_dir, "stop_events"))
