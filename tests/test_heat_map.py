"""Tests heat map aggregation when there are about as many grid cells as pings."""

from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from ridetrace.tracking.diagnostics import count_by_grid_cell
from tests.building import settings


def test_cells_per_partition_stay_within_skew_threshold(spark):
    pings_df = spark.range(18_000).selectExpr(
        "IF(id % 3 = 0, 'A', 'B') AS bus_code",
        "10.005D + id DIV 3 / 100 AS latitude",
        "20.5D AS longitude",
        "TIMESTAMP_NTZ '2019-05-13 06:13:04' + CAST(id % 60 AS interval second) AS ping_time",
    )
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: "300"}):
        counts_pdf = (
            count_by_grid_cell(pings_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert len(counts_pdf) == counts_pdf["cell"].nunique() == 6000
    assert set(zip(counts_pdf["slot"], counts_pdf["pings"], counts_pdf["buses"])) == {
        ("061", 3, 2)
    }
    assert counts_pdf["task"].value_counts().max() <= 300
