"""Price alerts as a stream: against SQL, and over several arrivals with restarts in between."""

import os

from estatelens.sources.tables import read_table
from estatelens.streaming import price_alerts as pa
from tests.compare import assert_same_rows, duck


def test_alerts_match_sql(spark, root):
    assert_same_rows(pa.price_drop_alerts(spark, root), duck(root), pa.PRICE_DROP_ALERTS_SQL)


def test_restarts_and_replays_add_no_alert(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows, landing, out = read_table(spark, root, "adverts"), f"{tmp_path}/in", f"{tmp_path}/out"
    middle = rows.agg({"seq": "avg"}).first()[0]
    stream = spark.readStream.schema(rows.schema).parquet
    for part in (rows.filter(rows["seq"] < middle), rows.filter(rows["seq"] >= middle), rows.filter(rows["seq"] < middle)):
        part.write.mode("append").parquet(landing)
        for _ in range(2):
            pa.start_price_alerts(stream(landing), out, f"{tmp_path}/progress").awaitTermination()
    assert_same_rows(spark.read.schema(pa.ALERTS).parquet(f"{out}/alerts").drop("batch"), duck(root), pa.PRICE_DROP_ALERTS_SQL)


def test_late_sightings_are_compared_with_their_neighbours(spark, tmp_path):
    """Later sightings arrive first; the alerts end up as if all had come in order."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows, landing, out = read_table(spark, root, "adverts"), f"{tmp_path}/in", f"{tmp_path}/out"
    for part in (2, 0, 1):
        rows.filter(rows["seq"] % 3 == part).write.mode("append").parquet(landing)
        pa.start_price_alerts(spark.readStream.schema(rows.schema).parquet(landing), out, f"{tmp_path}/progress").awaitTermination()
    assert_same_rows(pa.read_alerts(spark, out), duck(root), pa.PRICE_DROP_ALERTS_SQL)
    assert spark.read.schema(pa.ALERTS).parquet(f"{out}/alerts").filter("drop_pct is null").count() > 0
