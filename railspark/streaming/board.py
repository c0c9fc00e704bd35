"""A departure board that follows the files as a collector fetches them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark import schemas
from railspark.functions.paths import route_stations
from railspark.operators import status
from railspark.operators.flatten import attr, first
from railspark.operators.joins import join_checked
from railspark.plans import inputs
from railspark.sources import raw_files
from railspark.sources.tablelog import DayVersionedTable, read_if_exists
from railspark.streaming.feeds import batch_log_writer, run_to_end, table_stream
from railspark.streaming.jobs import STAGED_PLAN, STAGED_STATUS, StagedStops, _with_day
from railspark.workspace import run_path

BOARD = (
    "stop_id string, station string, line string, train_type string, train_number string, "
    "planned_departure timestamp_ntz, expected_departure timestamp_ntz, platform string, destination string, canceled boolean"
)
COLUMNS = [c.split()[0] for c in BOARD.split(", ")]
STAGED_PATHS = STAGED_PLAN.replace("batch_id", "path string, batch_id")


def departures(plan_side: DataFrame, status_side: DataFrame) -> DataFrame:
    """One row per stop with a planned departure, from plan rows with ``path`` and status rows."""
    outcomes = status.outcomes_from_rows(plan_side.drop("path"), status_side)
    order = ["snapshot_time", "file_path", *status.PLAN_SIDE, "path"]
    paths = status.greatest_per_key(plan_side, "stop_id", order, ["path"])
    return outcomes.where(F.col("planned_departure").isNotNull()).join(paths, "stop_id", "left").select(
        *COLUMNS[:6],
        F.coalesce("actual_departure", "planned_departure").alias("expected_departure"),
        F.coalesce("changed_platform", "planned_platform").alias("platform"),
        F.element_at(route_stations(F.col("path")), -1).alias("destination"),
        F.col("departure_canceled").alias("canceled"),
    )


def stream_departure_board(
    spark: SparkSession, root: str, workdir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every train's planned and expected departure, platform, destination and cancellation current.

    ``raw_files`` is read as a stream.  Each batch parses its documents,
    stages their stops by trip day and renews the board for the stops that it
    names, so files may come in any order.  A malformed document is left out
    whole and its path is listed (:func:`rejected_documents`).  Started again
    with the same ``workdir``, the job goes on where it stopped.
    """
    base = workdir or run_path(spark, "stream_departure_board")
    staged = StagedStops(spark, base, {"plan_rows": STAGED_PATHS, "status_rows": STAGED_STATUS})
    table = DayVersionedTable(spark, f"{base}/table", f"{BOARD}, trip_day string")
    write_rejected = batch_log_writer(f"{base}/rejected")

    def per_batch(files: DataFrame, batch_id: int) -> None:
        stops = raw_files.feed_stops(files).persist()
        plan, change = (raw_files.feed_table(stops, feed).where(F.col("s").isNotNull()) for feed in ("plan", "change"))
        write_rejected(stops.where(F.col("bad_record").isNotNull()).select("feed", "file_path"), batch_id)
        path = attr(first("s.dp"), "ppth").alias("path")
        staged.write("plan_rows", status.plan_outcome_rows(plan, path), batch_id)
        staged.write("status_rows", status.status_rows(change), batch_id)
        ids = stops.where(F.col("s.id").isNotNull()).select(F.col("s.id").alias("stop_id"))
        touched, days = staged.touched(ids, spark.createDataFrame([], "file_path string"))

        def current(name: str) -> DataFrame:
            rows = join_checked(staged.read(name, days), touched.select("stop_id"), "stop_id", "left_semi")
            return rows.drop("batch_id")

        table.replace_keys(touched, _with_day(departures(current("plan_rows"), current("status_rows"))))
        touched.unpersist()
        stops.unpersist()

    run_to_end(
        table_stream(spark, root, "raw_files", max_files_per_trigger).writeStream.foreachBatch(per_batch), f"{base}/checkpoint"
    )
    return table.read().select(*COLUMNS)


def rejected_documents(spark: SparkSession, workdir: str) -> DataFrame:
    """Feed and path of every malformed document that the board of ``workdir`` has met."""
    return read_if_exists(spark, f"{workdir}/rejected", "feed string, file_path string, batch_id bigint").drop("batch_id")


#: The final board, as a DuckDB statement over the tables that the same files land as.
DEPARTURE_BOARD_SQL = "WITH" + inputs.SQL_OUTCOMES + """,
paths AS (
  SELECT p.stop_id, nullif(p.s.dp[1].ppth, '') AS path
  FROM (SELECT s.id AS stop_id, s, file_path, station FROM plan_ok) p JOIN plan_latest l
    ON p.stop_id = l.stop_id AND p.file_path = l.file_path AND p.station IS NOT DISTINCT FROM l.station
  QUALIFY row_number() OVER (PARTITION BY p.stop_id ORDER BY path DESC NULLS LAST) = 1)
SELECT stop_id, station, line, train_type, train_number, planned_departure,
       coalesce(actual_departure, planned_departure) AS expected_departure,
       coalesce(changed_platform, planned_platform) AS platform,
       string_split(path, '|')[-1] AS destination, departure_canceled AS canceled
FROM outcomes JOIN paths USING (stop_id) WHERE planned_departure IS NOT NULL"""
