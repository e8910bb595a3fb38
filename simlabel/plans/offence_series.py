"""Possible offence series: reports preceded by similarly worded offences close by."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.operators.cells import lists
from simlabel.operators.corpus import sentence_key
from simlabel.operators.embedding import sentence_vectors
from simlabel.plans.report_jobs import reports, word_vectors
from simlabel.session import materialize

EARTH_RADIUS = 6_371_000.0
DAY = 86_400_000_000  # in microseconds
CELL_WIDTH = 5  # edges of a cell, in greatest distances and time spans
REPORTS_AT_ONCE, EARLIER_AT_ONCE = 256, 8192


def on_globe(x: Column, y: Column) -> list[Column]:
    """A place, given as longitude and latitude in degrees, in metres from the centre of the globe.

    Unlike in degrees, distances are alike at every latitude and don't end at the date line.
    """
    x, y = F.radians(x), F.radians(y)
    return [EARTH_RADIUS * c for c in (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))]


def into_cells(rows: DataFrame, metres: float, span: int) -> DataFrame:
    """Each report in every cell, of space and time, where it may precede another; ``asks`` in its own.

    ``rows`` has ``at``, the three numbers of a place, and ``moment``.  Cells are wide against
    ``metres`` and ``span``, so that most reports are in few.
    """
    edge, period = CELL_WIDTH * metres, CELL_WIDTH * span
    own = F.array(F.floor(F.col("moment") / period), *[F.floor(F.col("at")[i] / edge) for i in range(3)])
    out = rows.withColumn("own", own).withColumn("c0", F.explode(F.sequence(F.col("own")[0], F.floor((F.col("moment") + span) / period))))
    for i in range(3):  # one explode for each select; a metre more, for what rounding may have moved
        low, high = (F.floor((F.col("at")[i] + reach) / edge) for reach in (-metres - 1, metres + 1))
        out = out.withColumn(f"c{i + 1}", F.explode(F.sequence(low, high)))
    cell = F.array("c0", "c1", "c2", "c3")
    return out.withColumn("asks", cell == F.col("own")).drop("own")


def count_earlier(reports: pa.Table, metres: float, span: int, similarity: float) -> pa.Table:
    """report_id, earlier_reports, last_report_id of the reports that ask in one cell."""
    reports = reports.sort_by([("moment", "ascending"), ("report_id", "ascending")])
    moment, incident = reports["moment"].to_numpy(), reports["incident_id"].to_numpy()
    units, at = (lists(reports, c)[1].reshape(len(reports), -1) for c in ("unit", "at"))
    at = at - at[0]  # small numbers, so that squares stay exact enough
    square = (at**2).sum(1)
    first, end = np.searchsorted(moment, moment - span), np.searchsorted(moment, moment)
    farthest = (2 * EARTH_RADIUS * math.sin(min(math.pi, metres / EARTH_RADIUS) / 2)) ** 2  # through the globe
    asking = np.flatnonzero(reports["asks"].to_numpy())
    count, last = np.zeros(len(reports), np.int64), np.zeros(len(reports), np.int64)
    for start in range(0, len(asking), REPORTS_AT_ONCE):
        some = asking[start : start + REPORTS_AT_ONCE]
        for low in range(first[some[0]], end[some[-1]], EARLIER_AT_ONCE):
            high = min(low + EARLIER_AT_ONCE, end[some[-1]])
            apart = square[some][:, None] + square[low:high] - 2 * (at[some] @ at[low:high].T)
            row, column = np.nonzero((apart <= farthest) & (units[some] @ units[low:high].T >= similarity - 5e-13))
            a, b = some[row], column + low
            precedes = (b >= first[a]) & (b < end[a]) & (incident[a] != incident[b])
            a, b = a[precedes], b[precedes]
            count += np.bincount(a, minlength=len(count))
            np.maximum.at(last, a, b)
    found = np.flatnonzero(count)
    ids = reports["report_id"]
    return pa.table({"report_id": ids.take(pa.array(found)), "earlier_reports": count[found], "last_report_id": ids.take(pa.array(last[found]))})


def repeat_offences(offences: DataFrame, vectors: DataFrame, metres: float = 500.0, days: int = 14, similarity: float = 0.9) -> DataFrame:
    """report_id, earlier_reports, last_report_id: for each report that similar ones precede, how many and the latest.

    ``offences`` has report_id, incident_id, occurred_at, x, y and descript; copies of a report are
    equal.  One precedes another if it belongs to another incident, happened before it by at most
    ``days``, at most ``metres`` away, and the cosine of their texts is at least ``similarity``.
    Reports without a real place, a time or a known word have no part in this.

    Reports meet in cells of space and time, where pairs are numbers in a matrix, never rows.
    """
    span = days * DAY
    placed = offences.where("x between -180 and 180 and y > -90 and y < 90 and occurred_at is not null and incident_id is not null").dropDuplicates(["report_id"])
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    rows = placed.withColumn("sentence", lower_text("descript")).select(
        "report_id", "incident_id", "sentence", sentence_key("sentence").alias("sid"), F.array(*on_globe(x, y)).alias("at"), F.unix_micros("occurred_at").alias("moment")
    )
    rows = materialize(rows, "placed-reports")
    units = materialize(sentence_vectors(rows.select("sentence"), vectors).where("n_known > 0").select("sid", "unit"), "units")
    cells = into_cells(rows.drop("sentence").join(units, "sid").drop("sid"), metres, span)
    kind = rows.schema["report_id"].dataType.simpleString()
    return cells.groupBy("c0", "c1", "c2", "c3").applyInArrow(
        lambda t: count_earlier(t, metres, span, similarity), f"report_id {kind}, earlier_reports long, last_report_id {kind}"
    )


def find_repeat_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the similarly worded offences within 500 m in the two weeks before it."""
    return repeat_offences(reports(spark, data_dir), word_vectors(spark, data_dir))
