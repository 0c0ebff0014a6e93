"""Map-ready lane features.

The lane master carries coordinates, a colour, a trailer count and the
business at each end as text.  These jobs turn it into the features a map
draws: one line per lane with both ends, and start and end markers.  The
only global quantities (the map centre and the trailer range used to scale
line widths) are single-row aggregates that Spark computes once and attaches
to every row as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.functions import clean_text, to_double, to_int
from haulpath.functions.parse import clean_sql

MIN_WIDTH = 1.0
MAX_WIDTH = 10.0
# Marker fill by business at a lane end; any other business is black.
FILL_BY_BUSINESS = {"HDS": "yellow", "HDP": "orange"}
# Line colours kept as given; any other colour is drawn gray.
LINE_COLOURS = ("blue", "red")


def parsed_lanes(lanes: DataFrame) -> DataFrame:
    """Lanes with the four coordinates as doubles (NULL when blank, NaN or
    not a number) and the trailer count as a whole number."""
    return lanes.withColumns(
        {
            "_from_lat": to_double("from_lat"),
            "_from_lng": to_double("from_lng"),
            "_to_lat": to_double("to_lat"),
            "_to_lng": to_double("to_lng"),
            "_trl": to_int("total_trl"),
        }
    )


def network_center(lanes: DataFrame) -> DataFrame:
    """Plain mean of all numeric origin and destination latitudes, and of all
    longitudes, pooling both ends of every row."""
    p = parsed_lanes(lanes)
    points = p.select(
        F.inline(
            F.array(
                F.struct(F.col("_from_lat").alias("lat"), F.col("_from_lng").alias("lng")),
                F.struct(F.col("_to_lat").alias("lat"), F.col("_to_lng").alias("lng")),
            )
        )
    )
    return points.agg(F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"))


def _fill(business: str) -> Column:
    b = clean_sql(business)
    cases = " ".join(f"WHEN {b} = '{name}' THEN '{colour}'" for name, colour in FILL_BY_BUSINESS.items())
    return F.expr(f"CASE {cases} ELSE 'black' END")


def _line_colour(colr: str) -> Column:
    c = f"lower({clean_sql(colr)})"
    kept = ", ".join(f"'{x}'" for x in LINE_COLOURS)
    return F.expr(f"CASE WHEN {c} IN ({kept}) THEN {c} ELSE 'gray' END")


def lane_features(lanes: DataFrame, lo: float = MIN_WIDTH, hi: float = MAX_WIDTH) -> DataFrame:
    """Map features of the lane master: a 'start' marker for every usable row
    and, when both destination coordinates are numbers, an 'end' marker and
    a 'line'.  A row is unusable when an origin coordinate is missing or a
    non-blank destination coordinate is not a number.  Line width scales the
    trailer count linearly from `lo` to `hi` between the smallest and
    largest valid counts of the whole table."""
    p = parsed_lanes(lanes)
    t_min = p.select(F.min("_trl")).scalar()
    t_max = p.select(F.max("_trl")).scalar()
    width = F.when(F.col("_trl").isNull() | (t_max == t_min), F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (F.col("_trl") - t_min).cast("double") / (t_max - t_min).cast("double")
    )

    def bad_dest(raw: str, num: str) -> Column:
        return F.col(raw).isNotNull() & (clean_text(raw) != "") & F.col(num).isNull()

    usable = p.withColumn("_width", width).filter(
        F.col("_from_lat").isNotNull()
        & F.col("_from_lng").isNotNull()
        & ~bad_dest("to_lat", "_to_lat")
        & ~bad_dest("to_lng", "_to_lng")
    )
    has_dest = F.col("_to_lat").isNotNull() & F.col("_to_lng").isNotNull()
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")

    def feature(kind: str, lat: Column, lng: Column, to_lat: Column, to_lng: Column, color: Column, fill: Column, w: Column, tip: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.col("lane").alias("lane"), lat.alias("lat"), lng.alias("lng"),
            to_lat.alias("to_lat"), to_lng.alias("to_lng"), color.alias("color"), fill.alias("fill"),
            w.alias("width"), tip.alias("tooltip"),
        )

    start = feature(
        "start", F.col("_from_lat"), F.col("_from_lng"), null_d, null_d, F.lit("black"), _fill("o_bus"),
        null_d, F.concat(F.lit("Start: "), F.col("o_bus")),
    )
    end = feature(
        "end", F.col("_to_lat"), F.col("_to_lng"), null_d, null_d, F.lit("black"), _fill("d_bus"),
        null_d, F.concat(F.lit("End: "), F.col("d_bus")),
    )
    line = feature(
        "line", F.col("_from_lat"), F.col("_from_lng"), F.col("_to_lat"), F.col("_to_lng"),
        _line_colour("colr"), null_s, F.col("_width"),
        F.concat(F.col("lane"), F.lit(" ("), F.col("total_trl"), F.lit(")")),
    )
    feats = F.array(start, F.when(has_dest, end), F.when(has_dest, line))
    return usable.select(F.inline(F.filter(feats, lambda x: x.isNotNull())))
