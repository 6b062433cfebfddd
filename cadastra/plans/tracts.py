"""Census tracts: point-in-polygon attachment and tract statistics.

Sale points are de-duplicated, projected to Lambert-93, and bucketed into square grid
cells; each tract polygon is exploded to the cells its bounding box touches. The join
is an equi-join on the cell followed by an exact even-odd test, so each point is only
tested against the few tracts near it. A point inside several (overlapping) tracts
keeps the smallest code, so a sale never appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import lambert93, ring_bbox, ring_contains
from ..functions.numeric import comma_decimal, safe_div
from ..settings import DEFAULT, Settings
from .inputs import gold_sales, table

CELL_METRES = 1000.0


def tract_cells(shapes: DataFrame, cell: float = CELL_METRES) -> DataFrame:
    xmin, ymin, xmax, ymax = ring_bbox("ring")
    return shapes.select(
        "code_iris", "ring",
        F.explode(F.sequence(F.floor(xmin / cell), F.floor(xmax / cell))).alias("cx"),
        F.sequence(F.floor(ymin / cell), F.floor(ymax / cell)).alias("_cys"),
    ).select("code_iris", "ring", "cx", F.explode("_cys").alias("cy"))


def locate_points(points: DataFrame, shapes: DataFrame, cell: float = CELL_METRES) -> DataFrame:
    """(x, y) -> smallest code_iris of the tracts containing the point (absent if none)."""
    p = points.select("x", "y", F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
    cand = p.join(tract_cells(shapes, cell), ["cx", "cy"])
    inside = cand.where(ring_contains("ring", "x", "y"))
    return inside.groupBy("x", "y").agg(F.min("code_iris").alias("code_iris"))


def attach_tracts(sales: DataFrame, shapes: DataFrame, cell: float = CELL_METRES) -> DataFrame:
    """sales + x_l93, y_l93, code_iris (left join: points outside every tract keep NULL)."""
    x, y = lambert93("longitude", "latitude")
    pts = sales.select("longitude", "latitude").distinct().select("longitude", "latitude",
                                                                  x.alias("x"), y.alias("y"))
    located = pts.join(locate_points(pts, shapes, cell), ["x", "y"], "left")
    return sales.join(located.select("longitude", "latitude", F.col("x").alias("x_l93"),
                                     F.col("y").alias("y_l93"), "code_iris"),
                      ["longitude", "latitude"], "left")


def _num(c):
    t = F.lower(F.trim(F.col(c)))
    return F.when(t.isin("ns", "nd", ""), None).otherwise(comma_decimal(c))


def tract_stats(income: DataFrame, housing: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Income and housing shares per tract, withheld below the household threshold."""
    inc = income.groupBy("iris").agg(F.max(_num("disp_med21")).alias("_rev"))
    hou = housing.groupBy("iris").agg(
        F.max(_num("p21_log")).alias("_log"), F.max(_num("p21_appart")).alias("_app"),
        F.max(_num("p21_rp")).alias("_rp"), F.max(_num("p21_rp_prop")).alias("_prop"))
    j = inc.join(hou, "iris", "full")
    menages = F.round("_rp", 0).cast("int")
    keep = F.coalesce(menages >= s.tract_min_households, F.lit(False))
    return j.select(
        F.col("iris").alias("code_iris"),
        F.when(keep, F.col("_rev")).alias("revenu_median_iris"),
        F.when(keep & (F.col("_log") > 0), safe_div("_app", "_log")).alias("part_logements_collectifs_iris"),
        F.when(keep & (F.col("_rp") > 0), safe_div("_prop", "_rp")).alias("part_proprietaires_iris"),
        menages.alias("iris_nb_menages"))


def tract_point_in_polygon(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Census tract of each clean sale by point-in-polygon on projected coordinates."""
    g = gold_sales(spark, base_dir, s)
    return attach_tracts(g, table(spark, base_dir, "tract_shapes")).select(
        "id_mutation", "x_l93", "y_l93", "code_iris")


def tract_statistics(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Income and housing shares per census tract."""
    return tract_stats(table(spark, base_dir, "tract_income"), table(spark, base_dir, "tract_housing"), s)
