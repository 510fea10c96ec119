"""Raster operators: gap filling, Web Mercator resampling, coverage and colour.

A layer is held as one row per grid row, ``(layer, yi, vals)``, where
``vals`` is the dense array over the longitude axis (null = missing). Row
arrays are bounded by the grid width and the output raster width, never by
the data volume. Resampling is separable: the column pass is an array
transform within each row against a broadcast tap list, and the row pass
pairs the two source rows of each output row with one shuffle. Only the
PNG encoder (``pelagos.sinks.png``) runs Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelagos.params import COLOR_RAMP, MERCATOR_LAT_LIMIT, AtlasParams


def tile_layers(field: DataFrame, cell_mean: DataFrame) -> DataFrame:
    """Every field month as a layer named by its month, plus the all-time
    'mean' layer."""
    months = field.select(F.col("ym").alias("layer"), "lat", "lon", "sst")
    mean = cell_mean.select(F.lit("mean").alias("layer"), "lat", "lon", "sst")
    return months.unionByName(mean)


def _axis_index(field: DataFrame, col: str, idx: str) -> DataFrame:
    coords = field.select(F.col(col).alias(col)).distinct()
    return coords.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias(idx))


def layer_rows(layers: DataFrame, field: DataFrame) -> DataFrame:
    """Dense grid rows ``(layer, yi, vals)`` over the field's lat and lon
    axes; positions without a value (or without any file) are null."""
    lat_idx = _axis_index(field, "lat", "yi")
    lon_idx = _axis_index(field, "lon", "xi")
    n_lat = lat_idx.agg(F.count(F.lit(1)).cast("int")).scalar()
    n_lon = lon_idx.agg(F.count(F.lit(1)).cast("int")).scalar()
    cells = layers.join(lat_idx, "lat").join(lon_idx, "lon")
    sparse = cells.groupBy("layer", "yi").agg(
        F.map_from_entries(F.collect_list(F.struct("xi", "sst"))).alias("m")
    )
    skeleton = layers.select("layer").distinct().select(
        "layer", F.explode(F.sequence(F.lit(0), n_lat - 1)).alias("yi")
    )
    rows = skeleton.join(sparse, ["layer", "yi"], "left").withColumn("n_lon", n_lon)
    dense = F.transform(
        F.sequence(F.lit(0), F.col("n_lon") - 1), lambda x: F.try_element_at(F.col("m"), x)
    )
    return rows.select("layer", "yi", dense.cast("array<double>").alias("vals"), n_lat.alias("n_rows"))


def _neighbour_mean(vals: Column, below: Column, above: Column) -> Column:
    """Per cell: its value if known, else the mean of its known 4-neighbours
    (wrapping at both ends of the row), else null."""
    n = F.size(vals)

    def fill(v: Column, x: Column) -> Column:
        nbrs = [F.get(below, x), F.get(above, x), F.get(vals, F.pmod(x - 1, n)), F.get(vals, F.pmod(x + 1, n))]
        total = nbrs[0].isNotNull().cast("int")
        acc = F.coalesce(nbrs[0], F.lit(0.0))
        for e in nbrs[1:]:
            acc = acc + F.coalesce(e, F.lit(0.0))
            total = total + e.isNotNull().cast("int")
        return F.when(v.isNotNull(), v).when(total > 0, acc / total)

    return F.transform(vals, fill)


def fill_gaps(rows: DataFrame, layers: DataFrame, rounds: int = 6) -> DataFrame:
    """Gap-filled rows ``(layer, yi, vals, orig)``: ``rounds`` synchronous
    rounds in which every missing cell with a known 4-neighbour (wrapping on
    both axes) takes their mean, then the layer mean of the original values.

    Each round reads the previous one once: every row is sent to itself and
    to the rows above and below it, and one group per row assembles the
    three, so the plan grows linearly with the number of rounds."""
    cur = rows.select("layer", "yi", "n_rows", "vals", F.col("vals").alias("orig"))
    for _ in range(rounds):
        sent = cur.select(
            "layer",
            "n_rows",
            F.explode(
                F.array(
                    F.struct(F.col("yi").alias("to"), F.lit(0).alias("kind")),
                    F.struct(F.pmod(F.col("yi") + 1, F.col("n_rows")).alias("to"), F.lit(1).alias("kind")),
                    F.struct(F.pmod(F.col("yi") - 1, F.col("n_rows")).alias("to"), F.lit(2).alias("kind")),
                )
            ).alias("s"),
            "vals",
            "orig",
        )
        got = sent.groupBy("layer", F.col("s.to").alias("yi"), "n_rows").agg(
            F.first(F.when(F.col("s.kind") == 0, F.col("vals")), ignorenulls=True).alias("vals"),
            F.first(F.when(F.col("s.kind") == 1, F.col("vals")), ignorenulls=True).alias("below"),
            F.first(F.when(F.col("s.kind") == 2, F.col("vals")), ignorenulls=True).alias("above"),
            F.first(F.when(F.col("s.kind") == 0, F.col("orig")), ignorenulls=True).alias("orig"),
        )
        cur = got.select("layer", "yi", "n_rows", _neighbour_mean(F.col("vals"), F.col("below"), F.col("above")).alias("vals"), "orig")
    # One row per layer (field months plus the mean layer).
    means = F.broadcast(layers.groupBy("layer").agg(F.avg("sst").alias("layer_mean")))
    return cur.join(means, "layer", "left").select(
        "layer",
        "yi",
        F.transform("vals", lambda v: F.coalesce(v, F.col("layer_mean"))).alias("vals"),
        "orig",
    )


def fill_gaps_cells(filled: DataFrame) -> DataFrame:
    """One row per layer and grid position with its filled value."""
    return filled.select(
        "layer", "yi", F.posexplode(F.arrays_zip(F.col("vals").alias("v"), F.col("orig").alias("o"))).alias("xi", "z")
    ).select("layer", "yi", "xi", F.col("z.v").alias("sst"), F.col("z.o").isNull().alias("filled"))


# -- Web Mercator geometry ---------------------------------------------------

def _linspace(i: Column, start: float | Column, stop: float | Column, n: int) -> Column:
    """The i-th of n evenly spaced values from start to stop, computed as
    ``start + i * step`` with the last value exactly ``stop``."""
    start = start if isinstance(start, Column) else F.lit(float(start))
    stop = stop if isinstance(stop, Column) else F.lit(float(stop))
    if n == 1:
        return start
    step = (stop - start) / F.lit(float(n - 1))
    return F.when(i == n - 1, stop).otherwise(i.cast("double") * step + start)


def _bracket_interp(values: DataFrame, axis: DataFrame) -> DataFrame:
    """Piecewise-linear position of each ``v`` on an ascending axis
    ``(coord, idx)`` (coordinates mapped to 0..n-1), clamped at both ends.
    Both inputs are dimension-sized, so the as-of scan is a single window."""
    pts = values.select("out_idx", "v", F.lit(None).cast("double").alias("c"), F.lit(None).cast("int").alias("k"), F.lit(1).alias("kind"))
    ax = axis.select(F.lit(None).cast("int").alias("out_idx"), F.col("coord").alias("v"), F.col("coord").alias("c"), F.col("idx").alias("k"), F.lit(0).alias("kind"))
    order = Window.orderBy("v", "kind")
    both = pts.unionByName(ax).withColumn("ax", F.when(F.col("kind") == 0, F.struct("c", "k")))
    both = both.withColumn("lo", F.last("ax", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    both = both.withColumn("hi", F.first("ax", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
    n_last = axis.agg(F.max("idx")).scalar()
    src = (
        F.when(F.col("lo").isNull(), F.lit(0.0))
        .when(F.col("hi").isNull(), n_last.cast("double"))
        .when(F.col("hi.c") == F.col("lo.c"), F.col("lo.k").cast("double"))
        .otherwise(
            (F.lit(1.0) / (F.col("hi.c") - F.col("lo.c"))) * (F.col("v") - F.col("lo.c")) + F.col("lo.k").cast("double")
        )
    )
    return both.where(F.col("kind") == 1).select("out_idx", src.alias("src"))


def mercator_column_sources(field: DataFrame, width: int) -> DataFrame:
    """Source column position of each output column: evenly spaced over the
    longitude axis positions 0..X-1 (the longitudes themselves are ignored)."""
    n_lon = _axis_index(field, "lon", "xi").agg((F.count(F.lit(1)) - 1).cast("double")).scalar()
    spark = field.sparkSession
    return spark.range(width).select(
        F.col("id").cast("int").alias("out_idx"), _linspace(F.col("id"), F.lit(0.0), n_lon, width).alias("src")
    )


def mercator_row_latitudes(spark, height: int, scale: int = 1) -> DataFrame:
    """Latitude of each output row (north first), evenly spaced in Mercator y
    between the +-85.05112878 degree limits."""
    y_max = math.log(math.tan(math.pi / 4 + math.radians(MERCATOR_LAT_LIMIT) / 2))
    n = height * scale
    y = _linspace(F.col("id"), y_max, -y_max, n)
    return spark.range(n).select(
        F.col("id").cast("int").alias("out_idx"), F.degrees(F.lit(2.0) * F.atan(F.exp(y)) - F.lit(math.pi / 2)).alias("v")
    )


def mercator_row_sources(field: DataFrame, height: int, scale: int = 1) -> DataFrame:
    """Source row position of each output row on the ascending latitude axis."""
    lats = _axis_index(field, "lat", "yi").select(F.col("lat").alias("coord"), F.col("yi").alias("idx"))
    return _bracket_interp(mercator_row_latitudes(field.sparkSession, height, scale), lats)


def mercator_axes(field: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    cols = mercator_column_sources(field, params.raster_width).select(F.lit("col").alias("axis"), "out_idx", "src")
    rows = mercator_row_sources(field, params.raster_height).select(F.lit("row").alias("axis"), "out_idx", "src")
    return cols.unionByName(rows)


def _taps(sources: DataFrame, n: Column) -> DataFrame:
    """Two-tap linear interpolation weights: i0 = clamp(floor(src)),
    i1 = clamp(i0 + 1), f = src - i0."""
    i0 = F.least(F.greatest(F.floor("src").cast("int"), F.lit(0)), n - 1)
    return sources.select("out_idx", i0.alias("i0"), F.least(i0 + 1, n - 1).alias("i1"), (F.col("src") - i0).alias("f"))


def _column_pass(rows: DataFrame, col_taps: DataFrame, value_col: str) -> DataFrame:
    """Resample each row array onto the output columns."""
    taps = col_taps.agg(F.sort_array(F.collect_list(F.struct("out_idx", "i0", "i1", "f"))).alias("t")).scalar()
    v = F.col(value_col)
    out = F.transform("_taps", lambda t: F.get(v, t["i0"]) * (F.lit(1.0) - t["f"]) + F.get(v, t["i1"]) * t["f"])
    return rows.withColumn("_taps", taps).withColumn(value_col, out).drop("_taps")


def _row_pass(rows: DataFrame, row_taps: DataFrame, value_col: str) -> DataFrame:
    """Pair the two source rows of every output row (one shuffle) and blend
    them: ``a0 * (1 - f) + a1 * f`` element by element."""
    # Two taps per output row: bounded by the raster height, not the data.
    long_taps = F.broadcast(
        row_taps.select("out_idx", "f", F.explode(F.array(
            F.struct(F.col("i0").alias("yi"), F.lit(0).alias("tap")),
            F.struct(F.col("i1").alias("yi"), F.lit(1).alias("tap")),
        )).alias("s")).select("out_idx", "f", F.col("s.yi").alias("yi"), F.col("s.tap").alias("tap"))
    )
    paired = rows.join(long_taps, "yi").groupBy("layer", "out_idx", "f").agg(
        F.first(F.when(F.col("tap") == 0, F.col(value_col)), ignorenulls=True).alias("a0"),
        F.first(F.when(F.col("tap") == 1, F.col(value_col)), ignorenulls=True).alias("a1"),
    )
    blended = F.zip_with("a0", "a1", lambda a, b: a * (F.lit(1.0) - F.col("f")) + b * F.col("f"))
    return paired.select("layer", F.col("out_idx").alias("py"), blended.alias(value_col))


def reproject_mercator(filled: DataFrame, field: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Bilinear resample of gap-filled rows onto the Mercator raster, columns
    first, then rows: ``(layer, py, vals)`` with ``vals`` over px."""
    col_taps = _taps(mercator_column_sources(field, params.raster_width), _n_axis(field, "lon"))
    row_taps = _taps(mercator_row_sources(field, params.raster_height), _n_axis(field, "lat"))
    cols = _column_pass(filled.select("layer", "yi", "vals"), col_taps, "vals")
    return _row_pass(cols, row_taps, "vals")


def _n_axis(field: DataFrame, col: str) -> Column:
    return field.select(col).distinct().agg(F.count(F.lit(1)).cast("int")).scalar()


def coverage_alpha(filled: DataFrame, field: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Antialiased coverage ``(layer, py, alpha)``: the unfilled 0/1 mask
    resampled at ``supersample`` times the raster size (columns, then rows),
    thresholded at 0.5 and averaged over supersample x supersample blocks.

    A pixel whose source mask cells are all equal has coverage exactly 0 or
    1, so only pixels on a mask edge evaluate their s*s samples; the result
    equals full supersampling while the work grows with the coastline, not
    with s*s times the raster area."""
    s = params.supersample
    w, h = params.raster_width, params.raster_height
    n_lon, n_lat = _n_axis(field, "lon"), _n_axis(field, "lat")
    mask = filled.select(
        "layer", "yi", F.transform("orig", lambda v: F.when(v.isNotNull(), 1.0).otherwise(0.0)).alias("m")
    )
    # Column sub-sample taps grouped per output column: the s (j0, j1, fx)
    # taps and the span jlo..jhi of source columns they read.
    ctaps = _taps(mercator_column_sources(field, w * s), n_lon).select(
        (F.col("out_idx") / s).cast("int").alias("px"), "out_idx",
        F.struct(F.col("i0").alias("j0"), F.col("i1").alias("j1"), F.col("f").alias("fx")).alias("t"),
    )
    per_px = ctaps.groupBy("px").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("out_idx", "t"))), lambda e: e["t"]).alias("taps"),
        F.min("t.j0").alias("jlo"), F.max("t.j1").alias("jhi"),
    )
    cols = per_px.agg(F.sort_array(F.collect_list(F.struct("px", "taps", "jlo", "jhi"))).alias("c")).scalar()
    # Row sub-sample taps grouped per output row, with the source rows read.
    rtaps = _taps(mercator_row_sources(field, h, s), n_lat).select(
        (F.col("out_idx") / s).cast("int").alias("py"), "out_idx",
        F.struct(F.col("i0").alias("i0"), F.col("i1").alias("i1"), F.col("f").alias("fy")).alias("t"),
    )
    per_py = rtaps.groupBy("py").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("out_idx", "t"))), lambda e: e["t"]).alias("taps"),
        F.array_distinct(F.flatten(F.collect_list(F.array("t.i0", "t.i1")))).alias("need"),
    )
    # Per source row: min and max of the mask over each pixel's column span.
    bounds = mask.withColumn("_c", cols).select(
        "layer", "yi", "m",
        F.transform("_c", lambda c: F.array_min(F.slice(F.col("m"), c["jlo"] + 1, c["jhi"] - c["jlo"] + 1))).alias("bmin"),
        F.transform("_c", lambda c: F.array_max(F.slice(F.col("m"), c["jlo"] + 1, c["jhi"] - c["jlo"] + 1))).alias("bmax"),
    )
    # At most 2 * supersample source rows per output row (raster-bounded).
    need = F.broadcast(per_py.select("py", "taps", F.explode("need").alias("yi")))
    grouped = bounds.join(need, "yi").groupBy("layer", "py").agg(
        F.first("taps").alias("taps"),
        F.map_from_entries(F.collect_list(F.struct("yi", "m"))).alias("rows"),
        F.collect_list("bmin").alias("mins"),
        F.collect_list("bmax").alias("maxs"),
    )
    lo = F.aggregate(F.col("mins"), F.get(F.col("mins"), 0), lambda acc, b: F.zip_with(acc, b, lambda x, y: F.least(x, y)))
    hi = F.aggregate(F.col("maxs"), F.get(F.col("maxs"), 0), lambda acc, b: F.zip_with(acc, b, lambda x, y: F.greatest(x, y)))

    def exact(c: Column) -> Column:
        hits = None
        for k in range(s):
            t = F.get(F.col("taps"), k)
            r0 = F.element_at(F.col("rows"), t["i0"])
            r1 = F.element_at(F.col("rows"), t["i1"])
            for j in range(s):
                ct = F.get(c["taps"], j)
                c0 = (F.lit(1.0) - ct["fx"]) * F.get(r0, ct["j0"]) + ct["fx"] * F.get(r0, ct["j1"])
                c1 = (F.lit(1.0) - ct["fx"]) * F.get(r1, ct["j0"]) + ct["fx"] * F.get(r1, ct["j1"])
                hit = ((F.lit(1.0) - t["fy"]) * c0 + t["fy"] * c1 >= 0.5).cast("int")
                hits = hit if hits is None else hits + hit
        return hits / float(s * s)

    alpha = F.zip_with(
        F.zip_with("_lo", "_hi", lambda a, b: F.struct(a.alias("lo"), b.alias("hi"))),
        F.col("_c"),
        lambda b, c: F.when(b["lo"] == b["hi"], b["lo"]).otherwise(exact(c)),
    )
    return (
        grouped.withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_c", cols)
        .select("layer", "py", alpha.alias("alpha"))
    )


# -- Colour ----------------------------------------------------------------

def ramp(v: Column, channel: int, lo: float = -2.0, hi: float = 30.0) -> Column:
    """Linear interpolation of one colour channel (1 = R, 2 = G, 3 = B) of
    the temperature ramp at ``v``, clamped to ``lo``..``hi``."""
    x = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
    stops = COLOR_RAMP
    expr = None
    for (t0, *c0), (t1, *c1) in zip(stops, stops[1:]):
        a, b = float(c0[channel - 1]), float(c1[channel - 1])
        seg = F.lit(a) + (x - F.lit(t0)) * F.lit((b - a) / (t1 - t0))
        # A value exactly on a stop takes the upper segment, i.e. the stop's
        # own colour.
        expr = F.when(x < t1, seg) if expr is None else expr.when(x < t1, seg)
    return expr.otherwise(F.lit(float(stops[-1][channel])))


def rgba(v: Column, a: Column) -> Column:
    """8-bit RGBA struct: channels truncated, alpha rounded half to even,
    everything 0 where coverage is 0."""
    cov = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    clear = cov <= 0

    def chan(c: int) -> Column:
        return F.when(clear, 0).otherwise(F.floor(ramp(v, c)).cast("int"))

    return F.struct(
        chan(1).alias("r"), chan(2).alias("g"), chan(3).alias("b"),
        F.when(clear, 0).otherwise(F.rint(cov * 255).cast("int")).alias("alpha"),
    )


def colorize_cells(layers: DataFrame) -> DataFrame:
    """Each layer cell coloured by the ramp; transparent where no value."""
    a = F.when(F.col("sst").isNotNull(), 1.0).otherwise(0.0)
    c = rgba(F.col("sst"), a)
    return layers.select("layer", "lat", "lon", c.r.alias("r"), c.g.alias("g"), c.b.alias("b"), c.alpha.alias("alpha"))


def colorize_rows(values: DataFrame, alpha: DataFrame) -> DataFrame:
    """Raster rows ``(layer, py, rgba)`` with ``rgba`` the interleaved
    R, G, B, A bytes (as ints) of the row's pixels."""
    joined = values.join(alpha, ["layer", "py"])
    px = F.zip_with("vals", "alpha", lambda v, a: rgba(v, a))
    flat = F.flatten(F.transform(px, lambda p: F.array(p["r"], p["g"], p["b"], p["alpha"])))
    return joined.select("layer", "py", flat.alias("rgba"))
