"""Small hand-made inputs in the landed table layouts."""

from __future__ import annotations

import datetime as dt
import math

from pelagos.schemas import CHECKLIST_PAGES, OCCURRENCES, SST_GRIDS, TAXA

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def taxa(spark, rows):
    """rows: (priority, taxon, display_group, top_n)."""
    return spark.createDataFrame(rows, TAXA)


def entry(taxon_id, records, name=None, rank="Species", status="accepted", marine=True, brackish=None):
    return (taxon_id, name or f"Species {taxon_id}", rank, status, marine, brackish, records, "P", "C", "O", "F")


def pages(spark, rows):
    """rows: (taxon, skip, [entries]); each page lands once."""
    return spark.createDataFrame(
        [(i, taxon, skip, len(es), T0, es) for i, (taxon, skip, es) in enumerate(rows)], CHECKLIST_PAGES
    )


def occurrences(spark, rows):
    """rows: (aphiaid, lng, lat, year, month[, dropped])."""
    out = []
    for i, r in enumerate(rows):
        aphia, lng, lat, year, month = r[:5]
        dropped = r[5] if len(r) > 5 else None
        out.append((i, "ds", dropped, (aphia, lng, lat, year, month), None, T0))
    return spark.createDataFrame(out, OCCURRENCES)


def grids(spark, rows):
    """rows: (day, lats, lons, 2-D values); one landing per row."""
    out = []
    for i, (day, lats, lons, values) in enumerate(rows):
        landed = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        out.append((i, day, f"tile-{day.isoformat()}-{lats[0]}-{lons[0]}", landed, lats, lons, [values]))
    return spark.createDataFrame(out, SST_GRIDS)


def write_sea_grids(path) -> None:
    """A grid of 10 degree cells for a few days of 2015 and 2016, warm at the
    equator and in the local summer, with land, gaps and impossible values."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    lats, lons = [float(y) for y in range(-85, 90, 10)], [float(x) for x in range(5, 360, 10)]
    days = [dt.date(y, m, d) for y in (2015, 2016) for m in (1, 2, 4, 7, 8, 11) for d in (1, 2, 3, 5, 9, 20, 28)]

    def value(day, lat, lon):
        spot = int(lat * 7 + lon * 3 + day.toordinal()) % 97
        if (lat + lon) % 50 == 0 or spot == 0:
            return math.nan  # land, or a missing cell
        if spot == 1:
            return 99.0
        season = math.cos((day.month - 7.5) / 6 * math.pi) * lat / 12
        return 27 * math.cos(math.radians(lat)) + season + spot / 40 + (lon % 7) / 9

    rows = [{"grid_id": i, "day": day, "source_file": f"globe-{day}", "landed_at": T0, "lats": lats, "lons": lons,
             "sst": [[[value(day, y, x) for x in lons] for y in lats]]} for i, day in enumerate(days)]
    rows.append({**rows[3], "grid_id": len(rows)})  # landed twice
    real = pa.float32()
    pq.write_table(pa.Table.from_pylist(rows, pa.schema({
        "grid_id": pa.int64(), "day": pa.date32(), "source_file": pa.string(), "landed_at": pa.timestamp("us", "UTC"),
        "lats": pa.list_(real), "lons": pa.list_(real), "sst": pa.list_(pa.list_(pa.list_(real)))})), path)
