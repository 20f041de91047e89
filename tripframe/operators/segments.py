"""Ordering pings per journey and splitting journeys into trips.

The trip rule walks a journey in time order: the first ping opens a trip; a
ping at exactly the previous ping's position extends the trip without adding
a vertex; a ping less than ``max_gap_s`` and ``max_hop_m`` (WGS84) from the
previous one adds a vertex; any other ping closes the trip, joins none, and the
ping after it opens the next trip.

Without a loop: call a ping a *candidate* when it is not the first, not
stationary and breaks a limit.  While a trip is open the comparison is always
with the immediately preceding ping, so ``lag`` is exact.  The only recursion
is that the ping right after a dropped ping opens a trip and cannot itself be
dropped, so in a run of consecutive candidates the 1st, 3rd, 5th ... are
dropped.  With ``anchor`` the running maximum of ``seq`` over non-candidates,
a candidate is dropped exactly when ``seq - anchor`` is odd.

Scale: one journey can hold a large share of all pings (the placeholder id that many
devices send is one), so every journey is cut into chunks of capture time.  Each chunk
runs the same window by itself, computing its drop flags for both possible parities of
the run it inherits.  A small summary of each chunk (row count, last row, highest
non-candidate, drop totals), scanned in chunk order, gives every chunk its row offset,
previous ping, inherited parity and drop count, and one join brings those back.  All
journeys take this one way, so no row is counted beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.geodesy import chord_arc_m, geodesic_m

MAX_GAP_S = 300
MAX_HOP_M = 1000.0
#: Seconds of capture time in a chunk.  The busiest journey's pings of this time meet in one task.
CHUNK_S = 900
ORDER_COLUMNS = ["epoch_s", "data_point_id", "lon", "lat"]


def _is_candidate(lon, lat, e, p_lon, p_lat, p_e, max_gap_s, max_hop_m) -> Column:
    stationary = (lon == p_lon) & (lat == p_lat)
    keeps = ((e - p_e) < max_gap_s) & (chord_arc_m(p_lat, p_lon, lat, lon) < max_hop_m)
    return p_e.isNotNull() & ~stationary & ~keeps


def segment_trips(points: DataFrame, keys: list[str] | tuple[str, ...] = ("journey_id",),
                  max_gap_s: int | Column = MAX_GAP_S, max_hop_m: float | Column = MAX_HOP_M,
                  chunk_s: int = CHUNK_S) -> DataFrame:
    """Give every valid ping its order, hop and role, and its trip number.

    ``points`` holds the key columns, ``data_point_id``, ``epoch_s``, ``lon``
    and ``lat`` (plus any columns to carry along).  Pings are ordered by
    ``epoch_s`` then ``data_point_id``; exact copies sit next to each other.

    Adds ``seq`` (1..n per group), ``prev_lon``/``prev_lat``/``dt_s`` (from the
    previous ping), ``is_stationary``, ``role`` (start, stay, move or drop) and
    ``segment_no`` (1 + drops before the ping, so a drop carries the number of
    the trip it closes).  The internal ``_gk``/``_b`` columns stay on the
    result so that trip assembly can reuse the partitioning.

    The limits may be numbers or column expressions over the group key
    ``_gk`` (a struct of ``keys``), so one pass can apply different limits to
    different key groups.
    """
    keys = list(keys)
    carried = [c for c in points.columns if c not in keys]
    # A struct key: null journey ids form one group and still join by equality.
    # A chunk number that is never null: else Spark filters one of the two uses below, and can't share their shuffle.
    chunk = F.coalesce(F.floor(F.col("epoch_s") / F.lit(chunk_s)).cast("long"), F.lit(0))
    chunked = points.select(F.struct(*keys).alias("_gk"), chunk.alias("_b"), *carried)
    local = _local_pass(chunked, max_gap_s, max_hop_m)
    out = _finish(local, _chunk_summary(local, max_gap_s, max_hop_m))
    return out.select(*[F.col("_gk")[k].alias(k) for k in keys], *carried, "seq", "prev_lon", "prev_lat", "dt_s", "is_stationary", "role",
                      "segment_no", "_gk", "_b")


def _local_pass(x: DataFrame, max_gap_s, max_hop_m) -> DataFrame:
    """One window pass per (group, chunk): order, previous ping, candidates and
    drop flags for both parities of the candidate run a chunk may inherit."""
    w = Window.partitionBy("_gk", "_b").orderBy(*ORDER_COLUMNS)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    lon, lat, e = F.col("lon"), F.col("lat"), F.col("epoch_s")
    local = (x
             .withColumn("_l", F.row_number().over(w))
             .withColumn("_plon", F.lag("lon").over(w))
             .withColumn("_plat", F.lag("lat").over(w))
             .withColumn("_pe", F.lag("epoch_s").over(w)))
    local = local.withColumn(
        "_cand", _is_candidate(lon, lat, e, F.col("_plon"), F.col("_plat"), F.col("_pe"), max_gap_s, max_hop_m))
    local = local.withColumn("_lmax", F.max(_noncandidate_l()).over(upto))
    for v in (0, 1):
        lead_run = F.col("_cand") & (((F.col("_l") + v) % 2) == 1)
        after = F.col("_cand") & (((F.col("_l") - F.col("_lmax")) % 2) == 1)
        local = local.withColumn(f"_d{v}", F.when(F.col("_l") == 1, F.lit(v == 0))
                                 .when(F.col("_lmax").isNull(), lead_run).otherwise(after))
    for v in (0, 1):
        local = (local
                 .withColumn(f"_c{v}", F.coalesce(F.sum(F.col(f"_d{v}").cast("long")).over(before), F.lit(0)))
                 .withColumn(f"_pd{v}", F.lag(f"_d{v}").over(w)))
    return local


def _noncandidate_l() -> Column:
    return F.when((F.col("_l") >= 2) & ~F.col("_cand"), F.col("_l"))


def _chunk_summary(local: DataFrame, max_gap_s, max_hop_m) -> DataFrame:
    """Per chunk: row offset, previous ping, inherited parity and drops before it."""
    order_struct = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    chunks = local.groupBy("_gk", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order_struct).alias("_first"),
        F.max(order_struct).alias("_last"),
        F.max(_noncandidate_l()).alias("_mx"),
        F.sum(F.col("_d0").cast("long")).alias("_sd0"),
        F.sum(F.col("_d1").cast("long")).alias("_sd1"),
        F.max_by(F.col("_d0"), F.col("_l")).alias("_ld0"),
        F.max_by(F.col("_d1"), F.col("_l")).alias("_ld1"),
    )
    wc = Window.partitionBy("_gk").orderBy("_b")
    prev_chunks = wc.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks
              .withColumn("_off", F.coalesce(F.sum("_n").over(prev_chunks), F.lit(0)))
              .withColumn("_prev", F.lag("_last").over(wc)))
    f, p = F.col("_first"), F.col("_prev")
    chunks = chunks.withColumn("_fcand", F.coalesce(_is_candidate(
        f["lon"], f["lat"], f["epoch_s"], p["lon"], p["lat"], p["epoch_s"], max_gap_s, max_hop_m), F.lit(False)))
    chunks = chunks.withColumn("_cmax", F.greatest(F.when(~F.col("_fcand"), F.col("_off") + 1),
                                                   F.col("_off") + F.col("_mx")))
    chunks = chunks.withColumn("_anchor_in", F.max("_cmax").over(prev_chunks))
    chunks = chunks.withColumn("_v", F.when(~F.col("_fcand"), F.lit(1))
                               .otherwise(F.pmod(F.col("_off") - F.col("_anchor_in"), F.lit(2))))
    chunks = chunks.withColumn("_drops", F.when(F.col("_v") == 0, F.col("_sd0")).otherwise(F.col("_sd1")))
    chunks = chunks.withColumn("_last_drop", F.when(F.col("_v") == 0, F.col("_ld0")).otherwise(F.col("_ld1")))
    return (chunks
            .withColumn("_drops_in", F.coalesce(F.sum("_drops").over(prev_chunks), F.lit(0)))
            .withColumn("_prev_drop", F.lag("_last_drop").over(wc))
            .select("_gk", "_b", "_off", "_prev", "_v", "_drops_in", "_prev_drop"))


def _finish(local: DataFrame, chunks: DataFrame) -> DataFrame:
    """Roles and trip numbers from the local pass and the chunk summary."""
    j = local.join(chunks, on=["_gk", "_b"])
    lon, lat, e = F.col("lon"), F.col("lat"), F.col("epoch_s")
    first_row = F.col("_l") == 1
    v0 = F.col("_v") == 0
    p_lon = F.when(first_row, F.col("_prev.lon")).otherwise(F.col("_plon"))
    p_lat = F.when(first_row, F.col("_prev.lat")).otherwise(F.col("_plat"))
    p_e = F.when(first_row, F.col("_prev.epoch_s")).otherwise(F.col("_pe"))
    dropped = F.when(v0, F.col("_d0")).otherwise(F.col("_d1"))
    prev_dropped = F.when(first_row, F.col("_prev_drop")).otherwise(F.when(v0, F.col("_pd0")).otherwise(F.col("_pd1")))
    return (j
            .withColumn("seq", F.col("_off") + F.col("_l"))
            .withColumn("prev_lon", p_lon)
            .withColumn("prev_lat", p_lat)
            .withColumn("dt_s", (e - p_e).cast("long"))
            .withColumn("is_stationary", F.coalesce((lon == F.col("prev_lon")) & (lat == F.col("prev_lat")),
                                                    F.lit(False)))
            .withColumn("_dropped", dropped)
            .withColumn("_start", (F.col("seq") == 1) | F.coalesce(prev_dropped, F.lit(False)))
            .withColumn("role", F.when(F.col("_start"), F.lit("start"))
                        .when(F.col("_dropped"), F.lit("drop"))
                        .when(F.col("is_stationary"), F.lit("stay"))
                        .otherwise(F.lit("move")))
            .withColumn("segment_no", (F.lit(1) + F.col("_drops_in")
                                       + F.when(v0, F.col("_c0")).otherwise(F.col("_c1"))).cast("long")))


def hop_m() -> Column:
    """WGS84 geodesic metres from the previous ping (null for the first)."""
    return geodesic_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
