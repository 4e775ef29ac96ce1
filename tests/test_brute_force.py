"""Jobs without a SQL statement, checked against brute-force computations in pandas and numpy."""

import os

import numpy as np
import pandas as pd

from roadflow.operators.clustering import assign_clusters, fit_vehicle_clusters
from roadflow.plans import live
from roadflow.plans.clusters import features_of
from roadflow.plans.common import reads_and_sections

DELAY = pd.Timedelta(minutes=20)


def _reads(sf_small):
    df = pd.read_parquet(os.path.join(sf_small, "plate_reads.parquet"))
    for c in ("ts", "received_at"):
        df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
    return df


def _kept_by_watermark(df):
    """Rows a stream keeps: ts not before (max ts of rows that arrived strictly earlier) - delay."""
    per_arrival = df.groupby("received_at")["ts"].max().sort_index()
    before = per_arrival.cummax().shift(1)
    watermark = df["received_at"].map(before) - DELAY
    late = df["ts"].notna() & watermark.notna() & (df["ts"] < watermark)
    return df[~late]


def test_stream_dedup_reads_matches_brute_force(spark, sf_small):
    want = set(_kept_by_watermark(_reads(sf_small))["read_id"])
    got = {r["read_id"] for r in live.stream_dedup_reads(spark, sf_small).collect()}
    assert got == want


def test_live_gate_counts_match_brute_force(spark, sf_small):
    reads = _reads(sf_small).drop_duplicates("read_id")
    kept = _kept_by_watermark(reads)
    kept = kept[kept["ts"].notna() & kept["gate"].notna()].copy()
    kept["window_start"] = kept["ts"].dt.floor("10min")
    kept["lane"] = kept["lane"].fillna(-1.0)
    want = {
        (k[0], int(k[1]), k[2]): (len(g), g["plate"].nunique())
        for k, g in kept.groupby(["window_start", "gate", "lane"])
    }
    got = {
        (pd.Timestamp(r["window_start"]), r["gate"], -1.0 if r["lane"] is None else r["lane"]): (r["reads"], r["plates"])
        for r in live.live_gate_counts(spark, sf_small).collect()
    }
    assert got == want


def test_cluster_scoring_is_the_nearest_saved_centre(spark, sf_small, scratch):
    reads, sections = reads_and_sections(spark, sf_small)
    features = features_of(reads, sections)
    path = os.path.join(scratch, "model")
    model = fit_vehicle_clusters(features, path)
    scored = assign_clusters(features, path).toPandas()
    std = model.stages[1].std.toArray()
    centres = np.array([c for c in model.stages[2].clusterCenters()])
    x = scored[["mean_speed_kmh", "traversals"]].astype(float).to_numpy() / std
    distances = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (scored["cluster"].to_numpy() == distances.argmin(axis=1)).all()


def test_live_passages_match_brute_force(spark, sf_small):
    from pyspark.sql import functions as F

    from roadflow.operators.records import decode_detections
    from roadflow.sources.tables import read_read_messages

    decoded = decode_detections(read_read_messages(spark, sf_small)).filter(
        ~F.col("corrupt") & F.col("ts").isNotNull()
    ).toPandas()
    for c in ("msg_time", "ts"):
        decoded[c] = pd.to_datetime(decoded[c])
    per_arrival = decoded.groupby("msg_time")["ts"].max().sort_index()
    watermark = decoded["msg_time"].map(per_arrival.cummax().shift(1)) - DELAY
    kept = decoded[~(watermark.notna() & (decoded["ts"] < watermark))]
    sections = pd.read_parquet(os.path.join(sf_small, "road_sections.parquet"))[
        ["entry_gate", "exit_gate", "length_km"]].drop_duplicates()
    ends = pd.concat([sections.assign(gate=sections["entry_gate"]), sections.assign(gate=sections["exit_gate"])])
    ends = ends.drop_duplicates()
    matched = kept.dropna(subset=["gate"]).astype({"gate": int}).merge(ends, on="gate")
    parts = []
    for offset in (0, 1):
        parts.append(matched.assign(window_start=matched["ts"].dt.floor("10min") - pd.Timedelta(minutes=10 * offset)))
    windowed = pd.concat(parts)
    grouped = windowed.groupby(["window_start", "plate", "entry_gate", "exit_gate"])["ts"]
    want = {k: (v.min(), v.max(), len(v)) for k, v in grouped}
    got = {
        (pd.Timestamp(r["window_start"]), r["plate"], r["entry_gate"], r["exit_gate"]):
            (pd.Timestamp(r["departed_at"]), pd.Timestamp(r["arrived_at"]), r["sightings"])
        for r in live.live_passages(spark, sf_small).collect()
    }
    assert got == want


def _gated_passages(spark, sf_small):
    from pyspark.sql import functions as F

    from roadflow.operators.records import good_passages
    from roadflow.sources.tables import read_passage_messages

    df = good_passages(read_passage_messages(spark, sf_small)).filter(
        F.col("entry_gate").isNotNull() & F.col("exit_gate").isNotNull()
    ).toPandas()
    for c in ("msg_time", "departed_at", "arrived_at"):
        df[c] = pd.to_datetime(df[c])
    return df.sort_values(["msg_time", "kafka_partition", "msg_offset"])


KEY = ["plate", "entry_gate", "exit_gate", "departed_at", "arrived_at"]


def test_live_section_flow_matches_brute_force(spark, sf_small):
    df = _gated_passages(spark, sf_small)
    per_arrival = df.groupby("msg_time")["arrived_at"].max().sort_index()
    watermark = df["msg_time"].map(per_arrival.cummax().shift(1)) - DELAY
    kept = df[~(df["arrived_at"].notna() & watermark.notna() & (df["arrived_at"] < watermark))]
    trav = kept[kept["sightings"] == 2].drop_duplicates(KEY, keep="first")
    trav = trav[trav["arrived_at"].notna()].assign(window_start=lambda d: d["arrived_at"].dt.floor("10min"))
    want = {k: (len(g), g["plate"].nunique()) for k, g in trav.groupby(["window_start", "entry_gate", "exit_gate"])}
    got = {
        (pd.Timestamp(r["window_start"]), r["entry_gate"], r["exit_gate"]): (r["traversals"], r["plates"])
        for r in live.live_section_flow(spark, sf_small).collect()
    }
    assert got == want


def test_live_speeding_alerts_match_brute_force(spark, sf_small):
    df = _gated_passages(spark, sf_small)
    trav = df[(df["sightings"] == 2) & df["length_km"].notna()].drop_duplicates(KEY, keep="first")
    travel = (trav["arrived_at"] - trav["departed_at"]).dt.total_seconds()
    speed = trav["length_km"] * 1000 / travel.where(travel != 0) * 3.6
    fast = trav[speed > 130]
    want = {tuple(pd.Timestamp(v) if isinstance(v, pd.Timestamp) else v for v in row) for row in fast[KEY].itertuples(index=False)}
    got = {
        (r["plate"], r["entry_gate"], r["exit_gate"], pd.Timestamp(r["departed_at"]), pd.Timestamp(r["arrived_at"]))
        for r in live.live_speeding_alerts(spark, sf_small).collect()
    }
    assert got == want and len(got) > 0


def test_ingest_read_messages_matches_brute_force(spark, sf_small):
    from pyspark.sql import functions as F

    from roadflow.operators.records import decode_detections
    from roadflow.sources.tables import read_read_messages

    df = decode_detections(read_read_messages(spark, sf_small)).filter(
        ~F.col("corrupt") & F.col("plate").isNotNull() & F.col("gate").isNotNull() & F.col("ts").isNotNull()
    ).toPandas()
    fields = ["plate", "gate", "lane", "ts", "country"]
    want = df.fillna({"lane": -1.0, "country": "<null>"}).groupby(fields)["msg_time"].min()
    got = {
        (r["plate"], r["gate"], -1.0 if r["lane"] is None else r["lane"], pd.Timestamp(r["ts"]),
         "<null>" if r["country"] is None else r["country"]): pd.Timestamp(r["first_msg_time"])
        for r in live.ingest_read_messages(spark, sf_small).collect()
    }
    assert got == {(k[0], k[1], k[2], pd.Timestamp(k[3]), k[4]): pd.Timestamp(v) for k, v in want.items()}
