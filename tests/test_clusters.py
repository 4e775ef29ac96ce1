"""Vehicle clusters: recovered on separated groups, a local optimum on real data."""

import os
import random

import numpy as np

from roadflow.operators.clustering import assign_clusters, fit_vehicle_clusters
from roadflow.plans.clusters import vehicle_clusters


def test_separated_groups_are_recovered(spark, scratch):
    rnd = random.Random(1)
    centres = [(60.0, 2), (90.0, 20), (130.0, 2), (100.0, 60)]
    rows = []
    for g, (speed, count) in enumerate(centres):
        for i in range(40):
            rows.append((g * 1000 + i, speed + rnd.uniform(-1, 1), count + rnd.randint(0, 1), g))
    df = spark.createDataFrame(rows, "plate long, mean_speed_kmh double, traversals long, group int")
    path = os.path.join(scratch, "model")
    fit_vehicle_clusters(df.drop("group"), path, k=4)
    out = assign_clusters(df.drop("group"), path).join(df.select("plate", "group"), "plate").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["group"], set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 4


def test_every_plate_is_nearest_to_its_own_centre(spark, sf_small):
    out = vehicle_clusters(spark, sf_small).toPandas()
    std = out[["mean_speed_kmh", "traversals"]].astype(float).std(ddof=1).to_numpy()
    x = out[["mean_speed_kmh", "traversals"]].astype(float).to_numpy() / std
    labels = out["cluster"].to_numpy()
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    index = {c: i for i, c in enumerate(sorted(set(labels)))}
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [index[c] for c in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert set(labels) <= {0, 1, 2, 3}
