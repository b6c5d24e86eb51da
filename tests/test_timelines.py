"""Bucketed timeline reports against brute force on made-up timelines that
cross bucket edges."""

import random

import pytest

from seastate.plans import reports as R


def brute_storms(rows, threshold, max_gap):
    out = []
    by_dev = {}
    for r in rows:
        if r[4] is not None:
            by_dev.setdefault(r[0], []).append(r)
    for dev, rs in by_dev.items():
        rs.sort(key=lambda r: (r[3], r[1], r[2]))
        cur, prev = None, None
        for r in rs:
            storm = r[4] >= threshold
            joined = prev is not None and prev[4] >= threshold and r[3] - prev[3] <= max_gap
            if storm and not joined:
                cur = [dev, r[1], r[2], r[3], r[3], 0, r[4]]
                out.append(cur)
            if storm:
                cur[4] = r[3]
                cur[5] += 1
                cur[6] = max(cur[6], r[4])
            prev = r
    return sorted(tuple(x) for x in out)


@pytest.mark.parametrize("seed", [1, 2])
def test_storm_episodes_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for dev in (1, 2):
        t = 1.7e9
        for i in range(400):
            t += rnd.choice([1800, 1800, 1800, 7200, 14400, 50000])
            hm0 = None if rnd.random() < 0.05 else rnd.uniform(0, 8)
            rows.append((dev, f"{i // 50:04d}_SPC.CSV", i % 50 + 2, t, hm0))
        rows.append((dev, "9999_SPC.CSV", 2, t, 6.0))  # a repeated epoch in another file
    df = spark.createDataFrame(rows, "device_id bigint, file_name string, line_no int, epoch double, hm0 double")
    got = sorted(tuple(r) for r in R.storm_episodes(df, 4.0, 10800.0).collect())
    assert got == brute_storms(rows, 4.0, 10800.0)


def test_latest_before_matches_brute_force(spark):
    rnd = random.Random(3)
    left, right = [], []
    for dev in (1, 2):
        for i in range(300):
            left.append((dev, "0001_SPC.CSV", i + 2, 1.7e9 + rnd.uniform(0, 86400), rnd.random(), rnd.random()))
        for i in range(600):
            e = float(int(1.7e9 + rnd.uniform(0, 86400)))
            right.append((dev, f"{rnd.randint(0, 3):04d}_SST.CSV", i + 2, e, None if i % 17 == 0 else rnd.uniform(5, 25)))
        right.append((dev, "0005_SST.CSV", 2, left[-1][3], 1.0))  # exactly at a left epoch
    lf = spark.createDataFrame(left, "device_id bigint, file_name string, line_no int, epoch double, hm0 double, tp double")
    rt = spark.createDataFrame(right, "device_id bigint, file_name string, line_no int, epoch double, temp_c double")
    got = {(r[0], r[1], r[2]): (r["sst_epoch"], r["temp_c"]) for r in R.sea_state_with_sst(lf, rt).collect()}
    for d, f, ln, e, _, _ in left:
        cands = [r for r in right if r[0] == d and e - 900 <= r[3] <= e]
        best = max(cands, key=lambda r: (r[3], r[1], r[2])) if cands else None
        want = (best[3], best[4]) if best else (None, None)
        assert got[(d, f, ln)] == want
