"""Grid-cell jobs on hand-made rides, and operators checked against brute force."""

import datetime as dt
import random

from hackney.operators.clusters import area_clusters
from hackney.plans import places
from tests.rows import centre, ride, ts, write_tables


def _burst(start_id, cell, n, is_start, t0):
    pos = centre(cell)
    other = centre(cell + 1)
    rows = []
    for i in range(n):
        start, end = (pos, other) if is_start else (other, pos)
        rows.append(ride(start_id + i, is_start, ts(t0) + dt.timedelta(seconds=10 * i), start=start, end=end))
    return rows


def test_threshold_directions_and_far_end(spark, tmp_path):
    rows = (_burst(0, 50000, 20, True, "2024-01-01 01:01:00")  # 20 pickups: popular
            + _burst(100, 50500, 19, True, "2024-01-01 01:01:00")  # 19: not popular
            + _burst(200, 51000, 10, True, "2024-01-01 01:01:00")  # 10 + 10 across directions
            + _burst(300, 51000, 10, False, "2024-01-01 01:01:00"))
    # A pickup whose destination is (0, 0) is outside the service area.
    rows += [ride(400 + i, True, "2024-01-01 01:02:00", start=centre(52000), end=(0.0, 0.0)) for i in range(25)]
    folder = write_tables(tmp_path, spark, rides=rows)
    hot = places.popular_places(spark, folder).collect()
    assert {r["cell_id"] for r in hot} == {50000}
    assert len(hot) == 3 and all(r["ride_count"] == 20 for r in hot)
    counts = places.cell_window_counts(spark, folder).collect()
    assert sum(r["ride_count"] for r in counts) == 3 * (20 + 19 + 20)


def test_episodes_against_brute_force(spark, data_dir):
    hot = places.popular_cells(spark, data_dir).collect()
    by_key = {}
    for r in hot:
        by_key.setdefault((r["cell_id"], r["is_start"]), []).append((r["window_end"], r["ride_count"]))
    expected = set()
    for key, items in by_key.items():
        items.sort()
        run = [items[0]]
        for item in items[1:]:
            if item[0] - run[-1][0] == dt.timedelta(minutes=5):
                run.append(item)
            else:
                expected.add((*key, run[0][0], run[-1][0], len(run), max(c for _, c in run)))
                run = [item]
        expected.add((*key, run[0][0], run[-1][0], len(run), max(c for _, c in run)))
    got = {tuple(r) for r in places.popular_place_episodes(spark, data_dir).collect()}
    assert got == expected


def _brute_clusters(cells):
    cells = set(cells)
    seen, out = set(), []
    for c in sorted(cells):
        if c in seen:
            continue
        comp, stack = [], [c]
        seen.add(c)
        while stack:
            x = stack.pop()
            comp.append(x)
            r, q = divmod(x, 250)
            for dr in (-1, 0, 1):
                for dq in (-1, 0, 1):
                    nr, nq = r + dr, q + dq
                    y = nr * 250 + nq
                    if 0 <= nr < 400 and 0 <= nq < 250 and y in cells and y not in seen:
                        seen.add(y)
                        stack.append(y)
        out.append((min(comp), len(comp)))
    return sorted(out)


def test_clusters_against_brute_force(spark):
    rng = random.Random(7)
    groups = {}
    for g in range(6):
        cells = {rng.randrange(600, 2400) for _ in range(300)}
        # Cells at the end of one row and the start of the next must not touch.
        cells |= {249 + 250 * 3, 250 * 4}
        groups[g] = cells
    rows = [(g, c, 1) for g, cells in groups.items() for c in cells]
    df = spark.createDataFrame(rows, "g int, cell_id int, ride_count long")
    got = {}
    for r in area_clusters(df, ["g"]).collect():
        got.setdefault(r["g"], []).append((r["cluster_id"], r["cells"]))
    for g, cells in groups.items():
        assert sorted(got[g]) == _brute_clusters(cells)


def test_clusters_on_tables(spark, data_dir):
    hot = places.popular_cells(spark, data_dir)
    clusters = places.popular_area_clusters(spark, data_dir).collect()
    assert sum(r["cells"] for r in clusters) == hot.count()
    assert sum(r["ride_count"] for r in clusters) == sum(r["ride_count"] for r in hot.collect())


def test_popular_areas_take_the_finest_size_that_is_busy(spark):
    import random

    from hackney.plans.places import finest_popular_areas

    rng = random.Random(1)
    cells = [(row, col) for row in (0, 1, 2, 3, 200, 399) for col in (0, 1, 2, 130, 249)]
    counts = {(w, s, cell): rng.choice([1, 2, 5, 9, 21]) for w in range(3) for s in (True, False) for cell in rng.sample(cells, 12)}
    expected = set()
    for w in range(3):
        for s in (True, False):
            left = {cell: n for (w2, s2, cell), n in counts.items() if (w2, s2) == (w, s)}
            for level in range(10):
                areas = {}
                for (row, col), n in left.items():
                    areas.setdefault((row >> level, col >> level), []).append(((row, col), n))
                for (row, col), inside in areas.items():
                    if (total := sum(n for _, n in inside)) >= 20:
                        expected.add((w, s, level, row, col, total))
                        for cell, _ in inside:
                            del left[cell]
    rows = [(w, s, row * 250 + col, n) for (w, s, (row, col)), n in counts.items()]
    got = finest_popular_areas(spark.createDataFrame(rows, "window_end int, is_start boolean, cell_id int, ride_count long"))
    assert len({r[2] for r in expected}) > 2
    assert {tuple(r) for r in got.select("window_end", "is_start", "level", "area_row", "area_col", "ride_count").collect()} == expected
