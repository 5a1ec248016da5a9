import datetime as dt
import random

from feedloom.operators.occupancy import daily_peaks


def by_counting(intervals):
    """The same figures by looking at every start and every midnight."""
    out = {}
    for group in {g for g, _, _ in intervals}:
        spans = [(s, e) for g, s, e in intervals if g == group and e is not None and e > s]
        looked = {s for s, _ in spans}
        for s, e in spans:
            midnight = dt.datetime.combine(s.date(), dt.time()) + dt.timedelta(days=1)
            while midnight < e:
                looked.add(midnight)
                midnight += dt.timedelta(days=1)
        for at in sorted(looked):
            n = sum(s <= at < e for s, e in spans)
            if n > out.get((group, at.date()), (0, None))[0]:
                out[group, at.date()] = (n, at)
    return out


def test_peaks_equal_those_found_by_counting(spark):
    # made-up trips: ends before starts, missing ends, ends at midnight, several days under way
    rng, first = random.Random(4), dt.datetime(2025, 1, 30)
    rows = [("a", first, first + dt.timedelta(days=9)), ("a", first, None), ("b", first, first), ("c", first, first + dt.timedelta(days=1))]
    for _ in range(300):
        start = first + dt.timedelta(minutes=15 * rng.randrange(600))
        rows.append((rng.choice("ab"), start, start + dt.timedelta(minutes=15 * rng.randrange(-5, 150))))
    got = daily_peaks(spark.createDataFrame(rows, "g string, s timestamp_ntz, e timestamp_ntz"), "g", "s", "e").collect()
    assert {(r["g"], r["date"]): (r["peak"], r["peak_at"]) for r in got} == by_counting(rows)
    assert len(got) == len(by_counting(rows))


def test_no_interval_gives_no_row(spark):
    assert daily_peaks(spark.createDataFrame([], "g string, s timestamp_ntz, e timestamp_ntz"), "g", "s", "e").count() == 0
