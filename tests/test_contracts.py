from pyspark.sql import functions as F

from feedloom.operators.contracts import YELLOW_MODEL, apply_model, model_violations, split_valid

COLS = [f.name for f in YELLOW_MODEL]


def _row(**over):
    base = {f.name: 1.0 for f in YELLOW_MODEL}
    base["store_and_fwd_flag"] = "1"
    base["tpep_pickup_datetime"] = "2025-01-01 10:00:00"
    base["tpep_dropoff_datetime"] = "2025-01-01 10:05:00"
    base.update(over)
    return base


def _frame(spark, rows):
    schema = ", ".join(
        f"`{c}` " + ("string" if c == "store_and_fwd_flag" else "timestamp_ntz" if "datetime" in c else "double") for c in COLS
    )
    import datetime as dt

    def conv(r):
        out = []
        for c in COLS:
            v = r[c]
            if "datetime" in c and v is not None:
                v = dt.datetime.fromisoformat(v)
            out.append(v)
        return tuple(out)

    return spark.createDataFrame([conv(r) for r in rows], schema)


def test_positive_rules(spark):
    rows = [
        _row(),
        _row(fare_amount=0.0),
        _row(fare_amount=-1.0),
        _row(fare_amount=None),
        _row(fare_amount=float("nan")),
        _row(store_and_fwd_flag="N"),
        _row(RatecodeID=1.5),
        _row(tpep_pickup_datetime=None),
    ]
    df = _frame(spark, rows)
    got = [r[0] for r in df.select(model_violations(df, YELLOW_MODEL)).collect()]
    assert got == [[], ["fare_amount"], ["fare_amount"], ["fare_amount"], ["fare_amount"], ["store_and_fwd_flag"], ["RatecodeID"], ["tpep_pickup_datetime"]]
    valid, rejected = split_valid(df, model_violations(df, YELLOW_MODEL))
    assert valid.count() + rejected.count() == df.count() and valid.count() == 1


def test_apply_model_converts_exactly(spark):
    df = _frame(spark, [_row(RatecodeID=1.5, store_and_fwd_flag="Y"), _row(RatecodeID=2.0)])
    got = apply_model(df, YELLOW_MODEL).select("ratecode_id", "store_and_fwd_flag").collect()
    assert [tuple(r) for r in got] == [(None, None), (2, 1.0)]
