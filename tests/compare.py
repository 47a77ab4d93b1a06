"""Multiset comparison of a Spark result with a pandas frame."""

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
        return a.date() == b
    if isinstance(b, datetime.datetime) and isinstance(a, datetime.date) and not isinstance(a, datetime.datetime):
        return b.date() == a
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf, cols):
    return [tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected_pdf, rel=1e-9, abs_=1e-6):
    cols, got = rows_of_spark(spark_df)
    missing = [c for c in cols if c not in expected_pdf.columns]
    assert not missing, f"expected result lacks columns {missing}"
    exp = rows_of_pandas(expected_pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_s, exp_s):
        ok = all(_close(a, b, rel, abs_) for a, b in zip(g, e))
        assert ok, f"row differs:\n got      {g}\n expected {e}"
