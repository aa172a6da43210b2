"""Plain pandas versions of the features, used as the brute-force reference."""

import re
from datetime import datetime

import numpy as np
import pandas as pd

US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def parse(text):
    if text is None or (isinstance(text, float) and np.isnan(text)):
        return pd.NaT
    m = US.fullmatch(text)
    try:
        if m:
            mo, d, y, h, mi = map(int, m.groups())
            return pd.Timestamp(datetime(y, mo, d, h, mi))
        m = ISO.fullmatch(text)
        if m:
            y, mo, d, h, mi, s = map(int, m.groups())
            return pd.Timestamp(datetime(y, mo, d, h, mi, s))
    except ValueError:
        return pd.NaT
    return pd.NaT


def features(pdf, lags=(7, 30, 90), mean_w=7, std_w=30, growth=(7, 30)):
    df = pdf.copy()
    df["order_ts"] = df["ORDERDATE"].map(parse)
    df = df.sort_values(["order_ts", "row_id"], na_position="last", kind="mergesort")
    has_key = df["CUSTOMERNAME"].notna()
    g = df[has_key].groupby("CUSTOMERNAME", sort=False)["SALES"]
    out = pd.DataFrame(index=df.index)
    for n in lags:
        out[f"sales_lag_{n}"] = g.shift(n)
    out[f"rolling_{mean_w}day_mean"] = g.transform(lambda x: x.rolling(mean_w, min_periods=1).mean())
    out[f"rolling_{std_w}day_std"] = g.transform(lambda x: x.rolling(std_w, min_periods=1).std())
    filled = g.ffill()
    fg = filled.groupby(df.loc[has_key, "CUSTOMERNAME"], sort=False)
    for n in growth:
        r = filled / fg.shift(n) - 1
        out[f"sales_{n}day_growth"] = r.replace([np.inf, -np.inf], np.nan)
    stats = df[has_key].groupby("CUSTOMERNAME")["SALES"].agg(["mean", "median", "max", "min", "std"])
    stats.columns = [f"cust_SALES_{c}" for c in stats.columns]
    for n in lags:
        out[f"sales_lag_{n}"] = out[f"sales_lag_{n}"].fillna(0.0)
    res = df[["row_id", "CUSTOMERNAME"]].join(out)
    res = res.merge(stats, left_on="CUSTOMERNAME", right_index=True, how="left")
    return res.drop(columns=["CUSTOMERNAME"]).set_index("row_id").sort_index()
