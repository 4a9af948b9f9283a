"""Plain-Python versions of the rules, row by row, to check the Spark jobs.

Nothing here is fast or distributed: it reads small tables into pandas and
loops, which is the point. It follows the written rules directly, with
different code from the library.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
BASE = "/landing/spot/monthly/klines"
EPOCH = datetime(1970, 1, 1)


def manifest(requests: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (s, i) in sorted(set(zip(requests["symbol"], requests["interval"]))):
        for y in (2023, 2024):
            for m in range(1, 13):
                rows.append((s, i, y, m, f"{BASE}/{s}/{i}/{s}-{i}-{y}-{m:02d}.zip"))
    return pd.DataFrame(rows, columns=["symbol", "interval", "year", "month", "path"])


def member_lines(content: bytes):
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = z.namelist()
        if not names:
            return None
        data = z.read(names[0])
    except Exception:
        return None
    out = []
    cur = b""
    for ch in data.split(b"\n"):
        out.append(ch)
    if data.endswith(b"\n"):
        out = out[:-1]
    if data == b"":
        out = []
    return [(l[:-1] if l.endswith(b"\r") else l).decode("utf-8", "replace") for l in out]


def parse_line(line: str) -> dict:
    f = line.split(",")
    g = lambda i: f[i] if i < len(f) else None
    rec = {}
    rec["open_time"] = int(g(0)) if g(0) is not None and INT_RE.match(g(0)) else None
    rec["number_of_trades"] = int(g(8)) if g(8) is not None and INT_RE.match(g(8)) else None
    bad = len(f) != 12 or rec["open_time"] is None or rec["number_of_trades"] is None
    for name, i in (("open", 1), ("high", 2), ("low", 3), ("close", 4), ("volume", 5), ("taker_buy_base", 9)):
        v = g(i)
        if v is not None and DEC_RE.match(v):
            rec[name] = float(v)
        else:
            rec[name] = None
            if v is not None and v != "":
                bad = True
    for name, i in (("close_time", 6), ("quote_asset_volume", 7), ("taker_buy_quote", 10), ("ignore", 11)):
        v = g(i)
        rec[name] = v if v not in (None, "") else None
    rec["bad"] = bad
    return rec


def ingest(requests: pd.DataFrame, archives: pd.DataFrame):
    """(status, union, bars) following the ingest rules."""
    man = manifest(requests)
    by_path = {p: (c, t) for p, c, t in zip(archives["path"], archives["content"], archives["modification_time"])}
    status_rows, union_rows = [], []
    for r in man.itertuples():
        if r.path not in by_path:
            status_rows.append((r.symbol, r.interval, r.year, r.month, r.path, "missing", None, None))
            continue
        content, mtime = by_path[r.path]
        lines = member_lines(bytes(content))
        if lines is None:
            status_rows.append((r.symbol, r.interval, r.year, r.month, r.path, "unreadable", None, mtime))
            continue
        recs = [parse_line(l) for l in lines]
        ok = len(recs) > 0 and all((not x["bad"]) and x["open_time"] < 10**13 for x in recs)
        status_rows.append((r.symbol, r.interval, r.year, r.month, r.path, "loaded" if ok else "rejected", len(recs), mtime))
        if ok:
            for no, x in enumerate(recs, start=1):
                f32 = lambda v: None if v is None else float(np.float32(v))
                union_rows.append(
                    (r.symbol, r.year, r.month, no, EPOCH + timedelta(milliseconds=x["open_time"]),
                     f32(x["open"]), f32(x["high"]), f32(x["low"]), f32(x["close"]), f32(x["volume"]),
                     x["number_of_trades"], f32(x["taker_buy_base"]))
                )
    status = pd.DataFrame(status_rows, columns=["symbol", "interval", "year", "month", "path", "status", "n_lines", "modification_time"])
    union = pd.DataFrame(union_rows, columns=["symbol", "year", "month", "line_no", "timestamp", "open", "high", "low", "close", "volume", "number_of_trades", "taker_buy_base"])
    bars = union.sort_values(["symbol", "timestamp", "year", "month", "line_no"]).drop_duplicates(["symbol", "timestamp"], keep="first")
    bars = bars.drop(columns=["year", "month", "line_no"]).reset_index(drop=True)
    return status, union, bars


def _mean_full(vals, i, k):
    if i + 1 < k:
        return None
    w = vals[i + 1 - k : i + 1]
    if any(v is None for v in w):
        return None
    return sum(w) / k


def indicators(bars: pd.DataFrame, span: float = 200) -> pd.DataFrame:
    """All bars with every indicator, computed by loops per symbol."""
    q = 1 - 2 / (span + 1)
    out = []
    for sym, g in bars.sort_values(["symbol", "timestamp"]).groupby("symbol", sort=True):
        g = g.reset_index(drop=True)
        n = len(g)
        nz = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        close = [nz(v) for v in g["close"]]
        high = [nz(v) for v in g["high"]]
        low = [nz(v) for v in g["low"]]
        vol = [nz(v) for v in g["volume"]]
        tbb = [nz(v) for v in g["taker_buy_base"]]
        vd = [None if (v is None or t is None) else t - (v - t) for v, t in zip(vol, tbb)]
        cvd, run, seen = [], 0.0, False
        for v in vd:
            if v is not None:
                run += v
                seen = True
            cvd.append(run if seen else None)
        ema = []
        for t in range(n):
            num = den = 0.0
            for j in range(t, -1, -1):
                w = q ** (t - j)
                if w == 0.0:
                    break
                if close[j] is not None:
                    num += w * close[j]
                    den += w
            ema.append(num / den if den > 0 else None)
        dist = [None if (c is None or e is None or e == 0) else (c - e) / e * 100 for c, e in zip(close, ema)]
        diff = [None] + [None if (close[i] is None or close[i - 1] is None) else close[i] - close[i - 1] for i in range(1, n)]
        gain = [d if (d is not None and d > 0) else 0.0 for d in diff]
        loss = [-d if (d is not None and d < 0) else 0.0 for d in diff]
        ag = [_mean_full(gain, i, 14) for i in range(n)]
        al = [_mean_full(loss, i, 14) for i in range(n)]
        rsi = [None if (a is None or b is None) else 100 - 100 / (1 + a / (b + 1e-10)) for a, b in zip(ag, al)]
        tr = []
        for i in range(n):
            pc = close[i - 1] if i > 0 else None
            cands = [
                None if (high[i] is None or low[i] is None) else high[i] - low[i],
                None if (high[i] is None or pc is None) else abs(high[i] - pc),
                None if (low[i] is None or pc is None) else abs(low[i] - pc),
            ]
            cands = [c for c in cands if c is not None]
            tr.append(max(cands) if cands else None)
        atr = [_mean_full(tr, i, 14) for i in range(n)]
        h = g.copy()
        for name, vals in (("volume_delta", vd), ("feature_cvd", cvd), ("ema_200", ema), ("feature_dist_ema_200", dist),
                           ("diff", diff), ("gain", gain), ("loss", loss), ("avg_gain", ag), ("avg_loss", al),
                           ("feature_rsi", rsi), ("true_range", tr), ("atr", atr)):
            h[name] = pd.array(vals, dtype="Float64")
        out.append(h)
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


FEATURE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "number_of_trades", "taker_buy_base",
                   "volume_delta", "feature_cvd", "ema_200", "feature_dist_ema_200", "diff", "gain", "loss",
                   "avg_gain", "avg_loss", "feature_rsi", "atr"]


def features(bars: pd.DataFrame) -> pd.DataFrame:
    ind = indicators(bars)
    if ind.empty:
        return ind
    ind = ind[FEATURE_COLUMNS]
    return ind[ind.notna().all(axis=1)].reset_index(drop=True)


def labels(feats: pd.DataFrame, pt=2.0, sl=1.0) -> pd.DataFrame:
    """Feature rows plus vol_mean, horizon, censored, touch_offset, target."""
    out = []
    for sym, g in feats.sort_values(["symbol", "timestamp"]).groupby("symbol", sort=True):
        g = g.reset_index(drop=True)
        n = len(g)
        close = [float(v) for v in g["close"]]
        atr = [float(v) for v in g["atr"]]
        vol = [float(v) for v in g["volume"]]
        vm, hz, cen, off, tgt = [], [], [], [], []
        for i in range(n):
            m = sum(vol[i - 19 : i + 1]) / 20 if i >= 19 else None
            h = 8 if (m is not None and vol[i] > m) else 16
            c = i + h >= n
            tp = close[i] + atr[i] * pt
            st = close[i] - atr[i] * sl
            k_hit, t = None, 0
            if not c:
                for k in range(1, h + 1):
                    fc = close[i + k]
                    if fc >= tp:
                        k_hit, t = k, 1
                        break
                    if fc <= st:
                        k_hit, t = k, -1
                        break
            vm.append(m); hz.append(h); cen.append(c); off.append(k_hit); tgt.append(t)
        h2 = g.copy()
        h2["vol_mean"] = pd.array(vm, dtype="Float64")
        h2["horizon"] = hz
        h2["censored"] = cen
        h2["touch_offset"] = pd.array(off, dtype="Int64")
        h2["target"] = tgt
        out.append(h2)
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


def folds(labelled: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sym, g in labelled.sort_values(["symbol", "timestamp"]).groupby("symbol", sort=True):
        ts = list(g["timestamp"])
        n = len(ts)
        b = n // 8
        if b == 0:
            continue
        for f in range(4):
            for p in range(f * b, (f + 4) * b):
                rows.append((sym, ts[p], f, "train"))
            for p in range((f + 4) * b, (f + 5) * b):
                rows.append((sym, ts[p], f, "test"))
    return pd.DataFrame(rows, columns=["symbol", "timestamp", "fold", "role"])
