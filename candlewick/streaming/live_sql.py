"""The live-feed queries written as DuckDB SQL over the landed tables.

These state the same results as the Spark operators in :mod:`live` with
DuckDB's JSON functions, and serve as their test oracle. Views
``kline_messages`` and ``watchlist`` hold the landed tables.
"""

# Decimal text accepted as a number, as in the Spark parser.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_FRAMES = """
frames AS (
    SELECT seq, any_value(received_at) AS received_at, any_value(value) AS value
    FROM kline_messages GROUP BY seq
),
parsed AS (
    SELECT seq, received_at, value,
           CASE WHEN json_valid(value) THEN value::JSON END AS v
    FROM frames
)"""


def _num(path: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(v, '{path}'), '{_NUMBER}') "
        f"THEN CAST(json_extract_string(v, '{path}') AS DOUBLE) END"
    )


CLOSED_CANDLES_SQL = f"""
WITH {_FRAMES},
candles AS (
    SELECT seq,
           CASE WHEN json_type(v, '$.s') = 'VARCHAR' THEN json_extract_string(v, '$.s') END AS symbol,
           CASE WHEN json_type(v, '$.k.t') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(v, '$.k.t') AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp(CAST(json_extract(v, '$.k.t') AS BIGINT) * 1000) END AS open_time,
           {_num('$.k.c')} AS close, {_num('$.k.h')} AS high, {_num('$.k.l')} AS low,
           {_num('$.k.o')} AS open, {_num('$.k.v')} AS vol, {_num('$.k.V')} AS tbb,
           json_type(v) = 'OBJECT' AND json_type(v, '$.k') = 'OBJECT'
             AND json_type(v, '$.k.x') = 'BOOLEAN' AND CAST(json_extract(v, '$.k.x') AS BOOLEAN) AS closed
    FROM parsed
)
SELECT seq, symbol, open_time, close, high, low, open, vol, tbb
FROM candles
WHERE closed AND symbol IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND open IS NOT NULL AND vol IS NOT NULL AND tbb IS NOT NULL
"""

LATEST_CANDLE_SQL = f"""
WITH closed AS ({CLOSED_CANDLES_SQL})
SELECT symbol, arg_max(seq, seq) AS seq, arg_max(open_time, seq) AS open_time,
       arg_max(close, seq) AS close, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
       arg_max(open, seq) AS open, arg_max(vol, seq) AS vol, arg_max(tbb, seq) AS tbb
FROM closed GROUP BY symbol
"""

WATCHLIST_SNAPSHOT_SQL = f"""
WITH latest AS ({LATEST_CANDLE_SQL}),
watched AS (SELECT DISTINCT upper(symbol) AS symbol FROM watchlist)
SELECT coalesce(w.symbol, l.symbol) AS symbol, l.close, l.high, l.low, l.open, l.vol, l.tbb
FROM watched w FULL OUTER JOIN latest l ON w.symbol = l.symbol
"""

LIVE_CANDLE_SNAPSHOT_SQL = f"""
WITH closed AS ({CLOSED_CANDLES_SQL}),
watched AS (SELECT DISTINCT upper(symbol) AS symbol FROM watchlist),
counting AS (SELECT * FROM closed WHERE upper(symbol) IN (SELECT symbol FROM watched)),
latest AS (
    SELECT symbol, arg_max(close, seq) AS close, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
           arg_max(open, seq) AS open, arg_max(vol, seq) AS vol, arg_max(tbb, seq) AS tbb
    FROM counting GROUP BY symbol
)
SELECT coalesce(w.symbol, l.symbol) AS symbol, l.close, l.high, l.low, l.open, l.vol, l.tbb
FROM watched w FULL OUTER JOIN latest l ON w.symbol = l.symbol
"""

STREAM_SUBSCRIBE_SQL = f"""
WITH {_FRAMES}
SELECT seq, received_at, value FROM parsed
WHERE json_type(v, '$.s') = 'VARCHAR'
  AND lower(json_extract_string(v, '$.s')) IN (SELECT lower(symbol) FROM watchlist)
"""


def _long(path: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(v, '{path}') AS BIGINT) END"
    )


def _text(path: str) -> str:
    return f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' THEN json_extract_string(v, '{path}') END"


PARSE_KLINE_JSON_SQL = f"""
WITH {_FRAMES}
SELECT seq, {_text('$.s')} AS symbol, {_long('$.E')} AS event_time,
       {_long('$.k.t')} AS open_time, {_long('$.k.T')} AS close_time, {_text('$.k.i')} AS interval,
       CASE WHEN json_type(v, '$.k.x') = 'BOOLEAN' THEN CAST(json_extract(v, '$.k.x') AS BOOLEAN) END AS is_closed,
       {_num('$.k.o')} AS open, {_num('$.k.c')} AS close, {_num('$.k.h')} AS high, {_num('$.k.l')} AS low,
       {_num('$.k.v')} AS volume, {_num('$.k.V')} AS taker_buy_volume, {_num('$.k.q')} AS quote_volume,
       {_long('$.k.n')} AS trades
FROM parsed
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.k') = 'OBJECT'
"""
