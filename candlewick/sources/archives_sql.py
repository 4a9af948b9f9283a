"""The archive manifest written as DuckDB SQL over the ``history_symbols`` view.

It states the same rows as :func:`candlewick.sources.archives.archive_manifest`
and serves as its test oracle.
"""

ARCHIVE_MANIFEST_SQL = """
SELECT r.symbol, r.interval, y.year::INTEGER AS year, m.month::INTEGER AS month,
       '/landing/spot/monthly/klines/' || r.symbol || '/' || r.interval || '/' || r.symbol || '-'
         || r.interval || '-' || y.year::VARCHAR || '-' || lpad(m.month::VARCHAR, 2, '0') || '.zip' AS path
FROM (SELECT DISTINCT symbol, interval FROM history_symbols) r,
     (SELECT unnest([2023, 2024]) AS year) y,
     (SELECT unnest(range(1, 13)) AS month) m
"""

# The same rows as :func:`candlewick.operators.coverage.archive_freshness`, over
# the views ``history_symbols`` and ``archive_landings``.
ARCHIVE_FRESHNESS_SQL = f"""
SELECT m.symbol, m.interval, m.year, m.month, m.path, min(l.landed_at) AS first_landed_at,
       max(l.landed_at) AS last_landed_at, count(DISTINCT l.landing_id) AS n_landings
FROM ({ARCHIVE_MANIFEST_SQL}) m JOIN archive_landings l USING (path)
GROUP BY ALL
HAVING min(l.landed_at) < max(l.landed_at)
   AND max(l.landed_at)::TIMESTAMP >= make_date(m.year, m.month, 1) + INTERVAL 1 MONTH
"""
