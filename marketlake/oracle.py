"""Reference SQL (DuckDB dialect) stating what many queries return.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads views named like the landed tables (``market_snapshots``,
``candles`` ...).  The tests run the same query with Spark and compare.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("marketlake.operators", "marketlake.sources", "marketlake.plans")


# Jobs whose result is, by definition, that of another statement: a stream
# ends in the tables one batch load of everything gives.
SAME_AS = {
    "stream_market_ingest": "load_market_batch",
    "stream_candle_ingest": "load_candle_batch",
    "stream_sentiment_ingest": "load_sentiment_batch",
    "stream_request_audit": "request_audit",
}


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    for name, same in SAME_AS.items():
        out[name] = out[same]
    return out
