"""Validation rules and the reports built from them.

A rule is a name and a predicate that holds when a row *breaks* it.  The
evaluator turns a rule list into two columns, ``failed_rules`` (the broken
rules in rule order) and ``is_valid``; every predicate is wrapped in
``coalesce(..., false)`` so a NULL operand never drops a row from both the
valid and the rejected side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

Rule = tuple[str, Callable[[], Column]]

# Spike warnings fire above threshold * 100 percent (0.5 means 50%).
DEFAULT_SPIKE_THRESHOLD = 0.5


def _null(col: str) -> Rule:
    return (f"{col}_null", lambda: F.col(col).isNull())


def _negative(col: str) -> Rule:
    return (f"{col}_negative", lambda: F.col(col) < 0)


MARKET_RULES: list[Rule] = [
    *[_null(c) for c in ("coin_id", "symbol", "price", "market_cap", "volume")],
    *[_negative(c) for c in ("price", "market_cap", "volume")],
]
CANDLE_RULES: list[Rule] = [
    *[_null(c) for c in ("open", "high", "low", "close", "volume")],
    *[_negative(c) for c in ("open", "high", "low", "close", "volume")],
    ("high_below_low", lambda: F.col("high") < F.col("low")),
    (
        "close_out_of_range",
        lambda: (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
    ),
]
SENTIMENT_RULES: list[Rule] = [
    ("index_null", lambda: F.col("index_value").isNull()),
    (
        "index_out_of_range",
        lambda: (F.col("index_value") < 0) | (F.col("index_value") > 100),
    ),
]
RULES = {"market": MARKET_RULES, "candles": CANDLE_RULES, "sentiment": SENTIMENT_RULES}

# Columns each validator needs before it can run, in reporting order.
REQUIRED_COLUMNS = {
    "market": ["coin_id", "symbol", "price", "market_cap", "volume", "snapshot_time", "source"],
    "candles": ["symbol", "open", "high", "low", "close", "volume", "timestamp", "source"],
    "sentiment": ["index_value", "classification", "timestamp", "source"],
}


def broken(predicate: Column) -> Column:
    """A rule holds only when its predicate is true; NULL means it does not."""
    return F.coalesce(predicate, F.lit(False))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All input columns plus ``failed_rules`` and ``is_valid``."""
    failed = F.array_compact(F.array(*[F.when(broken(p()), F.lit(name)) for name, p in rules]))
    return df.withColumn("failed_rules", failed).withColumn(
        "is_valid", F.size("failed_rules") == 0
    )


def validate_market(df: DataFrame) -> DataFrame:
    """Market rows with the rules they break; zero prices pass."""
    return evaluate(df, MARKET_RULES)


def validate_candles(df: DataFrame) -> DataFrame:
    """Candles with the rules they break; ``open`` is not range-checked."""
    return evaluate(df, CANDLE_RULES)


def validate_sentiment(df: DataFrame) -> DataFrame:
    """Sentiment readings with the rules they break (0..100 inclusive)."""
    return evaluate(df, SENTIMENT_RULES)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("is_valid")).drop("failed_rules", "is_valid")


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("is_valid"))


def spike(threshold: float = DEFAULT_SPIKE_THRESHOLD) -> Column:
    """True when |24h change| is strictly above ``threshold * 100`` percent."""
    return broken(F.abs(F.col("price_change_24h")) > F.lit(threshold * 100))


def flag_price_spikes(df: DataFrame, threshold: float = DEFAULT_SPIKE_THRESHOLD) -> DataFrame:
    """Warning rows: market rows whose 24h change is a spike; nothing rejected."""
    return df.where(spike(threshold)).select(
        "coin_id", "symbol", "snapshot_time", "source", "price_change_24h"
    )


MISSING_SCHEMA = StructType(
    [
        StructField("batch", StringType(), False),
        StructField("is_valid", BooleanType(), False),
        StructField("missing", ArrayType(StringType(), False), False),
    ]
)


def missing_columns(df: DataFrame, batch: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[batch] if c not in present]


def require_columns(spark: SparkSession, batches: Mapping[str, DataFrame]) -> DataFrame:
    """One row per batch: whether it carries the columns its validator needs.

    This inspects schemas only; no data is read.
    """
    rows = []
    for batch, df in batches.items():
        missing = missing_columns(df, batch)
        rows.append((batch, not missing and len(df.columns) > 0, missing))
    return spark.createDataFrame(rows, MISSING_SCHEMA)


def _stack(pairs: Sequence[tuple[str, Column]], name: str, value: str) -> Column:
    """``stack`` expression turning named one-row aggregates into rows."""
    parts = ", ".join(f"'{label}', `{label}`" for label, _ in pairs)
    return F.expr(f"stack({len(pairs)}, {parts}) as ({name}, {value})")


def _rule_counts(validated: DataFrame, batch: str, rules: Sequence[Rule], extra=()) -> DataFrame:
    pairs = [
        (name, F.count_if(F.array_contains("failed_rules", name))) for name, _ in rules
    ] + list(extra)
    pairs.append(("rejected", F.count_if(~F.col("is_valid"))))
    counts = validated.agg(*[c.alias(n) for n, c in pairs])
    stacked = counts.select(_stack(pairs, "rule", "rows"))
    warnings = {n for n, _ in extra}
    return stacked.where((F.col("rows") > 0) | (F.col("rule") == "rejected")).select(
        F.lit(batch).alias("batch"),
        "rule",
        F.when(F.col("rule").isin(*warnings) if warnings else F.lit(False), "warning")
        .otherwise("error")
        .alias("severity"),
        F.col("rows").cast("long").alias("rows"),
    )


def validation_report(
    market: DataFrame,
    candles: DataFrame,
    sentiment: DataFrame,
    threshold: float = DEFAULT_SPIKE_THRESHOLD,
) -> DataFrame:
    """Violations per batch and rule, spike warnings, and rejected-row totals.

    One aggregate pass per batch; a row breaking several rules counts under
    each of them.
    """
    return (
        _rule_counts(
            validate_market(market),
            "market",
            MARKET_RULES,
            extra=[("price_spike", F.count_if(spike(threshold)))],
        )
        .unionByName(_rule_counts(validate_candles(candles), "candles", CANDLE_RULES))
        .unionByName(_rule_counts(validate_sentiment(sentiment), "sentiment", SENTIMENT_RULES))
    )


# Stored-layer constraints of each incoming table: not-null columns,
# non-negative columns, range and enum checks, and the natural key.
CONSTRAINTS = {
    "market_snapshots": {
        "not_null": ["coin_id", "symbol", "price", "snapshot_time", "source"],
        "non_negative": ["price", "market_cap", "volume"],
        "key": ["coin_id", "snapshot_time", "source"],
    },
    "candles": {
        "not_null": ["symbol", "open", "high", "low", "close", "volume", "timestamp", "source"],
        "non_negative": ["open", "high", "low", "close", "volume"],
        "key": ["symbol", "timestamp", "source"],
    },
    "sentiment_readings": {
        "not_null": ["index_value", "classification", "timestamp", "source"],
        "range": {"index_value": (0, 100)},
        "key": ["timestamp", "source"],
    },
    "run_logs": {"allowed": {"status": ["success", "failed", "skipped"]}},
    "request_logs": {"allowed": {"status": ["success", "failed"]}},
}


def _constraint_counts(table: str, df: DataFrame, spec: dict) -> DataFrame:
    pairs: list[tuple[str, Column]] = []
    for c in spec.get("not_null", []):
        pairs.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
    for c in spec.get("non_negative", []):
        pairs.append((f"non_negative:{c}", F.count_if(broken(F.col(c) < 0))))
    for c, (lo, hi) in spec.get("range", {}).items():
        pairs.append((f"range:{c}", F.count_if(broken(~F.col(c).between(lo, hi)))))
    for c, allowed in spec.get("allowed", {}).items():
        pairs.append((f"allowed:{c}", F.count_if(broken(~F.col(c).isin(*allowed)))))
    parts = []
    if pairs:
        counts = df.agg(*[c.alias(n) for n, c in pairs])
        parts.append(counts.select(_stack(pairs, "constraint", "violations")))
    if "key" in spec:
        # groupBy treats NULL keys as equal, so rows - groups counts surplus rows.
        groups = df.groupBy(*spec["key"]).agg(F.count(F.lit(1)).alias("n"))
        surplus = groups.agg(
            F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).alias("violations")
        )
        parts.append(surplus.select(F.lit("key_unique:key").alias("constraint"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table).alias("table"), "constraint", F.col("violations").cast("long")
    )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each incoming table that would violate a stored constraint."""
    out = None
    for name, spec in CONSTRAINTS.items():
        if name not in tables:
            continue
        part = _constraint_counts(name, tables[name], spec)
        out = part if out is None else out.unionByName(part)
    return out


# Constraints of the processed layer, checked on every batch before it is
# appended; the loaders guarantee them, so a violation means a broken input
# contract and aborts the write.
PROCESSED_CONSTRAINTS = {
    "market": {
        "not_null": ["coin_id", "symbol", "price", "snapshot_time", "source"],
        "non_negative": ["price", "market_cap", "volume"],
        "key": ["coin_id", "snapshot_time", "source"],
    },
    "candles": {
        "not_null": ["symbol", "open", "high", "low", "close", "volume", "timestamp", "source"],
        "non_negative": ["open", "high", "low", "close", "volume"],
        "key": ["symbol", "timestamp", "source"],
    },
    "sentiment": {
        "not_null": ["index_value", "classification", "timestamp", "source"],
        "range": {"index_value": (0, 100)},
        "key": ["timestamp", "source"],
    },
}


class ConstraintViolation(ValueError):
    """A batch would break a constraint of the table it is written to."""


def enforce_constraints(df: DataFrame, feed: str) -> None:
    """Raise ``ConstraintViolation`` naming every violated constraint.

    One aggregate over the batch (plus one grouped count for the key), run
    before the write, in place of the database's CHECK and UNIQUE clauses.
    """
    counts = _constraint_counts(feed, df, PROCESSED_CONSTRAINTS[feed])
    broken_rows = counts.where(F.col("violations") > 0).collect()
    if broken_rows:
        detail = ", ".join(f"{r['constraint']}={r['violations']}" for r in broken_rows)
        raise ConstraintViolation(f"{feed}: {detail}")
