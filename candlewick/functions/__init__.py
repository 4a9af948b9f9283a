"""Scalar column expressions shared by the operators."""

from candlewick.functions.columns import (
    barrier_levels,
    dynamic_horizon,
    ema_distance,
    epoch_ms_to_timestamp,
    gain_loss,
    parse_decimal,
    parse_integer,
    rsi,
    true_range,
    volume_delta,
)

__all__ = [
    "barrier_levels",
    "dynamic_horizon",
    "ema_distance",
    "epoch_ms_to_timestamp",
    "gain_loss",
    "parse_decimal",
    "parse_integer",
    "rsi",
    "true_range",
    "volume_delta",
]
