"""Column expressions shared by the operators (all JVM built-ins)."""

from candela.functions.columns import (
    as_timestamp,
    canonical_symbol,
    cent_round,
    is_finite,
    parse_provider_time,
    parse_symbol_list,
    to_price,
    utc_date,
)

__all__ = [
    "as_timestamp",
    "canonical_symbol",
    "cent_round",
    "is_finite",
    "parse_provider_time",
    "parse_symbol_list",
    "to_price",
    "utc_date",
]
