"""Binary and multiclass prediction targets, both derived from a sorted array of fault codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEALTHY_LABEL = "0"


def empty_fault_codes() -> Column:
    """Return an empty array of fault codes."""
    return F.array().cast("array<bigint>")


def fault_flag(codes: Column | str) -> Column:
    """Return 1 if ``codes`` is non-empty, else 0. Code 0 counts as a fault, though its label equals the healthy one."""
    return (F.size(codes) > 0).cast("int")


def fault_combination(codes: Column | str) -> Column:
    """Return the multiclass label: the codes joined by ``+`` (e.g. ``2+10``), or ``0`` if there are none."""
    codes = F.col(codes) if isinstance(codes, str) else codes
    return F.when(
        F.size(codes) > 0, F.array_join(codes.cast("array<string>"), "+")
    ).otherwise(HEALTHY_LABEL)


def target_columns(codes: Column | str) -> dict[str, Column]:
    """Return the binary and multiclass target expressions, keyed by column name."""
    return {
        "target_binary": fault_flag(codes),
        "target_multiclass": fault_combination(codes),
    }
