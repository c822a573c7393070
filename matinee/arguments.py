"""Argument validation that fails fast, before any Spark job starts."""

from __future__ import annotations

from collections.abc import Collection


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown {name} {value!r}; choose one of {', '.join(choices)}"
        )


def require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_fraction(**values: float) -> None:
    for name, value in values.items():
        if not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, not {value}")
