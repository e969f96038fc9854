"""Column-level cleaning rules."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """Cleaning rule for a numeric column.

    Strings are parsed as numbers first. Values are clipped to ``low..high``, then missing values
    are imputed with ``default`` or the median. If ``whole`` is set, the result is truncated to
    an integer.
    """

    name: str
    low: float | None = None
    high: float | None = None
    whole: bool = False
    default: float | None = None


@dataclass(frozen=True)
class Label:
    """Cleaning rule for a categorical column.

    Missing or disallowed values are replaced with ``default`` or the mode. If ``allowed`` is
    unset, every value is allowed. ``respell`` trims and title-cases values first, and
    ``synonyms`` then maps exact matches to their replacements. If ``missing_as`` is set, missing
    values count as that value when computing the mode.
    """

    name: str
    allowed: tuple[str, ...] | None = None
    respell: bool = False
    synonyms: Mapping[str, str] | None = None
    missing_as: str | None = None
    default: str | None = None


Rule = Measure | Label
