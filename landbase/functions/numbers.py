"""Exact area arithmetic and rounding of published figures. Functions take and return Spark SQL strings.

Holding seats are chosen by comparing sums of areas, and floating-point sums depend on the order of their terms,
and so on partitioning. Areas are therefore doubles, but sums have two parts: an ``exact`` decimal with eight
places, and an ``overflow`` double for terms too large for the decimal. No area is dropped however large it is,
and an extreme outlier cannot absorb the other terms: if it is cancelled or retracted, their sum is preserved.
"""

from __future__ import annotations

AREA_PARTS_TYPE = "struct<exact:decimal(38,8),overflow:double>"

# Terms of this type leave ten digits of headroom for their sum.
_EXACT_TERM = "decimal(28,8)"
_EXACT_BELOW_HA = 1e20

SQUARE_METRES_PER_HECTARE = 10_000


def is_finite(value: str) -> str:
    """Return false for both infinities and for NaN, which Spark orders above every number."""
    return f"(abs({value}) < double('infinity'))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round_hectares(value: str) -> str:
    """Round an input area to eight decimal places, or return null if it is not finite."""
    return round_to_eight_places(finite_or_null(value))


def round_to_eight_places(value: str) -> str:
    """Round to eight decimal places to remove floating-point error from a sum, difference or multiple of a few areas."""
    return f"round(double({value}), 8)"


def exact_sum(area: str, where: str | None = None) -> str:
    """Aggregate: sum the exact and overflow parts separately and return the total as a double, or 0 if empty."""
    exact, overflow = (sum_counts(part, where) for part in _split_area(area))
    return f"(double({exact}) + {overflow})"


def to_area_parts(area: str) -> str:
    """Convert an area to ``AREA_PARTS_TYPE``, the type for subtotals that are later added to or subtracted from."""
    return "struct({} AS exact, {} AS overflow)".format(*_split_area(area))


def sum_area_parts(parts: str, where: str | None = None) -> str:
    """Aggregate: sum ``AREA_PARTS_TYPE`` structs field by field, keeping the two parts separate."""
    sums = (
        f"{sum_counts(f'{parts}.{part}', where)} AS {part}"
        for part in ("exact", "overflow")
    )
    return f"struct({', '.join(sums)})"


def area_parts_to_double(parts: str) -> str:
    """Convert an ``AREA_PARTS_TYPE`` struct to a double."""
    return f"(double({parts}.exact) + {parts}.overflow)"


def sum_counts(count: str, where: str | None = None) -> str:
    """Aggregate: sum over all rows, or only those matching ``where``; 0 if there is nothing to sum."""
    return (
        f"coalesce(sum({count}) FILTER (WHERE {where}), 0)"
        if where
        else f"coalesce(sum({count}), 0)"
    )


def multiply_area(area: str, count: str) -> str:
    """Multiply an area by an integer and round to eight decimal places."""
    return round_to_eight_places(f"({area}) * ({count})")


def round_half_even(value: str, digits: int) -> str:
    """Scale the double, round half to even and scale back, as NumPy does. Never returns -0.0."""
    return f"(rint(double({value}) * 1e{digits}) / 1e{digits} + 0D)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return f"({ratio(part, total)} * 100)"


def non_uaa_area(area_ha: str, uaa_ha: str) -> str:
    """Return the declared area minus the UAA, to four decimal places; negative if the UAA is larger."""
    return round_half_even(f"double({area_ha}) - double({uaa_ha})", 4)


def uaa_share(area_ha: str, uaa_ha: str) -> str:
    """Return the UAA as a percentage of the declared area, to two decimal places; may exceed 100."""
    return round_half_even(percent(uaa_ha, area_ha), 2)


def snap_to_zero(value: str) -> str:
    """Replace a difference with 0 if it is small enough to be floating-point error."""
    return f"if(abs({value}) < 1e-9, 0D, {value})"


def _split_area(area: str) -> tuple[str, str]:
    return (
        f"try_cast({area} AS {_EXACT_TERM})",
        f"if(abs({area}) < {_EXACT_BELOW_HA}, 0D, double({area}))",
    )
