"""From source layers to canonical names and types, and the rounding of published numbers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import finite_or_null, round_half_even
from landbase.functions.text import normalize_key

_KEY_COLUMNS = ("parcel_id", "parent_id")
_NAME_COLUMNS = ("holding_name", "parcel_label", "parish", "municipality")
_CODE_COLUMNS = ("subparcel_id", "land_cover", "farm_code", "tax_ref")
_MEASURE_COLUMNS = ("area_ha", "sub_area_ha", "uaa_ha", "lon", "lat")
_COLUMN_TYPES = {
    **dict.fromkeys(("objectid", "holding_id"), "bigint"),
    **dict.fromkeys(_KEY_COLUMNS + _NAME_COLUMNS + _CODE_COLUMNS, "string"),
    **dict.fromkeys(_MEASURE_COLUMNS, "double"),
}


class MissingFieldsError(ValueError):
    """Required fields are absent; ``missing`` lists them by layer."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        listed = "; ".join(
            f"{layer} lacks {', '.join(names)}" for layer, names in missing.items()
        )
        super().__init__(f"Required fields are missing: {listed}")


class InvalidValuesError(ValueError):
    """Values are not of their field's type; ``counts`` says how many, by field."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        listed = ", ".join(f"{count} of {field}" for field, count in counts.items())
        super().__init__(
            f"Values cannot be read as what their fields should hold: {listed}"
        )


def find_missing_columns(table: DataFrame, required: Iterable[str]) -> list[str]:
    """The required fields that the table lacks, comparing case-sensitively. Runs no job."""
    present = set(table.columns)
    return [name for name in dict.fromkeys(required) if name not in present]


def require_fields(layers: Iterable[tuple[str, DataFrame, Iterable[str]]]) -> None:
    """Raise one error that names every missing field of every (name, table, required) layer."""
    checked = (
        (name, find_missing_columns(table, required))
        for name, table, required in layers
    )
    missing = {name: absent for name, absent in checked if absent}
    if missing:
        raise MissingFieldsError(missing)


def conform_columns(
    table: DataFrame,
    mapping: Mapping[str, str],
    clean_keys: bool = True,
    types: Mapping[str, str] | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Keep the mapped fields under their canonical names, given as canonical name to source field.

    Parcel keys lose their outer white space. ``types`` overrides the type of a canonical column, such as
    'string' for a ``holding_id`` that is no number. Blank or not finite numbers become null, and 123.0
    is the integer 123. Any other value that is not of its type raises ``UnreadableValuesError``; to find
    those, a table whose fields are not yet typed is read once here. With ``decimal_comma``, the text 1,5 is
    the number 1.5; digits are never grouped.
    """
    require_fields([("the table", table, mapping.values())])
    # Picked by position, since source names may hold dots or differ from each other only in case.
    places = [f"_{i}" for i in range(len(table.columns))]
    place_of = dict(zip(table.columns, places, strict=True))
    stored_types = dict(table.dtypes)
    casts, failures = {}, {}
    for name, field in mapping.items():
        value = place_of[field]
        stored = stored_types[field]
        wanted = (_COLUMN_TYPES | dict(types or {})).get(name, stored)
        has_comma = (
            decimal_comma and stored == "string" and wanted in ("double", "bigint")
        )
        casts[name] = _try_cast(
            f"replace({value}, ',', '.')" if has_comma else value, stored, wanted
        )
        if wanted not in (stored, "string") and not stored.endswith("int"):
            failures[field] = (
                f"count_if(btrim(string({value})) != '' AND {casts[name]} IS NULL)"
            )

    numbered = table.toDF(*places)
    if failures:
        counts = dict(
            zip(failures, numbered.selectExpr(*failures.values()).first(), strict=True)
        )
        if any(counts.values()):
            raise InvalidValuesError(
                {field: count for field, count in counts.items() if count}
            )
    keys = {
        name: normalize_key(name)
        for name in mapping
        if clean_keys and name in _KEY_COLUMNS
    }
    measures = {
        name: finite_or_null(name) for name in mapping if name in _MEASURE_COLUMNS
    }
    return numbered.select(*named(**casts)).withColumns(
        to_column_map(**keys, **measures)
    )


def _try_cast(value: str, stored: str, wanted: str) -> str:
    if stored == wanted:
        return value
    if wanted == "bigint" and not stored.endswith("int"):
        exact = f"try_cast({value} AS decimal(38,18))"
        return f"if({exact} % 1 = 0, try_cast({exact} AS bigint), NULL)"
    return f"try_cast({value} AS {wanted})"


def round_measures(table: DataFrame, digits: Mapping[str, int]) -> DataFrame:
    """Round each named column, half to even, to its number of decimals."""
    return table.withColumns(
        {name: expr(round_half_even(name, n)) for name, n in digits.items()}
    )
