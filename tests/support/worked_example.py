"""A synthetic 17-record registry with a hand-calculated baseline. Each holding exercises one rule."""

from __future__ import annotations

from landbase.config import RegistrySource
from tests.support.tables import make_rectangle

WGS84_SOURCE = RegistrySource(epsg=4326, class_table=None)

_PARCEL_FIELDS = (
    "itemid",
    "decnif_num",
    "decnome",
    "numero_txt",
    "area_ha",
    "freguesia_1",
    "concelho_1",
)
_PARCEL_RECORDS = [
    # Join keys match after trimming whitespace. P3 is the largest parcel but lies outside the dominant parish.
    (" P1 ", 101, "Alfa", "001", 4.0, "Apúlia", "M1"),
    ("P2", 101, "Alfa", "002", 3.0, "Apúlia", "M1"),
    ("P3", 101, "Alfa", "003", 5.0, "Estela", "M2"),
    # The parishes tie on UAA, so declared area breaks the tie. The null name is skipped.
    ("P4", 102, None, "004", 2.0, "Apúlia", "M1"),
    ("P5", 102, "Beta", "005", 3.0, "Estela", "M2"),
    # A holding with no sub-parcels still gets a seat.
    ("P6", 103, "Gama", "006", 1.5, "Fão", "M1"),
    # A holding with a null parish gets totals but no seat.
    ("P7", 104, "Delta", "007", 2.0, None, None),
    # The declared area is zero, so the UAA share is null.
    ("P8", 105, "Épsilon", "008", 0.0, "Fão", "M1"),
    # The parcels tie on both areas, and P10 sorts before P9. A UAA share of 3.125 rounds to 3.12.
    ("P9", 106, "Zeta", "009", 16.0, "Estela", "M2"),
    ("P10", 106, "Zeta", "010", 16.0, "Estela", "M2"),
    # P11 has no label or geometry, so both fall back to P12's values.
    ("P11", 107, "Eta", None, 3.0, "Fão", "M1"),
    ("P12", 107, "Eta", "012", 1.0, "Fão", "M1"),
    # A null holding ID produces no output row.
    ("P13", None, None, "013", 1.0, "Fão", "M1"),
    # A duplicate key doubles the parcel's UAA and drops holding 109 from the output.
    ("P14", 108, "Teta", "014", 2.0, "Apúlia", "M1"),
    ("P14", 109, "Iota", "015", 2.0, "Apúlia", "M1"),
    # The parishes tie on both areas, so the name breaks the tie. An eligible sub-parcel with a null area still counts.
    ("P15", 110, "Capa", "016", 1.0, "Fão", "M1"),
    ("P16", 110, "Capa", "017", 1.0, "Estela", "M2"),
]
_SUBPARCEL_FIELDS = ("itemid_txt", "subparcela", "ocsolo", "areaha")
_SUBPARCEL_RECORDS = [
    ("P1", "1", "Vinha", 2.0),
    ("P1", "2", "Floresta", 2.0),
    ("P2\t", "1", "Olival", 1.5),
    ("P2", "2", "Culturas Temporárias", 1.0),
    ("P3", "1", "Vinha", 3.5),
    ("P3", "2", "Viveiros", 1.5),
    ("P4", "1", "Vinha", 1.0),
    ("P5", "1", "Olival", 1.0),
    ("P5", "2", "vinha", 2.0),
    ("P7", "1", "Vinha", 2.0),
    ("P8", "1", "Vinha", 0.25),
    ("P9", "1", "Vinha", 0.5),
    ("P10", "1", "Vinha", 0.5),
    ("P11", "1", "Olival", 3.0),
    ("P12", None, "Olival", 1.0),
    ("P13", "1", "Vinha", 1.0),
    ("P14", "1", "Vinha", 1.5),
    ("P15", "1", "Vinha", None),
    ("P16", "1", None, 1.0),
    ("P99", "1", "Vinha", 9.0),
]


def _make_square(record_id: int) -> list | None:
    """Build a 0.001-degree square centred on (-8.71, 41.41) for record 1, (-8.72, 41.42) for record 2, and so on."""
    lon = -8.7 - record_id / 100
    lat = 41.4 + record_id / 100
    return (
        None
        if record_id == 11
        else [[make_rectangle(lon - 0.0005, lat - 0.0005, 0.001, 0.001)]]
    )


PARCELS = [
    {
        "objectid": n,
        **dict(zip(_PARCEL_FIELDS, record, strict=True)),
        "geom": _make_square(n),
    }
    for n, record in enumerate(_PARCEL_RECORDS, start=1)
]
SUBPARCELS = [
    {"objectid": n, **dict(zip(_SUBPARCEL_FIELDS, record, strict=True))}
    for n, record in enumerate(_SUBPARCEL_RECORDS, start=1)
]

EXPECTED_TOTALS = [
    (101, "Alfa", 8.0, 12.0, 4.0, 66.67, 3, 3, 6, 4),
    (102, "Beta", 2.0, 5.0, 3.0, 40.0, 2, 2, 3, 2),
    (103, "Gama", 0.0, 1.5, 1.5, 0.0, 1, 0, 0, 0),
    (104, "Delta", 2.0, 2.0, 0.0, 100.0, 1, 1, 1, 1),
    (105, "Épsilon", 0.25, 0.0, -0.25, None, 1, 1, 1, 1),
    (106, "Zeta", 1.0, 32.0, 31.0, 3.12, 2, 2, 2, 2),
    (107, "Eta", 4.0, 4.0, 0.0, 100.0, 2, 2, 1, 2),
    (108, "Teta", 3.0, 2.0, -1.0, 150.0, 1, 1, 2, 2),
    (110, "Capa", 0.0, 2.0, 2.0, 0.0, 2, 1, 2, 1),
]
EXPECTED_SEATS = [
    ("Apúlia", 4.5, 7.0, 2, "P2", "002", 2.5, 3.0, 41.42, -8.72),
    ("Estela", 1.0, 3.0, 1, "P5", "005", 1.0, 3.0, 41.45, -8.75),
    ("Fão", 0.0, 1.5, 1, "P6", "006", 0.0, 1.5, 41.46, -8.76),
    (None,) * 10,
    ("Fão", 0.25, 0.0, 1, "P8", "008", 0.25, 0.0, 41.48, -8.78),
    ("Estela", 1.0, 32.0, 2, "P10", "010", 0.5, 16.0, 41.50, -8.80),
    ("Fão", 4.0, 4.0, 2, "P11", "012", 3.0, 3.0, 41.52, -8.82),
    ("Apúlia", 3.0, 2.0, 1, "P14", "014", 3.0, 2.0, 41.54, -8.84),
    ("Estela", 0.0, 1.0, 1, "P16", "017", 0.0, 1.0, 41.57, -8.87),
]
EXPECTED_BASELINE = [
    totals + seat for totals, seat in zip(EXPECTED_TOTALS, EXPECTED_SEATS, strict=True)
]
