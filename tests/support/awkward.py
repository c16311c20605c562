"""Generate a small, fully synthetic data zone in which nearly every row is an edge case.

Values are sampled from short lists, so duplicate keys, ties and identical coordinates are common.
"""

from __future__ import annotations

import json
import math
import random
from itertools import product

from tests.support.tables import timestamp_at_day, make_rectangle, ring

EAST, NORTH = -49_000, 181_000
LON, LAT = -8.7182, 41.2968

CLASSES = [
    {
        "cover_label": label,
        "eligible": eligible,
        "doubtful": doubtful,
        "crop_group": group,
    }
    for label, eligible, doubtful, group in (
        ("Vinha", True, False, "vineyard"),
        ("Olival", True, True, "permanent"),
        ("Culturas protegidas", True, False, "protected"),
        ("Culturas Temporárias", True, False, "temporary"),
        ("Sobcoberto Misto", True, False, None),
        ("Estufa vazia", False, False, "protected"),
        ("Viveiros", False, True, "other"),
        ("VINHA", False, False, "other"),
    )
]

_COVER_LABELS = [
    *(row["cover_label"] for row in CLASSES),
    *(None, "", "vinha", " Vinha", "Culturas Temporárias", "Painéis"),
]
_PARCEL_KEYS = [
    "",
    "007",
    "7",
    "p1",
    "P1​",
    "Ａ",
    "\U0001f33e",
    *(f"P{n}" for n in range(110)),
]
_PADDING = ["", "", "", " ", "\t", "\r\n", " ", "\x1f", "　"]
_HOLDING_IDS = [None, None, 0, -5, 2**63 - 1, *[100] * 12, *range(101, 130)]
_NAMES = [
    *(None, "", " ", "Ana Sá", "ANA SA", "Ana  Sã-", "Anna Sal", "Rui", "Ruy", "R"),
    *(' "Quinta", Lda ', "a\\b\\", "two\nlines", "three\r\nlines\r", "#1", "null"),
]
_PARISHES = [None, "", "Fão", "Fão", "Fão", "FÃO", "Zebra", "Árvore"]
_MUNICIPALITIES = [None, "", "Norte", "Norte", "Sul"]
_AREAS = [
    *(None, math.nan, math.inf, -math.inf, 0.0, -0.0, -0.5),
    *(0.1, 0.2, 0.3, 0.3, 1.0, 1.0, 1.05, 0.0001, 0.00000001, 12.34567891),
]
_INVALID_COORDINATES = [
    *((None, None), (math.nan, LAT), (LON, None), (200.0, LAT), (LAT, LON), (0.0, 0.0)),
    *((180.0, 10.0), (-180.0, 10.0), (179.9995, 10.0003), (-179.9992, 10.0)),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name. Deterministic for a given seed."""
    generator = _ZoneGenerator(seed)
    return {
        "cover_classes": CLASSES,
        "parcels": [{"objectid": n, **generator.parcel()} for n in generator.ids(160)],
        "subparcels": [
            {"objectid": n, "itemid_txt": generator.key(), **generator.piece()}
            for n in generator.ids(260)
        ],
        "past_parcels": [generator.past_parcel(n) for n in generator.ids(400)],
        "registry_edits": generator.with_copies(
            [generator.edit(n) for n in generator.ids(160)]
        ),
        "export_lines": [
            generator.line(n, *line) for n, line in enumerate(_make_delivery_lines())
        ],
        "platform_plots": generator.with_copies(
            [generator.plot(n) for n in range(140)]
        ),
        "farm_links": [generator.link(n) for n in generator.ids(40)],
        "wells": [generator.well(n) for n in range(-5, 55)],
        "well_samples": generator.with_copies(
            [generator.well_sample(n) for n in generator.ids(400)]
        ),
        "greenhouses": [
            {"greenhouse_id": n, "geom": generator.shape()} for n in generator.ids(50)
        ],
        "herd_declarations": [generator.declaration(n) for n in generator.ids(150)],
    }


class _ZoneGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-count, 2 * count), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 5)

    def key(self) -> str | None:
        padded_key = (
            self.choice(_PADDING) + self.choice(_PARCEL_KEYS) + self.choice(_PADDING)
        )
        return None if self.random() < 0.05 else padded_key

    def position(self) -> dict:
        nearby_point = (
            LON + self.randrange(30) * 0.000233,
            LAT + self.randrange(30) * 0.000171,
        )
        lon, lat = self.choice(
            [*[nearby_point] * 6, (LON, LAT), self.choice(_INVALID_COORDINATES)]
        )
        return {"lon": lon, "lat": lat}

    def shape(self) -> list | None:
        x = EAST + 60 * self.randrange(9)
        y = NORTH + 60 * self.randrange(9)
        square = make_rectangle(x, y, 60, 60)
        well_formed_geometries = [
            *[[[square]]] * 6,
            [[square[::-1]]],
            [[[[*vertex, 12.0] for vertex in square]]],
            [[square[:1] + square]],
            [[ring((x, y), (x + 90, y + 10), (x + 30, y + 30), (x + 10, y + 80))]],
            [[square, make_rectangle(x + 10, y + 10, 30, 30)]],
            [
                [
                    square,
                    make_rectangle(x + 5, y + 5, 30, 30),
                    make_rectangle(x + 20, y + 20, 70, 30),
                ]
            ],
            [[square], [ring((x + 30, y + 20), (x + 100, y), (x + 80, y + 90))]],
            [None, [], [square]],
            [[ring((x, y), (x + 9_000, y + 7_000), (x, y + 40))]],
        ]
        malformed_geometries = [
            *(
                None,
                [],
                [[]],
                [[[]]],
                [[square, None]],
                [[square[:-1]]],
                [[square[:1] * 4]],
            ),
            [[ring((x, y), (x + 60, y + 30))]],
            [[ring((x, y), (x + 60, y + 60), (x + 60, y), (x, y + 20))]],
            *(
                [[[*square[:2], invalid_vertex, *square[2:]]]]
                for invalid_vertex in (None, [1.0], [x, math.nan], [None, y])
            ),
        ]
        return self.choice(
            well_formed_geometries if self.random() < 0.8 else malformed_geometries
        )

    def piece(self) -> dict:
        return {
            "subparcela": self.choice([None, "", "1", "2", "2"]),
            "ocsolo": self.choice(_COVER_LABELS),
            "areaha": self.choice(_AREAS),
        }

    def pieces(self) -> list | None:
        subparcels = [self.piece() for _ in range(4)]
        return self.choice(
            [
                None,
                [],
                [None],
                subparcels[:1],
                subparcels[:1] * 2,
                subparcels,
                subparcels,
            ]
        )

    def parcel(self) -> dict:
        return {
            "itemid": self.key(),
            "decnif_num": self.choice(_HOLDING_IDS),
            "decnome": self.choice(_NAMES),
            "numero_txt": self.choice([None, None, "", "001", "02"]),
            "area_ha": self.choice(_AREAS),
            "freguesia_1": self.choice(_PARISHES),
            "concelho_1": self.choice(_MUNICIPALITIES),
            "geom": self.shape(),
        }

    def past_parcel(self, record_id: int) -> dict:
        edition = self.choice([2021, 2023, 2024, 2025, 2025, 2026, 2027])
        return {
            "record_id": record_id,
            "edition": edition,
            **self.parcel(),
            "pieces": self.pieces(),
        }

    def edit(self, edit_id: int) -> dict:
        edit_day = self.randrange(12) / 4
        return {
            "edit_id": edit_id,
            "edited_at": timestamp_at_day(edit_day),
            "received_at": timestamp_at_day(
                edit_day + self.choice([-1, 0, 0.5, 7, 7.00001, 30])
            ),
            "edit_kind": self.choice(
                [*["upsert"] * 7, "delete", "delete", "UPSERT", "review"]
            ),
            "parent_itemid": self.key(),
            **self.parcel(),
            "decnif_num": self.choice([*_HOLDING_IDS, 900, 901]),
            "pieces": self.pieces(),
        }

    def line(self, line_id: int, layer: str, text: str | None) -> dict:
        return {
            "line_id": line_id,
            "file_name": f"file-{self.randrange(60)}",
            "layer": layer,
            "epsg": self.choice([3763, 3763, 32629, 4326, 3857, None]),
            "line_text": text,
        }

    def plot(self, plot_id: int) -> dict:
        holding_id = self.randrange(110, 190)
        invalid_tax_ref = self.choice(
            [None, "", "s/n", "١٢٣", "1" * 19, "9" * 18, "000"]
        )
        return {
            "plot_ref": self.choice(_PADDING) + f"P{plot_id}",
            "farm_code": self.choice([None, "", *(f"F{n}" for n in range(90))]),
            "tax_ref": self.choice(
                [f"PT {holding_id}", f"0{holding_id}", f"{holding_id}", invalid_tax_ref]
            ),
            "farmer": self.choice(_NAMES),
            "parish_name": self.choice(_PARISHES),
            "municipality_name": self.choice(_MUNICIPALITIES),
            "plot_ha": self.choice(_AREAS),
            "farmed_ha": self.choice(_AREAS),
            **self.position(),
        }

    def link(self, link_id: int) -> dict:
        return {
            "link_id": link_id,
            "farm_code": f"F{self.randrange(70, 100)}",
            "decnif_num": self.randrange(100, 150),
            "same_farm": self.choice([True, True, False, None]),
        }

    def well(self, well_id: int) -> dict:
        return {
            "well_id": well_id,
            "decnif_num": self.choice([*_HOLDING_IDS, 700]),
            "well_kind": self.choice([None, "well", "borehole", "station", "spring"]),
            "depth_m": self.choice([None, math.nan, math.inf, -3.0, 8.0, 40.0]),
            "municipality": self.choice(_MUNICIPALITIES),
            **self.position(),
        }

    def well_sample(self, sample_id: int) -> dict:
        sample_timestamps = [
            timestamp_at_day(-59),
            timestamp_at_day(-59.001),
            *(timestamp_at_day(-200 * n) for n in range(9)),
        ]
        return {
            "sample_id": sample_id,
            "well_id": self.choice([None, 999, *[1] * 8, *range(-5, 25)]),
            "sampled_at": self.choice([None, *sample_timestamps]),
            "received_at": timestamp_at_day(self.randrange(9)),
            "nitrate_mg_l": self.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -999.0,
                    0.0,
                    20.5,
                    50.0,
                    50.1,
                    80.0,
                    80.0,
                    140.3,
                ]
            ),
        }

    def declaration(self, declaration_id: int) -> dict:
        return {
            "declaration_id": declaration_id,
            "decnif_num": self.choice([*_HOLDING_IDS, 150, 800]),
            "ref_year": self.choice([2022, 2025, 2026]),
            "species": self.choice([None, "", "cattle"]),
            "livestock_units": self.choice(_AREAS),
            "declared_at": timestamp_at_day(self.randrange(2)),
        }


def _make_delivery_lines() -> list[tuple[str, str | None]]:
    """Return (layer, text) pairs of valid GeoJSON features and variants with one deliberate defect each."""
    shell = make_rectangle(10, 20, 30.5, 40)
    polygon = {"type": "Polygon", "coordinates": [shell]}
    properties = {
        "itemId": " 007 ",
        "DecNIF_num": 100,
        "DecNome": "Ana Sá",
        "Numero_txt": "01",
        "Area_ha": 0.25,
        "Freguesia_1": "Fão",
        "Concelho_1": "Norte",
        "itemId_txt": "007\t",
        "SubParcela": "1",
        "OcSolo": "Culturas Temporárias",
        "AreaHa": 0.125,
    }
    feature = {"type": "Feature", "properties": properties, "geometry": polygon}
    property_values = [
        None,
        "",
        "12",
        "1,5",
        12,
        -3,
        12.0,
        1e-7,
        2**63,
        True,
        [],
        {"a": 1},
    ]
    coordinates = [
        *(None, 5, "x", [], [[]], shell, [shell], [[shell]], [[shell], [shell, shell]]),
        *(
            [[vertex]]
            for vertex in ([1], [1, 2, 3], ["1", 2], [1, None], [True, 2], None)
        ),
    ]
    geometries = [
        *(
            None,
            {},
            [],
            "Polygon",
            {"type": "Polygon"},
            {"type": "Point", "coordinates": [1, 2]},
        ),
        *(
            {"type": t, "coordinates": c}
            for t in ("Polygon", "MultiPolygon")
            for c in coordinates
        ),
    ]
    documents = [
        *(
            None,
            1,
            [],
            {},
            [feature],
            feature | {"type": "feature"},
            feature | {"id": 1},
        ),
        *(
            feature | {"properties": replacement}
            for replacement in (None, {}, [], "itemId")
        ),
        feature
        | {"properties": {name.lower(): value for name, value in properties.items()}},
        *(
            feature | {"properties": properties | {name: value}}
            for name, value in product(properties, property_values)
        ),
        *(feature | {"geometry": geometry} for geometry in geometries),
    ]
    valid_json = json.dumps(feature, ensure_ascii=False)
    texts = [
        *(
            None,
            "",
            " ",
            valid_json,
            f" {valid_json} ",
            valid_json[:-1],
            valid_json[:60],
            valid_json + ",",
            valid_json + valid_json,
        ),
        *(f"{valid_json},{valid_json}", f"{valid_json}]", valid_json.replace('"', "'")),
        *map(json.dumps, documents),
    ]
    return [("wells", valid_json), *product(("parcels", "subparcels"), texts)]
