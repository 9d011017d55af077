"""A full set of small synthetic test tables covering the edge cases their column types allow."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rooftree.schema import (
    FEED_LAYOUT,
    HISTORY_LAYOUT,
    LISTING_COLUMNS,
    LOCATION_LAYOUT,
)
from tests.helpers import TYPEFACE, render_bitmap

HOT_ID, HOT_LOC = 7, 3
_LONGEST, _LARGEST_INT = 2**63 - 1, 2**31 - 1

_COLUMNS_BY_TYPE = {
    pa.int64(): (
        "index",
        "id",
        "size",
        "loc",
        "price",
        "glyph_id",
        "bitmap",
        "page_id",
    ),
    pa.int32(): (
        "rooms",
        "bathrooms",
        "year",
        "crime",
        "salary",
        "batch_no",
        "revision",
    ),
    pa.timestamp("us"): ("exported_at", "uploaded_at"),
}

# Maps each column to (common values, rare values).
_VALUE_POOLS = {
    "id": (
        [HOT_ID] * 20 + [*range(40)],
        [None, None, -1, 2**40, _LONGEST, -_LONGEST - 1],
    ),
    "loc": ([HOT_LOC] * 4 + [*range(8)], [None, None, -1, _LONGEST]),
    "size": (
        [50, 60, 150, 151, 990],
        [None, 0, -70, _LONGEST, -_LONGEST - 1, _LONGEST // 1000],
    ),
    "rooms": ([1, 11], [None, 0, _LARGEST_INT]),
    "bathrooms": ([1, 2], [None, 99, -_LARGEST_INT - 1]),
    "year": ([0, 10, 11, 99], [None, -1, 2019, _LARGEST_INT, -_LARGEST_INT - 1]),
    "price": ([200_000, 900_000], [None, 0, -1, _LONGEST, -(2**62)]),
    "crime": ([1, 10], [None, 0, _LARGEST_INT]),
    "salary": ([20, 90], [None, -_LARGEST_INT - 1]),
}

# Deliberately malformed or unusually formatted CSV fields.
_EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        " 7",
        "7 ",
        "07",
        "+7",
        "7.0",
        "-0",
        '"7"',
        '" 7"',
        "N/A",
        "NaN",
        "null",
        "Infinity",
        "7d",
    ),
    *(
        '"1,250,000"',
        "1.2500e+06",
        "1e999",
        ".5",
        "85 m²",
        "٣",
        "a\\",
        "#7",
        "\t7",
        str(2**31),
        str(2**63),
    ),
]


def write_edge_case_tables(output_dir: Path) -> Path:
    """Write every table in the library's data model to ``output_dir`` as Parquet."""
    rng = Random(1)
    tables = {
        **_generate_listing_tables(rng),
        **_generate_file_tables(rng),
        **_generate_text_tables(rng),
    }
    column_types = {
        name: data_type
        for data_type, names in _COLUMNS_BY_TYPE.items()
        for name in names
    }
    for name, rows in tables.items():
        columns = {
            column: pa.array([row[column] for row in rows], column_types.get(column))
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir


def _random_values(rng: Random, *columns: str) -> dict:
    return {
        name: rng.choice(_VALUE_POOLS[name][rng.random() < 0.1]) for name in columns
    }


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2025, 3, 18) + timedelta(hours=12 * rng.randrange(8))


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 4), *[rows[0]] * 25]
    rng.shuffle(rows)
    return rows


def _generate_listing_tables(rng: Random) -> dict[str, list[dict]]:
    houses = []
    for file_name in ("a.csv", "B.csv", "é.csv", "\U0001f3e0.csv", "\uffee.csv", ""):
        max_delay_hours = rng.choice([0, 24, 200])
        for index in rng.sample(range(-2, 70), 50):
            exported_at = _random_timestamp(rng)
            uploaded_at = exported_at + timedelta(
                hours=rng.choice([0, max_delay_hours])
            )
            metadata = {
                "index": index,
                "file_name": file_name,
                "exported_at": exported_at,
                "uploaded_at": uploaded_at,
            }
            houses.append(_random_values(rng, *FEED_LAYOUT[1:]) | metadata)
    history = [
        _random_values(rng, *HISTORY_LAYOUT[1:]) | {"index": i % 3} for i in range(200)
    ]
    unchanged_rows = [
        {name: row[name] for name in LISTING_COLUMNS} for row in rng.sample(history, 10)
    ]
    updates = [
        row
        | {"batch_no": rng.choice([-1, 2, 3, 9]), "uploaded_at": _random_timestamp(rng)}
        for row in [
            *unchanged_rows,
            *[dict.fromkeys(LISTING_COLUMNS)] * 6,
            *(_random_values(rng, *LISTING_COLUMNS) for _ in range(30)),
        ]
    ]
    locations = [
        {
            "loc": loc,
            **_random_values(rng, "crime", "salary"),
            "index": 0,
            "revision": revision,
        }
        for loc in (None, 0, 1, 2, HOT_LOC, 4, 5, 77, _LONGEST)
        for revision in rng.sample(range(1, 5), rng.randint(1, 3))
    ]
    tables = {
        "houses": houses,
        "house_history": history,
        "house_updates": updates,
        "locations": locations,
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_csv(rng: Random, layout: tuple[str, ...]) -> str:
    header = ",".join(
        rng.choice(
            [
                layout,
                layout,
                layout[::-1],
                layout[1:],
                [f" {name.upper()}" for name in layout],
            ]
        )
    )
    lines = [rng.choice(["", "  "]), header] if rng.random() < 0.3 else [header]
    for _ in range(25):
        n_fields = len(layout) + rng.choice([0] * 8 + [-3, 1])
        fields = (
            rng.choice(_EDGE_CASE_FIELDS if rng.random() < 0.1 else ["1", "7", "60"])
            for _ in range(n_fields)
        )
        lines += rng.choice(
            [[",".join(fields)]] * 8 + [[""], ["   "], [header], lines[-1:], [",,"]]
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_file_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_files(pattern: str, layout: tuple[str, ...]) -> list[dict]:
        names = "", "1", "a b+c", "%41", "_x", ".x", "12:30", "[é]", "x/y"
        contents = {name: _generate_csv(rng, layout) for name in names}
        contents |= {
            "empty": "",
            "blank": "\n  \n",
            "header": ",".join(layout),
            "resent": contents["1"],
        }
        return [
            {
                "path": pattern.replace("*", name),
                "uploaded_at": _random_timestamp(rng),
                "content": content,
            }
            for name, content in contents.items()
        ]

    return {
        "house_files": [
            *generate_files("current-data/housing_data_*.csv", FEED_LAYOUT),
            *generate_files("current-data/Housing_data_*.csv.tmp", FEED_LAYOUT),
            *generate_files("base-data/data.csv/*.csv", HISTORY_LAYOUT),
            *generate_files("enriched/enriched.csv/*.csv", LISTING_COLUMNS),
            *generate_files("all-data/data.csv/*.csv", LISTING_COLUMNS),
        ],
        "location_files": generate_files("loc_data*.csv", LOCATION_LAYOUT),
    }


def _generate_text_tables(rng: Random) -> dict[str, list[dict]]:
    listing_image = render_bitmap(
        f"HOUSE {HOT_ID}", "LOC 3 SIZE 50", "PRICE 200000", "", "Ä €"
    )
    scans = {
        **{f"img_copy_{i}.pbm": listing_image for i in range(25)},
        "img 12:30 (100%).pbm": render_bitmap("HOUSE 0012", "", "PRICE 5", margin=3),
        "img": render_bitmap(f"HOUSE {HOT_ID}"),
        "img._COPYING_": render_bitmap("HOUSE 999", "", "PRICE 1"),
        "img_long_id": render_bitmap("HOUSE " + "1" * 19),
        "img_narrow": b"P4\n3 17\n" + b"\xff" * 17,
        "img_low": b"P4\n16 1\n\x80\x01",
        "img_empty": b"",
        "img_cut_short": listing_image[:-1],
        "img_too_long": listing_image + b"\n",
        "img_no_width": b"P4\n0 8\n",
        "img_huge": b"P4\n99999999999999999999 8\n\x00",
        "img_text": b"no picture",
        "IMG_1.PBM": listing_image,
        "img/nested": render_bitmap("NOTE"),
    }
    transcripts = [
        ("img_copy_0.pbm", "house 7\nLOC 3 SIZE 5O\nPRICE 200000\n\nä €\nEXTRA"),
        *[("img", "HOUSE 7")] * 22,
        *[
            ("img", "HOSE 7"),
            ("img", None),
            ("img_narrow", ""),
            ("img_low", "straße"),
            ("img/nested", ""),
        ],
        *[("img_text", "TEXT"), ("img_missing", "GONE"), ("img_long_id", None)],
    ]
    pages = [
        None,
        "",
        "<p>One</p>\r\n\t<P>two&nbsp;&amp;lt; &copy;  é</p>",
        "<SCRIPT>if (a < b) {}</script>kept<style>\np {}</STYLE><!-- <b>\n -->end",
        "<script>never closed <!-- nor this <b>bold</b> 1 < 2",
        "<style>a</script>b</style>c<!-- <script> -->d</script>e-->",
    ]
    return {
        "scans": [
            {"path": path, "uploaded_at": _random_timestamp(rng), "content": data}
            for path, data in scans.items()
        ],
        "scan_transcripts": [
            {"path": path, "transcript": text} for path, text in transcripts
        ],
        "glyphs": [
            {"glyph_id": glyph_id, "symbol": symbol, "face": "plain", "bitmap": bitmap}
            for glyph_id, (symbol, bitmap) in reversed(
                [*enumerate([*TYPEFACE.items(), ("-", TYPEFACE["H"])])]
            )
        ],
        "pages": [
            {"page_id": page_id, "url": "", "html": html}
            for page_id, html in enumerate(pages)
        ],
    }
