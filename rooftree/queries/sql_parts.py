"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from rooftree.schema import FEATURES, LABEL, LISTING_COLUMNS, FileSet

LISTING_SQL = ", ".join(LISTING_COLUMNS)

USABLE_SQL = " AND ".join(f"{column} IS NOT NULL" for column in (*FEATURES, LABEL))

CURRENT_RATINGS_SQL = """
    SELECT DISTINCT loc, crime, salary FROM locations WHERE loc IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY loc)
"""

LIST_PRICE_SQL = """(
    1000 * size::HUGEINT + 5000 * salary::HUGEINT + 5000 * crime::HUGEINT
    + 1000 * rooms::HUGEINT + 500 * bathrooms::HUGEINT + 10000 * (99 - year::HUGEINT)
)"""

# CTEs that parse readable scans as hex strings and explode them into pixel bytes with coordinates.
BITMAPS_SQL = """
    headed AS (
        SELECT path, hex(content) AS digits, regexp_extract(
            hex(content), '^(50340A((?:3[0-9])+)20((?:3[0-9])+)0A)', ['whole', 'width', 'height']
        ) AS header
        FROM scans
    ),
    bitmaps AS (
        SELECT * FROM (
            SELECT path, substr(digits, length(header.whole) + 1) AS pixels,
                try_cast(decode(unhex(header.width)) AS INT) AS width,
                try_cast(decode(unhex(header.height)) AS INT) AS height,
                (width::BIGINT + 7) // 8 AS stride
            FROM headed
        )
        WHERE width > 0 AND height > 0 AND length(pixels) = 2 * stride * height
    ),
    bytes AS (
        SELECT path, width, height, place // stride AS y, place % stride AS x,
            ('0x' || digits)::UBIGINT AS byte
        FROM (
            SELECT * EXCLUDE (pixels), unnest(regexp_extract_all(pixels, '..')) AS digits,
                unnest(range(stride * height)) AS place
            FROM bitmaps
        )
    )
"""

# The OCR ``lines`` of every readable scan, matching each cell to the nearest glyph by Hamming distance.
READINGS_SQL = f"""
    WITH {BITMAPS_SQL},
    cells AS (
        SELECT path, y // 8 AS line_no, x, sum(byte::HUGEINT << (56 - 8 * (y % 8))) AS shape
        FROM bytes WHERE x < width // 8 AND y // 8 < height // 8 GROUP BY ALL
    ),
    nearest AS (
        SELECT shape, arg_min(
            symbol, (bit_count(xor(shape, bitmap::HUGEINT & 18446744073709551615)), glyph_id)
        ) AS symbol
        FROM (
            SELECT shape, unnest((SELECT list(glyphs) FROM glyphs), recursive := true)
            FROM (SELECT DISTINCT shape FROM cells)
        )
        GROUP BY shape
    ),
    spelled AS (
        SELECT path, line_no, rtrim(string_agg(symbol, '' ORDER BY x), ' ') AS line
        FROM cells JOIN nearest USING (shape) GROUP BY ALL
    )
    SELECT path, coalesce(lines, ['' FOR n IN range(height // 8)]) AS lines
    FROM bitmaps
    LEFT JOIN (SELECT path, list(line ORDER BY line_no) AS lines FROM spelled GROUP BY path) USING (path)
"""


def upsert_sql(table: str, updates: str, columns: str = LISTING_SQL) -> str:
    """Build an upsert query that removes the rows with matching ids, then appends the updates."""
    return f"""
        (SELECT {columns} FROM {table}
         EXCEPT SELECT {columns} FROM {table} WHERE id IN (SELECT id FROM {updates}))
        UNION ALL SELECT {columns} FROM {updates}
    """


def matches_sql(file_set: FileSet) -> str:
    """Build a predicate that checks whether ``path`` belongs to a file set."""
    regex = file_set.pattern.replace(".", "[.]").replace("*", "[^/]*")
    return f"regexp_full_match(path, '{regex}')"


def _at_key_sql(table: str, key: str) -> str:
    name = f"substr(path, {len(key) + 2})"
    return f"""
        CASE WHEN '{key}' IN (SELECT path FROM {table}) THEN path = '{key}'
        ELSE starts_with(path, '{key}/') AND NOT contains({name}, '/')
            AND (left({name}, 1) NOT IN ('', '_', '.') OR ends_with(path, '.csv')) END
    """


def lines_sql(table: str, file_set: FileSet) -> str:
    """Build a query for a file set's non-blank lines and their ``fields``. Headers have ``place`` 1."""
    path_filter = (
        _at_key_sql(table, file_set.folder)
        if file_set.by_key
        else matches_sql(file_set)
    )
    return rf"""
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) AS place,
            [trim(f, '"') FOR f IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
        FROM (
            SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
            FROM (
                SELECT path,
                    regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                FROM {table} WHERE {path_filter}
            )
        )
        WHERE trim(line, ' ') <> ''
    """


def records_sql(table: str, file_set: FileSet) -> str:
    """Build a query for a file set's records, mapping fields by position to its layout's string columns."""
    select_exprs = (
        f"nullif(fields[{position}], '') AS \"{name}\""
        for position, name in enumerate(file_set.columns, 1)
    )
    return f"SELECT *, {', '.join(select_exprs)} FROM ({lines_sql(table, file_set)}) WHERE place > 1"


def records_by_header_sql(table: str, file_set: FileSet, columns: Sequence[str]) -> str:
    """Build a query for ``path`` and the given string columns, resolved against each file's own header."""
    select_exprs = (
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in columns
    )
    return f"""
        WITH lines AS ({lines_sql(table, file_set)}),
        headers AS (SELECT path, [lower(trim(f, ' ')) FOR f IN fields] AS names FROM lines WHERE place = 1)
        SELECT path, {", ".join(select_exprs)} FROM lines JOIN headers USING (path) WHERE place > 1
    """
