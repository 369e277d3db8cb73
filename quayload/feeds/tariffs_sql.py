"""DuckDB reference SQL for the tariff feed's queries."""

from quayload.feeds.sql_parts import delimited_lines, try_cast_field

_CLEAN_NAME_EXPR = (
    r"regexp_replace(replace(lower(raw_name), ' ', '_'), '[^a-z0-9_\s\pZ]', '', 'g')"
)


def _all_castable(sql_type: str) -> str:
    return f"count({try_cast_field('value', sql_type)}) = count(value)"


def _named(name: str, sql_type: str) -> str:
    field = f"fields[list_position(names, '{name}')]"
    return f'{try_cast_field(field, sql_type)} AS "{name}"'


TARIFF_LINES = f"""
    SELECT *, first_value(line) OVER in_file AS header_line,
           first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
    FROM ({delimited_lines("tariff_files", "|")})
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
"""

HEADER_NAMES = f"""
    WITH layouts AS (
        SELECT header_line, string_split(header_line, '|') AS names, count(*) AS file_count
        FROM ({TARIFF_LINES}) WHERE is_header GROUP BY header_line
    ), named AS (
        SELECT *, {_CLEAN_NAME_EXPR} AS clean_name FROM (
            SELECT *, unnest(names) AS raw_name, generate_subscripts(names, 1) AS n FROM layouts
        )
    )
    SELECT header_line, CAST(n AS INTEGER) AS field_no, raw_name, clean_name,
           CASE WHEN clean_name = '' THEN 'empty'
                WHEN count(*) OVER (PARTITION BY header_line, clean_name) > 1 THEN 'collides'
                ELSE 'ok' END AS verdict,
           file_count
    FROM named
"""

FIELD_TYPES = f"""
    SELECT header_line, CAST(n AS INTEGER) AS field_no,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN {_all_castable("INTEGER")} THEN 'int'
                WHEN {_all_castable("BIGINT")} THEN 'bigint'
                WHEN {_all_castable("DOUBLE")} THEN 'double'
                WHEN {_all_castable("DATE")} THEN 'date'
                WHEN {_all_castable("BOOLEAN")} THEN 'boolean'
                ELSE 'string' END AS data_type
    FROM (
        SELECT header_line, n, if(is_header, NULL, nullif(fields[n], '')) AS value
        FROM (SELECT *, generate_subscripts(header, 1) AS n FROM ({TARIFF_LINES}))
    ) GROUP BY header_line, n
"""

ALIGNED_TARIFFS = f"""
    SELECT file_id,
           {_named("lane_id", "BIGINT")},
           {_named("carriername", "VARCHAR")},
           {_named("zone", "INTEGER")},
           {_named("max_weight_kg", "DOUBLE")},
           {_named("rate_", "DECIMAL(10,2)")},
           {_named("valid_from", "DATE")},
           {_named("express", "BOOLEAN")},
           {_named("fuel_", "DOUBLE")}
    FROM (
        SELECT *, list_transform(header, lambda raw_name: {_CLEAN_NAME_EXPR}) AS names
        FROM ({TARIFF_LINES}) WHERE NOT is_header
    )
"""
