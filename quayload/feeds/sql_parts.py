"""DuckDB SQL fragments that define how raw JSON and delimited text are parsed."""

from __future__ import annotations

MID_MONTH = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_TYPES = {
    "INTEGER": _JSON_INTEGER_TYPES,
    "DOUBLE": f"{_JSON_INTEGER_TYPES}, 'DOUBLE'",
    "DECIMAL": f"{_JSON_INTEGER_TYPES}, 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
}
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TYPE_PATTERNS = {
    "VARCHAR": ".+",
    "INTEGER": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": _NUMBER_PATTERN,
    "DECIMAL": _NUMBER_PATTERN,
    "DATE": r"\d{4}-\d\d-\d\d",
    "BOOLEAN": "(?i)true|false",
}


def json_field(document: str, path: str, sql_type: str = "VARCHAR") -> str:
    """Extract the value at a dotted JSON path; null if it is missing or has the wrong type."""
    json_path = _json_path(path)
    accepted_types = _JSON_TYPES.get(sql_type.partition("(")[0], "'VARCHAR'")
    value = f"TRY_CAST(json_extract_string({document}, {json_path}) AS {sql_type})"
    return f"CASE WHEN json_type({document}, {json_path}) IN ({accepted_types}) THEN {value} END"


def elements(document: str, path: str) -> str:
    """Extract the JSON array at a path as a list; null if the value is not an array."""
    json_path = _json_path(path)
    items = f"json_extract(json_extract({document}, {json_path}), '$[*]')"
    return f"CASE WHEN json_type({document}, {json_path}) = 'ARRAY' THEN {items} END"


def unnest_outer(items: str) -> str:
    """Unnest a list into one row per element, or a single null row if it is null or empty."""
    return f"unnest(CASE WHEN len({items}) > 0 THEN {items} ELSE [NULL] END)"


def try_json_type(text: str) -> str:
    """Return the JSON type of the text; null if it is not valid JSON."""
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) END"


def json_records(text: str) -> str:
    """Return a document's records as a list; null unless it is an object or an array."""
    return (
        f"CASE {try_json_type(text)} WHEN 'OBJECT' THEN [CAST({text} AS JSON)] "
        f"WHEN 'ARRAY' THEN json_extract({text}, '$[*]') END"
    )


def try_cast_field(field: str, sql_type: str = "VARCHAR") -> str:
    """Cast a delimited field to ``sql_type``; null if it is empty, missing or invalid."""
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    value = f"TRY_CAST({field} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {value} END"


def file_lines(files: str) -> str:
    """Split files into rows of ``line`` and ``line_no``. A trailing newline adds no row."""
    return rf"""
        SELECT * EXCLUDE (total) FROM (
            SELECT file_id, arrived_at, unnest(parts) AS line,
                   generate_subscripts(parts, 1) AS line_no, len(parts) AS total
            FROM (SELECT *, regexp_split_to_array(file_content, '\r\n|\r|\n') AS parts FROM {files})
        ) WHERE line_no < total OR line <> ''
    """


def delimited_lines(files: str, delimiter: str) -> str:
    """Select the non-blank lines of each file, with a list of their unquoted ``fields``."""
    raw_fields = f"""regexp_extract_all(line || '{delimiter}', '("(?:[^"]|"")*"|.*?)[{delimiter}]', 1)"""
    unquoted = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return rf"""
        SELECT *, list_transform({raw_fields}, lambda f: {unquoted}) AS fields
        FROM ({file_lines(files)}) WHERE regexp_matches(line, '[^ \t]')
    """


def above_watermark(cursor: str, target: str) -> str:
    """Build the incremental load predicate for rows above the high watermark of ``target``."""
    watermark = f"(SELECT max({cursor}) FROM {target})"
    return f"{cursor} IS NOT NULL AND coalesce({cursor} > {watermark}, true)"


def _json_path(path: str) -> str:
    return "'$" + "".join(f'."{name}"' for name in path.split(".")) + "'"
