"""DuckDB reference queries for the film feed."""

from quayload.feeds.sql_parts import above_watermark

_IS_INCREMENT = above_watermark("last_update", "films")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in (
        "title",
        "description",
        "release_year",
        "rating",
        "rental_rate",
        "last_update",
    )
)

VERSIONS = f"""
    SELECT * FROM films WHERE last_update IS NOT NULL
    UNION ALL SELECT * FROM films_later WHERE {_IS_INCREMENT}
"""

ROWS_BY_SAVE_MODE = """
    SELECT save_mode, film_id, title, rental_rate, last_update FROM (
        SELECT unnest(['append', 'ignore', 'error']) AS save_mode, * FROM films
        UNION ALL SELECT unnest(['append', 'overwrite']), * FROM films_later
    )
"""

MERGED_FILMS = f"""
    WITH increment AS (SELECT * FROM films_later WHERE {_IS_INCREMENT})
    SELECT *, if(film_id IN (SELECT film_id FROM films), 'updated', 'inserted') AS merge_action
    FROM increment
    UNION ALL SELECT *, 'kept' FROM films ANTI JOIN increment USING (film_id)
"""

SNAPSHOT_CHANGES = f"""
    SELECT film_id,
           CASE WHEN a.film_id IS NULL THEN 'insert' WHEN b.film_id IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END
               AS changed_columns,
           a.rental_rate AS old_rate, b.rental_rate AS new_rate
    FROM films a FULL JOIN films_later b USING (film_id)
    WHERE changed_columns IS DISTINCT FROM ''
"""

VERSION_HISTORY = f"""
    SELECT film_id, CAST(row_number() OVER film AS INTEGER) AS version_no, title, rental_rate,
           last_update AS valid_from, lead(last_update) OVER film AS valid_to,
           lead(last_update) OVER film IS NULL AS is_current
    FROM ({VERSIONS}) WINDOW film AS (PARTITION BY film_id ORDER BY last_update)
"""

MISMATCHES = f"""
    WITH newest AS (
        SELECT * FROM ({VERSIONS})
        QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY last_update DESC) = 1
    )
    SELECT film_id,
           CASE WHEN a.film_id IS NULL THEN 'missing' WHEN b.film_id IS NULL THEN 'deleted'
                ELSE 'stale' END AS problem,
           CASE WHEN b.film_id IS NULL THEN NULL
                WHEN b.last_update IS NULL THEN 'null_cursor'
                WHEN b.last_update = (SELECT max(last_update) FROM films) THEN 'tie'
                ELSE 'below_mark' END AS cause,
           b.last_update AS source_update, a.last_update AS target_update
    FROM newest a FULL JOIN films_later b USING (film_id)
    WHERE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) <> ''
"""
