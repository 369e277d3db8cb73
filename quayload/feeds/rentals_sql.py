"""DuckDB reference queries for the rental feed."""

from __future__ import annotations

from collections.abc import Sequence

from quayload.feeds.sql_parts import MID_MONTH, above_watermark

_BEFORE_MID_MONTH = f"committed_at < {MID_MONTH}"
_WEEKLY_FILTERS = [
    f"committed_at < TIMESTAMPTZ '2025-03-{day:02} 00:00:00+00'"
    for day in (8, 15, 22, 29)
]


def incremental_load_ctes(
    cursor: str, run_filters: Sequence[str], where: str = "true"
) -> str:
    """Build CTEs ``after_0``, ``after_1``, ... holding the target table's state after each run."""
    ctes = ["after_0 AS (SELECT *, 0 AS run_no FROM rentals WHERE false)"]
    for run_no, run_filter in enumerate(run_filters, start=1):
        prev_cte = f"after_{run_no - 1}"
        ctes.append(
            f"after_{run_no} AS (SELECT * FROM {prev_cte} UNION ALL SELECT *, {run_no} FROM rentals "
            f"WHERE {run_filter} AND ({where}) AND {above_watermark(cursor, prev_cte)})"
        )
    return "WITH " + ",\n".join(ctes)


def _run_log_row(run_no: int, run_filter: str) -> str:
    return f"""
        SELECT {run_no} AS run_no,
               (SELECT max(rented_at) FROM after_{run_no - 1}) AS mark_before,
               (SELECT max(rented_at) FROM after_{run_no}) AS mark_after,
               (SELECT count(*) FROM after_{run_no} WHERE after_{run_no}.run_no = {run_no})
                   AS loaded_rows,
               (SELECT count(*) FROM rentals ANTI JOIN after_{run_no} USING (rental_id)
                WHERE {run_filter}) AS missed_rows
    """


LOADED_BY_ID = f"""
    {incremental_load_ctes("rental_id", [_BEFORE_MID_MONTH, "true", "true"])}
    SELECT rental_id, film_id, amount, run_no FROM after_3
"""

LOADED_BY_DATE = f"""
    {incremental_load_ctes("rental_date", [f"{_BEFORE_MID_MONTH} + INTERVAL 12 HOUR", "true", "true"])}
    SELECT rental_id, rental_date, amount, run_no FROM after_3
"""

LOADED_BY_DATETIME = f"""
    {incremental_load_ctes("rented_at", [_BEFORE_MID_MONTH, "true", "true"], "store_no = 1 OR amount > 5")}
    SELECT rental_id, store_no, amount, rented_at, run_no FROM after_3
"""

LOADED_WITH_LOOKBACK = f"""
    {incremental_load_ctes("rented_at", [_BEFORE_MID_MONTH])}, mark AS (SELECT max(rented_at) FROM after_1)
    SELECT rental_id, rented_at, amount, run_no, false AS recovered FROM after_1
    UNION ALL
    SELECT rental_id, rented_at, amount, 2, coalesce(rented_at <= (FROM mark), false)
    FROM rentals ANTI JOIN after_1 USING (rental_id)
    WHERE rented_at >= coalesce((FROM mark) - INTERVAL 24 HOUR, rented_at)
"""

RUN_LOG = incremental_load_ctes(
    "rented_at", [*_WEEKLY_FILTERS, "true"]
) + " UNION ALL ".join(
    _run_log_row(*run) for run in enumerate([*_WEEKLY_FILTERS, "true"], start=1)
)

FIRST_LOADS = " UNION ALL ".join(f"""
    SELECT unnest(['absent', 'empty']) AS target_state, '{cursor}' AS cursor_column,
           count({cursor}) AS loaded_rows, count(*) - count({cursor}) AS skipped_rows,
           sum(amount) FILTER ({cursor} IS NOT NULL) AS amount_total
    FROM rentals
    """ for cursor in ("rental_id", "rental_date", "rented_at"))

WATERMARKS = f"""
    SELECT unnest(['location', 'name']) AS lookup, max(rental_id) AS id_mark,
           max(rental_date) AS date_mark, max(rented_at) AS datetime_mark,
           max(committed_at) AS timestamp_mark
    FROM rentals WHERE {_BEFORE_MID_MONTH}
    UNION ALL SELECT unnest(['empty', 'absent']), NULL, NULL, NULL, NULL
"""

STORE_TOTALS = """
    SELECT unnest(['name', 'location', 'after_drop']) AS read_by, store_no,
           count(*) AS row_count, sum(amount) AS amount_total
    FROM rentals GROUP BY store_no
"""
