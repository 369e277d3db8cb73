"""DuckDB reference SQL for the weather feed's queries."""

from quayload.feeds.sql_parts import (
    unnest_outer,
    elements,
    try_json_type,
    json_field,
    json_records,
)


def _answers(endpoint: str) -> str:
    return f"""
        SELECT call_id, unnest(coalesce({json_records("body")}, [NULL])) AS answer
        FROM api_calls WHERE ends_with(url, '/{endpoint}.json') AND status = 200
    """


def _hourly_query(endpoint: str) -> str:
    return f"""
        SELECT *, {unnest_outer(elements("d", "hours"))} AS h FROM (
            SELECT *, {unnest_outer(elements("answer", "forecast.days"))} AS d
            FROM ({_answers(endpoint)})
        )
    """


def _string_entries(text: str) -> str:
    return f"""
        CASE WHEN {try_json_type(text)} IS DISTINCT FROM 'OBJECT' THEN []
             WHEN list_has_all(['VARCHAR'], json_type({text}, '$.*'))
             THEN map_entries(CAST(CAST({text} AS JSON) AS MAP(VARCHAR, VARCHAR))) ELSE [] END
    """


_DAY_AND_HOUR_COLUMNS = f"""
    {json_field("d", "date", "DATE")} AS weather_date,
    {json_field("h", "time")} AS hour_start,
    {json_field("h", "temp_c", "DOUBLE")} AS temp_c
"""

CURRENT_CONDITIONS = f"""
    SELECT call_id,
           {json_field("answer", "location.name")} AS city,
           {json_field("answer", "location.region")} AS location_region,
           {json_field("answer", "location.postcode")} AS location_postcode,
           {json_field("answer", "location.lat", "DOUBLE")} AS location_lat,
           {json_field("answer", "location.lon", "DOUBLE")} AS location_lon,
           {json_field("answer", "current.observed_at", "TIMESTAMPTZ")} AS current_observed_at,
           {json_field("answer", "current.temp_c", "DOUBLE")} AS temp_c,
           {json_field("answer", "current.humidity", "INTEGER")} AS current_humidity,
           {json_field("answer", "current.is_day", "BOOLEAN")} AS current_is_day,
           {json_field("answer", "current.condition.text")} AS sky,
           {json_field("answer", "current.condition.code", "INTEGER")} AS current_condition_code
    FROM ({_answers("current")})
"""

PAST_HOURS = f"""
    SELECT call_id,
           {json_field("answer", "location.name")} AS city,
           {json_field("answer", "location.postcode")} AS postcode,
           weather_date, {json_field("d", "summary.max_c", "DOUBLE")} AS max_c,
           hour_start, temp_c, {json_field("h", "condition.text")} AS sky
    FROM (SELECT *, {_DAY_AND_HOUR_COLUMNS} FROM ({_hourly_query("history")}))
"""

FORECAST_HOURS_AND_ALERTS = f"""
    SELECT call_id, {json_field("answer", "location.postcode")} AS postcode, {_DAY_AND_HOUR_COLUMNS},
           {json_field("h", "condition.code", "INTEGER")} AS sky_code,
           {json_field("alert", "event")} AS alerts_event
    FROM (
        SELECT *, {unnest_outer(elements("answer", "alerts"))} AS alert FROM ({_hourly_query("forecast")})
    )
"""

PLACES = f"""
    SELECT call_id,
           {json_field("answer", "name")} AS name,
           {json_field("answer", "region")} AS region,
           {json_field("answer", "postcode")} AS postcode,
           {json_field("answer", "lat", "DOUBLE")} AS lat,
           {json_field("answer", "lon", "DOUBLE")} AS lon
    FROM ({_answers("search")})
"""

MAPPED_PLACES = f"""
    SELECT call_id, name AS place, region, postcode, lat AS latitude, lon AS longitude
    FROM ({PLACES})
"""

API_RESPONSES = f"""
    SELECT call_id,
           array_to_string(list_transform(
               list_sort(list_filter({_string_entries("params")}, lambda p: p.key <> 'key')),
               lambda p: p.key || '=' || p.value
           ), '&') AS query_text,
           CAST(len({_string_entries("headers")}) AS INTEGER) AS header_count, status,
           if(status = 200, 'ok', 'failed') AS outcome, if(status = 200, body, NULL) AS body
    FROM api_calls
"""

RETRY_LIST = f"""
    WITH judged AS (
        SELECT *, CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_status'
                       WHEN {json_records("body")} IS NULL THEN 'bad_body' END AS reason
        FROM api_calls
    )
    SELECT call_id, url, status, reason,
           first_value(if(reason IS NULL, call_id, NULL) IGNORE NULLS) OVER (
               PARTITION BY url, params ORDER BY called_at, call_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS recovered_by
    FROM judged QUALIFY reason IS NOT NULL
"""

LATEST_FORECASTS = f"""
    WITH answers AS (
        SELECT call_id, called_at,
               CASE WHEN {try_json_type("body")} = 'OBJECT' THEN CAST(body AS JSON) END AS answer
        FROM api_calls WHERE ends_with(url, '/forecast.json') AND status = 200
    ), by_day AS (
        SELECT *, unnest(day_list) AS d, generate_subscripts(day_list, 1) AS day_no
        FROM (SELECT *, {elements("answer", "forecast.days")} AS day_list FROM answers)
    ), by_hour AS (
        SELECT *, unnest(hour_list) AS h, generate_subscripts(hour_list, 1) AS hour_no
        FROM (SELECT *, {elements("d", "hours")} AS hour_list FROM by_day)
    )
    SELECT {json_field("answer", "location.postcode")} AS postcode, {_DAY_AND_HOUR_COLUMNS},
           {json_field("h", "condition.text")} AS sky, call_id, called_at
    FROM by_hour
    WHERE postcode IS NOT NULL AND weather_date IS NOT NULL AND hour_start IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY postcode, weather_date, hour_start
        ORDER BY called_at DESC, call_id DESC, day_no DESC, hour_no DESC
    )
"""

EXPORTED_HOURS = f"""
    SELECT call_id,
           nullif({json_field("answer", "location.name")}, '') AS city,
           nullif({json_field("answer", "location.region")}, '') AS location_region,
           nullif({json_field("answer", "location.postcode")}, '') AS location_postcode,
           {json_field("answer", "location.lat", "DOUBLE")} AS location_lat,
           {json_field("answer", "location.lon", "DOUBLE")} AS location_lon,
           {json_field("d", "date", "DATE")} AS weather_date,
           {json_field("d", "summary.max_c", "DOUBLE")} AS forecast_days_summary_max_c,
           nullif({json_field("h", "time")}, '') AS forecast_days_hours_time,
           {json_field("h", "temp_c", "DOUBLE")} AS temp_c,
           nullif({json_field("h", "condition.text")}, '') AS forecast_days_hours_condition_text,
           {json_field("h", "condition.code", "INTEGER")} AS forecast_days_hours_condition_code
    FROM ({_hourly_query("history")})
"""
