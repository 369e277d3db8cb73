"""DuckDB reference queries for the scan feed."""

from quayload.feeds.sql_parts import try_json_type, json_field

MESSAGES = f"""
    SELECT *, CASE WHEN {try_json_type("text")} = 'OBJECT' THEN CAST(text AS JSON) END AS message,
           CAST(timezone('UTC', msg_ts) AS DATE) AS record_date
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_records)
"""

SCANS = f"""
    SELECT *,
           {json_field("message", "event_id")} AS event_id,
           {json_field("message", "Ship Ref")} AS ship_ref,
           {json_field("message", "Scan-Type")} AS scantype,
           {json_field("message", "scanned_at", "TIMESTAMPTZ")} AS scanned_at,
           {json_field("message", "Weight (kg)", "DOUBLE")} AS weight_kg,
           {json_field("message", "Pieces", "INTEGER")} AS pieces,
           {json_field("message", "damaged", "BOOLEAN")} AS damaged,
           {json_field("message", "device.id")} AS device_id,
           {json_field("message", "device.battery", "INTEGER")} AS device_battery,
           {json_field("message", "note")} AS note
    FROM ({MESSAGES}) WHERE topic IN ('parcel_scans', 'return_scans')
"""

PARCEL_SCANS = f"SELECT * FROM ({SCANS}) WHERE topic = 'parcel_scans'"

WIDENED_SCANS = f"""
    SELECT topic AS kafka_topic, msg_partition, msg_offset, msg_ts AS row_insert_ts,
           event_id, scanned_at,
           {json_field("message", "app_build", "INTEGER")} AS app_build,
           {json_field("message", "geo.x", "INTEGER")} AS geo_x,
           {json_field("message", "geo.y", "INTEGER")} AS geo_y
    FROM ({SCANS})
"""

DAYS_AFTER_RELOAD = f"""
    SELECT record_date, count(*) AS row_count,
           count({json_field("message", "app_build", "INTEGER")})
               FILTER (record_date = DATE '2025-03-20') AS rows_with_build
    FROM ({PARCEL_SCANS}) GROUP BY record_date
"""

FIELD_DRIFT = f"""
    SELECT topic, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_kind,
           count(*) AS record_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
           CASE WHEN topic IN ('parcel_scans', 'return_scans')
                THEN entry.key IN ('event_id', 'Ship Ref', 'Scan-Type', 'scanned_at',
                                   'Weight (kg)', 'Pieces', 'damaged', 'device', 'note')
                ELSE topic = 'shipment_states' AND entry.key IN ('State', 'Depot No')
           END AS declared
    FROM ({MESSAGES}) AS m, LATERAL json_each(m.message) AS entry
    GROUP BY ALL
"""

OFFSET_GAPS = """
    SELECT topic, msg_partition, count(*) AS record_count,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS largest_gap,
           CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_offsets
    FROM (
        SELECT *, msg_offset - 1 - lag(msg_offset)
                      OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS gap
        FROM topic_records
    ) GROUP BY ALL
"""

LATENESS_BY_KEY = """
    SELECT topic, hex(msg_key) AS key_hex, count(*) AS record_count,
           count(*) FILTER (delay > 0) AS late_count, greatest(max(delay), 0) AS max_delay_us
    FROM (
        SELECT *, max(epoch_us(msg_ts)) OVER (
                      PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset
                  ) - epoch_us(msg_ts) AS delay
        FROM topic_records
    ) GROUP BY ALL
"""

RECORDS_BY_DAY = """
    SELECT CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS record_date, count(*) AS row_count,
           count(DISTINCT (topic, msg_partition, msg_offset)) AS distinct_records,
           CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS value_bytes,
           max(msg_ts) AS last_ts
    FROM topic_records GROUP BY record_date
"""
