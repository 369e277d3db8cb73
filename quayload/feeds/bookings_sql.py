"""DuckDB reference queries for the booking feed."""

from quayload.feeds.sql_parts import unnest_outer, elements, json_field, json_records

BOOKING_FILES = rf"""
    SELECT *, NOT regexp_matches(file_content, '\S') AS is_empty,
           {json_records("file_content")} AS bookings
    FROM booking_files
"""

BOOKINGS = f"""
    SELECT *, {elements("booking", "parcels")} AS parcels, {elements("booking", "tags")} AS tag_list
    FROM (
        SELECT file_id, unnest(coalesce(bookings, [NULL])) AS booking
        FROM ({BOOKING_FILES}) WHERE NOT is_empty
    )
"""

BOOKED_PARCELS = f"""
    SELECT *,
           {json_field("booking", "Booking Ref")} AS booking_ref,
           {json_field("booking", "Priority")} AS priority,
           {json_field("parcel", "sku")} AS parcels_sku,
           {json_field("parcel", "qty", "INTEGER")} AS parcels_qty,
           {json_field("parcel", "price", "DECIMAL(10,2)")} AS unit_price
    FROM (SELECT *, {unnest_outer("parcels")} AS parcel FROM ({BOOKINGS}))
"""

FILE_AUDIT = f"""
    SELECT file_id, strlen(file_content) AS byte_count,
           CASE WHEN is_empty THEN 'empty' WHEN bookings IS NULL THEN 'broken' ELSE 'ok' END
               AS file_state,
           coalesce(len(bookings), 0) AS booking_count,
           CAST(coalesce(flat_rows, 0) AS BIGINT) AS flat_rows
    FROM ({BOOKING_FILES}) LEFT JOIN (
        SELECT file_id, sum(greatest(len(parcels), 1) * greatest(len(tag_list), 1)) AS flat_rows
        FROM ({BOOKINGS}) GROUP BY file_id
    ) USING (file_id)
"""

PARCELS_WITH_MAPS = f"""
    SELECT booking_ref, {json_field("booking", "sender.account")} AS sender_account,
           parcels_sku, parcels_qty, CAST(len(tag_list) AS INTEGER) AS tag_count,
           CASE WHEN json_type(booking, '$.attrs') = 'OBJECT'
                THEN CAST(len(json_keys(booking, '$.attrs')) AS INTEGER) END AS attr_count,
           {json_field("booking", "attrs.channel")} AS channel
    FROM ({BOOKED_PARCELS})
"""

VALUE_BY_PRIORITY = f"""
    SELECT priority, count(booking) AS booking_count,
           count(*) FILTER (json_type(parcel) = 'OBJECT') AS parcel_count,
           sum(parcels_qty * CAST(unit_price AS DECIMAL(28,2))) AS total_value
    FROM (
        SELECT {json_field("booking", "Priority")} AS priority, booking
        FROM ({BOOKINGS}) WHERE booking IS NOT NULL
        UNION ALL BY NAME
        SELECT priority, parcel, parcels_qty, unit_price
        FROM ({BOOKED_PARCELS}) WHERE booking IS NOT NULL
    ) GROUP BY priority
"""
