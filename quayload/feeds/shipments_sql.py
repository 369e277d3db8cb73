"""DuckDB reference queries for the shipment feed."""

from quayload.feeds.scans_sql import PARCEL_SCANS
from quayload.feeds.sql_parts import delimited_lines, try_cast_field

SHIPMENT_COLUMNS = "ship_ref, account, shipmode, ship_date, post_code, pieces, total_, insured, remarks"

SHIPMENT_LINES = f"""
    SELECT *,
           {try_cast_field("fields[1]")} AS ship_ref,
           {try_cast_field("fields[2]")} AS account,
           {try_cast_field("fields[3]")} AS shipmode,
           {try_cast_field("fields[4]", "DATE")} AS ship_date,
           {try_cast_field("fields[5]")} AS post_code,
           {try_cast_field("fields[6]", "INTEGER")} AS pieces,
           {try_cast_field("fields[7]", "DECIMAL(12,2)")} AS total_,
           {try_cast_field("fields[8]", "BOOLEAN")} AS insured,
           {try_cast_field("fields[9]")} AS remarks
    FROM ({delimited_lines("shipment_files", ",")})
"""

QUARANTINED_LINES = f"""
    SELECT file_id, line_no,
           CASE WHEN len(fields) <> 9 THEN 'field_count' ELSE 'bad_value' END AS reason,
           CASE WHEN len(fields) <> 9 THEN NULL
                WHEN fields[4] <> '' AND ship_date IS NULL THEN 'ship_date'
                WHEN fields[6] <> '' AND pieces IS NULL THEN 'pieces'
                WHEN fields[7] <> '' AND total_ IS NULL THEN 'total_'
                WHEN fields[8] <> '' AND insured IS NULL THEN 'insured' END AS bad_column,
           line AS raw_line
    FROM ({SHIPMENT_LINES}) WHERE len(fields) <> 9 OR bad_column IS NOT NULL
"""

FILE_LEDGER = f"""
    SELECT file_id, if(file_id = first_file_id, 'loaded', 'skipped') AS decision, first_file_id,
           if(file_id = first_file_id, coalesce(line_count, 0), 0) AS landed_rows
    FROM (
        SELECT file_id, first_value(file_id)
                   OVER (PARTITION BY file_content ORDER BY arrived_at, file_id) AS first_file_id
        FROM shipment_files
    ) LEFT JOIN (
        SELECT file_id, count(*) AS line_count FROM ({SHIPMENT_LINES}) GROUP BY file_id
    ) USING (file_id)
"""

LATEST_SHIPMENTS = f"""
    SELECT {SHIPMENT_COLUMNS}, file_id FROM ({SHIPMENT_LINES})
    WHERE ship_ref <> 'Ship Ref'
    QUALIFY row_number()
        OVER (PARTITION BY ship_ref ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
"""

TRACKING = f"""
    SELECT ship_ref, coalesce(file_rows, 0) AS file_rows, coalesce(scan_rows, 0) AS scan_rows,
           scantype AS last_scantype, scanned_at AS last_scanned_at,
           coalesce(ever_damaged, false) AS ever_damaged
    FROM (
        SELECT ship_ref, count(*) AS file_rows FROM ({SHIPMENT_LINES})
        WHERE ship_ref <> 'Ship Ref' GROUP BY ship_ref
    ) FULL JOIN (
        SELECT ship_ref, scantype, scanned_at, count(*) OVER shipment AS scan_rows,
               bool_or(damaged) OVER shipment AS ever_damaged
        FROM ({PARCEL_SCANS}) WHERE ship_ref IS NOT NULL
        WINDOW shipment AS (PARTITION BY ship_ref)
        QUALIFY 1 = row_number() OVER (
            shipment ORDER BY scanned_at DESC NULLS LAST, msg_offset DESC, msg_partition DESC
        )
    ) USING (ship_ref)
"""
