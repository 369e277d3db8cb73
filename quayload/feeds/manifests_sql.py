"""DuckDB reference queries for the manifest feed."""

from quayload.feeds.sql_parts import unnest_outer

FLAT_CARRIERS = """
    SELECT manifest_id, sail_date, carrier.code AS carrier_code, carrier.name AS carrier_name,
           carrier.office.city AS carrier_office_city,
           carrier.office.region AS carrier_office_region
    FROM manifests
"""

STOWAGE_SLOTS = f"""
    SELECT manifest_id, {unnest_outer("deck")} AS stowage, sail_date
    FROM (SELECT manifest_id, sail_date, {unnest_outer("stowage")} AS deck FROM manifests)
"""

FLAT_MANIFESTS = f"""
    WITH by_leg AS (SELECT *, {unnest_outer("legs")} AS leg FROM manifests),
    by_charge AS (SELECT *, {unnest_outer("leg.charges")} AS charge FROM by_leg),
    by_seal AS (SELECT *, {unnest_outer("seals")} AS seal FROM by_charge),
    by_deck AS (SELECT *, {unnest_outer("stowage")} AS deck FROM by_seal),
    by_slot AS (SELECT *, {unnest_outer("deck")} AS slot FROM by_deck)
    SELECT manifest_id, created_at, sail_date, seal AS seals, slot AS stowage, declared_value,
           gross_tons, hazardous, notes, carrier.code AS carrier_code, carrier.name AS carrier_name,
           leg.port AS legs_port, leg.dwell AS legs_dwell,
           carrier.office.city AS carrier_office_city,
           carrier.office.region AS carrier_office_region,
           charge.kind AS legs_charges_kind, charge.amount AS legs_charges_amount
    FROM by_slot
"""

MAPPED_CARRIERS = """
    SELECT manifest_id, carrier.code AS carrier_name, carrier.name AS carrier_code,
           carrier.office.city AS city, carrier.office.region AS carrier_office_region
    FROM manifests
"""

EXPORTED_MANIFESTS = """
    SELECT manifest_id, created_at, sail_date, declared_value, gross_tons, hazardous,
           nullif(notes, '') AS notes
    FROM manifests
"""
