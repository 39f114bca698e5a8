WITH {built_tables_v1}
SELECT brand_id, brand_name, origin_country FROM brands
