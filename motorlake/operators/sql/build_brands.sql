WITH {built_tables}
SELECT brand_id, brand_name, origin_country FROM brands
