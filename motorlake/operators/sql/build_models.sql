WITH {built_tables}
SELECT model_id, model_name, brand_id, brand_name, origin_country, gasoline_consumption FROM models
