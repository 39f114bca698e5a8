WITH {built_tables}
SELECT brand_name, origin_country, model_name, gasoline_consumption, color_name, first_name, last_name, phone,
       price, discount, sale_date FROM sales
